"""Helpers for inspecting Spark ML vectors without converting them to dense."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_entries(vector: Column) -> Column:
    """Return a vector's stored entries as ``array<struct<slot, value>>``.

    Dense vectors store every index, and sparse vectors may contain explicit zeros.
    """
    unwrapped = F.unwrap_udt(vector)
    indices = F.coalesce(
        unwrapped["indices"], F.sequence(F.lit(0), F.size(unwrapped["values"]) - 1)
    )
    return F.arrays_zip(indices.alias("slot"), unwrapped["values"].alias("value"))


def max_vector_value(vector: Column) -> Column:
    """Return the maximum value stored in a vector."""
    return F.array_max(F.unwrap_udt(vector)["values"])


def with_size_metadata(column: str, size: int) -> Column:
    """Replace a vector column's metadata with only the vector size.

    Spark ML often adds metadata for every feature, which bloats each task and each file footer.
    """
    return F.col(column).alias(column, metadata={"ml_attr": {"num_attrs": size}})
