"""Encode labels as frequency-ordered indices, and decode indices back to labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelens.functions.quoting import string_array
from profilelens.limits import MAX_CLASSES
from profilelens.operators.distribution import look_up, with_row_number
from profilelens.sources.tables import create_small_dataframe
from profilelens.workspace import materialize, store

_MAX_LOCAL_LABELS = 1_000


def _label_counts(posts: DataFrame) -> DataFrame:
    return (
        posts.filter(F.isnotnull("gender"))
        .groupBy("gender")
        .agg(F.count("*").alias("n_rows"))
    )


def sort_by_frequency(counts: Mapping[str, int]) -> tuple[str, ...]:
    """Sort labels by descending frequency, breaking ties in code point order."""
    return tuple(sorted(counts, key=lambda label: (-counts[label], label)))


def class_counts(posts: DataFrame) -> dict[str, int]:
    """Count posts per class, raising `ValueError` if there are more than `MAX_CLASSES` classes."""
    max_classes = MAX_CLASSES.of(posts.sparkSession)
    counts = dict(_label_counts(posts).limit(max_classes + 1).collect())
    if len(counts) > max_classes:
        raise ValueError(
            f"over {max_classes} different labels; tidy them or raise {MAX_CLASSES.setting}"
        )
    return counts


def class_to_index(classes: Sequence[str]) -> Column:
    """Return the zero-based index of `gender` in `classes`, or -1 if it is not found."""
    return (F.array_position(string_array(classes), F.col("gender")) - 1).cast("int")


def index_to_class(class_index: Column, classes: Sequence[str]) -> Column:
    """Return the class label for an index from `class_to_index`."""
    return string_array(classes)[class_index.cast("int")]


def index_labels(posts: DataFrame) -> DataFrame:
    """Return each `gender` with its zero-based `label` index, `n_rows` and `share`.

    Indices follow `sort_by_frequency` order. In the usual case of few labels, the table is built
    on the driver. A dirty, high-cardinality column is indexed across the cluster instead.
    """
    counts = dict(_label_counts(posts).limit(_MAX_LOCAL_LABELS + 1).collect())
    if len(counts) > _MAX_LOCAL_LABELS:
        return _index_labels_distributed(materialize(_label_counts(posts)))
    total = sum(counts.values())
    rows = [
        (gender, label, counts[gender], counts[gender] / total)
        for label, gender in enumerate(sort_by_frequency(counts))
    ]
    schema = "gender string, label int, n_rows bigint, share double"
    return create_small_dataframe(posts.sparkSession, rows, schema)


def _index_labels_distributed(counts: DataFrame) -> DataFrame:
    share = F.col("n_rows") / counts.select(F.sum("n_rows")).scalar()
    indexed = with_row_number(counts, [F.desc("n_rows"), F.asc("gender")], "label")
    label = F.col("label").cast("int")
    return store(indexed.select("gender", label, "n_rows", share.alias("share")))


def encode_labels(posts: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Add the `label` index for each row's gender, or null if it is not in the mapping."""
    return look_up(posts, label_mapping.select("gender", "label"), "gender")


def decode_labels(
    df: DataFrame, label_mapping: DataFrame, output_col: str
) -> DataFrame:
    """Add the gender for each row's `label` index, or null if it is not in the mapping."""
    return look_up(
        df, label_mapping.select("label", F.col("gender").alias(output_col)), "label"
    )
