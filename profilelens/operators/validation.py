"""Validate raw export records: detect malformed records and infer each file's column types."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelens.functions.csv_fields import (
    DECIMAL_PATTERN,
    FIELD_PATTERN,
    INTEGER_PATTERN,
    parse_number,
    unquote,
)
from profilelens.sources.export import NUMBER_TYPES
from profilelens.sources.records import FIELDS, field_value, with_fields

# One bit per type, narrowest first. A column gets the first type compatible with all its values.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}

# Patterns for numbers with too few digits to overflow their type.
_SAFE_NUMBER_PATTERNS = {
    "int": r"-?\d{1,9}",
    "bigint": r"-?\d{1,18}",
    "float": r"\d{1,9}(?:\.\d*)?",
}


def find_malformed_records(
    records: DataFrame, header: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the records that parsing would drop or partially null out, each with a `reason`."""
    parse_failures = [
        F.col(name).isNotNull() & parse_number(F.col(name), data_type).isNull()
        for name, data_type in NUMBER_TYPES.items()
    ]
    n_fields = F.col("n_fields")
    reason = (
        F.when(n_fields.isNull(), "bad_quoting")
        .when(n_fields < len(header), "too_few_fields")
        .when(n_fields > len(header), "too_many_fields")
        .when(reduce(or_, parse_failures), "bad_number")
    )
    return (
        with_fields(
            records.filter(~_passes_fast_validation(F.col("raw_record"), header)),
            header,
        )
        .withColumns({name: field_value(name, header) for name in NUMBER_TYPES})
        .select(
            "record_id", "file_name", reason.alias("reason"), "n_fields", "raw_record"
        )
        .filter(F.col("reason").isNotNull())
    )


def _passes_fast_validation(record: Column, header: Sequence[str]) -> Column:
    """Match most valid records with a single regex, so only the rest need full parsing."""
    number_patterns = {
        name: _SAFE_NUMBER_PATTERNS[data_type]
        for name, data_type in NUMBER_TYPES.items()
    }
    field_patterns = [
        (
            f'(?:{number_patterns[f]}|"(?:{number_patterns[f]})?")?'
            if f in number_patterns
            else FIELD_PATTERN
        )
        for f in header
    ]
    return record.rlike(rf"\A{','.join(field_patterns)}\z")


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and column from all well-formed records."""
    values = (
        with_fields(records)
        .filter(F.col("n_fields") == len(FIELDS))
        .select("file_name", F.posexplode("fields").alias("position", "field"))
        .withColumn("value", unquote(F.col("field")))
    )
    column_stats = values.groupBy("file_name", "position").agg(
        F.bit_and(_compatible_type_mask(F.col("value"))).alias("fits"),
        F.count("value").alias("n_values"),
    )
    candidate_types = [
        F.when(F.col("fits").bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return column_stats.select(
        "file_name",
        F.lit(list(FIELDS))[F.col("position")].alias("column_name"),
        F.coalesce(*candidate_types, F.lit("string")).alias("data_type"),
        "n_values",
    )


def _compatible_type_mask(value: Column) -> Column:
    def build_mask(*types: str) -> int:
        return sum(_TYPE_BITS[name] for name in types)

    integer_mask = (
        F.when(value.try_cast("int").isNotNull(), build_mask("int", "bigint", "double"))
        .when(value.try_cast("bigint").isNotNull(), build_mask("bigint", "double"))
        .otherwise(build_mask("double"))
    )
    return (
        F.when(value.rlike(rf"\A{INTEGER_PATTERN}\z"), integer_mask)
        .when(~value.rlike(rf"\A(?:{DECIMAL_PATTERN}|(?i:true|false))\z"), build_mask())
        .when(value.rlike("(?i)true|false"), build_mask("boolean"))
        .when(value.isNotNull(), build_mask("double"))
    )
