"""Read the labelling platform's CSV export into typed columns.

Columns are resolved by name from the header, which all files must share. Every field is read as a
string and cast afterwards. An invalid number therefore becomes null without dropping its record,
and "malformed" always means a wrong field count, regardless of which columns a caller selects.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from profilelens.functions.csv_fields import parse_number
from profilelens.functions.quoting import quote_identifier
from profilelens.limits import MAX_FIELDS_PER_LINE
from profilelens.sources.lines import assemble_records, read_lines
from profilelens.sources.records import FIELDS, field_value, read_records, with_fields
from profilelens.sources.tables import stream_reader

# The source CSV field of each output column, followed by the types of the numeric fields.
COLUMNS = {
    "unit_id": "_unit_id",
    "gender": "gender",
    "gender_confidence": "gender:confidence",
    "text": "text",
    "retweet_count": "retweet_count",
    "link_color": "link_color",
    "sidebar_color": "sidebar_color",
    "description": "description",
    "fav_number": "fav_number",
    "name": "name",
}
NUMBER_TYPES = {
    "_unit_id": "bigint",
    "gender:confidence": "float",
    "retweet_count": "int",
    "fav_number": "int",
}
MODEL_COLUMNS = (
    "unit_id",
    "gender",
    "gender_confidence",
    "text",
    "retweet_count",
    "description",
    "fav_number",
)

# Files may quote the same header differently; this caps the number of distinct variants.
_MAX_HEADER_VARIANTS = 1_000
_CORRUPT_RECORD_COLUMN = "_malformed_record"


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read and validate the header of one export file, defaulting to `FIELDS` if there is none."""
    line = spark.read.text(path).first()
    header = _parse_header(line.value) if line else FIELDS
    if missing := [name for name in COLUMNS.values() if name not in header]:
        raise ValueError(f"the header in {path} lacks {', '.join(missing)}")
    return header


def read_data_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records with `read_records`, skipping each file's header."""
    return read_records(spark, path).filter(F.col("record_id") > 1)


def read_export(
    spark: SparkSession, path: str, drop_malformed: bool = False
) -> DataFrame:
    """Read and parse the export with `parse_export`. Large files are split across tasks."""
    return parse_export(
        read_lines(spark.read, path), read_header(spark, path), drop_malformed
    )


def stream_export(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from CSV files arriving in a directory, in micro-batches for `parse_export`."""
    return read_lines(stream_reader(spark, files_per_batch), path)


def parse_export(
    lines: DataFrame, header: Sequence[str] = FIELDS, drop_malformed: bool = False
) -> DataFrame:
    """Parse the lines of complete CSV files into `COLUMNS`. Quoted fields may span lines.

    Blank records, badly quoted records and repeated headers are skipped. Missing fields become
    null and extra fields are ignored, unless `drop_malformed` is set, which drops such records.
    """
    records = assemble_records(lines)
    first_records = (
        records.filter("block = 0 AND line_no = 0").select("raw_record").distinct()
    )
    header_variants = [
        row.raw_record for row in first_records.take(_MAX_HEADER_VARIANTS + 1)
    ]
    if len(header_variants) > _MAX_HEADER_VARIANTS or set(
        map(_parse_header, header_variants)
    ) - {tuple(header)}:
        raise ValueError(f"a file's header does not conform to {','.join(header)}")
    return parse_records(
        records.filter(~F.col("raw_record").isin(header_variants)),
        header,
        drop_malformed,
    )


def parse_records(
    records: DataFrame, header: Sequence[str] = FIELDS, drop_malformed: bool = False
) -> DataFrame:
    """Parse raw records into `COLUMNS`, following the rules described in `parse_export`."""
    n_fields = F.col("n_fields")
    return _cast_fields(
        with_fields(records, header)
        .filter(n_fields == len(header) if drop_malformed else n_fields.isNotNull())
        .select([field_value(name, header).alias(name) for name in COLUMNS.values()])
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the export with Spark's CSV defaults: one record per line, with backslash escapes.

    This splits every multiline post into several rows. Use it to reconcile row counts with tools
    that read the export this way; `is_malformed` flags the lines that those tools may drop.
    """
    column_names = (*read_header(spark, path), _CORRUPT_RECORD_COLUMN)
    raw_df = spark.read.option("columnPruning", False).csv(
        path,
        schema=StructType([StructField(name, StringType()) for name in column_names]),
        header=True,
        enforceSchema=False,
        maxColumns=MAX_FIELDS_PER_LINE.of(spark),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    is_blank = (F.ltrim(quote_identifier(column_names[0])) == "") & F.col(
        _CORRUPT_RECORD_COLUMN
    ).rlike(r"\A[ \r\n]*\z")
    non_blank_df = raw_df.filter(~is_blank.eqNullSafe(True))
    return _cast_fields(
        non_blank_df, F.isnotnull(_CORRUPT_RECORD_COLUMN).alias("is_malformed")
    )


def _parse_header(header_line: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([header_line])))


def _cast_fields(df: DataFrame, *extra_cols: Column) -> DataFrame:
    def cast_field(name: str) -> Column:
        value = F.col(name)
        return (
            parse_number(value, NUMBER_TYPES[name]) if name in NUMBER_TYPES else value
        )

    return df.select(
        *(cast_field(name).alias(column) for column, name in COLUMNS.items()),
        *extra_cols,
    )
