"""Raw CSV export records: one row each, with `record_id`, `file_name` and `raw_record`.

The export is archived and validated in this format.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.functions.csv_fields import (
    ends_inside_quotes,
    is_well_quoted,
    split_fields,
    unquote,
)
from profilelens.operators.distribution import running
from profilelens.sources.lines import assemble_records, read_lines

# The columns of the standard (archived) export, in file order.
FIELDS = (
    "_unit_id",
    "_golden",
    "gender",
    "gender:confidence",
    "description",
    "fav_number",
    "gender_gold",
    "link_color",
    "name",
    "retweet_count",
    "sidebar_color",
    "text",
)
HEADER = ",".join(FIELDS)


def data_records(records: DataFrame, header: Sequence[str] = FIELDS) -> DataFrame:
    """Filter out header and blank records."""
    return records.filter(
        (F.col("raw_record") != ",".join(header)) & (F.ltrim("raw_record") != "")
    )


def with_fields(records: DataFrame, header: Sequence[str] = FIELDS) -> DataFrame:
    """Return the data records with `fields` and `n_fields`, which is null for invalid quoting."""
    # Wrap the split in a generator so that it is not re-evaluated in each downstream filter.
    fields = F.explode(F.array(split_fields(F.col("raw_record"))))
    split_df = data_records(records, header).withColumn("fields", fields)
    is_fully_parsed = F.concat_ws(",", "fields") == F.col("raw_record")
    return split_df.withColumn(
        "n_fields", F.when(is_fully_parsed, F.array_size("fields"))
    )


def field_value(name: str, header: Sequence[str] = FIELDS) -> Column:
    """Extract a field from the output of `with_fields`, or null if it is empty or missing."""
    return unquote(F.get("fields", header.index(name)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV records, including invalid ones, numbered from 1 within each file."""
    records = assemble_records(read_lines(spark.read, path))
    numbered_df = running(
        records, F.sum, {"record_id": F.lit(1)}, ["file_name"], "block", ["line_no"]
    )
    return numbered_df.select("record_id", "file_name", "raw_record")


def delimitable(records: DataFrame) -> DataFrame:
    """Keep the records whose boundaries stay unambiguous when written to a file.

    This excludes badly quoted records that contain a line break or end inside quotes, because
    they could be read back as several records or merged with the next one.
    """
    record = F.col("raw_record")
    is_single_line = ~record.contains("\n") & ~record.endswith("\r")
    return records.filter(
        is_well_quoted(record) | (is_single_line & ~ends_inside_quotes(record))
    )


def format_csv_output(records: DataFrame) -> DataFrame:
    """Format batch or streaming records for text output, prepending a header to each partition.

    Output files are evenly sized regardless of skew in the original files, without a shuffle.
    """
    return records.select("raw_record").mapInArrow(_prepend_header, "raw_record string")


def _prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for index, batch in enumerate(batches):
        if index == 0:
            yield pa.record_batch([[HEADER]], batch.schema)
        yield batch
