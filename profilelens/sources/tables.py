"""Batch and streaming readers for the Parquet tables, using explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from profilelens.limits import MAX_STOP_WORDS

# Timestamps are UTC, stored as timestamp_ntz, so dates do not depend on the session time zone.
SCHEMAS = {
    "profile_posts": """
        unit_id bigint, golden boolean, gender string, gender_confidence float,
        gender_gold string, name string, description string, text string, retweet_count int,
        fav_number int, link_color string, sidebar_color string""",
    "export_records": "record_id bigint, file_name string, raw_record string",
    "post_feed": """
        post_id bigint, name string, description string, text string, retweet_count int,
        fav_number int, posted_at timestamp_ntz, received_at timestamp_ntz""",
    "judgments": """
        judgment_id bigint, unit_id bigint, panel string, guess string, judged_at timestamp_ntz""",
    "label_updates": """
        update_id bigint, unit_id bigint, gender string, gender_confidence float,
        withdrawn boolean, judged_at timestamp_ntz""",
    "stop_words": "word string",
}

STREAM_BATCH_BYTES = 64 << 30


def table_path(tables_dir: str, name: str) -> str:
    """Return a table's path under `tables_dir`, which may point to a file or a directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in micro-batches of bounded size."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # A streaming source path must be a directory or a glob; this glob also matches a single file.
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))


def read_stop_words(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read the distinct stop words in lowercase, raising if there are over `MAX_STOP_WORDS`."""
    words = spark.read.schema(SCHEMAS["stop_words"]).parquet(path).dropna()
    max_words = MAX_STOP_WORDS.of(spark)
    rows = words.coalesce(1).distinct().take(max_words + 1)
    if len(rows) > max_words:
        raise ValueError(
            f"{path} has over {max_words} words; see {MAX_STOP_WORDS.setting}"
        )
    return tuple(sorted({row.word.lower() for row in rows}))


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few local rows, e.g. model metrics."""
    struct = to_struct_type(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
