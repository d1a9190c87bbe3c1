"""Ingest the CSV export: apply the schema, profile the data and keep rows suitable for training."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.jobs.reporting import log_summary
from profilelens.operators.distribution import running
from profilelens.operators.labels import encode_labels, index_labels
from profilelens.operators.profiling import profile_columns
from profilelens.operators.trust import compute_filter_funnel, trusted
from profilelens.operators.validation import find_malformed_records
from profilelens.sources.export import COLUMNS, read_export
from profilelens.sources.records import FIELDS
from profilelens.workspace import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Intake:
    """Ingestion result: an export's trusted `posts` and its unfiltered record count `n_read`."""

    posts: DataFrame
    n_read: int

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        csv_path: str,
        drop_malformed: bool = False,
        columns: Sequence[str] = tuple(COLUMNS),
    ) -> "Intake":
        """Parse the files once and log the schema, a column profile and row counts per filter."""
        posts_df = store(read_export(spark, csv_path, drop_malformed).select(*columns))
        log.info("Schema\n%s", posts_df.schema.treeString())
        log_summary("Columns before filtering", profile_columns(posts_df))
        funnel_steps = log_summary(
            "Rows before and after filtering", compute_filter_funnel(posts_df)
        )
        return cls(trusted(posts_df), funnel_steps[0].n_rows)

    def numbered(self) -> DataFrame:
        """Return the trusted posts with a surrogate key in `unit_id`, ready for text processing.

        Source ids may be null or duplicated, which would force many records into the same split.
        The new key hashes a record's content and its row number among its duplicates, so it does
        not depend on how the records were partitioned across files or tasks.
        """
        content_hash = F.xxhash64(F.to_json(F.struct(*self.posts.columns)))
        hashed_df = self.posts.withColumns(
            {"content": content_hash, "part": F.col("_metadata.file_name")}
        )
        numbered_df = running(
            hashed_df, F.sum, {"copy": F.lit(1)}, ["content"], "part", ["content"]
        )
        unit_id = F.xxhash64("content", "copy")
        return numbered_df.withColumn("unit_id", unit_id).select(*self.posts.columns)


def ingest_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """Return the export's trusted rows, with gender indexed by frequency in `label`."""
    posts_df = Intake.read(spark, csv_path).posts
    return encode_labels(posts_df, index_labels(posts_df)).select(
        "unit_id",
        "gender",
        "label",
        "name",
        "description",
        "text",
        "retweet_count",
        "fav_number",
        "link_color",
        "sidebar_color",
    )


def quarantine(
    records_df: DataFrame, table_path: str, header: Sequence[str] = FIELDS
) -> DataFrame:
    """Write malformed records to a new table with their raw text and rejection reason."""
    return store(find_malformed_records(records_df, header), table_path)
