"""Incrementally update document frequencies without refitting on the whole feed."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.functions.measures import inverse_document_frequency
from profilelens.operators.distribution import deduplicate_by_key
from profilelens.operators.vocabulary import (
    explode_distinct_tokens,
    split_counts_and_total,
    extract_terms,
)
from profilelens.sources.parts import PartTable
from profilelens.sources.tables import SCHEMAS, create_small_dataframe

# There are three row types: a processed `file`, a processed `post_id` with its `day`, and the
# document frequency of a `term` (the null term holds the total document count). All three are
# written in the same part, so they are committed atomically.
_KEYS = ("file", "day", "post_id", "term")
_SCHEMA = "file string, day date, post_id bigint, term string, df bigint"


class FrequencyTable:
    """Persistent table of document frequencies for the terms in the `text` field."""

    def __init__(self, spark: SparkSession, folder: str, stop_words: Sequence[str]):
        self._spark = spark
        self._table = PartTable(spark, folder, _SCHEMA, fold=_sum_frequencies)
        self._stop_words = stop_words

    def start(self, posts_df: DataFrame) -> None:
        """Write the initial document frequencies, unless they already exist."""
        self._add("start", self._count(posts_df))

    def merge(self, feed_path: str) -> list[str]:
        """Merge posts from the feed's unprocessed Parquet files and return those files' paths.

        Processed files are not read again. A day's data may arrive in any number of batches:
        post ids are stored, so posts are deduplicated across batches.
        """
        existing_df = self._table.read()
        files_df = (
            self._spark.read.format("binaryFile")
            .load(feed_path)
            .selectExpr(
                "path",
                "concat_ws(' ', path, length, unix_micros(modificationTime)) AS file",
            )
        )
        new_files = files_df.join(
            existing_df.filter(F.isnotnull("file")), "file", "left_anti"
        ).collect()
        if not new_files:
            return []
        paths = sorted(row.path for row in new_files)
        incoming_df = (
            self._spark.read.schema(SCHEMAS["post_feed"])
            .parquet(*paths)
            .select("post_id", "text", F.col("received_at").cast("date").alias("day"))
        )
        # Duplicates of a post share the same day, so only ids from these days need checking.
        days = [row.day for row in incoming_df.select("day").distinct().collect()]
        existing_ids_df = existing_df.filter(F.col("day").isin(days)).select("post_id")
        posts_df = deduplicate_by_key(
            incoming_df.filter(F.isnotnull("text")), "post_id"
        )
        posts_df = posts_df.join(existing_ids_df, "post_id", "left_anti")
        manifest_df = create_small_dataframe(
            self._spark, [(row.file,) for row in new_files], "file string"
        )
        self._add(
            uuid.uuid4().hex,
            self._count(posts_df),
            posts_df.select("day", "post_id"),
            manifest_df,
        )
        return paths

    def read(self) -> DataFrame:
        """Return each `term` with its document frequency `df`, corpus size `n_docs` and `idf`."""
        counts_df = self._table.read().filter(F.isnull("file") & F.isnull("post_id"))
        terms_df, n_docs = split_counts_and_total(counts_df, "term", F.sum("df"))
        idf = inverse_document_frequency(F.col("df"), F.col("n_docs"))
        return terms_df.select("term", "df", n_docs.alias("n_docs")).withColumn(
            "idf", idf
        )

    def _count(self, posts_df: DataFrame) -> DataFrame:
        return (
            posts_df.select(extract_terms("text", self._stop_words).alias("terms"))
            .select(explode_distinct_tokens(F.col("terms")).alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("df"))
        )

    def _add(self, part_name: str, *dfs: DataFrame) -> None:
        combined_df = create_small_dataframe(self._spark, [], _SCHEMA)
        for df in dfs:
            combined_df = combined_df.unionByName(df, allowMissingColumns=True)
        self._table.add(part_name, combined_df)


def _sum_frequencies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(F.sum("df").alias("df"))
