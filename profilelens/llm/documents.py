"""The documents table and the input normalization shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.sources.tables import table_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the `documents` table from `tables_dir`."""
    return spark.read.schema(SCHEMA).parquet(table_path(tables_dir, "documents"))


def deduplicate_by_id(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `doc_id` and `columns`, deduplicate by id, and repartition if needed to use all cores.

    An id-only scan determines whether the texts need to be shuffled.
    """
    df = docs.select(F.col("doc_id").cast("bigint"), *columns).filter(
        F.isnotnull("doc_id")
    )
    max_rows_per_id, n_partitions = (
        df.select("doc_id", F.spark_partition_id().alias("task"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"), F.min("task").alias("task"))
        .agg(F.max("n_rows"), F.count_distinct("task"))
        .first()
    )
    if max_rows_per_id and max_rows_per_id > 1:
        last_row = F.max(F.struct(*df.columns[1:])).alias("last")
        df = df.groupBy("doc_id").agg(last_row).select("doc_id", "last.*")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, "doc_id") if n_partitions < parallelism else df


def corpus(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per `doc_id`, with non-null `text` and any additional `columns`."""
    return deduplicate_by_id(
        docs, F.coalesce("text", F.lit("")).alias("text"), *columns
    )


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace (space and 0x09-0x0D), dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so Spark does not recompute it per element."""
    return F.transform(F.array(value), func)[0]


def deterministic_uniform(seed: int = 0) -> Column:
    """Return a uniform value in [0, 1) per `doc_id`, stable across retries and file layouts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(1 << 53)


def take_documents(docs: DataFrame, ranked_ids: DataFrame, limit: int) -> DataFrame:
    """Return the documents matching the first `limit` ids of a sorted DataFrame.

    The ids are broadcast to avoid shuffling the text.
    """
    return docs.join(
        F.broadcast(ranked_ids.limit(limit).select("doc_id")), "doc_id", "left_semi"
    )
