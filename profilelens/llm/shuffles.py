"""Helpers for skew-resistant shuffles and for staging results with shuffle file cleanup."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelens.operators.distribution import MAX_BROADCAST_BYTES, running
from profilelens.workspace import make_unique_path

MAX_HOT_KEYS = 100_000
ROWS_PER_SALT = 1_000

_ROW_OVERHEAD_WORDS = 8
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows contain full texts and arrays, so use small row groups to limit writer and reader memory.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table (in the shared folder by default) and read it back.

    Downstream steps recover from the table, so shuffle file cleanup is enabled for the write.
    """
    spark = df.sparkSession
    path = path or make_unique_path(spark, "stage")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        df.write.options(**_TABLE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def total(df: DataFrame, column: Column | str) -> int | float:
    """Return the sum of a column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def num_partitions_for(total_size: float, partition_size: float) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(math.ceil(total_size / partition_size), 1)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left join on a compact key that may be arbitrarily skewed in `df`.

    Rows with a hot key are salted by `spread_by` into groups of about `ROWS_PER_SALT`, and the
    matching lookup rows are replicated for each salt. Only the `MAX_HOT_KEYS` most frequent keys
    are broadcast; any other key covers at most 1 / `MAX_HOT_KEYS` of the rows. Pass `counts` to
    reuse an existing table of `n_rows` per key.
    """
    if counts is None:
        counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    hot_keys = F.broadcast(
        counts.filter(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key, F.ceil(F.col("n_rows") / ROWS_PER_SALT).cast("int").alias("n_salts")
        )
    )
    n_salts = F.coalesce("n_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, key, "left").withColumn("salt", salt).drop("n_salts")

    salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), n_salts).cast("int"))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup, [key, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    max_lookup_rows: int,
    how: str = "inner",
    spread_by: str = "doc_id",
) -> DataFrame:
    """Broadcast-join a numeric lookup table, falling back to `salted_join` if it is too large."""
    if (
        max_lookup_rows * 8 * (len(lookup.columns) + _ROW_OVERHEAD_WORDS)
        <= MAX_BROADCAST_BYTES
    ):
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, [spread_by], how)


def null_safe_hash_key(*columns: str) -> Column:
    """Hash the columns into a 64-bit key, treating null as a distinct value."""
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def with_offsets(
    df: DataFrame, order_by: Sequence[str], size_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of `size_col`, range-sorting on the unique key `order_by`."""
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    running_totals = running(
        partitioned, F.sum, {output_col: F.col(size_col)}, [], "range", order_by
    )
    return running_totals.withColumn(
        output_col, F.col(output_col) - F.col(size_col)
    ).drop("range")
