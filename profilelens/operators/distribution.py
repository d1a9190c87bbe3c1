"""Balance work across tasks for small scans, large running aggregates and skewed joins."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelens.functions.quoting import quote_identifier
from profilelens.workspace import materialize, store

MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key if it has too few partitions to use all cores.

    Text processing costs far more per byte than reading does, so a small file is worth a shuffle.
    Any other scan is returned unchanged.
    """
    return _repartition_by_key(scan, key) if _is_underpartitioned(scan) else scan


def deduplicate_by_key(scan: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming scan, assuming rows with the same key are identical.

    Tasks deduplicate locally before the shuffle, so a heavily duplicated row causes no skew.
    In batch mode Spark does this itself, and the result is then repartitioned as in
    `repartition_small_scan`.
    """
    if scan.isStreaming:
        locally_deduplicated = scan.mapInArrow(
            partial(_deduplicate_batches, key), scan.schema
        )
        return locally_deduplicated.dropDuplicates([key])
    deduplicated = scan.dropDuplicates([key])
    return (
        _repartition_by_key(deduplicated, key)
        if _is_underpartitioned(scan)
        else deduplicated
    )


def _is_underpartitioned(scan: DataFrame) -> bool:
    """Return whether the scan has too few partitions to use all cores.

    File splits may be empty, so one partition per core is enough only with at least as many files.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    n_partitions = scan.rdd.getNumPartitions()
    return n_partitions < n_cores or (
        n_partitions == n_cores and len(scan.inputFiles()) < n_cores
    )


def _repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    repartitioned = df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    # Always true, but stops Spark from pushing expensive downstream filters below the repartition.
    return repartitioned.filter(F.spark_partition_id() >= 0)


def _deduplicate_batches(
    key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pc.index_in(batch[key].unique(), batch[key]))


def with_join_hint(df: DataFrame, n_rows: int, bytes_per_row: int) -> DataFrame:
    """Hint a broadcast join if the DataFrame is small enough, and a sort-merge join otherwise."""
    can_broadcast = (
        n_rows * (bytes_per_row + _ROW_OVERHEAD_BYTES) <= MAX_BROADCAST_BYTES
    )
    return df.hint("broadcast" if can_broadcast else "merge")


def running(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    values: Mapping[str, Column],
    group_cols: Sequence[str],
    block: str,
    order: Sequence[str | Column],
) -> DataFrame:
    """Add running sums or maxima of `values` without moving a whole group to one partition.

    Rows in each `group_cols` group are ordered by `block` and then by `order`. Each window covers
    either a single block or one row per block. `agg_func` must be `F.sum` or `F.max`.
    """
    merge_funcs = {
        F.sum: lambda carry, local: F.coalesce(carry + local, carry, local),
        F.max: F.greatest,
    }
    keys = [*group_cols, block]
    prior_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    carries = (
        df.groupBy(*keys)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            *(
                agg_func(name).over(prior_blocks).alias(f"{name}_carry")
                for name in values
            ),
        )
    )
    totals = {
        name: merge_funcs[agg_func](
            F.col(f"{name}_carry"), agg_func(value).over(within_block)
        )
        for name, value in values.items()
    }
    return (
        df.join(carries, keys).withColumns(totals).drop(*(f"{n}_carry" for n in values))
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number in the given order, without a single-partition sort."""
    partitioned = df.repartitionByRange(*order).withColumn(
        "range", F.spark_partition_id()
    )
    numbered = running(
        materialize(partitioned), F.sum, {output_col: F.lit(1)}, [], "range", order
    )
    return numbered.withColumn(output_col, F.col(output_col) - 1).drop("range")


def join_counts(
    df: DataFrame,
    counts: DataFrame,
    key: str,
    count_col: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `df` to a materialized table of its row counts per key, handling skewed keys.

    If the table is too large to broadcast, only hot keys are broadcast: those whose share of the
    rows exceeds their share of `max_bytes`. Their total size cannot exceed that limit, and the
    remaining keys are too rare to overload a task in the sort-merge join.
    """
    row_bytes = _estimate_row_bytes(counts)
    n_bytes, n_rows = counts.agg(F.sum(row_bytes), F.sum(count_col)).first()
    if not n_rows or n_bytes <= max_bytes:
        return df.join(F.broadcast(counts), key)

    is_hot_key = F.col(count_col) / n_rows > row_bytes / max_bytes
    hot_counts = F.broadcast(counts.filter(is_hot_key))
    rare_rows = df.join(hot_counts, key, "left_anti")
    rare_counts = counts.filter(~is_hot_key).hint("merge")
    return df.join(hot_counts, key).unionByName(rare_rows.join(rare_counts, key))


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Left join to a lookup table with one row per key, handling skewed keys in `df`.

    A table of up to `max_bytes` is broadcast. A larger one goes through `join_counts`, so a hot key
    is not shuffled even if it is null or missing from the table.
    """
    if (
        lookup_df.agg(F.sum(_estimate_row_bytes(lookup_df))).first()[0] or 0
    ) <= max_bytes:
        return df.join(F.broadcast(lookup_df), key, "left")

    non_null_df = df.filter(F.isnotnull(key))
    count_col = f"rows_with_{key}"
    key_counts = store(
        non_null_df.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .join(lookup_df, key, "left")
    )
    joined_df = join_counts(non_null_df, key_counts, key, count_col, max_bytes).drop(
        count_col
    )
    return joined_df.unionByName(df.filter(F.isnull(key)), allowMissingColumns=True)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row of strings and a few numeric columns."""
    string_cols = [
        quote_identifier(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    return F.octet_length(F.concat_ws("", *string_cols)) + _ROW_OVERHEAD_BYTES
