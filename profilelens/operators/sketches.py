"""Approximate statistics from mergeable sketches. Each task emits a fixed-size summary, not rows.

Sketches are merged in two stages so that no single task receives them all.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.operators.terms import PROSE_FIELDS, stack_fields
from profilelens.operators.vocabulary import only_words, split_on_spaces

ALL_LABELS = "*"

# 2**14 HyperLogLog registers estimate distinct word counts with a standard error of 0.8%.
_DISTINCT_REGISTER_BITS = 14
# The rank error of a KLL quantile sketch of this size rarely exceeds 0.1%.
_QUANTILE_SKETCH_SIZE = 4_000
# Number of items a top-k sketch tracks per potentially frequent word.
_TRACKED_ITEMS_MULTIPLIER = 16
_N_MERGE_GROUPS = 256


def estimate_vocabulary_sizes(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count occurrences and estimate distinct words per field and label, including `ALL_LABELS`."""
    tokens_by_field = {field: split_on_spaces(field) for field in PROSE_FIELDS}
    return (
        stack_fields(_with_merge_group(posts), tokens_by_field, ["gender", "group"])
        .select("field", "gender", "group", F.explode("tokens").alias("word"))
        .transform(only_words, stop_words)
        .groupBy("field", "gender", "group")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("word", _DISTINCT_REGISTER_BITS).alias("sketch"),
        )
        .groupingSets([["field", "gender"], ["field"]], "field", "gender")
        .agg(
            F.sum("n").alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_words"),
        )
        .fillna({"gender": ALL_LABELS})
    )


def estimate_frequent_words(
    posts: DataFrame, stop_words: Sequence[str], min_share: float
) -> DataFrame:
    """Return the words estimated to make up at least `min_share` of all `n_total` occurrences.

    The estimation error is less than a sixth of that share.
    """
    n_frequent = math.ceil(2 / min_share)
    n_tracked = _TRACKED_ITEMS_MULTIPLIER * n_frequent
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_frequent})"))
    return (
        _with_merge_group(posts)
        .select("group", F.explode(split_on_spaces("text")).alias("word"))
        .transform(only_words, stop_words)
        .groupBy("group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(word, {n_tracked})").alias("sketch"),
        )
        .groupBy(F.lit(True).alias("all_groups"))
        .agg(
            F.sum("n").alias("n_total"),
            F.expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
        )
        .select(estimates.alias("word", "est_occurrences"), "n_total")
        .filter(F.col("est_occurrences") >= min_share * F.col("n_total"))
    )


def estimate_bin_edges(
    posts: DataFrame, columns: Sequence[str], bin_counts: Sequence[int]
) -> DataFrame:
    """Estimate equal-frequency bin edges for each integer column and bin count.

    Nulls count as 0. One sketch per column is reused for all bin counts.
    """
    edges = [(n_bins, edge_no) for n_bins in bin_counts for edge_no in range(1, n_bins)]
    ranks_sql = ", ".join(f"{edge_no} / {n_bins}" for n_bins, edge_no in edges)
    edge_keys_sql = ", ".join(
        f"({n_bins} AS n_bins, {edge_no} AS edge_no)" for n_bins, edge_no in edges
    )
    quantiles = F.expr(f"kll_sketch_get_quantile_bigint(sketch, array({ranks_sql}))")
    return (
        _with_merge_group(posts.fillna(0, list(columns)))
        .unpivot("group", list(columns), "column_name", "value")
        .groupBy("column_name", "group")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"), F.kll_merge_agg_bigint("sketch").alias("sketch")
        )
        .select(
            "column_name", "n_rows", F.posexplode(quantiles).alias("position", "edge")
        )
        .withColumn("place", F.expr(f"array({edge_keys_sql})[position]"))
        .select("column_name", "place.*", "n_rows", F.col("edge").cast("int"))
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("group", F.spark_partition_id() % _N_MERGE_GROUPS)
