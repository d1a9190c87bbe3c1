"""Find the words and counts that best separate labels by exact Gini gain, without hashing or bins.

Posts are counted per candidate split and label, so any number of labels is supported. Candidates
are computed by plain aggregation, and only the best splits are collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelens.functions.measures import exact_product, gini_gain
from profilelens.functions.quoting import sql_string
from profilelens.operators.distribution import join_counts, with_join_hint, running
from profilelens.operators.vocabulary import (
    only_words,
    split_on_spaces,
    explode_distinct_tokens,
    extract_words,
)
from profilelens.sources.tables import create_small_dataframe
from profilelens.workspace import materialize

# Gains within `TIE_TOLERANCE` count as equal, and those up to `NEGLIGIBLE_GAIN` are not reported.
TIE_DECIMALS = 12
TIE_TOLERANCE = 10.0**-TIE_DECIMALS
NEGLIGIBLE_GAIN = 1e-9

# Partitions 32-bit counts into at most 65,536 blocks of at most 65,536 distinct values.
_BLOCK_BITS = 16


def rank_words(posts: DataFrame, stop_words: Sequence[str], n_words: int) -> DataFrame:
    """Return the top words by Gini gain, each with the majority label of posts containing it."""
    tokens = posts.select(
        "gender", explode_distinct_tokens(split_on_spaces("text")).alias("word")
    )
    counts = _count_words(
        only_words(tokens, stop_words).withColumn("node_id", F.lit(1))
    )
    order = [F.round("gain", TIE_DECIMALS).desc(), F.col("word")]
    return (
        _score_word_splits(counts, n_nodes=1)
        .filter(F.col("gain") > NEGLIGIBLE_GAIN)
        .orderBy(*order)
        .limit(n_words)
        .select(
            F.row_number().over(Window.orderBy(*order)).alias("word_rank"),
            "word",
            F.col("n_side").alias("df"),
            "gain",
            "top_gender",
        )
    )


def find_best_thresholds(posts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the highest-gain `value <= threshold` split per integer column. Nulls count as 0."""
    counts = materialize(
        posts.fillna(0, list(columns))
        .unpivot("gender", list(columns), "column_name", "threshold")
        .groupBy("column_name", "threshold", "gender")
        .agg(F.count("*").alias("n"))
        .withColumn("block", F.shiftright("threshold", _BLOCK_BITS))
    )
    first_column_counts = counts.filter(F.col("column_name") == columns[0])
    label_totals = materialize(
        first_column_counts.groupBy("gender").agg(F.sum("n").alias("total"))
    )
    n_total, total_squares = label_totals.agg(*_total_aggregates("total")).first()

    # Each value contributes to the sums of all thresholds at or above it. Its contribution to a
    # label's squared count depends on how many of that label's posts have a lower value.
    ordering = {"block": "block", "order": ["threshold"]}
    with_totals = join_counts(counts, label_totals, "gender", "total")
    increments = materialize(
        running(
            with_totals,
            F.sum,
            {"so_far": F.col("n")},
            ["column_name", "gender"],
            **ordering,
        )
        .groupBy("column_name", "block", "threshold")
        .agg(*_split_aggregates(2 * F.col("so_far") - F.col("n")))
    )
    sums = {name: F.col(name) for name in ("n_side", "side_squares", "products")}
    candidates = (
        running(increments, F.sum, sums, ["column_name"], **ordering)
        .withColumn("n_total", F.lit(n_total).cast("bigint"))
        .withColumn("total_squares", F.lit(total_squares).cast("decimal(38,0)"))
        .withColumn("gain", gini_gain())
    )
    return _select_best_splits(
        candidates, "column_name", "threshold", NEGLIGIBLE_GAIN
    ).selectExpr(
        "column_name",
        "threshold",
        "n_side AS n_low",
        "n_total - n_side AS n_high",
        "gain",
    )


def grow_word_tree(
    posts: DataFrame, stop_words: Sequence[str], max_depth: int
) -> DataFrame:
    """Build a decision tree that splits on word presence, and return its nodes.

    Node 1 is the root. Posts without node n's `split_word` are routed to node 2n, the others to
    node 2n + 1. Each level takes one pass over the posts, which are never shuffled.
    """
    words = F.array_distinct(extract_words("text", stop_words)).alias("words")
    word_sets = materialize(posts.select("gender", words))
    nodes, splits = [], {}
    for depth in range(max_depth + 1):
        candidate_words = (
            F.col("words") if depth < max_depth else F.slice("words", 1, 0)
        )
        counts = _count_words(
            word_sets.withColumn(
                "node_id", F.expr(_node_routing_sql(splits)).cast("bigint")
            )
            .filter(F.col("node_id") >= 1 << depth)
            .select(
                "node_id",
                "gender",
                explode_distinct_tokens(candidate_words).alias("word"),
            )
        )
        level_stats = (
            counts.filter(F.isnull("word"))
            .groupBy("node_id")
            .agg(F.sum("n"), _majority_gender())
        )
        nodes += [(node_id, depth, *stats) for node_id, *stats in level_stats.collect()]
        if depth == max_depth:
            break
        best_splits = _select_best_splits(
            _score_word_splits(counts, len(nodes)), "node_id", "word", TIE_TOLERANCE
        )
        if not (new_splits := best_splits.select("node_id", "word").collect()):
            break
        splits.update(new_splits)

    rows = [(*node, splits.get(node[0])) for node in sorted(nodes)]
    schema = (
        "node_id bigint, depth int, n_rows bigint, top_gender string, split_word string"
    )
    return create_small_dataframe(posts.sparkSession, rows, schema)


def _node_routing_sql(splits: Mapping[int, str], node_id: int = 1) -> str:
    if node_id not in splits:
        return str(node_id)
    present_sql = _node_routing_sql(splits, 2 * node_id + 1)
    absent_sql = _node_routing_sql(splits, 2 * node_id)
    return f"if(array_contains(words, {sql_string(splits[node_id])}), {present_sql}, {absent_sql})"


def _count_words(tokens: DataFrame) -> DataFrame:
    """Count posts as `n` per `node_id`, `word` and `gender`. A null word counts all posts."""
    return materialize(
        tokens.groupBy("node_id", "word", "gender").agg(F.count("*").alias("n"))
    )


def _score_word_splits(counts: DataFrame, n_nodes: int) -> DataFrame:
    """Compute the matching post count `n_side`, `top_gender` and `gain` per node and word."""
    counts = counts.withColumn("label", F.concat_ws(" ", "node_id", "gender"))
    post_counts = counts.filter(F.isnull("word"))
    label_totals = post_counts.select("label", F.col("n").alias("total"))
    node_totals = with_join_hint(
        post_counts.groupBy("node_id").agg(*_total_aggregates("n")),
        n_nodes,
        bytes_per_row=32,
    )
    return (
        join_counts(counts.filter(F.isnotnull("word")), label_totals, "label", "total")
        .groupBy("node_id", "word")
        .agg(*_split_aggregates(F.col("n")), _majority_gender())
        .join(node_totals, "node_id")
        .withColumn("gain", gini_gain())
    )


def _total_aggregates(count_col: str) -> list[Column]:
    squares = exact_product(count_col, count_col)
    return [F.sum(count_col).alias("n_total"), F.sum(squares).alias("total_squares")]


def _split_aggregates(square_per_post: Column) -> list[Column]:
    """Build the `gini_gain` aggregates over rows with a post count `n` and a label `total`."""
    return [
        F.sum("n").alias("n_side"),
        F.sum(exact_product("n", square_per_post)).alias("side_squares"),
        F.sum(exact_product("n", "total")).alias("products"),
    ]


def _majority_gender() -> Column:
    return F.min_by("gender", F.struct(-F.col("n"), "gender")).alias("top_gender")


def _select_best_splits(
    candidates: DataFrame, key: str, split_col: str, min_gain: float
) -> DataFrame:
    """Select the best split for each key whose top gain exceeds `min_gain`.

    Ties go to the smallest `split_col`. With gains bucketed into bands of width `TIE_TOLERANCE`,
    all ties fall in the top two non-empty bands. Each task drops its other bands before the
    shuffle, so few candidates reach any one partition.
    """
    key_window = Window.partitionBy(key)
    band = F.dense_rank().over(
        key_window.orderBy(F.floor(F.col("gain") / TIE_TOLERANCE).desc())
    )
    return (
        candidates.withColumn("band", band)
        .filter("band <= 2")
        .withColumn("top", F.max("gain").over(key_window))
        .filter(
            (F.col("top") > min_gain) & (F.col("gain") >= F.col("top") - TIE_TOLERANCE)
        )
        .withColumn("rank", F.row_number().over(key_window.orderBy(split_col)))
        .filter("rank = 1")
    )
