"""Measure class separability before hashing or binning: words, counts and an interpretable tree."""

from pyspark.sql import DataFrame, SparkSession

from profilelens.models.training import FINAL_FOREST, FINAL_TREE
from profilelens.operators import separation, sketches
from profilelens.operators.features import COUNT_FIELDS
from profilelens.plans.inputs import TRUSTED_SQL, QueryInputs, words_sql


def word_gini_gain(spark: SparkSession, tables: str, n_words: int = 100) -> DataFrame:
    """Rank words by Gini gain on the trusted labels, to help select features and a minimum gain."""
    inputs = QueryInputs(spark, tables)
    return separation.rank_words(inputs.trusted_corpus(), inputs.stop_words(), n_words)


WORD_GINI_GAIN_SQL = f"""
    WITH totals AS (
        SELECT gender, count(*) AS total, sum(count(*)) OVER () AS n_all,
               sum(count(*) ** 2) OVER () AS squares
        FROM {TRUSTED_SQL} GROUP BY gender),
    holding AS (
        SELECT word, gender, count(DISTINCT unit_id) AS n
        FROM {words_sql(TRUSTED_SQL)} GROUP BY ALL),
    gains AS (
        SELECT word, sum(n)::BIGINT AS df,
               (sum(n * n) / df + (squares + sum(n * n - 2 * n * total)) / nullif(n_all - df, 0)
                - squares / n_all) / n_all AS gain,
               first(gender ORDER BY n DESC, gender) AS top_gender
        FROM holding JOIN totals USING (gender) GROUP BY word, n_all, squares)
    SELECT (row_number() OVER (ORDER BY round(gain, 12) DESC, word))::INT AS word_rank, *
    FROM gains WHERE gain > 1e-9 QUALIFY word_rank <= 100"""


def word_presence_tree(
    spark: SparkSession, tables: str, max_depth: int = 5
) -> DataFrame:
    """Train an interpretable decision tree on word presence instead of hashed buckets."""
    inputs = QueryInputs(spark, tables)
    return separation.grow_word_tree(
        inputs.trusted_corpus(), inputs.stop_words(), max_depth
    )


def best_count_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Find the exact best split threshold for each count feature to measure loss from binning."""
    return separation.find_best_thresholds(
        QueryInputs(spark, tables).trusted(), COUNT_FIELDS
    )


def approx_bin_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate equal-frequency bin edges of both count features for the final tree and forest."""
    bin_counts = [FINAL_TREE.max_bins, FINAL_FOREST.max_bins]
    edges = sketches.estimate_bin_edges(
        QueryInputs(spark, tables).trusted(), COUNT_FIELDS, bin_counts
    )
    return edges.withColumnRenamed("n_rows", "n_trusted")
