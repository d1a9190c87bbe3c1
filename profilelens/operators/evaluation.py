"""Classifier evaluation. Metrics derive from confusion matrix cells, so rows are scanned once.

Each cell is a row with the grouping keys, `actual`, `predicted` and the count `n_pairs`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelens.functions.measures import safe_divide, to_rounded_percent


def confusion_cells(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `actual` and `predicted` label pairs into confusion matrix cells."""
    return pairs.groupBy(*keys, "actual", "predicted").agg(
        F.count("*").alias("n_pairs")
    )


def judgment_cells(
    judgments: DataFrame, labelled: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build cells comparing the `guess` of distinct judgments with the judged unit's `gender`."""
    joined_df = _join_actual_labels(judgments, labelled, keys, "inner")
    return joined_df.groupBy(*keys, "actual", "predicted").agg(
        F.sum("n_pairs").alias("n_pairs")
    )


def count_correct(
    judgments: DataFrame, labelled: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the total (`n_pairs`) and correct (`n_correct`) pairs of `judgment_cells` per key.

    The outer join reads every judgment even if nothing is labelled, which streaming relies on.
    """
    return (
        _join_actual_labels(judgments, labelled, keys, "left")
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.isnotnull("actual"), F.col("n_pairs"))).alias("n_pairs"),
            F.sum(_correct_pairs()).alias("n_correct"),
        )
        .filter(F.isnotnull("n_pairs"))
    )


def _join_actual_labels(
    judgments: DataFrame, labelled: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join guesses to actual labels, aggregating first because test questions skew the join key."""
    return (
        judgments.filter(F.col("guess").isNotNull())
        .groupBy("unit_id", *keys, F.col("guess").alias("predicted"))
        .agg(F.count("*").alias("n_pairs"))
        .join(
            labelled.select("unit_id", F.col("gender").alias("actual")), "unit_id", how
        )
    )


def _correct_pairs() -> Column:
    return F.when(F.col("actual") == F.col("predicted"), F.col("n_pairs")).otherwise(0)


def class_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 per key and label."""
    by_role = cells.withColumn("n_correct", _correct_pairs()).unpivot(
        [*keys, "n_pairs", "n_correct"], ["actual", "predicted"], "role", "gender"
    )

    def sum_for_role(count_col: str, role: str) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col(count_col)).otherwise(0))

    n_actual, n_predicted, n_correct = map(
        F.col, ("n_actual", "n_predicted", "n_correct")
    )
    counts = by_role.groupBy(*keys, "gender").agg(
        sum_for_role("n_pairs", "actual").alias("n_actual"),
        sum_for_role("n_pairs", "predicted").alias("n_predicted"),
        sum_for_role("n_correct", "actual").alias("n_correct"),
    )
    return counts.withColumns(
        {
            "class_precision": safe_divide(n_correct, n_predicted),
            "class_recall": safe_divide(n_correct, n_actual),
            "f1": safe_divide(2 * n_correct, n_actual + n_predicted),
        }
    )


def overall_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, test error, and support-weighted precision and recall per key.

    Accuracy, precision and recall are also returned as rounded percentages. Weighted recall
    always equals accuracy.
    """
    n_pairs = F.sum("n_actual")
    accuracy = F.sum("n_correct") / n_pairs
    precision = F.sum(F.col("class_precision") * F.col("n_actual")) / n_pairs
    return (
        class_metrics(cells, keys)
        .groupBy(*keys)
        .agg(
            n_pairs.alias("n_pairs"),
            accuracy.alias("accuracy"),
            precision.alias("weighted_precision"),
            accuracy.alias("weighted_recall"),
            (1 - accuracy).alias("test_error"),
            to_rounded_percent(accuracy).alias("accuracy_pct"),
            to_rounded_percent(precision).alias("precision_pct"),
            to_rounded_percent(accuracy).alias("recall_pct"),
        )
    )


def threshold_curves(scores: DataFrame, decimals: int = 6) -> DataFrame:
    """Compute each label's ROC AUC and its counts, precision and recall at each threshold.

    `scores` has each row's `gender` once per `candidate` label, with that label's `probability`.
    Thresholds are inclusive. Probabilities are rounded and aggregated first to bound the window
    size. Labels with no positive or no negative rows are omitted.
    """
    is_positive = F.col("gender") == F.col("candidate")
    counts = scores.groupBy(
        "candidate", F.round("probability", decimals).alias("threshold")
    ).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    label_window = Window.partitionBy("candidate")
    cumulative_window = label_window.orderBy(F.desc("threshold"))
    sums = {
        "true_positives": F.sum("positives").over(cumulative_window),
        "false_positives": F.sum("negatives").over(cumulative_window),
        "n_positive": F.sum("positives").over(label_window),
        "n_negative": F.sum("negatives").over(label_window),
    }
    mann_whitney_u = F.sum(
        F.expr("positives * (n_negative - false_positives + negatives / 2)")
    )
    return (
        counts.withColumns(sums)
        .filter("n_positive > 0 AND n_negative > 0")
        .withColumn(
            "auc",
            mann_whitney_u.over(label_window)
            / F.col("n_positive")
            / F.col("n_negative"),
        )
        .selectExpr(
            "candidate AS gender",
            "threshold",
            *sums,
            "true_positives / (true_positives + false_positives) AS class_precision",
            "true_positives / n_positive AS class_recall",
            "auc",
        )
    )


def majority_vote(predictions: DataFrame, key: str) -> DataFrame:
    """Return `n_posts`, the most frequent `predicted_gender` and its `n_votes` per key.

    Ties go to the first label in code point order. Votes are aggregated before they are compared,
    so a very large account causes no skew.
    """
    votes = predictions.groupBy(key, "predicted_gender").agg(F.count("*").alias("n"))
    majority_label = F.min_by(
        "predicted_gender", F.struct(-F.col("n"), "predicted_gender")
    )
    return votes.groupBy(key).agg(
        F.sum("n").alias("n_posts"),
        majority_label.alias("predicted_gender"),
        F.max("n").alias("n_votes"),
    )
