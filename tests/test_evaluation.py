import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from profilelens.operators.evaluation import (
    confusion_cells,
    majority_vote,
    overall_metrics,
)
from profilelens.sources.tables import create_small_dataframe
from tests.support import assert_rows


def test_metrics_match_hand_computed_values(spark):
    pairs = [(0, 0), (0, 1), (1, 1), (2, 1), (2, 2), (0, 2), (0, 0)]
    confusion_df = confusion_cells(
        create_small_dataframe(spark, pairs, "predicted int, actual int"), []
    )
    assert_rows(
        overall_metrics(confusion_df, []), [(7, 4 / 7, 5 / 7, 4 / 7, 3 / 7, 57, 71, 57)]
    )


def test_metrics_match_spark_ml_evaluator(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(4), rng.randrange(1, 6)) for _ in range(500)]
    predictions_df = create_small_dataframe(
        spark, pairs, "actual double, predicted double"
    )
    metrics = overall_metrics(confusion_cells(predictions_df, []), []).first()
    evaluator = MulticlassClassificationEvaluator(
        labelCol="actual", predictionCol="predicted"
    )
    for value, metric_name in zip(
        metrics[1:4], ("accuracy", "weightedPrecision", "weightedRecall")
    ):
        assert value == pytest.approx(
            evaluator.setMetricName(metric_name).evaluate(predictions_df)
        )


def test_percentages_round_half_up(spark):
    cells = [
        cell for n in range(201) for cell in ((n, "a", "a", n), (n, "a", "b", 200 - n))
    ]
    confusion_df = create_small_dataframe(
        spark, cells, "n int, actual string, predicted string, n_pairs bigint"
    )
    percentages_df = overall_metrics(confusion_df, ["n"]).select("n", "accuracy_pct")
    assert_rows(percentages_df, [(n, (n + 1) // 2) for n in range(201)])


def test_majority_vote_breaks_ties_alphabetically(spark):
    votes = [
        ("x", "male"),
        ("x", "female"),
        ("y", "male"),
        ("y", "male"),
        ("y", "brand"),
    ]
    votes_df = create_small_dataframe(
        spark, votes, "name string, predicted_gender string"
    )
    assert_rows(
        majority_vote(votes_df, "name"), [("x", 2, "female", 1), ("y", 3, "male", 2)]
    )
