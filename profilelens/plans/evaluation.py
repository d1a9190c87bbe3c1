"""Evaluate predictions against trusted labels, treating each annotator panel as a classifier."""

from pyspark.sql import DataFrame, SparkSession

from profilelens.operators import evaluation
from profilelens.plans.inputs import TRUSTED_SQL, QueryInputs


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count each pair of actual and predicted labels per panel."""
    inputs = QueryInputs(spark, tables)
    judgments = inputs.table("judgments").drop("judged_at").distinct()
    return evaluation.judgment_cells(judgments, inputs.trusted(), ["panel"])


PAIRS_SQL = f"""(
    SELECT panel, judged_at, gender AS actual, guess AS predicted
    FROM (SELECT DISTINCT * FROM judgments WHERE guess IS NOT NULL)
    JOIN {TRUSTED_SQL} USING (unit_id))"""
CONFUSION_MATRIX_SQL = f"""
    SELECT panel, actual, predicted, count(*) AS n_pairs FROM {PAIRS_SQL} GROUP BY ALL"""


def per_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision, recall and F1 per panel and label to identify misclassified classes."""
    return evaluation.class_metrics(confusion_matrix(spark, tables), ["panel"])


PER_CLASS_METRICS_SQL = f"""
    SELECT panel, gender, count(*) FILTER (actual = gender) AS n_actual,
           count(*) FILTER (predicted = gender) AS n_predicted,
           count(*) FILTER (actual = predicted) AS n_correct,
           if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
           if(n_actual = 0, 0, n_correct / n_actual) AS class_recall,
           2 * n_correct / (n_actual + n_predicted) AS f1
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS gender FROM {PAIRS_SQL})
    GROUP BY panel, gender"""


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each panel's accuracy, weighted precision and recall (also in %), and test error."""
    return evaluation.overall_metrics(confusion_matrix(spark, tables), ["panel"])


CLASSIFICATION_METRICS_SQL = f"""
    SELECT panel, sum(n_actual)::BIGINT AS n_pairs, sum(n_correct) / n_pairs AS accuracy,
           sum(class_precision * n_actual) / n_pairs AS weighted_precision,
           sum(class_recall * n_actual) / n_pairs AS weighted_recall, 1 - accuracy AS test_error,
           ((200 * sum(n_correct) + n_pairs) // (2 * n_pairs))::INT AS accuracy_pct,
           floor(100 * weighted_precision + 0.5 + 1e-12)::INT AS precision_pct,
           accuracy_pct AS recall_pct
    FROM ({PER_CLASS_METRICS_SQL}) GROUP BY panel"""
