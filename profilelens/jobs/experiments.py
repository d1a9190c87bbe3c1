"""Two end-to-end experiments, from the CSV export to evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.jobs.intake import Intake
from profilelens.jobs.reporting import log_summary
from profilelens.models.training import FINAL_FOREST, FINAL_TREE, Examples, Learner
from profilelens.models.tuning import run_trials, sweep
from profilelens.operators.evaluation import confusion_cells, overall_metrics
from profilelens.operators.features import Vectorizer
from profilelens.operators.splits import assign_train_test_split
from profilelens.sources.export import MODEL_COLUMNS
from profilelens.workspace import materialize

MERGED_TEXT_LEARNERS = (
    *(Learner(n_trees=n_trees) for n_trees in range(10, 101, 10)),
    *(Learner(max_depth=depth) for depth in range(5, 31, 5)),
)


def sweep_merged_text(
    spark: SparkSession,
    csv_path: str,
    stop_words: Sequence[str],
    learners: Sequence[Learner] = MERGED_TEXT_LEARNERS,
) -> DataFrame:
    """Return test metrics for forests and trees trained on merged text hashed into 100 buckets.

    Records with the wrong field count are kept. Nothing is fitted on the test set.
    """
    intake = Intake.read(spark, csv_path)
    posts_df = assign_train_test_split(intake.numbered())
    examples = Examples.of(
        posts_df, Vectorizer.merged(stop_words), idf_from_training=True
    )
    return sweep(examples, learners, test_only=True).select(
        "model",
        "n_trees",
        "max_depth",
        F.lit(intake.n_read).cast("bigint").alias("n_read"),
        "n_trusted",
        "n_train",
        "n_test",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "test_error",
        "accuracy_pct",
    )


def train_on_fields(
    spark: SparkSession,
    csv_path: str,
    stop_words: Sequence[str],
    tree: Learner = FINAL_TREE,
    forest: Learner = FINAL_FOREST,
) -> DataFrame:
    """Return train and test confusion matrices and metrics for a per-field tree and forest.

    Records with the wrong field count are dropped. The metrics are also logged as percentages.
    """
    intake = Intake.read(spark, csv_path, drop_malformed=True, columns=MODEL_COLUMNS)
    examples = Examples.of(
        assign_train_test_split(intake.numbered()), Vectorizer.per_field(stop_words)
    )
    predictions_df = predict_train_and_test(examples, tree=tree, forest=forest).unpivot(
        ["side", F.col("gender").alias("actual")],
        ["tree", "forest"],
        "model",
        "predicted",
    )
    keys = ["model", "side"]
    confusion_df = materialize(confusion_cells(predictions_df, keys))
    metrics_df = overall_metrics(confusion_df, keys).drop("n_pairs")
    log_summary(
        "Scores in percent",
        metrics_df.select(*keys, "accuracy_pct", "precision_pct", "recall_pct"),
    )
    return confusion_df.join(metrics_df, keys).select(
        *keys,
        "actual",
        "predicted",
        F.col("n_pairs").alias("n_rows"),
        F.lit(examples.featurizer.n_docs).cast("bigint").alias("n_trusted"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
    )


def predict_train_and_test(examples: Examples, **learners: Learner) -> DataFrame:
    """Fit each learner on the training set and add a prediction column named after it."""
    df = examples.rows
    if not examples.featurizer.n_docs and df.isEmpty():
        return df.drop("features").withColumns(dict.fromkeys(learners, F.col("gender")))
    training_set = examples.training_set()
    for name, model in zip(
        learners, run_trials(examples, training_set.fit, learners.values())
    ):
        df = (
            model.predict(df)
            .withColumnRenamed("predicted_gender", name)
            .drop("probability")
        )
    return df.drop("features")
