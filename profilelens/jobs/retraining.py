"""Retrain on corrected labels and serve the better-performing model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.jobs.label_table import LabelTable
from profilelens.models.classifier import Classifier
from profilelens.models.registry import ModelRegistry
from profilelens.models.training import EXAMPLE_KEYS, Examples, Learner
from profilelens.operators.features import Vectorizer
from profilelens.operators.splits import (
    filter_test_rows,
    filter_train_rows,
    assign_train_test_split,
)
from profilelens.operators.trust import trusted
from profilelens.sources.tables import create_small_dataframe
from profilelens.workspace import materialize, store

_PREDICTION_COLUMNS = ("old_prediction", "new_prediction")
_SCHEMA = """
    unit_id bigint, gender string, side string, old_prediction string, new_prediction string,
    promoted boolean"""


def retrain(
    posts: DataFrame,
    labels: LabelTable,
    vectorizer: Vectorizer,
    learner: Learner,
    registry: ModelRegistry,
) -> DataFrame:
    """Return old and new model predictions for each post whose current label is trusted.

    The old model is trained on the posts' original labels and the new one on `labels`. The
    train/test split depends only on the post id, so neither model is trained on a test post. Both
    are registered, and the new one is `promoted` to serving only if its test accuracy is higher.
    """
    relabelled = posts.drop("gender", "gender_confidence").join(
        labels.read(), "unit_id"
    )
    term_counts = materialize(
        vectorizer.count(assign_train_test_split(trusted(relabelled)), EXAMPLE_KEYS)
    )
    if term_counts.isEmpty():
        return create_small_dataframe(posts.sparkSession, [], _SCHEMA)
    examples = Examples.from_counts(term_counts, vectorizer, idf_from_training=True)
    old_model = Classifier.train(
        filter_train_rows(assign_train_test_split(trusted(posts))), vectorizer, learner
    )
    new_model = Classifier(examples.featurizer, examples.training_set().fit(learner))

    df = term_counts
    for name, classifier in zip(_PREDICTION_COLUMNS, (old_model, new_model)):
        weighted = classifier.featurizer.weigh(df.withColumn("counts", F.col("tf")))
        scored = classifier.model.predict(weighted).drop("features", "probability")
        df = scored.withColumnsRenamed({"counts": "tf", "predicted_gender": name})
    predictions = store(df.drop("tf"))

    correct_counts = [
        F.count_if(F.col(name) == F.col("gender")) for name in _PREDICTION_COLUMNS
    ]
    old_correct, new_correct = (
        filter_test_rows(predictions).agg(*correct_counts).first()
    )
    old_version = registry.add(old_model)
    new_version = registry.add(new_model)
    registry.serve(new_version if new_correct > old_correct else old_version)
    return predictions.withColumn("promoted", F.lit(new_correct > old_correct))
