"""End-to-end pipeline from raw posts to predicted labels, which can be saved and reloaded."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from profilelens.models.training import Examples, Learner, Model
from profilelens.operators.features import Featurizer, Vectorizer
from profilelens.operators.terms import TermRecipe
from profilelens.operators.trust import has_text_fields
from profilelens.sources.files import exists, write_text_atomically, read_text
from profilelens.sources.tables import create_small_dataframe

_MANIFEST = "classifier.json"
_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (DecisionTreeClassificationModel, RandomForestClassificationModel)
}


@dataclass(frozen=True)
class Classifier:
    """A model together with the stop words and document frequencies that it was trained with."""

    featurizer: Featurizer
    model: Model

    @classmethod
    def train(
        cls, posts: DataFrame, vectorizer: Vectorizer, learner: Learner
    ) -> "Classifier":
        """Train a `gender` classifier on all of the given posts."""
        examples = Examples.of(posts, vectorizer)
        return cls(examples.featurizer, examples.training_set().fit(learner))

    def predict(self, posts: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Score the posts that have both text fields.

        Returns `passthrough_cols`, `predicted_gender` and `probability`. No shuffle is needed, and
        `posts` may be a streaming DataFrame.
        """
        features_df = self.featurizer.transform(
            posts.filter(has_text_fields()), passthrough_cols
        )
        return self.model.predict(features_df).drop("features")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's `slot`, `field` and `importance` (normalized impurity decrease)."""
        importances = self.model.trees.featureImportances.toArray().tolist()
        importance_by_slot = dict(zip(self.model.slots, importances))
        rows = [
            (slot, field, importance_by_slot.get(slot, 0.0))
            for field, slots in self.featurizer.vectorizer.slots.items()
            for slot in slots
        ]
        return create_small_dataframe(
            spark, rows, "slot int, field string, importance double"
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a fully saved classifier."""
        return exists(spark, f"{path}/{_MANIFEST}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a directory that does not already contain a classifier.

        The manifest is written last and points to the model directory, so an interrupted save is
        never committed and is safe to retry.
        """
        if self.is_saved(spark, path):
            raise FileExistsError(f"{path} already holds a classifier")
        manifest = {
            "type": type(self.model.trees).__name__,
            "trees": f"trees-{uuid.uuid4().hex}",
            "classes": self.model.classes,
            "slots": self.model.slots,
            "featurizer": asdict(self.featurizer),
        }
        self.model.trees.save(f"{path}/{manifest['trees']}")
        write_text_atomically(spark, f"{path}/{_MANIFEST}", json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by `save`, without refitting."""
        manifest = json.loads(read_text(spark, f"{path}/{_MANIFEST}"))
        tree_model = _MODEL_TYPES[manifest["type"]].load(f"{path}/{manifest['trees']}")
        featurizer_state = manifest["featurizer"]
        vectorizer_config = featurizer_state["vectorizer"]
        extractor = TermRecipe(**vectorizer_config["recipe"])
        vectorizer = Vectorizer(
            vectorizer_config["fields"], vectorizer_config["n_buckets"], extractor
        )
        featurizer = Featurizer(
            vectorizer, featurizer_state["n_docs"], featurizer_state["df"]
        )
        return cls(
            featurizer, Model(tree_model, manifest["classes"], manifest["slots"])
        )
