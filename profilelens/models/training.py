"""Build training examples from labelled posts and train tree-based models on them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.functions.vectors import max_vector_value
from profilelens.limits import MAX_TRAINING_ROWS
from profilelens.operators.features import Featurizer, Vectorizer, select_slots
from profilelens.operators.labels import (
    sort_by_frequency,
    class_counts,
    index_to_class,
    class_to_index,
)
from profilelens.operators.splits import (
    TRAIN,
    sample_rows_by_hash,
    hold_out_fold,
    filter_train_rows,
)
from profilelens.workspace import materialize

SparkModel = DecisionTreeClassificationModel | RandomForestClassificationModel

EXAMPLE_KEYS = ("unit_id", "gender", "side")
_INPUTS_COLUMN = "model_inputs"

# During training, Spark ML stores every slot of every row as an int, even for sparse vectors.
_BYTES_PER_SLOT = 4
_MAX_BYTES_PER_CORE = 512 << 20
# Merging one more task's histograms costs about as much as scanning this many rows.
_ROWS_PER_MERGE = 1_000
# Each concurrent fit also keeps its partial trees and their histograms in memory.
_MAX_CONCURRENT_FITS = 4


@dataclass(frozen=True)
class Learner:
    """Hyperparameters for a Gini decision tree, or for a random forest if `n_trees` > 1."""

    n_trees: int = 1
    max_depth: int = 5
    max_bins: int = 32
    min_gain: float = 0.0
    seed: int = 0

    @property
    def kind(self) -> str:
        """The model type, either "tree" or "forest"."""
        return "tree" if self.n_trees == 1 else "forest"

    def estimator(self) -> DecisionTreeClassifier | RandomForestClassifier:
        """Build the Spark ML estimator. A forest samples sqrt(n) of the n features per split."""
        params = {
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "minInfoGain": self.min_gain,
            "seed": self.seed,
        }
        if self.kind == "tree":
            return DecisionTreeClassifier(**params)
        # Cache each row's node IDs to avoid sending the forest to the executors on every pass.
        return RandomForestClassifier(
            numTrees=self.n_trees, cacheNodeIds=True, **params
        )


HYPERPARAMETER_NAMES = tuple(field.name for field in fields(Learner))

# Hyperparameters selected by tuning.
FINAL_TREE = Learner(max_depth=12, max_bins=6)
FINAL_FOREST = Learner(n_trees=30, max_depth=30)


@dataclass(frozen=True)
class Model:
    """A fitted tree or forest, with its class labels and input feature slots."""

    trees: SparkModel
    classes: Sequence[str]
    slots: Sequence[int]

    @property
    def n_nodes(self) -> int:
        """The total number of nodes across all trees."""
        is_forest = isinstance(self.trees, RandomForestClassificationModel)
        return self.trees.totalNumNodes if is_forest else self.trees.numNodes

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_gender` and its `probability` to a DataFrame with `features`."""
        return self.trees.transform(
            select_slots(df, self.slots, _INPUTS_COLUMN)
        ).select(
            *df.columns,
            index_to_class(F.col("prediction"), self.classes).alias("predicted_gender"),
            max_vector_value(F.col("probability")).alias("probability"),
        )

    def class_probabilities(self, df: DataFrame) -> DataFrame:
        """Score `features` and explode to one row per `candidate` class with its `probability`."""
        probabilities = F.slice(
            vector_to_array(F.col("probability")), 1, len(self.classes)
        )
        return (
            self.trees.transform(select_slots(df, self.slots, _INPUTS_COLUMN))
            .select(
                *df.columns,
                F.posexplode(probabilities).alias("candidate", "probability"),
            )
            .withColumn("candidate", index_to_class(F.col("candidate"), self.classes))
        )

    def find_leaf(self, df: DataFrame) -> DataFrame:
        """Add the index of the `leaf` that each row reaches in a single decision tree."""
        inputs = select_slots(df, self.slots, _INPUTS_COLUMN)
        predictions = self.trees.transform(inputs, {self.trees.leafCol: "leaf"})
        return predictions.select(*df.columns, F.col("leaf").cast("int"))


@dataclass(frozen=True)
class TrainingSet:
    """Examples prepared for Spark ML. `n_rows` is the training row count before sampling.

    `classes` lists the labels in index order. `offered` holds the candidate feature slots, and
    `used` holds those that are non-zero in at least one post.
    """

    rows: DataFrame
    n_rows: int
    classes: Sequence[str]
    offered: Sequence[int]
    used: Sequence[int]

    def fit(self, learner: Learner) -> Model:
        """Train a decision tree or a random forest."""
        # Unused slots only slow down a single tree, but they affect a forest's feature sampling.
        slots = self.used if learner.kind == "tree" else self.offered
        estimator = learner.estimator().setFeaturesCol(_INPUTS_COLUMN)
        return Model(
            estimator.fit(select_slots(self.rows, slots, _INPUTS_COLUMN)),
            self.classes,
            slots,
        )


@dataclass(frozen=True)
class Examples:
    """Materialized `rows` of `unit_id`, `gender`, `side` and `features`, and their featurizer."""

    rows: DataFrame
    featurizer: Featurizer

    @classmethod
    def of(
        cls, posts: DataFrame, vectorizer: Vectorizer, idf_from_training=False
    ) -> "Examples":
        """Featurize labelled posts with unique `unit_id`s, processing the text only once.

        Without a `side` column, all posts go to the training split. Document frequencies come
        from both splits, or only from the training split if `idf_from_training` is set.
        """
        if "side" not in posts.columns:
            posts = posts.withColumn("side", F.lit(TRAIN))
        term_counts = materialize(vectorizer.count(posts, EXAMPLE_KEYS))
        return cls.from_counts(term_counts, vectorizer, idf_from_training)

    @classmethod
    def from_counts(
        cls, term_counts: DataFrame, vectorizer: Vectorizer, idf_from_training=False
    ) -> "Examples":
        """Like `of`, but start from the already materialized output of `Vectorizer.count`."""
        featurizer = vectorizer.fit_idf(
            filter_train_rows(term_counts) if idf_from_training else term_counts
        )
        return cls(featurizer.weigh(term_counts), featurizer)

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits whose training data the cluster can hold in memory."""
        spark = self.rows.sparkSession
        memory_budget = spark.sparkContext.defaultParallelism * _MAX_BYTES_PER_CORE
        n_rows = min(filter_train_rows(self.rows).count(), MAX_TRAINING_ROWS.of(spark))
        n_bytes = n_rows * self.featurizer.vectorizer.size * _BYTES_PER_SLOT
        return min(max(memory_budget // max(n_bytes, 1), 1), _MAX_CONCURRENT_FITS)

    def holding_out(self, fold: int, n_folds: int) -> "Examples":
        """Return the same examples with `fold` (1 to `n_folds`) held out as the test split."""
        return replace(self, rows=hold_out_fold(self.rows, fold, n_folds))

    def training_set(
        self, only_fields: Sequence[str] = (), max_training_rows: int | None = None
    ) -> TrainingSet:
        """Prepare the training split with all or selected fields, indexing labels by frequency.

        Models train on at most `max_training_rows` rows (default `MAX_TRAINING_ROWS`), sampled
        by a hash of their IDs. Labels, frequencies, counts and predictions cover all rows.

        Spark ML samples by row position. Partitioning and sort order here depend only on the IDs,
        so the same examples give the same model regardless of file layout, cluster or retries.
        """
        train_df = filter_train_rows(self.rows)
        counts = class_counts(train_df)
        if not counts:
            raise ValueError("there are no labelled rows to learn from")
        classes = sort_by_frequency(counts)
        field_slots = self.featurizer.vectorizer.slots
        candidate_slots = sorted(
            slot for field in only_fields or field_slots for slot in field_slots[field]
        )
        used_slots = [
            slot for slot in candidate_slots if self.featurizer.df[slot]
        ] or candidate_slots
        n_rows = sum(counts.values())
        n_sampled = min(
            n_rows, max_training_rows or MAX_TRAINING_ROWS.of(train_df.sparkSession)
        )
        if n_sampled < n_rows:
            train_df = sample_rows_by_hash(train_df, n_sampled)

        # Declaring the number of classes saves a pass over the data. Spark ML needs at least two.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}
        }
        label = (
            class_to_index(classes)
            .cast("double")
            .alias("label", metadata=label_metadata)
        )
        prepared_df = materialize(
            train_df.select("unit_id", label, "features")
            .repartition(_partition_count(n_sampled, len(candidate_slots)), "unit_id")
            .sortWithinPartitions("unit_id")
        )
        return TrainingSet(prepared_df, n_rows, classes, candidate_slots, used_slots)


def _partition_count(n_rows: int, n_slots: int) -> int:
    """Choose a power of two that balances scan and merge costs and fits partitions in memory."""
    n_for_cost = math.sqrt(n_rows / _ROWS_PER_MERGE)
    n_for_memory = n_rows * n_slots * _BYTES_PER_SLOT / _MAX_BYTES_PER_CORE
    return 2 ** math.ceil(math.log2(max(n_for_cost, n_for_memory, 2)))
