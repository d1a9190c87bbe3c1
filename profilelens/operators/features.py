"""Convert term lists to hashed TF-IDF feature vectors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.functions.vectors import with_size_metadata, vector_entries
from profilelens.operators.terms import MERGED_FIELD, TermRecipe
from profilelens.sources.tables import create_small_dataframe

COUNT_FIELDS = ("retweet_count", "fav_number")

# The two standard layouts: one narrow block for the merged text, or a wide block per text field
# with the count fields positioned as in `FIELD_ORDER`.
MERGED_BUCKETS = 100
FIELD_BUCKETS = 1000
FIELD_ORDER = ("text", "description", "retweet_count", "emoticon", "fav_number")

# Sentinel slot under which `slot_frequencies` reports the total row count.
ROW_COUNT_SLOT = -1


@dataclass(frozen=True)
class Vectorizer:
    """Concatenates fields into a vector: `n_buckets` slots per text field, one per count field."""

    fields: Sequence[str]
    n_buckets: int
    recipe: TermRecipe

    @classmethod
    def per_field(
        cls, stop_words: Sequence[str], fields=FIELD_ORDER, **options
    ) -> "Vectorizer":
        """Create the wide layout (3002 slots by default), passing `options` to `TermRecipe`."""
        return cls(fields, FIELD_BUCKETS, TermRecipe(stop_words, **options))

    @classmethod
    def merged(
        cls, stop_words: Sequence[str], stem_first=True, **options
    ) -> "Vectorizer":
        """Create the narrow layout (100 slots), passing `options` to `TermRecipe`."""
        return cls(
            (MERGED_FIELD,),
            MERGED_BUCKETS,
            TermRecipe(stop_words, stem_first, **options),
        )

    @property
    def slots(self) -> dict[str, range]:
        """The slot range of each field."""
        slots, start = {}, 0
        for field in self.fields:
            slots[field] = range(
                start, start + (1 if field in COUNT_FIELDS else self.n_buckets)
            )
            start = slots[field].stop
        return slots

    @property
    def text_fields(self) -> list[str]:
        """The fields whose terms are hashed."""
        return [field for field in self.fields if field not in COUNT_FIELDS]

    @property
    def size(self) -> int:
        """The total number of slots."""
        return self.slots[self.fields[-1]].stop

    def count(self, posts: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return `keep_cols` and the term frequency vector `tf`. Null count fields become 0."""
        inputs = posts.select(
            *keep_cols, *(self._input(field) for field in self.fields)
        )
        for field in self.text_fields:
            inputs = _hash_terms(
                inputs, f"{field}_terms", f"{field}_block", self.n_buckets
            )
        block_cols = [f"{field}_block" for field in self.fields]
        if len(block_cols) == len(self.text_fields) == 1:
            return inputs.select(*keep_cols, F.col(block_cols[0]).alias("tf"))
        inputs = VectorAssembler(inputCols=block_cols, outputCol="tf").transform(inputs)
        return inputs.select(*keep_cols, with_size_metadata("tf", self.size))

    def fit_idf(self, term_counts: DataFrame) -> "Featurizer":
        """Compute document frequencies for all fields in one pass over the output of `count`."""
        freq_by_slot = dict(slot_frequencies(term_counts).collect())
        doc_freqs = [freq_by_slot.get(slot, 0) for slot in range(self.size)]
        return Featurizer(self, freq_by_slot.get(ROW_COUNT_SLOT, 0), doc_freqs)

    def _input(self, field: str) -> Column:
        if field in COUNT_FIELDS:
            return F.coalesce(field, F.lit(0)).alias(f"{field}_block")
        return self.recipe.terms(field).alias(f"{field}_terms")


@dataclass(frozen=True)
class Featurizer:
    """A vectorizer with fixed per-slot document frequencies `df`, fitted on `n_docs` rows."""

    vectorizer: Vectorizer
    n_docs: int
    df: Sequence[int]

    @property
    def weights(self) -> list[float]:
        """The weight of each slot: its inverse document frequency, or 1 for a count field."""
        return [
            (
                1.0
                if field in COUNT_FIELDS
                else math.log((self.n_docs + 1) / (self.df[slot] + 1))
            )
            for field, slots in self.vectorizer.slots.items()
            for slot in slots
        ]

    def frequency_table(self, spark: SparkSession) -> DataFrame:
        """Return the `df` and `idf` of each `field` and `bucket`."""
        weights = self.weights
        rows = [
            (field, bucket, self.df[slot], weights[slot])
            for field, slots in self.vectorizer.slots.items()
            for bucket, slot in enumerate(slots)
        ]
        return create_small_dataframe(
            spark, rows, "field string, bucket int, df bigint, idf double"
        )

    def weigh(self, term_counts: DataFrame) -> DataFrame:
        """Replace the `tf` vector with the IDF-weighted `features` vector."""
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.weights), inputCol="tf", outputCol="features"
        )
        weighted = scaler.transform(term_counts).drop("tf")
        return weighted.select(
            *weighted.columns[:-1], with_size_metadata("features", self.vectorizer.size)
        )

    def transform(self, posts: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return `keep_cols` and `features` for batch or streaming posts. Text must not be null."""
        return self.weigh(self.vectorizer.count(posts, keep_cols))


def _hash_terms(
    inputs: DataFrame, terms_col: str, output_col: str, n_buckets: int
) -> DataFrame:
    """Add a sparse vector of term counts per MurmurHash3 bucket."""
    return HashingTF(
        inputCol=terms_col, outputCol=output_col, numFeatures=n_buckets
    ).transform(inputs)


def with_bucket(
    terms: DataFrame, term_col: str, output_col: str, n_buckets: int
) -> DataFrame:
    """Add the hash bucket of each row's single term."""
    hashed = _hash_terms(
        terms.withColumn("alone", F.array(term_col)), "alone", "hashed", n_buckets
    )
    return hashed.select(
        *terms.columns, vector_entries(F.col("hashed"))[0]["slot"].alias(output_col)
    )


def select_slots(inputs: DataFrame, slots: Sequence[int], output_col: str) -> DataFrame:
    """Add a vector with only the given `slots` of `features`. Slots must be in ascending order."""
    if inputs.schema["features"].metadata.get("ml_attr") == {"num_attrs": len(slots)}:
        return inputs.withColumn(output_col, F.col("features"))
    slicer = VectorSlicer(
        inputCol="features", outputCol=output_col, indices=list(slots)
    )
    return slicer.transform(inputs).select(
        *inputs.columns, with_size_metadata(output_col, len(slots))
    )


def slot_frequencies(term_counts: DataFrame) -> DataFrame:
    """Compute the document frequency `df` of each `slot` in `tf`.

    `ROW_COUNT_SLOT` holds the total row count. Each task emits one count per slot regardless of
    input size. Supports streaming DataFrames.
    """
    row_count_entry = F.array(
        F.struct(F.lit(ROW_COUNT_SLOT).alias("slot"), F.lit(1.0).alias("value"))
    )
    return (
        term_counts.select(
            F.inline(F.concat(vector_entries(F.col("tf")), row_count_entry))
        )
        .filter(F.col("value") != 0)
        .groupBy("slot")
        .agg(F.count("*").alias("df"))
    )


def to_long_format(inputs: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Explode a vector column to one row of key, `slot` and `value` per stored entry, for audits."""
    return inputs.select(key, F.inline(vector_entries(F.col(vector_col))))
