"""Hashed model features in long format, one row per post and bucket, for auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.jobs.previews import preview_stages, print_previews
from profilelens.models.training import Examples
from profilelens.operators.features import FIELD_BUCKETS, Vectorizer, to_long_format
from profilelens.operators.terms import SEPARATE_FIELDS
from profilelens.operators.vocabulary import summarize_slot_terms
from profilelens.plans.inputs import QueryInputs


def hashed_tf_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Compute term frequencies for each trusted post's merged text, hashed into 100 buckets."""
    inputs = QueryInputs(spark, tables)
    term_frequencies = Vectorizer.merged(inputs.stop_words()).count(
        inputs.trusted_corpus(), ["unit_id"]
    )
    return to_long_format(term_frequencies, "unit_id", "tf").select(
        "unit_id", F.col("slot").alias("bucket"), F.col("value").cast("int").alias("tf")
    )


def hashed_tf_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Compute term frequencies for each trusted post, hashed into 1000 buckets per field."""
    inputs = QueryInputs(spark, tables)
    vectorizer = Vectorizer.per_field(inputs.stop_words(), SEPARATE_FIELDS)
    term_frequencies = vectorizer.count(inputs.trusted_corpus(), ["unit_id"])
    return (
        to_long_format(term_frequencies, "unit_id", "tf")
        .filter(F.col("value") != 0)
        .select(
            "unit_id",
            F.lit(list(SEPARATE_FIELDS))[F.floor(F.col("slot") / FIELD_BUCKETS)].alias(
                "field"
            ),
            (F.col("slot") % FIELD_BUCKETS).alias("bucket"),
            F.col("value").cast("int").alias("tf"),
        )
    )


def bucket_idf(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the document frequency and IDF for the 1000 buckets of each text field."""
    inputs = QueryInputs(spark, tables)
    vectorizer = Vectorizer.per_field(inputs.stop_words(), SEPARATE_FIELDS)
    return vectorizer.fit_idf(
        vectorizer.count(inputs.trusted_corpus())
    ).frequency_table(spark)


def merged_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    """Compute low-dimensional hashed TF-IDF features from each trusted post's merged text."""
    inputs = QueryInputs(spark, tables)
    examples = Examples.of(
        inputs.trusted_corpus(), Vectorizer.merged(inputs.stop_words())
    )
    return to_long_format(examples.rows, "unit_id", "features").toDF(
        "unit_id", "bucket", "weight"
    )


def assembled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each trusted post's non-zero features (of 3002: three TF-IDF blocks, two counts)."""
    inputs = QueryInputs(spark, tables)
    examples = Examples.of(
        inputs.trusted_corpus(), Vectorizer.per_field(inputs.stop_words())
    )
    entries = to_long_format(examples.rows, "unit_id", "features")
    return entries.filter(F.col("value") != 0).toDF("unit_id", "slot", "weight")


def feature_slot_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent term per hashed slot. Join on `slot` to interpret tree rules."""
    inputs = QueryInputs(spark, tables)
    return summarize_slot_terms(
        inputs.trusted_corpus(), Vectorizer.per_field(inputs.stop_words())
    )


def feed_tfidf_frozen(spark: SparkSession, tables: str) -> DataFrame:
    """Compute TF-IDF weights for the text of new posts, using IDF fitted on trusted posts only."""
    inputs = QueryInputs(spark, tables)
    vectorizer = Vectorizer.per_field(inputs.stop_words(), ["text"])
    featurizer = vectorizer.fit_idf(vectorizer.count(inputs.trusted_corpus()))
    feed_features = featurizer.transform(inputs.feed("text"), ["post_id"])
    return to_long_format(feed_features, "post_id", "features").toDF(
        "post_id", "bucket", "weight"
    )


def stage_previews(spark: SparkSession, tables: str, show: bool = False) -> DataFrame:
    """Preview twenty trusted posts after each feature pipeline stage; `show` also prints them."""
    inputs = QueryInputs(spark, tables)
    previews = preview_stages(inputs.trusted_corpus(), inputs.stop_words())
    if show:
        print_previews(previews)
    return previews
