"""Filter crowd-labelled rows for training and measure how much data the filters drop."""

from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A label is valid if it contains one of these (case-sensitive). "male" also matches "female".
VALID_LABEL_SUBSTRINGS = ("male", "brand")

TRAINING_COLUMNS = (
    "unit_id",
    "gender",
    "text",
    "description",
    "retweet_count",
    "fav_number",
)


def is_certain() -> Column:
    """Return whether all annotators agreed on the label."""
    return F.col("gender_confidence") == 1


def has_text_fields() -> Column:
    """Return whether `text` and `description` are both non-null. Empty strings are allowed."""
    return F.col("text").isNotNull() & F.col("description").isNotNull()


def _trust_conditions() -> dict[str, Column]:
    label_matches = [
        F.col("gender").contains(substring) for substring in VALID_LABEL_SUBSTRINGS
    ]
    return {
        "certain": is_certain(),
        "labelled": reduce(lambda acc, condition: acc | condition, label_matches),
        "has_text": F.col("text").isNotNull(),
        "has_description": F.col("description").isNotNull(),
    }


def is_trusted() -> Column:
    """Return whether a row has a unanimous, valid label and both text fields. Null means false."""
    return reduce(and_, _trust_conditions().values())


def trusted(posts: DataFrame) -> DataFrame:
    """Return the rows that are eligible for training."""
    return posts.filter(is_trusted())


def filter_untrusted(posts: DataFrame) -> DataFrame:
    """Return all rows that `trusted` excludes."""
    return posts.filter(~is_trusted().eqNullSafe(True))


def compute_filter_funnel(posts: DataFrame) -> DataFrame:
    """Count the rows retained and dropped by each successive filter, in a single scan."""
    conditions = {"all": F.lit(True), **_trust_conditions()}
    steps = list(conditions)
    cumulative = accumulate(conditions.values(), and_)
    counts = posts.agg(
        *(
            F.count_if(condition).alias(step)
            for step, condition in zip(steps, cumulative)
        )
    )
    step_structs = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            F.col(step).alias("n_rows"),
            (F.col(previous_step) - F.col(step)).alias("n_dropped"),
        )
        for step_no, (previous_step, step) in enumerate(zip([steps[0], *steps], steps))
    ]
    return counts.select(F.inline(F.array(*step_structs)))


def label_balance(posts: DataFrame) -> DataFrame:
    """Count total, unanimous and trusted rows per label. Also supports streaming DataFrames."""
    return (
        posts.filter(F.col("gender").isNotNull())
        .groupBy("gender")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_certain()).alias("n_certain"),
            F.count_if(is_trusted()).alias("n_trusted"),
        )
    )


def compute_confidence_bands(posts: DataFrame) -> DataFrame:
    """Count rows per label and confidence band: certain, majority, minority or invalid."""
    confidence = F.col("gender_confidence")
    band = (
        F.when(is_certain(), "certain")
        .when(confidence.between(0.5, 1), "majority")
        .when(confidence.between(0, 0.5), "minority")
        .otherwise("invalid")
    )
    return (
        posts.filter(F.col("gender").isNotNull())
        .groupBy("gender", band.alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_text_fields()).alias("n_with_texts"),
        )
        .withColumn(
            "share",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("gender")),
        )
    )


def compute_gold_agreement(posts: DataFrame) -> DataFrame:
    """Compute crowd label accuracy on gold-standard rows, grouped by unanimity and gold label."""
    return (
        posts.filter("golden")
        .dropna(subset=["gender", "gender_gold"])
        .groupBy(is_certain().eqNullSafe(True).alias("is_certain"), "gender_gold")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("gender") == F.col("gender_gold")).alias("n_agreed"),
        )
        .withColumn("accuracy", F.col("n_agreed") / F.col("n_rows"))
    )
