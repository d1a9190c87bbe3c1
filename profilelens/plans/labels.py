"""Queries on labelled posts: profiling, trust filtering, label encoding and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from profilelens.jobs.label_table import LabelTable
from profilelens.operators import trust
from profilelens.operators.labels import decode_labels, encode_labels, index_labels
from profilelens.operators.profiling import profile_columns
from profilelens.operators.splits import group_key, assign_train_test_split
from profilelens.plans.inputs import TRUSTED_SQL, QueryInputs
from profilelens.sources.export import COLUMNS
from profilelens.workspace import make_unique_path


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for the ten columns the jobs read."""
    return profile_columns(QueryInputs(spark, tables).posts().select(*COLUMNS))


COLUMN_PROFILE_SQL = """
    WITH padded AS (FROM profile_posts UNION ALL BY NAME SELECT NULL AS unit_id),
    numbers AS (
        SELECT column_name, if(isfinite(v), v, NULL) AS v
        FROM (SELECT COLUMNS('_id|_confidence|_count|_number')::DOUBLE FROM padded)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
    texts AS (
        FROM (SELECT gender, text, description, name, link_color, sidebar_color FROM padded)
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
    SELECT column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS stddev,
           min(v) AS min_number, max(v) AS max_number, NULL AS min_text, NULL AS max_text
    FROM numbers GROUP BY column_name
    UNION ALL
    SELECT column_name, count(v), NULL, NULL, NULL, NULL, min(v), max(v)
    FROM texts GROUP BY column_name"""


def trusted_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts with a unanimous, valid crowd label and non-null text and description."""
    return QueryInputs(spark, tables).trusted().select(*trust.TRAINING_COLUMNS)


TRUSTED_POSTS_SQL = f"""
    SELECT unit_id, gender, text, description, retweet_count, fav_number FROM {TRUSTED_SQL}"""


def filter_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the posts remaining after each trust filter to show where training data is lost."""
    return trust.compute_filter_funnel(QueryInputs(spark, tables).posts())


FILTER_FUNNEL_SQL = """
    WITH passed AS (
        SELECT CASE WHEN gender_confidence IS DISTINCT FROM 1 THEN 0
                    WHEN regexp_matches(gender, 'male|brand') IS NOT TRUE THEN 1
                    WHEN text IS NULL THEN 2
                    WHEN description IS NULL THEN 3
                    ELSE 4 END AS n_steps
        FROM profile_posts),
    steps AS (
        SELECT *, (SELECT count(*) FROM passed WHERE n_steps >= step_no) AS n_rows
        FROM (VALUES (0, 'all'), (1, 'certain'), (2, 'labelled'), (3, 'has_text'),
                     (4, 'has_description')) AS named(step_no, step))
    SELECT *, lag(n_rows, 1, n_rows) OVER (ORDER BY step_no) - n_rows AS n_dropped FROM steps"""


def label_confidence_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows per crowd label and confidence band to show what a lower threshold would add."""
    return trust.compute_confidence_bands(QueryInputs(spark, tables).posts())


LABEL_CONFIDENCE_BANDS_SQL = """
    SELECT gender,
           CASE WHEN gender_confidence = 1 THEN 'certain'
                WHEN gender_confidence >= 0.5 AND gender_confidence < 1 THEN 'majority'
                WHEN gender_confidence >= 0 AND gender_confidence < 0.5 THEN 'minority'
                ELSE 'invalid' END AS band,
           count(*) AS n_rows, count(text || description) AS n_with_texts,
           count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share
    FROM profile_posts WHERE gender IS NOT NULL GROUP BY gender, band"""


def gold_label_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compare crowd labels with gold labels to check whether unanimous labels are more accurate."""
    return trust.compute_gold_agreement(QueryInputs(spark, tables).posts())


GOLD_LABEL_AGREEMENT_SQL = """
    SELECT gender_confidence IS NOT DISTINCT FROM 1 AS is_certain, gender_gold, count(*) AS n_rows,
           count(*) FILTER (gender = gender_gold) AS n_agreed, n_agreed / n_rows AS accuracy
    FROM profile_posts WHERE golden AND gender IS NOT NULL AND gender_gold IS NOT NULL
    GROUP BY is_certain, gender_gold"""


def label_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index trusted labels by frequency. The first share is the majority-class baseline accuracy."""
    return index_labels(QueryInputs(spark, tables).trusted())


LABEL_INDEX_SQL = f"""
    SELECT gender, (row_number() OVER (ORDER BY count(*) DESC, gender) - 1)::INT AS label,
           count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
    FROM {TRUSTED_SQL} GROUP BY gender"""


def label_encode_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode each post's label with the trusted index. Unseen labels become null."""
    inputs = QueryInputs(spark, tables)
    index = index_labels(inputs.trusted())
    decoded = decode_labels(
        encode_labels(inputs.posts(), index), index, "decoded_gender"
    )
    return decoded.select("unit_id", "label", "decoded_gender")


LABEL_ENCODE_DECODE_SQL = f"""
    SELECT unit_id, label, known.gender AS decoded_gender
    FROM profile_posts LEFT JOIN ({LABEL_INDEX_SQL}) AS known USING (gender)"""


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return a deterministic 70/30 train/test split of the trusted posts."""
    return assign_train_test_split(QueryInputs(spark, tables).trusted()).select(
        "unit_id", "gender", "side"
    )


def account_grouped_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split 70/30 by account so descriptions do not leak between the training and test sets."""
    posts = assign_train_test_split(
        QueryInputs(spark, tables).trusted(), group_key("name")
    )
    return posts.select("unit_id", "name", "side")


def upsert_label_updates(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Persist the crowd labels in `folder`, upsert all corrections and return the current labels."""
    inputs = QueryInputs(spark, tables)
    label_table = LabelTable(spark, folder or make_unique_path(spark, "labels"))
    label_table.start(inputs.posts())
    label_table.merge(inputs.table("label_updates"))
    return label_table.read()


UPSERT_LABEL_UPDATES_SQL = """
    SELECT unit_id, gender, gender_confidence, update_id FROM label_updates
    QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY judged_at DESC, update_id DESC) = 1
        AND NOT withdrawn
    UNION ALL
    SELECT unit_id, gender, gender_confidence, NULL
    FROM profile_posts ANTI JOIN label_updates USING (unit_id)"""
