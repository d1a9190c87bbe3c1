"""Vocabulary queries on the corpus and the feed: counts, TF-IDF, hash collisions and drift."""

from pyspark.sql import DataFrame, SparkSession

from profilelens.jobs.frequency_table import FrequencyTable
from profilelens.operators import sketches, vocabulary
from profilelens.operators.features import FIELD_BUCKETS, MERGED_BUCKETS
from profilelens.plans.inputs import STOP_LIST_SQL, TRUSTED_SQL, QueryInputs, words_sql
from profilelens.plans.text import tokens_sql
from profilelens.sources.tables import table_path
from profilelens.workspace import make_unique_path


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct word in the texts and descriptions with its stem and count."""
    return vocabulary.build_stemmed_vocabulary(QueryInputs(spark, tables_dir).corpus())


def stem_order_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find words affected by whether stemming runs before or after stop word removal."""
    inputs = QueryInputs(spark, tables_dir)
    return vocabulary.compare_stemming_order(
        vocabulary.build_stemmed_vocabulary(inputs.corpus()), inputs.stop_words()
    )


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact term frequencies per trusted post and field, without hash collisions."""
    inputs = QueryInputs(spark, tables_dir)
    return vocabulary.count_terms(
        inputs.trusted_corpus(), "unit_id", inputs.stop_words()
    )


def term_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact document frequency and IDF of every term in each field."""
    inputs = QueryInputs(spark, tables_dir)
    return vocabulary.compute_document_frequencies(
        inputs.trusted_corpus(), inputs.stop_words()
    )


def token_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count empty, stop word and content tokens per trusted label and field."""
    inputs = QueryInputs(spark, tables_dir)
    return vocabulary.compute_token_attrition(
        inputs.trusted_corpus(), inputs.stop_words()
    )


TOKEN_ATTRITION_SQL = f"""
    WITH fields AS (
        SELECT unit_id, gender, 'text' AS field, {tokens_sql('text')} AS tokens FROM {TRUSTED_SQL}
        UNION ALL
        SELECT unit_id, gender, 'description', {tokens_sql('description')} FROM {TRUSTED_SQL}),
    tokens AS (
        SELECT *, token <> '' AND token NOT IN {STOP_LIST_SQL} AS kept
        FROM (SELECT * EXCLUDE tokens, unnest(list_append(tokens, NULL)) AS token FROM fields))
    SELECT gender, field, count(DISTINCT unit_id) AS n_rows, count(token) AS n_tokens,
           count(*) FILTER (token = '') AS n_empty,
           count(*) FILTER (token <> '' AND NOT kept) AS n_stop, count(*) FILTER (kept) AS n_kept,
           count(DISTINCT token) FILTER (kept) AS n_distinct_kept,
           n_rows - count(DISTINCT unit_id) FILTER (kept) AS n_bare_rows
    FROM tokens GROUP BY gender, field"""


def top_words_by_label(
    spark: SparkSession, tables_dir: str, n_words: int = 20
) -> DataFrame:
    """Return the words with the highest total TF-IDF weight for each trusted label."""
    inputs = QueryInputs(spark, tables_dir)
    return vocabulary.extract_label_keywords(
        inputs.trusted_corpus(), inputs.stop_words(), n_words
    )


TOP_WORDS_BY_LABEL_SQL = f"""
    WITH words AS {words_sql(TRUSTED_SQL)},
    idf AS (
        SELECT word,
               ln((SELECT count(*) + 1 FROM {TRUSTED_SQL}) / (count(DISTINCT unit_id) + 1)) AS idf
        FROM words GROUP BY word),
    weighed AS (
        SELECT gender, word, count(*) AS n_occurrences, count(*) * idf AS weight
        FROM words JOIN idf USING (word) GROUP BY gender, word, idf)
    SELECT gender, (row_number() OVER heaviest)::INT AS word_rank, word, n_occurrences, weight
    FROM weighed WINDOW heaviest AS (PARTITION BY gender ORDER BY round(weight, 6) DESC, word)
    QUALIFY word_rank <= 20"""


def post_keywords(spark: SparkSession, tables_dir: str, n_words: int = 3) -> DataFrame:
    """Return each post's top keywords by exact TF-IDF, regardless of its label."""
    inputs = QueryInputs(spark, tables_dir)
    posts = inputs.corpus().filter("text IS NOT NULL")
    return vocabulary.extract_post_keywords(
        posts, "unit_id", inputs.stop_words(), n_words
    )


POST_KEYWORDS_SQL = f"""
    WITH weighed AS (
        SELECT unit_id, word, count(*) * ln(
            (SELECT count(text) + 1 FROM profile_posts) / (count(*) OVER (PARTITION BY word) + 1)
        ) AS weight
        FROM {words_sql('profile_posts')} GROUP BY unit_id, word)
    SELECT unit_id, (row_number() OVER heaviest)::INT AS word_rank, word, weight
    FROM weighed WINDOW heaviest AS (PARTITION BY unit_id ORDER BY round(weight, 9) DESC, word)
    QUALIFY word_rank <= 3"""


def hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the trusted texts' distinct terms per hash bucket, for both bucket counts."""
    inputs = QueryInputs(spark, tables_dir)
    words = vocabulary.build_stemmed_vocabulary(
        inputs.trusted_corpus(), ["text"], inputs.stop_words()
    )
    return vocabulary.count_hash_collisions(words, [MERGED_BUCKETS, FIELD_BUCKETS])


def feed_vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily share of feed words unseen in trusted posts. Retrain if it rises."""
    inputs = QueryInputs(spark, tables_dir)
    feed = inputs.feed("text", "posted_at")
    return vocabulary.compute_vocabulary_drift(
        feed, inputs.trusted_corpus(), inputs.stop_words()
    )


FEED_VOCABULARY_DRIFT_SQL = f"""
    WITH feed AS (
        SELECT DISTINCT post_id, text, posted_at::DATE AS posted_day FROM post_feed
        WHERE text IS NOT NULL AND posted_at IS NOT NULL),
    words AS (
        SELECT post_id, word, word NOT IN (SELECT word FROM {words_sql(TRUSTED_SQL)}) AS unseen
        FROM {words_sql('feed')})
    SELECT posted_day, count(DISTINCT post_id) AS n_posts, count(word) AS n_words,
           count(*) FILTER (unseen) AS n_unseen,
           count(DISTINCT word) FILTER (unseen) AS n_distinct_unseen,
           n_unseen / nullif(n_words, 0) AS unseen_share
    FROM feed LEFT JOIN words USING (post_id) GROUP BY posted_day"""


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate vocabulary size per field and trusted label, to help choose a hash bucket count."""
    inputs = QueryInputs(spark, tables_dir)
    return sketches.estimate_vocabulary_sizes(
        inputs.trusted_corpus(), inputs.stop_words()
    )


def approx_frequent_words(
    spark: SparkSession, tables_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Estimate the feed's most frequent words as stop word candidates."""
    inputs = QueryInputs(spark, tables_dir)
    return sketches.estimate_frequent_words(
        inputs.feed("text"), inputs.stop_words(), min_share
    )


def incremental_idf_merge(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the trusted texts' document frequencies and incrementally merge in new feed posts."""
    inputs = QueryInputs(spark, tables_dir)
    table = FrequencyTable(
        spark, output_dir or make_unique_path(spark, "frequencies"), inputs.stop_words()
    )
    table.start(inputs.trusted_corpus())
    table.merge(table_path(tables_dir, "post_feed"))
    return table.read()
