"""Per-post queries for each text preprocessing step, from raw text to term lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.functions import cleaning
from profilelens.operators import terms
from profilelens.operators.terms import (
    MERGED_FIELD,
    PROSE_FIELDS,
    SEPARATE_FIELDS,
    TermRecipe,
)
from profilelens.plans.inputs import (
    TRUSTED_SQL,
    UNTAGGED_SQL,
    WHITELISTED_SQL,
    QueryInputs,
)

# DuckDB regexes do not support lookahead, so these patterns consume the trailing boundary.
_RIGHT_FACE_SQL = r"[:;=B8][-^]?[3DOPp@$*\\)(/|]"
_AT_END_SQL = r"(?:[\s\v!.?]|[\x{85}\x{2028}\x{2029}]?$)"
EMOTICON_SQL = rf"""regexp_extract(
    {UNTAGGED_SQL}, '(:\w+:|<[/\\]?3|\D[-^]?[:;=]|{_RIGHT_FACE_SQL}){_AT_END_SQL}', 1)"""
CLEANED_SQL = {
    "text": rf"lower(regexp_replace({UNTAGGED_SQL}, '\W', ' ', 'g'))",
    "description": rf"lower(regexp_replace({WHITELISTED_SQL}, '\W', ' ', 'g'))",
    # When lowercasing a dotted capital I, DuckDB drops the dot that Unicode preserves.
    "emoticon": f"lower(replace({EMOTICON_SQL}, chr(304), 'i' || chr(775)))",
}


def tokens_sql(field: str) -> str:
    """Build a SQL expression that tokenizes a field."""
    return rf"""CASE WHEN regexp_full_match({CLEANED_SQL[field]}, '[\s\v]+') THEN []
        ELSE regexp_split_to_array(regexp_replace({CLEANED_SQL[field]}, '[\s\v]+$', ''), '[\s\v]')
        END"""


def strip_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip markup tags from each post and count the tags removed."""
    text = F.col("text")
    return (
        QueryInputs(spark, tables_dir)
        .posts()
        .select(
            "unit_id",
            cleaning.strip_tags(text).alias("stripped_text"),
            cleaning.count_tags(text).alias("n_tags"),
        )
    )


STRIP_TAGS_SQL = f"""
    SELECT unit_id, {UNTAGGED_SQL} AS stripped_text,
           len(regexp_extract_all(text, '<[^>]*>'))::INT AS n_tags
    FROM profile_posts"""


def first_emoticon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each post's first emoticon with the models' lenient pattern, or "" if none."""
    emoticon = TermRecipe().cleaned("emoticon").alias("emoticon")
    return QueryInputs(spark, tables_dir).corpus().select("unit_id", emoticon)


FIRST_EMOTICON_SQL = f"SELECT unit_id, {EMOTICON_SQL} AS emoticon FROM profile_posts"


def strict_emoticons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract all strict emoticon matches from raw posts, including hearts lost to tag removal."""
    emoticons = cleaning.extract_all_emoticons(F.col("text")).alias("emoticons")
    return QueryInputs(spark, tables_dir).corpus().select("unit_id", emoticons)


STRICT_EMOTICONS_SQL = rf"""
    SELECT unit_id, regexp_extract_all(
        text, '(:\w+:|<[/\\]?3|[()\\D|*$][-^]?[:;=]|{_RIGHT_FACE_SQL}){_AT_END_SQL}', 1
    ) AS emoticons
    FROM profile_posts"""


def emoticons_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count first emoticons per trusted label to assess their value as a feature."""
    return terms.count_emoticons_by_label(
        QueryInputs(spark, tables_dir).trusted_corpus(), TermRecipe()
    )


EMOTICONS_BY_LABEL_SQL = f"""
    SELECT gender, {EMOTICON_SQL} AS emoticon, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share
    FROM {TRUSTED_SQL} GROUP BY gender, emoticon"""


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip tags from each post, replace non-word characters with spaces and lowercase it."""
    cleaned = cleaning.clean_text(F.col("text")).alias("clean_text")
    return QueryInputs(spark, tables_dir).posts().select("unit_id", cleaned)


CLEAN_POST_TEXT_SQL = (
    f"SELECT unit_id, {CLEANED_SQL['text']} AS clean_text FROM profile_posts"
)


def clean_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each description's whitelisted characters and a lowercase, punctuation-free form."""
    description = F.col("description")
    return (
        QueryInputs(spark, tables_dir)
        .posts()
        .select(
            "unit_id",
            cleaning.keep_whitelisted_chars(description).alias("kept_description"),
            cleaning.clean_description(description).alias("clean_description"),
        )
    )


CLEAN_DESCRIPTION_SQL = f"""
    SELECT unit_id, {WHITELISTED_SQL} AS kept_description,
           {CLEANED_SQL['description']} AS clean_description
    FROM profile_posts"""


def merge_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate each post's cleaned text, cleaned description and emoticon."""
    merged = TermRecipe().cleaned(MERGED_FIELD).alias("merged_text")
    return QueryInputs(spark, tables_dir).corpus().select("unit_id", merged)


MERGE_TEXT_FIELDS_SQL = f"""
    SELECT unit_id,
           {CLEANED_SQL['text']} || {CLEANED_SQL['description']} || {EMOTICON_SQL} AS merged_text
    FROM profile_posts"""


def tokenize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize each post's text, description and emoticon."""
    token_cols = [
        TermRecipe().tokens(field).alias(f"{field}_tokens") for field in SEPARATE_FIELDS
    ]
    return QueryInputs(spark, tables_dir).corpus().select("unit_id", *token_cols)


TOKENIZE_FIELDS_SQL = f"""
    SELECT unit_id, {tokens_sql('text')} AS text_tokens,
           {tokens_sql('description')} AS description_tokens,
           {tokens_sql('emoticon')} AS emoticon_tokens
    FROM profile_posts"""


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize each post's text and description and remove stop words."""
    inputs = QueryInputs(spark, tables_dir)
    extractor = TermRecipe(inputs.stop_words())
    token_cols = [
        extractor.words(field).alias(f"{field}_tokens") for field in PROSE_FIELDS
    ]
    return inputs.corpus().select("unit_id", *token_cols)


REMOVE_STOP_WORDS_SQL = f"""
    SELECT unit_id, [t FOR t IN text_tokens IF NOT list_contains(stop, t)] AS text_tokens,
           [t FOR t IN description_tokens IF NOT list_contains(stop, t)] AS description_tokens
    FROM (SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop
          FROM ({TOKENIZE_FIELDS_SQL}))"""


def field_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each trusted post's three term lists, removing stop words before stemming."""
    inputs = QueryInputs(spark, tables_dir)
    return terms.field_terms(
        inputs.trusted_corpus(), "unit_id", TermRecipe(inputs.stop_words())
    )


def merged_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract terms from each trusted post's merged text, removing stop words after stemming."""
    inputs = QueryInputs(spark, tables_dir)
    extractor = TermRecipe(inputs.stop_words(), stem_first=True)
    return inputs.trusted_corpus().select(
        "unit_id", extractor.terms(MERGED_FIELD).alias("terms")
    )
