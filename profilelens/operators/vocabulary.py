"""Exact statistics over words and their stems.

Word frequencies are heavily skewed, so every operator here pre-aggregates within a row or task
before shuffling and, where possible, stems distinct words rather than every occurrence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilelens.functions.measures import inverse_document_frequency
from profilelens.functions.stemming import stem_word
from profilelens.functions.tokens import count_tokens, remove_tokens, is_in_list
from profilelens.operators.distribution import join_counts
from profilelens.operators.features import Vectorizer, with_bucket
from profilelens.operators.terms import PROSE_FIELDS, TermRecipe, stack_fields
from profilelens.workspace import materialize


def extract_words(field: str, stop_words: Sequence[str] = ()) -> Column:
    """Return a field's lowercase words, excluding stop words and empty tokens."""
    return TermRecipe(stop_words, drop_empty=True).words(field)


def extract_terms(field: str, stop_words: Sequence[str] = ()) -> Column:
    """Return the stems of the words from `extract_words`."""
    return TermRecipe(stop_words, drop_empty=True).terms(field)


def split_on_spaces(*fields: str) -> Column:
    """Clean and concatenate the fields, then split on spaces. Null fields are skipped."""
    return F.split(F.concat_ws(" ", *map(TermRecipe().cleaned, fields)), " ")


def only_words(rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Drop rows whose `word` is empty or a stop word, keeping nulls.

    Exploding `split_on_spaces` and applying this filter takes a third less time than exploding
    `extract_words`.
    """
    return rows.filter(F.isnull("word") | ~is_in_list("word", [*stop_words, ""]))


def explode_distinct_tokens(tokens: Column) -> Column:
    """Explode to one row per distinct token, plus a null sentinel row for counting documents."""
    return F.explode(
        F.array_append(F.array_distinct(tokens), F.lit(None).cast("string"))
    )


def split_counts_and_total(
    counts: DataFrame, token_column: str, total_expr: Column
) -> tuple[DataFrame, Column]:
    """Split materialized counts into token rows and a scalar aggregate of null sentinel rows."""
    return (
        counts.filter(F.isnotnull(token_column)),
        counts.filter(F.isnull(token_column)).select(total_expr).scalar(),
    )


def build_stemmed_vocabulary(
    posts: DataFrame,
    fields: Sequence[str] = PROSE_FIELDS,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct `word` in the fields with its `stem` and `n_occurrences`."""
    return (
        posts.select(F.explode(split_on_spaces(*fields)).alias("word"))
        .transform(only_words, stop_words)
        .groupBy("word")
        .agg(F.count("*").alias("n_occurrences"))
        .select("word", stem_word(F.col("word")).alias("stem"), "n_occurrences")
    )


def compare_stemming_order(
    vocabulary: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Find words from `build_stemmed_vocabulary` whose stop word status changes when stemmed."""
    is_stop_word = is_in_list("word", stop_words)
    is_stop_stem = is_in_list("stem", stop_words)
    effect = F.when(is_stop_word, "escapes").otherwise("swallowed").alias("effect")
    # The explode blocks predicate pushdown, which would make Spark stem before aggregating.
    stemmed = vocabulary.withColumn("stem", F.explode(F.array("stem")))
    return stemmed.filter(is_stop_word != is_stop_stem).select(
        "word", "stem", effect, "n_occurrences"
    )


def count_terms(posts: DataFrame, key: str, stop_words: Sequence[str]) -> DataFrame:
    """Compute `n_occurrences` per post, `field` and `term`, without a shuffle."""
    field_tokens = {field: extract_terms(field, stop_words) for field in PROSE_FIELDS}
    term_counts = F.inline(count_tokens(F.col("tokens"))).alias("term", "n_occurrences")
    return stack_fields(posts, field_tokens, [key]).select(key, "field", term_counts)


def compute_document_frequencies(
    posts: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Compute the document frequency (`df`) and `idf` for each `field` and `term`."""
    field_tokens = {field: extract_terms(field, stop_words) for field in PROSE_FIELDS}
    post_terms = stack_fields(posts, field_tokens).select(
        "field", explode_distinct_tokens(F.col("tokens")).alias("term")
    )
    counts = materialize(
        post_terms.groupBy("field", "term").agg(F.count("*").alias("df"))
    )
    terms, n_posts = split_counts_and_total(counts, "term", F.max("df"))
    return terms.withColumn("idf", inverse_document_frequency(F.col("df"), n_posts))


def _top_words_by_weight(
    words: DataFrame, key: str, n_words: int, decimals: int
) -> DataFrame:
    """Return the top words per key with their `word_rank`. Tasks shuffle only their local top N.

    Weights are rounded before comparison so that floating-point error does not break ties.
    """
    rounded_weight = F.rint(F.col("weight") * 10**decimals)
    window = Window.partitionBy(key).orderBy(rounded_weight.desc(), "word")
    ranked = words.withColumn("word_rank", F.row_number().over(window))
    return ranked.filter(F.col("word_rank") <= n_words)


def extract_label_keywords(
    posts: DataFrame, stop_words: Sequence[str], n_words: int
) -> DataFrame:
    """Return each label's top words by TF-IDF weight, summed over the label's posts."""
    sentinel = F.expr("struct(string(NULL) AS token, 0 AS n)")
    token_counts = F.array_append(
        count_tokens(extract_words("text", stop_words)), sentinel
    )
    counts = materialize(
        posts.select("gender", F.inline(token_counts).alias("word", "n"))
        .groupBy("word", "gender")
        .agg(F.sum("n").alias("n_occurrences"), F.count("*").alias("n_posts"))
    )
    word_counts, n_posts = split_counts_and_total(counts, "word", F.sum("n_posts"))
    doc_frequency = F.sum("n_posts").over(Window.partitionBy("word"))
    weight = F.col("n_occurrences") * inverse_document_frequency(doc_frequency, n_posts)
    top_words = _top_words_by_weight(
        word_counts.withColumn("weight", weight), "gender", n_words, decimals=6
    )
    return top_words.select("gender", "word_rank", "word", "n_occurrences", "weight")


def extract_post_keywords(
    posts: DataFrame, key: str, stop_words: Sequence[str], n_words: int
) -> DataFrame:
    """Return each post's top words by TF-IDF weight. `text` must not be null."""
    post_words = only_words(
        posts.select(explode_distinct_tokens(split_on_spaces("text")).alias("word")),
        stop_words,
    )
    counts = materialize(post_words.groupBy("word").agg(F.count("*").alias("df")))
    doc_frequencies, n_posts = split_counts_and_total(counts, "word", F.sum("df"))
    token_counts = count_tokens(extract_words("text", stop_words))
    term_frequencies = posts.select(key, F.inline(token_counts).alias("word", "tf"))
    weight = F.col("tf") * inverse_document_frequency(F.col("df"), n_posts)
    weighted = join_counts(term_frequencies, doc_frequencies, "word", "df").withColumn(
        "weight", weight
    )
    top_words = _top_words_by_weight(weighted, key, n_words, decimals=9)
    return top_words.select(key, "word_rank", "word", "weight")


def compute_token_attrition(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Count empty, stop word and retained tokens per label and field, in a single scan."""
    field_tokens = {field: TermRecipe().tokens(field) for field in PROSE_FIELDS}
    row_stats = stack_fields(posts, field_tokens, ["gender"]).select(
        "gender",
        "field",
        F.size("tokens").alias("n_tokens"),
        (F.size("tokens") - F.size(F.array_remove("tokens", ""))).alias("n_empty"),
        remove_tokens(F.col("tokens"), [*stop_words, ""]).alias("kept"),
    )
    # Count each row's totals only once: on its first retained token, or on null if it has none.
    is_first = F.coalesce("position", F.lit(0)) == 0
    token_stats = (
        row_stats.select("*", F.posexplode_outer("kept").alias("position", "token"))
        .groupBy("gender", "field", "token")
        .agg(
            F.count_if(is_first).alias("n_rows"),
            F.sum(F.when(is_first, F.col("n_tokens"))).alias("n_tokens"),
            F.sum(F.when(is_first, F.col("n_empty"))).alias("n_empty"),
            F.count("token").alias("n_kept"),
        )
    )
    return token_stats.groupBy("gender", "field").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_tokens", "n_empty")),
        (F.sum("n_tokens") - F.sum("n_empty") - F.sum("n_kept")).alias("n_stop"),
        F.sum("n_kept").alias("n_kept"),
        F.count("token").alias("n_distinct_kept"),
        F.sum(F.when(F.isnull("token"), F.col("n_rows")).otherwise(0)).alias(
            "n_bare_rows"
        ),
    )


def count_hash_collisions(
    vocabulary: DataFrame, bucket_counts: Sequence[int]
) -> DataFrame:
    """For each hash size and bucket, count the colliding stems and find the most frequent one.

    `vocabulary` is the output of `build_stemmed_vocabulary`.
    """
    terms = vocabulary.groupBy(F.col("stem").alias("term")).agg(
        F.sum("n_occurrences").alias("n")
    )
    bucket_structs = []
    for n_buckets in bucket_counts:
        terms = with_bucket(terms, "term", f"of_{n_buckets}", n_buckets)
        bucket_structs.append(
            F.expr(f"struct({n_buckets} AS n_buckets, of_{n_buckets} AS bucket)")
        )
    hashed_terms = terms.select(F.inline(F.array(*bucket_structs)), "term", "n")
    return _aggregate_top_terms(hashed_terms, "n_buckets", "bucket")


def summarize_slot_terms(posts: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """Return the `field`, term count and most frequent term for each hashed `slot` in use."""
    field_tokens = {
        field: vectorizer.recipe.terms(field) for field in vectorizer.text_fields
    }
    terms = (
        stack_fields(posts, field_tokens)
        .select("field", F.explode("tokens").alias("term"))
        .groupBy("field", "term")
        .agg(F.count("*").alias("n"))
    )
    offset = F.coalesce(
        *(F.when(F.col("field") == f, vectorizer.slots[f].start) for f in field_tokens)
    )
    hashed_terms = with_bucket(terms, "term", "bucket", vectorizer.n_buckets)
    return _aggregate_top_terms(
        hashed_terms.withColumn("slot", offset + F.col("bucket")), "slot", "field"
    )


def _aggregate_top_terms(terms: DataFrame, *keys: str) -> DataFrame:
    return terms.groupBy(*keys).agg(
        F.count("*").alias("n_terms"),
        F.sum("n").alias("n_occurrences"),
        F.min_by("term", F.struct(-F.col("n"), "term")).alias("top_term"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )


def compute_vocabulary_drift(
    feed: DataFrame, reference_posts: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Compute the feed's out-of-vocabulary rate against `reference_posts`, by `posted_at` date.

    Words are aggregated per day before the lookup so that frequent words do not skew the join.
    """
    known_words = reference_posts.select(
        F.explode(split_on_spaces("text")).alias("known_word")
    ).distinct()
    words = extract_words("text", stop_words)
    day = F.col("posted_at").cast("date").alias("posted_day")
    daily_counts = (
        feed.select(day, F.posexplode_outer(words).alias("position", "word"))
        .groupBy("posted_day", "word")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_posts"),
            F.count("word").alias("n_words"),
        )
    )
    is_unseen = F.isnotnull("word") & F.isnull("known_word")
    return (
        daily_counts.join(known_words, F.col("word") == F.col("known_word"), "left")
        .groupBy("posted_day")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_words").alias("n_words"),
            F.sum(F.when(is_unseen, F.col("n_words")).otherwise(0)).alias("n_unseen"),
            F.count_if(is_unseen).alias("n_distinct_unseen"),
        )
        .withColumn("unseen_share", F.try_divide("n_unseen", "n_words"))
    )
