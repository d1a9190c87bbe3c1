"""Quality filtering that rejects documents that are outliers for their language and source.

Two base rules are applied first: a minimum word count and a repetition limit. The remaining
documents are converted to feature vectors and scored against the robust estimate for their group.
Implemented entirely with Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelens.llm.documents import corpus, bind_once, split_words
from profilelens.llm.mcd import robust_distances
from profilelens.llm.shuffles import stage, null_safe_hash_key

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature's variance-stabilized (log or square root) expression and its minimum standard
# deviation in any group. Without that floor, a group with no symbols would reject a single "%".
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.10),
    "symbols": ("sqrt(n_symbols / n_words)", 0.06),
    "duplicate_lines": ("sqrt(n_dup_lines / n_lines)", 0.10),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.10),
    "non_letters": ("sqrt(n_non_letters / word_chars)", 0.08),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.08),
}


def evaluate_quality(
    docs: DataFrame,
    max_distance: float = 5.0,
    support_fraction: float = 0.75,
    min_group_size: int = 50,
) -> DataFrame:
    """Return each `doc_id` with its `COUNTS`, `base_failed`, robust `distance` and `kept` flag.

    A document is kept if it passes both base rules and its distance is at most `max_distance`.
    The distance is null if it fails a rule, as null or empty texts do, or if the corpus is too
    small to fit an estimate. See `robust_distances` for the other parameters.

    Null languages and sources form their own groups. Long texts are not penalized for length, and
    duplicate texts get the same result within a group. Rows with a null id are dropped, ids are
    deduplicated, and empty input gives an empty result.
    """
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    doc_stats = stage(
        with_text_statistics(corpus(docs, "lang", "source"))
        .withColumns(
            {"group": null_safe_hash_key("lang", "source"), "base_failed": base_failed}
        )
        .drop("text", "lang", "source")
    )
    scaled_features = {
        name: F.expr(formula) / min_std for name, (formula, min_std) in FEATURES.items()
    }
    points = doc_stats.filter(~F.col("base_failed")).withColumns(scaled_features)
    distances = robust_distances(
        points, list(FEATURES), support_fraction, min_group_size
    )
    passes_filter = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return doc_stats.join(distances, "doc_id", "left").select(
        "doc_id", *COUNTS, "base_failed", passes_filter.alias("kept"), "distance"
    )


def with_text_statistics(df: DataFrame) -> DataFrame:
    """Add word, character and line counts for each row's full `text`, without a shuffle.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by any n-gram of `REPEAT_WINDOW` words that occurs more than once in the text.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_characters(r"[#*$%&|<>]"),
        "n_non_letters": _count_characters(r"[^\p{L}\p{M}\s]"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind_once(
            _word_ngrams(F.col("words")), _count_words_in_repeats
        ),
    }
    tokenized = df.withColumns({"words": split_words("text"), "lines": lines})
    count_cols = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return tokenized.select(*df.columns, *count_cols)


def _count_characters(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        start_words, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW))
    )


def _count_words_in_repeats(windows: Column) -> Column:
    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda entry, i: (entry["window"] == F.get(sorted_windows, i - 1)["window"])
            | (entry["window"] == F.get(sorted_windows, i + 1)["window"]),
        )

    def count_covered_words(starts: Column) -> Column:
        # The last start has no successor, so its gap is null, which `least` ignores.
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, n: acc + n)

    indexed_windows = F.transform(
        windows, lambda text, i: F.struct(text.alias("window"), i.alias("start"))
    )
    duplicates = bind_once(F.sort_array(indexed_windows), find_duplicates)
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        bind_once(F.sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)
