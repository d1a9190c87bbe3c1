"""Row-level expressions for tokenizing text and for filtering and counting tokens."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from profilelens.functions.quoting import quote_identifier, sql_string_list


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def split_tokens(normalized: Column) -> Column:
    """Split text on each space.

    Leading and inner empty tokens are kept and trailing ones dropped, but "" yields [""].
    """

    def split_on_spaces(text: Column) -> Column:
        is_blank = (F.rtrim(text) == "") & (text != "")
        return F.when(is_blank, F.array()).otherwise(F.split(F.rtrim(text), " "))

    return _bind_once(normalized, split_on_spaces)


def tokenize(text: Column) -> Column:
    """Lowercase and split on each whitespace character, matching Spark ML's `Tokenizer`.

    Unlike `Tokenizer`, this returns null for null input instead of failing. For already normalised
    text, `split_tokens` gives the same result in half the time.
    """
    return split_tokens(F.regexp_replace(F.lower(text), r"[\t-\r]", " "))


def _build_in_predicate(name: str, values: Collection[str]) -> str:
    return (
        f"{quote_identifier(name)} IN ({sql_string_list(values)})"
        if values
        else "false"
    )


def is_in_list(column: str, values: Collection[str]) -> Column:
    """Check whether the named column's value is in `values`. Spark uses a hash set for this."""
    return F.expr(_build_in_predicate(column, values))


def remove_tokens(tokens: Column, excluded: Collection[str]) -> Column:
    """Remove the tokens in `excluded`, preserving the order and duplicates of the rest."""
    return F.call_function(
        "filter",
        tokens,
        F.expr(f"token -> NOT {_build_in_predicate('token', excluded)}"),
    )


def count_tokens(tokens: Column) -> Column:
    """Count the occurrences of each distinct token, returning ``array<struct<token, n>>``.

    Sorting and run-length encoding the tokens avoids both a shuffle and repeated scans.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        end_markers = F.transform(
            sorted_tokens,
            lambda token, i: F.when(~token.eqNullSafe(F.get(sorted_tokens, i + 1)), i),
        )
        return _bind_once(
            F.array_compact(end_markers),
            lambda run_ends: build_counts(sorted_tokens, run_ends),
        )

    def build_counts(sorted_tokens: Column, run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, run_index: F.struct(
                F.get(sorted_tokens, end).alias("token"),
                (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))).alias(
                    "n"
                ),
            ),
        )

    return _bind_once(F.sort_array(tokens), run_length_encode)
