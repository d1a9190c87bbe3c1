"""Extract terms from raw posts: clean, tokenize, remove stop words and stem, without a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilelens.functions import cleaning
from profilelens.functions.stemming import stem_tokens
from profilelens.functions.tokens import remove_tokens, split_tokens, tokenize

PROSE_FIELDS = ("text", "description")
SEPARATE_FIELDS = (*PROSE_FIELDS, "emoticon")
MERGED_FIELD = "merged"


@dataclass(frozen=True)
class TermRecipe:
    """Extracts terms for four fields from the `text` and `description` columns.

    The fields are "text", "description", "emoticon" (the first emoticon in the text), and
    "merged", which concatenates the other three.

    Attributes:
        stop_words: Lowercase words to remove.
        stem_first: Stem before removing stop words, so "very" is retained as "veri".
        drop_empty: Drop the empty tokens between adjacent separators. If retained, they give the
            model a signal for how much punctuation a text contains.
        separator: Delimiter between the parts of the merged field. If empty, the last word of
            one part is concatenated with the first word of the next.
        strict_emoticons: Use the stricter emoticon pattern, which does not match "note:".
        emoticons_first: Extract the emoticon before stripping tags, since "<3 you >" matches the
            tag pattern.
        whitelist_text: Apply the description's character whitelist to the text as well.
    """

    stop_words: Sequence[str] = ()
    stem_first: bool = False
    drop_empty: bool = False
    separator: str = ""
    strict_emoticons: bool = False
    emoticons_first: bool = False
    whitelist_text: bool = False

    def cleaned(self, field: str) -> Column:
        """Return a field as a cleaned string, or null if any of its source columns is null."""
        stripped_text = cleaning.strip_tags(F.col("text"))
        if field == "text":
            filtered_text = (
                cleaning.keep_whitelisted_chars(stripped_text)
                if self.whitelist_text
                else stripped_text
            )
            return cleaning.normalize(filtered_text)
        if field == "description":
            return cleaning.clean_description(F.col("description"))
        if field == "emoticon":
            source_text = F.col("text") if self.emoticons_first else stripped_text
            return cleaning.first_emoticon(source_text, self.strict_emoticons)
        if field == MERGED_FIELD:
            text, description, emoticon = map(self.cleaned, SEPARATE_FIELDS)
            separator = F.lit(self.separator)
            return F.concat(text, separator, description, separator, emoticon)
        raise ValueError(f"unknown text field {field!r}")

    def tokens(self, field: str) -> Column:
        """Return a field's lowercase tokens, including stop words and empty tokens."""
        tokenizer = split_tokens if field in PROSE_FIELDS else tokenize
        return tokenizer(self.cleaned(field))

    def words(self, field: str) -> Column:
        """Return a field's unstemmed tokens with stop words removed."""
        return self._filtered(self._pieces(field), self.stop_words)

    def terms(self, field: str) -> Column:
        """Return a field's tokens after stop word removal and stemming. Emoticons skip both."""
        if field == "emoticon":
            return self._filtered(self._pieces(field), ())
        if self.stem_first:
            return self._filtered(stem_tokens(self._pieces(field)), self.stop_words)
        return stem_tokens(self.words(field))

    def _pieces(self, field: str) -> Column:
        """Tokenize a field, skipping costly handling of trailing empty tokens if `drop_empty`."""
        if self.drop_empty and field in PROSE_FIELDS:
            return F.split(self.cleaned(field), " ")
        return self.tokens(field)

    def _filtered(self, tokens: Column, stop_words: Sequence[str]) -> Column:
        excluded = [*stop_words, ""] if self.drop_empty else stop_words
        return remove_tokens(tokens, excluded) if excluded else tokens


def field_terms(posts: DataFrame, key: str, extractor: TermRecipe) -> DataFrame:
    """Return each post's key with `text_terms`, `description_terms` and `emoticon_terms`."""
    return posts.select(
        key, *(extractor.terms(f).alias(f"{f}_terms") for f in SEPARATE_FIELDS)
    )


def stack_fields(
    posts: DataFrame, field_tokens: Mapping[str, Column], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot token arrays to one row per post and field: the ID columns, `field` and `tokens`."""
    return posts.select(
        *id_columns, *(tokens.alias(field) for field, tokens in field_tokens.items())
    ).unpivot(list(id_columns), list(field_tokens), "field", "tokens")


def count_emoticons_by_label(posts: DataFrame, extractor: TermRecipe) -> DataFrame:
    """Count posts by label and first emoticon, with each group's share of the label's posts."""
    counts = posts.groupBy(
        "gender", extractor.cleaned("emoticon").alias("emoticon")
    ).agg(F.count("*").alias("n_rows"))
    totals = counts.groupBy("gender").agg(F.sum("n_rows").alias("n_total"))
    share = (F.col("n_rows") / F.col("n_total")).alias("share")
    return counts.join(totals, "gender").select("gender", "emoticon", "n_rows", share)
