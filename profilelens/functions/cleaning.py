"""Text normalisation and emoticon extraction for posts and profile descriptions."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML tag pattern, word characters, and the characters allowed in a description.
# Characters are listed explicitly: Java matches such a class with one lookup, whereas ranges like
# "a-z" need a chain of calls, which makes cleaning seven times slower overall.
HTML_TAG_PATTERN = r"<[^>]*>"
WORD_CHARACTERS = f"{ascii_letters}{digits}_"
WHITELIST = f" '{ascii_letters}{digits},.?!"

# Emoticons: a :shortcode:, a heart, or a mouth-first or eyes-first face. The default pattern
# accepts any non-digit as the mouth of a mouth-first face, so "note:" yields "e:", but the
# model features depend on this pattern. The strict pattern accepts only valid mouth characters.
EMOTICON_PATTERN = (
    r"(:\w+:|<[/\\]?3|\D[-^]?[:;=]|[:;=B8][-^]?[3DOPp@$*\\)(/|])(?=[\s!.?]|$)"
)
STRICT_EMOTICON_PATTERN = (
    r"(:\w+:|<[/\\]?3|[()\\D|*$][-^]?[:;=]|[:;=B8][-^]?[3DOPp@$*\\)(/|])(?=[\s!.?]|$)"
)

# Every emoticon has one of ":;=<B8" among its first three characters. Skipping ahead to just before
# the first of these, without trying the alternatives, halves the cost of a search.
_EMOTICON_PREFIX_PATTERN = r"(?s)\A(?:[^:;=<B8]*(?=[^:;=<B8]{2}))?+.*?"

# Matches from an unclosed "<" to the end of the text. Consuming this in one match avoids
# rescanning the text for every unclosed "<".
_UNCLOSED_TAG_PATTERN = r"<[^>]*+\z"


def strip_tags(text: Column) -> Column:
    """Remove HTML tags, defined as any substring from a "<" through the next ">"."""
    stripped = F.regexp_replace(
        text, f"({_UNCLOSED_TAG_PATTERN})|{HTML_TAG_PATTERN}", "$1"
    )
    return F.when(text.contains("<"), stripped).otherwise(text)


def count_tags(text: Column) -> Column:
    """Count the tags that `strip_tags` removes."""
    matches = F.regexp_extract_all(
        text, F.lit(f"{_UNCLOSED_TAG_PATTERN}|({HTML_TAG_PATTERN})"), 1
    )
    return F.when(~text.contains("<"), 0).otherwise(
        F.array_size(F.array_remove(matches, ""))
    )


def first_emoticon(text: Column, strict: bool = False) -> Column:
    """Return the first emoticon, or "" if there is none."""
    return F.regexp_extract(
        text,
        _EMOTICON_PREFIX_PATTERN
        + (STRICT_EMOTICON_PATTERN if strict else EMOTICON_PATTERN),
        1,
    )


def extract_all_emoticons(text: Column) -> Column:
    """Return all emoticons matching the strict pattern, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(STRICT_EMOTICON_PATTERN), 1)


def keep_whitelisted_chars(text: Column) -> Column:
    """Remove all characters except ASCII letters, digits, spaces and ``',.?!``."""
    return F.regexp_replace(text, f"[^{WHITELIST}]", "")


def normalize(text: Column) -> Column:
    """Replace each non-word character with a space, then lowercase.

    The order matters: a few non-ASCII capitals, such as the Kelvin sign, lowercase to ASCII.
    """
    return F.lower(F.regexp_replace(text, f"[^ {WORD_CHARACTERS}]", " "))


def clean_text(text: Column) -> Column:
    """Strip HTML tags from post text and normalise it."""
    return normalize(strip_tags(text))


def clean_description(description: Column) -> Column:
    """Remove non-whitelisted characters from a description and normalise it."""
    return normalize(keep_whitelisted_chars(description))
