"""Porter2 English stemming, the only text processing step with no Spark built-in.

Tokens reach Python as Arrow batches and are processed in slices. Only the distinct tokens of a
slice are stemmed, and each task caches its stems, so frequent words cost one dictionary lookup
and no shuffle is needed.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Workers don't release Python string memory after a task, so limit how many strings they hold.
_SLICE_TOKENS = 131_072
_REMEMBERED_BYTES = 8 << 20
# Memory overhead per cache entry (word, stem and dict slot), excluding the characters.
_ENTRY_BYTES = 112

# Word and suffix lists from the published algorithm, in step order.
EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
FINISHED_AS_SINGULAR = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}
DOUBLED_LETTERS = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
DOUBLE_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
DERIVING_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
ONLY_AFTER_LETTERS = {"ogi": tuple("l"), "li": tuple("cdeghkmnrt"), "ion": tuple("st")}

# A "y" that acts as a consonant is temporarily marked as "Y" during stemming.
_CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
_VOWEL = re.compile(r"[aeiouy]")
_SYLLABLE = r"[^aeiouy]*[aeiouy]+[^aeiouy]"
_BEFORE_REGIONS = re.compile(
    rf"(gener|commun|arsen|{_SYLLABLE}|.*)({_SYLLABLE}|.*)", re.DOTALL
)
_SHORT_SYLLABLE = re.compile(r"[^aeiouy][aeiouy][^aeiouywxY]|[aeiouy][^aeiouy]")


def _sort_longest_first(suffixes: Iterable[str]) -> tuple[str, ...]:
    return tuple(sorted(suffixes, key=len, reverse=True))


# Per step: the suffixes, their replacements, and the suffixes that must be in R2, not just R1.
_SUFFIX_STEPS = (
    (_sort_longest_first(DOUBLE_SUFFIXES), DOUBLE_SUFFIXES, ()),
    (_sort_longest_first(DERIVING_SUFFIXES), DERIVING_SUFFIXES, ("ative",)),
    (_sort_longest_first(RESIDUAL_SUFFIXES), RESIDUAL_SUFFIXES, RESIDUAL_SUFFIXES),
)


def _split_suffix(word: str, suffixes: tuple[str, ...]) -> tuple[str, str]:
    if word.endswith(suffixes):
        for suffix in suffixes:
            if word.endswith(suffix):
                return word[: -len(suffix)], suffix
    return word, ""


def _ends_with_short_syllable(part: str) -> bool:
    return _SHORT_SYLLABLE.fullmatch(part[-3:]) is not None


def _strip_plural_suffix(word: str) -> str:
    word, _ = _split_suffix(word, ("'s'", "'s", "'"))
    base, suffix = _split_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and _VOWEL.search(base[:-1]) else word


def _strip_verb_suffix(word: str, r1_start: int) -> str:
    base, suffix = _split_suffix(word, ("eedly", "ingly", "edly", "eed", "ing", "ed"))
    if suffix in ("eed", "eedly"):
        return base + "ee" if len(base) >= r1_start else word
    if not suffix or not _VOWEL.search(base):
        return word
    if base.endswith(DOUBLED_LETTERS):
        return base[:-1]
    is_short = len(base) == r1_start and _ends_with_short_syllable(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _strip_final_letter(word: str, r1_start: int, r2_start: int) -> str:
    base = word[:-1]
    if len(base) >= r2_start and word.endswith(("e", "ll")):
        return base
    if (
        len(base) >= r1_start
        and word.endswith("e")
        and not _ends_with_short_syllable(base)
    ):
        return base
    return word


def stem(word: str) -> str:
    """Stem a lowercase word. Any character other than a, e, i, o, u and y counts as a consonant."""
    if len(word) <= 2 or word in EXCEPTIONS:
        return EXCEPTIONS.get(word, word)
    word = word.removeprefix("'")
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    r1_start, r2_start = _BEFORE_REGIONS.match(word).span(2)

    word = _strip_plural_suffix(word)
    if word in FINISHED_AS_SINGULAR:
        return word
    word = _strip_verb_suffix(word, r1_start)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    for suffixes, replacements, r2_suffixes in _SUFFIX_STEPS:
        base, suffix = _split_suffix(word, suffixes)
        if not suffix or len(base) < (r2_start if suffix in r2_suffixes else r1_start):
            continue
        if base.endswith(ONLY_AFTER_LETTERS.get(suffix, "")):
            word = base + replacements[suffix]
    return _strip_final_letter(word, r1_start, r2_start).replace("Y", "y")


class _KnownStems(dict):
    """Per-task stem cache that is cleared when it reaches its memory limit."""

    n_bytes = 0

    def __missing__(self, word: str) -> str:
        if self.n_bytes >= _REMEMBERED_BYTES:
            self.clear()
            self.n_bytes = 0
        self.n_bytes += _ENTRY_BYTES + 2 * len(word)
        return self.setdefault(word, stem(word))

    def of(self, tokens: pa.Array) -> pa.Array:
        """Return the stem of each token."""
        chunks = [tokens[:0]]
        for start in range(0, len(tokens), _SLICE_TOKENS):
            encoded = tokens.slice(start, _SLICE_TOKENS).dictionary_encode()
            vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
            vocabulary_stems = pa.array(
                [self[word] for word in vocabulary], tokens.type
            )
            chunks.append(vocabulary_stems.take(encoded.indices))
        return pa.concat_arrays(chunks)


def stem_tokens(tokens: Column) -> Column:
    """Stem an array of lowercase tokens, preserving order, duplicates and empty tokens."""
    cache = _KnownStems()

    @F.arrow_udf(ArrayType(StringType()))
    def stems(batch: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            batch.offsets, cache.of(batch.values), mask=batch.is_null()
        )

    return stems(tokens)


def stem_word(word: Column) -> Column:
    """Stem a column of single lowercase words."""
    return stem_tokens(F.array(word))[0]
