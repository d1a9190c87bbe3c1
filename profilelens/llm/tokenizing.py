"""Tokenize text with the `tokenizers` library, caching the token ids of each distinct word."""

import hashlib
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, partial
from operator import attrgetter
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from profilelens.llm import arrays
from profilelens.llm.batches import Texts, Words
from profilelens.llm.documents import corpus

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_MEMO_SLOTS = 1 << 22
_MAX_MEMO_IDS = 1 << 23
# Latin letters, except the dotted capital I, whose lowercase form ends in a combining mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180)))).replace("İ", "")
# Exclude the apostrophe, which can be part of a word, and "<", which can be part of an added token.
_MARKS = punctuation.replace("'", "").replace("<", "")
# Synthetic text with each kind of whitespace between letters, digits, diacritics and punctuation.
_PROBE = " It's 12  34\tof the\n\nNew York ,\r\n. e ́a\x0bΟΔΟΣ\x0c日本 語 's "


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is broadcast to the executors and appends `end_id` to each document."""

    shared: Broadcast
    sha256: str
    n_ids: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> "Encoder":
        """Load a local tokenizer JSON file, by default `DEFAULT_TOKENIZER` in $TOKENIZER_DIR."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_bytes()
        vocab_size = (
            max(*Tokenizer.from_buffer(definition).get_vocab().values(), end_id) + 1
        )
        broadcast_state = spark.sparkContext.broadcast({"definition": definition})
        return cls(
            broadcast_state, hashlib.sha256(definition).hexdigest(), vocab_size, end_id
        )

    @property
    def dtype(self) -> str:
        """The narrowest little-endian dtype that fits every token id."""
        return "<u2" if self.n_ids <= 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the bounds of each text."""
        ids, bounds = self._memo.encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word separately, without end tokens, and return flattened ids and bounds."""
        return self._memo.encode_words(words)

    @property
    def _memo(self) -> "_Memo":
        # Workers reuse broadcast values, so a word cache stored there persists across tasks.
        state = self.shared.value
        if "memo" not in state:
            state["memo"] = _Memo(
                Tokenizer.from_buffer(state["definition"]), self.dtype
            )
        return state["memo"]


def replace_invalid_utf8(docs: DataFrame) -> DataFrame:
    """Return the corpus with invalid UTF-8 sequences replaced by U+FFFD."""
    return corpus(docs).withColumn("text", F.make_valid_utf8("text"))


def ids_to_binary(ids: np.ndarray, bounds: np.ndarray, dtype: str = "<u4") -> pa.Array:
    """Serialize each row of token ids to a binary value."""
    typed_ids = ids.astype(dtype, copy=False)
    return Texts(typed_ids.view(np.uint8), bounds * typed_ids.itemsize).column(
        pa.binary()
    )


class _Memo:
    """Memoizing encoder that works per word if the tokenizer drops whitespace, else per text.

    Words are cached by 64-bit hash in a table with two candidate slots per word. The cache is
    cleared once it exceeds `_MAX_MEMO_IDS` token ids.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.dtype = dtype
        self.plain_word, self.spellings = _build_plain_word_rules(tokenizer)
        self.mark_ids = cache(partial(_text_ids, tokenizer))
        self._forget()
        per_word_ids, _ = self.encode_words(Texts.of(pa.array(_PROBE.split())).words())
        self.splits_at_spaces = per_word_ids.tolist() == _text_ids(tokenizer, _PROBE)
        if not self.splits_at_spaces:
            self.plain_word = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.splits_at_spaces:
            return self._in_full(texts)
        words = Texts.of(texts).words()
        ids, bounds = self.encode_words(words)
        return ids, bounds[words.bounds]

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if self.bounds[self.size] > _MAX_MEMO_IDS:
            self._forget()
        entries = self._entries(words, self._learn_words)
        return _take_rows(self.ids, self.bounds, entries)

    def _forget(self) -> None:
        """Clear the cache. Empty slots point to sentinel entry 0, which matches no word."""
        self.slots, self.size = np.zeros(_MEMO_SLOTS, np.int32), 1
        self.hashes, self.bounds = np.zeros(1, np.int64), np.zeros(2, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _entries(
        self, words: Words, on_miss: Callable[[np.ndarray, pa.Array], np.ndarray]
    ) -> np.ndarray:
        """Return each word's cache entry, calling `on_miss` for the distinct uncached words."""
        hashes = words.hashes().view(np.int64)
        entries = self.slots[_memo_slot(hashes, 0)].astype(np.int64)
        misses = np.flatnonzero(self.hashes[entries] != hashes)
        entries[misses] = self.slots[_memo_slot(hashes[misses], 1)]
        misses = misses[self.hashes[entries[misses]] != hashes[misses]]

        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        starts = words.starts[misses[first_indices]]
        lengths = words.lengths[misses[first_indices]]
        new_words = Texts(
            words.texts.data[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_bounds(lengths),
        )
        entries[misses] = on_miss(new_hashes, new_words.column(pa.string()))[inverse]
        return entries

    def _learn_words(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        if not self.plain_word:
            return self._add(hashes, *self._in_full(words))
        is_plain = np.asarray(pc.match_substring_regex(words, self.plain_word))
        entries = np.empty(len(words), np.int64)
        entries[is_plain] = self._learn_plain_words(
            hashes[is_plain], words.filter(is_plain)
        )
        entries[~is_plain] = self._add(
            hashes[~is_plain], *self._in_full(words.filter(~is_plain))
        )
        return entries

    def _learn_plain_words(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Cache each word as the ids of its ASCII-lowercased base plus its trailing punctuation."""
        base_words = pc.ascii_lower(pc.ascii_rtrim(words, _MARKS))
        entries = self._entries(Texts.of(base_words).words(), self._learn_bare_words)
        is_variant = np.asarray(pc.not_equal(words, base_words))
        ids, bounds = _take_rows(self.ids, self.bounds, entries[is_variant])
        suffixes = pc.utf8_ltrim(words.filter(is_variant), _LETTERS).dictionary_encode()
        distinct_encodings = self._flat(
            map(self.mark_ids, suffixes.dictionary.to_pylist())
        )
        suffix_ids, suffix_bounds = _take_rows(
            *distinct_encodings, suffixes.indices.to_numpy()
        )
        ids = np.insert(
            ids, arrays.repeat_per_value(bounds[1:], suffix_bounds), suffix_ids
        )
        entries[is_variant] = self._add(hashes[is_variant], ids, bounds + suffix_bounds)
        return entries

    def _learn_bare_words(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        normalized = [
            w if w.isascii() else w.translate(self.spellings) for w in np.asarray(words)
        ]
        get_ids = partial(map, attrgetter("id"))
        return self._add(
            hashes, *self._flat(map(get_ids, map(self.model.tokenize, normalized)))
        )

    def _add(
        self, hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        entries = self.size + np.arange(len(hashes))
        is_occupied = self.slots[_memo_slot(hashes, 0)] > 0
        self.slots[_memo_slot(hashes, is_occupied)] = entries
        n_ids = self.bounds[self.size]
        self.ids = _write_with_resize(self.ids, n_ids, ids)
        self.hashes = _write_with_resize(self.hashes, self.size, hashes)
        self.bounds = _write_with_resize(self.bounds, self.size, n_ids + bounds)
        self.size += len(hashes)
        return entries

    def _in_full(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._flat(_text_ids(self.tokenizer, text) for text in texts.to_pylist())

    def _flat(self, rows: Iterable[Iterable[int]]) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = [], [0]
        for row in rows:
            ids += row
            bounds.append(len(ids))
        return np.fromiter(ids, self.dtype), np.fromiter(bounds, np.int64)


def _text_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _build_plain_word_rules(tokenizer: Tokenizer) -> tuple[str | None, dict[int, str]]:
    """Return a regex for plain words (or None) and a translation table for their letters.

    For a plain word, the normalizer and pre-tokenizer only map individual letters, lowercase A-Z
    and split off trailing punctuation. They account for two thirds of the encoding time per word,
    so plain words take a fast path that skips them.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    no_plain_added_tokens = all("<" in token.content for token in added_tokens)
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer and no_plain_added_tokens):
        return None, {}

    def get_first_pretoken(text: str) -> str:
        pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text)
        )
        return pretokens[0][0] if pretokens else ""

    char_map = {
        ord(c): c.lower() if c.isascii() else get_first_pretoken(c) for c in _LETTERS
    }
    for letters, suffixes in ((_LETTERS, _MARKS), (ascii_letters, ".,;:!?")):
        if {get_first_pretoken(letters + suffix) for suffix in suffixes} == {
            letters.translate(char_map)
        }:
            return f"^[{letters}]+[{re.escape(suffixes)}]{{0,3}}$", char_map
    return None, {}


def _take_rows(
    ids: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and bounds of the rows at `indices`."""
    starts = bounds[indices]
    lengths = bounds[indices + 1] - starts
    return ids[arrays.concat_ranges(starts, lengths)], arrays.lengths_to_bounds(lengths)


def _memo_slot(hashes: np.ndarray, probe_index: int | np.ndarray) -> np.ndarray:
    return (hashes >> 32 * probe_index) & (_MEMO_SLOTS - 1)


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at offset `start` and return the array, or a larger copy if it had to grow."""
    end = start + len(values)
    if end > len(array):
        array = np.pad(array, (0, end + end // 4 - len(array)))
    array[start:end] = values
    return array
