"""Hashed word features for language identification: affixes, n-grams and lexicon entries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profilelens.llm import arrays
from profilelens.llm.batches import Texts, lookup_indices

SLOT_BITS = 17
N_SLOTS = 1 << SLOT_BITS
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
_WORD_BOUNDARY = ord(" ")


class Spellings(NamedTuple):
    """Words as lowercase code points, each with a boundary marker at both ends."""

    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spellings":
        """Lowercase words and drop non-letters, which may leave only the two boundary markers."""
        text = Texts.of(words).data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        lowercase_map = np.bincount(code_points).astype(np.uint32)
        for code in np.flatnonzero(lowercase_map).tolist():
            lowercase_map[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
            )
        letters = lowercase_map[code_points]
        letter_indices = np.flatnonzero(letters)
        bounds = np.searchsorted(
            letter_indices, arrays.lengths_to_bounds(pc.utf8_length(words).to_numpy())
        )
        padded = np.insert(
            letters[letter_indices], np.repeat(bounds, 2)[1:-1], _WORD_BOUNDARY
        )
        return cls(padded, bounds + 2 * np.arange(len(bounds)))

    @property
    def has_letters(self) -> np.ndarray:
        """A boolean mask of the words that contain at least one letter."""
        return np.diff(self.bounds) > 2

    def take(self, indices: np.ndarray) -> "Spellings":
        """Return the spellings of the words at `indices`."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        letters = self.letters[arrays.concat_ranges(self.bounds[indices], lengths)]
        return Spellings(letters, arrays.lengths_to_bounds(lengths))

    def parts(self, chunk_size: int) -> Iterator["Spellings"]:
        """Yield consecutive chunks of up to `chunk_size` words. There is always at least one."""
        for start in range(0, len(self.bounds), chunk_size):
            bounds = self.bounds[start : start + chunk_size + 1]
            yield Spellings(self.letters[bounds[0] : bounds[-1]], bounds - bounds[0])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        positional_hashes = arrays.mix64(
            (arrays.positions(self.bounds) << 32) | self.letters
        )
        return arrays.row_sums(positional_hashes, self.bounds, np.uint64)


class Lexicon(NamedTuple):
    """Hashes of frequent words, each with a hash of the set of languages it is frequent in."""

    words: np.ndarray
    listings: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, languages: np.ndarray, words_per_language: int
    ) -> "Lexicon":
        """Build a lexicon of each language's most frequent words from labelled word hashes."""
        top_words = []
        for language in range(int(languages.max()) + 1):
            words, counts = np.unique(hashes[languages == language], return_counts=True)
            top_indices = np.argsort(-counts, kind="stable")[:words_per_language]
            top_words.append(words[top_indices[counts[top_indices] > 1]])
        words, inverse = np.unique(np.concatenate(top_words), return_inverse=True)
        language_hashes = np.repeat(
            arrays.mix64(np.arange(len(top_words))), list(map(len, top_words))
        )
        language_set_hashes = np.zeros(len(words), np.uint64)
        np.add.at(language_set_hashes, inverse, language_hashes)
        return cls(words, language_set_hashes)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hash and language-set hash, or zeros for out-of-vocabulary words."""
        indices = lookup_indices(hashes, self.words)
        oov_hash = np.uint64(0)
        return (
            np.append(self.words, oov_hash)[indices],
            np.append(self.listings, oov_hash)[indices],
        )


class WordFeatures(NamedTuple):
    """Feature slots for the n-grams at each letter and each word's affixes and lexicon entries."""

    of_letters: list[np.ndarray]
    of_words: list[np.ndarray]
    bounds: np.ndarray

    @classmethod
    def of(cls, spellings: Spellings, lexicon: Lexicon) -> "WordFeatures":
        """Extract features. N-grams never span words, and affixes include the boundary marker."""
        letters, bounds = spellings
        remaining = arrays.remaining_in_row(bounds)
        ngram_hashes = np.zeros(len(letters), np.uint64)
        ngram_slots, word_features = [], list(lexicon.look_up(spellings.hashes()))
        for n in range(1, _LONGEST_AFFIX + 2):
            ngram_hashes += np.roll(letters, 1 - n) * (remaining >= n)
            ngram_hashes *= arrays.GOLDEN_GAMMA
            if n <= _LONGEST_NGRAM:
                ngram_slots.append(_hashes_to_slots(ngram_hashes))
            if n > 1:
                word_features += [
                    ngram_hashes[bounds[:-1]],
                    ngram_hashes[np.maximum(bounds[1:] - n, bounds[:-1])],
                ]
        salted_hashes = [
            arrays.mix64(hashes + salt) for salt, hashes in enumerate(word_features)
        ]
        return cls(ngram_slots, list(map(_hashes_to_slots, salted_hashes)), bounds)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's score under one label's weights."""
        per_letter = sum(weights[slots] for slots in self.of_letters)
        ngram_scores = (
            arrays.row_sums(per_letter, self.bounds, np.float32) * self._gram_values
        )
        return ngram_scores + sum(weights[slots] for slots in self.of_words)

    def gradient(self, grad_scores: np.ndarray) -> np.ndarray:
        """Return the gradient for one label's weights, given the gradient for its `scores`."""
        per_letter = arrays.repeat_per_value(
            grad_scores * self._gram_values, self.bounds
        )
        values = [per_letter] * len(self.of_letters) + [grad_scores] * len(
            self.of_words
        )
        slots = np.concatenate(self.of_letters + self.of_words)
        return np.bincount(slots, np.concatenate(values), N_SLOTS).astype(np.float32)

    @property
    def _gram_values(self) -> np.ndarray:
        """A per-word scale of 1 / sqrt(n-gram count), since overlapping n-grams are correlated."""
        return 1 / np.sqrt(np.diff(self.bounds), dtype=np.float32)


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)
