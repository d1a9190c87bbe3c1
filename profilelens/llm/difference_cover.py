"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from profilelens.llm import arrays


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix offsets of a sequence of non-negative integers, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size, dtype=np.int32)
    # Zero is the end-of-text sentinel and sorts before every symbol.
    text = np.zeros(size + 3, np.int32)
    text[:size] = symbols
    text[:size] += 1

    sample = _sort_sample_suffixes(text, size)
    ranks = np.zeros(size + 3, np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1)
    return _merge_suffixes(text, ranks, sample, size)


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at offsets 1 and 2 mod 3 by their leading triples, recursing on ties."""
    # The first residue class ends with a triple containing the sentinel, separating the two classes.
    sample = np.concatenate(
        [np.arange(1, size + 1, 3), np.arange(2, size, 3)], dtype=np.int32
    )
    ranks = _dense_rank(_key(text[sample], text[sample + 1], text[sample + 2]))
    are_distinct = ranks.max() == len(sample) - 1
    sorted_sample = sample[
        arrays.stable_argsort(ranks) if are_distinct else build_suffix_array(ranks)
    ]
    return sorted_sample[sorted_sample < size]


def _merge_suffixes(
    text: np.ndarray, ranks: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the non-sample suffixes and merge them with the sorted sample.

    Advancing a non-sample suffix and a sample suffix by one or two symbols puts both in the sample,
    where their ranks break the tie. A non-sample suffix's output position is the total number of
    smaller suffixes across the residue classes.
    """
    non_sample = np.arange(0, size, 3, dtype=np.int32)
    non_sample = non_sample[
        arrays.stable_argsort(_key(text[non_sample], ranks[non_sample + 1]))
    ]
    positions = np.arange(len(non_sample))
    residues = sample % 3
    for step in (1, 2):
        suffixes = np.concatenate([non_sample, sample[residues == step]])
        keys = _key(
            *(text[suffixes + offset] for offset in range(step)), ranks[suffixes + step]
        )
        positions += np.searchsorted(keys[len(non_sample) :], keys[: len(non_sample)])

    merged = np.empty(size, np.int32)
    is_sampled = np.ones(size, bool)
    is_sampled[positions] = False
    merged[positions], merged[is_sampled] = non_sample, sample
    return merged


def _key(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Encode each tuple as a single integer sort key that preserves lexicographic order."""
    keys = first.astype(np.int64)
    for digits in others:
        base = int(digits.max()) + 1
        if (int(keys.max()) + 1) * base >= 1 << 63:
            keys = _dense_rank(keys).astype(np.int64)
        keys *= base
        keys += digits
    return keys


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(arrays.group_start_mask(keys[order]), dtype=np.int32) - 1
    return ranks
