"""Helpers for flattened ragged arrays, where row i is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds (cumulative offsets)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def repeat_per_value(per_row: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Repeat each row's entry once for every value in that row."""
    return np.repeat(per_row, np.diff(bounds), axis=0)


def value_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return repeat_per_value(np.arange(len(bounds) - 1), bounds)


def positions(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(bounds[-1]) - repeat_per_value(bounds[:-1], bounds)


def remaining_in_row(bounds: np.ndarray) -> np.ndarray:
    """Return the number of values from each position to the end of its row, inclusive."""
    return repeat_per_value(bounds[1:], bounds) - np.arange(bounds[-1])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], axis=0, dtype=dtype)
    return sums


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of True, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions in any range. Ranges may overlap."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def group_start_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first entry in each group of equal keys."""
    is_start = np.ones(len(sorted_keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return is_start


def group_bounds(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return the bounds of each group of equal keys."""
    return np.append(
        np.flatnonzero(group_start_mask(*sorted_keys)), len(sorted_keys[0])
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its key when both fit in an int64.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each offset as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
