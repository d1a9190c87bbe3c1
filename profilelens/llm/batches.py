"""Vectorized text processing in batches of a few MB, with no Python object per word or byte."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from profilelens.llm import arrays

SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
# Longer words are rare enough to be hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Texts(NamedTuple):
    """Strings stored as a contiguous byte buffer with per-string bounds."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        large_binary = column.cast(pa.large_binary())
        _, offsets, data = large_binary.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def column(self, data_type: pa.DataType) -> pa.Array:
        """Convert the texts to an Arrow string or binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        large_binary = pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        )
        return large_binary.cast(pa.binary()).view(data_type)

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds)

    def in_words(self) -> np.ndarray:
        """Return a mask of bytes other than ASCII whitespace (space and 0x09-0x0D)."""
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)

    def words(self) -> "Words":
        """Tokenize all texts on ASCII whitespace."""
        starts, ends = arrays.find_true_runs(self.in_words(), self.bounds)
        return Words(self, starts, ends - starts, np.searchsorted(starts, self.bounds))


class Words(NamedTuple):
    """Byte offsets and lengths of the words in `texts`, with `bounds` grouping them by text."""

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return all words as a single string array."""
        packed = Texts(
            self.texts.data[self.texts.in_words()],
            arrays.lengths_to_bounds(self.lengths),
        )
        return packed.column(pa.string())

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by `mask` into one space-separated string per text."""
        word_lists = to_list_array(
            self.strings().filter(mask), arrays.lengths_to_bounds(mask)[self.bounds]
        )
        return pc.binary_join(word_lists, " ")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        data = self.texts.data
        starts = self.starts
        lengths = self.lengths
        chunks = arrays.sliding_uint64(data)
        hashes = arrays.mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                data[starts[index] :][: lengths[index]]
            )
        return hashes + lengths.view(np.uint64)

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the `width`-word window starting at each word.

        Windows are truncated at the end of each text.
        """
        padding = width - 1
        indices = np.arange(len(self.starts)) + padding * arrays.value_row_indices(
            self.bounds
        )
        size = len(self.starts) + padding * len(self.bounds)
        padded = np.zeros(size + padding, np.uint64)
        padded[indices] = self.hashes()
        rolling_hashes = np.zeros(size, np.uint64)
        for offset in range(width):
            rolling_hashes *= arrays.GOLDEN_GAMMA
            rolling_hashes += padded[offset : offset + size]
        return arrays.mix64(rolling_hashes[indices])


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with under `max_bytes` in `column`, not counting the last row."""
    for batch in filter(len, batches):
        bounds = arrays.group_bounds(
            Texts.of(batch[column]).bounds[:-1] // max_bytes
        ).tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each Arrow batch slice of a DataFrame (see `slice_batches`).

    Transferring a batch to Python holds several copies of it off-heap, so this sets a small Arrow
    batch size on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return df.mapInArrow(
        lambda batches: map(func, slice_batches(batches, column, max_bytes)), schema
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row bounds."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def flatten_lists(
    column: pa.Array | pa.ChunkedArray, field: str | None = None
) -> np.ndarray:
    """Flatten a list column to a NumPy array, optionally extracting one struct field."""
    values = pc.list_flatten(column)
    return (pc.struct_field(values, field) if field else values).to_numpy(
        zero_copy_only=False
    )


def list_bounds(column: pa.Array) -> np.ndarray:
    """Return the row bounds for the output of `flatten_lists`. Null lists count as empty."""
    return arrays.lengths_to_bounds(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def to_struct_list_array(
    fields: dict[str, np.ndarray | pa.Array], bounds: np.ndarray
) -> pa.Array:
    """Build an Arrow list-of-structs array from flat field values and row bounds."""
    return to_list_array(pa.record_batch(fields).to_struct_array(), bounds)


def to_span_list_array(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Group sorted spans of a flat array into per-row lists of relative `start` and `length`."""
    span_bounds = np.searchsorted(starts, bounds)
    fields = {
        "start": starts - arrays.repeat_per_value(bounds[:-1], span_bounds),
        "length": ends - starts,
    }
    return to_struct_list_array(fields, span_bounds)


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def pack_into_buckets(
    hashes: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition entries by the high 32 bits of their hashes into one row of lists per `bucket`.

    Spark's overhead is per row, so packing makes it practical to shuffle an entry for every word
    in a corpus.
    """
    buckets = (((hashes >> 32) * np.uint64(n_buckets)) >> 32).view(np.int64)
    order = arrays.stable_argsort(buckets)
    bounds = arrays.group_bounds(buckets[order])
    packed = {
        name: to_list_array(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[bounds[:-1]]], **packed})
