"""Word-level substring deduplication: remove passages that occur earlier in the corpus.

1. **Index.** Split each document into non-overlapping blocks of half a window, so that every window
   contains at least one complete block.
2. **Probe.** Look up the block-length rolling window at every word position among the blocks. A
   duplicate and its earlier occurrence therefore always share a match.
3. **Extend.** Extend each match in both directions to all full windows that contain it. A block
   shared by a million documents would produce a trillion pairs, so matches are not extended
   pairwise. Instead, extensions are grouped by 128-bit fingerprint, and all but the earliest are
   duplicates. Overlapping or adjacent duplicate windows are then merged into maximal spans.

Duplicates within an input slice are resolved map-side and send only one entry to their hash bucket,
so even very common passages cannot overload a task.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.llm import arrays
from profilelens.llm.batches import (
    Texts,
    Words,
    pack_into_buckets,
    flatten_lists,
    list_bounds,
    to_list_array,
    map_slices,
    to_span_list_array,
)
from profilelens.llm.documents import corpus
from profilelens.llm.shuffles import num_partitions_for, stage, total

_BYTES_PER_WORD = 6
# Number of hash bits used to sort a slice's windows. Equality checks still use all 64 bits.
_SLICE_KEY_BITS = 40

_POSITION_FIELDS = "doc_id array<bigint>, position array<int>, settled array<boolean>"
_PROBES_SCHEMA = f"bucket bigint, key array<int>, {_POSITION_FIELDS}"
_EXTENSIONS_SCHEMA = (
    f"bucket bigint, left array<bigint>, right array<bigint>, {_POSITION_FIELDS}"
)
_SELECTED_SCHEMA = "bucket bigint, doc_id array<bigint>, position array<int>"
_POSITIONS_SCHEMA = "doc_id bigint, positions array<int>"
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    spans array<struct<start: bigint, length: bigint>>, text string"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. Windows are matched against the original input, so they may overlap their earlier
    occurrence. Each task holds the windows for about `bucket_bytes` of text at a time; this setting
    does not affect the result.

    Returns one row per document with `n_words`, `n_removed`, the removed `spans` in words, and
    `text`, the remaining words joined by single spaces. Null or empty texts have no words, and long
    texts are never truncated. Rows with a null id are dropped, and rows with the same id are treated
    as one document rather than as duplicates. Empty input gives empty output.
    """
    texts = corpus(docs)
    n_buckets = num_partitions_for(total(texts, F.octet_length("text")), bucket_bytes)
    probes = map_slices(
        texts, partial(_build_probes, window, n_buckets), _PROBES_SCHEMA
    )
    matches = _filter_positions(probes, partial(_is_block_match, window), n_buckets)

    match_bytes = (
        total(matches, F.size("positions")) * _block_length(window) * _BYTES_PER_WORD
    )
    extend = partial(
        _extend_matches,
        window,
        min(num_partitions_for(match_bytes, bucket_bytes), n_buckets),
    )
    extensions = map_slices(texts.join(matches, "doc_id"), extend, _EXTENSIONS_SCHEMA)
    repeats = _filter_positions(extensions, _is_repeat, n_buckets)
    return map_slices(
        texts.join(repeats, "doc_id", "left"),
        partial(_remove_repeats, window),
        _RESULT_SCHEMA,
    )


def _block_length(window: int) -> int:
    return (window + 1) // 2


def _filter_positions(
    entries: DataFrame, predicate: Callable[[pa.Table], np.ndarray], n_buckets: int
) -> DataFrame:
    """Collect each document's `positions` that were resolved map-side or satisfy `predicate`.

    The predicate is evaluated per bucket. A duplicated document has positions in nearly every
    bucket, so they are packed into `n_buckets` buckets keyed by document for the second shuffle,
    rather than emitted as one row per document and bucket.
    """

    def filter_bucket(packed: pa.Table) -> pa.Table:
        bucket = _unpack_bucket(packed)
        is_selected = bucket["settled"].to_numpy().copy()
        is_selected[~is_selected] = predicate(bucket.filter(~is_selected))
        matches = {
            name: bucket[name].to_numpy()[is_selected]
            for name in ("doc_id", "position")
        }
        return pa.Table.from_batches(
            [pack_into_buckets(arrays.mix64(matches["doc_id"]), n_buckets, **matches)]
        )

    def collect_positions(packed: pa.Table) -> pa.Table:
        matches = _unpack_bucket(packed).sort_by("doc_id")
        doc_ids = matches["doc_id"].to_numpy()
        bounds = arrays.group_bounds(doc_ids)
        positions = to_list_array(matches["position"].to_numpy(), bounds)
        return pa.table({"doc_id": doc_ids[bounds[:-1]], "positions": positions})

    selected = entries.groupBy("bucket").applyInArrow(filter_bucket, _SELECTED_SCHEMA)
    return stage(
        selected.groupBy("bucket").applyInArrow(collect_positions, _POSITIONS_SCHEMA)
    )


def _unpack_bucket(packed: pa.Table) -> pa.Table:
    return pa.table(
        {name: flatten_lists(packed[name]) for name in packed.column_names[1:]}
    )


def _build_probes(window: int, n_buckets: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one entry per rolling window. Block-aligned windows are the indexed blocks."""
    words = Texts.of(batch["text"]).words()
    length = _block_length(window)
    starts = np.flatnonzero(arrays.remaining_in_row(words.bounds) >= length)
    hashes = words.window_hashes(length)[starts]

    # Identical windows in this slice all count as matches. Look up only one, preferring a block.
    is_probe_only = arrays.positions(words.bounds)[starts] % length != 0
    local_keys = (hashes >> (64 - _SLICE_KEY_BITS)).view(np.int64)
    order = arrays.stable_argsort(2 * local_keys + is_probe_only)
    is_first = arrays.group_start_mask(hashes[order])
    is_unique = is_first & np.roll(is_first, -1)
    lookups = np.sort(order[is_first])
    resolved = np.sort(order[~is_unique])
    keys = {"key": hashes[lookups].astype(np.int32)}
    return _entries(
        batch,
        words,
        n_buckets,
        starts[lookups],
        hashes[lookups],
        keys,
        starts[resolved],
    )


def _is_block_match(window: int, bucket: pa.Table) -> np.ndarray:
    """Flag windows whose key occurs more than once, including in at least one indexed block."""
    keys = bucket["key"].to_numpy().view(np.uint32)
    is_block = bucket["position"].to_numpy() % _block_length(window) == 0
    order = arrays.stable_argsort(keys)
    group_bounds = arrays.group_bounds(keys[order])
    is_shared = arrays.row_sums(is_block[order], group_bounds, bool) & (
        np.diff(group_bounds) > 1
    )
    is_match = np.empty(len(keys), bool)
    is_match[order] = arrays.repeat_per_value(is_shared, group_bounds)
    return is_match


def _extend_matches(
    window: int, n_buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build one entry per full window that has a match starting in its first half."""
    words = Texts.of(batch["text"]).words()
    length = _block_length(window)
    matches = _to_batch_positions(batch, words)
    doc_offsets = flatten_lists(batch["positions"])
    is_candidate = arrays.ranges_to_mask(
        matches - np.minimum(doc_offsets, length - 1), matches + 1, len(words.starts)
    )
    starts = np.flatnonzero(
        is_candidate & (arrays.remaining_in_row(words.bounds) >= window)
    )

    half_hashes = words.window_hashes(length).view(np.int64)
    left = half_hashes[starts]
    right = half_hashes[starts + window - length]
    doc_ids = arrays.repeat_per_value(batch["doc_id"].to_numpy(), words.bounds)[starts]
    is_duplicate = _has_earlier_duplicate(left, right, doc_ids, starts)
    keys = {"left": left[~is_duplicate], "right": right[~is_duplicate]}
    hashes = arrays.mix64(keys["left"]) ^ keys["right"].view(np.uint64)
    return _entries(
        batch,
        words,
        n_buckets,
        starts[~is_duplicate],
        hashes,
        keys,
        starts[is_duplicate],
    )


def _is_repeat(bucket: pa.Table) -> np.ndarray:
    columns = ("left", "right", "doc_id", "position")
    return _has_earlier_duplicate(*(bucket[name].to_numpy() for name in columns))


def _has_earlier_duplicate(
    left: np.ndarray, right: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    order = np.lexsort((positions, doc_ids, right, left))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~arrays.group_start_mask(left[order], right[order])
    return is_duplicate


def _entries(
    batch: pa.RecordBatch,
    words: Words,
    n_buckets: int,
    lookup_positions: np.ndarray,
    hashes: np.ndarray,
    keys: dict[str, np.ndarray],
    resolved_positions: np.ndarray,
) -> pa.RecordBatch:
    """Partition `lookup_positions` by hash and `resolved_positions` by document."""
    all_positions = np.concatenate([lookup_positions, resolved_positions])
    doc_ids = arrays.repeat_per_value(batch["doc_id"].to_numpy(), words.bounds)
    return pack_into_buckets(
        np.concatenate([hashes, arrays.mix64(doc_ids[resolved_positions])]),
        n_buckets,
        **{
            name: np.pad(values, (0, len(resolved_positions)))
            for name, values in keys.items()
        },
        doc_id=doc_ids[all_positions],
        position=arrays.positions(words.bounds)[all_positions].astype(np.int32),
        settled=np.arange(len(all_positions)) >= len(lookup_positions),
    )


def _to_batch_positions(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Convert `positions` from document-relative to batch-relative word offsets."""
    column = batch["positions"]
    return flatten_lists(column) + arrays.repeat_per_value(
        words.bounds[:-1], list_bounds(column)
    )


def _remove_repeats(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Texts.of(batch["text"]).words()
    repeats = _to_batch_positions(batch, words)
    is_removed = arrays.ranges_to_mask(repeats, repeats + window, len(words.starts))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": arrays.row_sums(is_removed, words.bounds, np.int64),
            "spans": to_span_list_array(
                *arrays.find_true_runs(is_removed, words.bounds), words.bounds
            ),
            "text": words.joined(~is_removed),
        }
    )
