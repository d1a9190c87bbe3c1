"""Per-document word shingle sets, ordered by ascending frequency for adaptive prefix filtering.

If two sets have n shingles in common, the first k of those fall within the first
``size - n + k`` of each set. The standard prefix filter uses k = 1. A longer prefix costs more
lookups, but requires k matches and so leaves fewer candidates to verify (Wang, Li and Feng, 2012).
Each document uses the k with the lowest estimated cost.

Shingles are represented by their 64-bit hashes. A shingle unique to one document sorts first and
cannot match, so it counts towards that document's set size but is otherwise dropped.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.llm import arrays
from profilelens.llm.batches import (
    Texts,
    pack_into_buckets,
    flatten_lists,
    to_list_array,
    map_slices,
    lookup_indices,
    to_struct_list_array,
)
from profilelens.llm.shuffles import num_partitions_for, stage, total

MAX_FREQUENT_SHINGLES = 100_000

_SLICE_FREQUENCY_THRESHOLD = 4
_SHINGLES_PER_BUCKET = 1 << 20

_PROFILES_SCHEMA = """
    doc_id bigint, n_shingles bigint, digest binary,
    frequent array<struct<shingle: bigint, n_docs: bigint>>"""
_ENTRIES_SCHEMA = """
    bucket bigint, doc_id array<bigint>, size array<int>, shingle array<bigint>,
    n_docs array<float>"""
_SETS_SCHEMA = "doc_id bigint, size bigint, n_matches bigint, prefix_length int, shared array<bigint>"


def profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Materialize one row per document with `n_shingles` and a 128-bit `digest` of its shingle set.

    The first row of each slice also lists that slice's `frequent` shingles.
    """
    return stage(map_slices(texts, partial(_profile_batch, width), _PROFILES_SCHEMA))


def build_ordered_sets(
    texts: DataFrame,
    profiles: DataFrame,
    width: int,
    min_percent: int,
    max_matches: int,
) -> DataFrame:
    """Build ordered shingle sets for documents with enough shared shingles to reach the threshold.

    Each row has the set `size`, the `shared` shingles in global order, the `prefix_length` within
    that list, and the `n_matches` required in the prefix.

    Shingles are hash-partitioned into buckets for counting. To avoid skew, counts for frequent
    shingles are taken from `profiles` and broadcast instead. These counts need not be exact, as
    they do not affect which similar pairs are found.
    """
    frequent = (
        profiles.select(F.inline("frequent"))
        .groupBy("shingle")
        .agg(F.sum("n_docs").alias("n_docs"))
        .orderBy(F.desc("n_docs"), "shingle")
        .limit(MAX_FREQUENT_SHINGLES)
    )
    frequent_counts = np.array(frequent.collect(), np.int64).reshape(-1, 2).T.copy()
    n_buckets = num_partitions_for(total(profiles, "n_shingles"), _SHINGLES_PER_BUCKET)
    entries = map_slices(
        texts, partial(_entries, width, frequent_counts, n_buckets), _ENTRIES_SCHEMA
    )

    def find_shared(bucket: pa.Table) -> pa.Table:
        return _find_shared_shingles(n_buckets, bucket)

    def build_sets(bucket: pa.Table) -> pa.Table:
        return _build_bucket_sets(min_percent, max_matches, bucket)

    shared = stage(entries.groupBy("bucket").applyInArrow(find_shared, _ENTRIES_SCHEMA))
    return shared.groupBy("bucket").applyInArrow(build_sets, _SETS_SCHEMA)


def choose_match_counts(
    n_docs: np.ndarray,
    bounds: np.ndarray,
    sizes: np.ndarray,
    min_percent: int,
    max_matches: int,
) -> np.ndarray:
    """Choose each set's required number of prefix matches from its shared shingles' `n_docs`.

    A prefix costs one lookup per other document containing each of its shingles, plus one pass over
    the set per candidate. Each candidate accounts for k lookups, including one in the shortest
    prefix, which bounds the candidate count. Cost is estimated against both the smallest possible
    matching set and one of equal size, and the prefix is extended only while both cases benefit.
    """
    cumulative_lookups = np.concatenate([[0], np.cumsum(n_docs - 1, dtype=np.float64)])
    k_values = np.arange(max_matches, 0, -1)[:, None]
    n_matches = min_overlap = _ceil_share(sizes, min_percent, 100)
    for overlap in (
        min_overlap,
        _ceil_share(2 * sizes, min_percent, 100 + min_percent),
    ):
        ends = np.clip(bounds[1:] - overlap + k_values, bounds[:-1], bounds[1:])
        lookups = cumulative_lookups[ends] - cumulative_lookups[bounds[:-1]]
        costs = lookups + sizes * np.minimum(lookups / k_values, lookups[-1])
        n_matches = np.minimum(n_matches, k_values[costs.argmin(axis=0), 0])
    return n_matches


def _ceil_share(values: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    return -(-values * numerator // denominator)


def _compute_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and their row bounds."""
    words = Texts.of(texts).lower().words()
    is_start = (arrays.remaining_in_row(words.bounds) >= width) | (
        arrays.positions(words.bounds) == 0
    )
    hashes = words.window_hashes(width)[is_start].view(np.int64)
    bounds = arrays.lengths_to_bounds(is_start)[words.bounds]
    for row in np.split(hashes, bounds[1:-1]):
        row.sort()
    first_indices = np.flatnonzero(
        arrays.group_start_mask(hashes, arrays.value_row_indices(bounds))
    )
    return hashes[first_indices], np.searchsorted(first_indices, bounds)


def _profile_batch(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingles, bounds = _compute_shingles(width, batch["text"])
    distinct, n_docs = np.unique(shingles, return_counts=True)
    frequent_indices = np.flatnonzero(n_docs >= _SLICE_FREQUENCY_THRESHOLD)
    frequent = {
        "shingle": distinct[frequent_indices],
        "n_docs": n_docs[frequent_indices],
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(bounds),
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(shingles, bounds[1:-1]))
            ),
            "frequent": to_struct_list_array(
                frequent, np.repeat([0, len(frequent_indices)], [1, len(batch)])
            ),
        }
    )


def _entries(
    width: int, known: np.ndarray, n_buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Partition entries by shingle, or by document if the shingle's `n_docs` is already known."""
    shingles, bounds = _compute_shingles(width, batch["text"])
    doc_ids = arrays.repeat_per_value(batch["doc_id"].to_numpy(), bounds)
    n_docs = np.append(known[1], 0).astype(np.float32)[
        lookup_indices(shingles, known[0])
    ]
    return pack_into_buckets(
        arrays.mix64(np.where(n_docs > 0, doc_ids, shingles)),
        n_buckets,
        doc_id=doc_ids,
        size=arrays.repeat_per_value(np.diff(bounds).astype(np.int32), bounds),
        shingle=shingles,
        n_docs=n_docs,
    )


def _find_shared_shingles(n_buckets: int, bucket: pa.Table) -> pa.Table:
    """Count a bucket's shingles, keep those in multiple documents, and repartition by document."""
    entries = {name: flatten_lists(bucket[name]) for name in bucket.column_names[1:]}
    distinct, counts = np.unique(entries["shingle"], return_counts=True)
    doc_freqs = np.append(counts[counts > 1], 1)[
        lookup_indices(entries["shingle"], distinct[counts > 1])
    ]
    entries["n_docs"] = np.where(
        entries["n_docs"] > 0, entries["n_docs"], doc_freqs.astype("f4")
    )
    shared = {name: values[entries["n_docs"] > 1] for name, values in entries.items()}
    return pa.Table.from_batches(
        [pack_into_buckets(arrays.mix64(shared["doc_id"]), n_buckets, **shared)]
    )


def _build_bucket_sets(
    min_percent: int, max_matches: int, bucket: pa.Table
) -> pa.Table:
    doc_ids, sizes, shingles, n_docs = (
        flatten_lists(bucket[name]) for name in bucket.column_names[1:]
    )
    _, doc_indices, n_shared = np.unique(
        doc_ids, return_inverse=True, return_counts=True
    )
    eligible = np.flatnonzero(
        100 * n_shared[doc_indices] >= min_percent * sizes.astype(np.int64)
    )
    order = eligible[
        np.lexsort((shingles[eligible], n_docs[eligible], doc_ids[eligible]))
    ]

    bounds = arrays.group_bounds(doc_ids[order])
    first_indices = order[bounds[:-1]]
    sizes = sizes[first_indices].astype(np.int64)
    n_matches = choose_match_counts(
        n_docs[order], bounds, sizes, min_percent, max_matches
    )
    prefix_lengths = np.diff(bounds) - _ceil_share(sizes, min_percent, 100) + n_matches
    return pa.table(
        {
            "doc_id": doc_ids[first_indices],
            "size": sizes,
            "n_matches": n_matches,
            "prefix_length": prefix_lengths.astype(np.int32),
            "shared": to_list_array(shingles[order], bounds),
        }
    )
