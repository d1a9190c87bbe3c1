"""Byte-level substring deduplication: remove byte strings that occur earlier in the corpus.

Suffixes with a common prefix are adjacent in a suffix array. Only that adjacency matters, so the
array is built in independent shards:

1. **Partition.** A suffix's *anchor* (its minimizer) is the substring of its prefix with the
   smallest hash. Suffixes with the same prefix have the same anchor, which is used as the shard
   key. Consecutive suffixes usually share an anchor and are shuffled together as one *segment*.
2. **Prune.** A segment with a unique anchor cannot match and is dropped. Identical segments (same
   64-bit anchor and 64-bit digest) are deduplicated, keeping the earliest, so that large groups
   of duplicates do not skew a shard.
3. **Sort.** Each shard sorts its suffixes with the difference-cover algorithm: it sorts sampled
   triples, recurses on their ranks and merges in the remaining suffixes.
4. **Compare.** Adjacent suffixes are compared byte for byte. In each run with equal prefixes, all
   but the earliest are duplicates.

A hot anchor has more distinct segments than fit in a shard, e.g. at the boundary of a passage found
in a third of all documents. Its suffixes are partitioned by their full prefix instead, which
distributes them across all tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.llm import arrays
from profilelens.llm.batches import (
    Texts,
    pack_into_buckets,
    flatten_lists,
    list_bounds,
    map_slices,
    lookup_indices,
    to_span_list_array,
)
from profilelens.llm.difference_cover import build_suffix_array
from profilelens.llm.documents import corpus
from profilelens.llm.shuffles import num_partitions_for, salted_join, stage, total

_MAX_ANCHOR_BYTES = 32
# Compute anchors for this many suffixes at a time, so that their hashes fit in the CPU cache.
_SCAN_BYTES = 1 << 15
_SEGMENTS_PER_BUCKET = 1 << 18

_SEGMENTS_SCHEMA = (
    "anchor bigint, digest bigint, doc_id bigint, start int, n_suffixes int"
)
_BUCKETED_SCHEMA = """
    bucket bigint, anchor array<bigint>, digest array<bigint>, doc_id array<bigint>,
    start array<int>, n_suffixes array<int>, is_shared array<boolean>"""
_PIECES_SCHEMA = (
    "doc_id bigint, start int, anchor bigint, is_crowded boolean, bytes binary"
)
_REPEATS_SCHEMA = "doc_id bigint, start int, n_suffixes int"
_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, n_removed bigint,
    spans array<struct<start: bigint, length: bigint>>, kept binary"""


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    shard_bytes: int = 1 << 19,
    max_anchor_segments: int = 1 << 14,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. Substrings never span documents and are matched against the original input, so they
    may overlap their earlier occurrence. With `whole_characters`, a character is removed only if
    all its bytes are, so the output is valid UTF-8. `shard_bytes` and `max_anchor_segments` limit
    memory per task and do not affect the result.

    Returns one row per document with `n_bytes`, `n_removed`, the removed `spans` and the `kept`
    bytes. Null or empty texts have no bytes, and long texts are never truncated. Rows with a null
    id are dropped, and rows with the same id are treated as one document rather than as duplicates.
    Empty input gives empty output.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    texts = corpus(docs)
    distinct, duplicates = _deduplicate_segments(
        _find_shared_anchor_segments(texts, length)
    )

    candidates = _collect_per_document(
        _find_anchor_collisions(distinct, max_anchor_segments), "segments"
    )
    segments = stage(
        map_slices(
            texts.join(candidates, "doc_id"),
            partial(_extract_segment_bytes, length),
            _PIECES_SCHEMA,
        )
    )
    repeat_runs = _sort_in_shards(
        segments.filter("NOT is_crowded"), length, shard_bytes
    ).unionByName(duplicates)
    if not (hot_segments := segments.filter("is_crowded")).isEmpty():
        repeat_runs = repeat_runs.unionByName(
            _deduplicate_segments(_explode_suffixes(hot_segments, length))[1]
        )

    repeats = stage(_collect_per_document(repeat_runs, "repeats"))
    remove = partial(_remove_repeats, length, whole_characters)
    return map_slices(texts.join(repeats, "doc_id", "left"), remove, _RESULT_SCHEMA)


def _find_shared_anchor_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments that share an anchor with at least one other segment."""

    def keep_shared(packed: pa.Table) -> pa.Table:
        segments = {
            name: flatten_lists(packed[name]) for name in packed.column_names[1:]
        }
        anchors, counts = np.unique(segments["anchor"], return_counts=True)
        is_shared = segments.pop("is_shared") | (
            lookup_indices(segments["anchor"], anchors[counts > 1]) >= 0
        )
        return pa.table(segments).filter(is_shared)

    # A text has about three segments per `length` bytes.
    n_buckets = num_partitions_for(
        3 * total(texts, F.octet_length("text")) / length, _SEGMENTS_PER_BUCKET
    )
    bucketed = map_slices(
        texts, partial(_bucket_segments, length, n_buckets), _BUCKETED_SCHEMA
    )
    return stage(bucketed.groupBy("bucket").applyInArrow(keep_shared, _SEGMENTS_SCHEMA))


def _find_anchor_collisions(distinct: DataFrame, max_segments: int) -> DataFrame:
    """Return the distinct segments that share an anchor, flagging hot anchors as `is_crowded`."""
    counts = distinct.groupBy("anchor").agg(F.count("*").alias("n_rows"))
    anchors = stage(counts.filter(F.col("n_rows") > 1))
    is_hot = (F.col("n_rows") > max_segments).alias("is_crowded")
    collisions = salted_join(
        distinct, anchors, "anchor", ["doc_id", "start"], counts=anchors
    )
    return collisions.select("doc_id", "start", "n_suffixes", "anchor", is_hot)


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each segment, and the locations of its duplicates."""
    location = F.struct("doc_id", "start", "n_suffixes")
    groups = stage(
        segments.groupBy("anchor", "digest").agg(
            F.count("*").alias("n_rows"), F.min(location).alias("earliest")
        )
    )
    repeated = groups.filter(F.col("n_rows") > 1).withColumnRenamed(
        "anchor", "its_anchor"
    )
    duplicates = salted_join(
        segments, repeated, "digest", ["doc_id", "start"], counts=repeated
    ).filter((F.col("anchor") == F.col("its_anchor")) & (location > F.col("earliest")))
    return groups.select("anchor", "earliest.*"), duplicates.select(
        "doc_id", "start", "n_suffixes"
    )


def _collect_per_document(df: DataFrame, output_col: str) -> DataFrame:
    """Collect rows into one list per document, bounded in size by the document's byte length."""
    entry = F.struct(*(column for column in df.columns if column != "doc_id"))
    return df.groupBy("doc_id").agg(F.collect_list(entry).alias(output_col))


def _sort_in_shards(segments: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    n_shards = num_partitions_for(total(segments, F.octet_length("bytes")), shard_bytes)
    shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard")

    def find_repeats(shard_segments: pa.Table) -> pa.Table:
        return _find_repeats_in_shard(length, shard_segments)

    sharded = segments.select(shard, "doc_id", "start", "bytes").groupBy("shard")
    return sharded.applyInArrow(find_repeats, _REPEATS_SCHEMA)


def _explode_suffixes(segments: DataFrame, length: int) -> DataFrame:
    """Explode each segment into single-suffix segments."""
    offset = F.col("offset")
    offsets = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length))
    return segments.withColumn("offset", offsets).select(
        "anchor",
        F.xxhash64(F.substring("bytes", offset + 1, length)).alias("digest"),
        "doc_id",
        (F.col("start") + offset).alias("start"),
        F.lit(1).alias("n_suffixes"),
    )


def _bucket_segments(
    length: int, n_buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Group suffixes of at least `length` bytes into segments and partition them by anchor.

    Segments with the same anchor within a slice are marked as shared map-side. To avoid skew, only
    one of them is sent to the anchor's bucket, and the rest are partitioned by document.
    """
    data, bounds = Texts.of(batch["text"])
    has_min_length = arrays.ranges_to_mask(
        bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1]), len(data)
    )
    segment_chunks = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(data) - length + 1, _SCAN_BYTES):
        chunk = data[offset : offset + _SCAN_BYTES + length - 1]
        starts, *rest = _find_anchor_segments(
            chunk, has_min_length[offset:][: len(chunk) - length + 1], length
        )
        segment_chunks.append(np.stack([offset + starts, *rest]))
    starts, n_suffixes, anchors, digests = np.concatenate(segment_chunks, axis=1)
    rows = np.searchsorted(bounds, starts, "right") - 1
    doc_ids = batch["doc_id"].to_numpy()[rows]

    _, first_indices, inverse_indices, counts = np.unique_all(anchors)
    partition_keys = doc_ids.copy()
    partition_keys[first_indices] = anchors[first_indices]
    return pack_into_buckets(
        arrays.mix64(partition_keys),
        n_buckets,
        anchor=anchors,
        digest=digests,
        doc_id=doc_ids,
        start=(starts - bounds[rows]).astype(np.int32),
        n_suffixes=n_suffixes.astype(np.int32),
        is_shared=counts[inverse_indices] > 1,
    )


def _find_anchor_segments(
    data: np.ndarray, has_min_length: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, suffix count, anchor and digest of each segment in a chunk of bytes."""
    hashes = arrays.mix64(arrays.sliding_uint64(data)[:-7])
    width = 8
    while 2 * width <= min(_MAX_ANCHOR_BYTES, length // 2):
        hashes = arrays.mix64(hashes[:-width] * arrays.GOLDEN_GAMMA + hashes[width:])
        width = 2 * width

    # Pack each hash's position into its low bits, then take a sliding minimum by window doubling.
    position_mask = np.uint64((1 << (_SCAN_BYTES + length).bit_length()) - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while step := min(window_size, length - width + 1 - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    starts, ends = arrays.find_true_runs(has_min_length, arrays.group_bounds(minima))

    digests = (ends - starts).view(np.uint64)
    last_indices = ends - 1 + length - width
    for offset in range(0, 2 * length - width, width):
        digests = arrays.mix64(
            digests ^ hashes[np.minimum(starts + offset, last_indices)]
        )
    anchors = hashes[minima[starts] & position_mask]
    return starts, ends - starts, anchors.view(np.int64), digests.view(np.int64)


def _extract_segment_bytes(length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per segment with the bytes covered by its suffixes' `length`-byte prefixes."""
    (data, bounds), segments = Texts.of(batch["text"]), batch["segments"]
    rows = arrays.value_row_indices(list_bounds(segments))
    batch_bytes = data.tobytes()
    starts = bounds[rows] + flatten_lists(segments, "start")
    ends = starts + flatten_lists(segments, "n_suffixes") + length - 1
    segment_bytes = [
        batch_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            **{
                name: flatten_lists(segments, name)
                for name in ("start", "anchor", "is_crowded")
            },
            "bytes": pa.array(segment_bytes, pa.binary()),
        }
    )


def _find_repeats_in_shard(length: int, segments: pa.Table) -> pa.Table:
    """Return the runs of suffixes whose first `length` bytes have an earlier occurrence."""
    # Sort so that position order in the shard matches corpus order. Segments from the same
    # document may overlap in bytes, but never share a suffix.
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, bounds = Texts.of(segments["bytes"].combine_chunks())
    suffixes = build_suffix_array(data)
    suffixes = suffixes[
        arrays.ranges_to_mask(bounds[:-1], bounds[1:] - length + 1, len(data))[suffixes]
    ]

    chunks = arrays.sliding_uint64(data)
    match_indices = np.arange(1, len(suffixes))
    for offset in (length - 8, *range(0, length - 8, 8)):
        current = suffixes[match_indices] + offset
        previous = suffixes[match_indices - 1] + offset
        match_indices = match_indices[chunks[current] == chunks[previous]]
    group_bounds = np.delete(np.arange(len(suffixes) + 1), match_indices)
    earliest = np.minimum.reduceat(suffixes, group_bounds[:-1])

    is_repeat = np.zeros(len(data), bool)
    is_repeat[suffixes] = True
    is_repeat[earliest] = False
    starts, ends = arrays.find_true_runs(is_repeat, bounds)
    rows = np.searchsorted(bounds, starts, "right") - 1
    return pa.table(
        {
            "doc_id": segments["doc_id"].take(rows),
            "start": (
                segments["start"].to_numpy()[rows] + starts - bounds[rows]
            ).astype(np.int32),
            "n_suffixes": (ends - starts).astype(np.int32),
        }
    )


def _remove_repeats(
    length: int, whole_characters: bool, batch: pa.RecordBatch
) -> pa.RecordBatch:
    (data, bounds), repeats = Texts.of(batch["text"]), batch["repeats"]
    repeat_starts = arrays.repeat_per_value(
        bounds[:-1], list_bounds(repeats)
    ) + flatten_lists(repeats, "start")
    is_removed = arrays.ranges_to_mask(
        repeat_starts,
        repeat_starts + flatten_lists(repeats, "n_suffixes") + length - 1,
        len(data),
    )
    if whole_characters:
        continuations = np.flatnonzero(data[1:] & 0xC0 == 0x80) + 1
        # A UTF-8 character has up to four bytes, and each pass restores those next to a kept byte.
        for _ in range(3):
            split_points = continuations[
                is_removed[continuations] != is_removed[continuations - 1]
            ]
            is_removed[split_points] = is_removed[split_points - 1] = False

    starts, ends = arrays.find_true_runs(is_removed, bounds)
    n_removed = arrays.row_sums(
        ends - starts, np.searchsorted(starts, bounds), np.int64
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "n_removed": n_removed,
            "spans": to_span_list_array(starts, ends, bounds),
            "kept": Texts(
                data[~is_removed], bounds - arrays.lengths_to_bounds(n_removed)
            ).column(pa.binary()),
        }
    )
