"""Packing of documents into training sequences, with similar documents kept adjacent.

Each document's token counts are projected into a low-dimensional space, and documents are sorted
along a Hilbert curve through it. Their concatenated token ids are then split into sequences.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.llm import arrays
from profilelens.llm.batches import Texts, map_slices
from profilelens.llm.shuffles import stage, with_offsets
from profilelens.llm.tokenizing import Encoder, replace_invalid_utf8, ids_to_binary

SEQUENCE_LENGTH = 2048

_KEY_BITS = 62
_ID_BYTES = 4
_CURVE_KEYED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
_PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, curve_key bigint, ids binary"""


def pack_in_hilbert_order(
    docs: DataFrame,
    encoder: Encoder,
    length: int = SEQUENCE_LENGTH,
    n_dimensions: int = 4,
) -> DataFrame:
    """Pack documents into fixed-length sequences and return one row per document piece.

    A piece covers `length` of its document's `doc_tokens` tokens, beginning at `start`, and is
    placed at `offset` in sequence `sequence_id`. Its `ids` are little-endian unsigned 32-bit
    integers. Only the last sequence can be partially filled.

    Null or empty texts are encoded as just the end token, and long texts span multiple sequences.
    Documents with the same `curve_key`, such as duplicates, are ordered by id. Rows with a null id
    are dropped, ids are deduplicated, and empty input gives an empty result.
    """
    compute_keys = partial(
        _compute_curve_keys,
        encoder,
        _build_projection_matrix(encoder.n_ids, n_dimensions),
    )
    keyed_docs = stage(
        map_slices(replace_invalid_utf8(docs), compute_keys, _CURVE_KEYED_SCHEMA)
    )
    offsets = with_offsets(
        keyed_docs.drop("ids"), ["curve_key", "doc_id"], "doc_tokens", "place"
    )
    docs_with_offsets = keyed_docs.join(
        offsets.select("doc_id", "place").hint("shuffle_hash"), "doc_id"
    )
    return map_slices(
        docs_with_offsets,
        partial(_split_into_pieces, encoder.dtype, length),
        _PIECES_SCHEMA,
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's padded `ids`, `n_tokens`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(concatenated_ids, length * _ID_BYTES, padding).alias("ids"),
        )
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the key's Gray code.
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def _build_projection_matrix(n_ids: int, n_dimensions: int) -> np.ndarray:
    """Build a random projection matrix with a hash-derived sign per dimension and token id."""
    hashes = arrays.mix64(np.arange(n_dimensions * n_ids)).reshape(n_dimensions, n_ids)
    return np.where(hashes >> 63, 1, -1).astype(np.int8)


def _project(ids: np.ndarray, bounds: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project each document's L2-normalized square-root token counts onto `directions`."""
    sorted_ids = ids.astype(np.int32)
    for row in np.split(sorted_ids, bounds[1:-1]):
        row.sort()
    is_run_start = arrays.group_start_mask(sorted_ids)
    is_run_start[bounds[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    tokens = sorted_ids[run_starts].astype(np.int64)
    row_bounds = np.searchsorted(run_starts, bounds)
    weights = np.sqrt(np.diff(run_starts, append=len(ids)), dtype=np.float32)
    sums = [
        arrays.row_sums(signs[tokens] * weights, row_bounds, np.float32)
        for signs in directions
    ]
    return (sums / np.sqrt(np.diff(bounds))).T


def _compute_curve_keys(
    encoder: Encoder, directions: np.ndarray, batch: pa.RecordBatch
) -> pa.RecordBatch:
    ids, bounds = encoder.encode(batch["text"])
    points = _project(ids, bounds, directions)
    # Coordinates are roughly standard normal, so this logistic CDF makes them roughly uniform.
    quantiles = 1 / (1 + np.exp(-1.702 * points))
    bits = min(_KEY_BITS // len(directions), 31)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "curve_key": hilbert_keys(quantiles * ((1 << bits) - 1), bits),
            "doc_tokens": np.diff(bounds),
            "ids": ids_to_binary(ids, bounds, encoder.dtype),
        }
    )


def _split_into_pieces(
    dtype: str, length: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    doc_starts = batch["place"].to_numpy()
    doc_lengths = batch["doc_tokens"].to_numpy()
    n_pieces = (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
    doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
    sequence_ids = arrays.concat_ranges(doc_starts // length, n_pieces)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
    piece_lengths = (
        np.minimum((doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * length)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % length,
            "curve_key": batch["curve_key"].take(doc_indices),
            "ids": ids_to_binary(
                Texts.of(batch["ids"]).data.view(dtype),
                arrays.lengths_to_bounds(piece_lengths),
            ),
        }
    )
