"""Token id storage with shared-dictionary compression and random access by document.

Short documents compress poorly on their own, and a single compressed stream is not seekable.
Each document is therefore a separate zstandard frame, and all frames share one trained dictionary.

A store is a directory with three entries. The tables are Parquet, so that Spark's commit protocol
protects them against executor failures on any file system.

``blocks``
    Consecutive documents in ascending `doc_id` order: their frames concatenated into a `payload`,
    and the `dictionary_sha256` they were compressed with. `block` is the block's first `doc_id`.
``index``
    One row per `doc_id`: its `block`, the `offset` and `n_bytes` of its frame in that block, its
    `n_tokens`, and its `start` offset in the global token stream.
``manifest.json``
    The dictionary, its hash, the tokenizer hash and the token id dtype. It is written last, so
    a directory without it is not a complete store.
"""

import base64
import hashlib
import json
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelens.llm import arrays
from profilelens.llm.batches import (
    Texts,
    flatten_lists,
    list_bounds,
    map_slices,
    to_struct_list_array,
)
from profilelens.llm.documents import deterministic_uniform, take_documents
from profilelens.llm.shuffles import stage, with_offsets
from profilelens.llm.tokenizing import Encoder, replace_invalid_utf8, ids_to_binary
from profilelens.sources.files import write_text_atomically, read_text

_BLOCKS_SCHEMA = """
    block bigint, dictionary_sha256 string, block_tokens bigint, payload binary,
    frames array<struct<
        doc_id: bigint, offset: bigint, n_bytes: bigint, start: bigint, n_tokens: bigint>>"""
_DECODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"
_DECODE_BYTES = 1 << 20


@dataclass(frozen=True)
class Codec:
    """Frame encoding: token ids are stored as `dtype` and compressed with a shared `dictionary`."""

    dictionary: bytes
    dtype: str

    @property
    def sha256(self) -> str:
        """The SHA-256 hex digest of the dictionary."""
        return hashlib.sha256(self.dictionary).hexdigest()

    @classmethod
    def train(cls, samples: list[bytes], dtype: str, n_bytes: int) -> "Codec":
        """Train a dictionary, falling back to the raw samples if there are too few to train on."""
        try:
            dictionary = zstandard.train_dictionary(
                n_bytes, samples, k=256, d=6, split_point=1.0
            )
        except zstandard.ZstdError:
            # Prefix with zeros so that token ids cannot be misread as the dictionary magic number.
            return cls((bytes(8) + b"".join(samples))[:n_bytes], dtype)
        return cls(dictionary.as_bytes(), dtype)


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. `ids` are returned as little-endian uint32 values."""

    spark: SparkSession
    path: str
    codec: Codec

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Read a store's manifest and verify the dictionary checksum."""
        manifest = json.loads(read_text(spark, f"{path}/manifest.json"))
        codec = Codec(base64.b64decode(manifest["dictionary"]), manifest["dtype"])
        if codec.sha256 != manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary of {path} does not match its hash")
        return cls(spark, path, codec)

    def index(self) -> DataFrame:
        """Return each document's storage location and its offset in the token stream."""
        return self.spark.read.parquet(f"{self.path}/index")

    def read(self) -> DataFrame:
        """Return `doc_id`, `n_tokens` and `ids` for every document, without a shuffle."""
        return self._decoded(self._blocks())

    def fetch(self, doc_ids: Collection[int]) -> DataFrame:
        """Like `read`, but look up a few documents by id and decompress only their frames."""
        requested_df = self.index().filter(F.col("doc_id").isin(list(doc_ids)))
        frame = F.struct("doc_id", "offset", "n_bytes")
        frames_df = requested_df.groupBy("block").agg(
            F.collect_list(frame).alias("frames")
        )
        block_ids = [row.block for row in frames_df.select("block").collect()]
        blocks_df = self._blocks().filter(F.col("block").isin(block_ids)).drop("frames")
        return self._decoded(blocks_df.join(F.broadcast(frames_df), "block"))

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{self.path}/blocks")

    def _decoded(self, blocks: DataFrame) -> DataFrame:
        decompress = partial(_decompress, self.codec)
        return map_slices(blocks, decompress, _DECODED_SCHEMA, "payload", _DECODE_BYTES)


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    dictionary_bytes: int = 112_640,
    sample_docs: int = 2_000,
    sample_chars: int = 4_000,
    block_bytes: int = 64 << 10,
    level: int = 3,
) -> TokenStore:
    """Tokenize every document and write a token store to a new directory.

    The dictionary is trained on the tokens of at most `sample_chars` characters from each of at
    most `sample_docs` documents, sampled by id. It affects only the size of the store.

    Null or empty text is stored as just the end token, and even very long text is a single frame.
    Rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`. Empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    texts_df = replace_invalid_utf8(docs)
    sampled_df = take_documents(
        texts_df, texts_df.orderBy(deterministic_uniform(), "doc_id"), sample_docs
    )
    excerpts_df = sampled_df.withColumn("text", F.substring("text", 1, sample_chars))
    encoded_df = map_slices(
        excerpts_df, partial(_serialize, encoder), "doc_id bigint, ids binary"
    )
    sorted_samples = [bytes(row.ids) for row in sorted(encoded_df.collect())]
    codec = Codec.train(sorted_samples, encoder.dtype, dictionary_bytes)

    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    compress = partial(_compress, encoder, codec, level, block_bytes)
    blocks_df = stage(map_slices(sorted_df, compress, _BLOCKS_SCHEMA), f"{path}/blocks")

    metadata_df = blocks_df.select("block", "block_tokens", "frames")
    index_df = (
        with_offsets(metadata_df, ["block"], "block_tokens", "block_start")
        .select("block", "block_start", F.inline("frames"))
        .withColumn("start", F.col("block_start") + F.col("start"))
        .select("doc_id", "block", "offset", "n_bytes", "start", "n_tokens")
    )
    stage(index_df.sortWithinPartitions("doc_id"), f"{path}/index")

    manifest = {
        "tokenizer_sha256": encoder.sha256,
        "end_id": encoder.end_id,
        "dtype": codec.dtype,
        "dictionary_sha256": codec.sha256,
        "dictionary": base64.b64encode(codec.dictionary).decode(),
    }
    write_text_atomically(spark, f"{path}/manifest.json", json.dumps(manifest))
    return TokenStore.open(spark, path)


def _serialize(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = ids_to_binary(*encoder.encode(batch["text"]), encoder.dtype)
    return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _compress(
    encoder: Encoder, codec: Codec, level: int, block_bytes: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    ids, id_bounds = encoder.encode(batch["text"])
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(codec.dictionary), write_checksum=True
    )
    frames = [
        compressor.compress(row.tobytes()) for row in np.split(ids, id_bounds[1:-1])
    ]
    byte_bounds = arrays.lengths_to_bounds(list(map(len, frames)))
    block_bounds = arrays.group_bounds(byte_bounds[:-1] // block_bytes)
    payloads = Texts(
        np.frombuffer(b"".join(frames), np.uint8), byte_bounds[block_bounds]
    )

    def to_block_offsets(bounds: np.ndarray) -> np.ndarray:
        return bounds[:-1] - arrays.repeat_per_value(
            bounds[block_bounds[:-1]], block_bounds
        )

    frame_fields = {
        "doc_id": batch["doc_id"],
        "offset": to_block_offsets(byte_bounds),
        "n_bytes": np.diff(byte_bounds),
        "start": to_block_offsets(id_bounds),
        "n_tokens": np.diff(id_bounds),
    }
    return pa.record_batch(
        {
            "block": batch["doc_id"].take(block_bounds[:-1]),
            "dictionary_sha256": pa.repeat(codec.sha256, len(block_bounds) - 1),
            "block_tokens": np.diff(id_bounds[block_bounds]),
            "payload": payloads.column(pa.binary()),
            "frames": to_struct_list_array(frame_fields, block_bounds),
        }
    )


def _decompress(codec: Codec, blocks: pa.RecordBatch) -> pa.RecordBatch:
    if blocks["dictionary_sha256"].unique().to_pylist() != [codec.sha256]:
        raise ValueError(
            "a block was compressed with another dictionary than the store's"
        )
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(codec.dictionary)
    )
    payloads = Texts.of(blocks["payload"])
    frames = blocks["frames"]
    starts = flatten_lists(frames, "offset") + arrays.repeat_per_value(
        payloads.bounds[:-1], list_bounds(frames)
    )
    rows = [
        np.frombuffer(
            decompressor.decompress(payloads.data[start : start + n_bytes]), codec.dtype
        )
        for start, n_bytes in zip(
            starts.tolist(), flatten_lists(frames, "n_bytes").tolist()
        )
    ]
    bounds = arrays.lengths_to_bounds(list(map(len, rows)))
    return pa.record_batch(
        {
            "doc_id": flatten_lists(frames, "doc_id"),
            "n_tokens": np.diff(bounds),
            "ids": ids_to_binary(np.concatenate(rows), bounds),
        }
    )
