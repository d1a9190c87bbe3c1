"""Document scoring with a masked language model.

A document's pseudo-log-likelihood is the sum of log P(token | left and right context) over all its
tokens. Words are split into subword tokens, and the network's input and output vocabularies cover
every token in the corpus, so even a word that occurs once is predicted from context, token by token.

Token counting and training both use the full corpus: each document is assigned to exactly one round
and one shard. In each round, shards train replicas in parallel and Spark averages their parameters.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilelens.llm import arrays
from profilelens.llm.batches import Texts, to_list_array, map_slices
from profilelens.llm.documents import deterministic_uniform
from profilelens.llm.shuffles import num_partitions_for, stage, total
from profilelens.llm.tokenizing import Encoder, replace_invalid_utf8, ids_to_binary
from profilelens.llm.window_network import WindowNetwork

# Out-of-vocabulary token shared by all unseen ids. It only occurs outside the training corpus.
_UNSEEN_ID = 0
_PARAMETERS_PER_ROW = 1_024
_SCORING_BYTES = 2 << 20
_WINDOWS_PER_BATCH = 4_096

_ENCODED_SCHEMA = "doc_id bigint, n_bytes bigint, n_words bigint, ids binary"
_COUNTS_SCHEMA = "id bigint, n bigint"
_REPLICAS_SCHEMA = "part bigint, n_examples double, values array<float>"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log_likelihood double"


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialized token ids per document, so training and scoring share one tokenization pass."""

    rows: DataFrame
    encoder: Encoder

    @classmethod
    def of(cls, docs: DataFrame, encoder: Encoder | None = None) -> "EncodedCorpus":
        """Split texts on whitespace, then tokenize with `encoder` or the default tokenizer."""
        encoder = encoder or Encoder.load(docs.sparkSession)
        return cls(stage(_encode_documents(docs, encoder)), encoder)


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network, its tokenizer, and the mapping from tokenizer ids to the network's vocabulary."""

    network: WindowNetwork
    parameters: np.ndarray
    encoder: Encoder
    tokens: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame | EncodedCorpus,
        reach: int = 5,
        n_rounds: int = 4,
        shard_bytes: int = 4 << 20,
        steps_per_shard: int = 64,
        learning_rate: float = 0.02,
        seed: int = 0,
        encoder: Encoder | None = None,
    ) -> "MaskedLanguageModel":
        """Train a model to predict each token in the corpus from `reach` tokens on either side.

        Texts are split on whitespace, then tokenized with `encoder` or the default tokenizer
        (about five tokens per two words). The network is sized to the corpus vocabulary.
        Documents are sharded by id, so the model is independent of file layout and cluster setup.
        """
        corpus = (
            docs if isinstance(docs, EncodedCorpus) else EncodedCorpus.of(docs, encoder)
        )
        encoder = encoder or corpus.encoder
        encoded = _encode_documents(corpus, encoder)
        partial_counts = map_slices(
            encoded, partial(_count, encoder.dtype), _COUNTS_SCHEMA, "ids"
        )
        counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).collect()
        counts.sort(key=lambda row: (-row.n, row.id))
        seen_ids, frequencies = np.array(counts, np.int64).reshape(-1, 2).T
        id_to_token = np.full(encoder.n_ids, _UNSEEN_ID, np.int32)
        id_to_token[seen_ids] = np.arange(len(seen_ids)) + 1

        n_classes = math.isqrt(len(seen_ids)) + 1
        network = WindowNetwork(n_classes**2 + 1, n_classes, reach)
        token_counts = np.insert(frequencies, _UNSEEN_ID, 0)
        model = cls(network, network.initial(token_counts, seed), encoder, id_to_token)

        n_shards = num_partitions_for(total(encoded, "n_bytes") / n_rounds, shard_bytes)
        sharded = encoded.withColumn(
            "shard", F.floor(deterministic_uniform(seed) * (n_rounds * n_shards))
        )
        for round_index in range(n_rounds):
            decayed_rate = learning_rate * (1 - round_index / n_rounds)
            round_shards = sharded.filter(F.col("shard") % n_rounds == round_index)
            model = model._after_round(
                round_shards, steps_per_shard, decayed_rate, seed
            )
        return model

    def score(self, docs: DataFrame | EncodedCorpus) -> DataFrame:
        """Return `n_words`, `log_likelihood` and per-word `mean_log_probability` by `doc_id`.

        Null or empty texts have a log-likelihood of 0 and a null mean. Long texts are not
        truncated, and duplicate texts get the same score. Rows with a null id are dropped, ids are
        deduplicated, and empty input gives an empty result. Scoring does not shuffle.
        """
        encoded = _encode_documents(docs, self.encoder)
        scores = map_slices(
            encoded, self._score_slice, _SCORES_SCHEMA, "ids", _SCORING_BYTES
        )
        return scores.withColumn(
            "mean_log_probability", F.try_divide("log_likelihood", "n_words")
        )

    def word_log_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token log-probabilities summed per word, and the word bounds of each text."""
        ids, word_bounds, text_bounds = _encode_words(self.encoder, texts)
        return (
            arrays.row_sums(
                self._log_probabilities(ids, word_bounds[text_bounds]), word_bounds
            ),
            text_bounds,
        )

    def _log_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        windows, targets = self._examples(ids, bounds)
        log_probs = self.network.log_probabilities(self.parameters, windows, targets)
        log_probs[targets == _UNSEEN_ID] -= math.log(
            max(np.count_nonzero(self.tokens == _UNSEEN_ID), 1)
        )
        return log_probs

    def _score_slice(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = _unpack_ids(batch["ids"], self.encoder.dtype)
        sums = arrays.row_sums(self._log_probabilities(ids, bounds), bounds)
        return batch.select(["doc_id", "n_words"]).append_column(
            "log_likelihood", pa.array(sums)
        )

    def _examples(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the context window and target token for each id, shuffled if `rng` is given."""
        # The last input index is reserved for padding both ends of each text.
        reach = self.network.reach
        pad_id = self.network.n_inputs - 1
        tokens = self.tokens.astype(np.min_scalar_type(pad_id))[ids]
        padded = np.insert(tokens, bounds.repeat(reach), pad_id)
        starts = np.flatnonzero(padded[reach:] != pad_id)
        if rng is not None:
            rng.shuffle(starts)
        shifted = [padded[offset:] for offset in range(2 * reach + 1)]
        centers = shifted.pop(reach)
        windows = np.empty((len(ids), 2 * reach), padded.dtype)
        targets = np.empty_like(tokens)
        for batch_start in range(0, len(ids), _WINDOWS_PER_BATCH):
            rows = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            targets[rows] = centers.take(starts[rows])
            for position, source in enumerate(shifted):
                windows[rows, position] = source.take(starts[rows])
        return windows, targets

    def _after_round(
        self, shards: DataFrame, n_steps: int, learning_rate: float, seed: int
    ) -> "MaskedLanguageModel":
        def train_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
            column = shard.sort_by("doc_id")["ids"].combine_chunks()
            ids, text_bounds = _unpack_ids(column, self.encoder.dtype)
            rng = np.random.default_rng([seed, key[0].as_py()])
            windows, targets = self._examples(ids, text_bounds, rng)
            values = self.network.trained(
                self.parameters, windows, targets, n_steps, learning_rate
            )
            bounds = np.append(
                np.arange(0, len(values), _PARAMETERS_PER_ROW), len(values)
            )
            parts = np.arange(len(bounds) - 1)
            weights = np.full(len(parts), float(len(targets)))
            return pa.table(
                {
                    "part": parts,
                    "n_examples": weights,
                    "values": to_list_array(values, bounds),
                }
            )

        replicas = (
            shards.groupBy("shard")
            .applyInArrow(train_shard, _REPLICAS_SCHEMA)
            .filter("n_examples > 0")
        )
        weighted_mean = Summarizer.mean(
            array_to_vector(F.col("values")), F.col("n_examples")
        )
        parts = dict(replicas.groupBy("part").agg(weighted_mean).collect())
        if not parts:
            return self
        averaged = np.concatenate([parts[part].toArray() for part in sorted(parts)])
        return replace(self, parameters=averaged.astype(np.float32))


def _encode_words(
    encoder: Encoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ids, the token bounds of each word, and the word bounds of each text."""
    words = Texts.of(texts).words()
    ids, bounds = encoder.encode_words(words)
    # A word that produces no tokens, such as a no-break space, is encoded as the end token.
    is_empty = bounds[1:] == bounds[:-1]
    if is_empty.any():
        ids = np.insert(ids, bounds[1:][is_empty], encoder.end_id)
        bounds = bounds + arrays.lengths_to_bounds(is_empty)
    return ids, bounds, words.bounds


def _encode_documents(docs: DataFrame | EncodedCorpus, encoder: Encoder) -> DataFrame:
    if not isinstance(docs, EncodedCorpus):
        return map_slices(
            replace_invalid_utf8(docs), partial(_encode_batch, encoder), _ENCODED_SCHEMA
        )
    if (docs.encoder.sha256, docs.encoder.end_id) != (encoder.sha256, encoder.end_id):
        raise ValueError("the corpus was encoded by another tokenizer than the model's")
    return docs.rows


def _encode_batch(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, word_bounds, text_bounds = _encode_words(encoder, batch["text"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(Texts.of(batch["text"]).bounds),
            "n_words": np.diff(text_bounds),
            "ids": ids_to_binary(ids, word_bounds[text_bounds], encoder.dtype),
        }
    )


def _unpack_ids(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of token ids and its row bounds."""
    data, bounds = Texts.of(column)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def _count(dtype: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the occurrences of each token id in a batch."""
    counts = np.bincount(_unpack_ids(batch["ids"], dtype)[0])
    ids = np.flatnonzero(counts)
    return pa.record_batch({"id": ids, "n": counts[ids]})
