"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, character n-grams and lexicon entries, while learned
transitions favour staying in the same language. Forward-backward combines both over the full text,
so words shared by several languages are resolved from context and real switches are still detected.

Labels are only available per document, so code-switched training text is synthesized by splicing
runs of words from different documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profilelens.llm import arrays
from profilelens.llm.batches import SLICE_BYTES, Texts, map_slices, to_struct_list_array
from profilelens.llm.crf import forward_backward
from profilelens.llm.documents import corpus, deterministic_uniform, take_documents
from profilelens.llm.word_features import N_SLOTS, Lexicon, Spellings, WordFeatures
from profilelens.operators.distribution import join_counts

UNDETERMINED = "und"

_PREDICTIONS_SCHEMA = """
    lang_pred string, score double,
    spans array<struct<start: bigint, length: bigint, lang: string>>"""

# Mini-batch shape: spliced texts per training step, runs per text, and mean words per run.
_TEXTS_PER_STEP = 40
_RUNS_PER_TEXT = 3
_MEAN_RUN_WORDS = 20
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5
# Number of distinct words whose features fit in the CPU cache.
_CACHED_WORDS = 4_096


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF with per-language feature `weights` and log-space `transitions`."""

    languages: Sequence[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_training_docs: int = 4_000,
        max_training_chars: int = 1_000,
        lexicon_words: int = 2_000,
        steps_per_language: int = 40,
        seed: int = 0,
    ) -> "LanguageTagger":
        """Train a tagger on the documents that have both `text` and `lang`.

        Up to `max_training_docs` documents are sampled by id, roughly balanced across languages,
        and each contributes an excerpt of at most `max_training_chars` characters. If there is no
        usable training data, the tagger always predicts "und".
        """
        sample = _collect_training_sample(
            docs, max_training_docs, max_training_chars, seed
        )
        if not sample:
            return cls._blank([UNDETERMINED], Lexicon(*np.zeros((2, 0), np.uint64)))
        spellings, word_ids, _, bounds = _extract_words_with_letters(
            pa.array([row.text for row in sample])
        )
        lang_to_index = {
            lang: i for i, lang in enumerate(sorted({row.lang for row in sample}))
        }
        labels = arrays.repeat_per_value(
            np.array([lang_to_index[row.lang] for row in sample]), bounds
        )
        lexicon = Lexicon.of(spellings.hashes()[word_ids], labels, lexicon_words)
        tagger = cls._blank(list(lang_to_index), lexicon)

        rng = np.random.default_rng(seed)
        param_groups = (
            (tagger.weights, _LEARNING_RATE),
            (tagger.transitions, _TRANSITION_RATE),
        )
        accumulators = [np.ones_like(params) for params, _ in param_groups]
        for _ in range(steps_per_language * len(lang_to_index)):
            batch_indices, chain_bounds = _splice_random_texts(bounds, rng)
            features = WordFeatures.of(spellings.take(word_ids[batch_indices]), lexicon)
            gradients = tagger.gradients(features, labels[batch_indices], chain_bounds)
            for (params, rate), accumulator, gradient in zip(
                param_groups, accumulators, gradients
            ):
                accumulator += gradient**2
                params -= rate * gradient / np.sqrt(accumulator)
        return tagger

    def tag(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return `doc_id`, the `keep` columns, `lang_pred`, `score` and `spans` for each document.

        Predictions use only the text. `lang_pred` is the language with the highest expected share
        of the words containing letters, with ties broken alphabetically, and `score` is that share.
        `spans` lists runs of words with the same most likely `lang`, with `start` and `length`
        measured in words.

        Text that is null or has no letters gets "und" with score 0. Each text is a single chain,
        regardless of length. Rows with null ids are dropped, rows are deduplicated by id, and empty
        input produces empty output.
        """
        prediction_schema = StructType.fromDDL(_PREDICTIONS_SCHEMA)
        keep_cols = [
            name
            for name in dict.fromkeys(["doc_id", *keep])
            if name not in prediction_schema.names
        ]
        df = corpus(
            docs, *(name for name in keep_cols if name not in ("doc_id", "text"))
        )
        df = df.withColumn("text", F.make_valid_utf8("text"))
        schema = StructType([*df.select(keep_cols).schema, *prediction_schema])
        # Larger slices batch more chains, but memory per word grows with the number of languages.
        slice_bytes = 8 * SLICE_BYTES // max(len(self.languages), 4)
        return map_slices(
            df, partial(self._tag_slice, keep_cols), schema, max_bytes=slice_bytes
        )

    def gradients(
        self, features: WordFeatures, labels: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed counts."""
        chains = forward_backward(
            self._potentials(features), bounds, np.exp(self.transitions)
        )
        errors = chains.probabilities()
        errors[np.arange(len(labels)), labels] -= 1
        transition_grad = chains.expected_transitions()
        non_initial = np.flatnonzero(arrays.positions(bounds))
        np.subtract.at(
            transition_grad, (labels[non_initial - 1], labels[non_initial]), 1
        )
        return (
            np.stack([features.gradient(column) for column in errors.T]),
            transition_grad,
        )

    @classmethod
    def _blank(cls, languages: Sequence[str], lexicon: Lexicon) -> "LanguageTagger":
        size = len(languages)
        return cls(
            languages, lexicon, np.zeros((size, N_SLOTS), "f4"), np.zeros((size, size))
        )

    def _potentials(self, features: WordFeatures) -> np.ndarray:
        scores = np.stack([features.scores(weights) for weights in self.weights])
        return np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T)

    def _tag_slice(
        self, keep_cols: Sequence[str], batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        spellings, word_ids, positions, bounds = _extract_words_with_letters(
            batch["text"]
        )
        features = (
            WordFeatures.of(chunk, self.lexicon)
            for chunk in spellings.parts(_CACHED_WORDS)
        )
        potentials = np.concatenate(list(map(self._potentials, features))).take(
            word_ids, axis=0
        )
        marginals = forward_backward(
            potentials, bounds, np.exp(self.transitions)
        ).probabilities()

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        n_words = np.diff(bounds)
        shares = arrays.row_sums(marginals, bounds) / np.maximum(n_words, 1)[:, None]
        predicted = lang_codes.take(
            np.where(n_words > 0, shares.argmax(axis=1), len(self.languages))
        )
        is_known = predicted.to_numpy(zero_copy_only=False) != UNDETERMINED

        word_labels = marginals.argmax(axis=1)
        runs = arrays.group_bounds(arrays.value_row_indices(bounds), word_labels)
        starts = positions[runs[:-1]]
        ends = positions[runs[1:] - 1] + 1
        spans = {
            "start": starts,
            "length": ends - starts,
            "lang": lang_codes.take(word_labels[runs[:-1]]),
        }
        return pa.record_batch(
            {
                **{name: batch[name] for name in keep_cols},
                "lang_pred": predicted,
                "score": np.minimum(shares.max(axis=1), 1.0) * is_known,
                "spans": to_struct_list_array(spans, np.searchsorted(runs, bounds)),
            }
        )


def _collect_training_sample(
    docs: DataFrame, max_docs: int, max_chars: int, seed: int
) -> list:
    labelled = corpus(docs, F.col("lang").cast("string")).filter(F.isnotnull("lang"))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n_docs"))
    # Scale the random sort key by each language's document count to balance the sample.
    ranked = join_counts(labelled.drop("text"), counts, "lang", "n_docs").orderBy(
        deterministic_uniform(seed) * F.col("n_docs"), "doc_id"
    )
    text = F.make_valid_utf8("text")
    start = (
        deterministic_uniform(seed + 1)
        * F.greatest(F.length(text) - max_chars, F.lit(0))
    ).cast("int") + 1
    excerpts = take_documents(labelled, ranked, max_docs).withColumn(
        "text", F.substring(text, start, max_chars)
    )
    return sorted(row for row in excerpts.collect() if any(map(str.isalpha, row.text)))


def _extract_words_with_letters(
    texts: pa.Array,
) -> tuple[Spellings, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and select the words that contain letters.

    Return all distinct spellings, each selected word's spelling index, its position among all
    words of its text, and the bounds that group the selected words by text.
    """
    words = Texts.of(texts).words()
    vocabulary, word_ids = words.distinct()
    spellings = Spellings.of(vocabulary)
    selected = np.flatnonzero(spellings.has_letters[word_ids])
    positions = arrays.positions(words.bounds)[selected]
    return (
        spellings,
        word_ids[selected],
        positions,
        np.searchsorted(selected, words.bounds),
    )


def _splice_random_texts(
    bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and bounds of texts spliced from runs of random documents."""
    doc_indices = rng.integers(len(bounds) - 1, size=_TEXTS_PER_STEP * _RUNS_PER_TEXT)
    doc_lengths = bounds[doc_indices + 1] - bounds[doc_indices]
    lengths = np.minimum(
        rng.geometric(1 / _MEAN_RUN_WORDS, len(doc_indices)), doc_lengths
    )
    starts = bounds[doc_indices] + rng.integers(doc_lengths - lengths + 1)
    return (
        arrays.concat_ranges(starts, lengths),
        arrays.lengths_to_bounds(lengths)[::_RUNS_PER_TEXT],
    )
