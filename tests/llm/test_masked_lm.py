import math
import random
import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from profilelens.llm.masked_lm import EncodedCorpus, MaskedLanguageModel
from profilelens.llm.queries import pseudo_likelihood
from profilelens.llm.window_network import WindowNetwork
from tests.llm import made_up


@pytest.fixture(scope="module")
def network():
    net = WindowNetwork(
        n_inputs=7, n_classes=3, reach=1, embedding_size=2, hidden_size=4
    )
    n_parameters = len(net.initial(np.ones(9), 0))
    return net, np.random.default_rng(0).normal(size=n_parameters)


def test_probabilities_sum_to_one(network):
    net, parameters = network
    log_probs = net.log_probabilities(
        parameters, np.tile([2, 5], (9, 1)), np.arange(9)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    (net, parameters), rng = network, np.random.default_rng(1)
    examples = rng.integers(7, size=(30, 2)), rng.integers(9, size=30)

    def loss(values):
        return -net.log_probabilities(values, *examples).sum()

    steps = 1e-6 * np.eye(len(parameters))
    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    np.testing.assert_allclose(net.gradient(parameters, *examples), expected, atol=1e-6)


def test_full_batch_gradient_equals_sum_of_minibatch_gradients(network):
    (net, parameters), rng = network, np.random.default_rng(1)
    windows = rng.integers(7, size=(5_000, 2))
    targets = rng.integers(9, size=5_000)
    batches = zip(np.split(windows, 100), np.split(targets, 100))
    expected = sum(net.gradient(parameters, *batch) for batch in batches)
    np.testing.assert_allclose(
        net.gradient(parameters, windows, targets), expected, atol=1e-6
    )


def test_gradient_with_odd_embedding_size():
    net = WindowNetwork(
        n_inputs=7, n_classes=3, reach=1, embedding_size=3, hidden_size=4
    )
    rng = np.random.default_rng(1)
    parameters, direction = rng.normal(size=(2, len(net.initial(np.ones(9), 0))))
    examples = rng.integers(7, size=(30, 2)), rng.integers(9, size=30)
    log_prob_minus, log_prob_plus = (
        net.log_probabilities(parameters + step * direction, *examples).sum()
        for step in (-1e-6, 1e-6)
    )
    derivative = net.gradient(parameters, *examples) @ direction
    assert derivative == pytest.approx((log_prob_minus - log_prob_plus) / 2e-6)


def test_matrix_products_are_reused_for_repeated_tokens():
    multiply_counts = []

    class CountingArray(np.ndarray):
        def __matmul__(self, other):
            multiply_counts.append(self.size * other.shape[-1])
            return np.asarray(self) @ np.asarray(other)

    net = WindowNetwork(
        n_inputs=7, n_classes=3, reach=2, embedding_size=64, hidden_size=4
    )
    rng = np.random.default_rng(1)
    windows = rng.integers(7, size=(5_000, 4))
    targets = rng.integers(9, size=5_000)
    for method in (net.log_probabilities, net.gradient):
        multiply_counts.clear()
        method(net.initial(np.ones(9), 0).view(CountingArray), windows, targets)
        assert 0 < sum(multiply_counts) < windows.size * 64 * 4 / 4


@pytest.mark.parametrize("scale", [1, 200])
def test_large_batch_log_probabilities_match_reference(network, scale):
    (net, parameters), rng = network, np.random.default_rng(1)
    windows = rng.integers(7, size=(70_000, 2))
    targets = rng.integers(9, size=70_000)
    parameters = parameters.astype(np.float32)
    parameters[30:] *= scale
    embeddings, w_hidden, w_output = np.split(parameters.astype(float), [14, 30])
    hidden = np.tanh(
        embeddings.reshape(7, 2)[windows].reshape(-1, 4) @ w_hidden.reshape(4, 4)
    )
    hidden[:, -1] = 1
    class_logp, *within_class_logps = (
        logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        for logits in np.split(hidden @ w_output.reshape(12, 4).T, [3, 4, 7], axis=1)
    )
    expected = np.hstack(
        [class_logp[:, [i]] + logp for i, logp in enumerate(within_class_logps)]
    )
    actual = net.log_probabilities(parameters, windows, targets)
    np.testing.assert_allclose(
        actual, expected[np.arange(70_000), targets], atol=1e-5 * scale
    )


def test_gradient_accumulates_across_batches(network):
    (net, parameters), rng = network, np.random.default_rng(1)
    windows = rng.integers(7, size=(70, 2))
    targets = rng.integers(9, size=70)
    actual = net.gradient(
        parameters, np.tile(windows, (1_000, 1)), np.tile(targets, 1_000)
    )
    expected = 1_000 * net.gradient(parameters, windows, targets)
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_tiling_bounds_peak_memory_during_scoring():
    net = WindowNetwork(n_inputs=2_501, n_classes=50, reach=5)
    rng = np.random.default_rng(1)
    examples = rng.integers(2_500, size=(40_000, 11), dtype=np.uint16)
    parameters = net.initial(np.ones(2_500), 0)
    tracemalloc.start()
    try:
        net.log_probabilities(parameters, examples[:, 1:], examples[:, 0])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 << 20


def test_tiling_bounds_peak_memory_during_backpropagation():
    net = WindowNetwork(n_inputs=2_501, n_classes=50, reach=5)
    rng = np.random.default_rng(1)
    examples = rng.integers(2_500, size=(30_000, 11), dtype=np.uint16)
    parameters = net.initial(np.ones(2_500), 0)
    tracemalloc.start()
    try:
        net.gradient(parameters, examples[:, 1:], examples[:, 0])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 << 20


def test_gradient_with_large_vocabulary():
    net = WindowNetwork(n_inputs=49_730, n_classes=223, reach=5)
    rng = np.random.default_rng(1)
    parameters, direction = rng.normal(0, 0.2, (2, len(net.initial(np.ones(1), 0))))
    tokens = rng.integers(49_729, size=(2_000, 11), dtype=np.uint16)
    examples = tokens[:, 1:], tokens[:, 0]
    log_prob_minus, log_prob_plus = (
        net.log_probabilities(parameters + step * direction, *examples).sum()
        for step in (-1e-6, 1e-6)
    )
    derivative = net.gradient(parameters, *examples) @ direction
    assert derivative == pytest.approx((log_prob_minus - log_prob_plus) / 2e-6)


@pytest.mark.parametrize("embedding_size", [16, 48])
def test_gradient_with_skewed_token_frequencies(embedding_size):
    net = WindowNetwork(901, 30, 5, embedding_size)
    rng = np.random.default_rng(1)
    parameters, direction = rng.normal(0, 0.2, (2, len(net.initial(np.ones(900), 0))))
    tokens = ((rng.zipf(1.3, (9_000, 11)) - 1) % 900).astype(np.uint16)
    tokens[:, 1:3] = 7
    examples = tokens[:, 1:], tokens[:, 0]
    log_prob_minus, log_prob_plus = (
        net.log_probabilities(parameters + step * direction, *examples).sum()
        for step in (-1e-6, 1e-6)
    )
    derivative = net.gradient(parameters, *examples) @ direction
    assert derivative == pytest.approx((log_prob_minus - log_prob_plus) / 2e-6)


def test_predicts_masked_words_from_left_and_right_context(frame_of):
    rng = random.Random(2)

    # Synthetic word pairs: the first word is predictable only from the second, and vice versa.
    def generate_text():
        return " ".join(f"first{n} second{n}" for n in rng.choices(range(12), k=100))

    rows = [made_up.make_document(doc_id, generate_text()) for doc_id in range(300)]
    model = MaskedLanguageModel.fit(frame_of(rows), n_rounds=2, shard_bytes=100_000)
    unseen = generate_text()
    shuffled = " ".join(rng.sample(unseen.split(), 200))
    log_probs, _ = model.word_log_probabilities(
        pa.array([unseen, shuffled, "qzxj#kv " * 200])
    )
    unseen_scores, shuffled_scores, gibberish_scores = log_probs.reshape(3, 200)
    assert min(unseen_scores[::2].mean(), unseen_scores[1::2].mean()) > math.log(0.7)
    assert gibberish_scores.mean() < shuffled_scores.mean() < math.log(1 / 24)


def test_predicts_rare_words_from_context_with_large_vocabulary(frame_of):
    # A synthetic language of 8,192 words that occur once each, plus two category cue words.
    syllables = {
        "red": "ka ki ko ta ti to ma mi",
        "blue": "sch ung ber ein ach lich keit pf",
    }
    vocab = {
        cue: ["".join(parts) for parts in product(cue_syllables.split(), repeat=4)]
        for cue, cue_syllables in syllables.items()
    }
    held_out = {cue: words[::41] for cue, words in vocab.items()}
    train = [
        f"{cue} {w} {cue}"
        for cue in vocab
        for w in vocab[cue]
        if w not in held_out[cue]
    ]
    model = MaskedLanguageModel.fit(
        frame_of([made_up.make_document(*row) for row in enumerate(train)])
    )

    def red_blue_log_ratio(words):
        texts = [f"{cue} {word} {cue}" for cue in vocab for word in words]
        red_logp, blue_logp = model.word_log_probabilities(pa.array(texts))[0][
            1::3
        ].reshape(2, -1)
        return red_logp - blue_logp

    for words in (vocab, held_out):
        assert (
            red_blue_log_ratio(words["red"]).min()
            > 0
            > red_blue_log_ratio(words["blue"]).max()
        )


def test_each_corpus_token_id_maps_to_unique_vocabulary_index(frame_of, encoder):
    text = " ".join(map("".join, product("abcdefghijklmnopqrstuvwxyz", repeat=3)))
    text += " " + " ".join(map("".join, product("aeioulnrstdcm", repeat=4)))
    ids = np.unique(encoder.encode(pa.array([text]))[0][:-1])
    model = MaskedLanguageModel.fit(
        frame_of([made_up.make_document(0, text)]), n_rounds=1
    )
    assert model.network.n_classes**2 > len(ids) > 4_096
    assert sorted(model.tokens[ids]) == list(range(1, len(ids) + 1))
    log_probs, _ = model.word_log_probabilities(pa.array(["\xa0 日本語"]))
    assert (
        len(log_probs) == 2 and np.isfinite(log_probs).all() and (log_probs < 0).all()
    )


def test_every_position_is_a_training_target(frame_of):
    # Each token is an input exactly once: when the other token in its text is the target.
    pairs = map(" ".join, zip("abcdefghijklm", "nopqrstuvwxyz"))
    rows = [made_up.make_document(*row) for row in enumerate(pairs)]
    model = MaskedLanguageModel.fit(frame_of(rows), n_rounds=1)
    net = model.network
    deltas = model.parameters - net.initial(np.ones(1), 0)
    embedding_deltas = deltas[: net.n_inputs * net.embedding_size].reshape(
        net.n_inputs, -1
    )
    # Output weights are initialised to zero, so the first example cannot update an embedding.
    assert (abs(embedding_deltas[1:27]).max(axis=1) > 1e-5).sum() == 26 - 1


def test_edge_case_scores_are_independent_of_partitioning(docs, texts):
    options = {"n_rounds": 1, "steps_per_shard": 4, "shard_bytes": 100_000}
    model = MaskedLanguageModel.fit(docs, **options)
    rows = sorted(model.score(docs).collect())
    assert [row[:2] for row in rows] == [
        (n, len(made_up.words(t))) for n, t in texts.items()
    ]
    for doc_id, n_words, log_likelihood, mean in rows:
        log_probs, _ = model.word_log_probabilities(pa.array([texts[doc_id]]))
        assert log_likelihood == pytest.approx(log_probs.sum(), rel=1e-5)
        assert mean == (log_likelihood / n_words if n_words else None)
        assert log_likelihood < 0 if n_words else log_likelihood == 0
    refitted_model = MaskedLanguageModel.fit(docs.repartition(11), **options)
    np.testing.assert_allclose(refitted_model.parameters, model.parameters, atol=1e-5)


def test_scoring_reuses_token_ids_stored_during_training(spark, folder_of, frame_of):
    rows = [
        made_up.make_document(*row)
        for row in enumerate(["one two three", "", None, "two one"])
    ]
    scores_df = pseudo_likelihood(spark, folder_of(rows))
    docs = frame_of(rows)
    assert not any("documents.parquet" in path for path in scores_df.inputFiles())
    expected = sorted(MaskedLanguageModel.fit(docs).score(docs).collect())
    for actual_row, expected_row in zip(
        sorted(scores_df.collect()), expected, strict=True
    ):
        assert tuple(actual_row) == pytest.approx(tuple(expected_row))


def test_fit_rejects_tokenizer_mismatch(no_docs, encoder):
    corpus = EncodedCorpus.of(no_docs, encoder)
    with pytest.raises(ValueError, match="another tokenizer"):
        MaskedLanguageModel.fit(corpus, encoder=replace(encoder, sha256="other"))


def test_empty_input(no_docs):
    assert MaskedLanguageModel.fit(no_docs, n_rounds=1).score(no_docs).collect() == []
