import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from profilelens.llm.documents import split_words
from profilelens.llm.mixing import MARGINS, keyword_topic, mix_documents
from tests.llm import made_up


def sum_tokens_by(rows, margin, weight_col=None):
    totals = Counter()
    for row in rows:
        totals[row[margin]] += row.n_tokens * (row[weight_col] if weight_col else 1)
    return totals


@pytest.fixture(scope="module")
def skewed(frame_of):
    rng, rows = random.Random(9), []
    for doc_id in range(6_000):
        source = rng.choice(["web"] * 4 + ["books", None])
        lang = rng.choice(["aa"] * (4 if source == "web" else 1) + ["bb"])
        rows.append(
            made_up.make_document(doc_id, "word " * rng.randrange(20), lang, source)
        )
    return frame_of(rows)


def test_raking_matches_reference_and_sample_meets_targets(skewed):
    targets = {
        "topic": {"0": 1, "1": 2, "2": 0},
        "lang": {"aa": 1, "bb": 1},
        "source": {"web": 2, "books": 1, None: 1},
    }
    rows = mix_documents(
        skewed, targets, 0.15, topic=F.col("doc_id") % 3, tolerance=1e-4
    ).collect()
    n_tokens = np.array([row.n_tokens for row in rows])
    ref_probs = np.ones(len(rows))
    token_budgets = {
        (margin, value): 0.15 * n_tokens.sum() * weight / sum(weights.values())
        for margin, weights in targets.items()
        for value, weight in weights.items()
    }
    masks = {
        (m, value): np.array([row[m] == value for row in rows])
        for m, value in token_budgets
    }
    for key in [*token_budgets] * 50:
        ref_probs[masks[key]] *= token_budgets[key] / (
            (ref_probs * n_tokens)[masks[key]].sum() or 1
        )
    np.testing.assert_allclose([row.probability for row in rows], ref_probs, rtol=1e-3)
    for (margin, value), budget in token_budgets.items():
        stddev = np.sqrt(
            (ref_probs * (1 - ref_probs) * n_tokens**2)[masks[margin, value]].sum()
        )
        assert abs(sum_tokens_by(rows, margin, "sampled")[value] - budget) <= 3 * stddev


def test_source_smaller_than_its_target_is_fully_sampled(skewed):
    rows = mix_documents(
        skewed, {"source": {"web": 1, "books": 1}}, exponent=1
    ).collect()
    assert {row.probability for row in rows if row.source is None} == {0}
    assert np.mean([row.sampled for row in rows if row.source == "books"]) > 0.99
    n_tokens = sum(row.n_tokens for row in rows)
    assert sum_tokens_by(rows, "source", "probability")["web"] == pytest.approx(
        n_tokens / 4
    )


def test_default_targets_are_proportional_to_sqrt_of_token_counts(skewed):
    rows = mix_documents(
        skewed, token_share=0.2, topic=F.col("doc_id") % 5 > 0
    ).collect()
    for margin in MARGINS:
        token_counts = sum_tokens_by(rows, margin)
        scale = 0.2 * token_counts.total() / sum(n**0.5 for n in token_counts.values())
        expected = {value: scale * n**0.5 for value, n in token_counts.items()}
        assert sum_tokens_by(rows, margin, "probability") == pytest.approx(
            expected, rel=2e-3
        )


def test_texts_with_the_same_keyword_have_the_same_topic(frame_of):
    texts = [
        "garden a a a garden engine",
        "another garden, garden garden",
        "engine",
        "a b",
        None,
    ]
    docs = frame_of([made_up.make_document(*row) for row in enumerate(texts)])
    topics = dict(
        docs.select("doc_id", keyword_topic(split_words("text"), 1 << 30)).collect()
    )
    assert topics[0] == topics[1] != topics[2] and topics[3] is topics[4] is None


def test_edge_case_sampling_is_independent_of_partitioning(docs, texts):
    rows = sorted(mix_documents(docs, max_sweeps=2).collect())
    expected_counts = [
        (doc_id, len(made_up.words(text))) for doc_id, text in texts.items()
    ]
    assert [(row.doc_id, row.n_tokens) for row in rows] == expected_counts
    assert all(0 <= row.probability <= 1 for row in rows)
    repartitioned_rows = sorted(
        mix_documents(docs.repartition(5), max_sweeps=2).collect()
    )
    assert [row.sampled for row in repartitioned_rows] == [row.sampled for row in rows]


def test_empty_input(no_docs):
    assert mix_documents(no_docs).collect() == []
