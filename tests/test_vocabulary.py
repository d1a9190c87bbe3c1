import random
from collections import Counter, defaultdict

import pytest

from profilelens.operators.terms import PROSE_FIELDS
from profilelens.plans import vocabulary as queries
from tests import made_up, plain
from tests.plain_stemmer import stem
from tests.support import assert_rows, read_rows, write_tables


def count_all_words(tables):
    rows = read_rows(tables, "profile_posts")
    return Counter(
        w for row in rows for field in PROSE_FIELDS for w in plain.words(row, field)
    )


def count_stems(row, field, stop_words):
    return Counter(map(stem, plain.words(row, field, stop_words)))


def test_stem_vocabulary(spark, tables):
    expected = [(word, stem(word), n) for word, n in count_all_words(tables).items()]
    assert_rows(queries.stem_vocabulary(spark, tables), expected)


def test_stem_order_effects(spark, tables):
    stop_words = plain.load_stop_words(tables)
    expected = [
        (word, stem(word), "escapes" if word in stop_words else "swallowed", n)
        for word, n in count_all_words(tables).items()
        if (word in stop_words) != (stem(word) in stop_words)
    ]
    assert_rows(queries.stem_order_effects(spark, tables), expected)


def test_term_counts(spark, tables):
    stop_words = plain.load_stop_words(tables)
    expected = [
        (row["unit_id"], field, term, n)
        for row in plain.trusted(tables)
        for field in PROSE_FIELDS
        for term, n in count_stems(row, field, stop_words).items()
    ]
    assert_rows(queries.term_counts(spark, tables), expected)


def test_term_idf(spark, tables):
    rows = plain.trusted(tables)
    stop_words = plain.load_stop_words(tables)
    expected = [
        (field, term, doc_freq, plain.idf(doc_freq, len(rows)))
        for field in PROSE_FIELDS
        for term, doc_freq in plain.document_frequencies(
            count_stems(r, field, stop_words) for r in rows
        ).items()
    ]
    assert_rows(queries.term_idf(spark, tables), expected)


def test_hash_collisions(spark, tables):
    stop_words = plain.load_stop_words(tables)
    buckets = defaultdict(Counter)
    for row in plain.trusted(tables):
        for term, n in count_stems(row, "text", stop_words).items():
            for n_buckets in (100, 1000):
                buckets[n_buckets, plain.murmur3(term) % n_buckets][term] += n
    expected = [
        (*key, *plain.summarize_term_counts(counts)) for key, counts in buckets.items()
    ]
    assert_rows(queries.hash_collisions(spark, tables), expected)


def test_incremental_idf_matches_full_fit(spark, tables):
    stop_words = plain.load_stop_words(tables)
    rows = plain.trusted(tables) + [
        row for row in plain.feed(tables) if row["text"] is not None
    ]
    doc_freqs = plain.document_frequencies(
        count_stems(row, "text", stop_words) for row in rows
    )
    expected = [
        (term, doc_freq, len(rows), plain.idf(doc_freq, len(rows)))
        for term, doc_freq in doc_freqs.items()
    ]
    assert_rows(queries.incremental_idf_merge(spark, tables), expected)


def check_vocabulary_sizes(spark, tables):
    stop_words = plain.load_stop_words(tables)
    exact_counts = defaultdict(Counter)
    for row in plain.trusted(tables):
        for field in PROSE_FIELDS:
            for gender in (row["gender"], "*"):
                exact_counts[field, gender].update(plain.words(row, field, stop_words))
    result = queries.approx_vocabulary_size(spark, tables).collect()
    assert sorted(row[:2] for row in result) == sorted(
        key for key in exact_counts if exact_counts[key]
    )
    for field, gender, n_occurrences, est_words in result:
        assert n_occurrences == exact_counts[field, gender].total()
        assert est_words == pytest.approx(
            len(exact_counts[field, gender]), rel=0.05, abs=2
        )


def check_frequent_words(spark, tables):
    stop_words = plain.load_stop_words(tables)
    exact_counts = Counter(
        word
        for row in plain.feed(tables)
        for word in plain.words(row, "text", stop_words)
    )
    total = exact_counts.total()
    result = queries.approx_frequent_words(spark, tables).collect()
    assert {word for word, n in exact_counts.items() if n > 0.002 * total} <= {
        row.word for row in result
    }
    for word, estimate, n_total in result:
        assert n_total == total
        assert exact_counts[word] >= 0.001 * total >= abs(estimate - exact_counts[word])


def test_approx_vocabulary_size(spark, tables):
    check_vocabulary_sizes(spark, tables)


def test_approx_frequent_words(spark, tables):
    check_frequent_words(spark, tables)


def test_estimates_stay_within_error_bounds_beyond_sketch_capacity(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{int(3e6 ** rng.random())}" for _ in range(400))
        for _ in range(1000)
    ]
    tables = write_tables(
        tmp_path,
        profile_posts=[made_up.post(i, text=text) for i, text in enumerate(texts)],
        post_feed=[{"post_id": i, "text": text} for i, text in enumerate(texts)],
    )
    check_vocabulary_sizes(spark, tables)
    check_frequent_words(spark, tables)
