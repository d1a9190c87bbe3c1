import random
from collections import Counter, defaultdict

from profilelens.operators.features import COUNT_FIELDS
from profilelens.plans import separation as queries
from tests import made_up, plain
from tests.support import add_file, assert_rows, write_tables


def build_reference_tree(posts, node_id=1, depth=0):
    """Return the expected decision tree nodes rooted at node_id, given (label, word set) pairs."""
    label_counts = Counter(label for label, _ in posts)
    label_counts_by_word = defaultdict(Counter)
    for label, words in posts:
        for word in words:
            label_counts_by_word[word][label] += 1
    gains = {
        word: plain.gini_gain(counts, label_counts)
        for word, counts in label_counts_by_word.items()
    }
    max_gain = max(gains.values(), default=0)
    if depth == 5 or max_gain <= 1e-12:
        return (
            [(node_id, depth, len(posts), plain.most_frequent(label_counts), None)]
            if posts
            else []
        )
    word = min(word for word in gains if gains[word] >= max_gain - 1e-12)
    return [
        (node_id, depth, len(posts), plain.most_frequent(label_counts), word),
        *build_reference_tree(
            [post for post in posts if word not in post[1]], 2 * node_id, depth + 1
        ),
        *build_reference_tree(
            [post for post in posts if word in post[1]], 2 * node_id + 1, depth + 1
        ),
    ]


def test_word_presence_tree(spark, tables):
    stop_words = plain.load_stop_words(tables)
    posts = [
        (row["gender"], set(plain.words(row, "text", stop_words)))
        for row in plain.trusted(tables)
    ]
    assert_rows(queries.word_presence_tree(spark, tables), build_reference_tree(posts))


def test_tree_breaks_ties_by_code_point_and_skips_zero_gain_splits(spark, tmp_path):
    samples = [
        ("male", "zoo all"),
        ("male", "zoo all"),
        ("female", "ant all"),
        ("brand", "ant all"),
    ]
    posts = [made_up.post(i, *sample) for i, sample in enumerate(samples)]
    assert_rows(
        queries.word_presence_tree(spark, write_tables(tmp_path, profile_posts=posts)),
        [(1, 0, 4, "male", "ant"), (2, 1, 2, "male", None), (3, 1, 2, "brand", None)],
    )


def test_best_count_thresholds(spark, tables):
    rows, expected = plain.trusted(tables), []
    label_counts = Counter(row["gender"] for row in rows)
    for column in COUNT_FIELDS:
        left, splits = Counter(), {}
        for value, gender in sorted((row[column] or 0, row["gender"]) for row in rows):
            left[gender] += 1
            splits[value] = (
                left.total(),
                len(rows) - left.total(),
                plain.gini_gain(left, label_counts),
            )
        max_gain = max((gain for *_, gain in splits.values()), default=0)
        if max_gain > 1e-9:
            best_threshold = min(
                value for value in splits if splits[value][2] >= max_gain - 1e-12
            )
            expected.append((column, best_threshold, *splits[best_threshold]))
    assert_rows(queries.best_count_thresholds(spark, tables), expected)


def test_gini_gains_are_exact_with_1500_labels(spark, tmp_path):
    rng = random.Random(3)
    words = "ant bee cat dog eel".split()
    posts = [
        made_up.post(
            i, f"male {i % 1500}" if i < 2000 else "brand", fav_number=i % 700 * 997
        )
        | {
            "text": " ".join(rng.sample(words[i // 1500 :], 2)),
            "retweet_count": i // 900,
        }
        for i in range(3000)
    ]
    tables = write_tables(tmp_path, profile_posts=posts)
    test_word_presence_tree(spark, tables)
    test_best_count_thresholds(spark, tables)

    def count_labels(word):
        return Counter(post["gender"] for post in posts if word in post["text"])

    gains = [
        (
            word,
            plain.gini_gain(count_labels(word), count_labels("")),
            plain.most_frequent(count_labels(word)),
        )
        for word in words
    ]
    assert_rows(
        queries.word_gini_gain(spark, tables).select("word", "gain", "top_gender"),
        gains,
    )


def check_bin_edges(spark, tables):
    rows = plain.trusted(tables)
    result = sorted(queries.approx_bin_edges(spark, tables).collect())
    assert len(result) == len({row[:3] for row in result}) == (72 if rows else 0)
    for column, n_bins, edge_no, n, edge in result:
        values, quantile = [row[column] or 0 for row in rows], edge_no / n_bins
        assert n == len(values) and edge in values
        assert sum(value < edge for value in values) <= (quantile + 0.005) * n + 1
        assert sum(value <= edge for value in values) >= (quantile - 0.005) * n - 1
    assert all(a.edge <= b.edge for a, b in zip(result, result[1:]) if a[:2] == b[:2])


def test_approx_bin_edges(spark, tables):
    check_bin_edges(spark, tables)


def test_bin_edges_stay_within_error_bounds_beyond_sketch_capacity(spark, tmp_path):
    for start in range(0, 90_000, 30_000):
        ids = range(start, start + 30_000)
        add_file(
            tmp_path, "profile_posts", (made_up.post(i, fav_number=i) for i in ids)
        )
    check_bin_edges(spark, str(tmp_path))
