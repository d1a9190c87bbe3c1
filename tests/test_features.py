from collections import Counter, defaultdict

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler

from profilelens.operators.features import to_long_format
from profilelens.operators.terms import SEPARATE_FIELDS
from profilelens.plans import features as queries
from profilelens.plans.labels import trusted_posts
from profilelens.plans.text import field_terms
from tests import made_up, plain
from tests.support import assert_rows, write_tables


def test_murmur3_maps_terms_to_known_buckets():
    expected = {
        "spark": 286,
        "abcd": 100,
        "": 372,
        "caf\u00e9": 61,
        "hello": 889,
        "abcdefgh": 185,
    }
    assert {term: plain.murmur3(term) % 1000 for term in expected} == expected


def test_hashed_tf_fields_and_bucket_idf(spark, tables):
    rows = plain.trusted(tables)
    stop_words = plain.load_stop_words(tables)
    expected_tf, expected_idf = [], []
    for field in SEPARATE_FIELDS:
        tf_by_id = {
            row["unit_id"]: plain.count_hash_buckets(row, field, stop_words)
            for row in rows
        }
        doc_freq = plain.document_frequencies(tf_by_id.values())
        expected_tf += [
            (unit_id, field, *entry)
            for unit_id in tf_by_id
            for entry in tf_by_id[unit_id].items()
        ]
        expected_idf += [
            (field, b, doc_freq[b], plain.idf(doc_freq[b], len(rows)))
            for b in range(1000)
        ]
    assert_rows(queries.hashed_tf_fields(spark, tables), expected_tf)
    assert_rows(queries.bucket_idf(spark, tables), expected_idf)


def test_hashed_tf_merged_and_merged_tfidf(spark, tables):
    rows = plain.trusted(tables)
    stop_words = plain.load_stop_words(tables)
    tf_by_id = {
        row["unit_id"]: plain.count_hash_buckets(row, "merged", stop_words, 100)
        for row in rows
    }
    doc_freq = plain.document_frequencies(tf_by_id.values())
    expected_tf = [
        (unit_id, *entry) for unit_id in tf_by_id for entry in tf_by_id[unit_id].items()
    ]
    expected_tfidf = [
        (unit_id, b, tf * plain.idf(doc_freq[b], len(rows)))
        for unit_id, b, tf in expected_tf
    ]
    assert_rows(queries.hashed_tf_merged(spark, tables), expected_tf)
    assert_rows(queries.merged_tfidf(spark, tables), expected_tfidf)


def check_assembled_features(spark, tables):
    rows = plain.trusted(tables)
    row_features = zip(rows, plain.features(rows, plain.load_stop_words(tables)))
    expected = [
        (row["unit_id"], *entry)
        for row, features in row_features
        for entry in features.items()
    ]
    assert_rows(queries.assembled_features(spark, tables), expected)


def test_assembled_features(spark, tables):
    check_assembled_features(spark, tables)


def test_nearly_dense_feature_vector_matches_reference(spark, tmp_path):
    long_text = " ".join(f"w{i}" for i in range(20_000))
    posts = [
        made_up.post(1, text=long_text, description=long_text, fav_number=2),
        made_up.post(2),
    ]
    tables = write_tables(tmp_path, profile_posts=posts)
    check_assembled_features(spark, tables)
    assert queries.hashed_tf_fields(spark, tables).filter("unit_id = 1").count() == 2001


def test_features_match_spark_ml_pipeline(spark, tiny):
    stages = []
    for field in SEPARATE_FIELDS:
        stages += [
            HashingTF(
                inputCol=f"{field}_terms", outputCol=f"{field}_tf", numFeatures=1000
            ),
            IDF(inputCol=f"{field}_tf", outputCol=f"{field}_idf"),
        ]
    input_cols = [
        "text_idf",
        "description_idf",
        "retweet_count",
        "emoticon_idf",
        "fav_number",
    ]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    df = field_terms(spark, tiny).join(trusted_posts(spark, tiny).fillna(0), "unit_id")
    expected_df = to_long_format(
        Pipeline(stages=stages).fit(df).transform(df), "unit_id", "features"
    )
    assert_rows(
        queries.assembled_features(spark, tiny),
        expected_df.filter("value != 0").collect(),
    )


def test_feed_tfidf_frozen(spark, tables):
    rows = plain.trusted(tables)
    stop_words = plain.load_stop_words(tables)
    doc_freq = plain.document_frequencies(
        plain.count_hash_buckets(row, "text", stop_words) for row in rows
    )
    expected = [
        (post["post_id"], bucket, tf * plain.idf(doc_freq[bucket], len(rows)))
        for post in plain.feed(tables)
        if post["text"] is not None
        for bucket, tf in plain.count_hash_buckets(post, "text", stop_words).items()
    ]
    assert_rows(queries.feed_tfidf_frozen(spark, tables), expected)


def test_feature_slot_terms(spark, tables):
    stop_words = plain.load_stop_words(tables)
    term_counts_by_slot = defaultdict(Counter)
    for row in plain.trusted(tables):
        for field, offset in plain.SLOT_OFFSETS.items():
            for term in plain.terms(row, field, stop_words):
                term_counts_by_slot[offset + plain.murmur3(term) % 1000, field][
                    term
                ] += 1
    expected = [
        (*key, *plain.summarize_term_counts(counts))
        for key, counts in term_counts_by_slot.items()
    ]
    assert_rows(queries.feature_slot_terms(spark, tables), expected)
