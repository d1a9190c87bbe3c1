import math
import random
from collections import defaultdict

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from profilelens.limits import MAX_CLASSES, MAX_STOP_WORDS
from profilelens.operators.labels import class_counts, index_labels
from profilelens.operators.splits import (
    group_key,
    hold_out_fold,
    assign_train_test_split,
)
from profilelens.plans import labels as queries
from profilelens.plans.inputs import QueryInputs
from profilelens.sources.tables import create_small_dataframe
from tests import plain
from tests.support import add_file, assert_rows, select_columns, read_rows, write_tables


def is_seventy_percent(splits):
    return abs(splits.count("train") - 0.7 * len(splits)) <= 2 * math.sqrt(len(splits))


def test_label_indices_match_string_indexer(spark):
    posts_df = create_small_dataframe(spark, zip("bacc"), "gender string")
    expected_labels = (
        StringIndexer(inputCol="gender", outputCol="label").fit(posts_df).labels
    )
    assert expected_labels == ["c", "a", "b"]
    assert_rows(
        index_labels(posts_df).select("label", "gender"), enumerate(expected_labels)
    )


def test_max_classes_limits_class_counts_but_not_label_indexing(spark, setting):
    counts = {f"male {i}": 1 + i % 3 for i in range(MAX_CLASSES.default + 500)}
    posts_df = create_small_dataframe(
        spark, [(g,) for g in counts for _ in range(counts[g])], "gender string"
    )
    label_order = sorted(counts, key=lambda g: (-counts[g], g))
    total = sum(counts.values())
    expected = [
        (g, label, counts[g], counts[g] / total) for label, g in enumerate(label_order)
    ]
    assert_rows(index_labels(posts_df), expected)
    with pytest.raises(ValueError, match="different labels"):
        class_counts(posts_df)
    setting(MAX_CLASSES.setting, "2000")
    assert class_counts(posts_df) == counts


def test_stop_word_limit_counts_distinct_words(spark, tmp_path, setting):
    inputs = QueryInputs(
        spark, write_tables(tmp_path, stop_words=[{"word": word} for word in "abab"])
    )
    setting(MAX_STOP_WORDS.setting, "2")
    assert inputs.stop_words() == ("a", "b")
    setting(MAX_STOP_WORDS.setting, "1")
    with pytest.raises(ValueError, match="maxStopWords"):
        inputs.stop_words()


def test_split_ratio_holds_across_labels_and_id_ranges(spark, tables):
    result = sorted(queries.train_test_split(spark, tables).collect())
    assert [row[:2] for row in result] == sorted(
        select_columns(plain.trusted(tables), "unit_id", "gender")
    )
    midpoint = len(result) // 2
    by_label = [
        [row for row in result if row.gender == g]
        for g in {row.gender for row in result}
    ]
    for rows in (result, result[:midpoint], result[midpoint:], *by_label):
        assert is_seventy_percent([row.side for row in rows])


def test_accounts_do_not_leak_between_train_and_test(spark, tables):
    result_df = queries.account_grouped_split(spark, tables)
    assert_rows(
        result_df.drop("side"), select_columns(plain.trusted(tables), "unit_id", "name")
    )
    splits_by_account = defaultdict(set)
    for unit_id, name, split in result_df.collect():
        splits_by_account[unit_id if name is None else name].add(split)
    assert is_seventy_percent([split for (split,) in splits_by_account.values()])


def test_rows_with_null_account_are_split_independently(spark):
    df = spark.range(2000).select(
        F.col("id").alias("unit_id"), F.lit(None).alias("name")
    )
    assert is_seventy_percent(
        [row.side for row in assign_train_test_split(df, group_key("name")).collect()]
    )


@pytest.mark.parametrize(
    "split", [queries.train_test_split, queries.account_grouped_split]
)
def test_split_is_independent_of_row_order_and_file_layout(
    spark, awkward, tmp_path, split
):
    posts = read_rows(awkward, "profile_posts")
    random.Random(2).shuffle(posts)
    for file_index in range(5):
        add_file(tmp_path, "profile_posts", posts[file_index::5])
    assert_rows(split(spark, str(tmp_path)), split(spark, awkward).collect())


def test_each_row_is_held_out_in_exactly_one_fold(spark):
    df = spark.range(3000).toDF("unit_id")
    folds = [
        hold_out_fold(df, fold).filter("side = 'test'").collect() for fold in (1, 2, 3)
    ]
    assert sorted(row.unit_id for fold in folds for row in fold) == list(range(3000))
    assert all(abs(len(fold) - 1000) <= 2 * math.sqrt(3000) for fold in folds)
