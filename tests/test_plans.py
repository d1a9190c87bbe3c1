"""Physical plan tests for tables with more input splits than cores."""

import re

import pytest

from profilelens.plans.catalog import all_queries
from tests import made_up
from tests.support import add_file, get_physical_plan


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("many")
    n_files = spark.sparkContext.defaultParallelism + 1
    for table_name, rows in made_up.make_edge_case_tables().items():
        for file_index in range(n_files):
            add_file(folder, table_name, rows[file_index::n_files])
    return str(folder)


@pytest.fixture
def plan(spark, many_files, setting, capsys):
    setting("spark.sql.files.maxPartitionBytes", "1m")
    return lambda name: get_physical_plan(
        all_queries()[name](spark, many_files), capsys
    )


@pytest.mark.parametrize(
    "name",
    """trusted_posts train_test_split account_grouped_split strip_tags first_emoticon
    clean_post_text merge_text_fields tokenize_fields remove_stop_words field_terms merged_terms
    term_counts hashed_tf_merged hashed_tf_fields csv_read_permissive csv_read_drop_malformed
    label_encode_decode""".split(),
)
def test_row_level_transformations_do_not_shuffle(plan, name):
    assert not re.search(r"\) Exchange", plan(name))


@pytest.mark.parametrize(
    "name",
    ["filter_funnel", "column_profile", "token_attrition", "approx_vocabulary_size"],
)
def test_summaries_use_single_scan_and_no_python_udfs(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count(") Scan parquet") == 1 and "Python" not in physical_plan


@pytest.mark.parametrize(
    "name",
    """stem_vocabulary term_counts token_attrition word_gini_gain feed_vocabulary_drift
    post_keywords hashed_tf_fields approx_vocabulary_size approx_frequent_words""".split(),
)
def test_text_cleaning_is_not_recomputed_in_filters(plan, name):
    assert not re.search(r"Condition : .*regexp_replace", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "top_words_by_label",
        "post_keywords",
        "upsert_label_updates",
        "best_count_thresholds",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    physical_plan = plan("train_test_split")
    pushed_filters = re.search(r"PushedFilters: (.*)", physical_plan)[1]
    assert (
        "EqualTo(gender_confidence,1.0)" in pushed_filters
        and "StringContains(gender,male)" in pushed_filters
    )
    assert "name" not in re.search(r"ReadSchema: (.*)", physical_plan)[1]


def test_stem_order_effects_deduplicates_words_before_stemming(plan):
    operators = re.findall(
        r"\(\d+\) (HashAggregate|ArrowEvalPython)", plan("stem_order_effects")
    )
    assert operators == ["HashAggregate", "HashAggregate", "ArrowEvalPython"]
