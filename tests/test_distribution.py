import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from profilelens import workspace
from profilelens.operators.distribution import (
    join_counts,
    look_up,
    with_join_hint,
    deduplicate_by_key,
    running,
    repartition_small_scan,
)
from profilelens.sources.tables import create_small_dataframe
from tests.support import assert_rows, get_physical_plan


@pytest.mark.parametrize("max_bytes", [1, 1_000, 10**6])
def test_join_counts_matches_all_rows_at_any_broadcast_threshold(spark, max_bytes):
    words = ["hot"] * 200 + ["warm"] * 50 + [f"rare{i // 2}" for i in range(300)]
    counts = Counter(words)
    words_df = create_small_dataframe(spark, zip(words), "word string")
    counts_df = create_small_dataframe(spark, counts.items(), "word string, n bigint")
    joined_df = join_counts(words_df, counts_df, "word", "n", max_bytes)
    assert_rows(joined_df, [(word, counts[word]) for word in words])


@pytest.mark.parametrize("max_bytes", [1, 1_000, 10**6])
def test_lookup_preserves_rows_with_unmatched_and_null_keys(spark, max_bytes):
    keys = [0] * 200 + [-1] * 200 + [None] * 200 + list(range(1, 120))
    names = {key: f"name {key}" for key in range(100)}
    df = create_small_dataframe(spark, zip(keys), "key int")
    lookup_df = create_small_dataframe(spark, names.items(), "key int, name string")
    assert_rows(
        look_up(df, lookup_df, "key", max_bytes),
        [(key, names.get(key)) for key in keys],
    )


def test_lookup_avoids_skew_when_table_is_too_large_to_broadcast(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(1_200, numPartitions=6).selectExpr(key_expr)
    lookup_df = spark.range(1_200).selectExpr("id AS key", "id + 1 AS value")
    joined_df = look_up(skewed_df, lookup_df, "key", max_bytes=1_000).withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = Counter(
        key for key, _ in set(joined_df.select("key", "task").collect())
    )
    assert (
        partitions_per_key[0] == partitions_per_key[-1] == partitions_per_key[None] == 6
    )


def test_running_totals_accumulate_across_blocks(spark):
    rng = random.Random(8)
    values = {group: [rng.randrange(-5, 9) for _ in range(40)] for group in "ab"}
    rows = [(g, i // 7, i, value) for g in values for i, value in enumerate(values[g])]
    df = create_small_dataframe(
        spark, rng.sample(rows, 80), "g string, block int, at int, value int"
    )
    for spark_agg, python_agg in ((F.sum, None), (F.max, max)):
        totals_df = running(
            df, spark_agg, {"total": F.col("value")}, ["g"], "block", ["at"]
        )
        expected = [
            (g, *entry)
            for g in values
            for entry in enumerate(accumulate(values[g], python_agg))
        ]
        assert_rows(totals_df.select("g", "at", "total"), expected)


def test_repartitions_only_scans_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(99, numPartitions=1)
    multi_partition_df = spark.range(99, numPartitions=cores + 1)
    assert (
        repartition_small_scan(single_partition_df, "id").rdd.getNumPartitions()
        == cores
    )
    assert repartition_small_scan(multi_partition_df, "id") is multi_partition_df


def test_deduplicates_before_first_shuffle(spark, capsys):
    deduplicated_df = deduplicate_by_key(
        spark.range(99, numPartitions=1).selectExpr("id div 9 AS key"), "key"
    )
    physical_plan = get_physical_plan(deduplicated_df, capsys)
    assert physical_plan.index(") HashAggregate") < physical_plan.index(") Exchange")
    assert_rows(deduplicated_df, zip(range(11)))


@pytest.mark.parametrize(
    ("n_rows", "join"), [(9, "BroadcastHashJoin"), (10**9, "SortMergeJoin")]
)
def test_broadcasts_only_small_lookup_tables(spark, capsys, n_rows, join):
    joined_df = spark.range(9).join(with_join_hint(spark.range(9), n_rows, 8), "id")
    assert join in get_physical_plan(joined_df, capsys)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in path for path in workspace.store(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.setting.left.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)
