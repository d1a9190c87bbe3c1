import pytest
from pyspark.sql import functions as F

from profilelens.jobs.frequency_table import FrequencyTable
from profilelens.jobs.label_table import LabelTable
from profilelens.plans.inputs import QueryInputs
from profilelens.plans.labels import upsert_label_updates
from profilelens.plans.vocabulary import incremental_idf_merge
from profilelens.sources.tables import SCHEMAS, create_small_dataframe
from tests import made_up
from tests.support import add_file, assert_rows, write_tables


def test_label_merge_is_idempotent_and_independent_of_batching_and_order(
    spark, awkward, tmp_path
):
    inputs = QueryInputs(spark, awkward)
    for batch_id in (2, 0, 0, 1, 2):
        label_table = LabelTable(spark, str(tmp_path))
        label_table.start(inputs.posts())
        label_table.merge(
            inputs.table("label_updates").filter(F.col("update_id") % 3 == batch_id)
        )
    assert_rows(label_table.read(), upsert_label_updates(spark, awkward).collect())


def test_only_newer_update_restores_deleted_label(spark, empty, tmp_path):
    label_table = LabelTable(spark, str(tmp_path))
    label_table.start(QueryInputs(spark, empty).posts())

    def merge_and_read_genders(day, gender):
        update = (
            day,
            7,
            gender,
            1.0,
            gender is None,
            made_up.START_TIME.replace(day=day),
        )
        label_table.merge(
            create_small_dataframe(spark, [update], SCHEMAS["label_updates"])
        )
        label_table.compact()
        return [row.gender for row in label_table.read().collect()]

    assert merge_and_read_genders(1, "male") == ["male"]
    assert merge_and_read_genders(5, None) == []
    assert merge_and_read_genders(3, "brand") == []
    assert merge_and_read_genders(6, "female") == ["female"]


def test_incremental_idf_matches_full_fit_when_days_span_batches(
    spark, awkward, tmp_path
):
    static_tables = made_up.make_edge_case_tables()
    feed_rows = static_tables.pop("post_feed")
    tables = write_tables(tmp_path / "tables", **static_tables)
    job_dir = str(tmp_path / "job")
    # Each batch contains rows from every day, plus duplicates of posts in the other batches.
    for batch_id in range(3):
        add_file(tables, "post_feed", feed_rows[batch_id::3])
        result_df = incremental_idf_merge(spark, tables, job_dir)
    assert_rows(result_df, incremental_idf_merge(spark, awkward).collect())


def test_frequency_merge_replay_is_noop(spark, tmp_path):
    table = FrequencyTable(spark, str(tmp_path / "job"), [])
    feed_path = f"{tmp_path}/post_feed.parquet"
    morning = {
        "post_id": 1,
        "text": "sun",
        "received_at": made_up.START_TIME.replace(hour=9),
    }
    afternoon = {
        "post_id": 2,
        "text": "sun rain",
        "received_at": made_up.START_TIME.replace(hour=15),
    }
    for posts in ([morning, morning], [afternoon, morning]):
        add_file(tmp_path, "post_feed", posts)
        assert [len(table.merge(feed_path)) for _ in range(2)] == [1, 0]
    assert_rows(table.read().drop("idf"), [("sun", 2, 2), ("rain", 1, 2)])
