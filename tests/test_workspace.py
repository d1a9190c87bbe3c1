from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from profilelens.workspace import scratch_tables, get_shared_folder, store


def list_materialized_tables(spark):
    return set(Path(get_shared_folder(spark)).glob("table-*"))


def test_scratch_tables_cleans_up_only_its_own_tables(spark, tmp_path):
    existing_df = store(spark.range(1))
    with scratch_tables(spark), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(store, spark.range(2)).result()
        named_df = store(spark.range(3), str(tmp_path / "named"))
        tables_before = list_materialized_tables(spark)
        assert store(spark.range(4)).count() == 4
    assert list_materialized_tables(spark) == tables_before
    assert [df.count() for df in (existing_df, other_thread_df, named_df)] == [1, 2, 3]


def test_scratch_tables_cleans_up_on_exception(spark):
    tables_before = list_materialized_tables(spark)
    with pytest.raises(InterruptedError), scratch_tables(spark):
        store(spark.range(1))
        raise InterruptedError
    assert list_materialized_tables(spark) == tables_before
