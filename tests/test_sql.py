"""Check that each query with a DuckDB SQL equivalent returns the same results as that SQL."""

import inspect
from pathlib import Path

import duckdb
import pytest

from profilelens.plans.catalog import all_queries
from profilelens.sources.tables import SCHEMAS
from tests.support import assert_rows

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_sql(spark, tables, name):
    query, sql = QUERIES_WITH_SQL[name]
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(tables) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        expected = conn.sql(sql)
        result_df = query(spark, tables)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
