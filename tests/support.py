"""Helpers for writing test tables and comparing DataFrames regardless of row order."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profilelens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_file(folder, table_name, rows):
    """Append dict rows to a table as one Parquet file, filling missing columns with null."""
    columns = map(str.split, SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(folder, **tables):
    """Write every table in SCHEMAS; tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def select_columns(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring order and float rounding."""

    def sort_rows(rows):
        def sort_key(row):
            return [repr(round(v, 6) + 0.0 if isinstance(v, float) else v) for v in row]

        return sorted(map(tuple, rows), key=sort_key)

    actual = sort_rows(df.collect())
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(v, rel=1e-9, abs=1e-13, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
    assert len(actual) == len(expected)


def get_physical_plan(df, capsys):
    """Return the formatted physical plan printed by explain()."""
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
