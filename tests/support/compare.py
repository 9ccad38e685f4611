"""Order-independent comparison of Spark results with expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pitlens.schemas import INPUT_TABLES


def arrow_to_records(table: pa.Table) -> list[dict]:
    """Convert an Arrow table to dicts, with timestamps as epoch microseconds."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps as epoch microseconds."""
    return arrow_to_records(df.toArrow())


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    selected_df = df.select(*columns)
    tuples = sorted(
        (tuple(row.values()) for row in collect_records(selected_df)), key=_sort_key
    )
    return [row[0] for row in tuples] if len(selected_df.columns) == 1 else tuples


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in a data directory."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
        return arrow_to_records(connection.sql(sql).to_arrow_table())


def _sort_key(row: tuple) -> list:
    return [
        (value is None, str(value) if isinstance(value, list) else value)
        for value in row
    ]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual + expected
        for name, v in row.items()
        if isinstance(v, float)
    }

    def non_float_key(row: dict) -> list:
        return _sort_key(
            tuple(row[name] for name in sorted(row.keys() - float_columns))
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key), sorted(expected, key=non_float_key)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name in float_columns
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-9
            )
        }
        assert (
            actual_row | within_tolerance == expected_row
        ), f"\ngot    {actual_row}\nwanted {expected_row}"
