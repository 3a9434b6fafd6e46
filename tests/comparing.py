"""Helpers for comparing Spark and DuckDB results by column names, types and rows."""

import math
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from assaylake.expected import load_statements, build_standalone_sql
from assaylake.sources.tables import SCHEMAS

SQL_STATEMENTS = load_statements()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in result order, with timestamps as naive UTC."""
    return _to_tuples(_strip_timezones(df.toArrow()))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, nulls first."""
    return in_order(collect_rows(df))


def in_order(rows) -> list[tuple]:
    """Sort rows, nulls first. Floats only break ties, as engines may differ in the last digit."""

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (False, None) if isinstance(v, float) else (v is not None, v) for v in row
        ]
        return exact_keys, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the raw tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return pa.table(connection.sql(sql))


def expected_result(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL statement and return its result."""
    return run_sql(build_standalone_sql(name, SQL_STATEMENTS), data_dir)


def reference_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the sorted rows of a query, which may select from the reference SQL statements."""
    script = build_standalone_sql("wanted", {**SQL_STATEMENTS, "wanted": sql})
    return in_order(_to_tuples(run_sql(script, data_dir)))


def assert_matches(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order."""
    actual = _strip_timezones(df.toArrow())
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        in_order(_to_tuples(actual)), in_order(_to_tuples(expected)), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def count_rows_written(output_dir: str, job: Callable[[], object]) -> int:
    """Run `job` and count the rows in the Parquet files that it adds under `output_dir`."""
    existing_files = set(Path(output_dir).rglob("*.parquet"))
    job()
    new_files = set(Path(output_dir).rglob("*.parquet")) - existing_files
    return sum(pq.read_metadata(file).num_rows for file in new_files)


def parse_timestamp(text: str) -> datetime:
    """Parse a naive UTC timestamp, defaulting the date to 2026-06-01."""
    return datetime.fromisoformat(text if "-" in text else f"2026-06-01 {text}")


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
