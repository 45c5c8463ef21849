"""Helpers for comparing job output with DuckDB reference queries over the same tables."""

import json
import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelwright.sources.schemas import SCHEMAS

# JSON string columns, compared ignoring whitespace, escaping and key order.
JSON_COLUMNS = {"payload", "context", "record_value"}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def query_rows(source_dir: str, sql: str) -> list[dict]:
    with connect(source_dir) as connection:
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as scalars for a single column and tuples otherwise."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns).orderBy(*columns))
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def source_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{table}.parquet")).to_pylist()


def assert_same_rows(actual: Collection[dict], expected: Collection[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(map(_normalise_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{len(actual)} rows against {len(expected)}; {mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _normalise_row(row: dict) -> dict:
    return {
        name: _canonical_json(row[name]) if name in JSON_COLUMNS else row[name]
        for name in sorted(row)
    }


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sort_key(row: dict) -> list[str]:
    return [str(value) for value in row.values() if not isinstance(value, float)]
