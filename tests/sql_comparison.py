"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import json
from decimal import Decimal

import duckdb
import pytest

from pricelake.sources.inputs import SCHEMAS


def run_sql(query, data_dir):
    """Run a query on the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = data_dir / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def _canonicalize_rows(columns, rows):
    """Sort rows deterministically and parse `raw_data` so JSON formatting is ignored."""
    parsed = [
        {
            name: (
                json.loads(value, parse_float=Decimal) if name == "raw_data" else value
            )
            for name, value in zip(columns, row)
        }
        for row in rows
    ]

    def sort_key(row):
        return [repr(v) for v in row.values() if not isinstance(v, float | dict)]

    return sorted(parsed, key=sort_key)


def assert_matches_sql(result_df, query, data_dir):
    columns, expected = run_sql(query, data_dir)
    assert result_df.columns == columns
    actual = result_df.collect()
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _canonicalize_rows(columns, actual), _canonicalize_rows(columns, expected)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: (
                    pytest.approx(value, abs=1e-9, rel=1e-12)
                    if type(value) is float
                    else value
                )
                for name, value in expected_row.items()
            }
