"""Assertion helpers for comparing job output with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pisolake.specs import load_spec_sql


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for doubles."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(name: str, lake: str, **overrides: pa.Table) -> pa.Table:
    """Run a job's reference SQL on the lake's source tables, with optional overrides by name."""
    with duckdb.connect() as conn:
        for path in Path(lake).glob("*.parquet"):
            if path.stem not in overrides:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for table_name, table in overrides.items():
            conn.register(table_name, table)
        return conn.sql(load_spec_sql(name)).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, name: str, lake: str, **overrides: pa.Table
) -> None:
    actual = result.toArrow()
    expected = run_sql(name, lake, **overrides)
    actual_schema, expected_schema = (
        (table.schema.names, table.schema.types) for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], doubles


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
