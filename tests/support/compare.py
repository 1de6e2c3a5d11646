"""Order-insensitive row comparison, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shardfit.sources.tables import SCHEMAS, table_path


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        tuple(map(_normalize_value, row.values())) for row in arrow_table.to_pylist()
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by non-float scalar columns first, so that rounding cannot change the order of distinct keys."""
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return " ".join(exact_values), " ".join(
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    )


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
    return left == right
