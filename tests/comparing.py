"""Helpers for running DuckDB SQL on a directory of Parquet tables and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from cardsieve.sources.schemas import SCHEMAS


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right, tolerance):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(x, y, tolerance) for x, y in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return left == right


def _rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _normalize_type(arrow_type):
    """Return a type name that ignores integer widths and list variants, which can differ between engines."""
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    is_integral = (
        pa.types.is_integer(arrow_type)
        or pa.types.is_decimal(arrow_type)
        and arrow_type.scale == 0
    )
    return "integer" if is_integral else str(arrow_type)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns, normalized types and rows, within a float tolerance."""
    assert actual.column_names == expected.column_names
    for name, left, right in zip(
        actual.column_names, actual.schema.types, expected.schema.types
    ):
        assert _normalize_type(left) == _normalize_type(
            right
        ), f"{name} is {left}, not {right}"
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        if actual_row != expected_row:
            for name, left, right in zip(actual.column_names, actual_row, expected_row):
                assert _is_close(
                    left, right, tolerance
                ), f"{name} is {left!r}, not {right!r}, in {actual_row[:3]}"
