"""Compare result rows, in any order, with a tolerance on floating-point values."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_same_rows(
    actual: DataFrame, expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` contains the expected rows, ignoring order.

    Float32 columns may differ in the last bit, since a double near a rounding boundary can
    round either way.
    """
    actual_rows = sorted(
        rows_of(actual), key=lambda row: _sort_key(row, actual.columns)
    )
    expected_rows = sorted(expected, key=lambda row: _sort_key(row, actual.columns))
    assert len(actual_rows) == len(expected_rows)
    rel_tols = {
        name: 2e-7 if "float" in dtype else tolerance for name, dtype in actual.dtypes
    }
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row.keys() == expected_row.keys()
        for name in row:
            assert _is_close(
                row[name], expected_row[name], rel_tols[name], tolerance
            ), (name, row, expected_row)


def _is_close(actual, expected, rel_tol: float, abs_tol: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, rel_tol, abs_tol) for pair in pairs
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=rel_tol, abs_tol=abs_tol
        )
    return actual == expected


def _sort_key(row: dict, columns: list[str]) -> tuple:
    """Build a sort key from the exactly comparable columns, with rounded floats as tiebreakers."""
    values = [row[name] for name in columns]
    exact_keys = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    first_values = [
        value[0] if isinstance(value, list) and value else value for value in values
    ]
    return exact_keys, [
        f"{value + 0.0:.6f}" for value in first_values if isinstance(value, float)
    ]
