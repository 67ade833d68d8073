"""Helpers for comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance: float = 0.0
) -> None:
    """Assert that columns, types and rows match, allowing floats to differ by `tolerance`."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(actual.to_pylist(), expected.to_pylist(), strict=True):
        if row != expected_row:
            diff = {
                k: v
                for k, v in row.items()
                if not _values_match(v, expected_row[k], tolerance)
            }
            assert not diff, f"found {diff} in place of {expected_row}"


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to UTC and sort rows, using floating-point columns as the last sort keys."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        pa.field(
            f.name,
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type,
        )
        for f in table.schema
    ]
    sort_keys = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_keys]
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance)
    return actual == expected
