"""Helpers for comparing Spark and DuckDB results on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmill.queries.tables import SCHEMAS, path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(path(data_dir, name))
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = _normalize_type(pa.struct(actual.schema)), _normalize_type(
        pa.struct(expected.schema)
    )
    assert schemas[0] == schemas[1], f"\n   got {schemas[0]}\nwanted {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return str(data_type).removeprefix("large_").removesuffix("_view")


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float values first, so floating-point error doesn't change the order."""

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return exact_values, [
            f"{value + 0:.8e}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_equal(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return all(_values_equal(a[name], b[name]) for name in a)
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
