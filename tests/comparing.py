"""Helpers for comparing Spark results with DuckDB results or with other Spark results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> list[list]:
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == "double"
    )
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [repr(row[i]) for i in sort_indices])


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
