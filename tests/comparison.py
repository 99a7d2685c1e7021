"""Helpers for comparing a DataFrame with a DuckDB query result or another DataFrame, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from outfall.sources.readers import table_path
from outfall.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    return str(arrow_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast("int64") if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    non_double_indices = [
        index
        for index, column in enumerate(columns)
        if "double" not in str(column.type)
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows,
        key=lambda row: (repr([row[index] for index in non_double_indices]), repr(row)),
    )


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    return found == expected


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles are compared with a small tolerance."""
    found, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (found, expected)
    )
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (found, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert len(found) == len(
        expected
    ), f"{len(found)} rows, but expected {len(expected)}"
    for found_row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(expected), strict=True
    ):
        assert _values_match(found_row, expected_row), f"{found_row} != {expected_row}"
