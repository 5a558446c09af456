"""Helpers for comparing Spark results with DuckDB reference queries over the same delivery directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.definitions import load_definition
from tests.builders import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return pa.table(connection.sql(sql))


def reference_rows(name: str, data_dir: str) -> list[dict]:
    return run_sql(load_definition(name), data_dir).to_pylist()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows are equal ignoring row order."""
    actual = actual_df.toArrow()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows

    # Sort by floating-point columns last so that rounding differences cannot misalign the rows.
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if actual_row != expected_row:
            assert all(map(_is_close, actual_row.values(), expected_row.values())), (
                actual_row,
                expected_row,
            )


def assert_matches_reference(actual_df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_table(actual_df, run_sql(load_definition(name), data_dir))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right
