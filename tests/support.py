"""Test helpers for running SQL definitions in DuckDB and comparing tables row by row."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cartilha.literacy import BRONZE_TABLES
from cartilha.sources.tables import SCHEMAS, table_path
from cartilha.sql import expand_definitions


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB on the tables in `data_dir`, expanding `${name}` to its SQL definition."""
    connection = duckdb.connect()
    for table in (*BRONZE_TABLES, *SCHEMAS):
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return pa.table(connection.sql(expand_definitions(statement)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in the order Spark returns them, optionally selecting `columns`."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, column types and rows."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    # Put floating-point columns last so that rounding error does not affect the row sort order.
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    row_iterators = [
        zip(*(table[name].to_pylist() for name in columns), strict=True)
        for table in (actual, expected)
    ]
    assert_same_rows(*row_iterators)


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).removeprefix("large_").split("[")[0]
        for field in table.schema
    }


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
