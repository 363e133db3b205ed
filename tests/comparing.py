"""Assertions that compare a DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates. Only floats get a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as `sql` run on the tables in `data_dir`."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} {_describe_columns(expected)}"
    assert_same_rows(_to_python_rows(actual), _to_python_rows(expected))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _to_python_rows(table: pa.Table) -> Iterable[tuple]:
    # Cast dates to epoch days, because Python can't represent dates after the year 9999.
    columns = [
        c.cast(pa.int32()) if c.type == pa.date32() else c for c in table.columns
    ]
    return zip(*[column.to_pylist() for column in columns])


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def floats_last_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(rows, key=floats_last_key)


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and expected is not None:
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected
