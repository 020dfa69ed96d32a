"""Helpers for comparing results, ignoring row order and floating-point summation error."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.sources.exports import SCHEMAS


class DataFolder:
    """A folder of exported Parquet tables, each registered as a DuckDB view of the same name."""

    def __init__(self, path):
        self.path = str(path)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{self.path}/{name}.parquet')"
            )

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql))

    def rows(self, sql: str) -> list[dict]:
        return to_records(self.query(sql))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in _to_arrow(result).to_pylist()
    ]


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns as one tuple per row, sorted with nulls first."""
    return sorted(
        (tuple(row[name] for name in columns) for row in to_records(result)),
        key=_sort_key,
    )


def values(result: DataFrame, column: str) -> list:
    """Return the values of one column, sorted with nulls first."""
    return [value for (value,) in to_sorted_tuples(result, column)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    # Sort by floating-point columns last so rounding errors cannot reorder rows that differ in other columns.
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    for got, wanted in zip(
        to_sorted_tuples(actual, *columns), to_sorted_tuples(expected, *columns)
    ):
        assert all(
            map(close, got, wanted)
        ), f"{dict(zip(columns, got))} != {dict(zip(columns, wanted))}"
    assert actual.num_rows == expected.num_rows


def close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]
