"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from shelfledger.sources.tables import SCHEMAS


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the landed tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _exact_match_key(row: dict) -> tuple:
    values = (
        (name, value)
        for name, value in sorted(row.items())
        if not isinstance(value, float)
    )
    return tuple(
        (name, tuple(value) if isinstance(value, list) else value)
        for name, value in values
    )


def assert_same_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that columns and rows match in any order, allowing rounding error in floats only."""
    actual_rows = [row.asDict() for row in actual.collect()]
    expected = list(expected)
    actual_counts = Counter(map(_exact_match_key, actual_rows))
    expected_counts = Counter(map(_exact_match_key, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    message = f"{len(extra)} rows like {extra[:2]} instead of {len(missing)} like {missing[:2]}"
    assert not extra and not missing, message
    expected_by_key = {_exact_match_key(row): row for row in expected}
    for row in actual_rows:
        for name, value in row.items():
            if isinstance(value, float):
                assert value == pytest.approx(
                    expected_by_key[_exact_match_key(row)][name], rel=1e-9
                )
