"""Column expressions: each function takes columns or column names and returns a column."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    lit,
    try_element_at,
)


def named(**expressions: str) -> list[Column]:
    """Convert `name="SQL expression"` arguments to aliased columns for `select` or `agg`."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def typed_literal(value: list | Mapping, data_type: str) -> Column:
    """Build a literal of the given type from a list or mapping, which may be empty or nested."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(
    key: Column | str, mapping: Mapping[str, object], data_type: str = "string"
) -> Column:
    """Look up the key in a small configuration mapping, returning null if it is missing."""
    return try_element_at(typed_literal(mapping, f"map<string, {data_type}>"), key)


def prevent_inlining(column: Column) -> Column:
    """Wrap a `withColumn` expression so Spark cannot inline it into later filters or projections.

    Otherwise the optimiser duplicates the expression at every reference, regardless of its cost.
    """
    return explode(array(column))
