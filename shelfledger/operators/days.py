"""Narrowing a table to certain days. The calendar bounds days, however many rows there are."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def collect_distinct_dates(rows: DataFrame, day: str = "price_date") -> list[date]:
    """The distinct values of a date column or SQL expression, in order."""
    return sorted(value for (value,) in rows.selectExpr(day).distinct().collect())


def build_date_filter(
    days: Iterable[date | str], day_column: str = "price_date"
) -> Column:
    """A filter for the given days, which reaches the scan."""
    listed = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"{day_column} IN ({listed})" if listed else "false")
