"""Row selection helpers: ordered deduplication by key and filtering without predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _select_row_per_key(
    agg_function: str,
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    payload = ", ".join(name for name in df.columns if name not in key_columns)
    selected_row = expr(
        f"{agg_function}(struct({payload}), struct({', '.join(order_by)})) AS picked"
    )
    return (
        df.groupBy(*key_columns).agg(selected_row).selectExpr(*key_columns, "picked.*")
    )


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the SQL expressions in `order_by`.

    Use `~n` to reverse the order of an integer column. Partial aggregation leaves one row per key
    and task before the shuffle, so hot keys do not cause skew.
    """
    return _select_row_per_key("max_by", df, key_columns, order_by)


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. See `last_per_key` for ordering details."""
    return _select_row_per_key("min_by", df, key_columns, order_by)


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like `df.where(condition)` without recomputing expensive columns.

    Spark pushes a plain filter below the projection that computes them, so each regex or Python UDF
    runs twice. Emitting zero or one row from a generator evaluates them only once.
    """
    return df.selectExpr(f"inline(if({condition}, array(struct(*)), NULL))")
