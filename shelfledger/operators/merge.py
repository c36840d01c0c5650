"""Upsert incoming rows into an existing table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def merge(
    target: DataFrame,
    source: DataFrame,
    key_columns: Sequence[str],
    defaults: Mapping[str, str] | None = None,
    changed_at_column: str | None = None,
) -> DataFrame:
    """Upsert `source` into `target`, adding each row's `outcome`: inserted, updated or kept.

    Only columns present in `source` are updated, and its nulls overwrite existing values. Inserted
    rows fill the other columns from `defaults`, which are SQL expressions. `changed_at_column` is
    reset to its default only when a value actually changes, so the merge is idempotent.
    The key must be unique on both sides, which also rules out join skew.
    """
    defaults = defaults or {}
    update_columns = [
        name
        for name in target.columns
        if name in source.columns and name not in key_columns
    ]
    payload = f"struct({', '.join(update_columns)})"
    joined = target.selectExpr("*", "true AS was_stored").join(
        source.selectExpr(*key_columns, f"{payload} AS delivery"),
        list(key_columns),
        "full",
    )

    def merged_value_sql(name: str) -> str:
        if name in update_columns:
            return f"if(delivery IS NULL, {name}, delivery.{name})"
        if name == changed_at_column:
            is_unchanged = (
                f"was_stored AND (delivery IS NULL OR delivery <=> {payload})"
            )
            return f"if({is_unchanged}, {name}, {defaults[name]})"
        if name in defaults and name not in key_columns:
            return f"if(was_stored, {name}, {defaults[name]})"
        return name

    return joined.selectExpr(
        *(f"{merged_value_sql(name)} AS {name}" for name in target.columns),
        """CASE WHEN delivery IS NULL THEN 'kept' WHEN was_stored THEN 'updated'
           ELSE 'inserted' END AS outcome""",
    )
