"""Mitigate data skew by salting hot keys.

Aggregations need no salting because they are partially aggregated before the shuffle. Nor do plain
joins of two scans, where adaptive query execution (AQE) splits skewed partitions. AQE cannot split
windows, joins with an aggregate on the join key, or high fan-out joins, so those are salted here.

Salts are always hashes of column values, so partitioning is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from shelfledger.functions import named

ROWS_PER_SALT = 100_000
MAX_SALTS = 4096

# Caps the size of the hot key broadcast. Any key beyond this limit has under 1/10,000 of the rows
# and is processed without salting.
MAX_HOT_KEYS = 10_000


def select_hot_keys(key_counts: DataFrame, fan_out: int = 1) -> DataFrame:
    """Select keys whose `key_rows` is too large for one task, with the number of `salts` needed.

    `fan_out` is the expected number of output rows per input row.
    """
    rows_per_salt = max(ROWS_PER_SALT // fan_out, 1)
    num_salts_sql = f"int(least(ceil(key_rows / {rows_per_salt}), {MAX_SALTS}))"
    other_cols = key_counts.drop("key_rows").columns
    return (
        key_counts.filter(f"key_rows > {rows_per_salt}")
        .orderBy(desc("key_rows"), *other_cols)
        .limit(MAX_HOT_KEYS)
        .selectExpr(*other_cols, f"{num_salts_sql} AS salts")
    )


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], fan_out: int = 1, **aggregates: str
) -> DataFrame:
    """Compute row counts and any SQL aggregates per key, then apply `select_hot_keys`."""
    return select_hot_keys(
        rows.groupBy(*key).agg(*named(key_rows="count(*)", **aggregates)), fan_out
    )


def with_salt(
    rows: DataFrame, hot: DataFrame, key: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Add the columns of `hot` and a `salt`. Keys not in `hot` get null `salts` and salt 0.

    `salt_cols` are hashed to compute the salt and should distinguish rows with the same key.
    """
    salt_sql = (
        f"if(salts IS NULL, 0, int(pmod(xxhash64({', '.join(salt_cols)}), salts)))"
    )
    return rows.join(broadcast(hot), list(key), "left").selectExpr(
        "*", f"{salt_sql} AS salt"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
    hot: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of `rows` to spread them across tasks.

    Only the hot keys in `lookup` are replicated, once per salt. If key counts already exist, pass
    the result of `select_hot_keys` as `hot`. Set `exploded` to force a sort-merge join: Spark
    estimates exploded inputs at their original size and might otherwise broadcast them.
    """
    hot = find_hot_keys(rows, key, fan_out) if hot is None else hot
    replicated_lookup = lookup.join(broadcast(hot), list(key), "left").selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    if exploded:
        replicated_lookup = replicated_lookup.hint("merge")
    salted_rows = with_salt(rows, hot, key, salt_cols)
    return salted_rows.join(replicated_lookup, [*key, "salt"], how).drop(
        "salt", "salts"
    )


def with_group_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Add group-level SQL aggregates to each row as new columns.

    Non-skewed groups use a window. Hot groups are aggregated separately and the results are
    broadcast, so their rows stay distributed across tasks.
    """
    hot = find_hot_keys(
        rows, group_cols, **{f"hot_{name}": sql for name, sql in aggregates.items()}
    )
    over_clause = f"OVER (PARTITION BY {', '.join(group_cols)}, salt)"
    agg_exprs = {
        name: f"if(salts IS NULL, {sql} {over_clause}, hot_{name})"
        for name, sql in aggregates.items()
    }
    return with_salt(rows, hot, group_cols, salt_cols).select(
        *rows.columns, *named(**agg_exprs)
    )
