"""Compute exact ranks and medians without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from shelfledger.functions import named
from shelfledger.storage.scratch import materialize


def _preceding_weight_sql(
    weight: str, group_columns: Sequence[str], order_by: str
) -> str:
    window_spec = f"PARTITION BY {', '.join(group_columns)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return f"sum({weight}) OVER ({window_spec}) - {weight}"


def with_preceding_weight(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: str,
    weight: str = "1",
    block: str | None = None,
) -> DataFrame:
    """Add the exclusive running sum (`weight_before`) and total (`group_weight`) for each group.

    For large groups, pass a `block` column that is non-decreasing in `order_by`. Rows are then
    sorted within each block, and the group-level window only sums one total per block.
    """
    group_window = f"OVER (PARTITION BY {', '.join(group_columns)})"
    if block is None:
        return df.selectExpr(
            "*",
            f"{_preceding_weight_sql(weight, group_columns, order_by)} AS weight_before",
            f"sum({weight}) {group_window} AS group_weight",
        )
    offsets = (
        df.groupBy(*group_columns, block)
        .agg(*named(block_weight=f"sum({weight})"))
        .select(
            *group_columns,
            block,
            *named(
                block_offset=_preceding_weight_sql(
                    "block_weight", group_columns, block
                ),
                group_weight=f"sum(block_weight) {group_window}",
            ),
        )
    )
    preceding_weight = f"block_offset + {_preceding_weight_sql(weight, [*group_columns, block], order_by)}"
    joined = df.join(offsets, [*group_columns, block])
    return joined.withColumn("weight_before", expr(preceding_weight)).drop(
        "block_offset"
    )


def build_histogram(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    block: str | None = None,
    **aggregates: str,
) -> DataFrame:
    """Return the frequency (`times`) and cumulative position of each distinct value per group.

    Partial aggregation reduces a skewed group to its distinct values before the shuffle. For
    high-cardinality values, pass `block`, a SQL expression that buckets them into ordered ranges.
    """
    counts = df.groupBy(*group_columns, value_column).agg(
        *named(times="count(*)", **aggregates)
    )
    if block is None:
        return with_preceding_weight(counts, group_columns, value_column, "times")
    bucketed = counts.withColumn("block", expr(block))
    return with_preceding_weight(
        bucketed, group_columns, value_column, "times", "block"
    ).drop("block")


def median_sql(value_column: str, over: str = "") -> str:
    """Return SQL for the exact median of `build_histogram` output.

    The expression is an aggregate unless `over` supplies a window clause.
    """
    lower = f"min(if(2 * (weight_before + times) >= group_weight, {value_column}, NULL)) {over}"
    upper = f"max(if(2 * weight_before <= group_weight, {value_column}, NULL)) {over}"
    return f"({lower} + {upper}) * 0.5"


def with_row_number(df: DataFrame, order_by: str, output_column: str) -> DataFrame:
    """Add a global zero-based row number, ordered by a unique column.

    Each range partition is numbered by its own task. The partitions are materialized first, so a
    task retry cannot change their boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(order_by)
        .sortWithinPartitions(order_by)
        .withColumn("key_range", spark_partition_id())
        .withColumn("serial", monotonically_increasing_id())
    )
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = (
        partitioned.groupBy("key_range")
        .agg(*named(first="min(serial)", size="count(*)"))
        .collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    numbered = partitioned.withColumn(
        output_column, expr(f"serial + array({offsets_sql})[key_range]")
    )
    return numbered.drop("key_range", "serial")
