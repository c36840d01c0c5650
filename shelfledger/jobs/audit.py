"""Count constraint violations in stored tables and incoming rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from shelfledger.functions import typed_literal, named
from shelfledger.functions.text import clean_text
from shelfledger.operators.cleaning import observations
from shelfledger.operators.rollup import PRICE_KEY
from shelfledger.storage.scratch import materialize, staging
from shelfledger.storage.warehouse import Warehouse

# Per-key counts of duplicate rows, rows with no name, and rows with no matching product.
_REPEATS = "checked - 1"
_NAMELESS = "nameless"
_ORPHANS = "if(is_known, 0, checked)"

PRODUCT_CHECKS = {"product_key": _REPEATS, "product_name": _NAMELESS}
PRICE_CHECKS = {"price_key": _REPEATS, "price_product": _ORPHANS}
INCOMING_CHECKS = {
    "incoming_key": _REPEATS,
    "incoming_name": _NAMELESS,
    "incoming_product": _ORPHANS,
}


def audit_constraints(
    products: DataFrame, prices: DataFrame, price_rows: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the number of rows checked and violations found for each check.

    Violating keys are written to `constraint_violations` as JSON. Each audited table is scanned
    once and is not modified.
    """
    is_name_missing = clean_text("name").isNull()
    count_exprs = named(checked="count(*)", nameless="count_if(is_nameless)")
    product_keys = (
        products.withColumn("is_nameless", is_name_missing)
        .groupBy("barcode")
        .agg(*count_exprs)
    )
    stored_keys = prices.groupBy(*PRICE_KEY).agg(*named(checked="count(*)"))
    lines = price_rows.withColumn("is_nameless", is_name_missing)
    incoming = observations(lines, "chain AS store", "price_date", "is_nameless")
    incoming_keys = incoming.groupBy(*PRICE_KEY).agg(*count_exprs)

    sum_exprs = named(checked="sum(checked)", violations="sum(violations)")
    with staging(warehouse.spark) as stage:
        product_keys = stage(product_keys)
        known_barcodes = product_keys.selectExpr("barcode", "true AS is_known")
        counts_by_key = materialize(
            _count_violations(product_keys, ("barcode",), PRODUCT_CHECKS)
            .union(
                _count_violations(
                    stored_keys.join(known_barcodes, "barcode", "left"),
                    PRICE_KEY,
                    PRICE_CHECKS,
                )
            )
            .union(
                _count_violations(
                    incoming_keys.join(known_barcodes, "barcode", "left"),
                    PRICE_KEY,
                    INCOMING_CHECKS,
                )
            )
            .groupBy("check_name", "key")
            .agg(*sum_exprs)
        )
    warehouse.save("constraint_violations", counts_by_key.filter("violations > 0"))

    # Add zero counts so that checks with no input rows still appear in the report.
    check_names = typed_literal(
        [*PRODUCT_CHECKS, *PRICE_CHECKS, *INCOMING_CHECKS], "array<string>"
    )
    zero_counts = warehouse.spark.range(1, numPartitions=1).select(
        explode(check_names).alias("check_name"), *named(checked="0L", violations="0L")
    )
    return (
        zero_counts.unionByName(counts_by_key.drop("key"))
        .groupBy("check_name")
        .agg(*sum_exprs)
    )


def _count_violations(
    key_counts: DataFrame, key_columns: tuple[str, ...], checks: dict[str, str]
) -> DataFrame:
    """Return one row per check and key. Passing keys are nulled so they aggregate into one row."""
    stack_args = ", ".join(
        f"'{name}', bigint({count_sql})" for name, count_sql in checks.items()
    )
    results = key_counts.selectExpr(
        "*", f"stack({len(checks)}, {stack_args}) AS (check_name, violations)"
    )
    return results.selectExpr(
        "check_name",
        f"if(violations > 0, to_json(struct({', '.join(key_columns)})), NULL) AS key",
        "checked",
        "violations",
    )
