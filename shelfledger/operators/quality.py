"""Judging what the chains publish: their barcodes, their sale prices and their outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfledger.functions import named
from shelfledger.functions.barcodes import classify_barcode, significant_digits
from shelfledger.operators.cleaning import (
    LINE_KEY,
    clean_standard_fields,
    deduplicate_lines,
    observations,
    get_observations_with_duplicates,
)
from shelfledger.operators.picking import filter_without_pushdown
from shelfledger.operators.ranks import build_histogram, median_sql
from shelfledger.settings import IN_STORE_BARCODE
from shelfledger.storage.scratch import materialize


def _count_lines_by_barcode(price_rows: DataFrame, *columns: str) -> DataFrame:
    """The `count` of lines per usable barcode and further columns, as these were published.

    Counting comes first, so that each spelling is cleaned once.
    """
    spellings = (
        deduplicate_lines(price_rows, "barcode", *columns)
        .groupBy("barcode", *columns)
        .count()
    )
    return filter_without_pushdown(
        clean_standard_fields(spellings), "barcode IS NOT NULL"
    )


def check_barcode_quality(price_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Each published barcode: whether it is well-formed and known, and how many names share it."""
    usage = (
        _count_lines_by_barcode(price_rows, "chain", "name")
        .groupBy("barcode")
        .agg(
            *named(
                line_count="sum(count)",
                chain_count="count(DISTINCT chain)",
                name_count="count(DISTINCT lower(name))",
            )
        )
    )
    return usage.join(
        products.selectExpr("barcode", "true AS known"), "barcode", "left"
    ).select(
        "barcode",
        classify_barcode("barcode").alias("verdict"),
        "line_count",
        "chain_count",
        "name_count",
        *named(known="known IS NOT NULL"),
    )


def find_barcode_repairs(price_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Unknown published barcodes that are a stored one but for leading zeros or a trailing '.0'.

    Both are what a spreadsheet does to a barcode. `candidates` counts the stored barcodes with the
    same significant digits, and `stored_barcode` is the first of them.
    """
    digits = significant_digits("barcode").alias("digits")
    stored = products.groupBy(digits).agg(
        *named(stored_barcode="min(barcode)", candidates="count(*)")
    )
    return (
        _count_lines_by_barcode(price_rows)
        .groupBy("barcode")
        .agg(*named(line_count="sum(count)"))
        .join(products, "barcode", "left_anti")
        .select("*", digits)
        .join(stored, "digits")
        .selectExpr(
            "barcode",
            "stored_barcode",
            "if(contains(barcode, '.'), 'float_suffix', 'leading_zeros') AS damage",
            "candidates",
            "line_count",
        )
    )


def audit_sale_prices(price_rows: DataFrame) -> DataFrame:
    """By chain and day, the observations whose sale price the loaders' rules treat differently.

    A zero sale price is a sale to the declared ingests and none to the daily run, and in both it
    makes the product free. A sale price that is not below the regular one is a sale in name only.
    """
    return (
        observations(price_rows, "chain", "price_date")
        .groupBy("chain", "price_date")
        .agg(
            *named(
                observations="count(*)",
                with_sale_price="count(sale_price)",
                on_sale="count_if(is_on_sale)",
                zero_sale_price="count_if(sale_price = 0)",
                not_below_regular="count_if(is_on_sale AND sale_price >= regular_price)",
                without_regular="count_if(regular_price IS NULL)",
                free_of_charge="count_if(current_price = 0)",
            )
        )
    )


def price_outliers(
    price_rows: DataFrame, factor: int = 5, min_observations: int = 5
) -> DataFrame:
    """Observations more than `factor` times above or below their barcode's median of the day."""
    group = ["barcode", "price_date"]
    prices = observations(price_rows, "price_date").filter(
        f"barcode != '{IN_STORE_BARCODE}'"
    )
    median = median_sql("current_price", over="OVER (PARTITION BY barcode, price_date)")
    direction = f"""CASE WHEN current_price > {factor} * median_price THEN 'high'
        WHEN {factor} * current_price < median_price THEN 'low' END"""
    # The odd prices are few. Once written, their size is known, and while it allows a broadcast the
    # lines are looked up without a second shuffle. Beyond that, adaptive execution splits the join.
    odd_prices = materialize(
        build_histogram(prices, group, "current_price")
        .filter(f"group_weight >= {min_observations}")
        .select(
            *group,
            "current_price",
            *named(median_price=f"CAST({median} AS decimal(19,5))"),
        )
        .withColumn("direction", expr(direction))
        .filter("direction IS NOT NULL")
    )
    return (
        get_observations_with_duplicates(price_rows, *LINE_KEY, "chain", "price_date")
        .join(odd_prices, [*group, "current_price"])
        .select(
            *LINE_KEY, "chain", *group, "current_price", "median_price", "direction"
        )
        .dropDuplicates(list(LINE_KEY))
    )
