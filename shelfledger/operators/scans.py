"""Price lookups for shoppers' barcode scans, per scan and per visit basket."""

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.functions.barcodes import remove_whitespace
from shelfledger.operators.days import collect_distinct_dates, build_date_filter
from shelfledger.operators.picking import first_per_key
from shelfledger.operators.rollup import PRICE_KEY, PRODUCT_DAY_KEY
from shelfledger.operators.skew import salted_join, with_group_aggregates
from shelfledger.storage.scratch import materialize

# Expected join fan-out: the number of stores that sell a frequently scanned product.
STORES_PER_PRODUCT = 50


def get_scans_with_duplicates(lookups: DataFrame) -> DataFrame:
    """Return barcode scans with their cleaned barcode and scan date, without deduplicating."""
    return lookups.filter("barcode IS NOT NULL").select(
        "lookup_id",
        "visit_id",
        "asked_at",
        remove_whitespace("barcode").alias("barcode"),
        *named(price_date="date(asked_at)"),
    )


def _aggregate_price_ranges(offers: DataFrame) -> DataFrame:
    return offers.groupBy(*PRODUCT_DAY_KEY).agg(
        *named(
            offers="count(*)",
            best_price="min(current_price)",
            worst_price="max(current_price)",
            best_store="min_by(store, struct(current_price, store))",
        )
    )


def enrich_scans(
    lookups: DataFrame, products: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich each scan with its product name and the price range on the scan date.

    Results are computed once per barcode and date, regardless of the number of scans.
    """
    scans = materialize(
        get_scans_with_duplicates(lookups)
        .select("lookup_id", *PRODUCT_DAY_KEY)
        .distinct()
    )
    offers = prices.filter(build_date_filter(collect_distinct_dates(scans))).filter(
        "current_price IS NOT NULL"
    )
    product_prices = (
        scans.select(*PRODUCT_DAY_KEY)
        .distinct()
        .join(_aggregate_price_ranges(offers), PRODUCT_DAY_KEY, "left")
        .join(products.select("barcode", "name"), "barcode", "left")
    )
    return salted_join(
        scans, product_prices, PRODUCT_DAY_KEY, ["lookup_id"]
    ).selectExpr(
        "lookup_id",
        "barcode",
        "name",
        "coalesce(offers, 0) AS offers",
        "best_price",
        "worst_price",
        "best_store",
    )


def _get_basket_items(scans: DataFrame) -> DataFrame:
    """Return the distinct barcodes of each visit, with the date of the visit's earliest scan."""
    items = scans.groupBy("visit_id", "barcode").agg(
        *named(first_day="min(price_date)")
    )
    dated_items = with_group_aggregates(
        items, ["visit_id"], ["barcode"], price_date="min(first_day)"
    )
    return dated_items.drop("first_day")


def find_cheapest_baskets(lookups: DataFrame, prices: DataFrame) -> DataFrame:
    """Find the store selling the most scanned products per visit, breaking ties by lowest total.

    To limit join fan-out, a basket's most widely sold product (`staple`) is never joined to all of
    its stores. The best store either sells another basket item or has the lowest staple price, so
    only those stores are candidates. A product that every shopper scans and every store sells
    therefore adds one row per visit, not one per visit and store.
    """
    items = materialize(
        _get_basket_items(
            get_scans_with_duplicates(lookups).filter("visit_id IS NOT NULL")
        )
    )
    offers = (
        prices.filter(build_date_filter(collect_distinct_dates(items)))
        .filter("current_price > 0")
        .select(*PRICE_KEY, "current_price")
    )
    baskets = materialize(
        with_group_aggregates(
            salted_join(
                items,
                _aggregate_price_ranges(offers),
                PRODUCT_DAY_KEY,
                ["visit_id"],
                "left",
            ),
            ["visit_id"],
            ["barcode"],
            basket_size="count(*)",
            split_total="sum(best_price)",
            staple="max_by(barcode, struct(offers, barcode))",
        )
    )
    non_staple_items = baskets.filter("barcode != staple")
    non_staple_offers = salted_join(
        non_staple_items,
        offers,
        PRODUCT_DAY_KEY,
        ["visit_id"],
        fan_out=STORES_PER_PRODUCT,
    )
    visit_cols = ["visit_id", "price_date", "basket_size", "split_total"]
    candidate_stores = materialize(
        non_staple_offers.selectExpr(
            *visit_cols, "staple AS barcode", "store", "current_price"
        )
        .union(
            baskets.filter("barcode = staple").selectExpr(
                *visit_cols, "staple", "best_store", "NULL"
            )
        )
        .groupBy(*visit_cols, "barcode", "store")
        .agg(*named(others="count(current_price)", others_total="sum(current_price)"))
    )
    store_totals = salted_join(
        candidate_stores, offers, PRICE_KEY, ["visit_id"], "left"
    ).selectExpr(
        *visit_cols,
        "store",
        "others + int(current_price IS NOT NULL) AS covered",
        "coalesce(others_total + current_price, others_total, current_price) AS total",
    )
    return first_per_key(
        store_totals, ["visit_id"], ["~covered", "total", "store"]
    ).selectExpr(
        "visit_id",
        "price_date",
        "basket_size",
        "covered",
        "store",
        "CAST(total AS decimal(18,2)) AS total",
        "CAST(split_total AS decimal(18,2)) AS split_total",
    )
