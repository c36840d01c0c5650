"""Reconcile the chains' own price lists against the two backup sources."""

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.settings import IN_STORE_BARCODE

SOURCES = ("list", "archive", "feed")

_VERDICT_SQL = """CASE WHEN archive_low IS NULL AND feed_low IS NULL THEN 'lists_only'
    WHEN list_low IS NULL THEN 'backup_only'
    WHEN greatest(archive_low, feed_low) > list_high OR least(archive_high, feed_high) < list_low
    THEN 'conflict' ELSE 'agree' END"""


def _select_price_ranges(
    prices: DataFrame, source: str, low_column: str, high_column: str
) -> DataFrame:
    return prices.filter(
        f"current_price > 0 AND barcode != '{IN_STORE_BARCODE}'"
    ).selectExpr(
        "barcode",
        "lower(substring_index(store, ' - ', 1)) AS chain",
        "price_date",
        f"'{source}' AS source",
        f"{low_column} AS low",
        f"{high_column} AS high",
    )


def reconcile_sources(
    list_prices: DataFrame, archive_prices: DataFrame, feed_prices: DataFrame
) -> DataFrame:
    """Return each source's price range per barcode, chain and day, and whether the ranges overlap.

    The sources are unioned and aggregated once, which avoids join skew from hot barcodes.
    """
    range_aggregates = {
        f"{source}_{bound}": f"{agg_function}({bound}) FILTER (WHERE source = '{source}')"
        for source in SOURCES
        for bound, agg_function in (("low", "min"), ("high", "max"))
    }
    return (
        _select_price_ranges(list_prices, "list", "min_price", "max_price")
        .union(
            _select_price_ranges(
                archive_prices, "archive", "current_price", "current_price"
            )
        )
        .union(
            _select_price_ranges(feed_prices, "feed", "current_price", "current_price")
        )
        .groupBy("barcode", "chain", "price_date")
        .agg(*named(**range_aggregates))
        .selectExpr("*", f"{_VERDICT_SQL} AS verdict")
    )
