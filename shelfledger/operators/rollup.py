"""Roll up prices to one row per barcode, chain and day, across the chain's shops and files.

The rollup uses mergeable partial aggregates, so streaming jobs can update it incrementally and
still round only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfledger.functions import named
from shelfledger.functions.prices import round_to_cents_sql, mean_cents_sql

PRICE_KEY = ("barcode", "store", "price_date")
PRODUCT_DAY_KEY = ["barcode", "price_date"]
DAILY_PRICE_COLUMNS = (
    *PRICE_KEY,
    "min_price",
    "max_price",
    "current_price",
    "regular_price",
    "sale_price",
    "is_on_sale",
    "locations_count",
)

TOTALS_SCHEMA = """barcode string, store string, price_date date, lowest decimal(18,4),
    highest decimal(18,4), total decimal(28,4), observations bigint, regular_price decimal(18,4),
    sale_price decimal(18,4), is_on_sale boolean"""

_MERGEABLE_AGGREGATES = {
    "regular_price": "min(regular_price)",
    "sale_price": "min(sale_price)",
    "is_on_sale": "bool_or(is_on_sale)",
}


def totals(observations: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate observations into unrounded totals by price key and any `also_by` columns."""
    return (
        observations.withColumnRenamed("chain", "store")
        .groupBy(*PRICE_KEY, *also_by)
        .agg(
            *named(
                lowest="min(current_price)",
                highest="max(current_price)",
                total="sum(current_price)",
                observations="count(*)",
                **_MERGEABLE_AGGREGATES,
            )
        )
    )


def merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals by price key. They must cover disjoint sets of observations."""
    return partial_totals.groupBy(*PRICE_KEY).agg(
        *named(
            lowest="min(lowest)",
            highest="max(highest)",
            total="CAST(sum(total) AS decimal(28,4))",
            observations="sum(observations)",
            **_MERGEABLE_AGGREGATES,
        )
    )


def prices_from_totals(price_totals: DataFrame) -> DataFrame:
    """Build the published price rows, rounded to cents, with the mean as `current_price`."""
    # Most products cost the same in all of a chain's shops, so skip the decimal division for them.
    mean = f"if(lowest = highest, {round_to_cents_sql('lowest')}, {mean_cents_sql('total', 'observations')})"
    return price_totals.select(
        *PRICE_KEY,
        *named(
            min_price=round_to_cents_sql("lowest"),
            max_price=round_to_cents_sql("highest"),
            current_price=mean,
            regular_price=round_to_cents_sql("regular_price"),
            sale_price=round_to_cents_sql("sale_price"),
            is_on_sale="is_on_sale",
            locations_count="observations",
        ),
    )


def roll_up_daily_prices(observations: DataFrame) -> DataFrame:
    """Aggregate observations into daily price rows. Requires `chain` and `price_date` columns."""
    return prices_from_totals(totals(observations))
