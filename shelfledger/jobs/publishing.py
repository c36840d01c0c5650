"""Publishing steps shared by all price list loads."""

from datetime import date

from pyspark.sql import DataFrame

from shelfledger.jobs.run_log import Run, as_outcomes
from shelfledger.operators.cleaning import IS_OBSERVATION
from shelfledger.operators.products import (
    DESCRIPTION_COLUMNS,
    IS_PRODUCT,
    get_latest_products,
)
from shelfledger.operators.rollup import roll_up_daily_prices
from shelfledger.sources.price_lists import summarize_document_outcomes
from shelfledger.storage.warehouse import Warehouse

# Standard fields that neither table stores. Dropping them before staging avoids reading them.
UNPUBLISHED_FIELDS = ("quantity", "lowest_30d_price", "anchor_price")

WAS_UPSERTED = "outcome != 'kept'"


def publish_lines(
    warehouse: Warehouse,
    run: Run,
    lines: DataFrame,
    outcomes: DataFrame,
    expire_before: date | None,
) -> DataFrame:
    """Publish the outcomes, products and daily prices of staged lines; return the upserted prices.

    Outcomes are recorded first because a chain is not reprocessed once its prices are published.
    Products are written next so readers never see a price without its product. The price upsert
    and retention are committed atomically, so an interrupted run applies both or neither.
    """
    product_rows = lines.filter(IS_PRODUCT).select(
        "barcode", *DESCRIPTION_COLUMNS, "landed_at", "file_id", "member_no", "line_no"
    )
    latest_document_first_line = ("landed_at", "file_id", "member_no", "~line_no")
    prices = roll_up_daily_prices(lines.filter(IS_OBSERVATION))
    run.record(outcomes)
    warehouse.products.upsert(
        get_latest_products(product_rows, latest_document_first_line)
    )
    return warehouse.prices.upsert(prices, expire_before=expire_before).filter(
        WAS_UPSERTED
    )


def build_document_outcomes(lines: DataFrame) -> DataFrame:
    """Build one run outcome per file or archive member, with its observation count or error."""
    return as_outcomes(
        summarize_document_outcomes(lines, "chain", "file_name"),
        file_name="concat_ws('/', file_name, member)",
        rows_read="observations",
    )
