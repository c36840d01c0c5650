"""Select the current version of each page fetched from the chains' sites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.operators.picking import last_per_key

FETCH_ORDER = ("fetched_at", "fetch_id")


def current_pages(site_pages: DataFrame, *kinds: str) -> DataFrame:
    """Return the latest fetch of each URL, if it succeeded and matches one of the given kinds.

    A newer failed fetch supersedes an older successful one. Deduplication covers all fetches but
    reads only three narrow columns. Page bodies are read in a separate scan, to which any filter
    on the result is pushed down.
    """
    latest_fetches = last_per_key(
        site_pages.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER
    )
    successful_fetches = site_pages.filter(
        col("kind").isin(*kinds) & (col("http_status") == 200)
    )
    return successful_fetches.join(
        latest_fetches.select("fetch_id"), "fetch_id", "left_semi"
    )
