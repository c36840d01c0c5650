"""Source tables that contain only edge cases.

All rows are synthetic, and the malformed files and pages are intentional.
"""

from tests.awkward import activity, downloads, lines, pages, syncs, uploads


def build_edge_case_rows() -> dict[str, list[dict]]:
    listing_pages, listed_files = downloads.listed_sites()
    unlisted_files = (
        uploads.files() + downloads.archives() + downloads.patterned_files()
    )
    return {
        "shops": downloads.shops(),
        "price_rows": lines.price_rows(),
        "price_files": unlisted_files + listed_files,
        "master_archives": syncs.archives(),
        "feed_pages": syncs.feed_pages(),
        "site_pages": listing_pages + pages.price_pages() + pages.robots_and_sitemaps(),
        "master_products": lines.products(),
        "store_prices": lines.prices(),
        "stored_periods": lines.periods(),
        "run_events": activity.run_events(),
        "app_lookups": activity.lookups(),
    }
