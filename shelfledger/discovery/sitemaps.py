"""Parse robots.txt files and the sitemaps they reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, posexplode, regexp_extract_all, transform

from shelfledger.discovery.pages import current_pages
from shelfledger.functions import named
from shelfledger.functions.markup import extract_sitemap_locs
from shelfledger.functions.text import SPACE, trim_whitespace
from shelfledger.operators.graphs import find_reachable_nodes
from shelfledger.operators.picking import filter_without_pushdown
from shelfledger.storage.scratch import materialize, staging

# Matches a Sitemap directive in robots.txt.
SITEMAP_LINE_PATTERN = rf"(?i)Sitemap:{SPACE}*([^\n]+)"

_IS_PRICE_FILE = "contains(loc.text, '.csv')"


def extract_robots_sitemaps(site_pages: DataFrame) -> DataFrame:
    """Extract the sitemap URLs from each current robots.txt, in order and keeping duplicates."""
    sitemap_urls = regexp_extract_all("body", lit(SITEMAP_LINE_PATTERN), 1)
    return (
        current_pages(site_pages, "robots")
        .select("fetch_id", "site", posexplode(sitemap_urls).alias("place", "url"))
        .select(
            "fetch_id",
            *named(ref_no="place + 1"),
            "site",
            trim_whitespace("url").alias("sitemap_url"),
        )
    )


def _parse_valid_sitemaps(pages: DataFrame) -> DataFrame:
    """Return well-formed sitemaps served as XML, with their parsed `locs`."""
    parsed = pages.filter("kind = 'sitemap' AND contains(content_type, 'xml')").select(
        "fetch_id", "site", "url", extract_sitemap_locs("body").alias("locs")
    )
    return filter_without_pushdown(parsed, "locs IS NOT NULL")


def sitemap_csv_links(site_pages: DataFrame) -> DataFrame:
    """Extract price file URLs from current, valid sitemaps, with their position among all locs."""
    return extract_csv_locs(current_pages(site_pages, "sitemap"))


def extract_csv_locs(pages: DataFrame) -> DataFrame:
    """Like `sitemap_csv_links`, for input already filtered to current pages."""
    file_url = trim_whitespace("loc.text").alias("file_url")
    return (
        _parse_valid_sitemaps(pages)
        .selectExpr("fetch_id", "site", "posexplode(locs) AS (place, loc)")
        .filter(_IS_PRICE_FILE)
        .select("fetch_id", *named(loc_no="place + 1"), "site", file_url)
    )


def sitemap_crawl(site_pages: DataFrame) -> DataFrame:
    """Find all sitemaps reachable from each site's robots.txt, at any nesting depth."""
    with staging(site_pages.sparkSession) as stage:
        child_locs = expr("filter(locs, loc -> loc.parent = 'sitemap')")
        sitemaps = stage(
            _parse_valid_sitemaps(current_pages(site_pages, "sitemap")).select(
                *named(
                    node="url", csv_links=f"size(filter(locs, loc -> {_IS_PRICE_FILE}))"
                ),
                transform(child_locs, lambda loc: trim_whitespace(loc["text"])).alias(
                    "targets"
                ),
            )
        )
        edges = sitemaps.selectExpr(
            "node", "explode(array_remove(targets, '')) AS target"
        )
        start_nodes = extract_robots_sitemaps(site_pages).selectExpr(
            "site AS origin", "sitemap_url AS node"
        )
        reachable = find_reachable_nodes(start_nodes, edges, stage).join(
            sitemaps, "node", "left"
        )
        return materialize(
            reachable.selectExpr(
                "origin AS site",
                "node AS sitemap_url",
                "depth",
                "csv_links IS NOT NULL AS readable",
                "bigint(coalesce(csv_links, 0)) AS csv_links",
            )
        )
