"""Queries for discovering files on the chains' sites and checking which have landed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfledger.discovery import availability, listings, locations, manifests, sitemaps
from shelfledger.discovery.findings import summarize_findings
from shelfledger.jobs.site_scan import collect_site_findings, scan_sites
from shelfledger.plans import sql_parts as sql
from shelfledger.plans.files import FILE_NAME_FIELDS_SQL
from shelfledger.settings import EXPORT_DAY, RETENTION_DAYS
from shelfledger.sources.tables import Tables
from shelfledger.storage.warehouse import Warehouse


def manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract absolute file URLs from the chains' JSON manifests.

    Supports three formats: API collections, daily indexes and label lists. Only the latest fetch of
    each page is used, and malformed manifests produce no rows.
    """
    return manifests.manifest_files(Tables(spark, data_dir)["site_pages"])


MANIFEST_FILES_SQL = f"""{sql.WITH_CURRENT_PAGES}, lists AS (
    SELECT *, try_cast(body AS JSON) AS doc,
        CASE WHEN kind = 'api' THEN doc->'$."hydra:member"'
            WHEN kind = 'index' AND json_type(doc) = 'OBJECT' THEN doc->'files'
            ELSE doc END AS entries
    FROM current_pages WHERE kind IN ('api', 'index', 'labels')
), links AS (
    SELECT *, nullif(CASE WHEN kind = 'api' THEN e->>'fileName' WHEN kind = 'labels' THEN e->>'path'
        WHEN json_type(e) = 'VARCHAR' THEN e->>'$'
        ELSE [e->>k FOR k IN ['url', 'URL', 'naziv', 'name'] IF (e->>k) != ''][1] END, '') AS link
    FROM (SELECT *, unnest(entries->'$[*]') AS e FROM lists)
)
SELECT DISTINCT fetch_id,
    CASE WHEN kind = 'api' THEN site || '/tables/' || replace(url_encode(link), '%2F', '/')
        WHEN kind = 'labels' THEN site || link WHEN link LIKE 'http%' THEN link
        ELSE site || '/cjenici/' || ltrim(link, '/') END AS file_url,
    chain, site, kind, asked_date
FROM links WHERE link IS NOT NULL AND (kind != 'index' OR link ILIKE '%.csv')"""


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct download links, in order, from each site's paginated daily listing.

    Pagination starts at page 1 and stops at the first page that is missing, has no links or does
    not reference the next page.
    """
    return listings.listing_links(Tables(spark, data_dir)["site_pages"])


LISTING_LINKS_SQL = rf"""{sql.WITH_CURRENT_PAGES}, listed AS (
    SELECT site, asked_date, page_no, body,
        regexp_extract_all(body, 'href="(/cjenici/download\?title=[^"]+)"', 1) AS links
    FROM current_pages WHERE kind = 'listing' AND asked_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site, asked_date, page_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
), walk AS (
    SELECT * FROM listed WHERE page_no = 1
    UNION ALL
    SELECT n.* FROM walk w JOIN listed n USING (site, asked_date)
    WHERE n.page_no = w.page_no + 1 AND len(w.links) > 0 AND contains(w.body, 'page=' || n.page_no)
)
SELECT site, asked_date, site || link AS file_url, string_split(link, '?title=')[-1] AS file_name,
    (row_number() OVER (PARTITION BY site, asked_date ORDER BY min([page_no, place])))::INT
        AS link_no
FROM (SELECT *, unnest(links) AS link, generate_subscripts(links, 1) AS place FROM walk)
GROUP BY site, asked_date, link"""


def robots_sitemaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sitemap URLs from each site's robots.txt.

    These are the seed URLs for `sitemap_crawl`. Order and duplicates are preserved.
    """
    return sitemaps.extract_robots_sitemaps(Tables(spark, data_dir)["site_pages"])


ROBOTS_SITEMAPS_SQL = f"""{sql.WITH_CURRENT_PAGES}
SELECT fetch_id, generate_subscripts(urls, 1)::INT AS ref_no, site,
    {sql.trim_whitespace("unnest(urls)")} AS sitemap_url
FROM (SELECT *, regexp_extract_all(body, '(?i)sitemap:{sql.SPACE}*(.+)', 1) AS urls
    FROM current_pages WHERE kind = 'robots')"""


def sitemap_csv_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract price file links from XML sitemaps.

    A sitemap is used only if it is served as XML and the entire document is well-formed.
    """
    return sitemaps.sitemap_csv_links(Tables(spark, data_dir)["site_pages"])


def sitemap_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sitemaps reachable from each site's robots.txt, at any depth.

    `depth` is the shortest path length. A sitemap that is not `readable` has yet to be fetched, and
    `csv_links` indicates which ones are worth refetching.
    """
    return sitemaps.sitemap_crawl(Tables(spark, data_dir)["site_pages"])


def location_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop locations from the location dropdown on each site's price page.

    Used as a source for the shops table. Blank and placeholder options are dropped without
    renumbering the remaining options.
    """
    return locations.extract_location_options(Tables(spark, data_dir)["site_pages"])


def script_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop addresses from inline scripts on each site's price page.

    Covers sites that render their dropdown client-side. An address is a string literal containing
    a known city and a location type.
    """
    return locations.extract_script_locations(Tables(spark, data_dir)["site_pages"])


def site_discovery_scan(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Write the discovery report: each site's locations, price files and upload folders.

    Use it as a starting point when writing a site's loader. Files are discovered from links,
    directory listings, sitemaps and the file name pattern. `times` is the occurrence count.
    """
    return scan_sites(Tables(spark, data_dir), Warehouse.scratch(spark), today)


def discovery_summary(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Count the locations, price files and upload folders discovered on each site.

    `found` is the total count and `different` is the distinct count. A drop in the counts indicates
    that the site has changed its pages.
    """
    return summarize_findings(collect_site_findings(Tables(spark, data_dir), today))


def file_availability(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Check whether each shop's recent expected files landed, for chains without a file listing.

    The file name is built from the shop's city and the date. It is looked up in the current month's
    upload folder, falling back to the previous month's.
    """
    tables = Tables(spark, data_dir)
    chains = tables.chains_loaded_by("pattern_csv")
    expected_df = availability.file_availability(
        tables["shops"], tables["price_files"], chains, today
    )
    return expected_df.drop("chain", "site")


FILE_AVAILABILITY_SQL = rf"""WITH expected AS (
    SELECT shop_id, site, file_date,
        regexp_replace(replace(split_part(shop_label, ' - ', 1), ' ', '-'), '[^\pL\pN_-]', '', 'g')
            AS slug,
        'Supermarket-' || slug || strftime(file_date, '-%d.%m.%Y') || '-7.00h-C30.csv' AS file_name
    FROM (SELECT *, {sql.TODAY_LITERAL} - unnest([0, 1, 2]) AS file_date
        FROM shops JOIN chains USING (chain) WHERE loader = 'pattern_csv')
)
SELECT shop_id, file_date, e.file_name, count(url) > 0 AS found, max(url) AS found_url
FROM expected e LEFT JOIN price_files ON url IN (
    e.site || '/uploads/2026/04/' || e.file_name, e.site || '/uploads/2026/03/' || e.file_name)
GROUP BY ALL"""


def latest_available_files(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Return each site's files for its latest publication date in the chain's lookback window.

    The date is parsed from the file name, and only the latest download of each URL is used. File
    contents are not read.
    """
    tables = Tables(spark, data_dir)
    return availability.latest_available_files(
        tables["price_files"], tables.chains, today
    )


LATEST_AVAILABLE_FILES_SQL = f"""WITH downloads AS (
    SELECT * FROM price_files WHERE url IS NOT NULL AND site IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT file_id, chain, site, url, file_date, ({sql.TODAY_LITERAL} - file_date)::INT AS days_back
FROM downloads JOIN ({FILE_NAME_FIELDS_SQL}) USING (file_id) JOIN chains USING (chain)
WHERE days_back BETWEEN 0 AND lookback_days
QUALIFY file_date = max(file_date) OVER (PARTITION BY chain, site)"""


def listed_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile site listings with landed files to find missing downloads and unlisted files.

    `outcome` is landed, not_landed or not_listed. `versions` greater than 1 means the file was
    corrected after publication.
    """
    tables = Tables(spark, data_dir)
    chains = tables.chains_loaded_by(*availability.LISTING_LOADERS)
    return availability.reconcile_listed_files(
        tables["site_pages"], tables["price_files"], chains
    )


LISTED_FILE_GAPS_SQL = f"""WITH mentioned AS (
    SELECT file_url FROM ({MANIFEST_FILES_SQL}) UNION SELECT file_url FROM ({LISTING_LINKS_SQL})
), landed AS (
    SELECT url, count(*) AS landings, count(DISTINCT content) AS versions
    FROM price_files JOIN chains USING (chain)
    WHERE url IS NOT NULL AND loader IN ('api_csv', 'index_csv', 'label_tsv', 'listing_csv')
    GROUP BY url
)
SELECT coalesce(file_url, url) AS file_url,
    CASE WHEN url IS NULL THEN 'not_landed' WHEN m.file_url IS NULL THEN 'not_listed'
        ELSE 'landed' END AS outcome,
    coalesce(landings, 0) AS landings, coalesce(versions, 0) AS versions
FROM (FROM mentioned WHERE file_url ILIKE '%.csv') m FULL JOIN landed ON m.file_url = url"""


def shop_delivery_report(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Report the price list delivery status for each shop and day of the past week.

    Shops must publish daily. A list is on time if it lands by its price date, late if delayed by up
    to two days, too late after that, and missing if it has not landed.
    """
    tables = Tables(spark, data_dir)
    start_date = today - timedelta(days=RETENTION_DAYS)
    return availability.classify_shop_deliveries(
        tables["shops"], tables["price_rows"], start_date, today
    )


SHOP_DELIVERY_REPORT_SQL = f"""
SELECT shop_id, price_date, due.chain, count(DISTINCT file_id) AS files,
    (min(landed_at)::DATE - price_date)::INT AS delay_days,
    CASE WHEN files = 0 THEN 'missing' WHEN delay_days > 2 THEN 'too_late'
        WHEN delay_days > 0 THEN 'late' ELSE 'on_time' END AS outcome
FROM (SELECT *, {sql.TODAY_LITERAL} - unnest(range(8))::INT AS price_date FROM shops) due
LEFT JOIN price_rows USING (shop_id, price_date) GROUP BY shop_id, price_date, due.chain"""
