"""Check which expected files have landed. Only `reconcile_listed_files` reads file content."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    datediff,
    explode,
    format_string,
    lit,
    posexplode,
    sequence,
)

from shelfledger.discovery.listings import walked_links
from shelfledger.discovery.manifests import manifest_files
from shelfledger.functions import map_lookup, named
from shelfledger.functions.file_names import city_slug, file_date
from shelfledger.operators.picking import last_per_key
from shelfledger.operators.skew import salted_join, with_group_aggregates
from shelfledger.settings import GRACE_DAYS
from shelfledger.sources.tables import Chain, get_chain_names

# For chains without a file listing: the shop file naming pattern (city and date), the monthly
# upload folder, and the lookback window in days.
FILE_NAME_TEMPLATE = "Supermarket-%s-%s-7.00h-C30.csv"
FILE_DATE_FORMAT = "dd.MM.yyyy"
UPLOAD_FOLDER_FORMAT = "/uploads/%Y/%m/"
PATTERN_LOOKBACK_DAYS = 3

# Loaders for chains that publish a file listing.
LISTING_LOADERS = ("api_csv", "index_csv", "label_tsv", "listing_csv")


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return explode(sequence(lit(start_date), lit(end_date)))


def get_latest_downloads(price_files: DataFrame) -> DataFrame:
    """Return the latest download of each URL, without the `content` column."""
    downloads = price_files.drop("content").filter("url IS NOT NULL")
    return last_per_key(downloads, ["url"], ["landed_at", "file_id"])


def get_recent_downloads(
    price_files: DataFrame, chains: list[Chain], today: date
) -> DataFrame:
    """Return the latest site downloads whose file name date is in the chain's lookback window."""
    lookback_days = map_lookup(
        "chain", {chain.name: chain.lookback_days for chain in chains}, "int"
    )
    dated_files = price_files.filter("site IS NOT NULL").withColumn(
        "file_date", file_date("file_name")
    )
    return (
        get_latest_downloads(dated_files)
        .withColumn("days_back", datediff(lit(today), "file_date"))
        .filter(col("days_back").between(0, lookback_days))
    )


def latest_available_files(
    price_files: DataFrame, chains: list[Chain], today: date
) -> DataFrame:
    """Return all files from each site's latest publication date within its lookback window."""
    recent_downloads = get_recent_downloads(price_files, chains, today)
    return (
        with_group_aggregates(
            recent_downloads, ["chain", "site"], ["file_id"], latest="min(days_back)"
        )
        .filter("days_back = latest")
        .select("file_id", "chain", "site", "url", "file_date", "days_back")
    )


def file_availability(
    shops: DataFrame, price_files: DataFrame, chains: list[Chain], today: date
) -> DataFrame:
    """Return the chains' expected file per shop and recent date, with its source URL if it landed.

    The current month's folder takes precedence over the previous month's. Shops with the same site
    and city share a file.
    """
    last_month = today.replace(day=1) - timedelta(days=1)
    folders = lit(
        [month.strftime(UPLOAD_FOLDER_FORMAT) for month in (today, last_month)]
    )
    expected_name = format_string(
        FILE_NAME_TEMPLATE,
        city_slug("shop_label"),
        date_format("file_date", FILE_DATE_FORMAT),
    )
    candidates = (
        shops.filter(col("chain").isin(get_chain_names(chains)))
        .withColumn(
            "file_date",
            _explode_date_range(
                today - timedelta(days=PATTERN_LOOKBACK_DAYS - 1), today
            ),
        )
        .select(
            "*",
            expected_name.alias("file_name"),
            posexplode(folders).alias("attempt", "folder"),
        )
        .withColumn("url", concat("site", "folder", "file_name"))
    )
    landed_urls = price_files.selectExpr("url", "url AS landed_url").distinct()
    return (
        salted_join(candidates, landed_urls, ["url"], ["shop_id"], "left")
        .groupBy("chain", "site", "shop_id", "file_date", "file_name")
        .agg(
            *named(
                found="count(landed_url) > 0",
                found_url="min_by(landed_url, attempt) FILTER (WHERE landed_url IS NOT NULL)",
            )
        )
    )


def reconcile_listed_files(
    site_pages: DataFrame, price_files: DataFrame, chains: list[Chain]
) -> DataFrame:
    """Reconcile the URLs listed on the sites with the files that landed for the given chains."""
    listed_files = (
        manifest_files(site_pages)
        .select("file_url")
        .unionByName(walked_links(site_pages).select("file_url"))
        .filter("file_url ILIKE '%.csv'")
        .selectExpr("file_url", "string(NULL) AS digest")
    )
    # Compare versions by digest to avoid shuffling file content.
    landed_files = price_files.filter(
        col("url").isNotNull() & col("chain").isin(get_chain_names(chains))
    ).selectExpr("url AS file_url", "sha2(content, 256) AS digest")
    outcome = """CASE WHEN count(digest) = 0 THEN 'not_landed'
        WHEN count(digest) = count(*) THEN 'not_listed' ELSE 'landed' END"""
    return (
        listed_files.unionByName(landed_files)
        .groupBy("file_url")
        .agg(
            *named(
                outcome=outcome,
                landings="count(digest)",
                versions="count(DISTINCT digest)",
            )
        )
    )


def classify_shop_deliveries(
    shops: DataFrame, price_rows: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Classify each shop's daily price list delivery as on time, late, too late or missing."""
    deliveries = (
        price_rows.filter(
            col("price_date").between(start_date, end_date) & col("shop_id").isNotNull()
        )
        .groupBy("shop_id", "price_date")
        .agg(*named(files="count(DISTINCT file_id)", first_landed="min(landed_at)"))
        .withColumn("delay_days", datediff("first_landed", "price_date"))
    )
    expected = shops.select(
        "shop_id",
        "chain",
        _explode_date_range(start_date, end_date).alias("price_date"),
    )
    outcome = f"""CASE WHEN delay_days IS NULL THEN 'missing' WHEN delay_days <= 0 THEN 'on_time'
        WHEN delay_days <= {GRACE_DAYS} THEN 'late' ELSE 'too_late' END"""
    return expected.join(deliveries, ["shop_id", "price_date"], "left").select(
        "shop_id",
        "price_date",
        "chain",
        *named(files="coalesce(files, 0)", delay_days="delay_days", outcome=outcome),
    )
