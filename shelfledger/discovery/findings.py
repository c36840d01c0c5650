"""Combine all findings from a scan of the chains' sites into one DataFrame."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, lit, regexp_extract_all, when

from shelfledger.discovery.locations import extract_menu_locations
from shelfledger.discovery.sitemaps import extract_csv_locs
from shelfledger.functions import named
from shelfledger.functions.urls import is_absolute

# Page kinds included in a scan.
SCANNED_KINDS = ("main", "folder", "sitemap")

# Matches a price file link on a price page or in a folder index.
CSV_LINK_PATTERN = r'href="([^"]+\.csv)"'


def _extract_file_links(pages: DataFrame) -> DataFrame:
    prefix = (
        when(col("kind") == "folder", col("url"))
        .when(is_absolute("link"), "")
        .otherwise(col("site"))
    )
    return (
        pages.filter("kind IN ('main', 'folder')")
        .withColumn(
            "link", explode(regexp_extract_all("body", lit(CSV_LINK_PATTERN), 1))
        )
        .select("site", concat(prefix, "link").alias("file_url"))
    )


def site_findings(pages: DataFrame, expected_files: DataFrame) -> DataFrame:
    """Return each site's locations, price files and upload folders, with occurrence counts.

    Expects the current pages for `SCANNED_KINDS` and the output of `file_availability`.
    """
    pattern_matches = (
        expected_files.filter("found").select("site", "found_url").distinct()
    )
    sources = [
        ("location", extract_menu_locations(pages), "location_name"),
        ("upload_folder", pages.filter("kind = 'folder'"), "url"),
        ("csv_file", _extract_file_links(pages), "file_url"),
        ("csv_file", extract_csv_locs(pages), "file_url"),
        ("csv_file", pattern_matches, "found_url"),
    ]
    finding_dfs = [
        df.selectExpr(
            "site", f"'{finding_type}' AS finding", f"{column} AS found_value"
        )
        for finding_type, df, column in sources
    ]
    return (
        reduce(DataFrame.unionByName, finding_dfs)
        .groupBy("site", "finding", "found_value")
        .agg(*named(times="count(*)"))
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count total and distinct findings per site and finding type."""
    counts = named(found="sum(times)", different="count(*)")
    return findings.groupBy("site", "finding").agg(*counts)
