"""Build the discovery report for the chains' websites."""

import time
from datetime import date

from pyspark.sql import DataFrame

from shelfledger.discovery.availability import file_availability
from shelfledger.discovery.findings import (
    SCANNED_KINDS,
    summarize_findings,
    site_findings,
)
from shelfledger.discovery.pages import current_pages
from shelfledger.sources.tables import Tables
from shelfledger.storage.scratch import Stage, materialize, staging
from shelfledger.storage.warehouse import Warehouse

SUMMARY_TABLE = "site_findings_summary"


def collect_site_findings(
    tables: Tables, today: date, stage: Stage = materialize
) -> DataFrame:
    """Extract findings from the current pages of all sites."""
    pattern_chains = tables.chains_loaded_by("pattern_csv")
    expected_files = file_availability(
        tables["shops"], tables["price_files"], pattern_chains, today
    )
    return site_findings(
        stage(current_pages(tables["site_pages"], *SCANNED_KINDS)), expected_files
    )


def scan_sites(tables: Tables, warehouse: Warehouse, today: date) -> DataFrame:
    """Scan the fetched pages, save the findings to `site_findings` and return them.

    Also write the findings as UTF-8 JSON Lines to a new folder under `discovery_reports`, and save
    their counts per site and kind to `site_findings_summary`.
    """
    with staging(warehouse.spark) as stage:
        findings = warehouse.save(
            "site_findings", collect_site_findings(tables, today, stage)
        )
    findings.write.json(f"{warehouse.root}/discovery_reports/{today}-{time.time_ns()}")
    warehouse.save(SUMMARY_TABLE, summarize_findings(findings))
    return findings
