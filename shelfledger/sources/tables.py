"""Schemas and readers for the landed tables."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfledger.storage.files import Folder

SCHEMAS = {
    "chains": """chain string, display_name string, loader string, lookback_days int,
        run_order int, in_fallback boolean""",
    "shops": "shop_id bigint, chain string, site string, shop_label string, city string",
    "price_rows": """file_id bigint, line_no int, chain string, shop_id bigint, file_name string,
        price_date date, landed_at timestamp_ntz, name string, brand string, quantity string,
        unit string, regular_price string, sale_price string, lowest_30d_price string,
        anchor_price string, barcode string, category string""",
    "price_files": """file_id bigint, chain string, site string, url string, file_name string,
        landed_at timestamp_ntz, content binary""",
    "master_archives": """archive_id bigint, file_name string, uploaded_at timestamp_ntz,
        content binary""",
    "feed_pages": """response_id bigint, endpoint string, chain_name string, page_offset int,
        fetched_at timestamp_ntz, http_status int, body string""",
    "site_pages": """fetch_id bigint, chain string, site string, kind string, url string,
        asked_date date, page_no int, fetched_at timestamp_ntz, http_status int,
        content_type string, body string""",
    "master_products": """barcode string, name string, brand string, category string, unit string,
        quantity decimal(18,4), image_url string, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "store_prices": """id string, barcode string, store string, price_date date,
        current_price decimal(12,2), regular_price decimal(12,2), sale_price decimal(12,2),
        is_on_sale boolean, min_price decimal(12,2), max_price decimal(12,2),
        locations_count bigint, created_at timestamp_ntz""",
    "run_events": """event_id bigint, run_id bigint, kind string, event_at timestamp_ntz,
        stores array<string>, notes string, chain string, file_name string, rows_read bigint,
        message string""",
    "app_lookups": """lookup_id bigint, visit_id bigint, asked_at timestamp_ntz, barcode string,
        search_text string""",
    "stored_periods": """period_id bigint, barcode string, store string, valid_from date,
        valid_to date, current_price decimal(12,2), is_on_sale boolean, is_latest boolean,
        compacted_at timestamp_ntz""",
}

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 2**20


class Chain(NamedTuple):
    """Configuration for a retail chain. Chains without a loader are excluded from the daily run."""

    name: str
    display_name: str
    loader: str | None
    lookback_days: int | None
    run_order: int | None
    in_fallback: bool


class Tables:
    """Reader for a folder of landed tables, each stored as a `<name>.parquet` file or folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions for expensive per-row work, such as parsing files.

        A table too small to give each core a row group is repartitioned across the cores by its ID
        column. Larger tables are not repartitioned.
        """
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            Folder(self.spark, self.path(name)).size() < parallelism * ROW_GROUP_BYTES
        )
        return df.repartition(parallelism, df.columns[0]) if is_small else df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of incoming Parquet files, oldest first."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob to support single-file tables; a literal path must be a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @cached_property
    def chains(self) -> list[Chain]:
        """The configured chains, in daily run order."""
        return sorted(
            (Chain(*row) for row in self["chains"].collect()),
            key=lambda chain: (
                chain.run_order is None,
                chain.run_order or 0,
                chain.name,
            ),
        )

    @property
    def scheduled_chains(self) -> list[Chain]:
        """The chains that are part of the daily run."""
        return [chain for chain in self.chains if chain.loader is not None]

    @property
    def xml_chains(self) -> list[str]:
        """The names of the chains whose archives contain XML rather than CSV price lists."""
        return get_chain_names(self.chains_loaded_by("zip_xml"))

    def chains_loaded_by(self, *loaders: str) -> list[Chain]:
        """Return the chains that use one of the given loaders."""
        return [chain for chain in self.chains if chain.loader in loaders]


def get_chain_names(chains: list[Chain]) -> list[str]:
    """Return the chain names in input order."""
    return [chain.name for chain in chains]
