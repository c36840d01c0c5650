"""The tables maintained by the jobs, stored under a single root folder."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators.rollup import PRICE_KEY
from shelfledger.sources.tables import SCHEMAS, Tables
from shelfledger.storage.files import Folder
from shelfledger.storage.scratch import new_scratch_path
from shelfledger.storage.table import Table, TableSpec

# Deterministic UUID derived from the row key, so task retries produce the same ID.
_PRICE_ID = """regexp_replace(
    md5(concat_ws(':', length(barcode), barcode, store, unix_date(price_date))),
    '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '$1-$2-3$3-8$4-$5')"""

PRODUCTS = TableSpec(
    "master_products",
    SCHEMAS["master_products"],
    key=("barcode",),
    defaults={"created_at": "localtimestamp()", "updated_at": "localtimestamp()"},
    changed_at_column="updated_at",
)

PRICES = TableSpec(
    "store_prices",
    SCHEMAS["store_prices"],
    key=PRICE_KEY,
    day_column="price_date",
    defaults={"id": _PRICE_ID, "is_on_sale": "false", "created_at": "localtimestamp()"},
)


class Warehouse:
    """The product table, price table and other job outputs stored under `root`.

    If `exports` is given, the product and price tables are seeded from its tables of the same name.
    A new price table has `store_buckets` partitions per day. Multiple buckets suit small, frequent
    updates, because updating one chain's prices leaves most of the day's files untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        exports: Tables | None = None,
        store_buckets: int = 1,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._exports = exports
        self._price_spec = replace(PRICES, bucket_by="store", buckets=store_buckets)

    @classmethod
    def scratch(
        cls, spark: SparkSession, exports: Tables | None = None, store_buckets: int = 1
    ) -> "Warehouse":
        """Create an isolated warehouse for one job in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), exports, store_buckets)

    @cached_property
    def products(self) -> Table:
        """The product table, with one row per barcode."""
        return self.table(PRODUCTS, self._exports and self._exports.path(PRODUCTS.name))

    @cached_property
    def prices(self) -> Table:
        """The price table, with one row per barcode, store and day."""
        return self.table(
            self._price_spec, self._exports and self._exports.path(PRICES.name)
        )

    def table(self, spec: TableSpec, export: str | None = None) -> Table:
        """Return the table for `spec`. It is created on first write."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec, export)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Commit `df` as the new version of a report table and return the written rows."""
        schema = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        table = self.table(TableSpec(name, schema))
        table.replace(df)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read a table's current version. Raises FileNotFoundError if it was never written."""
        return Table.as_written(self.spark, f"{self.root}/{name}").read()

    def unused_folders(self) -> list[str]:
        """List folders that no current table version references. Jobs never delete them."""
        root = Folder(self.spark, self.root)
        paths = [
            f"{self.root}/{name}"
            for name in root.names()
            if root.has(f"{name}/versions")
        ]
        tables = [Table.as_written(self.spark, path) for path in sorted(paths)]
        return [folder for table in tables for folder in table.unused_folders()]
