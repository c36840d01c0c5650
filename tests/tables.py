"""Builders for small landing tables. All chains, shops, products and addresses are fictional."""

import io
import zipfile
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.settings import EXPORT_DAY
from shelfledger.sources.tables import SCHEMAS, Tables

TODAY = EXPORT_DAY

CHAINS = [
    {
        "chain": chain,
        "display_name": chain.capitalize(),
        "loader": loader,
        "lookback_days": lookback,
        "run_order": order if loader else None,
        "in_fallback": chain != "norvat",
    }
    for order, (chain, loader, lookback) in enumerate(
        [
            ("borvik", "zip_csv", 1),
            ("cedrun", "api_csv", 1),
            ("dravel", "index_csv", 0),
            ("gorsin", "listing_csv", 1),
            ("jantor", "label_tsv", 1),
            ("mirtal", "zip_csv", 0),
            ("lumbrek", "zip_xml", 2),
            ("norvat", "pattern_csv", 2),
            ("pelvun", None, None),
        ],
        1,
    )
]

_id_counter = count(1_000_000)


def day(days_ago: int) -> date:
    return TODAY - timedelta(days=days_ago)


def at(days_ago: int, hour: float = 7) -> datetime:
    return datetime.combine(day(days_ago), time()) + timedelta(hours=hour)


def make_site_url(chain: str, site_number: int = 1) -> str:
    return f"https://r{site_number}.{chain}.example"


def line(barcode, regular_price="1,00", **fields) -> dict:
    defaults = {
        "file_id": 1,
        "line_no": next(_id_counter),
        "chain": "borvik",
        "shop_id": 1,
    }
    defaults.update(file_name="list.csv", price_date=TODAY, landed_at=at(0), name="Sok")
    return {**defaults, "barcode": barcode, "regular_price": regular_price, **fields}


def product(barcode, name="Sok", **fields) -> dict:
    return {
        "barcode": barcode,
        "name": name,
        "created_at": at(90),
        "updated_at": at(90),
        **fields,
    }


def price(barcode, store, days_ago, amount, **fields) -> dict:
    key_fields = {
        "id": f"id-{next(_id_counter)}",
        "barcode": barcode,
        "store": store,
        "price_date": day(days_ago),
    }
    current_price = None if amount is None else Decimal(str(amount))
    return {
        **key_fields,
        "current_price": current_price,
        "created_at": at(days_ago),
        **fields,
    }


def make_price_file(file_name, content, chain="borvik", **fields) -> dict:
    """Build a price file record for an upload, or for a download if `url` is given."""
    content = content.encode() if isinstance(content, str) else content
    site = "/".join(fields["url"].split("/")[:3]) if fields.get("url") else None
    defaults = {
        "file_id": next(_id_counter),
        "chain": chain,
        "site": site,
        "landed_at": at(0),
    }
    return {**defaults, "file_name": file_name, "content": content, **fields}


def page(kind, body, chain="borvik", **fields) -> dict:
    fetch_id = next(_id_counter)
    site = fields.pop("site", make_site_url(chain))
    defaults = {
        "fetch_id": fetch_id,
        "fetched_at": at(0),
        "http_status": 200,
        "content_type": "text/xml",
    }
    source_fields = {"chain": chain, "site": site, "url": f"{site}/{kind}/{fetch_id}"}
    return {**defaults, **source_fields, "kind": kind, "body": body, **fields}


def make_response(body, endpoint="products", **fields) -> dict:
    defaults = {
        "response_id": next(_id_counter),
        "fetched_at": at(0),
        "http_status": 200,
    }
    return {
        **defaults,
        "endpoint": endpoint,
        "chain_name": "Pelvun",
        "body": body,
        **fields,
    }


def make_run_event(run_id, kind, hour=7, **fields) -> dict:
    return {
        "event_id": next(_id_counter),
        "run_id": run_id,
        "kind": kind,
        "event_at": at(0, hour),
        **fields,
    }


def make_lookup(visit_id=1, **fields) -> dict:
    return {
        "lookup_id": next(_id_counter),
        "visit_id": visit_id,
        "asked_at": at(0, 10),
        **fields,
    }


def archive(members, **fields) -> dict:
    content = members if isinstance(members, bytes) else make_zip(members)
    defaults = {
        "archive_id": next(_id_counter),
        "file_name": "arhiva.zip",
        "uploaded_at": at(0),
    }
    return {**defaults, "content": content, **fields}


def make_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def append_landed_rows(tables: Tables, name: str, rows: list[dict]) -> None:
    """Append rows to a landing table as a new Parquet file."""
    table_dir = Path(tables.path(name))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{next(_id_counter)}.parquet",
    )


def write_tables(
    spark, output_dir: Path, rows_by_table: dict[str, list[dict]]
) -> Tables:
    """Write all landing tables. Omitted tables are empty, except `chains`, which uses `CHAINS`."""
    tables = Tables(spark, str(output_dir))
    for name in SCHEMAS:
        append_landed_rows(
            tables, name, rows_by_table.get(name, CHAINS if name == "chains" else [])
        )
    return tables


def create_df(spark, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or a landing table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
