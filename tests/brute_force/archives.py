"""Reference implementations of the archive syncs, processing one archive and folder at a time."""

import csv
import io
from collections import defaultdict

from shelfledger.plans.merges import DAILY_PRICE_ROLLUP_SQL
from shelfledger.plans.syncs import FEED_PRICE_SYNC_SQL
from tests.brute_force import documents, values
from tests.brute_force.loads import get_price_key
from tests.comparing import run_sql, table_rows

FILES = ("prices.csv", "products.csv", "stores.csv")


def _read_archive_folders(data_dir):
    """Yield (archive, folder, {file: rows}) for all readable archives, oldest archive first."""
    archives = table_rows(data_dir, "master_archives")
    for archive in sorted(
        archives, key=lambda row: (row["uploaded_at"], row["archive_id"])
    ):
        members = dict(documents.unzip(archive["content"]) or [])
        for folder in sorted(
            {path[: path.index("/")] for path in members if "/" in path}
        ):
            contents = {
                file: members[f"{folder}/{file}"]
                for file in FILES
                if f"{folder}/{file}" in members
            }
            yield archive, folder, {
                file: _parse_csv_lines(content) for file, content in contents.items()
            }


def _parse_csv_lines(content):
    reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [{name: cell for name, cell in row.items() if cell} for row in reader]


def _parse_barcode(row):
    return values.filled(row.get("barcode", "").partition(".")[0])


def _join_archive_files(files):
    if len(files) < len(FILES):
        return []
    return [
        (price, product, store)
        for price in files["prices.csv"]
        if "product_id" in price and "store_id" in price
        for product in files["products.csv"]
        if product.get("product_id") == price["product_id"]
        for store in files["stores.csv"]
        if store.get("store_id") == price["store_id"]
    ]


def _build_price_key(archive, folder, barcode, location):
    store = f"{folder[:1].upper()}{folder[1:].lower()} - {location}"
    return {
        "barcode": barcode,
        "store": store,
        "price_date": archive["uploaded_at"].date(),
    }


def archive_completeness(data_dir):
    folder_counts = {}
    for archive, folder, files in _read_archive_folders(data_dir):
        archive_id = archive["archive_id"]
        folder_counts[archive_id] = folder_counts.get(archive_id, 0) + 1
        missing_files = [file for file in FILES if file not in files]
        row = {
            "folder": folder,
            "folder_no": folder_counts[archive_id],
            "missing": missing_files,
        }
        yield row | {"archive_id": archive_id, "complete": not missing_files}


def archive_product_sync(data_dir):
    existing_barcodes = {
        row["barcode"] for row in table_rows(data_dir, "master_products")
    }
    products = [
        product
        for _, _, files in _read_archive_folders(data_dir)
        for product in reversed(files.get("products.csv", []))
    ]
    latest_by_barcode = {
        _parse_barcode(product): product
        for product in products
        if _parse_barcode(product) and "name" in product
    }
    for barcode, product in latest_by_barcode.items():
        row = {
            name: product.get(name) for name in ("name", "brand", "category", "unit")
        }
        quantity = values.pack_size(product["name"], product.get("quantity"))
        yield row | {
            "barcode": barcode,
            "quantity": quantity,
            "is_new": barcode not in existing_barcodes,
        }


def archive_sync_by_city(data_dir):
    rows_by_key = {}
    for archive, folder, files in _read_archive_folders(data_dir):
        for price, product, store in reversed(_join_archive_files(files)):
            current_price = values.first_number(price.get("price"))
            if current_price and _parse_barcode(product) and "city" in store:
                regular_price = (
                    values.first_number(price.get("anchor_price")) or current_price
                )
                row = _build_price_key(
                    archive, folder, _parse_barcode(product), store["city"]
                )
                row |= {
                    "current_price": values.round_decimal(current_price, 2),
                    "regular_price": values.round_decimal(regular_price, 2),
                }
                rows_by_key[get_price_key(row)] = row
    return rows_by_key.values()


def archive_sync_by_shop(data_dir):
    rows_by_key = {}
    for archive, folder, files in _read_archive_folders(data_dir):
        joined_rows = _join_archive_files(files)
        raw_prices = [price["price"] for price, _, _ in joined_rows if "price" in price]
        if None in map(values.plain_number, raw_prices):
            continue
        for price, product, _ in joined_rows:
            row = _build_price_key(
                archive, folder, product.get("barcode"), price["store_id"]
            )
            current_price = values.round_decimal(
                values.plain_number(price.get("price")), 2
            )
            rows_by_key[get_price_key(row)] = row | {
                "current_price": current_price,
                "is_on_sale": "special_price" in price,
            }
    return [row for row in rows_by_key.values() if row["barcode"] not in (None, "nan")]


def barcode_families(data_dir):
    barcodes_by_product = {}
    for _, folder, files in _read_archive_folders(data_dir):
        for product in files.get("products.csv", []):
            if "product_id" in product and _parse_barcode(product) not in (
                None,
                "2000000000008",
            ):
                barcodes_by_product.setdefault(
                    (folder, product["product_id"]), set()
                ).add(_parse_barcode(product))
    families = {}
    for barcodes in barcodes_by_product.values():
        family = barcodes.union(*(families.get(barcode, ()) for barcode in barcodes))
        families |= dict.fromkeys(family, family)
    for barcode, family in families.items():
        yield {"barcode": barcode, "family": min(family), "family_size": len(family)}


def source_reconciliation(data_dir):
    sources = {
        "list": run_sql(data_dir, DAILY_PRICE_ROLLUP_SQL),
        "archive": archive_sync_by_city(data_dir),
        "feed": run_sql(data_dir, FEED_PRICE_SYNC_SQL),
    }
    prices_by_key = defaultdict(lambda: defaultdict(list))
    for source, rows in sources.items():
        for row in rows:
            if row["current_price"] > 0 and row["barcode"] != "2000000000008":
                key = (
                    row["barcode"],
                    row["store"].partition(" - ")[0].lower(),
                    row["price_date"],
                )
                columns = (
                    ("min_price", "max_price")
                    if source == "list"
                    else ("current_price",)
                )
                prices_by_key[key][source] += [row[column] for column in columns]
    for key, prices in prices_by_key.items():
        list_prices, backup_prices = prices.get("list"), [
            prices[name] for name in prices.keys() - {"list"}
        ]
        if not list_prices or not backup_prices:
            verdict = "lists_only" if list_prices else "backup_only"
        else:
            has_disjoint_range = any(
                min(backup) > max(list_prices) or max(backup) < min(list_prices)
                for backup in backup_prices
            )
            verdict = "conflict" if has_disjoint_range else "agree"
        ranges = {
            f"{source}_{bound}": agg_func(prices.get(source, []), default=None)
            for source in sources
            for bound, agg_func in (("low", min), ("high", max))
        }
        yield dict(
            zip(("barcode", "chain", "price_date"), key), **ranges, verdict=verdict
        )
