"""Reference implementations of the price loaders, processing one site and file at a time."""

from collections import Counter
from datetime import timedelta

from tests.brute_force import documents, sites, values
from tests.brute_force.files import (
    get_chains_with_loaders,
    get_files_by_format,
    read_observations,
)
from tests.brute_force.sites import TODAY
from tests.comparing import table_rows

YESTERDAY = TODAY - timedelta(days=1)
TIMES = "07_00_01 07_00_00 07_01_00 07_05_00 06_55_00 06_59_00 07_10_00 07_30_00 08_00_00 08_00_01"


def get_price_key(row):
    return row["barcode"], row["store"], row["price_date"]


def _load_stored_prices(data_dir):
    rows = table_rows(data_dir, "store_prices")
    return {
        get_price_key(row): {
            name: row[name] for name in row.keys() - {"id", "created_at"}
        }
        for row in rows
    }


def _load_archives(data_dir, loader):
    chains = get_chains_with_loaders(data_dir, loader)
    downloads = [file for file in table_rows(data_dir, "price_files") if file["url"]]
    files = [file for file in downloads if file["site"] and file["chain"] in chains]
    candidates = []
    for file in values.get_latest_records(files, ["url"], "landed_at", "file_id"):
        day = values.file_date(file["file_name"])
        suffixes = (
            [f"{time}.zip" for time in TIMES.split()]
            if file["chain"] == "mirtal"
            else [""]
        )
        suffix_ranks = [
            rank
            for rank, suffix in enumerate(suffixes)
            if file["file_name"].endswith(suffix)
        ]
        is_recent = (
            day and 0 <= (TODAY - day).days <= chains[file["chain"]]["lookback_days"]
        )
        if suffix_ranks and is_recent and documents.unzip(file["content"]) is not None:
            candidates.append(file | {"rank": (TODAY - day, suffix_ranks[0])})
    observations = []
    for site_files in values.group_rows(candidates, "chain", "site").values():
        best_rank = min(file["rank"] for file in site_files)
        for file in site_files:
            if file["rank"] == best_rank:
                observations += read_observations(data_dir, file, TODAY)
    return values.aggregate_observations(observations)


def load_zip_csv(data_dir):
    return _load_archives(data_dir, "zip_csv")


def load_zip_xml(data_dir):
    return _load_archives(data_dir, "zip_xml")


def _make_url_reader(data_dir, parse):
    latest_files = values.get_latest_records(
        table_rows(data_dir, "price_files"), ["url"], "landed_at", "file_id"
    )
    files_by_url = {file["url"]: file for file in latest_files}

    def read_urls(urls, day=TODAY):
        landed_files = [files_by_url[url] for url in set(urls) if url in files_by_url]
        return [
            line | {"chain": file["chain"], "price_date": day}
            for file in landed_files
            for line in values.filter_valid_observations(parse(file["content"]))
        ]

    return read_urls


def _group_urls_by_site(
    data_dir, loader, entries, matches_day=lambda entry, day: entry["asked_date"] == day
):
    """Return today's and yesterday's file URLs for each site."""
    loader_entries = [
        entry
        for entry in entries
        if entry["chain"] in get_chains_with_loaders(data_dir, loader)
    ]
    return [
        [
            [entry["file_url"] for entry in site_entries if matches_day(entry, day)]
            for day in (TODAY, YESTERDAY)
        ]
        for site_entries in values.group_rows(loader_entries, "site").values()
    ]


def _aggregate_site_prices(lines_per_site):
    return values.aggregate_observations(
        [line for lines in lines_per_site for line in lines]
    )


def load_api_csv(data_dir):
    read = _make_url_reader(data_dir, documents.read_api_csv)
    site_urls = _group_urls_by_site(
        data_dir, "api_csv", sites.manifest_entries(data_dir, "api")
    )
    return _aggregate_site_prices(
        read(today) or read(yesterday) for today, yesterday in site_urls
    )


def load_index_csv(data_dir):
    read = _make_url_reader(data_dir, documents.read_csv)
    site_urls = _group_urls_by_site(
        data_dir, "index_csv", sites.manifest_entries(data_dir, "index")
    )
    return _aggregate_site_prices(read(today) for today, _ in site_urls)


def load_listing_csv(data_dir):
    read = _make_url_reader(data_dir, documents.read_csv)
    site_urls = _group_urls_by_site(
        data_dir, "listing_csv", sites.collect_listed_links(data_dir)
    )
    return _aggregate_site_prices(
        read(today or yesterday) for today, yesterday in site_urls
    )


def load_label_tsv(data_dir):
    read = _make_url_reader(data_dir, documents.read_tsv)
    entries = sites.manifest_entries(data_dir, "labels")
    site_urls = _group_urls_by_site(
        data_dir,
        "label_tsv",
        entries,
        lambda entry, day: f"{day:%d%m%Y}" in entry["label"],
    )
    return _aggregate_site_prices(
        read(today or yesterday) for today, yesterday in site_urls
    )


def load_pattern_csv(data_dir):
    read = _make_url_reader(data_dir, documents.read_ragged_csv)
    return _aggregate_site_prices(
        read([url], day) for _, _, day, url in sites.find_patterned_urls(data_dir)
    )


LOADERS = {
    "zip_csv": load_zip_csv,
    "zip_xml": load_zip_xml,
    "api_csv": load_api_csv,
    "index_csv": load_index_csv,
    "listing_csv": load_listing_csv,
    "label_tsv": load_label_tsv,
    "pattern_csv": load_pattern_csv,
}


def daily_price_run(data_dir):
    table = _load_stored_prices(data_dir)
    pending_chains = get_chains_with_loaders(data_dir, *LOADERS).keys() - {
        store for _, store, day in table if day == TODAY
    }
    if not pending_chains:
        return table.values()
    table |= {
        get_price_key(row): row
        for load in LOADERS.values()
        for row in load(data_dir)
        if row["store"] in pending_chains
    }
    return [row for row in table.values() if (TODAY - row["price_date"]).days <= 7]


def daily_run_progress(data_dir):
    """Yield progress per chain, omitting the price list and error counts covered by job tests."""
    loaded_chains = {
        store for _, store, day in _load_stored_prices(data_dir) if day == TODAY
    }
    rows_read = Counter()
    for load in LOADERS.values():
        for row in load(data_dir):
            rows_read[row["store"]] += row["locations_count"]
    for chain in get_chains_with_loaders(data_dir, *LOADERS).keys() - loaded_chains:
        yield {"chain": chain, "running": False, "rows_read": rows_read[chain]}


def manual_chain_reload(data_dir):
    table = _load_stored_prices(data_dir)
    counts = Counter()
    for load in LOADERS.values():
        for row in load(data_dir):
            existing = table.pop(get_price_key(row), None)
            counts[row["store"], "replaced" if existing else "inserted"] += 1
            if existing and existing["current_price"] != row["current_price"]:
                counts[row["store"], "repriced"] += 1
    counts.update((store, "untouched") for _, store, day in table if day == TODAY)
    for chain in get_chains_with_loaders(data_dir, *LOADERS):
        metrics = ("inserted", "replaced", "repriced", "untouched")
        yield {"chain": chain} | {metric: counts[chain, metric] for metric in metrics}


def upload_ingest(data_dir):
    uploads = [
        file for file in table_rows(data_dir, "price_files") if file["url"] is None
    ]
    rows = _aggregate_site_prices(
        read_observations(data_dir, file, file["landed_at"].date()) for file in uploads
    )
    stored_prices = _load_stored_prices(data_dir)
    return [row | {"replaced": get_price_key(row) in stored_prices} for row in rows]


def _get_latest_lines(files, parse):
    rows = {}
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        for line in parse(file["content"]) or []:
            row = {
                "barcode": line["barcode"],
                "store": file["chain"],
                "price_date": file["landed_at"].date(),
            }
            row |= {
                name: values.round_decimal(line[name], 2)
                for name in ("current_price", "regular_price", "sale_price")
            }
            rows[get_price_key(row)] = row | {
                "name": line["name"],
                "is_on_sale": line["sale_price"] is not None,
            }
    return [row for row in rows.values() if row["barcode"]]


def fixed_csv_ingest(data_dir):
    files = [
        file
        for file in get_files_by_format(data_dir, "csv")
        if file["chain"] == "gorsin"
    ]
    return _get_latest_lines(files, documents.read_semicolon_csv)


def flat_xml_ingest(data_dir):
    return _get_latest_lines(
        get_files_by_format(data_dir, "xml"), documents.read_flat_xml
    )
