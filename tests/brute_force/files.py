"""Reference implementations of the queries that parse landed files."""

import re
from collections import defaultdict
from operator import itemgetter

from tests.brute_force import documents, values
from tests.comparing import table_rows

_LANDING = itemgetter("landed_at", "file_id")
_DATE_OR_ENDING = re.compile(
    r"(?<!\d)(\d{4}-\d\d-\d\d|\d\d([_.])\d\d\2\d{4}|\d{8})(?!\d)|\.[A-Za-z]+$"
)


def get_chains_with_loaders(data_dir, *loaders):
    return {
        row["chain"]: row
        for row in table_rows(data_dir, "chains")
        if row["loader"] in loaders
    }


def get_files_by_format(data_dir, file_format):
    return [
        file
        for file in table_rows(data_dir, "price_files")
        if documents.detect_format(file) == file_format
    ]


def read_observations(data_dir, file, price_date):
    parsed_documents = documents.read_documents(
        file, get_chains_with_loaders(data_dir, "zip_xml")
    )
    metadata = {"chain": file["chain"], "price_date": price_date}
    return [
        row | metadata
        for _, _, rows in parsed_documents
        for row in values.filter_valid_observations(rows)
    ]


def file_dialects(data_dir):
    for file in get_files_by_format(data_dir, "csv"):
        encoding, text = documents.decode(file["content"])
        header, records, _ = documents.parse_delimited(file["content"])
        yield {
            "file_id": file["file_id"],
            "chain": file["chain"],
            "encoding": encoding,
            "separator": {";": "semicolon", "\t": "tab", ",": "comma"}[
                documents.detect_separator(text)
            ],
            "header_fields": len(header),
            "records": len(records),
        }


def header_mapping(data_dir):
    for file in get_files_by_format(data_dir, "csv"):
        header = [
            name.strip(values.SPACES)
            for name in documents.parse_delimited(file["content"])[0]
        ]
        columns = documents.infer_column_mapping(header)
        for field in documents.HEADER_HINTS:
            index = columns.get(field)
            name, column_no = (
                (None, None) if index is None else (header[index], index + 1)
            )
            yield {
                "file_id": file["file_id"],
                "field": field,
                "header": name,
                "column_no": column_no,
            }


def header_layouts(data_dir):
    layouts = []
    for file, dialect in zip(
        get_files_by_format(data_dir, "csv"), file_dialects(data_dir)
    ):
        header = documents.parse_delimited(file["content"])[0]
        layouts.append(
            file
            | dialect
            | {"header": tuple(values.text(name) or "" for name in header)}
        )
    group_keys = ("chain", "encoding", "separator", "header")
    for layout, files in values.group_rows(layouts, *group_keys).items():
        landing_times = sorted(file["landed_at"] for file in files)
        mapped_fields = documents.infer_column_mapping(layout[-1])
        yield dict(zip(group_keys, layout)) | {
            "files": len(files),
            "first_landed": landing_times[0],
            "last_landed": landing_times[-1],
            "missing_fields": [
                field for field in documents.HEADER_HINTS if field not in mapped_fields
            ],
        }


def location_price_spread(data_dir):
    latest_files = {}
    latest_prices = defaultdict(dict)
    for file in sorted(table_rows(data_dir, "price_files"), key=_LANDING):
        price_date = values.file_date(file["file_name"]) or file["landed_at"].date()
        latest_files[file["url"] or (file["chain"], file["file_name"], price_date)] = (
            file | {"day": price_date}
        )
    for file in sorted(latest_files.values(), key=_LANDING):
        for member, _, rows in documents.read_documents(
            file, get_chains_with_loaders(data_dir, "zip_xml")
        ):
            name = member or file["file_name"]
            shop_key = (file["site"], _DATE_OR_ENDING.sub("", name))
            location = values.location(name)
            for row in values.filter_valid_observations(rows):
                if row["current_price"] > 0 and row["barcode"] != "2000000000008":
                    key = row["barcode"], file["chain"], file["day"]
                    latest_prices[key][shop_key] = location, row["current_price"]
    for key, shop_prices in latest_prices.items():
        low, high = (
            agg_func(sorted(shop_prices.values()), key=itemgetter(1))
            for agg_func in (min, max)
        )
        yield dict(zip(("barcode", "chain", "price_date"), key)) | {
            "locations": len(shop_prices),
            "low_price": low[1],
            "high_price": high[1],
            "cheapest_location": low[0],
            "dearest_location": high[0],
        }


def _scan(files, reader):
    for file in files:
        for row in values.filter_valid_observations(reader(file["content"])):
            yield row | {"file_id": file["file_id"], "chain": file["chain"]}


def csv_price_scan(data_dir):
    return _scan(get_files_by_format(data_dir, "csv"), documents.read_csv)


def xml_price_scan(data_dir):
    return _scan(get_files_by_format(data_dir, "xml"), documents.read_xml)


def untyped_csv_scan(data_dir):
    for file in get_files_by_format(data_dir, "csv"):
        header, records, has_unclosed_quote = documents.parse_delimited(file["content"])
        if file["chain"] in ("gorsin", "lumbrek") or not documents.is_well_formed(
            header, records, has_unclosed_quote
        ):
            continue
        metadata = {
            "file_id": file["file_id"],
            "store": file["chain"],
            "ingested_date": file["landed_at"].date(),
        }
        for line_no, record in enumerate(records, 1):
            for column_no, (name, cell) in enumerate(zip(header, record), 1):
                if cell:
                    yield metadata | {
                        "line_no": line_no,
                        "column_no": column_no,
                        "header": name,
                        "cell": cell,
                    }


def zip_member_scan(data_dir):
    for file in get_files_by_format(data_dir, "zip"):
        parsed_documents = documents.read_documents(
            file, get_chains_with_loaders(data_dir, "zip_xml")
        )
        for member_no, (member, size, rows) in enumerate(parsed_documents, 1):
            yield {
                "file_id": file["file_id"],
                "member_no": member_no if member else 0,
                "member": member,
                "size_bytes": size,
                "failed": rows is None,
                "observations": len(values.filter_valid_observations(rows)),
            }


def file_outcomes(data_dir):
    for file in table_rows(data_dir, "price_files"):
        results = [
            rows
            for _, _, rows in documents.read_documents(
                file, get_chains_with_loaders(data_dir, "zip_xml")
            )
        ]
        error_count = results.count(None)
        yield {
            "file_id": file["file_id"],
            "chain": file["chain"],
            "file_format": documents.detect_format(file),
            "processed": len(results) - error_count,
            "errors": error_count,
            "observations": sum(
                len(values.filter_valid_observations(rows)) for rows in results
            ),
            "status": "partial" if error_count else "done",
            "has_message": error_count > 0,
        }


def stream_file_ingest(data_dir):
    files = [
        file | {"source": file["url"] or file["file_id"]}
        for file in table_rows(data_dir, "price_files")
    ]
    observations = []
    for file in values.get_latest_records(files, ["source"], "landed_at", "file_id"):
        price_date = values.file_date(file["file_name"]) or file["landed_at"].date()
        observations += read_observations(data_dir, file, price_date)
    return values.aggregate_observations(observations)
