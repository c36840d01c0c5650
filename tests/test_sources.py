"""Tests that price lists parse to the same lines in every dialect. All test data is synthetic."""

import csv
import io
import random
import zipfile
from dataclasses import replace
from decimal import Decimal
from itertools import accumulate, batched, product
from xml.sax.saxutils import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, spark_partition_id, xxhash64
from shelfledger.functions.prices import grouped_number
from shelfledger.sources import archives, price_lists, zip_members
from shelfledger.sources.dialects import ANY_CSV, FLAT_XML, RAGGED_CSV, UTF8_TSV
from shelfledger.sources.price_lists import (
    summarize_document_outcomes,
    read_any,
    read_delimited,
    read_xml,
)
from shelfledger.sources.text_parts import split_text_into_parts
from tests.awkward import build_edge_case_rows
from tests.brute_force import documents
from tests.comparing import collect_sorted_rows
from tests.tables import CHAINS, archive, create_df, make_price_file, make_zip

LINES = [
    ("0038500", 'Čaj "đumbir"; 20,5 g', "1,99"),
    ("96385074", "Žele\tu\ndva reda", "0.5"),
]
EXPECTED_LINES = [
    (1, "0038500", 'Čaj "đumbir"; 20,5 g', Decimal("1.99")),
    (2, "96385074", "Žele\tu\ndva reda", Decimal("0.5")),
]


def _as_csv(encoding: str, separator: str) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(
        [("Barkod", " Naziv ", "MPC"), *LINES]
    )
    return buffer.getvalue().encode(encoding)


def _as_xml() -> str:
    format_item = (
        "<artikal><ean>{}</ean><naziv>{}</naziv><mpc>{}</mpc></artikal>".format
    )
    return "<cjenik>{}</cjenik>".format(
        "".join(format_item(*map(escape, line)) for line in LINES)
    )


def test_every_dialect_round_trips(spark):
    dialects = product(("utf-8", "utf-8-sig", "utf-16", "windows-1250"), ";\t,")
    csv_contents = {
        f"{index}.csv": _as_csv(*dialect) for index, dialect in enumerate(dialects)
    }
    files = [make_price_file(name, content) for name, content in csv_contents.items()]
    files += [
        make_price_file("a.zip", make_zip(csv_contents)),
        make_price_file("a.xml", _as_xml()),
    ]
    files.append(make_price_file("b.zip", make_zip({"a.xml": _as_xml()}), "lumbrek"))

    lines_df = read_any(create_df(spark, "price_files", files), xml_chains=["lumbrek"])
    expected = sorted(EXPECTED_LINES * (2 * len(csv_contents) + 2))
    assert (
        collect_sorted_rows(lines_df, "line_no", "barcode", "name", "current_price")
        == expected
    )


def test_outcomes_report_parse_errors_and_missing_fields(spark):
    # All but the last file are intentionally malformed.
    contents = [
        "naziv;mpc\na;1",
        'ean;mpc\n1;"2',
        "ean;mpc\n1;2;3",
        "ean;mpc;naziv;akcija;sidrena",
    ]
    files = [
        make_price_file("a.csv", content, file_id=index)
        for index, content in enumerate(contents)
    ]
    outcomes_df = summarize_document_outcomes(
        read_delimited(create_df(spark, "price_files", files))
    )
    *failed_rows, valid_row = collect_sorted_rows(
        outcomes_df, "file_id", "error", "missing_fields"
    )
    assert [error for _, error, _ in failed_rows] == [
        "no barcode column",
        "unclosed quote",
        "a record has more fields than the header",
    ]
    assert valid_row == (3, None, "brand, quantity, unit, lowest_30d_price, category")


def test_corrupt_files_do_not_raise(spark, monkeypatch):
    members = {"a.csv": _as_csv("utf-16", ";"), "a.xml": _as_xml()}
    valid_contents = {
        "a.csv": members["a.csv"],
        "a.xml": _as_xml().encode(),
        "a.zip": make_zip(members),
    }
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    valid_contents["wide sizes.zip"] = make_zip(members)

    rng, files = random.Random(3), []
    for name, content in [*valid_contents.items()] * 300:
        start = rng.randrange(len(content))
        noise = rng.choice([b"\xff" * 8, bytes(8), rng.randbytes(1)])
        corrupt_content = content[:start] + noise + content[start + len(noise) :]
        files.append(
            make_price_file(name, corrupt_content, rng.choice(["borvik", "lumbrek"]))
        )
    lines = read_any(
        create_df(spark, "price_files", files), xml_chains=["lumbrek"]
    ).collect()
    assert {line.file_id for line in lines} == {file["file_id"] for file in files}


def test_custom_dialect_requires_only_configuration(spark):
    thousands_dialect = replace(
        ANY_CSV, name="thousands", separator="|", price=grouped_number
    )
    contents = ["ean|mpc\n1|1.234,50", 'ean|mpc\n"1"|"1.234,50"']
    files_df = create_df(
        spark,
        "price_files",
        [make_price_file("a.csv", content) for content in contents],
    )
    lines_df = read_delimited(files_df, [thousands_dialect])
    assert (
        collect_sorted_rows(lines_df, "barcode", "current_price")
        == [("1", Decimal("1234.5"))] * 2
    )


@pytest.mark.parametrize("part_bytes", [9, price_lists.PART_BYTES])
def test_lenient_dialect_skips_blanks_and_reads_utf16_without_bom(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(price_lists, "PART_BYTES", part_bytes)
    lenient_dialect = replace(
        ANY_CSV, name="lenient", unmarked_utf16=True, skips_blanks=True
    )
    text = 'ean; naziv; mpc\n1;  "Čaj; ""a""\nb"; 2\n  \n 3;Sok; 4'
    files = [
        make_price_file("a.csv", text.encode(encoding))
        for encoding in ("utf-8", "utf-16-le", "utf-16-be")
    ]
    lines_df = read_delimited(create_df(spark, "price_files", files), [lenient_dialect])
    expected = [(1, "1", 'Čaj; "a"\nb', 2), (2, "3", "Sok", 4)]
    assert collect_sorted_rows(
        lines_df, "line_no", "barcode", "name", "current_price"
    ) == sorted(expected * 3)


def test_zip_extraction_handles_small_batches_and_omits_oversized_content(
    spark, monkeypatch
):
    monkeypatch.setattr(zip_members, "BATCH_BYTES", 5)
    content = make_zip({"a": "1" * 4, "b": "2" * 4, "c": "3" * 101, "d": "4"})
    files_df = create_df(spark, "id int, content binary", [(1, content), (2, content)])
    members_df = zip_members.extract_zip_members(
        files_df, "id", lit(""), zip_members.make_size_limited_unpacker(100)
    )
    assert collect_sorted_rows(
        members_df.selectExpr("id", "member", "string(content)", "error IS NULL")
    ) == [
        (file_id, *member)
        for file_id in (1, 2)
        for member in [
            ("a", "1111", True),
            ("b", "2222", True),
            ("c", None, True),
            ("d", "4", True),
        ]
    ]


def test_zip_members_are_distributed_across_partitions(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    content = make_zip({f"{store_id}.csv": "ean;mpc" for store_id in range(200)})
    files_df = create_df(spark, "id int, content binary", [(1, content)])
    members_df = zip_members.extract_zip_members(
        files_df, "id", lit(""), zip_members.make_size_limited_unpacker(100)
    )
    assert max(
        collect_sorted_rows(members_df.groupBy(spark_partition_id()).count(), "count")
    ) < (50,)


@given(
    text=st.lists(st.sampled_from([*'a,"\n\r', '""', "\r\n", ',"'])).map("".join),
    part_bytes=st.integers(1, 8),
)
@settings(max_examples=2_000, derandomize=True, deadline=None)
def test_splitting_text_preserves_header_and_records(text, part_bytes):
    expected_records, _ = documents.split(text, ",")
    offsets, parts = zip(
        *split_text_into_parts(
            map(bytes, batched(text.encode("utf-8-sig"), part_bytes))
        )
    )
    parsed_parts = [documents.split(part.decode("utf-8-sig"), ",")[0] for part in parts]
    assert all(records[:1] == expected_records[:1] for records in parsed_parts)
    assert [
        record for records in parsed_parts for record in records[1:]
    ] == expected_records[1:]
    assert list(offsets) == list(
        accumulate((len(records[1:]) for records in parsed_parts[:-1]), initial=0)
    )


def test_large_member_is_read_in_order_and_corrupt_member_is_rejected(
    spark, monkeypatch
):
    monkeypatch.setattr(archives, "PART_BYTES", 40)
    cities = [f"grad\n{index}" for index in range(100)]
    content = make_zip(
        {"a/stores.csv": "city\n" + "".join(f'"{city}"\n' for city in cities)}
    )
    uploads = [archive(content), archive(content.replace(b"grad\n99", b"damaged"))]
    lines_df = archives.read_archive_lines(create_df(spark, "master_archives", uploads))
    store_lines = (
        archives.select_file_lines(lines_df, "stores.csv").orderBy("line_no").collect()
    )
    assert [line.city for line in store_lines] == cities
    assert lines_df.filter("error LIKE 'unreadable member%'").count() == 1


def _build_price_list_variants() -> list[dict]:
    """The corner cases, all encodings, and lists that are damaged on purpose near their end."""
    encodings = ("utf-8", "utf-8-sig", "utf-16", "windows-1250")
    csv_contents = {
        f"{index}.csv": _as_csv(*dialect)
        for index, dialect in enumerate(product(encodings, ";\t,"))
    }
    valid_csv = "Barcode,MPC\n" + "1,2\r\n\n" * 40
    endings = ("", "1,2,3", '1,2,3\n1,"2', "1,two")
    csv_contents |= {
        f"ending {index}.csv": valid_csv + ending
        for index, ending in enumerate(endings)
    }
    nested_xml = (
        "<item><item><ean>1</ean><item><ean>2</ean></item></item><x><item/></x></item>"
    )
    return [
        *build_edge_case_rows()["price_files"],
        *(make_price_file(name, content) for name, content in csv_contents.items()),
        *(
            make_price_file("a.xml", content)
            for content in (nested_xml, _as_xml(), _as_xml()[:-3])
        ),
        make_price_file("a.zip", make_zip(csv_contents)),
        make_price_file(
            "a.zip", make_zip({"a.csv": valid_csv + "3,4"}).replace(b"3,4", b"5,6")
        ),
    ]


def _read_in_strict_dialects(files):
    dialects = [RAGGED_CSV, UTF8_TSV]
    exploded_df = files.withColumn(
        "dialect", explode(lit([dialect.name for dialect in dialects]))
    )
    rekeyed_df = exploded_df.withColumn("file_id", xxhash64("file_id", "dialect"))
    return read_delimited(price_lists.filter_by_format(rekeyed_df, "csv"), dialects)


@pytest.mark.parametrize(
    "read",
    [
        lambda files: read_any(files, ["lumbrek"]),
        lambda files: read_xml(price_lists.filter_by_format(files, "xml"), FLAT_XML),
        _read_in_strict_dialects,
    ],
    ids=["any format", "strict XML", "strict dialects"],
)
def test_part_size_does_not_affect_lines_or_errors(spark, monkeypatch, read):
    files_df = create_df(spark, "price_files", _build_price_list_variants())
    expected = collect_sorted_rows(read(files_df))
    monkeypatch.setattr(price_lists, "PART_BYTES", 31)
    assert collect_sorted_rows(read(files_df)) == expected


def test_large_price_list_is_split_across_tasks(spark, spark_settings, monkeypatch):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(price_lists, "PART_BYTES", 100)
    large_file = make_price_file(
        "a.zip", make_zip({"a.csv": "ean;mpc\n" + "1;2\n" * 5_000})
    )
    lines_df = read_any(create_df(spark, "price_files", [large_file]), [])
    assert collect_sorted_rows(lines_df, "line_no") == [
        (line_no,) for line_no in range(1, 5_001)
    ]
    assert len(lines_df.inputFiles()) >= 8


def test_reads_large_number_of_chains(landed):
    chains = [CHAINS[0] | {"chain": f"chain {index}"} for index in range(600)]
    assert len(landed(chains=chains).chains) == 600
