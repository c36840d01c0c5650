"""Landed price files of every format, read into one standard schema in one scan.

A file is a row with its bytes in `content`; its other columns are carried along. A document is a
plain file or one member of an archive. Reading gives one row per line of each document. A document
without lines gives one row with a null `line_no`, and a failed one has its reason in `error`, so a
bad file is data and never an exception.

The readers write the lines down with their `stage` and return them as written. Documents over
`PART_BYTES` are left out of that first pass. If there are any, a second pass reads them in parts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from shelfledger.functions import prevent_inlining, named
from shelfledger.functions.barcodes import clean_barcode, filled_cell
from shelfledger.functions.delimited import detect_separator, strip_leading_spaces
from shelfledger.functions.encodings import add_utf16_bom
from shelfledger.functions.file_names import file_format
from shelfledger.functions.headers import (
    STANDARD_FIELDS,
    find_missing_fields,
    trimmed_header,
)
from shelfledger.operators.cleaning import (
    IS_OBSERVATION,
    CleaningRule,
    clean_standard_fields,
)
from shelfledger.sources.delimited_files import HAS_EXTRA_FIELDS, parse_delimited_files
from shelfledger.sources.dialects import ANY_CSV, ANY_XML, Dialect
from shelfledger.sources.long_lists import split_large_documents
from shelfledger.sources.xml_items import XmlLayout, parse_xml_items
from shelfledger.sources.zip_members import (
    make_size_limited_unpacker,
    extract_zip_members,
)
from shelfledger.storage.scratch import Stage, materialize

# A longer document is read in parts of about this size, with the same result.
PART_BYTES = 8 * 2**20

DOCUMENT = ["file_id", "member_no"]

# What a list must be cut by, of all that its dialect says.
_SYNTAX_RULES = {
    "separator": "string",
    "unmarked_utf16": "boolean",
    "skips_blanks": "boolean",
}

_UNCLOSED = "unclosed quote"

# The members of an archive that are lists: those with the right ending, in any case, unless an
# archiver added them under a path that starts with two underscores.
_WANTED_MEMBER = r"(?ais)\A(?!__).*\.{}\Z"


def filter_by_format(files: DataFrame, name: str) -> DataFrame:
    """The files whose name says that they are 'csv', 'xml' or 'zip'."""
    return files.filter(file_format("file_name") == name)


def read_delimited(
    files: DataFrame,
    dialects: Sequence[Dialect] = (ANY_CSV,),
    stage: Stage = materialize,
) -> DataFrame:
    """The lines of delimited files. Several dialects need a `dialect` column."""
    lines = stage(_parse_document_lines(_delimited_files_to_documents(files), dialects))
    if not _has_large_documents(lines):
        return lines
    parts = _build_document_parts(
        files, lines, expr("string(NULL)"), lit(False), dialects
    )
    return _merge_large_document_lines(lines, parts, dialects, stage)


def read_xml(
    files: DataFrame,
    layout: XmlLayout = ANY_XML,
    barcode: CleaningRule = clean_barcode,
    stage: Stage = materialize,
) -> DataFrame:
    """The lines of XML files: one per item, in document order."""
    documents = _files_to_documents(files).withColumn(
        "xml", prevent_inlining(parse_xml_items("content", layout))
    )
    items = documents.selectExpr(
        "* EXCEPT (content, xml)",
        "xml.error",
        "posexplode_outer(xml.items) AS (place, item)",
    )
    published = items.selectExpr(
        "* EXCEPT (place, item)",
        "'' AS missing_fields",
        "place + 1 AS line_no",
        *(f"item[{index}] AS {field}" for index, field in enumerate(STANDARD_FIELDS)),
    )
    lines = stage(clean_standard_fields(published, barcode=barcode))
    if not _has_large_documents(lines):
        return lines
    cleaning = [replace(ANY_CSV, barcode=barcode)]
    parts = _build_document_parts(
        files, lines, expr("string(NULL)"), lit(True), cleaning, layout
    )
    return _merge_large_document_lines(lines, parts, cleaning, stage)


def read_any(
    files: DataFrame,
    xml_chains: Sequence[str],
    dialects: Sequence[Dialect] = (ANY_CSV,),
    stage: Stage = materialize,
    per_document: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The lines of CSV, XML and ZIP files, routed by a `file_format` column or else by name.

    Archives of `xml_chains` are opened for their XML members, all others for their CSV members.
    Only archives and XML go through Python. `per_document` are further columns for the lines, which
    may refer to the `member` and are computed once for each document.
    """
    if "file_format" not in files.columns:
        files = files.withColumn("file_format", file_format("file_name"))
    is_archive = expr("file_format = 'zip'")
    holds_xml = col("chain").isin(list(xml_chains))
    wanted = when(holds_xml, _WANTED_MEMBER.format("xml")).otherwise(
        _WANTED_MEMBER.format("csv")
    )
    listed = when(is_archive, wanted)
    is_xml = expr("file_format = 'xml'") | (is_archive & holds_xml)

    xml = parse_xml_items(when(is_xml, _small_file_content()), ANY_XML)
    opened = (
        extract_zip_members(
            files.filter("file_format != 'csv'"),
            "file_id",
            listed,
            make_size_limited_unpacker(PART_BYTES),
        )
        .withColumn("xml", prevent_inlining(xml))
        .withColumn("content", when(~is_xml, col("content")))
        .selectExpr(
            "* EXCEPT (part_no, error, xml)",
            "xml.items",
            "coalesce(error, xml.error) AS error",
        )
    )
    # A day's files lie close together, so the scan alone would leave them to a few tasks.
    plain = _delimited_files_to_documents(
        files.filter("file_format = 'csv'").hint("rebalance", "file_id")
    )
    added = dict(per_document or {})
    lines = stage(
        _parse_document_lines(opened.unionByName(plain).withColumns(added), dialects)
    )
    if not _has_large_documents(lines):
        return lines
    parts = _build_document_parts(files, lines, listed, is_xml, dialects).withColumns(
        added
    )
    return _merge_large_document_lines(lines, parts, dialects, stage)


def without(fields: Sequence[str], stage: Stage = materialize) -> Stage:
    """A stage for the readers that leaves fields out, so that they are never computed."""
    return lambda lines: stage(lines.drop(*fields))


def summarize_document_outcomes(lines: DataFrame, *carried: str) -> DataFrame:
    """One row per document: its error, the fields it lacks, and how many observations it gave."""
    document = (
        "file_id",
        *carried,
        "member_no",
        "member",
        "size_bytes",
        "error",
        "missing_fields",
    )
    return lines.groupBy(*document).agg(
        *named(observations=f"count_if({IS_OBSERVATION})")
    )


def file_outcomes(documents: DataFrame, *carried: str) -> DataFrame:
    """`document_outcomes` summed up per file, with the first reason for a failure."""
    return documents.groupBy("file_id", "chain", "file_format", *carried).agg(
        *named(
            processed="count_if(error IS NULL AND size_bytes IS NOT NULL)",
            errors="count(error)",
            observations="sum(observations)",
            status="if(count(error) = 0, 'done', 'partial')",
            message="min_by(concat_ws(': ', member, error), if(error IS NULL, NULL, member_no))",
        )
    )


def _is_large_file() -> Column:
    return expr(f"coalesce(size_bytes, 0) > {PART_BYTES}")


def _small_file_content() -> Column:
    return when(~_is_large_file(), col("content"))


def _files_to_documents(files: DataFrame) -> DataFrame:
    """Each file as a document of its own. A long one has no content."""
    own = named(
        member_no="0", member="string(NULL)", size_bytes="bigint(length(content))"
    )
    return files.select("*", *own).withColumn("content", _small_file_content())


def _delimited_files_to_documents(files: DataFrame) -> DataFrame:
    no_xml = named(items="CAST(NULL AS array<array<string>>)", error="string(NULL)")
    return _files_to_documents(files).select("*", *no_xml)


def _has_large_documents(lines: DataFrame) -> bool:
    """The statistics of the written files answer this without their rows being read."""
    sizes = lines.select("size_bytes").filter(f"size_bytes > {PART_BYTES}")
    return sizes.orderBy("size_bytes").first() is not None


def _build_document_parts(
    files: DataFrame,
    lines: DataFrame,
    listed: Column,
    is_xml: Column,
    dialects: Sequence[Dialect],
    layout: XmlLayout = ANY_XML,
) -> DataFrame:
    """The parts of the long documents. Their ids are written down, to be broadcast if few."""
    ids = materialize(lines.filter(_is_large_file()).select("file_id").distinct())
    holders = files.join(ids, "file_id", "left_semi")
    syntax = struct(
        *(
            _dispatch_by_dialect(dialects, rule, lit).cast(data_type).alias(rule)
            for rule, data_type in _SYNTAX_RULES.items()
        )
    )
    return split_large_documents(holders, listed, is_xml, syntax, layout, PART_BYTES)


def _merge_large_document_lines(
    lines: DataFrame, parts: DataFrame, dialects: Sequence[Dialect], stage: Stage
) -> DataFrame:
    """Put the lines of the parts in place of the one empty row that each long document has.

    If any part fails, the document keeps that row and gets the reason. An open quote counts before
    other faults of its records, as it does in a document that is read whole.
    """
    read = stage(_parse_document_lines(parts, dialects))
    gravity = f"struct(error LIKE 'unreadable%', error = '{_UNCLOSED}', error)"
    lacks = "if(lines_before IS NULL, NULL, missing_fields)"
    reasons = named(
        fault=f"max_by(error, {gravity})", lacks=f"max_by({lacks}, {gravity})"
    )
    faults = stage(read.filter("error IS NOT NULL").groupBy(*DOCUMENT).agg(*reasons))
    failed = (
        lines.join(faults, DOCUMENT)
        .withColumn("error", col("fault"))
        .withColumn("missing_fields", coalesce("lacks", "missing_fields"))
        .select(*lines.columns)
    )
    sound = read.join(faults, DOCUMENT, "left_anti").select(*lines.columns)
    return lines.filter(~_is_large_file()).union(failed).union(sound)


def _dispatch_by_dialect(
    dialects: Sequence[Dialect], rule: str, apply: Callable[[Any], Column]
) -> Column:
    """`apply` on the given attribute of each row's `dialect`; equal values share one branch."""
    names_by_value = {}
    for dialect in dialects:
        names_by_value.setdefault(getattr(dialect, rule), []).append(dialect.name)
    *others, last = names_by_value
    result = apply(last)
    for value in others:
        has_value = col("dialect").isin(names_by_value[value])
        result = when(has_value, apply(value)).otherwise(result)
    return result


def _field_position_sql(field: str) -> str:
    return f"places[{STANDARD_FIELDS.index(field)}]"


def _has_unparseable_price(dialect: Dialect) -> Column:
    def is_unreadable(record: Column) -> Column:
        barcode = get(record, expr(f"{_field_position_sql('barcode')} - 1"))
        price = get(record, expr(f"{_field_position_sql('regular_price')} - 1"))
        counts = (size(record) <= size("header")) & dialect.barcode(barcode).isNotNull()
        return dialect.price(price).isNull() & filled_cell(price).isNotNull() & counts

    return exists("records", is_unreadable)


def _document_error(dialect: Dialect) -> Column:
    """Why a split document fails as a whole, or null."""
    faults = (
        {"bytes that are not UTF-8": "encoding NOT LIKE 'utf-8%'"}
        if dialect.utf8_only
        else {}
    )
    faults[_UNCLOSED] = "unclosed"
    for field in dialect.required:
        faults[f"no {field} column"] = f"{_field_position_sql(field)} = 0"
    if not dialect.skips_long_records:
        faults["a record has more fields than the header"] = HAS_EXTRA_FIELDS
    cases = " ".join(f"WHEN {test} THEN '{reason}'" for reason, test in faults.items())
    fault = expr(f"CASE {cases} END")
    if dialect.strict_prices:
        return coalesce(
            fault, when(_has_unparseable_price(dialect), "a price is not a number")
        )
    return fault


def _split_into_records(documents: DataFrame, dialects: Sequence[Dialect]) -> DataFrame:
    """The documents split into records. A part keeps the `encoding` that its document had."""
    separator = _dispatch_by_dialect(
        dialects,
        "separator",
        lambda fixed: lit(fixed) if fixed else detect_separator("text"),
    )
    content = col("content")
    text = col("text")
    tidied = None
    if any(dialect.unmarked_utf16 for dialect in dialects):
        marked = when(
            _dispatch_by_dialect(dialects, "unmarked_utf16", lit),
            add_utf16_bom(content),
        )
        documents = documents.withColumn("content", marked.otherwise(content))
    if any(dialect.skips_blanks for dialect in dialects):
        skips = _dispatch_by_dialect(dialects, "skips_blanks", lit)
        tidied = when(skips, strip_leading_spaces(text, "separator")).otherwise(text)
    split = parse_delimited_files(documents, separator, tidied)
    is_in_parts = "source_encoding" in documents.columns
    return (
        split.withColumn("encoding", col("source_encoding")) if is_in_parts else split
    )


@cache
def _build_validation_columns(dialects: tuple[Dialect, ...]) -> dict[str, Column]:
    """The `places` of the standard fields in a split document and any fault, step by step."""
    by_name = {dialect.name: dialect for dialect in dialects}
    header = _dispatch_by_dialect(
        dialects,
        "trims_header",
        lambda trims: (trimmed_header if trims else col)("header"),
    )
    in_standard_order = expr(f"sequence(1, {len(STANDARD_FIELDS)})")
    in_header = _dispatch_by_dialect(dialects, "places", lambda find: find("header"))
    places = when(isnull("items"), in_header).otherwise(in_standard_order)
    fault = _dispatch_by_dialect(
        dialects, "name", lambda name: _document_error(by_name[name])
    )
    error = coalesce("error", when(isnotnull("records"), fault))
    return {
        "header": header,
        "places": places,
        "error": prevent_inlining(error),
        "missing_fields": array_join(find_missing_fields("places"), ", "),
    }


@cache
def _build_cell_parser(dialects: tuple[Dialect, ...], kind: str) -> CleaningRule:
    """Reads a "price" or a "barcode" as each row's dialect says."""
    return lambda name: _dispatch_by_dialect(dialects, kind, lambda read: read(name))


def _parse_document_lines(
    documents: DataFrame, dialects: Sequence[Dialect]
) -> DataFrame:
    """The cleaned lines of documents that have delimited `content`, XML `items` or an `error`."""
    carried = [name for name in documents.columns if name not in ("content", "items")]
    dialects, judged = tuple(dialects), _split_into_records(documents, dialects)
    for name, column in _build_validation_columns(dialects).items():
        judged = judged.withColumn(name, column)
    records = judged.selectExpr(
        *carried,
        "missing_fields",
        "places",
        "if(items IS NULL, size(header), NULL) AS width",
        "if(error IS NULL, coalesce(items, records), NULL) AS records",
    )
    # A record that is too long keeps its number, but none of its fields.
    numbered = records.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (place, record)"
    ).withColumn("record", expr("if(size(record) > width, NULL, record)"))
    lines_before = "lines_before" if "lines_before" in carried else "0"
    published = numbered.selectExpr(
        "* EXCEPT (places, width, place, record)",
        f"{lines_before} + place + 1 AS line_no",
        *(
            f"get(record, {_field_position_sql(field)} - 1) AS {field}"
            for field in STANDARD_FIELDS
        ),
    )
    return clean_standard_fields(
        published,
        _build_cell_parser(dialects, "price"),
        _build_cell_parser(dialects, "barcode"),
    )
