"""Split price lists that are too large for one task into parts for parallel processing.

Each list is streamed from its file or archive rather than buffered in full, so it can be any size.
"""

import io
import re
import zipfile
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame

from shelfledger.sources.text_parts import Opener, read_delimited_parts
from shelfledger.sources.xml_items import XmlLayout, read_xml_parts
from shelfledger.sources.zip_members import (
    ZIP_ERRORS,
    expand_files,
    get_member_metadata,
)

PART_SCHEMA = """member_no int, member string, size_bytes bigint, lines_before int,
    source_encoding string, content binary, items array<array<string>>, error string"""


def _iter_documents(
    content: bytes, member_pattern: str | None
) -> Iterator[tuple[dict, Opener]]:
    if member_pattern is None:
        yield {"member_no": 0, "size_bytes": len(content)}, partial(io.BytesIO, content)
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    entries = (
        entry
        for entry in archive.infolist()
        if re.search(member_pattern, entry.filename)
    )
    for member_no, entry in enumerate(entries, 1):
        yield get_member_metadata(member_no, entry), partial(archive.open, entry)


def split_large_documents(
    files: DataFrame,
    member_pattern: Column,
    is_xml: Column,
    csv_options: Column,
    layout: XmlLayout,
    part_bytes: int,
) -> DataFrame:
    """Split documents larger than `part_bytes` into one row per part, preserving other columns.

    Each part has delimited `content` or XML `items`. Corruption detected mid-stream produces a
    final part with an `error`. `member_pattern` works like `listed` in `extract_zip_members`, and
    `csv_options` holds the options for `read_delimited_parts`.
    """

    def iter_parts(
        content: bytes, member_pattern: str | None, is_xml: bool, csv_options: dict
    ) -> Iterator[dict]:
        for metadata, opener in _iter_documents(content, member_pattern):
            if metadata["size_bytes"] <= part_bytes:
                continue
            if is_xml:
                parts = read_xml_parts(opener, part_bytes, layout)
            else:
                parts = read_delimited_parts(opener, part_bytes, **csv_options)
            try:
                yield from (metadata | part for part in parts)
            except ZIP_ERRORS as error:
                yield metadata | {"error": f"unreadable member: {error}"}

    parts = expand_files(
        files,
        iter_parts,
        PART_SCHEMA,
        member_pattern,
        is_xml,
        csv_options,
        rows_per_batch=1,
    )
    return parts.hint("rebalance", "file_id", "member_no", "lines_before")
