"""Extract members from ZIP archives, which Spark cannot read natively.

Python only handles extraction. The members are then rebalanced across tasks, so an archive with
hundreds of shops' price lists is parsed by the whole cluster rather than the task that opened it.
"""

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.sources.text_parts import read_blocks, split_text_into_parts

MEMBER_SCHEMA = """member_no int, member string, size_bytes bigint, part_no int, content binary,
    error string"""

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Members are returned to Spark in batches of roughly this size, so a task never holds an entire
# decompressed archive in memory.
BATCH_BYTES = 16 * 2**20

# Yields the `content` of an archive member in one or more parts.
Unpacker = Callable[[zipfile.ZipFile, zipfile.ZipInfo], Iterator[dict]]


def make_size_limited_unpacker(max_bytes: int) -> Unpacker:
    """Build an unpacker that extracts members of up to `max_bytes` as a single part.

    Larger members are listed without content and left for `long_lists` to read.
    """

    def unpack(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[dict]:
        is_within_limit = entry.file_size <= max_bytes
        yield {"part_no": 0, "content": archive.read(entry)} if is_within_limit else {}

    return unpack


def make_chunked_unpacker(part_bytes: int) -> Unpacker:
    """Build an unpacker for comma-separated UTF-8 members.

    Members larger than `part_bytes` are split into one row per `part_no`.
    """

    def unpack(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Iterator[dict]:
        if entry.file_size <= part_bytes:
            yield {"part_no": 0, "content": archive.read(entry)}
            return
        # Corruption is only detected at EOF, so read the whole member before yielding any part.
        opener = partial(archive.open, entry)
        for _ in read_blocks(opener, part_bytes):
            pass
        for part_no, (_, part) in enumerate(
            split_text_into_parts(read_blocks(opener, part_bytes))
        ):
            yield {"part_no": part_no, "content": part}

    return unpack


def get_member_metadata(number: int, entry: zipfile.ZipInfo) -> dict:
    """Return a member's number, path and size.

    The size is capped because a corrupt ZIP directory can report a value that overflows bigint.
    """
    size = min(entry.file_size, 2**63 - 1)
    return {"member_no": number, "member": entry.filename, "size_bytes": size}


def _iter_members(
    content: bytes, listed: str | None, unpacked: str | None, unpack: Unpacker
) -> Iterator[dict]:
    if listed is None:
        yield {"member_no": 0, "size_bytes": len(content), "content": content}
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except ZIP_ERRORS as error:
        yield {"member_no": 0, "error": f"unreadable archive: {error}"}
        return
    entries = [
        entry for entry in archive.infolist() if re.search(listed, entry.filename)
    ]
    if not entries:
        yield {"member_no": 0}
    for member_no, entry in enumerate(entries, 1):
        metadata = get_member_metadata(member_no, entry)
        if unpacked is None or not re.search(unpacked, entry.filename):
            yield metadata
            continue
        try:
            yield from (metadata | part for part in unpack(archive, entry))
        except ZIP_ERRORS as error:
            yield metadata | {"error": f"unreadable member: {error}"}


def expand_files(
    files: DataFrame,
    expand: Callable[..., Iterator[dict]],
    schema: str,
    *options: Column,
    rows_per_batch: int | None = None,
) -> DataFrame:
    """Flat-map each file to rows of `schema` by calling `expand` with its `content` and `options`.

    All other input columns are passed through.
    """
    passthrough_schema = files.drop("content").schema
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = passthrough_schema.names
    added_arrow_schema = to_arrow_schema(added_schema)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[dict]
    ) -> pa.RecordBatch:
        passthrough = batch.select(passthrough_cols).take(row_indices)
        added = pa.RecordBatch.from_pylist(records, added_arrow_schema)
        return pa.record_batch(
            passthrough.columns + added.columns, passthrough_cols + added.schema.names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            for row_index, (content, row_options) in enumerate(
                zip(batch["content"], batch["options"])
            ):
                for record in expand(content.as_py(), *row_options.as_py().values()):
                    row_indices.append(row_index)
                    records.append(record)
                    buffered_bytes += len(record.get("content", b""))
                    if (
                        buffered_bytes >= BATCH_BYTES
                        or len(row_indices) == rows_per_batch
                    ):
                        yield build_output_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield build_output_batch(batch, row_indices, records)

    options_struct = struct(
        *(option.alias(f"option_{index}") for index, option in enumerate(options))
    )
    output_schema = StructType(passthrough_schema.fields + added_schema.fields)
    return files.withColumn("options", options_struct).mapInArrow(
        expand_batches, output_schema
    )


def extract_zip_members(
    files: DataFrame,
    id_column: str,
    listed: Column,
    unpack: Unpacker,
    unpacked: str | None = "",
) -> DataFrame:
    """Return one row per matching member of each archive in `content`, preserving other columns.

    Members are numbered from 1 in archive order, and extraction failures are recorded in `error`.
    An archive with no matching members produces a single row with `member_no` 0 and a null size.
    That row also has an `error` if the archive cannot be opened.

    listed:   regex for the member paths to include. If null, the row is treated as a plain file
              and returned as member 0.
    unpacked: regex for the member paths to extract with `unpack`. Matches all by default; None
              disables extraction.
    """
    iter_members = partial(_iter_members, unpacked=unpacked, unpack=unpack)
    members = expand_files(files, iter_members, MEMBER_SCHEMA, listed)
    return members.hint("rebalance", id_column, "member_no", "part_no")
