"""Split large delimited files into parts that tasks can parse independently."""

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

from shelfledger.functions.delimited import SEPARATORS

# In these patterns, ~ is a placeholder for the separator and _ for any skipped leading spaces.
# A quoted field may contain separators and line breaks up to its closing quote.
_FIELD = rb'_(?:"(?:[^"]++|"")*+"|(?!"))[^~\n]*+'
_RECORD = _FIELD + rb"(?:~" + _FIELD + rb")*+\n"
_COMPLETE_RECORDS = rb"(?:" + _RECORD + rb")*+"

# The first record, after an optional byte order mark and any empty lines.
_HEADER = rb"(?:\xEF\xBB\xBF)?+(?:_\r?\n)*+" + _RECORD

# Returns a new binary stream, positioned at the start, on every call.
Opener = Callable[[], BinaryIO]


def read_blocks(opener: Opener, block_bytes: int) -> Iterator[bytes]:
    """Yield a stream's content in blocks of up to `block_bytes` bytes."""
    with opener() as stream:
        while block := stream.read(block_bytes):
            yield block


def split_text_into_parts(
    blocks: Iterable[bytes], separator: str = ",", skips_blanks: bool = False
) -> Iterator[tuple[int, bytes]]:
    """Split UTF-8 text into (record offset, part) pairs, roughly one per block.

    Each part repeats the header and ends on a record boundary. Empty lines do not count as records.
    """
    space_pattern = b" *+" if skips_blanks else b""
    separator_pattern = re.escape(separator.encode())
    header_re, record_re, complete_records_re = (
        re.compile(
            pattern.replace(b"_", space_pattern).replace(b"~", separator_pattern)
        )
        for pattern in (_HEADER, _RECORD, _COMPLETE_RECORDS)
    )
    header, buffer, record_offset = b"", b"", 0
    for block in blocks:
        buffer += block
        if not header and (header_match := header_re.match(buffer)):
            header = header_match[0]
            buffer = buffer[header_match.end() :]
        has_quotes = b'"' in buffer
        end = (
            complete_records_re.match(buffer).end()
            if has_quotes
            else buffer.rfind(b"\n") + 1
        )
        if header and end:
            body, buffer = buffer[:end], buffer[end:]
            lines = record_re.findall(body) if has_quotes else body.split(b"\n")
            lines = [line.lstrip(b" ") for line in lines] if skips_blanks else lines
            if record_count := len(lines) - sum(
                map(lines.count, (b"", b"\r", b"\n", b"\r\n"))
            ):
                yield record_offset, header + body
                record_offset += record_count
    if buffer or not record_offset:
        yield record_offset, header + buffer


def detect_stream_encoding(
    opener: Opener, block_bytes: int, unmarked_utf16: bool
) -> str:
    """Detect the encoding like `functions.encodings.detect_encoding`, streaming large input."""
    prefix = next(read_blocks(opener, len(codecs.BOM_UTF8)), b"")
    has_utf16_bom = prefix.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    unicode_encoding = (
        "utf-8-sig"
        if prefix == codecs.BOM_UTF8
        else "utf-16" if has_utf16_bom else "utf-8"
    )
    if unmarked_utf16 and 0 in prefix[:2]:
        unicode_encoding = "utf-16-le" if prefix[1:2] == b"\0" else "utf-16-be"
    for encoding in (unicode_encoding, "windows-1250"):
        try:
            for _ in codecs.iterdecode(read_blocks(opener, block_bytes), encoding):
                pass
        except UnicodeDecodeError:
            continue
        return encoding
    return "latin-1"


def read_delimited_parts(
    opener: Opener,
    part_bytes: int,
    separator: str | None,
    unmarked_utf16: bool,
    skips_blanks: bool,
) -> Iterator[dict]:
    """Yield parts with UTF-8 `content`, a `lines_before` offset and the detected `source_encoding`.

    The parsing options match the `Dialect` fields of the same name.
    """
    encoding = detect_stream_encoding(opener, part_bytes, unmarked_utf16)

    def iter_decoded_blocks() -> Iterator[str]:
        return codecs.iterdecode(read_blocks(opener, part_bytes), encoding)

    first_line = ""
    for text in iter_decoded_blocks():
        first_line += text.partition("\n")[0]
        if "\n" in text:
            break
    separator = separator or max(SEPARATORS.values(), key=first_line.count)
    blocks = codecs.iterencode(iter_decoded_blocks(), "utf-8-sig")
    for lines_before, content in split_text_into_parts(blocks, separator, skips_blanks):
        yield {
            "lines_before": lines_before,
            "content": content,
            "source_encoding": encoding,
        }
