"""Detect each file's encoding and decode it, entirely within the JVM."""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    decode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    substr,
    substring,
    translate,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Latin-1 maps each byte to one character, so regexes can match raw bytes. These two match a byte
# order mark (BOM) followed by complete code units with no unpaired surrogates.
_UTF16_LITTLE_ENDIAN = r"\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
_UTF16_BIG_ENDIAN = r"\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"
_UTF16 = rf"(?s)\A(?:{_UTF16_LITTLE_ENDIAN}|{_UTF16_BIG_ENDIAN})\z"

# Spark decodes windows-1250 only under a legacy setting, so it is mapped from Latin-1 instead.
_HIGH_BYTES = bytes(range(0x80, 0x100))
_HIGH_LATIN1 = _HIGH_BYTES.decode("latin-1")
_HIGH_WINDOWS = _HIGH_BYTES.decode("windows-1250", errors="replace")
_UNDEFINED_IN_WINDOWS = "[{}]".format(
    "".join(byte for byte, char in zip(_HIGH_LATIN1, _HIGH_WINDOWS) if char == "\ufffd")
)


def add_utf16_bom(content: Column) -> Column:
    """Prepend a BOM if the content has none and appears to start with UTF-16-encoded ASCII."""
    first_is_nul, second_is_nul = (
        substring(content, pos, 1) == lit(b"\0") for pos in (1, 2)
    )
    bom = when(second_is_nul, lit(codecs.BOM_UTF16_LE)).when(
        first_is_nul, lit(codecs.BOM_UTF16_BE)
    )
    return coalesce(concat(bom, content), content)


def detect_encoding(content: Column) -> Column:
    """The first of utf-8-sig, utf-16, utf-8, windows-1250 and latin-1 that decodes all bytes."""
    as_utf8 = content.cast("string")
    as_latin1 = decode(content, "ISO-8859-1")
    return (
        when(
            is_valid_utf8(as_utf8),
            when(as_utf8.startswith(BYTE_ORDER_MARK), "utf-8-sig").otherwise("utf-8"),
        )
        .when(as_latin1.rlike(_UTF16), "utf-16")
        .when(as_latin1.rlike(_UNDEFINED_IN_WINDOWS), "latin-1")
        .otherwise("windows-1250")
    )


def decoded(content: Column, encoding: Column) -> Column:
    """Decode the content using its detected encoding and strip the BOM."""
    as_utf8 = content.cast("string")
    as_latin1 = decode(content, "ISO-8859-1")
    return (
        when(encoding == "utf-8", as_utf8)
        .when(encoding == "utf-8-sig", substr(as_utf8, lit(2)))
        .when(encoding == "utf-16", decode(content, "UTF-16"))
        .when(
            encoding == "windows-1250",
            translate(as_latin1, _HIGH_LATIN1, _HIGH_WINDOWS),
        )
        .otherwise(as_latin1)
    )


def decode_utf8_lossy(content: Column) -> Column:
    """Decode the content as UTF-8, stripping the BOM and replacing invalid bytes with U+FFFD."""
    as_utf8 = content.cast("string")
    start_pos = when(as_utf8.startswith(BYTE_ORDER_MARK), 2).otherwise(1)
    return substr(make_valid_utf8(as_utf8), start_pos)
