"""Extract select elements, scripts and links from HTML pages and XML sitemaps."""

import html
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

# Matches one tag attribute with a single-quoted, double-quoted or unquoted value.
_ATTRIBUTE = r"""[\s/]*+[^\s/=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_REST_OF_TAG = rf"(?=[\s/>])(?:{_ATTRIBUTE})*+[^>]*+>"
_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = rf"<script{_REST_OF_TAG}(.*?)(?:</script\s*>|\z)"


def extract_inline_scripts(body: Column | str) -> Column:
    """Extract the contents of the page's inline scripts."""
    return array_remove(
        regexp_extract_all(body, lit(f"(?is){_COMMENT}|{_SCRIPT}"), 1), ""
    )


def extract_attribute(element: Column | str, name: str) -> Column:
    """Extract a start tag attribute without decoding entities; return an empty string if absent."""
    prefix_pattern = rf"\A<\w++(?:(?![\s/]*+{name}\s*=){_ATTRIBUTE})*+"
    value_pattern = r"""(?:["'])?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    return regexp_extract(
        element, rf"(?is){prefix_pattern}[\s/]*+{name}\s*=\s*+{value_pattern}", 1
    )


def menus(body: Column | str) -> Column:
    """Extract the page's `<select>` elements, ignoring markup inside comments and scripts."""
    cleaned_body = regexp_replace(body, f"(?is){_COMMENT}|{_SCRIPT}", "")
    select_pattern = rf"(?is)<select{_REST_OF_TAG}.*?(?=</?select[\s/>]|\z)"
    return regexp_extract_all(cleaned_body, lit(select_pattern), 0)


def options(select_element: Column | str) -> Column:
    """Extract the `<option>` elements of a `<select>`, with or without closing tags."""
    option_pattern = (
        rf"(?is)<option{_REST_OF_TAG}.*?(?=</?(?:option|optgroup)[\s/>]|\z)"
    )
    return regexp_extract_all(select_element, lit(option_pattern), 0)


def strip_tags(element: Column | str) -> Column:
    """Remove HTML tags from an element without decoding entities."""
    return regexp_replace(element, rf"(?is)</?[a-z][^\s/>]*+{_REST_OF_TAG}", "")


def _unescape_text(text: str | None) -> str | None:
    try:
        return text and html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits is not a valid entity.
        return text


def _unescape_batch(texts: pa.Array) -> pa.Array:
    return pa.array(map(_unescape_text, texts.to_pylist()), pa.string())


def decode_html_entities(text: Column | str) -> Column:
    """Decode named and numeric HTML entities."""
    return arrow_udf(_unescape_batch, "string")(text)


def _parse_locs(body: str | None) -> list[tuple[str, str]] | None:
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    tags = {element: element.tag.rpartition("}")[2] for element in root.iter()}
    parent_tags = {child: tag for element, tag in tags.items() for child in element}
    return [
        (element.text or "", parent_tags.get(element))
        for element, tag in tags.items()
        if tag == "loc"
    ]


def _parse_locs_batch(bodies: pa.Array) -> pa.Array:
    loc_type = pa.struct([("text", pa.string()), ("parent", pa.string())])
    return pa.array([_parse_locs(body.as_py()) for body in bodies], pa.list_(loc_type))


def extract_sitemap_locs(body: Column | str) -> Column:
    """Return the text and parent tag of each `<loc>` element, or null if the XML is malformed."""
    return arrow_udf(_parse_locs_batch, "array<struct<text string, parent string>>")(
        body
    )
