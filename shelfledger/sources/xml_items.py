"""Extract items from XML price lists.

Spark's XML reader requires the row tag up front, but here it varies by document. Python only
locates the items and extracts their raw text; all values are cleaned in Spark.
"""

import codecs
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfledger.functions.headers import STANDARD_FIELDS
from shelfledger.sources.text_parts import Opener, read_blocks

XML_ERRORS = (ElementTree.ParseError, LookupError, ValueError)


@dataclass(frozen=True)
class XmlLayout:
    """The location of the items in an XML price list and the candidate child tags for each field.

    If the root has `shop_tag` children, items are read from `shop_item_path` under them. Otherwise
    the item tag is the first of `item_tags` found at any depth. A `strict` layout rejects invalid
    byte sequences and skips whitespace-only child elements.
    """

    item_tags: tuple[str, ...]
    field_tags: Mapping[str, tuple[str, ...]]
    shop_tag: str | None = None
    shop_item_path: str | None = None
    strict: bool = False


def _read(content: bytes, layout: XmlLayout) -> dict:
    document = content if layout.strict else content.decode(errors="replace")
    try:
        root = ElementTree.fromstring(document)
    except XML_ERRORS as error:
        return {"error": f"malformed XML: {error}"}
    if layout.shop_tag and root.find(layout.shop_tag) is not None:
        paths = [f"{layout.shop_tag}/{layout.shop_item_path}"]
    else:
        paths = [f".//{tag}" for tag in layout.item_tags]
    items = next(filter(None, map(root.findall, paths)), None)
    if items is None:
        return {"error": f"no product elements under <{root.tag}>"}
    return {"items": _extract_fields(items, layout)}


def _extract_fields(
    items: Iterable[ElementTree.Element], layout: XmlLayout
) -> list[list[str | None]]:
    has_text = (lambda text: text and text.strip()) if layout.strict else bool
    tags_by_field = [layout.field_tags.get(field, ()) for field in STANDARD_FIELDS]
    return [
        [
            next(filter(has_text, map(item.findtext, tags)), None)
            for tags in tags_by_field
        ]
        for item in items
    ]


def _iter_closed_elements(
    opener: Opener, block_bytes: int, layout: XmlLayout, item_tag: str | None = None
) -> Iterator[list[tuple[tuple[str, ...], ElementTree.Element]]]:
    """For each block, yield the (tag path, element) pairs of the elements closed in that block.

    Closed elements are removed from the tree unless they are inside an `item_tag` element.
    """
    blocks = read_blocks(opener, block_bytes)
    parser, open_elements, path = ElementTree.XMLPullParser(("start", "end")), [], ()

    def drain_events() -> Iterator[tuple[tuple[str, ...], ElementTree.Element]]:
        nonlocal path
        for event, element in parser.read_events():
            if event == "start":
                open_elements.append(element)
                path += (element.tag,)
                continue
            yield path, open_elements.pop()
            path = path[:-1]
            if path and item_tag not in path[1:]:
                open_elements[-1].remove(element)

    for block in (
        blocks if layout.strict else codecs.iterdecode(blocks, "utf-8", "replace")
    ):
        parser.feed(block)
        yield list(drain_events())
    parser.close()
    yield list(drain_events())


def read_xml_parts(
    opener: Opener, part_bytes: int, layout: XmlLayout
) -> Iterator[dict]:
    """Yield a large document's `items` in parts with `lines_before` offsets, or yield its `error`.

    A first pass checks that the document is well-formed and identifies the item elements.
    """
    try:
        paths = {
            path
            for part in _iter_closed_elements(opener, part_bytes, layout)
            for path, _ in part
        }
    except XML_ERRORS as error:
        yield {"error": f"malformed XML: {error}"}
        return
    (root_tag,) = min(paths, key=len)
    if has_shops := (root_tag, layout.shop_tag) in paths:
        item_paths = {
            (root_tag, layout.shop_tag, *layout.shop_item_path.split("/"))
        } & paths
    else:
        descendant_tags = {path[-1] for path in paths if len(path) > 1}
        item_tag = next(
            (tag for tag in layout.item_tags if tag in descendant_tags), None
        )
        item_paths = {
            path
            for path in paths
            if path[1:].count(item_tag) == 1 and path[-1] == item_tag
        }
    if not item_paths:
        yield {"error": f"no product elements under <{root_tag}>"}
        return
    item_tag, lines_before = min(item_paths)[-1], 0
    for part in _iter_closed_elements(opener, part_bytes, layout, item_tag):
        outer_items = [element for path, element in part if path in item_paths]
        items = (
            outer_items
            if has_shops
            else [
                item for outer_item in outer_items for item in outer_item.iter(item_tag)
            ]
        )
        if items:
            yield {
                "lines_before": lines_before,
                "items": _extract_fields(items, layout),
            }
            lines_before += len(items)


def parse_xml_items(content: Column | str, layout: XmlLayout) -> Column:
    """Parse XML into a struct of `items` (raw values in standard field order) and `error`."""
    result_type = pa.struct(
        [("items", pa.list_(pa.list_(pa.string()))), ("error", pa.string())]
    )

    def parse_batch(documents: pa.Array) -> pa.Array:
        results = [
            _read(document.as_py(), layout) if document.is_valid else None
            for document in documents
        ]
        return pa.array(results, result_type)

    return arrow_udf(parse_batch, "struct<items array<array<string>>, error string>")(
        content
    )
