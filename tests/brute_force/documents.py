"""Single-file reference parsers. Each reader returns cleaned rows, or None if parsing fails."""

import io
import zipfile
from xml.etree import ElementTree

from tests.brute_force import values

HEADER_HINTS = {
    "name": "naziv",
    "brand": "marka|brand",
    "quantity": "neto|koli|grama",
    "unit": "jedinica",
    "regular_price": "maloprod|mpc",
    "sale_price": "posebn|poseb.oblik|mpc poseb|akc|sale",
    "lowest_30d_price": "30 dan|30dana|najni",
    "anchor_price": "sidrena|anchor",
    "barcode": "barkod|barcode|ean",
    "category": "kategorij|category|grupe|robna",
}

XML_TAGS = {
    "name": "naziv Naziv NazivProizvoda name",
    "brand": "marka Marka MarkaProizvoda brand",
    "barcode": "barkod Barkod barcode ean EAN Barkod_artikla",
    "regular_price": "mpc MPC cijena price MaloprodajnaCijena",
    "sale_price": "akcijska_cijena akcijskaCijena sale_price MaloprodajnaCijenaAkcija",
    "category": "kategorija Kategorija category KategorijeProizvoda",
    "unit": "jedinica Jedinica unit JedinicaMjere",
    "quantity": "kolicina Kolicina neto_kolicina NetoKolicina",
    "lowest_30d_price": "najniza najniža najniza_cijena NajnizaCijena",
    "anchor_price": "sidrena sidrena_cijena SidrenaCijena",
}

FLAT_XML_TAGS = {
    "name": "naziv name",
    "barcode": "barkod barcode ean",
    "regular_price": "mpc cijena price",
    "sale_price": "akcijska_cijena sale_price",
}


def detect_format(file):
    extension = file["file_name"].lower()[-4:]
    return extension[1:] if extension in (".zip", ".xml") else "csv"


def decode(content):
    encoding_by_bom = {
        b"\xef\xbb\xbf": "utf-8-sig",
        b"\xff\xfe": "utf-16",
        b"\xfe\xff": "utf-16",
    }
    encodings = [
        encoding for bom, encoding in encoding_by_bom.items() if content.startswith(bom)
    ]
    for encoding in [*encodings, "utf-8", "windows-1250"]:
        try:
            return encoding, content.decode(encoding)
        except UnicodeDecodeError:
            continue
    return "latin-1", content.decode("latin-1")


def detect_separator(text):
    return max(";\t,", key=text.split("\n")[0].count)


def split(text, separator):
    """Tokenize delimited text character by character and return (records, has_unclosed_quote)."""
    records, fields, field = [], [], ""
    pos = record_start = field_start = 0
    in_quotes = False
    while pos < len(text):
        two_char_token = '""' if in_quotes else "\r\n"
        token = two_char_token if text.startswith(two_char_token, pos) else text[pos]
        if in_quotes and token == '"':
            in_quotes = False
        elif in_quotes:
            field += token[0]
        elif token == '"' and pos == field_start:
            in_quotes = True
        elif token == separator:
            fields = [*fields, field]
            field = ""
            field_start = pos + 1
        elif token in ("\n", "\r\n"):
            if pos > record_start:
                records.append([*fields, field])
            fields, field = [], ""
            record_start = field_start = pos + len(token)
        else:
            field += token
        pos += len(token)
    if pos > record_start:
        records.append([*fields, field])
    return records, in_quotes


def parse_delimited(content, separator=None):
    """Parse a delimited file and return (header, records, has_unclosed_quote)."""
    _, text = decode(content)
    records, has_unclosed_quote = split(text, separator or detect_separator(text))
    return (records[0] if records else []), records[1:], has_unclosed_quote


def infer_column_mapping(header):
    columns = {}
    for field, hints in HEADER_HINTS.items():
        for index, name in enumerate(header):
            matches_hint = any(hint in name.lower() for hint in hints.split("|"))
            if matches_hint and index not in columns.values():
                columns[field] = index
                break
    return columns


def _parse_records(records, columns, **parsers):
    rows = []
    for line_no, record in enumerate(records, 1):
        fields = {
            field: record[index]
            for field, index in columns.items()
            if index < len(record)
        }
        rows.append(values.clean_line(fields, **parsers) | {"line_no": line_no})
    return rows


def _map_columns_by_name(header, **column_names):
    return {
        field: header.index(name)
        for field, name in column_names.items()
        if name in header
    }


def is_well_formed(header, records, has_unclosed_quote):
    return not has_unclosed_quote and all(
        len(record) <= len(header) for record in records
    )


def read_csv(content, separator=None):
    header, records, has_unclosed_quote = parse_delimited(content, separator)
    columns = infer_column_mapping([name.strip(values.SPACES) for name in header])
    if is_well_formed(header, records, has_unclosed_quote) and "barcode" in columns:
        return _parse_records(records, columns)
    return None


def _is_utf8(content):
    return decode(content)[0].startswith("utf-8")


def read_tsv(content):
    return read_csv(content, "\t") if _is_utf8(content) else None


def _find_api_barcode_header(header):
    if "BARKOD_ARTIKLA" in header:
        return "BARKOD_ARTIKLA"
    for name in header:
        matches_hint = any(
            hint in name.upper() for hint in ("BARKOD", "BARCODE", "EAN", "SIFRA")
        )
        if matches_hint and name != "SIFRA_ARTIKLA":
            return name
    return None


def read_api_csv(content):
    header, records, has_unclosed_quote = parse_delimited(content, ",")
    barcode_header = _find_api_barcode_header(header)
    if not (
        barcode_header
        and _is_utf8(content)
        and is_well_formed(header, records, has_unclosed_quote)
    ):
        return None
    columns = _map_columns_by_name(
        header,
        barcode=barcode_header,
        regular_price="MPC",
        sale_price="MPC_POSEBNA_PRODAJA",
    )
    return _parse_records(records, columns, read_price=values.keep_minus)


def read_ragged_csv(content):
    header, records, has_unclosed_quote = parse_delimited(content, ",")
    columns = _map_columns_by_name(
        header, barcode="Barcode", regular_price="MPC", name="MPC"
    )
    if has_unclosed_quote or len(columns) < 3:
        return None
    valid_records = [record for record in records if len(record) <= len(header)]
    rows = _parse_records(
        valid_records,
        columns,
        read_price=values.plain_number,
        read_barcode=values.filled,
    )
    # The price column is also mapped to "name" to preserve its unparsed text.
    populated_rows = [
        row for row in rows if row["barcode"] and values.filled(row["name"])
    ]
    return (
        None
        if any(row["regular_price"] is None for row in populated_rows)
        else populated_rows
    )


def read_semicolon_csv(content):
    header, records, has_unclosed_quote = parse_delimited(content, ";")
    columns = _map_columns_by_name(
        [name.strip(values.SPACES) for name in header],
        barcode="barkod",
        regular_price="MPC (EUR)",
        sale_price="MPC za vrijeme posebnog oblika prodaje (EUR)",
        name="naziv",
    )
    if (
        is_well_formed(header, records, has_unclosed_quote)
        and len(columns.keys() - {"name"}) == 3
    ):
        return _parse_records(records, columns)
    return None


def _root(xml):
    try:
        return ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return ElementTree.Element("malformed")


def _find_flat_items(root, tags):
    descendants = list(root.iter())[1:]
    for tag in tags.split():
        if items := [element for element in descendants if element.tag == tag]:
            return items
    return []


def _parse_xml_items(items, tags_by_field, has_value, **parsers):
    rows = []
    for line_no, item in enumerate(items, 1):
        text_by_tag = {child.tag: child.text for child in reversed(item)}
        fields = {
            field: next(
                (
                    text_by_tag[tag]
                    for tag in tags.split()
                    if has_value(text_by_tag.get(tag))
                ),
                None,
            )
            for field, tags in tags_by_field.items()
        }
        rows.append(values.clean_line(fields, **parsers) | {"line_no": line_no})
    return rows or None


def read_xml(content):
    root = _root(content.decode("utf-8", "replace"))
    elements = [root]
    if any(child.tag == "ProdajniObjekt" for child in root):
        for tag in ("ProdajniObjekt", "Proizvodi", "Proizvod"):
            elements = [
                child for parent in elements for child in parent if child.tag == tag
            ]
        return _parse_xml_items(elements, XML_TAGS, bool)
    return _parse_xml_items(
        _find_flat_items(root, "artikal Artikal item product"), XML_TAGS, bool
    )


def read_flat_xml(content):
    items = _find_flat_items(_root(content), "artikal item product")
    return _parse_xml_items(
        items, FLAT_XML_TAGS, values.text, read_barcode=values.filled
    )


def unzip(content):
    """Return (path, content) for each member, or None if the archive cannot be opened."""
    try:
        zip_file = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    members = []
    for member in zip_file.infolist():
        try:
            members.append((member.filename, zip_file.read(member)))
        except zipfile.BadZipFile:
            members.append((member.filename, bytes(member.file_size)))
    return members


def read_documents(file, xml_chains):
    """Return (member, size, rows) for each document in a landed file of any format."""
    readers = {"csv": read_csv, "xml": read_xml}
    if detect_format(file) != "zip":
        return [
            (None, len(file["content"]), readers[detect_format(file)](file["content"]))
        ]
    members = unzip(file["content"])
    if members is None:
        return [(None, None, None)]
    member_format = "xml" if file["chain"] in xml_chains else "csv"
    return [
        (path, len(content), readers[member_format](content))
        for path, content in members
        if path[:2] != "__" and path[-4:].lower() == f".{member_format}"
    ]
