"""Made-up files without a url. Many are damaged on purpose."""

from tests.tables import at, make_price_file, make_zip

HEADER = "Naziv;MPC;barkod\r\n"

# Blank and short lines, quotes at the start of a field and inside one, and a lone carriage return.
EDGE_CASE_CSV = HEADER + (
    'Čaj đumbir;1,5;001\r\n\r\n"a;""b""\r\nc" d;2;2\nkratko\n \n""\nx"y;3;3\rz\n;;\n"";4;"4"'
)
UNCLOSED_QUOTE_CSV = HEADER + 'a;1;1\nb;2;"2\n'


def _make_xml_item(tag: str) -> str:
    """Build an XML item whose first name tag is blank and whose first barcode tag is empty."""
    return f"<{tag}><naziv> </naziv><name>N</name><barkod/><ean> 1 2 </ean><mpc>1,005</mpc></{tag}>"


_SHOP_XML = f"<ProdajniObjekt><Proizvodi>{_make_xml_item('Proizvod')}</Proizvodi></ProdajniObjekt>"
NESTED_XML = f"<r>{_SHOP_XML}{_make_xml_item('artikal')}{_SHOP_XML}</r>"


def _delimited_files():
    texts = [
        EDGE_CASE_CSV,
        UNCLOSED_QUOTE_CSV,
        HEADER + 'a;1;1\nb;2;"2""',  # ends in an escaped quote
        HEADER + "a;1;1\nb;2;2;\n",  # extra trailing empty field
        "\nean,mpc\n1,2\n",  # no separator in the first line
        "ean\tmpc,x\n1\t2\r",  # separator counts are tied
        "MPC posebna\tMPC\tEAN\tEAN\tnaziv ean\n1\t2\t3\t4\tx",  # ambiguous header hint matches
        '"ean,\n";mpc\n7;7',  # the header spans two lines
        HEADER,
        "naziv;mpc\na;1",
        "",
        "\r\n\n",
    ]
    encodings = ("utf-8-sig", "utf-16", "windows-1250", "utf-16-le")
    encoded = [EDGE_CASE_CSV.encode(encoding) for encoding in encodings]
    encoded.append(b"\xfe\xff" + (HEADER + "😀;1;1").encode("utf-16-be"))
    bom_only = [b"\xff\xfe", b"\xef\xbb\xbf"]
    bom_mismatches = [
        b"\xff\xfee\x00a",
        b"\xff\xfe\x00\xd8a\x00",
        b"\xef\xbb\xbfean;mpc\n1\xe8;1",
    ]
    contents = [*texts, *encoded, *bom_only, *bom_mismatches, b"ean;mpc\n\x81;1"]
    return [make_price_file("a_b.TXT", content, "pelvun") for content in contents]


def _declared_layout_files():
    header = "naziv; barkod ;MPC (EUR);MPC za vrijeme posebnog oblika prodaje (EUR);neto kolièina\n"
    return [
        make_price_file(
            "x.csv", header + "a;1;2,005;0;0,5\nb;2;;\nc;1 ;3;;\nd;nan;1;", "gorsin"
        ),
        make_price_file("x.csv", header + ";2;9;0,001", "gorsin", landed_at=at(9)),
    ]


def _xml_files():
    zero_price_item = "<item><ean>3</ean><sale_price>0</sale_price></item>"
    unpriced_items = "<product><ean>nan</ean></product><product><ean>5</ean></product>"
    documents = [
        NESTED_XML,
        f"<r><ProdajniObjekt/>{_make_xml_item('item')}</r>",  # an empty shop element disables the flat-item fallback
        f"<artikal><g>{_make_xml_item('product')}</g>{_make_xml_item('item')}{zero_price_item}</artikal>",
        f"<r>{_make_xml_item('Artikal')}{unpriced_items}</r>",
        f"\N{BYTE ORDER MARK}<r>{_make_xml_item('artikal')}</r>",
        f"<r>{_make_xml_item('artikal')}",
        "<r/>",
        "",
    ]
    files = [
        make_price_file("dir.1/cjenik 12345 20260401.XML", text, "lumbrek")
        for text in documents
    ]
    return [
        *files,
        make_price_file("a.xml", b"<r><item><ean>1\xe8</ean><mpc>1</mpc></item></r>"),
    ]


def _archive_files():
    members = {
        "a.csv": EDGE_CASE_CSV,
        "__b.csv": EDGE_CASE_CSV,
        "d/__c.CSV": UNCLOSED_QUOTE_CSV,
    }
    mixed_zip = make_zip(members | {"d/": "", "e.xml": NESTED_XML})
    unusable_zips = [make_zip({"a.txt": "x"}), make_zip({}), b"", b"PK\x03\x04"]
    two_csv_zip = make_zip({"a.csv": "ean;mpc\n1;1", "b.csv": "ean;mpc\n2;2"})
    return [
        *(
            make_price_file("a.Zip", mixed_zip, chain)
            for chain in ("borvik", "lumbrek", "unlisted")
        ),
        *(make_price_file("a.zip", content) for content in unusable_zips),
        make_price_file("bad checksum.zip", two_csv_zip.replace(b"1;1", b"1;9")),
    ]


def _file_name_edge_cases():
    """Return empty files, landed over several hours, whose names exercise location and date parsing."""
    with_location = [
        "Market_ULICA_đumbira_10410_Velika Gorica_77_2026-04-01_x.csv",
        "ab 123456cd",
    ]
    without_location = ["a-b c.d.csv", ".csv", "a.b/c", "x" * 70 + "-1", "ab " * 30]
    with_date = ["20121212", "120260401 31032026", "2026_04-01\nrest.csv"]
    with_invalid_first_date = [
        "2026-02-30_01_04_2026",
        "1999-01-01 02.04.2026",
        "2026-13-01 2026-04-01",
    ]
    names = with_location + without_location + with_date + with_invalid_first_date
    return [
        make_price_file(name, "", landed_at=at(0, index / 2))
        for index, name in enumerate(names)
    ]


def files():
    return (
        _delimited_files()
        + _declared_layout_files()
        + _xml_files()
        + _archive_files()
        + _file_name_edge_cases()
    )
