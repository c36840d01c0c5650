"""File formats of the chains' price lists. Add an entry here to support a new format."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, nullifzero

from shelfledger.functions.barcodes import clean_barcode, filled_cell
from shelfledger.functions.headers import (
    STANDARD_FIELDS,
    find_position_by_name,
    find_position_by_pattern,
    places_by_hints,
)
from shelfledger.functions.prices import digits_only, keep_minus, plain_number
from shelfledger.operators.cleaning import CleaningRule
from shelfledger.sources.xml_items import XmlLayout


@dataclass(frozen=True)
class Dialect:
    """Parsing options for a delimited price list format. The defaults handle unknown formats.

    separator:          fixed separator, or None to use the most frequent one in the first line
    utf8_only:          whether invalid UTF-8 fails the file
    unmarked_utf16:     whether a zero in the first two bytes indicates UTF-16 without a BOM
    skips_blanks:       whether leading blanks in a field are stripped, including before a quote
    trims_header:       whether whitespace around header names is ignored
    places:             finds the positions of the standard fields in the header
    required:           fields that must be present, or the file fails
    skips_long_records: whether records with extra fields are skipped instead of failing the file
    price, barcode:     cleaning rules for these fields
    strict_prices:      whether any unparseable regular price fails the file
    """

    name: str
    separator: str | None = None
    utf8_only: bool = False
    unmarked_utf16: bool = False
    skips_blanks: bool = False
    trims_header: bool = True
    places: Callable[[str], Column] = places_by_hints
    required: tuple[str, ...] = ("barcode",)
    skips_long_records: bool = False
    price: CleaningRule = digits_only
    barcode: CleaningRule = clean_barcode
    strict_prices: bool = False


def match_exact_headers(
    aliases: Mapping[str, tuple[str, ...]], fallbacks: Mapping[str, str] | None = None
) -> Callable[[str], Column]:
    """Build a matcher that locates fields by exact header name, then by their `fallbacks` regex."""

    def find_positions(header: str) -> Column:
        positions = {
            field: find_position_by_name(header, *names)
            for field, names in aliases.items()
        }
        for field, pattern in (fallbacks or {}).items():
            positions[field] = coalesce(
                nullifzero(positions[field]), find_position_by_pattern(header, pattern)
            )
        return array(*(positions.get(field, lit(0)) for field in STANDARD_FIELDS))

    return find_positions


ANY_CSV = Dialect("any_csv")

UTF8_TSV = Dialect("utf8_tsv", separator="\t", utf8_only=True)

UPPER_CASE_CSV = Dialect(
    "upper_case_csv",
    separator=",",
    utf8_only=True,
    trims_header=False,
    # Headers of price lists served by an API. SIFRA_ARTIKLA is the chain's internal SKU.
    places=match_exact_headers(
        {
            "barcode": ("BARKOD_ARTIKLA",),
            "name": ("NAZIV_ARTIKLA", "naziv"),
            "brand": ("BRAND",),
            "category": ("ROBNA_STRUKTURA",),
            "unit": ("JEDINICA_MJERE",),
            "quantity": ("NETO_KOLICINA",),
            "regular_price": ("MPC",),
            "sale_price": ("MPC_POSEBNA_PRODAJA",),
        },
        fallbacks={
            "barcode": r"\A(?!SIFRA_ARTIKLA\z)(?is:.*(?:BARKOD|BARCODE|EAN|SIFRA))"
        },
    ),
    price=keep_minus,
)

RAGGED_CSV = Dialect(
    "ragged_csv",
    separator=",",
    trims_header=False,
    # Headers of price lists discovered by file name pattern.
    places=match_exact_headers(
        {
            "barcode": ("Barcode",),
            "name": ("Naziv artikla",),
            "brand": ("Marka",),
            "category": ("Naziv grupe artikala",),
            "unit": ("Gramaža",),
            "regular_price": ("MPC",),
        }
    ),
    required=("barcode", "regular_price"),
    skips_long_records=True,
    price=plain_number,
    barcode=filled_cell,
    strict_prices=True,
)

SEMICOLON_CSV = Dialect(
    "semicolon_csv",
    separator=";",
    # Headers of price lists declared as semicolon-delimited. 'kolièina' is mojibake for 'količina'.
    places=match_exact_headers(
        {
            "name": ("naziv",),
            "brand": ("marka",),
            "quantity": ("neto količina", "neto kolièina"),
            "unit": ("jedinica mjere",),
            "regular_price": ("MPC (EUR)",),
            "sale_price": ("MPC za vrijeme posebnog oblika prodaje (EUR)",),
            "lowest_30d_price": ("Najniža cijena u posljednjih 30 dana (EUR)",),
            "anchor_price": ("sidrena cijena na 2.5.2025. (EUR)",),
            "barcode": ("barkod",),
            "category": ("kategorija proizvoda",),
        }
    ),
    required=("barcode", "regular_price", "sale_price"),
)

# Tags that chains use in nested and flat XML price lists, in priority order.
ANY_XML = XmlLayout(
    shop_tag="ProdajniObjekt",
    shop_item_path="Proizvodi/Proizvod",
    item_tags=("artikal", "Artikal", "item", "product"),
    field_tags={
        "name": ("naziv", "Naziv", "NazivProizvoda", "name"),
        "brand": ("marka", "Marka", "MarkaProizvoda", "brand"),
        "barcode": ("barkod", "Barkod", "barcode", "ean", "EAN", "Barkod_artikla"),
        "regular_price": ("mpc", "MPC", "cijena", "price", "MaloprodajnaCijena"),
        "sale_price": (
            "akcijska_cijena",
            "akcijskaCijena",
            "sale_price",
            "MaloprodajnaCijenaAkcija",
        ),
        "category": ("kategorija", "Kategorija", "category", "KategorijeProizvoda"),
        "unit": ("jedinica", "Jedinica", "unit", "JedinicaMjere"),
        "quantity": ("kolicina", "Kolicina", "neto_kolicina", "NetoKolicina"),
        "lowest_30d_price": ("najniza", "najniža", "najniza_cijena", "NajnizaCijena"),
        "anchor_price": ("sidrena", "sidrena_cijena", "SidrenaCijena"),
    },
)

# Tags of price lists declared as flat XML. Whitespace inside their barcodes is preserved.
FLAT_XML = XmlLayout(
    item_tags=("artikal", "item", "product"),
    field_tags={
        "name": ("naziv", "name"),
        "brand": ("marka", "brand"),
        "barcode": ("barkod", "barcode", "ean"),
        "regular_price": ("mpc", "cijena", "price"),
        "sale_price": ("akcijska_cijena", "sale_price"),
        "category": ("kategorija", "category"),
        "quantity": ("kolicina", "quantity"),
        "unit": ("jedinica", "unit"),
    },
    strict=True,
)
