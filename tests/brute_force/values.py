"""Reference parsers for scalar values: text, numbers, barcodes, pack sizes and dates."""

import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
PRICES = ("regular_price", "sale_price", "lowest_30d_price", "anchor_price")
TEXTS = ("name", "brand", "category", "unit", "quantity")

_EXACT = Context(prec=200, rounding=ROUND_HALF_UP)


def text(value):
    return (value or "").strip(SPACES) or None


def filled(value):
    return None if text(value) == "nan" else text(value)


def barcode(value):
    return filled("".join(c for c in value or "" if c not in SPACES))


def round_decimal(value, places):
    return None if value is None else _EXACT.quantize(value, Decimal(1).scaleb(-places))


def number(value):
    unsigned = value[1:] if value[:1] in ("+", "-") else value
    digits = unsigned.replace(".", "", 1)
    if not (digits.isascii() and digits.isdigit()) or Decimal(unsigned) >= 10**9:
        return None
    return round_decimal(Decimal(value), 4)


def digits_only(value, kept="0123456789."):
    return number("".join(c for c in (value or "").replace(",", ".") if c in kept))


def keep_minus(value):
    return digits_only(value, "0123456789.-")


def first_number(value):
    matches = re.findall(r"[-+]?[0-9]*\.[0-9]+|[0-9]+", (value or "").replace(",", "."))
    return number(matches[0]) if matches else None


def plain_number(value):
    return number(text(value) or "")


def pack_size(name, quantity):
    measures = re.findall(
        rf"([0-9]+(?:[.,][0-9]+)?)[{SPACES}]*(g|l|ml|kg|kom)(?!\w)",
        (name or "").lower(),
    )
    sizes = [
        _EXACT.scaleb(
            Decimal(amount.replace(",", ".")), -3 if unit in ("g", "ml") else 0
        )
        for amount, unit in measures[:1]
        if amount.strip("0.,")
    ]
    sizes += map(Decimal, re.findall(r"([0-9]+)/1(?!\w)", name or ""))
    return number(f"{sizes[0]:f}") if sizes else first_number(quantity)


def file_date(name):
    for fmt in ("yyyy-mm-dd", "dd_mm_yyyy", "dd.mm.yyyy", "yyyymmdd", "ddmmyyyy"):
        pattern = "".join("[0-9]" if c.isalpha() else re.escape(c) for c in fmt)
        if match := re.search(f"(?<![0-9]){pattern}(?![0-9])", name):
            year, month, day = (
                int(match[0][fmt.index(c) : fmt.rindex(c) + 1]) for c in "ymd"
            )
            try:
                if 2000 <= year <= 2099:
                    return date(year, month, day)
            except ValueError:
                continue
    return None


def location(name):
    stem = name.split("/")[-1]
    stem = stem[: stem.rindex(".")] if "." in stem else stem
    for date_pattern in ("[0-9]{4}[-_][0-9]{2}[-_][0-9]{2}", "[0-9]{8}"):
        stem = re.split(date_pattern, stem)[0]
    words = re.findall(f"[^-_{SPACES}]+", "".join(re.split("[0-9]{5,}", stem)))
    long_words = [word[0].upper() + word[1:].lower() for word in words if len(word) > 2]
    return " ".join(long_words[-4:]) or " ".join(words)[:60]


def clean_line(fields, read_price=digits_only, read_barcode=barcode):
    line = {name: text(fields.get(name)) for name in TEXTS}
    line |= {name: read_price(fields.get(name)) for name in PRICES}
    sale_price = line["sale_price"]
    return line | {
        "barcode": read_barcode(fields.get("barcode")),
        "current_price": line["regular_price"] if sale_price is None else sale_price,
        "is_on_sale": sale_price is not None and sale_price > 0,
    }


def filter_valid_observations(lines):
    return [
        line
        for line in lines or []
        if line["barcode"] and line["current_price"] is not None
    ]


def group_rows(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in names)].append(row)
    return groups


def get_latest_records(rows, key, *order_by):
    return [
        max(group, key=lambda row: [row[name] for name in order_by])
        for group in group_rows(rows, *key).values()
    ]


def only(rows, *names):
    return [{name: row[name] for name in names} for row in rows]


def aggregate_observations(observations):
    rows = []
    groups = group_rows(observations, "barcode", "chain", "price_date")
    for (product_barcode, chain, day), group in groups.items():
        current_prices, regular_prices, sale_prices = (
            [line[name] for line in group if line[name] is not None]
            for name in ("current_price", "regular_price", "sale_price")
        )
        mean = Fraction(sum(current_prices)) / len(current_prices)
        rows.append(
            {
                "barcode": product_barcode,
                "store": chain,
                "price_date": day,
                "min_price": round_decimal(min(current_prices), 2),
                "max_price": round_decimal(max(current_prices), 2),
                "current_price": round_decimal(
                    _EXACT.divide(mean.numerator, mean.denominator), 2
                ),
                "regular_price": round_decimal(min(regular_prices, default=None), 2),
                "sale_price": round_decimal(min(sale_prices, default=None), 2),
                "is_on_sale": any(line["is_on_sale"] for line in group),
                "locations_count": len(group),
            }
        )
    return rows
