"""Synthetic price list rows, and the existing products and prices they are matched against."""

from decimal import Decimal
from itertools import cycle

from tests.tables import at, day, line, price, product

VALID = "3850000000015"
OTHER_VALID = "96385074"
BAD_CHECK = "3850000000011"
IN_STORE_BARCODE = "2000000000008"

_PLAIN_PRICES = ["1,99", "1.99", "0", "0,00", "5.", "0000000001,5"]
_SIGNED_PRICES = ["-3,5", "-12", "+4.5"]
_PRICES_WITH_EXTRA_TEXT = [
    "1,99 €",
    "1,99 EUR/kom.",
    ",99 €",
    "\xa01.5 ",
    "1.5\n",
    "od 2,50 do 3",
    "1-2",
    "1e3",
]
_UNPARSEABLE_PRICES = ["1.234,50", "", "  ", "nan", ".", "-", "١٢", None]
_BOUNDARY_PRICES = ["2,675", "0,00005", "0,00004", "999999999,9", "1000000000"]
PRICE_TEXTS = (
    _PLAIN_PRICES
    + _SIGNED_PRICES
    + _PRICES_WITH_EXTRA_TEXT
    + _UNPARSEABLE_PRICES
    + _BOUNDARY_PRICES
)

_USABLE_BARCODES = [VALID, f" {VALID}\xa0", "385 0000000015", "0123", "385.0", "NaN"]
BARCODE_TEXTS = [*_USABLE_BARCODES, "", "nan", "n an", None]

LONG_NAME = " ".join(f"riječ{number}" for number in range(60))
_NAMES_WITH_SIZES = [
    "Sok 0,5 L",
    "Sir 500g",
    "Pivo 6x0.5l",
    "Kruh 9/1 500g",
    "Jaja 0 g 6/1",
]
_NAMES_WITH_UNUSUAL_SIZES = [
    "Med 2\xa0KG",
    "Voda 1.5.5l",
    "Ulje 0,05ml",
    "Vino 2000000000 l",
]
_NAMES_WITHOUT_SIZES = [
    "Čaj 250 gr",
    "Sol 150 gČ",
    "Riža 12/12",
    "Kava 3/1_",
    "Sok",
    "sok 0,5",
]
_SHORT_OR_BLANK_NAMES = ["\tČaj\n", "C\N{COMBINING CARON}aj", "\xa0", "!?", None]
_OVERLONG_NAMES = ["x" * 299 + " yz", "😀" * 301, LONG_NAME, f"{LONG_NAME} još"]
NAMES = (
    _NAMES_WITH_SIZES
    + _NAMES_WITH_UNUSUAL_SIZES
    + _NAMES_WITHOUT_SIZES
    + _SHORT_OR_BLANK_NAMES
    + _OVERLONG_NAMES
)


def _dirty_value_rows():
    """Yield rows with each price string in every price column, and each name with and without a barcode."""
    names = cycle(NAMES)
    barcodes = cycle(BARCODE_TEXTS)
    for index, text in enumerate(PRICE_TEXTS):
        yield line(f"p{index}", text, quantity=text, name=next(names))
    for text in PRICE_TEXTS:
        other_prices = dict.fromkeys(
            ("sale_price", "lowest_30d_price", "anchor_price"), text
        )
        yield line(next(barcodes), "2", file_id=2, name=next(names), **other_prices)
    for name in NAMES:
        yield line(None, name=name, file_id=3, shop_id=None, category=" Sokovi ")
    for malformed_barcode in (f"{VALID}.0", f"00{OTHER_VALID}", "000", "0.0"):
        yield line(malformed_barcode, file_id=4)


def _price_outlier_rows():
    """Yield prices at and around five times the median, for a standard and an in-store barcode."""
    amounts = ["1", "1,005", "1", "1,01", "5,03", "100", "0", "0,2"]
    for shop_id, (amount, chain) in enumerate(
        zip(amounts, cycle(["borvik", "cedrun"]))
    ):
        metadata = {
            "file_id": 10 + shop_id,
            "shop_id": shop_id,
            "file_name": f"{shop_id}.csv",
            "chain": chain,
        }
        yield line(OTHER_VALID, amount, **metadata)
        yield line(IN_STORE_BARCODE, amount, **metadata)


def _out_of_order_list_rows():
    """Yield rows for three versions of a price list with out-of-order IDs, plus late and early arrivals."""
    for file_id, landed_days_ago, barcodes in [
        (30, 5, "ab"),
        (31, 4, "ac"),
        (29, 3, "add"),
        (32, 0, "a"),
    ]:
        metadata = {
            "file_id": file_id,
            "price_date": day(5),
            "landed_at": at(landed_days_ago),
        }
        file_name = "corrected.csv" if landed_days_ago else "late.csv"
        for barcode in barcodes:
            yield line(barcode, f"{file_id},5", file_name=file_name, **metadata)
    yield line("a", file_id=40, price_date=day(-3))
    yield line("a", file_id=41, price_date=day(2), shop_id=99)


def price_rows():
    rows = [*_dirty_value_rows(), *_price_outlier_rows(), *_out_of_order_list_rows()]
    return rows + rows[::3]


def products():
    similar_names = [
        "Sok 0,5 L",
        "sok L 0 5",
        "SOK 0,5 l bio",
        "Sok 0,5 L bio novo",
        "Čaj",
        "Čaj 250",
    ]
    long_names = [LONG_NAME, LONG_NAME.upper(), f"{LONG_NAME} drugo"]
    boundary_length_names = [LONG_NAME[: 7 * word_count] for word_count in (9, 10, 11)]
    names = [*similar_names, "", " ", *long_names, *boundary_length_names]
    return [
        *(
            product(f"n{index}", name, category=[None, ""][index % 2])
            for index, name in enumerate(names)
        ),
        product(
            VALID, "Sir 500g", category="Sirevi", unit=" KG", quantity=Decimal("0.3")
        ),
        product(OTHER_VALID, "Sir", category="Sirevi", unit="kg", quantity=Decimal(0)),
        product(BAD_CHECK),
        product(""),
        # These two sort in opposite orders by code point and by UTF-16 code unit.
        product("😀"),
        product("\N{REPLACEMENT CHARACTER}"),
    ]


def prices():
    # One time series with gaps, nulls, zeros and dates on the boundary of a 30-day window.
    series = {
        40: 2,
        31: 2,
        30: None,
        29: 2,
        8: 1.5,
        7: 1.5,
        6: 0,
        4: 1,
        3: -1,
        2: 3,
        1: 1,
    }
    sale_flags = cycle([None, False, True, True, True, None])
    rows = [
        price(VALID, "borvik", days_ago, series[days_ago], is_on_sale=next(sale_flags))
        for days_ago in series
    ]
    # Stores with tied, zero or null prices.
    store_prices = {
        "jantor": 2,
        "pelvun": 2,
        "Pelvun - Žulmin": 0,
        "Zadnji": None,
        "x": 2.01,
    }
    for barcode, prior_days_ago in {
        VALID: 2,
        OTHER_VALID: 3,
        BAD_CHECK: 2,
        "orphan": 1,
    }.items():
        for store, amount in store_prices.items():
            rows += [
                price(barcode, store, days_ago, amount)
                for days_ago in (0, prior_days_ago)
            ]
    future_price = price(VALID, "jantor", -1, 9)
    return [
        *rows,
        future_price,
        price("1", "norvat", 1, None),
        price("only", "y", 0, 0.5),
    ]


def periods():
    """Return overlapping, duplicate, adjacent and invalid periods across months, specified in days ago."""
    period_specs = [
        (VALID, 400, 35, "2", None, 50),
        (VALID, 100, 90, "3", True, 50),
        (VALID, 100, 90, "3", True, 50),
        (VALID, 95, 60, "0", False, 60),
        (VALID, 34, 28, "2", False, 20),
        (VALID, 29, 5, "2.01", True, 50),
        (VALID, 20, 10, None, False, 1),
        (VALID, 10, 20, "7", False, 1),
        ("ended", 130, 125, "1", None, 50),
        ("ended", 62, 58, "1.01", None, 50),
        ("ended", 57, 56, "0", None, 50),
    ]
    return [
        {
            "period_id": period_id,
            "barcode": barcode,
            "store": "borvik",
            "valid_from": day(start_days_ago),
            "valid_to": day(end_days_ago),
            "current_price": amount and Decimal(amount),
            "is_on_sale": is_on_sale,
            "compacted_at": at(compacted_days_ago),
        }
        for period_id, (
            barcode,
            start_days_ago,
            end_days_ago,
            amount,
            is_on_sale,
            compacted_days_ago,
        ) in enumerate(period_specs)
    ]
