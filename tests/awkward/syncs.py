"""Made-up multi-chain archives and feed pages, some of them damaged on purpose."""

import json

from tests.awkward.lines import IN_STORE_BARCODE, VALID
from tests.tables import archive, at, make_response

# Duplicate and missing IDs and barcodes, with a non-standard column order.
PRODUCTS_CSV = f"""name,barcode,product_id,quantity
"Sok, 0,5 l", 1.0,a,9
Drugi,1,b,
,2,c,
Dupli,3,a,x 2
Bez,,d,
Nan,nan,e,
Bez id,4,,
Rinfuza,{IN_STORE_BARCODE},a,""".replace("\n", "\r\n")

STORES_CSV = "city,store_id\nŽulmin,01\nŽulmin,1\n,2\nMorvica,1\nNigdje,\n"

# Non-numeric prices are on rows with missing or unmatched join keys.
PRICES_CSV = """store_id,product_id,price,anchor_price,special_price
01,a,0,,
1,a,1.005,0,0
01,a,2,od 3,
01,a,-2.5,,x
2,b,4,,
1,c,,,
1,d,5
1,e,5
,a,x
1,,x
9,a,x"""


def _folder(name, **overrides):
    files = {
        "products": PRODUCTS_CSV,
        "stores": STORES_CSV,
        "prices": PRICES_CSV,
        **overrides,
    }
    return {
        f"{name}/{file}.csv": text for file, text in files.items() if text is not None
    }


def archives():
    unexpected_members = {"info.txt": "", "c/d/prices.csv": PRICES_CSV, "e/": ""}
    non_numeric_prices = PRICES_CSV + '\n1,d,"1,5"\n01,b,oko 7'
    folder_with_bom = _folder("z", products="\N{BYTE ORDER MARK}" + PRODUCTS_CSV)
    # Twenty barcodes in one family (connected component), linked out of order along a single path.
    edge_rows = "".join(
        f"{i},c{i * 7 % 20}\n{i},c{(i + 1) * 7 % 20}\n" for i in range(19)
    )
    return [
        archive(_folder("čVOR") | _folder("b", stores=None) | unexpected_members),
        archive(_folder("čVOR", prices=non_numeric_prices) | _folder("a", prices="")),
        archive(
            folder_with_bom | {"y/products.csv": "product_id,barcode\n" + edge_rows},
            uploaded_at=at(1),
        ),
        archive(b"cut"),
        archive({}),
    ]


def _product_pages():
    items = [
        {
            "ean": 0,
            "barcode": "",
            "gtin": int(VALID),
            "product_name": " Sir ",
            "price": 1.005,
        },
        {
            "ean": "0",
            "name": "Nula",
            "brand": None,
            "price": 0.0,
            "current_price": " 2.5 ",
        },
        {"ean": "1", "name": None, "product_name": "Jedan", "category": ""},
        {
            "ean": "a",
            "price": "1,99",
            "current_price": 3,
            "store": "",
            "store_name": "Žulmin",
        },
        {"ean": "a", "name": "Prvi", "price": 1e3, "store": 7},
        {"ean": "a", "name": "Drugi", "price": "0", "current_price": 3, "store": 7},
        {"ean": "b", "price": 10**9},
        {"ean": "c", "price": -1},
        {"ean": "d", "price": True},
        {"EAN": "e", "name": "Velika", "price": 1},
        None,
        "text",
        [{"ean": "f", "name": "U nizu"}],
    ]
    body = json.dumps(items)
    rejected_body = json.dumps([{"ean": "x", "name": "X", "price": 1}])
    return [
        make_response(body),
        make_response(
            body.replace("Drugi", "Stari"), fetched_at=at(1), chain_name=None
        ),
        *(
            make_response(payload)
            for payload in (
                rejected_body[:-1],
                rejected_body + "]",
                rejected_body[1:-1],
                "",
                None,
                "[]",
            )
        ),
        *(make_response(rejected_body + suffix) for suffix in ("}", ', "x": 1')),
        *(make_response(rejected_body, http_status=status) for status in (500, None)),
    ]


def _chain_pages():
    chains = [
        {"name": "A"},
        {"name": None, "id": 7},
        {"name": "", "id": "c"},
        {},
        {"name": "A"},
    ]
    ok_responses = [
        make_response(body, "chains") for body in (json.dumps(chains), "[]", "{}", None)
    ]
    return [*ok_responses, make_response("[]", "chains", http_status=None)]


def feed_pages():
    return _product_pages() + _chain_pages()
