"""Synthetic sites for each chain type. Each site covers one failure mode of a daily load."""

import json

from tests.tables import at, day, page, make_price_file, make_site_url, make_zip


def _make_price_list(amount, separator=";"):
    return f"naziv;ean;mpc\nSok;1;{amount}\n".replace(";", separator)


def archives():
    def make_download(chain, site, name, content, **fields):
        return make_price_file(
            name, content, chain, url=f"{make_site_url(chain, site)}/{name}", **fields
        )

    def make_valid_zip(amount):
        xml = f"<r><item><ean>1</ean><mpc>{amount}</mpc></item></r>"
        return make_zip({"a.csv": _make_price_list(amount), "a.xml": xml})

    return [
        # Today's latest download is truncated, so both of yesterday's archives are used.
        make_download("borvik", 1, "02_04_2026.zip", make_valid_zip(1)),
        make_download("borvik", 1, "02_04_2026.zip", b"cut", landed_at=at(0, 9)),
        make_download("borvik", 1, "01_04_2026.zip", make_valid_zip(2)),
        make_download("borvik", 1, "b 01_04_2026.zip", make_valid_zip(3)),
        # Today's archives are readable but yield no rows, which does not trigger a fallback.
        make_download("borvik", 2, "02_04_2026.zip", make_zip({"a.csv": "no header"})),
        make_download("borvik", 2, "01_04_2026.zip", make_valid_zip(4)),
        make_download("borvik", 3, "02_04_2026.zip", make_zip({})),
        make_download("borvik", 3, "01_04_2026.zip", make_valid_zip(5)),
        # One archive is older than the lookback window and the other is future-dated.
        make_download("borvik", 4, "31_03_2026.zip", make_valid_zip(6)),
        make_download("borvik", 4, "03_04_2026.zip", make_valid_zip(7)),
        # A newer file with a null site is not treated as a download.
        make_download("borvik", 5, "02_04_2026.zip", make_valid_zip(8)),
        make_download(
            "borvik", 5, "02_04_2026.zip", make_valid_zip(9), landed_at=at(0, 9)
        )
        | {"site": None},
        # The first listed time with a readable archive is used; unlisted times are ignored.
        make_download("mirtal", 1, "02_04_2026_07_00_01.zip", b"cut"),
        make_download("mirtal", 1, "02_04_2026_06_55_00.zip", make_valid_zip(10)),
        make_download("mirtal", 1, "02_04_2026_07_05_00.zip", make_valid_zip(11)),
        make_download("mirtal", 2, "02_04_2026_09_00_00.zip", make_valid_zip(12)),
        # One site falls back two days; the other stops after one day.
        make_download("lumbrek", 1, "2026-04-02.zip", b""),
        make_download("lumbrek", 1, "2026-04-01.zip", b""),
        make_download("lumbrek", 1, "2026-03-31.zip", make_valid_zip(13)),
        make_download("lumbrek", 2, "2026-04-02.zip", b""),
        make_download("lumbrek", 2, "2026-04-01.zip", make_valid_zip(14)),
        make_download("lumbrek", 2, "2026-03-31.zip", make_valid_zip(15)),
    ]


class _SiteBuilder:
    """Collects pages and landed files for sites that publish a file listing."""

    def __init__(self):
        self.pages, self.files = [], []

    def of(self, chain, kind):
        """Return a function that adds one page and the files at the given site-relative paths."""

        def add_page(site, days_ago, body, contents=(), **fields):
            base_url = make_site_url(chain, site)
            text = body if isinstance(body, str) else json.dumps(body)
            page_fields = {"site": base_url, "asked_date": day(days_ago), **fields}
            self.pages.append(page(kind, text, chain, **page_fields))
            for path, content in dict(contents).items():
                self.files.append(
                    make_price_file("f.csv", content, chain, url=base_url + path)
                )

        return add_page


def _add_api_sites(add_page):
    def make_listing(*names):
        return {
            "hydra:member": [{"fileName": name} for name in names] + [{}, "x.csv", None]
        }

    def make_api_csv(amount):
        return f"SIFRA_ARTIKLA,ean_kod,NAZIV_ARTIKLA,MPC,MPC_POSEBNA_PRODAJA\n9,1,Sok,{amount},\n"

    # Today's listing has a duplicate file name that needs URL encoding, and a file that never landed.
    today_listing = make_listing("a č*~/+.csv", "a č*~/+.csv", "", "gone.csv")
    add_page(
        1,
        0,
        today_listing,
        {"/tables/a%20%C4%8D%2A~/%2B.csv": make_api_csv('"-1,005"')},
    )
    add_page(1, 1, make_listing("old.csv"), {"/tables/old.csv": make_api_csv(2)})
    # Today's files have no price or are not UTF-8, so the load falls back to yesterday's.
    no_price = make_api_csv("")
    not_utf8 = make_api_csv("č").encode("cp1250")
    add_page(
        2,
        0,
        make_listing("a.csv", "b.csv"),
        {"/tables/a.csv": no_price, "/tables/b.csv": not_utf8},
    )
    add_page(
        2,
        1,
        make_listing("old.csv"),
        {"/tables/old.csv": "\N{BYTE ORDER MARK}BARKOD_ARTIKLA,MPC\n2,3"},
    )
    # Trailing text makes the JSON malformed.
    add_page(
        3,
        0,
        json.dumps(make_listing("a.csv")) + " x",
        {"/tables/a.csv": make_api_csv(4)},
    )


def _add_index_sites(add_page):
    aliased_entry = {"url": "", "URL": None, "naziv": "b.csv", "name": "x.csv"}
    contents = {
        "/cjenici/a.CSV": _make_price_list(1),
        "/cjenici/b.csv": _make_price_list(2, ","),
        "/x.csv": "",
    }
    add_page(1, 0, ["//a.CSV", aliased_entry, "c.pdf", 7, ["d.csv"]], contents)
    # The index references a file on another site.
    add_page(2, 0, {"files": [{"URL": make_site_url("dravel") + "/cjenici/b.csv"}]})
    # Only yesterday's index is available.
    add_page(3, 1, ["a.csv"], {"/cjenici/a.csv": _make_price_list(3)})
    # A later timeout supersedes the successful fetch.
    add_page(4, 0, ["a.csv"], {"/cjenici/a.csv": _make_price_list(4)}, url="u")
    add_page(4, 0, ["a.csv"], url="u", http_status=None)


def _add_labelled_sites(add_page):
    yesterday_entry = {"label": "01042026", "path": "/a.csv"}
    today_entry = {"label": "x02042026", "path": "/b.csv"}
    unlabelled_entry = {"path": "/c.csv"}
    # Today's file fails to parse, which does not trigger a fallback.
    not_utf8 = _make_price_list("2č", "\t").encode("cp1250")
    add_page(
        1,
        0,
        [yesterday_entry, today_entry, unlabelled_entry],
        {"/a.csv": _make_price_list(1, "\t"), "/b.csv": not_utf8},
    )
    # Yesterday's file is listed twice on an old page, and has more semicolons than tabs.
    ambiguous_tsv = "\N{BYTE ORDER MARK};;;;" + _make_price_list(3, "\t")
    add_page(
        2,
        5,
        [yesterday_entry, unlabelled_entry] * 2,
        {"/a.csv": ambiguous_tsv, "/c.csv": _make_price_list(4, "\t")},
    )


def _add_paginated_sites(add_page):
    def make_links(*titles):
        return "".join(
            f'<a href="/cjenici/download?title={title}">' for title in titles
        )

    files = {
        f"/cjenici/download?title={name}.csv": _make_price_list(amount)
        for amount, name in enumerate("abd", 1)
    }
    # Page 1 was fetched twice, and page 3 has no download links, so page 4 is never reached.
    add_page(1, 0, make_links("stale.csv"), files, page_no=1, fetched_at=at(1))
    add_page(1, 0, make_links("b.csv", "a.csv") + "page=20", page_no=1)
    add_page(1, 0, make_links("a.csv", "x?title=c.CSV") + "page=3", page_no=2)
    add_page(1, 0, "page=4", page_no=3)
    add_page(1, 0, make_links("d.csv"), page_no=4)
    # Today's listing is missing page 1, and yesterday's is missing page 2.
    add_page(2, 0, make_links("a.csv") + "page=1", page_no=0)
    add_page(2, 0, make_links("a.csv"), files, page_no=2)
    add_page(2, 1, make_links("d.csv") + "page=2", files, page_no=1)
    add_page(2, 1, make_links("b.csv"), page_no=3)


def listed_sites():
    """Return the pages and files for chains that publish a file listing."""
    builder = _SiteBuilder()
    _add_api_sites(builder.of("cedrun", "api"))
    _add_index_sites(builder.of("dravel", "index"))
    _add_labelled_sites(builder.of("jantor", "labels"))
    _add_paginated_sites(builder.of("gorsin", "listing"))
    return builder.pages, builder.files


def shops():
    labels = ["Sv. Žulmin - Market - 1", "Sv. Žulmin - Market 2", "Morvica", ""]
    known_shops = [("norvat", label) for label in labels] + [("borvik", "Morvica")]
    return [
        {
            "shop_id": shop_id,
            "chain": chain,
            "site": make_site_url(chain),
            "shop_label": label,
        }
        for shop_id, (chain, label) in enumerate(known_shops)
    ]


def patterned_files():
    def make_download(month, city, day_month, content):
        name = f"Supermarket-{city}-{day_month}.2026-7.00h-C30.csv"
        url = f"{make_site_url('norvat')}/uploads/2026/{month}/{name}"
        return make_price_file(name, content, "norvat", url=url)

    ragged_csv = "Barcode,MPC,x\n 1 2 , -1.005 \n1,x,y,z\n1,nan\nnan,x\n3\n1,2"
    return [
        # This month's folder takes precedence over last month's.
        make_download("04", "Sv-Žulmin", "02.04", ragged_csv),
        make_download("03", "Sv-Žulmin", "02.04", "Barcode,MPC\n1,9"),
        make_download("03", "Sv-Žulmin", "01.04", "Barcode,MPC\n1,3"),
        # A decimal comma, a padded header and an unclosed quote each cause a file to be rejected.
        make_download("04", "Morvica", "31.03", 'Barcode,MPC\n1,4\n2,"4,5"'),
        make_download("04", "Morvica", "01.04", "Barcode, MPC\n1,5"),
        make_download("04", "Morvica", "02.04", 'Barcode,MPC\n1,6\n"2,6'),
    ]
