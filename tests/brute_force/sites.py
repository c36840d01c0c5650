"""Reference implementations of the site page queries, using standard library parsers."""

import json
import re
from collections import Counter, deque
from datetime import date, timedelta
from html.parser import HTMLParser
from urllib.parse import quote
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force import values
from tests.brute_force.files import get_chains_with_loaders
from tests.comparing import table_rows

TODAY = date(2026, 4, 2)


def current_pages(data_dir, kind):
    latest = values.get_latest_records(
        table_rows(data_dir, "site_pages"), ["url"], "fetched_at", "fetch_id"
    )
    valid_pages = [
        page for page in latest if page["http_status"] == 200 and page["kind"] == kind
    ]
    return [page | {"body": page["body"] or ""} for page in valid_pages]


def manifest_entries(data_dir, kind):
    """Yield one row per manifest entry: the page's columns plus `file_url` and `label`."""
    keys = {
        "api": ["fileName"],
        "index": ["url", "URL", "naziv", "name"],
        "labels": ["path"],
    }[kind]
    for page in current_pages(data_dir, kind):
        try:
            body = json.loads(page["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            body = body.get({"api": "hydra:member", "index": "files"}.get(kind))
        elif kind == "api":
            continue
        for entry in body if isinstance(body, list) else []:
            entry = entry if isinstance(entry, dict) else {"url": entry}
            link = str(next(filter(None, map(entry.get, keys)), ""))
            site = page["site"]
            url = {
                "api": f"{site}/tables/{quote(link)}",
                "index": (
                    link
                    if link.startswith("http")
                    else f"{site}/cjenici/{link.lstrip('/')}"
                ),
                "labels": site + link,
            }[kind]
            if link and (kind != "index" or link[-4:].lower() == ".csv"):
                yield page | {"file_url": url, "label": entry.get("label") or ""}


def collect_listed_links(data_dir):
    fetched_pages = current_pages(data_dir, "listing")
    listings = values.get_latest_records(
        fetched_pages, ["site", "asked_date", "page_no"], "fetched_at", "fetch_id"
    )
    for pages in values.group_rows(listings, "site", "asked_date").values():
        pages_by_number = {page["page_no"]: page for page in pages}
        page = pages_by_number.get(1)
        while page:
            links = re.findall(r'href="(/cjenici/download\?title=[^"]+)"', page["body"])
            yield from (page | {"file_url": page["site"] + link} for link in links)
            next_page_no = page["page_no"] + 1
            page = (
                links
                and f"page={next_page_no}" in page["body"]
                and pages_by_number.get(next_page_no)
            )


def find_patterned_urls(data_dir):
    """Return (chain, site, day, url) for landed files that match a shop's file name pattern."""
    landed_urls = {file["url"] for file in table_rows(data_dir, "price_files")}
    matches = set()
    for shop in table_rows(data_dir, "shops"):
        if shop["chain"] in get_chains_with_loaders(data_dir, "pattern_csv"):
            city = shop["shop_label"].partition(" - ")[0].replace(" ", "-")
            slug = "".join(c for c in city if c.isalnum() or c in "_-")
            for day in (TODAY - timedelta(days=days_ago) for days_ago in range(3)):
                name = f"Supermarket-{slug}-{day:%d.%m.%Y}-7.00h-C30.csv"
                urls = [
                    f"{shop['site']}/uploads/2026/{month}/{name}"
                    for month in ("04", "03")
                ]
                if url := next((url for url in urls if url in landed_urls), None):
                    matches.add((shop["chain"], shop["site"], day, url))
    return matches


def _parse_sitemaps(data_dir):
    for page in current_pages(data_dir, "sitemap"):
        try:
            locs = minidom.parseString(page["body"]).getElementsByTagNameNS("*", "loc")
        except ExpatError:
            continue
        if "xml" in (page["content_type"] or ""):
            texts = ["".join(node.data for node in loc.childNodes) for loc in locs]
            parents = [loc.parentNode.localName for loc in locs]
            yield page, list(
                zip((text.strip(values.SPACES) for text in texts), parents)
            )


def sitemap_csv_links(data_dir):
    for page, locs in _parse_sitemaps(data_dir):
        for loc_no, (url, _) in enumerate(locs, 1):
            if ".csv" in url:
                yield {
                    "fetch_id": page["fetch_id"],
                    "loc_no": loc_no,
                    "site": page["site"],
                    "file_url": url,
                }


def sitemap_crawl(data_dir):
    sitemaps = {page["url"]: locs for page, locs in _parse_sitemaps(data_dir)}
    queue = deque(
        (page["site"], url.strip(values.SPACES), 1)
        for page in current_pages(data_dir, "robots")
        for url in re.findall(r"(?i)sitemap:\s*(.+)", page["body"])
    )
    seen = set()
    while queue:
        site, url, depth = queue.popleft()
        if (site, url) not in seen:
            seen.add((site, url))
            locs = sitemaps.get(url, [])
            queue += [
                (site, text, depth + 1)
                for text, parent in locs
                if text and parent == "sitemap"
            ]
            csv_link_count = sum(".csv" in text for text, _ in locs)
            yield {
                "site": site,
                "sitemap_url": url,
                "depth": depth,
                "readable": url in sitemaps,
                "csv_links": csv_link_count,
            }


class _PricePageParser(HTMLParser):
    def __init__(self, body):
        super().__init__()
        self.menus, self.scripts = [], []
        self._menu = self._open = None
        self.feed(body)
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if tag == "select":
            self._menu = []
            if attributes.get("name") == "lokacija":
                self.menus.append(self._menu)
        elif tag == "option" and self._menu is not None:
            self._open = {"text": "", "value": attributes.get("value") or ""}
            self._menu.append(self._open)
        elif tag == "script":
            self._open = {"text": ""}
            self.scripts.append(self._open)

    def handle_endtag(self, tag):
        if tag in ("option", "optgroup", "select", "script"):
            self._open = None
        if tag == "select":
            self._menu = None

    def handle_data(self, data):
        if self._open:
            self._open["text"] += data


def location_options(data_dir):
    for page in current_pages(data_dir, "main"):
        for menu in _PricePageParser(page["body"]).menus[:1]:
            for option_no, option in enumerate(menu, 1):
                name = values.text(option["text"])
                if name not in (None, "Odaberi lokaciju"):
                    entry = {
                        "option_no": option_no,
                        "location_name": name,
                        "option_value": option["value"],
                    }
                    yield entry | {"fetch_id": page["fetch_id"], "site": page["site"]}


def script_locations(data_dir):
    location_pattern = (
        r"""["']([^"']+?(?:Brelgrad|Morvica|Tesnovar|Žulmin)[^"']*?)["']"""
    )
    for page in current_pages(data_dir, "main"):
        scripts = [script["text"] for script in _PricePageParser(page["body"]).scripts]
        relevant_scripts = [
            script for script in scripts if re.search("location|cjenik", script.lower())
        ]
        for text in {
            text
            for script in relevant_scripts
            for text in re.findall(location_pattern, script)
        }:
            if len(text) > 5 and re.search("Supermarket|Trg", text):
                yield {
                    "fetch_id": page["fetch_id"],
                    "site": page["site"],
                    "location": text,
                }


def site_discovery_scan(data_dir):
    counts = Counter(
        (row["site"], "location", row["location_name"])
        for row in location_options(data_dir)
    )
    counts.update(
        (row["site"], "csv_file", row["file_url"])
        for row in sitemap_csv_links(data_dir)
    )
    counts.update(
        {(site, "csv_file", url) for _, site, _, url in find_patterned_urls(data_dir)}
    )
    folders = current_pages(data_dir, "folder")
    counts.update((page["site"], "upload_folder", page["url"]) for page in folders)
    for page in current_pages(data_dir, "main") + folders:
        for link in re.findall(r'href="([^"]+\.csv)"', page["body"]):
            base_url = "" if link.startswith("http") else page["site"]
            prefix = page["url"] if page["kind"] == "folder" else base_url
            counts[page["site"], "csv_file", prefix + link] += 1
    for (site, finding, value), count in counts.items():
        yield {"site": site, "finding": finding, "found_value": value, "times": count}


def discovery_summary(data_dir):
    findings = values.group_rows(site_discovery_scan(data_dir), "site", "finding")
    for (site, finding), rows in findings.items():
        counts = {"found": sum(row["times"] for row in rows), "different": len(rows)}
        yield {"site": site, "finding": finding, **counts}
