"""Extract shop locations from each site's price page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
)

from shelfledger.discovery.pages import current_pages
from shelfledger.functions import markup, named
from shelfledger.functions.text import trim_whitespace
from shelfledger.operators.picking import filter_without_pushdown

# The location menu's `name` attribute and the text of its placeholder option.
MENU_NAME = "lokacija"
MENU_PLACEHOLDER = "Odaberi lokaciju"

# Scripts containing one of these keywords are searched for string literals that mention one of the
# cities. A literal counts as an address if it also contains one of the address words.
SCRIPT_KEYWORDS = ("location", "cjenik")
CITIES = ("Brelgrad", "Morvica", "Tesnovar", "Žulmin")
ADDRESS_WORDS = ("Supermarket", "Trg")
MIN_ADDRESS_LENGTH = 6


def _build_alternation_pattern(words: tuple[str, ...]) -> str:
    return "|".join(rf"\Q{word}\E" for word in words)


def extract_location_options(site_pages: DataFrame) -> DataFrame:
    """Extract each current price page's location options, excluding blanks and the placeholder."""
    return extract_menu_locations(current_pages(site_pages, "main"))


def extract_menu_locations(pages: DataFrame) -> DataFrame:
    """Like `extract_location_options`, for input already filtered to current pages."""
    location_menus = F.filter(
        markup.menus("body"),
        lambda menu: markup.extract_attribute(menu, "name") == MENU_NAME,
    )
    options = pages.filter("kind = 'main'").select(
        "fetch_id",
        "site",
        posexplode(markup.options(get(location_menus, 0))).alias("place", "option"),
    )
    locations = options.select(
        "fetch_id",
        *named(option_no="place + 1"),
        "site",
        trim_whitespace(markup.decode_html_entities(markup.strip_tags("option"))).alias(
            "location_name"
        ),
        markup.decode_html_entities(markup.extract_attribute("option", "value")).alias(
            "option_value"
        ),
    )
    return filter_without_pushdown(
        locations, f"location_name NOT IN ('', '{MENU_PLACEHOLDER}')"
    )


def extract_script_locations(
    site_pages: DataFrame, cities: tuple[str, ...] = CITIES
) -> DataFrame:
    """Extract distinct shop addresses from each price page's inline scripts."""
    city_literal_pattern = (
        rf"""["']([^"']+?(?:{_build_alternation_pattern(cities)})[^"']*?)["']"""
    )
    page_keys = ("fetch_id", "site")
    location = col("location")
    return (
        current_pages(site_pages, "main")
        .select(
            *page_keys, explode(markup.extract_inline_scripts("body")).alias("script")
        )
        .filter(
            col("script").rlike(f"(?i){_build_alternation_pattern(SCRIPT_KEYWORDS)}")
        )
        .select(
            *page_keys,
            regexp_extract_all("script", lit(city_literal_pattern), 1).alias("texts"),
        )
        .selectExpr(*page_keys, "explode(texts) AS location")
        .filter(
            (length(location) >= MIN_ADDRESS_LENGTH)
            & location.rlike(_build_alternation_pattern(ADDRESS_WORDS))
        )
        .distinct()
    )
