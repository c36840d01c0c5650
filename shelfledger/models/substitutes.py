"""Group substitute products across brands and barcodes.

The product type (`kind`) is learnt from product names. A type word such as 'jogurt' is used by many
brands in few categories, whereas a flavour appears across all categories and a brand name is used
by only one brand. Products are substitutes if they share a type, category and unit and have a
similar pack size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, lower, regexp_extract_all, when

from shelfledger.functions import named
from shelfledger.functions.barcodes import clean_barcode
from shelfledger.functions.prices import AMOUNT
from shelfledger.functions.text import clean_text, strip_accents
from shelfledger.operators.cleaning import TEXT_FIELDS, observations
from shelfledger.operators.offers import BASE_UNITS
from shelfledger.operators.pack_sizes import with_pack_size
from shelfledger.operators.picking import last_per_key
from shelfledger.operators.ranks import build_histogram, median_sql
from shelfledger.operators.skew import salted_join
from shelfledger.settings import IN_STORE_BARCODE
from shelfledger.storage.scratch import materialize, staging

# Thresholds for a product type word: the number of brands that use it, and the information it
# gives about the category, in nats.
MIN_BRANDS = 2
MIN_INFORMATION = 0.3

# A category with less than this share of a product type's brands is treated as mislabelled.
MIN_CATEGORY_SHARE = 0.2

# Chains abbreviate words to this many letters followed by a dot.
ABBREVIATION_LENGTH = 3

# Matches words of three or more letters with an optional trailing dot, except units after a number.
_WORD_PATTERN = r"(?<![\p{L}0-9])(?<![0-9] )\p{L}{3,}+\.?"

GROUP = ["kind", "category", "unit", "size_class"]

_IS_NOT_IN_STORE_BARCODE = f"barcode != '{IN_STORE_BARCODE}'"


def _union_descriptions(products: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Union each barcode's stored description with the distinct ones that chains publish."""
    stored = products.withColumn("quantity", expr("string(quantity)"))
    published = (
        price_rows.select("barcode", *TEXT_FIELDS)
        .distinct()
        .withColumn("barcode", clean_barcode("barcode"))
        .filter(_IS_NOT_IN_STORE_BARCODE)
    )
    descriptions = stored.selectExpr(
        "barcode", *TEXT_FIELDS, "true AS is_stored"
    ).union(published.selectExpr("*", "false"))
    unit = lower(clean_text("unit"))
    return with_pack_size(descriptions).select(
        "barcode",
        regexp_extract_all(strip_accents("name"), lit(_WORD_PATTERN), 0).alias("words"),
        strip_accents(clean_text("brand")).alias("brand"),
        clean_text("category").alias("category"),
        when(unit.isin(*BASE_UNITS), unit).alias("unit"),
        *named(pack_size="if(pack_size > 0, pack_size, NULL)"),
        "is_stored",
    )


def _build_product_profiles(descriptions: DataFrame) -> DataFrame:
    """Return each barcode's stored attributes, filling nulls from the published descriptions."""
    aggregations = {
        name: f"max_by({name}, struct(is_stored, {name})) FILTER (WHERE {name} IS NOT NULL)"
        for name in ("brand", "category", "unit", "pack_size")
    }
    return descriptions.groupBy("barcode").agg(*named(**aggregations))


def find_product_type_words(product_words: DataFrame) -> DataFrame:
    """Return the product type words with their valid categories and `information` scores.

    Counts brands rather than products, so one brand's large range cannot make a word qualify.
    """
    usage = (
        product_words.filter(
            "category IS NOT NULL AND word != brand AND word NOT LIKE '%.'"
        )
        .select("word", "category", "brand")
        .distinct()
    )
    overall_share_sql = f"count(*) / {max(usage.count(), 1)}"
    category_shares = usage.groupBy("category").agg(
        *named(overall_share=overall_share_sql)
    )
    brand_counts = usage.groupBy("word").agg(*named(users="count(DISTINCT brand)"))
    # KL divergence from the overall category distribution, discounted for words with few brands.
    divergence_sql = "sum(share * ln(share / overall_share)) OVER (PARTITION BY word)"
    return (
        usage.groupBy("word", "category")
        .agg(*named(brands="count(*)"))
        .join(category_shares, "category")
        .join(brand_counts.filter(f"users >= {MIN_BRANDS}"), "word")
        .withColumn("share", expr("brands / sum(brands) OVER (PARTITION BY word)"))
        .withColumn(
            "information", expr(f"round({divergence_sql} * users / (users + 2), 9)")
        )
        .filter(f"information >= {MIN_INFORMATION} AND share >= {MIN_CATEGORY_SHARE}")
        .selectExpr(
            "word AS kind", "category AS kind_category", "information", "brands"
        )
    )


def _assign_product_types(product_words: DataFrame, type_words: DataFrame) -> DataFrame:
    """Select each product's most informative type word, favouring exact and category matches."""
    abbreviation_sql = f"left(kind, {ABBREVIATION_LENGTH}) || '.'"
    spellings = expr(
        f"explode(array_distinct(array(kind, kind || '.', {abbreviation_sql})))"
    )
    type_variants = type_words.withColumn("word", spellings)
    matches = salted_join(
        product_words, type_variants, ["word"], ["barcode"]
    ).selectExpr(
        "barcode",
        "kind",
        "kind_category AS category",
        "information + if(category = kind_category, 1, 0) + if(word = kind, 0.5, 0) AS fit",
        "brands",
    )
    best_matches = last_per_key(
        matches, ["barcode"], ["fit", "brands", "kind", "category"]
    )
    return best_matches.drop("fit", "brands")


def _compute_median_prices(price_rows: DataFrame) -> DataFrame:
    """Return the median of each barcode's positive published prices."""
    prices = observations(price_rows).filter(
        f"current_price > 0 AND {_IS_NOT_IN_STORE_BARCODE}"
    )
    histogram = build_histogram(prices, ["barcode"], "current_price")
    return histogram.groupBy("barcode").agg(*named(price=median_sql("current_price")))


def build_substitute_groups(products: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Assign every stored product to a substitute group and compare unit prices within the group.

    `size_class` is the pack size rounded to a power of two. A product of unknown type forms its
    own group. `unit_price` is the median published price per kilogram, litre or piece, and
    `above_best` is its relative premium over the group's lowest unit price.
    """
    with staging(products.sparkSession) as stage:
        descriptions = stage(_union_descriptions(products, price_rows))
        profiles = stage(_build_product_profiles(descriptions))
        words = descriptions.selectExpr("barcode", "explode(words) AS word").distinct()
        product_words = stage(words.join(profiles.drop("unit", "pack_size"), "barcode"))
        product_types = _assign_product_types(
            product_words, stage(find_product_type_words(product_words))
        )
        group_id_sql = (
            f"if(kind IS NULL, barcode, concat_ws(' | ', {', '.join(GROUP)}))"
        )
        members = materialize(
            products.select("barcode", "name")
            .join(profiles.drop("category"), "barcode")
            .join(product_types, "barcode", "left")
            .join(_compute_median_prices(price_rows), "barcode", "left")
            .withColumn("size_class", expr("pow(2, round(log2(pack_size)))"))
            .withColumn("unit_price", expr(f"try_cast(price / pack_size AS {AMOUNT})"))
            .withColumn("group_id", expr(group_id_sql))
        )
    group_stats = members.groupBy("group_id").agg(
        *named(
            group_products="count(*)",
            group_brands="count(DISTINCT brand)",
            best="min(unit_price)",
        )
    )
    return salted_join(members, group_stats, ["group_id"], ["barcode"]).selectExpr(
        "barcode",
        "name",
        "group_id",
        *GROUP,
        "group_products",
        "group_brands",
        "unit_price",
        "try_divide(double(unit_price), double(best)) - 1 AS above_best",
    )
