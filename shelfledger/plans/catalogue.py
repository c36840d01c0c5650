"""Product catalogue queries: search, matching, grouping and classification."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs.learning import predict_categories
from shelfledger.models.substitutes import build_substitute_groups
from shelfledger.operators import families, search, similarity
from shelfledger.plans import sql_parts as sql
from shelfledger.sources.archives import read_archive_lines, select_file_lines
from shelfledger.sources.tables import Tables
from shelfledger.storage.warehouse import Warehouse

_PRODUCT_WORDS_SQL = f"""product_words AS (
    SELECT barcode, name, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, {sql.words("name")} AS words FROM master_products)
)"""


def product_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shoppers' text searches to products on whole words, without stemming.

    Returns one row per search text and matching product, with the number of `searches` for that
    text. Matching ignores case, punctuation and word order, but is accent-sensitive.
    """
    tables = Tables(spark, data_dir)
    return search.match_searches_to_products(
        tables["app_lookups"], tables["master_products"]
    )


PRODUCT_NAME_SEARCH_SQL = f"""WITH {_PRODUCT_WORDS_SQL}, asked AS (
    SELECT search_text, count(DISTINCT lookup_id) AS searches, {sql.words("search_text")} AS words
    FROM app_lookups GROUP BY search_text
)
SELECT search_text, barcode, name, searches
FROM (SELECT *, unnest(words) AS word FROM asked) JOIN product_words USING (word)
GROUP BY search_text, barcode, name, searches, words HAVING count(*) = len(words)"""


def product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the product table into stable pages of 500 rows.

    Intended for clients using offset/limit pagination. Pages are ordered by barcode, so they never
    overlap or skip a product.
    """
    return search.paginate(Tables(spark, data_dir)["master_products"])


PRODUCT_PAGES_SQL = """
SELECT barcode, n // 500 * 500 AS page_offset, (n % 500)::INT AS place_in_page, name, category
FROM (SELECT *, row_number() OVER (ORDER BY barcode) - 1 AS n FROM master_products)"""


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product pairs whose names have a word-level Jaccard similarity of at least 0.8.

    These are often the same product under two barcodes. Each pair appears once, with the smaller
    barcode first.
    """
    return similarity.similar_products(Tables(spark, data_dir)["master_products"])


SIMILAR_PRODUCT_NAMES_SQL = f"""WITH {_PRODUCT_WORDS_SQL}
SELECT a.barcode AS barcode_a, b.barcode AS barcode_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM product_words a JOIN product_words b ON a.word = b.word AND a.barcode < b.barcode
GROUP BY a.barcode, b.barcode, a.size, b.size HAVING similarity >= 0.8"""


def unbarcoded_line_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names on lines without a barcode to the most similar master product.

    These lines would otherwise be dropped. A match requires a Jaccard similarity of at least 0.6.
    `candidates` is the number of products tied for the best match, or 0 for an unmatched name.
    """
    tables = Tables(spark, data_dir)
    names = similarity.count_names_without_barcode(tables["price_rows"])
    return similarity.best_matches(names, tables["master_products"])


UNBARCODED_LINE_MATCHING_SQL = f"""{sql.WITH_LINES}, {_PRODUCT_WORDS_SQL}, names AS (
    SELECT name, count(*) AS line_count, {sql.words("name")} AS words
    FROM lines WHERE barcode IS NULL AND name IS NOT NULL GROUP BY name
), best AS (
    SELECT n.name, barcode, count(*) / (len(words) + size - count(*)) AS similarity
    FROM (SELECT *, unnest(words) AS word FROM names) n JOIN product_words USING (word)
    GROUP BY n.name, words, barcode, size HAVING similarity >= 0.6
    QUALIFY similarity = max(similarity) OVER (PARTITION BY n.name)
)
SELECT name, line_count, min(barcode) AS barcode, similarity, count(barcode) AS candidates
FROM names LEFT JOIN best USING (name) GROUP BY name, line_count, similarity"""


def barcode_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group barcodes into product families, linked by the chains' product IDs across archives.

    A family is identified by its smallest barcode and preserves price history across barcode
    changes. The in-store code is excluded because it would link all loose goods together.
    """
    lines = read_archive_lines(
        Tables(spark, data_dir)["master_archives"], ("products.csv",)
    )
    return families.barcode_families(select_file_lines(lines, "products.csv"))


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category, training on the names and brands of labelled products.

    This fills in missing categories, which exclude products from category comparisons.
    `data_split` indicates whether a product was in the training set, in the test set or unlabelled.
    """
    return predict_categories(
        Tables(spark, data_dir)["master_products"], Warehouse.scratch(spark)
    )


def comparable_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a group of cross-brand substitutes, compared by unit price.

    Private-label barcodes are unique to one chain, so this is the only way to compare their
    prices. Products are grouped by learned product type, category, unit and size bucket.
    """
    tables = Tables(spark, data_dir)
    return build_substitute_groups(tables["master_products"], tables["price_rows"])
