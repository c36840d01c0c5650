"""Keyword search and pagination over the product table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, explode_outer

from shelfledger.functions import named
from shelfledger.functions.text import extract_distinct_words
from shelfledger.operators.picking import first_per_key
from shelfledger.operators.ranks import with_row_number
from shelfledger.operators.similarity import with_word_frequency
from shelfledger.operators.skew import salted_join

PAGE_SIZE = 500

# Expected join fan-out: the number of searches whose rarest word is the same common word.
SEARCHES_PER_WORD = 10


def match_searches_to_products(lookups: DataFrame, products: DataFrame) -> DataFrame:
    """Match each distinct search text to the products whose names contain all of its words.

    Each search is joined on its rarest word, so common words such as 'g' add no join cost unless
    the search contains nothing else.
    """
    searches = (
        lookups.filter("search_text IS NOT NULL")
        .groupBy("search_text")
        .agg(*named(searches="count(DISTINCT lookup_id)"))
        .withColumn("wanted", extract_distinct_words("search_text"))
    )
    postings = products.select(
        "barcode", "name", extract_distinct_words("name").alias("words")
    ).withColumn("word", explode_outer("words"))
    search_words = with_word_frequency(
        searches.withColumn("word", explode("wanted")), postings
    )
    rarest_words = first_per_key(search_words, ["search_text"], ["frequency", "word"])
    return (
        salted_join(
            postings, rarest_words, ["word"], ["barcode"], fan_out=SEARCHES_PER_WORD
        )
        .filter("size(array_except(wanted, words)) = 0")
        .select("search_text", "barcode", "name", "searches")
    )


def get_page(products: DataFrame, offset: int, limit: int = PAGE_SIZE) -> DataFrame:
    """Return one page in barcode order without a shuffle. For large offsets, use `paginate`."""
    return products.orderBy("barcode").offset(offset).limit(limit)


def paginate(products: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each product a page offset and a position within that page, in barcode order."""
    numbered = with_row_number(
        products.select("barcode", "name", "category"), "barcode", "number"
    )
    return numbered.selectExpr(
        "barcode",
        f"number - number % {page_size} AS page_offset",
        f"int(number % {page_size}) AS place_in_page",
        "name",
        "category",
    )
