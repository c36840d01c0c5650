"""Exact set-similarity joins on names, using the Jaccard similarity of their words.

Names are deduplicated by word set (the `wording` column). Two word sets meet the threshold if and
only if they share a large enough subset. Short sets have few such subsets, so these serve as join
keys and every joined pair is a match: common words cannot inflate the join. Long sets have too
many subsets, so they are joined on their rarest words instead (prefix filtering, Chaudhuri et al.
2006) and then verified.

Exploding word sets into subsets or words multiplies the row count, but Spark keeps the original
size estimate and would broadcast the result. All joins on them therefore use sort-merge joins.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode, expr, get, split

from shelfledger.functions import typed_literal, named
from shelfledger.functions.barcodes import clean_barcode
from shelfledger.functions.text import clean_text, extract_distinct_words
from shelfledger.operators.cleaning import deduplicate_lines
from shelfledger.operators.picking import last_per_key
from shelfledger.operators.skew import salted_join
from shelfledger.storage.scratch import materialize

# Maximum number of words in a short word set. Longer sets use prefix filtering.
ORDINARY_WORDS = 10

# Caps the size of the word frequency broadcast. All other words are treated as equally rare,
# which affects performance but not results.
COMMON_WORDS = 100_000

# Expected join fan-out for a row with a hot key.
PARTNERS_PER_ROW = 200

# Target number of subsets each task generates and sorts when counting products per subset.
SUBSETS_PER_TASK = 1_000_000


def with_word_frequency(rows: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the `frequency` of each row's `word` in the postings."""
    common_words = (
        postings.groupBy("word")
        .agg(*named(frequency="count(*)"))
        .orderBy(desc("frequency"), "word")
        .limit(COMMON_WORDS)
    )
    return rows.join(broadcast(common_words), "word", "left").fillna({"frequency": 0})


def _with_sorted_words(rows: DataFrame) -> DataFrame:
    """Add `wording` (the name's sorted distinct words as a string) and `size` (its word count)."""
    return rows.withColumn("words", extract_distinct_words("name")).selectExpr(
        "* EXCEPT (words)", "array_join(words, ' ') AS wording", "size(words) AS size"
    )


def _ratio_at_least_sql(numerator: str, denominator: str, share: Fraction) -> str:
    return f"({numerator}) * {share.denominator} >= ({denominator}) * {share.numerator}"


def _generate_subsets(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode short word sets into each `subset` whose size (`shared`) can meet the threshold."""
    masks_by_size = [
        [mask for mask in range(1, 2**size) if mask.bit_count() >= threshold * size]
        for size in range(ORDINARY_WORDS + 1)
    ]
    word_exprs = (
        f"if(getbit(mask, {i}) = 1, get(words, {i}), NULL)"
        for i in range(ORDINARY_WORDS)
    )
    return (
        word_sets.withColumn("words", split("wording", " "))
        .withColumn(
            "mask",
            explode(get(typed_literal(masks_by_size, "array<array<int>>"), "size")),
        )
        .selectExpr(
            "* EXCEPT (words, mask)",
            "bit_count(mask) AS shared",
            f"concat_ws(' ', {', '.join(word_exprs)}) AS subset",
        )
    )


def _max_match_size_sql(threshold: Fraction) -> str:
    """Return SQL for the maximum size of a matching word set, given the overlap size `shared`."""
    return f"int(shared * {threshold.denominator} div {threshold.numerator}) + shared - size"


def _generate_repartitioned_subsets(
    word_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run `_generate_subsets` with partitions sized by subset count rather than input files."""
    default_parallelism = word_sets.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        _generate_subsets(word_sets, threshold).count() // SUBSETS_PER_TASK + 1
    )
    return _generate_subsets(
        word_sets.repartition(max(num_partitions, default_parallelism), "wording"),
        threshold,
    )


def _size_bucket_sql(size: str) -> str:
    """Return SQL for a size bucket, three per doubling. Short word sets get negative buckets."""
    return f"floor(3 * log2({size} / {ORDINARY_WORDS + 0.5}))"


def _find_long_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate (wording, other) pairs involving a long word set, possibly with duplicates.

    A similar pair joins on its rarest shared word. Its overlap is then bounded by `rest` on each
    side, which counts that word and the more frequent ones.
    """
    could_match_long = _ratio_at_least_sql("size", str(ORDINARY_WORDS + 1), threshold)
    # A short set must match a long one, so it needs more overlap than the threshold alone implies.
    min_union_size = (
        f"if(size > {ORDINARY_WORDS}, size, size + {ORDINARY_WORDS + 1} - rest)"
    )

    def build_postings(word_sets: DataFrame) -> DataFrame:
        explode_words_sql = "explode(split(wording, ' ')) AS word"
        return word_sets.filter(could_match_long).selectExpr(
            "wording", "size", explode_words_sql
        )

    def get_prefix_words(word_sets: DataFrame) -> DataFrame:
        word_rank = expr(
            "row_number() OVER (PARTITION BY wording ORDER BY frequency, word)"
        )
        return (
            with_word_frequency(build_postings(word_sets), build_postings(right))
            .withColumn("rest", col("size") - word_rank + 1)
            .filter(_ratio_at_least_sql("rest", min_union_size, threshold))
        )

    # The left side's size bucket is part of the join key. Replicate each right row to every
    # bucket it could match, restricting short word sets to the long buckets.
    min_match_size = (
        f"if(size > {ORDINARY_WORDS}, floor(size * {threshold}), {ORDINARY_WORDS + 1})"
    )
    max_match_size = f"ceil(size / ({threshold}))"
    left_prefixes = get_prefix_words(left).selectExpr(
        "*", f"{_size_bucket_sql('size')} AS size_class"
    )
    right_prefixes = get_prefix_words(right).selectExpr(
        "word",
        "wording AS other",
        "size AS other_size",
        "rest AS other_rest",
        f"explode(sequence({_size_bucket_sql(min_match_size)}, {_size_bucket_sql(max_match_size)})) AS size_class",
    )
    join_key = ["word", "size_class"]
    candidates = salted_join(
        left_prefixes,
        right_prefixes,
        join_key,
        ["wording"],
        fan_out=PARTNERS_PER_ROW,
        exploded=True,
    )
    max_overlap = "least(rest, other_rest)"
    return candidates.filter(
        _ratio_at_least_sql(
            max_overlap, f"size + other_size - {max_overlap}", threshold
        )
    )


def _find_long_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return similar (wording, other) pairs in which at least one word set is long."""
    overlap_sql = "size(array_intersect(split(wording, ' '), split(other, ' ')))"
    return (
        _find_long_candidate_pairs(left, right, threshold)
        .withColumn("shared", expr(overlap_sql))
        .filter(_ratio_at_least_sql("shared", "size + other_size - shared", threshold))
        .selectExpr(
            "wording", "other", "shared / (size + other_size - shared) AS similarity"
        )
        .distinct()
    )


def _find_short_similar_pairs(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar (wording, other) pair of short word sets once.

    The shorter side is exploded over the sizes a match can have, given their overlap.
    """
    subsets = _generate_subsets(word_sets, threshold)
    max_match_size = _max_match_size_sql(threshold)
    shorter = subsets.filter(f"{max_match_size} >= size").selectExpr(
        "*", f"explode(sequence(size, {max_match_size})) AS other_size"
    )
    other_subsets = subsets.selectExpr(
        "subset", "size AS other_size", "wording AS other"
    )
    join_key = ["subset", "other_size"]
    return (
        salted_join(
            shorter,
            other_subsets,
            join_key,
            ["wording"],
            fan_out=PARTNERS_PER_ROW,
            exploded=True,
        )
        .filter("size < other_size OR wording < other")
        .groupBy("wording", "other")
        .agg(*named(similarity="max(shared / (size + other_size - shared))"))
    )


def similar_products(
    products: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return all product pairs whose name similarity meets the threshold (no false negatives)."""
    product_word_sets = materialize(
        _with_sorted_words(products).select("barcode", "wording", "size")
    )
    word_sets = product_word_sets.filter("size > 0").groupBy("wording", "size").count()
    pairs = materialize(
        word_sets.filter("count > 1")
        .selectExpr("wording", "wording AS other", "1D AS similarity")
        .union(_find_short_similar_pairs(word_sets, threshold))
        .union(
            _find_long_similar_pairs(word_sets, word_sets, threshold).filter(
                "wording < other"
            )
        )
    )
    right_products = product_word_sets.selectExpr(
        "wording AS other", "barcode AS other_barcode"
    )
    left_products = product_word_sets.join(pairs, "wording")
    return (
        salted_join(
            left_products,
            right_products,
            ["other"],
            ["barcode"],
            fan_out=PARTNERS_PER_ROW,
        )
        .filter("wording != other OR barcode < other_barcode")
        .selectExpr(
            "least(barcode, other_barcode) AS barcode_a",
            "greatest(barcode, other_barcode) AS barcode_b",
            "similarity",
        )
    )


def best_matches(
    names: DataFrame, products: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return each `name` with its best product match, similarity and number of tied products.

    Products are pre-aggregated per subset, so names join to counts rather than individual products.
    At its highest similarity, a product shares exactly one subset with the name and counts once.
    """
    match_aggs = named(candidates="sum(candidates)", barcode="min(barcode)")
    tokenized_names = materialize(_with_sorted_words(names))
    query_word_sets = tokenized_names.select("wording", "size").distinct()
    product_word_sets = materialize(
        _with_sorted_words(products.selectExpr("barcode", "name", "1 AS candidates"))
        .groupBy("wording", "size")
        .agg(*match_aggs)
    )
    # Explode names over all possible match sizes so the counts can be joined without a reshuffle.
    join_key = ["subset", "other_size"]
    product_subsets = _generate_repartitioned_subsets(
        product_word_sets, threshold
    ).withColumnRenamed("size", "other_size")
    subset_counts = product_subsets.groupBy(*join_key).agg(*match_aggs)
    match_sizes = (
        f"sequence(shared, least({_max_match_size_sql(threshold)}, {ORDINARY_WORDS}))"
    )
    match_cols = ("wording", "similarity", "candidates", "barcode")
    short_matches = (
        _generate_subsets(query_word_sets, threshold)
        .withColumn("other_size", explode(expr(match_sizes)))
        .join(subset_counts.hint("merge"), join_key)
        .withColumn("similarity", expr("shared / (size + other_size - shared)"))
    )
    other_word_sets = product_word_sets.withColumnRenamed("wording", "other")
    long_matches = _find_long_similar_pairs(
        query_word_sets, product_word_sets, threshold
    ).join(other_word_sets, "other")
    matches = short_matches.select(*match_cols).union(long_matches.select(*match_cols))
    matches_by_similarity = matches.groupBy("wording", "similarity").agg(*match_aggs)
    top_matches = last_per_key(matches_by_similarity, ["wording"], ["similarity"])
    return salted_join(
        tokenized_names, top_matches, ["wording"], names.columns, "left"
    ).selectExpr(
        *names.columns, "barcode", "similarity", "coalesce(candidates, 0) AS candidates"
    )


def count_names_without_barcode(price_rows: DataFrame) -> DataFrame:
    """Count deduplicated lines without a usable barcode, grouped by cleaned name."""
    lines = deduplicate_lines(
        price_rows.filter(clean_barcode("barcode").isNull()), "name"
    )
    return (
        lines.groupBy(clean_text("name").alias("name"))
        .agg(*named(line_count="count(*)"))
        .filter("name IS NOT NULL")
    )
