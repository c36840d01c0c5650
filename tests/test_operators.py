"""Test the more complex operators against brute-force references on random input."""

import random
import re
from fractions import Fraction
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfledger.functions import named
from shelfledger.operators import graphs, ranks, search, similarity
from shelfledger.storage.scratch import staging
from tests.comparing import collect_sorted_rows
from tests.queries import assert_matches_reference
from tests.tables import at, create_df, make_lookup, price, product


@pytest.fixture
def dice():
    return random.Random(11)


def _generate_names(rng, count):
    """Generate names of 0 to 14 words from a small vocabulary, so even long names are often similar."""
    return [set(rng.sample("abcdefghijklmn", rng.randint(0, 14))) for _ in range(count)]


def _create_products_df(spark, names):
    rows = [product(f"{index:03}", " ".join(name)) for index, name in enumerate(names)]
    return create_df(spark, "master_products", rows)


def _jaccard_similarity(a, b):
    return Fraction(len(a & b), len(a | b) or 1)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_products_finds_all_pairs_meeting_threshold(spark, dice, threshold):
    names = _generate_names(dice, 120)
    assert collect_sorted_rows(
        similarity.similar_products(_create_products_df(spark, names), threshold)
    ) == [
        (f"{i:03}", f"{j:03}", float(_jaccard_similarity(a, b)))
        for (i, a), (j, b) in combinations(enumerate(names), 2)
        if _jaccard_similarity(a, b) >= threshold
    ]


def test_best_matches_count_each_product_once(spark, dice):
    product_names = _generate_names(dice, 80)
    query_names = _generate_names(dice, 80)
    expected = []
    for index, name in enumerate(query_names):
        scores = [_jaccard_similarity(name, candidate) for candidate in product_names]
        best_score = max(scores)
        match = (
            f"{scores.index(best_score):03}",
            float(best_score),
            scores.count(best_score),
        )
        expected.append(
            (index, *(match if best_score >= Fraction(3, 5) else (None, None, 0)))
        )
    names_df = create_df(
        spark, "number int, name string", list(enumerate(map(" ".join, query_names)))
    )
    matches_df = similarity.best_matches(
        names_df, _create_products_df(spark, product_names)
    )
    assert collect_sorted_rows(matches_df.drop("name")) == expected


@pytest.mark.parametrize("operator", ["best_matches", "similar_products"])
def test_subsets_and_rarest_words_are_never_broadcast(
    spark, dice, monkeypatch, capsys, operator
):
    monkeypatch.setattr(similarity, "materialize", lambda df: df)
    with staging(spark) as stage:
        products = stage(_create_products_df(spark, _generate_names(dice, 40)))
        leading_args = [products.select("name")] if operator == "best_matches" else []
        result = getattr(similarity, operator)(*leading_args, products)
        assert result.collect()
        result.explain()
    # Check inner joins only: outer joins on these keys just look up the bounded list of hot keys.
    joins = re.findall(
        r"(\w+Join) \[[^\]]*(subset|size_class)#.*, Inner", capsys.readouterr().out
    )
    assert set(joins) == {("SortMergeJoin", "subset"), ("SortMergeJoin", "size_class")}


def test_partition_count_scales_with_subset_count(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SUBSETS_PER_TASK", 1_000)
    names_df = spark.range(1_000, numPartitions=1).selectExpr(
        "concat(id, ' a b c d') AS wording", "5 AS size"
    )
    subsets_df = similarity._generate_repartitioned_subsets(names_df, Fraction(3, 5))
    partition_sizes = [
        count for _, count in subsets_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) < 2_000


def test_long_name_candidates_exclude_pairs_sharing_only_common_words(spark):
    def create_names_df(common_words):
        return spark.range(50).selectExpr(
            f"concat(id, ' {' '.join(common_words)}') AS wording",
            f"{len(common_words) + 1} AS size",
        )

    candidates_df = similarity._find_long_candidate_pairs(
        create_names_df("abcdef"), create_names_df("abcdefghij"), Fraction(3, 5)
    )
    assert sorted(
        map(tuple, candidates_df.select("wording", "other").collect())
    ) == sorted(
        (f"{index} a b c d e f", f"{index} a b c d e f g h i j") for index in range(50)
    )


def test_connected_components(spark, dice):
    path = dice.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *(tuple(dice.choices(range(100, 300), k=2)) for _ in range(120)),
    ]
    roots = list(range(300))
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    with staging(spark) as stage:
        actual = collect_sorted_rows(
            graphs.find_connected_components(
                create_df(spark, "a int, b int", edges), stage
            )
        )
    assert actual == [(node, root) for node, root in enumerate(roots) if node != root]


@pytest.mark.parametrize("block", [None, "value div 7"])
def test_medians_from_histograms(spark, dice, block):
    groups = {size: dice.choices(range(30), k=size) for size in range(1, 40)}
    df = create_df(
        spark, "size int, value int", [(n, v) for n in groups for v in groups[n]]
    )
    histogram = ranks.build_histogram(df, ["size"], "value", block)
    medians = histogram.groupBy("size").agg(*named(median=ranks.median_sql("value")))
    assert collect_sorted_rows(medians) == [
        (size, median(values)) for size, values in groups.items()
    ]


def test_pagination_has_no_overlaps_or_gaps(spark, spark_settings, dice):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    barcodes = [str(number) for number in dice.sample(range(10_000), 95)]
    products = create_df(spark, "master_products", list(map(product, barcodes)))
    assert collect_sorted_rows(
        search.paginate(products, 10), "barcode", "page_offset", "place_in_page"
    ) == [
        (barcode, index - index % 10, index % 10)
        for index, barcode in enumerate(sorted(barcodes))
    ]
    last_page = search.get_page(products, 90, 10).collect()
    assert [row.barcode for row in last_page] == sorted(barcodes)[90:]


def test_staple_optimization_finds_cheapest_store_for_every_basket(spark, landed, dice):
    offers = [
        price(str(barcode), store, days_ago, dice.choice([0, 1, 1, 2, 3]))
        for barcode in range(12)
        for days_ago in (0, 1)
        for store in dice.sample("abcdef", dice.randint(0, 6))
    ]
    scans = [
        make_lookup(
            visit,
            barcode=str(dice.randrange(14)),
            asked_at=at(dice.choice([0, 0, 0, 1, 2])),
        )
        for visit in range(200)
        for _ in range(dice.randint(1, 5))
    ]
    tables = landed(store_prices=offers, app_lookups=scans)
    assert_matches_reference(spark, tables.folder, "basket_cheapest_store")
