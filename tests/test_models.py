"""Check that the models beat their baselines on holdout data without target leakage."""

import random
from collections import Counter
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from shelfledger.jobs import learning
from shelfledger.models.categories import predicted_categories
from shelfledger.models.price_zones import find_optimal_splits
from shelfledger.models.sale_forecast import sale_forecasts
from shelfledger.models.substitutes import build_substitute_groups
from shelfledger.plans import catalogue, trends
from shelfledger.sources.tables import Tables
from tests.brute_force.values import group_rows
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql, table_rows
from tests.tables import day, create_df, line, price, product


def test_category_model_beats_majority_baseline_on_holdout(spark, data_dir, warehouse):
    products = Tables(spark, data_dir)["master_products"]
    predictions = learning.predict_categories(products, warehouse).collect()
    labels = {
        row["barcode"]: row["category"]
        for row in table_rows(data_dir, "master_products")
    }
    assert sorted(row.barcode for row in predictions) == sorted(labels)
    assert all(0 <= row.confidence <= 1 for row in predictions)

    holdout = [
        row for row in predictions if labels[row.barcode] and row.barcode[-1] in "05"
    ]
    assert holdout == [row for row in predictions if row.data_split == "holdout"]
    accuracy = fmean(row.predicted_category == labels[row.barcode] for row in holdout)
    baseline_accuracy = max(
        Counter(labels[row.barcode] for row in holdout).values()
    ) / len(holdout)
    assert accuracy >= baseline_accuracy + 0.3
    assert warehouse.read("category_accuracy").first().accuracy == pytest.approx(
        accuracy
    )


def test_category_predictions_ignore_holdout_labels_and_letter_case(spark):
    def predict(holdout_label, transform_name):
        names = {
            "1": "Jogurt voćni",
            "2": "Sok voćni",
            "5": "Jogurt",
            "7": "Sok",
            "8": "",
        }
        labels = {"1": "Mliječno", "2": "Pića", "5": holdout_label}
        rows = [
            product(
                barcode, transform_name(names[barcode]), category=labels.get(barcode)
            )
            for barcode in names
        ]
        return collect_sorted_rows(
            predicted_categories(create_df(spark, "master_products", rows))
        )

    baseline = predict("Mliječno", str)
    assert [category for _, _, category, _ in baseline[:4]] == ["Mliječno", "Pića"] * 2
    assert baseline[4][2] in ("Mliječno", "Pića")
    assert predict("Nepoznato", str.upper) == baseline


def test_category_predictions_are_null_without_training_data(spark):
    products = create_df(
        spark, "master_products", [product("1"), product("5", category="Pića")]
    )
    expected = [("1", "unlabelled", None, None), ("5", "holdout", None, None)]
    assert collect_sorted_rows(predicted_categories(products)) == expected


def test_sale_forecast_halves_brier_score_of_constant_baseline(
    spark, data_dir, warehouse
):
    prices = Tables(spark, data_dir)["store_prices"]
    forecasts = learning.forecast_sales(prices, warehouse, day(7)).collect()
    rows = table_rows(data_dir, "store_prices")
    training_labels = [
        bool(row["is_on_sale"]) for row in rows if row["price_date"] <= day(7)
    ]
    assert len(forecasts) == len(rows) - len(training_labels)

    brier_score = fmean((row.sale_probability - row.on_sale) ** 2 for row in forecasts)
    base_rate = fmean(training_labels)
    baseline_brier_score = fmean((base_rate - row.on_sale) ** 2 for row in forecasts)
    assert brier_score <= baseline_brier_score / 2
    report = warehouse.read("sale_forecast_errors").first()
    assert report[1:] == pytest.approx((brier_score, baseline_brier_score))


def test_sale_forecast_has_no_same_day_leakage(spark):
    def run_forecast(todays_flag):
        history = [
            price("1", "a", days_ago, 1, is_on_sale=days_ago % 5 < 2)
            for days_ago in range(1, 30)
        ]
        todays_prices = [
            price(barcode, "a", 0, 1, is_on_sale=todays_flag)
            for barcode in ("1", "new")
        ]
        forecast = sale_forecasts(
            create_df(spark, "store_prices", history + todays_prices), day(3)
        )
        return collect_sorted_rows(forecast.drop("on_sale"))

    on_sale_forecasts = run_forecast(True)
    assert on_sale_forecasts == run_forecast(None) and len(on_sale_forecasts) == 4
    assert all(0 <= probability <= 1 for *_, probability in on_sale_forecasts)


def test_sale_forecast_treats_null_sale_flag_as_false(spark):
    def run_forecast(no_sale_flag):
        history = [
            price("1", "a", days_ago, 1, is_on_sale=days_ago % 5 < 2 or no_sale_flag)
            for days_ago in range(30)
        ]
        return collect_sorted_rows(
            sale_forecasts(create_df(spark, "store_prices", history), day(6))
        )

    assert run_forecast(None) == run_forecast(False)


def _within_cluster_sse(*clusters):
    return sum(np.var(cluster) * len(cluster) for cluster in clusters if len(cluster))


def _min_within_cluster_sse(premiums):
    sorted_premiums = sorted(premiums)
    candidate_splits = combinations(range(len(sorted_premiums) + 1), 2)
    return min(
        _within_cluster_sse(*np.split(sorted_premiums, splits))
        for splits in candidate_splits
    )


@pytest.mark.parametrize("shops", [1, 2, 3, 4, 7, 40])
def test_zone_splits_are_optimal(shops):
    rng = random.Random(shops)
    premiums = np.sort(
        [rng.gauss(rng.choice([0, 0.02, 0.1]), 0.02) for _ in range(shops)]
    )
    zones = np.split(premiums, find_optimal_splits(np.ones(shops), premiums))
    assert _within_cluster_sse(*zones) == pytest.approx(
        _min_within_cluster_sse(premiums)
    )


def test_price_zones_have_exact_premiums_and_minimal_sse(spark, either_dir):
    shops = trends.shop_price_zones(spark, either_dir)
    assert_same_rows(shops.drop("zone"), run_sql(either_dir, trends.SHOP_PREMIUMS_SQL))
    for chain_shops in group_rows(shops.orderBy("premium").collect(), "chain").values():
        zone_ids = [shop.zone for shop in chain_shops]
        assert zone_ids == sorted(zone_ids) and set(zone_ids) in (
            {1},
            {1, 2},
            {1, 2, 3},
        )
        zones = [
            [shop.premium for shop in zone]
            for zone in group_rows(chain_shops, "zone").values()
        ]
        min_sse = _min_within_cluster_sse(shop.premium for shop in chain_shops)
        assert _within_cluster_sse(*zones) == pytest.approx(min_sse, abs=1e-8)


def test_substitutes_are_grouped_by_kind_and_size_ignoring_brand_and_flavour(spark):
    category_by_kind = {
        "Jogurt": "Mliječno",
        "Kefir": "Mliječno",
        "Šampon": "Njega",
        "Keksi": "Slatkiši",
    }
    product_rows = [
        product(
            f"{kind}-{brand}",
            f"{kind} jagoda {brand} 500g",
            brand=brand,
            category=category,
        )
        for kind, category in category_by_kind.items()
        for brand in ("Alfa", "Beta", "Gama")
    ]
    product_rows += [
        product("short", "JOG. DELTA 0,45 KG"),
        product("big", "Jogurt 2kg"),
        product("odd", ""),
    ]
    products = create_df(
        spark, "master_products", [row | {"unit": "kg"} for row in product_rows]
    )
    lines = [line("Jogurt-Alfa", "1", name=None), line("Jogurt-Beta", "1,5", name=None)]
    rows = build_substitute_groups(
        products, create_df(spark, "price_rows", lines)
    ).collect()

    groups = {
        frozenset(row.barcode for row in group)
        for group in group_rows(rows, "group_id").values()
    }
    assert {"Jogurt-Alfa", "Jogurt-Beta", "Jogurt-Gama", "short"} in groups
    assert {"Kefir-Alfa", "Kefir-Beta", "Kefir-Gama"} in groups
    assert {"big"} in groups and {"odd"} in groups and len(groups) == 6
    higher_priced = next(row for row in rows if row.barcode == "Jogurt-Beta")
    assert (
        higher_priced.unit_price,
        higher_priced.above_best,
        higher_priced.group_brands,
    ) == (3, 0.5, 3)


def test_most_products_are_assigned_a_kind_consistent_with_their_category(
    spark, data_dir
):
    labels = {
        row["barcode"]: row["category"]
        for row in table_rows(data_dir, "master_products")
    }
    rows = catalogue.comparable_product_groups(spark, data_dir).collect()
    assert sorted(row.barcode for row in rows) == sorted(labels)
    assert fmean(row.kind is not None for row in rows) > 0.9
    assert (
        fmean(
            row.category == labels[row.barcode] for row in rows if labels[row.barcode]
        )
        > 0.8
    )
