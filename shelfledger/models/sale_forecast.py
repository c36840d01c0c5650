"""Forecast the probability that a product is on sale at a store from its sale history.

Promotions last several days and change on fixed weekdays, so rows are bucketed into cells by their
series' last known state, the weekday, the days since that state, and the historical sale rate. The
forecast is the cell's sale rate in training, smoothed towards that of its coarser parent cell.
"""

from collections import Counter
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.functions import named
from shelfledger.operators.rollup import PRICE_KEY

_PRIOR_DAYS_WINDOW = """OVER (PARTITION BY barcode, store ORDER BY price_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

# Feature name -> (SQL expression, cardinality), ordered from coarse to fine. Values start at 0.
FEATURES = {
    "state": ("coalesce(last_known % 2, 2)", 3),
    "weekday": ("weekday(price_date)", 7),
    "gap": ("least(unix_date(price_date) - shiftright(last_known, 1), 7) - 1", 7),
    "habit": ("coalesce(int(ceil(past_share * 3)), 0)", 4),
}

# Smoothing strength: the weight of the parent cell's forecast, in training rows.
PRIOR_WEIGHT = 20


def _with_features(prices: DataFrame) -> DataFrame:
    # Pack the date and the sale flag into one integer, so that max() finds the latest flag.
    history = named(
        last_known=f"max(unix_date(price_date) * 2 + int(on_sale)) {_PRIOR_DAYS_WINDOW}",
        past_share=f"avg(int(on_sale)) {_PRIOR_DAYS_WINDOW}",
    )
    features = named(
        **{name: f"pmod({sql}, {size})" for name, (sql, size) in FEATURES.items()}
    )
    flags = prices.select(*PRICE_KEY, *named(on_sale="coalesce(is_on_sale, false)"))
    return flags.select("*", *history).select(*PRICE_KEY, "on_sale", *features)


def _fit_cell_forecasts(training_data: DataFrame) -> list[float]:
    """Return each cell's forecast in index order. There are 588 cells regardless of data size."""
    row_counts, sale_counts = Counter(), Counter()
    counts = training_data.groupBy(*FEATURES).agg(
        *named(rows="count(*)", sales="count_if(on_sale)")
    )
    for *cell, row_count, sale_count in counts.collect():
        for depth in range(len(cell) + 1):
            row_counts[tuple(cell[:depth])] += row_count
            sale_counts[tuple(cell[:depth])] += sale_count

    def forecast(cell: tuple[int, ...]) -> float:
        prior = forecast(cell[:-1]) if cell else 0.5
        return (sale_counts[cell] + PRIOR_WEIGHT * prior) / (
            row_counts[cell] + PRIOR_WEIGHT
        )

    return [
        forecast(cell)
        for cell in product(*(range(size) for _, size in FEATURES.values()))
    ]


def sale_forecasts(prices: DataFrame, train_end_date: date) -> DataFrame:
    """Return the actual sale flag and the forecast for each row after the training period."""
    is_training = col("price_date") <= train_end_date
    forecasts = _fit_cell_forecasts(_with_features(prices.filter(is_training)))
    index_sql = "0"
    for name, (_, size) in FEATURES.items():
        index_sql = f"({index_sql}) * {size} + {name}"
    lookup_sql = ", ".join(f"{forecast!r}D" for forecast in forecasts)
    return (
        _with_features(prices)
        .filter(~is_training)
        .select(
            *PRICE_KEY,
            "on_sale",
            *named(sale_probability=f"array({lookup_sql})[{index_sql}]"),
        )
    )


def evaluate_forecasts(
    prices: DataFrame, forecasts: DataFrame, train_end_date: date
) -> DataFrame:
    """Return one row with the mean squared error of the model and of a constant baseline.

    The baseline always predicts the sale rate of the training period.
    """
    training_data = prices.filter(col("price_date") <= train_end_date)
    (base_rate,) = training_data.selectExpr(
        "coalesce(avg(if(is_on_sale, 1, 0)), 0.5)"
    ).first()
    return forecasts.agg(
        *named(
            forecasts="count(*)",
            model_error="avg(pow(sale_probability - int(on_sale), 2))",
            constant_error=f"avg(pow({base_rate!r}D - int(on_sale), 2))",
        )
    )
