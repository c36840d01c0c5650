"""Train the models and write their predictions and evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from shelfledger.models.categories import compute_holdout_accuracy, predicted_categories
from shelfledger.models.sale_forecast import evaluate_forecasts, sale_forecasts
from shelfledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def _report(warehouse: Warehouse, table_name: str, metrics: DataFrame) -> None:
    log.info("%s: %s", table_name, warehouse.save(table_name, metrics).first().asDict())


def predict_categories(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return `category_predictions`, and save holdout accuracy to `category_accuracy`."""
    predictions = warehouse.save("category_predictions", predicted_categories(products))
    _report(
        warehouse, "category_accuracy", compute_holdout_accuracy(products, predictions)
    )
    return predictions


def forecast_sales(
    prices: DataFrame, warehouse: Warehouse, last_training_day: date
) -> DataFrame:
    """Write and return `sale_forecasts`.

    Error metrics for the model and a constant baseline are written to `sale_forecast_errors`.
    """
    forecasts = warehouse.save(
        "sale_forecasts", sale_forecasts(prices, last_training_day)
    )
    error_metrics = evaluate_forecasts(prices, forecasts, last_training_day)
    _report(warehouse, "sale_forecast_errors", error_metrics)
    return forecasts
