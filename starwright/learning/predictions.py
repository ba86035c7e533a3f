"""Predict late deliveries, suspected fraud and process hours from features available at order time.

Each model is trained on orders before ``cutoff`` and saved under ``<folder>/model``. The saved model
scores the remaining orders, and its evaluation metrics on them are written to ``<folder>/quality``.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from starwright import model
from starwright.functions.times import time_literal
from starwright.learning.linear import LinearModel, yearly_fourier_terms
from starwright.operators.rows import add_running_total
from starwright.operators.summaries import exact_percentiles, value_counts
from starwright.session import checkpoint
from starwright.sources.parquet import overwrite_table

logger = logging.getLogger(__name__)

_DELIVERY_CATEGORIES = {
    "mode": "shipping_mode",
    "scheduled_days": "scheduled_shipping_days",
    "market": "lower(trim(market))",
    "region": "lower(trim(order_region))",
    "weekday": "weekday(order_time)",
}
_DELIVERY_COLUMNS = [
    "order_time",
    "shipping_mode",
    "scheduled_shipping_days",
    "market",
    "order_region",
]
_SEASONAL_FEATURES = yearly_fourier_terms("month(order_time) / 12", harmonics=1)

LATE_DELIVERY_MODEL = LinearModel(
    "binomial", _DELIVERY_CATEGORIES, _SEASONAL_FEATURES, shrinkage=20
)
PROCESS_HOURS_MODEL = LinearModel(
    "gaussian",
    _DELIVERY_CATEGORIES,
    [*_SEASONAL_FEATURES, "order_item_quantity"],
    shrinkage=100,
)
FRAUD_MODEL = LinearModel(
    "binomial",
    {"payment": "transaction_type", "quarter_of_day": "hour(order_time) div 6"},
    ["round(log1p(greatest(sales_amount, customer_total_sales, 0)), 1)"],
)


def predict_late_delivery(
    orders: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Return ``is_late`` and ``late_probability`` for orders with order time, shipment and address."""
    labelled_df = orders.dropna(subset=["delivery_status"]).select(
        "order_id",
        *_DELIVERY_COLUMNS,
        (col("delivery_status") == model.LATE_DELIVERY).alias("is_late"),
    )
    return _classify(
        LATE_DELIVERY_MODEL, labelled_df, "is_late", "late_probability", cutoff, folder
    )


def predict_suspected_fraud(
    orders: DataFrame, cutoff: datetime, folder: str
) -> DataFrame:
    """Return ``is_fraud`` and ``fraud_score`` for orders with an ``order_time``."""
    labelled_df = orders.dropna(subset=["order_status"]).select(
        "order_id",
        "order_time",
        "transaction_type",
        "sales_amount",
        "customer_total_sales",
        (col("order_status") == model.SUSPECTED_FRAUD).alias("is_fraud"),
    )
    return _classify(
        FRAUD_MODEL, labelled_df, "is_fraud", "fraud_score", cutoff, folder
    )


def predict_process_hours(lines: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Return ``predicted_hours`` for order lines with ``actual_hours``, order time, shipment and address."""
    columns = [
        "order_item_id",
        "actual_hours",
        "order_item_quantity",
        *_DELIVERY_COLUMNS,
    ]
    train_df, test_df = _train_test_split(lines.select(*columns), cutoff)
    completed_df = train_df.dropna(subset=["actual_hours"])
    histogram_df = value_counts(completed_df, "actual_hours")
    percentiles_df = exact_percentiles(
        histogram_df, [], "actual_hours", {"low": 1, "median": 50, "high": 99}
    )
    low, median, high = percentiles_df.select("low", "median", "high").fillna(0).first()
    # Winsorise the label so that a few extreme outliers do not dominate the least-squares fit.
    clipped_label = f"least(greatest(actual_hours, {low}), {high})"
    PROCESS_HOURS_MODEL.train(completed_df, clipped_label, f"{folder}/model")
    scored_df = checkpoint(
        PROCESS_HOURS_MODEL.score(test_df, f"{folder}/model", "hours").selectExpr(
            "order_item_id", "actual_hours", "greatest(hours, 0D) AS predicted_hours"
        )
    )
    metrics_df = scored_df.selectExpr(
        "count(actual_hours) AS completed_lines",
        "avg(abs(actual_hours - predicted_hours)) AS mean_absolute_error",
        f"avg(abs(actual_hours - double({median}))) AS error_of_training_median",
    )
    _report_metrics(metrics_df, folder)
    return scored_df


def area_under_roc(scored_df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute the positive count, negative count and exact ROC AUC. Tied pairs count as 0.5."""
    histogram_df = scored_df.groupBy(score_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    cumulative_df = add_running_total(histogram_df, [score_col], "negatives", "so_far")
    return cumulative_df.selectExpr("*", "so_far - negatives / 2 AS beaten").selectExpr(
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        "try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives)) AS area_under_roc",
    )


def _train_test_split(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    df = checkpoint(df)
    is_train = col("order_time") < time_literal(cutoff)
    return df.filter(is_train), df.filter(~is_train)


def _classify(
    classifier: LinearModel,
    orders: DataFrame,
    label_col: str,
    score_col: str,
    cutoff: datetime,
    folder: str,
) -> DataFrame:
    train_df, test_df = _train_test_split(orders, cutoff)
    classifier.train(train_df, label_col, f"{folder}/model")
    scored_df = checkpoint(
        classifier.score(test_df, f"{folder}/model", score_col).select(
            "order_id", label_col, score_col
        )
    )
    _report_metrics(area_under_roc(scored_df, label_col, score_col), folder)
    return scored_df


def _report_metrics(metrics_df: DataFrame, folder: str) -> None:
    saved_df = overwrite_table(metrics_df, f"{folder}/quality")
    logger.info("quality on the later period: %s", saved_df.first().asDict())
