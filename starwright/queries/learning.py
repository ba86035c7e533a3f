"""Machine learning queries that train models on earlier orders and score later ones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from starwright.learning import demand, predictions, segments
from starwright.operators.facts import CREATE_TIME_COLUMN, PROCESS_HOURS_COLUMN
from starwright.operators.joins import lookup, translate_values
from starwright.plans import lines as staged
from starwright.session import new_scratch_path
from starwright.sources.tables import SourceTables

SCORING_START = datetime(2017, 7, 1)
DEMAND_HISTORY_START = date(2015, 1, 1)
FORECAST_START = date(2017, 11, 1)
FORECAST_END = date(2018, 1, 31)


def predict_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of late delivery for each recent order."""
    sources = SourceTables(spark, folder)
    orders = (
        staged.add_order_time(sources["src_orders"])
        .join(sources["src_shipments"], "order_id")
        .join(
            staged.deduplicate_order_addresses(sources["src_order_addresses"]),
            "order_id",
            "left",
        )
        .transform(translate_values, "order_region", sources["place_lookup"])
    )
    return predictions.predict_late_delivery(
        orders, SCORING_START, new_scratch_path(spark, "lateness")
    )


def predict_suspected_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Score each recent order for suspected fraud."""
    orders = staged.add_order_time(SourceTables(spark, folder)["src_orders"])
    return predictions.predict_suspected_fraud(
        orders, SCORING_START, new_scratch_path(spark, "fraud")
    )


def predict_process_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the processing time in hours for each recent order line."""
    sources = SourceTables(spark, folder)
    lines = staged.build_accumulating_lines(
        sources["src_order_items"],
        sources["completion_feed"],
        sources["src_orders"],
        sources["src_shipments"],
        staged.deduplicate_order_addresses(sources["src_order_addresses"]),
    ).withColumnsRenamed(
        {CREATE_TIME_COLUMN: "order_time", PROCESS_HOURS_COLUMN: "actual_hours"}
    )
    return predictions.predict_process_hours(
        lines, SCORING_START, new_scratch_path(spark, "hours")
    )


def forecast_department_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily units per department for the last three months."""
    sources = SourceTables(spark, folder)
    categories = sources["src_categories"]
    products = staged.build_product_snapshots(
        staged.get_current_products(sources["src_products"]), categories
    )
    lines = (
        staged.deduplicate_order_items(sources["src_order_items"])
        .transform(
            staged.assemble_lines, staged.get_order_headers(sources["src_orders"])
        )
        .transform(lookup, products, {"product_id_rfid": "product_card_id"})
        .withColumn("calendar_date", to_date(CREATE_TIME_COLUMN))
    )
    daily_units = demand.aggregate_daily_units(
        lines, categories, DEMAND_HISTORY_START, FORECAST_END
    )
    return demand.forecast_demand(
        daily_units, FORECAST_START, new_scratch_path(spark, "demand")
    )


def cluster_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    sources = SourceTables(spark, folder)
    orders = staged.add_order_time(sources["src_orders"])
    lines = staged.deduplicate_order_items(sources["src_order_items"])
    return segments.segment_customers(segments.compute_customer_rfm(orders, lines))
