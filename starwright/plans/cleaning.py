"""Cleaning rules derived from source profiling, and checks that their assumptions still hold."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starwright.operators.rows import union_all
from starwright.plans.inputs import Staging
from starwright.plans.lines import add_order_time, translate_places
from starwright.profiling.pruning import SPARSE_NULL_THRESHOLD


def clean_staging(staging: Staging) -> Staging:
    """Drop three columns, translate place names to English, and parse order dates into ``order_time``.

    Order zip codes and product descriptions are mostly null, and the source's late flag is redundant
    with the delivery status. They are always dropped so the warehouse schema does not depend on the data.
    """
    return replace(
        staging,
        products=staging.products.drop("product_description"),
        orders=add_order_time(staging.orders).drop("order_date"),
        order_addresses=translate_places(
            staging.order_addresses.drop("order_zipcode"), staging.places
        ),
        shipments=staging.shipments.drop("late_delivery_risk"),
    )


def check_dropped_columns(staging: Staging) -> DataFrame:
    """Check whether the ``reason`` for dropping each column in :func:`clean_staging` still holds.

    ``measure`` is the null ratio for a ``sparse`` column and the functional dependency strength for a
    ``redundant`` one. An empty table has a null measure and passes the check.
    """
    metric_dfs = [
        _measure_null_ratio(staging.products, "products", "product_description"),
        _measure_null_ratio(
            staging.order_addresses, "order_addresses", "order_zipcode"
        ),
        _measure_dependency_strength(
            staging.shipments, "shipments", "delivery_status", "late_delivery_risk"
        ),
    ]
    metrics = union_all(
        df.toDF("table_name", "column_name", "reason", "measure") for df in metric_dfs
    )
    threshold = when(col("reason") == "sparse", SPARSE_NULL_THRESHOLD).otherwise(1.0)
    return metrics.withColumn(
        "still_holds", coalesce(col("measure") >= threshold, lit(True))
    )


def _measure_null_ratio(df: DataFrame, table_name: str, column: str) -> DataFrame:
    return df.selectExpr(
        f"'{table_name}'", f"'{column}'", "'sparse'", f"avg(int({column} IS NULL))"
    )


def _measure_dependency_strength(
    df: DataFrame, table_name: str, determinant: str, column: str
) -> DataFrame:
    pair_counts = df.groupBy(determinant, column).count()
    stats = pair_counts.groupBy(determinant).agg(
        F.max("count").alias("agreeing"), F.sum("count").alias("n")
    )
    return stats.selectExpr(
        f"'{table_name}'", f"'{column}'", "'redundant'", "sum(agreeing) / sum(n)"
    )
