"""Reports for the OLAP layer.

A report takes either ``lines`` (one row per order line) or ``orders`` (from :func:`order_totals`), with
the attributes it references. Inputs may come from ``Warehouse.lines()`` or directly from staging. Each
report aggregates first, so window functions and gap filling process one row per group or period.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    year,
)

from starwright import model
from starwright.functions.times import month_start
from starwright.operators.facts import (
    COMPLETE_TIME_COLUMN,
    CREATE_TIME_COLUMN,
    PROCESS_HOURS_COLUMN,
)
from starwright.operators.history import VALIDITY, lookup_as_of, lookup_key_as_of
from starwright.operators.joins import flatten_hierarchy, lookup
from starwright.operators.rows import top_k_per_group
from starwright.operators.summaries import exact_percentiles, total
from starwright.plans.validation import run_totals
from starwright.plans.warehouse import PRICE_HISTORY, Warehouse
from starwright.session import checkpoint

_SALES_METRICS = ("line_count", "units", "net_sales")


def _sales_aggregates() -> list[Column]:
    return [
        count("*").alias("line_count"),
        total("order_item_quantity").alias("units"),
        total("order_item_total").alias("net_sales"),
    ]


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def order_totals(lines: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate lines by ``order_id``, keeping the given order-level ``attributes``."""
    profit = total("order_profit_per_order").alias("profit")
    return lines.groupBy("order_id", *attributes).agg(*_sales_aggregates(), profit)


def sales_and_lateness(warehouse: Warehouse) -> DataFrame:
    """Return net sales and the share of late lines by market, shipping mode and order year."""
    years = warehouse.calendar.read().selectExpr("date_key", "year AS order_year")
    sales_by_key = (
        warehouse.fact.read()
        .transform(lookup, years, {"order_date_key": "date_key"})
        .groupBy("location_key", "shipment_key", "order_year")
        .agg(*_sales_aggregates())
    )
    enriched = flatten_hierarchy(
        sales_by_key,
        [
            (warehouse.locations.read(), ["location_key"]),
            (warehouse.shipments.read(), ["shipment_key"]),
        ],
    )
    late_lines = expr("sum(if(late_delivery_risk = 1, line_count, 0)) AS late_lines")
    return (
        enriched.groupBy("market", "shipping_mode", "order_year")
        .agg(*_sum_columns("line_count", "net_sales"), late_lines)
        .selectExpr("*", "late_lines / line_count AS late_rate")
    )


def sales_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders into a cube over market, shipping mode and order year.

    ``grouping_level`` is a bitmask of the rolled-up attributes (4, 2 and 1 respectively). Each order
    belongs to one cell at the finest grain, so order counts are additive and need no distinct count.
    """
    group_columns = ["market", "shipping_mode", "order_year"]
    base_totals = (
        orders.withColumn("order_year", year(CREATE_TIME_COLUMN))
        .groupBy(*group_columns)
        .agg(
            *_sum_columns("line_count", "net_sales", "profit"),
            count("order_id").alias("order_count"),
        )
    )
    metrics = ["line_count", "order_count", "net_sales", "profit"]
    return (
        base_totals.cube(*group_columns)
        .agg(grouping_id().cast("int").alias("grouping_level"), *_sum_columns(*metrics))
        .select("grouping_level", *group_columns, *metrics)
    )


def product_hierarchy_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales by product, category, department and grand total, with each row's share of its parent.

    ``products`` has one row per product, with its category and department ids.
    """
    hierarchy = ["department_id", "category_id", "product_card_id"]
    product_sales = lines.groupBy("product_id_rfid").agg(*_sales_aggregates())
    rollup_totals = checkpoint(
        product_sales.join(
            products, col("product_id_rfid") == col("product_card_id"), "left"
        )
        .select(*hierarchy, *_SALES_METRICS)
        .rollup(*hierarchy)
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            *_sum_columns(*_SALES_METRICS),
        )
    )
    ids_sql = f"array({', '.join(hierarchy)})"
    parents = rollup_totals.filter("depth < 3").selectExpr(
        f"slice({ids_sql}, 1, depth) AS parent", "net_sales AS parent_sales"
    )
    members = rollup_totals.selectExpr(
        "*", f"if(depth > 0, slice({ids_sql}, 1, depth - 1), NULL) AS parent"
    )
    return lookup(members, parents, ["parent"]).selectExpr(
        "array('total', 'department', 'category', 'product')[depth] AS level",
        *hierarchy,
        *_SALES_METRICS,
        "try_divide(net_sales, parent_sales) AS parent_share",
    )


def top_products_by_market(
    lines: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by units sold for each market and order year."""
    group_columns = ["market", "order_year"]
    product_sales = (
        lines.withColumns(
            {
                "order_year": year(CREATE_TIME_COLUMN),
                "product_id": col("product_id_rfid"),
            }
        )
        .dropna(subset=[*group_columns, "product_id"])
        .groupBy(*group_columns, "product_id")
        .agg(*_sales_aggregates())
    )
    top_products = top_k_per_group(
        product_sales, group_columns, [desc("units"), "product_id"], k
    )
    product_names = products.selectExpr("product_card_id AS product_id", "product_name")
    return lookup(top_products, product_names, ["product_id"]).select(
        *group_columns, "rank", "product_id", "product_name", "units", "net_sales"
    )


def delivery_performance(shipments: DataFrame) -> DataFrame:
    """Return late rates and delays by ``order_region`` and shipping mode. Expects one row per shipment."""
    status = col("delivery_status")
    late_count = count_if(status == model.LATE_DELIVERY)
    delay_days = col("actual_shipping_days").cast("long") - col(
        "scheduled_shipping_days"
    )
    return shipments.groupBy("order_region", "shipping_mode").agg(
        count("*").alias("shipments"),
        late_count.alias("late_shipments"),
        count_if(status == model.CANCELED_DELIVERY).alias("canceled_shipments"),
        (late_count / count("*")).alias("late_rate"),
        avg(delay_days).alias("mean_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
    )


def monthly_sales_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled monthly sales per market, with year-to-date and prior-year sales."""
    by_month = orders.groupBy(
        "market", month_start(col(CREATE_TIME_COLUMN)).alias("month_start")
    )
    monthly = checkpoint(by_month.agg(*_sum_columns("line_count", "net_sales"))).filter(
        "month_start IS NOT NULL"
    )
    month_range = monthly.selectExpr(
        "min(month_start) AS low", "max(month_start) AS high"
    ).selectExpr(
        "struct(low, (year(high) - year(low)) * 12 + month(high) - month(low) AS later_months)"
    )
    month_spine = (
        monthly.select("market")
        .distinct()
        .withColumn("span", month_range.scalar())
        .selectExpr("*", "explode_outer(sequence(0, span.later_months)) AS months")
        .selectExpr("market", "add_months(span.low, months) AS month_start")
    )
    return (
        month_spine.unionByName(monthly, allowMissingColumns=True)
        .groupBy("market", "month_start")
        .agg(
            total("line_count").alias("line_count"),
            total("net_sales").alias("net_sales"),
        )
        .selectExpr(
            "*",
            "sum(net_sales) OVER (PARTITION BY market, year(month_start) ORDER BY month_start)"
            " AS year_to_date",
            "lag(net_sales, 12) OVER (PARTITION BY market ORDER BY month_start) AS prior_year_sales",
        )
    )


def sales_by_segment_then_and_now(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by order-time and current customer segment, using an SCD Type 2 dimension."""
    versions = customers.selectExpr(
        "customer_id",
        *VALIDITY,
        "customer_segment AS segment_then",
        "max_by(customer_segment, version_no) OVER (PARTITION BY customer_id) AS segment_now",
    )
    segment_columns = ["segment_then", "segment_now"]
    return (
        lookup_as_of(
            orders, versions, {"order_customer_id": "customer_id"}, CREATE_TIME_COLUMN
        )
        .filter("scd_start_date IS NOT NULL")
        .groupBy(*segment_columns, "order_customer_id")
        .agg(*_sum_columns("line_count", "net_sales"))
        .groupBy(*segment_columns)
        .agg(
            count("*").alias("customer_count"), *_sum_columns("line_count", "net_sales")
        )
    )


def sales_per_price_version(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales for each SCD Type 2 product version over its validity period."""
    version_sales = (
        lookup_key_as_of(
            lines.drop("product_key"),
            products,
            PRICE_HISTORY,
            "product_id_rfid",
            CREATE_TIME_COLUMN,
        )
        .groupBy("product_key")
        .agg(*_sales_aggregates())
    )
    versions = products.selectExpr(
        "product_key",
        "product_card_id",
        *VALIDITY,
        "product_price",
        "lag(product_price) OVER (PARTITION BY product_card_id ORDER BY version_no) AS previous_price",
    )
    return (
        versions.join(version_sales, "product_key", "left")
        .fillna(0, _SALES_METRICS)
        .drop("product_key")
    )


def process_hours_by_shipping_mode(lines: DataFrame) -> DataFrame:
    """Return the exact mean, median and 95th percentile of process hours per shipping mode."""
    histogram = lines.groupBy("shipping_mode", PROCESS_HOURS_COLUMN).agg(
        count("*").alias("n")
    )
    percentiles = {"median_hours": 50, "p95_hours": 95}
    return exact_percentiles(
        histogram, ["shipping_mode"], PROCESS_HOURS_COLUMN, percentiles
    ).withColumnsRenamed(
        {"row_count": "line_count", "value_count": "timed_lines", "mean": "mean_hours"}
    )


def daily_open_backlog(lines: DataFrame) -> DataFrame:
    """Return daily counts of opened, closed and still-open lines, including days with no activity.

    A line whose completion time precedes its order time is treated as closed on its order date.
    """
    open_date = f"date({CREATE_TIME_COLUMN})"
    close_date = f"if({COMPLETE_TIME_COLUMN} IS NULL, NULL, greatest(date({COMPLETE_TIME_COLUMN}), {open_date}))"
    daily_counts = (
        lines.filter(f"{CREATE_TIME_COLUMN} IS NOT NULL")
        .selectExpr(f"posexplode(array({open_date}, {close_date})) AS (closes, day)")
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            expr("count_if(closes = 0) AS opened"),
            expr("count_if(closes = 1) AS closed"),
        )
    )
    # These unpartitioned windows are safe because they sort at most one row per day.
    intervals = daily_counts.selectExpr(
        "*",
        "sum(opened - closed) OVER (ORDER BY day) AS open_lines",
        "coalesce(datediff(lead(day) OVER (ORDER BY day), day), 1) AS days",
    )
    return intervals.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS days_since"
    ).selectExpr(
        "date_add(day, days_since) AS calendar_date",
        "if(days_since = 0, opened, 0) AS opened_lines",
        "if(days_since = 0, closed, 0) AS closed_lines",
        "open_lines",
    )


# Reports that run against a stored warehouse, keyed by name.
WAREHOUSE_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "sales-and-lateness": sales_and_lateness,
    "sales-cube": lambda wh: sales_cube(
        order_totals(wh.deliveries(), CREATE_TIME_COLUMN, "market", "shipping_mode")
    ),
    "monthly-trend": lambda wh: monthly_sales_trend(
        order_totals(wh.deliveries(), CREATE_TIME_COLUMN, "market")
    ),
    "top-products": lambda wh: top_products_by_market(
        wh.deliveries(), wh.products.current()
    ),
    "segments": lambda wh: sales_by_segment_then_and_now(
        order_totals(wh.fact.read(), CREATE_TIME_COLUMN, "order_customer_id"),
        wh.customers.read(),
    ),
    "prices": lambda wh: sales_per_price_version(wh.fact.read(), wh.products.read()),
    "process-hours": lambda wh: process_hours_by_shipping_mode(wh.deliveries()),
    "backlog": lambda wh: daily_open_backlog(wh.fact.read()),
    "runs": run_totals,
}
