"""Sales, delivery and backlog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.history import build_history
from starwright.operators.joins import translate_values
from starwright.plans import lines as staged
from starwright.plans import loading, reports
from starwright.plans.runs import UNDATED_RUN
from starwright.plans.warehouse import PRICE_HISTORY, SEGMENT_HISTORY, Warehouse
from starwright.session import new_scratch_path, temporary_folder
from starwright.sources.tables import SourceTables


def _build_order_lines(sources: SourceTables, *order_tables: DataFrame) -> DataFrame:
    lines_df = staged.deduplicate_order_items(sources["src_order_items"])
    return staged.assemble_lines(
        lines_df, staged.get_order_headers(sources["src_orders"]), *order_tables
    )


def _build_order_totals(sources: SourceTables, *order_tables: DataFrame) -> DataFrame:
    """Pre-aggregate lines per order so the joins share one partitioning and avoid skew from large orders."""
    orders_df = reports.order_totals(
        staged.deduplicate_order_items(sources["src_order_items"])
    )
    for df in (staged.get_order_headers(sources["src_orders"]), *order_tables):
        orders_df = orders_df.join(df, "order_id", "left")
    return orders_df


def _addresses(sources: SourceTables) -> DataFrame:
    return staged.deduplicate_order_addresses(sources["src_order_addresses"])


def extract_to_star_report(spark: SparkSession, folder: str) -> DataFrame:
    """Split the wide extract, load it into a star schema, and report sales and late deliveries."""
    extract_df = SourceTables(spark, folder)["wide_extract"]
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with temporary_folder(spark, "staging") as staging_path:
        loading.load_extract(extract_df, staging_path, warehouse, UNDATED_RUN)
    return reports.sales_and_lateness(warehouse)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate line counts, order counts, sales and profit over a cube of market, shipping mode and year."""
    sources = SourceTables(spark, folder)
    return reports.sales_cube(
        _build_order_totals(sources, sources["src_shipments"], _addresses(sources))
    )


def product_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales from product to category, department and grand total."""
    sources = SourceTables(spark, folder)
    products_df = staged.get_current_products(sources["src_products"])
    return reports.product_hierarchy_rollup(
        staged.deduplicate_order_items(sources["src_order_items"]),
        staged.build_product_snapshots(products_df, sources["src_categories"]),
    )


def top_products_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten best-selling products in each market and year."""
    sources = SourceTables(spark, folder)
    products_df = staged.get_current_products(sources["src_products"])
    return reports.top_products_by_market(
        _build_order_lines(sources, _addresses(sources)), products_df
    )


def delivery_performance_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late delivery rate and delay statistics per delivery region and shipping mode."""
    sources = SourceTables(spark, folder)
    shipments_df = sources["src_shipments"].join(
        _addresses(sources), "order_id", "left"
    )
    return reports.delivery_performance(
        translate_values(shipments_df, "order_region", sources["place_lookup"])
    )


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly net sales per market, with year-to-date and same-month prior-year sales."""
    sources = SourceTables(spark, folder)
    return reports.monthly_sales_trend(
        _build_order_totals(sources, _addresses(sources))
    )


def sales_by_segment_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales by customer segment as of order time with sales by current segment."""
    sources = SourceTables(spark, folder)
    segment_history_df = build_history(sources["src_customers"], SEGMENT_HISTORY)
    return reports.sales_by_segment_then_and_now(
        _build_order_totals(sources), segment_history_df
    )


def sales_per_price_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per product and historical price version."""
    sources = SourceTables(spark, folder)
    price_history_df = build_history(sources["src_products"], PRICE_HISTORY)
    return reports.sales_per_price_version(
        _build_order_lines(sources), price_history_df
    )


def process_hours_by_shipping_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact mean, median and 95th percentile of processing hours per shipping mode."""
    sources = SourceTables(spark, folder)
    lines_df = staged.build_accumulating_lines(
        sources["src_order_items"],
        sources["completion_feed"],
        sources["src_orders"],
        sources["src_shipments"],
    )
    return reports.process_hours_by_shipping_mode(lines_df)


def daily_open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of order lines opened, closed and still open."""
    sources = SourceTables(spark, folder)
    lines_df = staged.build_accumulating_lines(
        sources["src_order_items"], sources["completion_feed"], sources["src_orders"]
    )
    return reports.daily_open_backlog(lines_df)
