"""Data cleaning and constraint validation queries for the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starwright import model
from starwright.functions.times import (
    truncate_to_day,
    date_key,
    detect_mixed_date_format,
)
from starwright.operators.constraints import check_not_null
from starwright.operators.rows import create_local_df
from starwright.plans import validation
from starwright.plans.duplicates import link_customers
from starwright.plans.lines import (
    get_current_customers,
    build_customer_snapshots,
    add_order_time,
    translate_places,
)
from starwright.profiling import pruning
from starwright.session import new_scratch_path
from starwright.sources.parquet import overwrite_tables
from starwright.sources.tables import SHOP_TABLES, SourceTables

# Candidate functional dependencies per table, as (determinant, dependent) column pairs.
SUSPECTED_REDUNDANCIES = {
    "src_shipments": [
        ("delivery_status", "late_delivery_risk"),
        ("shipping_mode", "scheduled_shipping_days"),
    ],
    "wide_extract": [
        ("delivery_status", "late_delivery_risk"),
        ("customer_id", "order_customer_id"),
        ("category_id", "product_category_id"),
        ("product_card_id", "product_id_rfid"),
    ],
}


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables without their mostly-null columns and return a per-column pruning report."""
    pruned_tables, report_df = pruning.drop_sparse_columns(
        SourceTables(spark, folder).several()
    )
    written_tables = overwrite_tables(pruned_tables, new_scratch_path(spark, "dense"))
    positions_df = create_local_df(
        spark,
        [
            (table, name, pos)
            for table, df in written_tables.items()
            for pos, name in enumerate(df.columns, 1)
        ],
        "table_name string, column_name string, new_position int",
    )
    return report_df.join(positions_df, ["table_name", "column_name"], "left")


def drop_redundant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write shipments and the extract without functionally dependent columns and report on each candidate pair."""
    tables = SourceTables(spark, folder).several(SUSPECTED_REDUNDANCIES)
    pruned_tables, report_df = pruning.drop_redundant_columns(
        tables, SUSPECTED_REDUNDANCIES
    )
    overwrite_tables(pruned_tables, new_scratch_path(spark, "lean"))
    return report_df


def translate_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the country and region of each delivery address into English."""
    sources = SourceTables(spark, folder)
    places_df = sources["src_order_addresses"].select(
        "line_no", "order_id", "order_country", "order_region"
    )
    return translate_places(places_df, sources["place_lookup"])


def check_untranslated_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return place names missing from the lookup table, with a suggestion where a close match exists."""
    sources = SourceTables(spark, folder)
    return validation.find_untranslated_places(
        sources["src_order_addresses"], sources["place_lookup"]
    )


def normalise_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the three order date formats into a timestamp, date and date key."""
    sources = SourceTables(spark, folder)
    orders_df = add_order_time(sources["src_orders"]).join(
        sources["src_shipments"], "order_id", "left"
    )
    order_time = col("order_time")
    return orders_df.select(
        "order_id",
        when(order_time.isNotNull(), detect_mixed_date_format(col("order_date"))).alias(
            "date_format"
        ),
        order_time,
        truncate_to_day(order_time).alias("order_date_clean"),
        date_key(order_time).alias("order_date_key"),
        truncate_to_day(col("shipping_date")).alias("shipping_date_clean"),
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null and duplicate primary keys of all source tables."""
    return validation.find_primary_key_violations(SourceTables(spark, folder).several())


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extract lines that violate the source database's NOT NULL constraints."""
    extract_df = SourceTables(spark, folder)["wide_extract"]
    return check_not_null(extract_df, model.EXTRACT.required, ["line_no"])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphaned foreign keys, including completions for unknown order lines."""
    return validation.find_orphan_keys(
        SourceTables(spark, folder).several([*SHOP_TABLES, "completion_feed"])
    )


def reconcile_completion_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Count each completion batch's rows by outcome: applied, repeated, superseded, unknown or incomplete."""
    sources = SourceTables(spark, folder)
    return validation.count_feed_outcomes(
        sources["completion_feed"], sources["src_order_items"]
    )


def link_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer IDs that belong to the same person, matching on email or on name and address."""
    sources = SourceTables(spark, folder)
    customers_df = get_current_customers(sources["src_customers"])
    return link_customers(
        build_customer_snapshots(customers_df, sources["src_customer_addresses"])
    )
