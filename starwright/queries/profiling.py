"""Exact and approximate profiling of the source tables, including key and dependency discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from starwright import model
from starwright.functions.times import month_start
from starwright.plans.lines import add_order_time
from starwright.profiling import columns, discovery, report, rules, sketches
from starwright.profiling.dependencies import (
    Dependencies,
    functional_dependencies,
    mark_mutual,
)
from starwright.profiling.drift import measure_drift_between_runs
from starwright.profiling.values import ValueCounts
from starwright.session import new_scratch_path
from starwright.sources.parquet import overwrite_table
from starwright.sources.tables import (
    POSITION_COLUMNS,
    INGESTION_COLUMNS,
    SHOP_TABLES,
    SourceTables,
)

TABLES_WITH_RUNS = [
    "src_customers",
    "src_customer_addresses",
    "src_products",
    "src_order_addresses",
    "src_order_items",
]


def _read_shop_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return SourceTables(spark, folder).several(without=INGESTION_COLUMNS)


def _read_wide_extract(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return SourceTables(spark, folder).several(
        ["wide_extract"], without=INGESTION_COLUMNS
    )


def profile_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Write an XML report with all seven profiles for each table, and return a summary per column."""
    profiles = report.profile_tables(_read_shop_tables(spark, folder))
    return report.summarise(
        report.write_profile(profiles, new_scratch_path(spark, "profiles"))
    )


def profile_null_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and null ratio of every column."""
    return columns.null_ratio(_read_shop_tables(spark, folder))


def profile_column_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return min, max, mean and stddev for numeric columns, and min and max for timestamp columns."""
    return columns.select_column_statistics(
        columns.compute_column_metrics(_read_shop_tables(spark, folder))
    )


def profile_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return a length histogram for every string column, ignoring trailing spaces."""
    return columns.length_distribution(_read_shop_tables(spark, folder))


def profile_value_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's distinct count and the values that occur in at least 0.1% of its rows."""
    return ValueCounts.of(_read_shop_tables(spark, folder)).value_distribution()


def profile_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top patterns covering 95% of each string column, to detect mixed formats."""
    return ValueCounts.of(
        _read_shop_tables(spark, folder), StringType
    ).pattern_profile()


def profile_candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns that are unique or nearly unique."""
    return ValueCounts.of(_read_shop_tables(spark, folder)).candidate_keys()


def profile_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List the 100 most frequent duplicate values of each candidate key."""
    return ValueCounts.of(_read_shop_tables(spark, folder)).key_violations()


def profile_functional_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """List the approximate functional dependencies between column pairs in each table."""
    return functional_dependencies(_read_shop_tables(spark, folder))


def profile_dependency_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List the 100 most frequent violations of each approximate functional dependency."""
    return Dependencies.search(_read_shop_tables(spark, folder)).stored().violations()


def profile_extract_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """List approximate functional dependencies among the extract's 53 columns to identify its entities."""
    dependencies = mark_mutual(
        functional_dependencies(_read_wide_extract(spark, folder))
    )
    return dependencies.select("determinant", "dependent", "strength", "mutual")


def profile_drift_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each column's null ratio and distinct values between consecutive runs."""
    return measure_drift_between_runs(
        SourceTables(spark, folder).several(TABLES_WITH_RUNS, POSITION_COLUMNS)
    )


def discover_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Infer from the data whether each year's order dates are day-first or month-first."""
    return columns.infer_date_field_order(
        SourceTables(spark, folder)["src_orders"], "order_date"
    )


def discover_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate foreign keys: ID columns whose values nearly all occur in another table."""
    tables = SourceTables(spark, folder).several(
        [*SHOP_TABLES, "completion_feed"], POSITION_COLUMNS
    )
    return discovery.inclusion_dependencies(tables)


def discover_composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find each table's minimal approximate keys of up to three columns."""
    return discovery.composite_keys(
        SourceTables(spark, folder).several(without=POSITION_COLUMNS)
    )


def discover_minimal_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find minimal approximate functional dependencies in shipments and order addresses."""
    table_names = ["src_shipments", "src_order_addresses"]
    tables = SourceTables(spark, folder).several(
        table_names, ["order_id", *INGESTION_COLUMNS]
    )
    return discovery.minimal_dependencies(tables)


def learn_column_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Infer up to ten regexes per string column that cover 95% of its values."""
    return rules.learn_rules(_read_shop_tables(spark, folder))


def check_latest_run_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each table's latest run against the regex rules learned from its earlier runs."""
    tables = SourceTables(spark, folder).several(TABLES_WITH_RUNS)
    is_latest = {
        name: col("run_at") == df.agg(F.max("run_at")).scalar()
        for name, df in tables.items()
    }
    learned_rules = rules.learn_rules(
        {name: df.filter(~is_latest[name]) for name, df in tables.items()}
    )
    return rules.check_rules(
        {name: df.filter(is_latest[name]) for name, df in tables.items()}, learned_rules
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every extract column in one scan."""
    return sketches.estimate_distinct_counts(_read_wide_extract(spark, folder)).drop(
        "table_name"
    )


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate frequent values in the extract's string and ID columns without a full aggregation."""
    extract = _read_wide_extract(spark, folder)["wide_extract"]
    column_names = [
        name for name, dtype in extract.dtypes if dtype in ("string", "bigint")
    ]
    return sketches.estimate_frequent_values(extract.select(*column_names))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of the seven order line measures."""
    measures = SourceTables(spark, folder)["src_order_items"].select(*model.MEASURES)
    estimates = sketches.estimate_quantiles(
        {"src_order_items": measures}, [1, 25, 50, 75, 99]
    )
    return estimates.drop("table_name")


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly HLL sketches and use them to estimate monthly and trailing-year active customers."""
    orders = add_order_time(SourceTables(spark, folder)["src_orders"])
    orders_with_month = orders.withColumn("month_start", month_start(col("order_time")))
    sketch_df = sketches.build_monthly_sketches(
        orders_with_month.dropna(subset=["month_start"]), "order_customer_id"
    )
    written_sketches = overwrite_table(
        sketch_df, new_scratch_path(spark, "monthly-customers")
    )
    return sketches.estimate_rolling_distinct(written_sketches, months=12).toDF(
        "month_start", "order_count", "month_customers", "trailing_year_customers"
    )
