"""Compare every query expressible in SQL with DuckDB's result on the same tables."""

from __future__ import annotations

import pytest

from starwright.queries import (
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    staging,
    staging_sql,
    streaming,
    streaming_sql,
    warehouse,
    warehouse_sql,
)
from starwright.session import session_settings
from tests.compare import assert_matches_sql, connect_duckdb

STATEMENTS = {
    preparation.prepare_order_items: preparation_sql.ORDER_ITEMS,
    preparation.count_prepared_rows: preparation_sql.ENTITY_COUNTS,
    preparation.prepare_customers: preparation_sql.CUSTOMERS_WITH_EMAILS,
    preparation.prepare_customer_addresses: preparation_sql.SPLIT_ADDRESSES,
    preparation.prepare_product_catalog: preparation_sql.PRODUCT_CATALOG,
    preparation.prepare_orders: preparation_sql.ORDERS_WITH_ADDRESSES,
    preparation.prepare_shipments: preparation_sql.SHIPMENTS,
    preparation.select_customers_by_segment: preparation_sql.SELECTED_CUSTOMERS,
    preparation.shared_customer_names: preparation_sql.SHARED_NAMES,
    preparation.emails_onto_orders: preparation_sql.ORDER_EMAILS,
    preparation.first_row_conflicts: preparation_sql.ATTRIBUTE_CONFLICTS,
    staging.export_order_item_workbooks: staging_sql.EXPORTED_ORDER_ITEMS,
    staging.stage_order_addresses: staging_sql.STAGED_ORDER_ADDRESSES,
    staging.append_checked_batches: staging_sql.BATCH_VALIDATION_RESULTS,
    staging.export_entities_csv: staging_sql.EXPORT_TOTALS,
    staging.export_order_addresses_text: staging_sql.EXPORTED_ORDER_ADDRESSES,
    profiling.discover_date_formats: profiling_sql.DATE_FIELD_ORDERS,
    profiling.profile_null_ratio: profiling_sql.NULL_RATIOS,
    profiling.profile_column_statistics: profiling_sql.COLUMN_STATISTICS,
    profiling.profile_length_distribution: profiling_sql.LENGTH_DISTRIBUTION,
    profiling.profile_value_distribution: profiling_sql.VALUE_DISTRIBUTION,
    profiling.profile_patterns: profiling_sql.TEXT_PATTERNS,
    profiling.profile_candidate_keys: profiling_sql.CANDIDATE_KEYS,
    profiling.profile_key_violations: profiling_sql.KEY_VIOLATIONS,
    profiling.profile_functional_dependencies: profiling_sql.FUNCTIONAL_DEPENDENCIES,
    profiling.profile_dependency_violations: profiling_sql.DEPENDENCY_VIOLATIONS,
    profiling.profile_extract_dependencies: profiling_sql.EXTRACT_DEPENDENCIES,
    profiling.profile_drift_between_runs: profiling_sql.DRIFT_BETWEEN_RUNS,
    profiling.profile_staging: profiling_sql.COLUMN_SUMMARIES,
    profiling.discover_foreign_keys: profiling_sql.ID_INCLUSION_DEPENDENCIES,
    profiling.discover_composite_keys: profiling_sql.COMPOSITE_KEYS,
    profiling.discover_minimal_dependencies: profiling_sql.MINIMAL_DEPENDENCIES,
    quality.check_untranslated_places: quality_sql.UNTRANSLATED_PLACES,
    quality.reconcile_completion_feed: quality_sql.FEED_OUTCOMES,
    quality.drop_sparse_columns: quality_sql.SPARSE_COLUMNS,
    quality.drop_redundant_columns: quality_sql.REDUNDANT_COLUMNS,
    quality.translate_place_names: quality_sql.TRANSLATED_PLACES,
    quality.normalise_order_dates: quality_sql.CLEAN_ORDER_DATES,
    quality.check_primary_keys: quality_sql.PRIMARY_KEY_VIOLATIONS,
    quality.check_required_columns: quality_sql.MISSING_REQUIRED_VALUES,
    quality.check_foreign_keys: quality_sql.ORPHAN_KEYS,
    quality.link_duplicate_customers: quality_sql.CUSTOMER_GROUPS,
    warehouse.load_warehouse: warehouse_sql.LINES_WITH_LATEST_ATTRIBUTES,
    warehouse.refresh_warehouse: warehouse_sql.LINES_AS_OF_THEIR_RUN,
    warehouse.resume_warehouse_load: warehouse_sql.ADDITIONS_PER_RUN,
    warehouse.update_fact_completions: warehouse_sql.COMPLETED_FACT,
    warehouse.date_dimension: warehouse_sql.CALENDAR_WITH_ORDERS,
    warehouse.customer_merge_actions: warehouse_sql.MERGE_ACTIONS,
    warehouse.assemble_order_lines: warehouse_sql.ASSEMBLED_LINES,
    warehouse.lookup_versions_as_of_order: warehouse_sql.VERSIONS_AT_ORDER_TIME,
    warehouse.append_new_fact_lines: warehouse_sql.LINE_OUTCOMES,
    warehouse.repair_late_customer_keys: warehouse_sql.LATE_CUSTOMER_REPAIRS,
    warehouse.repair_late_dimension_keys: warehouse_sql.LATE_DIMENSION_REPAIRS,
    warehouse.check_cleaning_rules: warehouse_sql.CLEANING_CHECKS,
    warehouse.reconcile_fact_counts: warehouse_sql.FACT_RECONCILIATION,
    reports.extract_to_star_report: reports_sql.SALES_AND_LATENESS,
    reports.sales_cube: reports_sql.SALES_CUBE,
    reports.product_hierarchy_rollup: reports_sql.PRODUCT_ROLLUP,
    reports.top_products_by_market: reports_sql.TOP_PRODUCTS,
    reports.delivery_performance_by_region: reports_sql.DELIVERY_PERFORMANCE,
    reports.monthly_sales_trend: reports_sql.MONTHLY_SALES,
    reports.sales_by_segment_then_and_now: reports_sql.SALES_BY_SEGMENT_MOVE,
    reports.sales_per_price_version: reports_sql.SALES_PER_PRICE,
    reports.process_hours_by_shipping_mode: reports_sql.PROCESS_HOURS,
    reports.daily_open_backlog: reports_sql.DAILY_BACKLOG,
    streaming.stream_lines_into_fact: streaming_sql.RESOLVED_LINES,
    streaming.stream_customer_history: streaming_sql.SEGMENT_VERSIONS,
    streaming.stream_daily_completions: streaming_sql.DAILY_REPORT_COUNTS,
    streaming.stream_overdue_lines: streaming_sql.OVERDUE_LINES,
    streaming.stream_completions_into_fact: warehouse_sql.COMPLETED_FACT,
}

# The first column of each dimension is a surrogate key, which the reference SQL omits.
DIMENSIONS = {
    warehouse.location_dimension: warehouse_sql.LOCATIONS,
    warehouse.shipment_junk_dimension: warehouse_sql.SHIPMENT_TYPES,
    warehouse.customer_dimension_history: warehouse_sql.CUSTOMER_HISTORY,
    warehouse.product_dimension_history: warehouse_sql.PRODUCT_HISTORY,
}

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query, recorded):
    with recorded() as execution:
        assert_matches_sql(
            query(spark, folder), STATEMENTS[query], connect_duckdb(folder)
        )
    assert not [
        operator
        for operator in SLOW_OPERATORS
        for plan in execution.plans
        if operator in plan
    ]


def test_lines_are_assembled_without_a_full_outer_join(spark, sample_folder, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse.assemble_order_lines(spark, sample_folder).explain()
    plan = capsys.readouterr().out
    assert "FullOuter" not in plan and plan.count("Exchange") <= 4


@pytest.mark.parametrize("query", DIMENSIONS, ids=lambda query: query.__name__)
def test_dimension_matches_reference_sql_and_has_valid_surrogate_keys(
    spark, folder, query
):
    result = query(spark, folder)
    assert_matches_sql(
        result.drop(result.columns[0]), DIMENSIONS[query], connect_duckdb(folder)
    )
    keys = [row[0] for row in result.collect()]
    assert len(set(keys) - {None, -1}) == len(keys)
