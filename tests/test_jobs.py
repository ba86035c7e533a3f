"""Tests for batch job idempotency, failure recovery and strict mode."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import asc, col, desc, lit

from starwright import model
from starwright.plans import loading, preparation, source_database, updates, validation
from starwright.plans.inputs import Staging
from starwright.plans.warehouse import Warehouse
from starwright.queries import warehouse_sql
from starwright.sources.parquet import PartitionedTable
from starwright.sources.tables import SourceTables
from starwright.spec import DataQualityError
from tests.brute_force import read_valid_records
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb
from tests.odd_tables import RUN_TIMESTAMPS


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


@pytest.fixture
def sources(spark, odd_folder):
    return SourceTables(spark, odd_folder)


def test_prepared_files_are_sorted_and_order_items_preserve_input_order(
    sources, odd_folder, tmp_path
):
    preparation.prepare_sources(sources["landing_files"], str(tmp_path))

    def read_ids(entity):
        separator = model.PREPARED_LAYOUTS[entity].format.separator
        lines_per_file = [
            file.read_text().splitlines()
            for file in sorted(list_data_files(tmp_path / entity))
        ]
        assert {lines[0] for lines in lines_per_file} == {
            separator.join(model.ENTITIES[entity].columns)
        }
        raw_ids = [
            line.partition(separator)[0]
            for lines in lines_per_file
            for line in lines[1:]
        ]
        return [int(raw_id) if raw_id else None for raw_id in raw_ids]

    assert read_ids("order_items") == [
        row["order_item_id"] for row in read_valid_records(odd_folder, "extract")
    ]
    for entity in model.ENTITIES.keys() - {"order_items"}:
        assert read_ids(entity) == sorted(
            set(read_ids(entity)), key=lambda n: (n is None, n)
        )


def test_strict_preparation_failure_writes_only_quarantine(sources, tmp_path):
    with pytest.raises(DataQualityError, match="cannot be read in full"):
        preparation.prepare_sources(
            sources["landing_files"], str(tmp_path), strict=True
        )
    assert [path.name for path in tmp_path.iterdir()] == ["quarantine"]
    with pytest.raises(Exception, match="not a time"):
        preparation.orders(sources["wide_extract"], ["line_no"], strict=True).collect()


def test_staging_failure_prevents_warehouse_load(spark, sources, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/star")
    with pytest.raises(DataQualityError):
        loading.stage_then_load(
            sources["landing_files"],
            sources["place_lookup"],
            str(tmp_path),
            warehouse,
            RUN_TIMESTAMPS[0],
            strict=True,
        )
    assert not (tmp_path / "star").exists()


def test_bulk_load_loads_or_quarantines_every_record(spark, sources, tmp_path):
    outcomes_df = source_database.load_source_database(
        sources["landing_files"], str(tmp_path)
    ).filter("entity = 'orders'")
    loaded_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("orders", "quarantine/orders")
    )
    assert loaded_df.schema == model.ORDERS.schema
    assert_rows(
        loaded_df.select("order_id"),
        outcomes_df.filter("outcome = 'loaded'").select("row_id").collect(),
    )
    assert (
        quarantined_df.filter("record_no > 0").count()
        == outcomes_df.count() - loaded_df.count()
    )


def test_rerun_completes_interrupted_load(
    spark, sources, odd_folder, tmp_path, monkeypatch
):
    staging = Staging.from_sources(sources)
    warehouse = Warehouse(spark, str(tmp_path))
    original_append = PartitionedTable.append

    def raise_connection_error(*_):
        raise ConnectionError

    def fail_after_partial_append(fact_table, df):
        original_append(fact_table, df.filter("order_item_id % 2 = 0"))
        raise_connection_error()

    loading.load_run(staging, warehouse, RUN_TIMESTAMPS[0])
    first_run_files = list_data_files(tmp_path)
    with pytest.raises(DataQualityError, match="refresh it instead"):
        loading.load_warehouse(staging, warehouse)
    for target, attribute, failing_stub in (
        (loading, "add_locations", raise_connection_error),
        (PartitionedTable, "append", fail_after_partial_append),
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(target, attribute, failing_stub)
            loading.refresh_warehouse(staging, warehouse)
        assert warehouse.lines().count() > 0
    with pytest.raises(DataQualityError, match="must be finished"):
        loading.load_run(staging, warehouse, RUN_TIMESTAMPS[2])

    loading.refresh_warehouse(staging, warehouse)
    assert_matches_sql(
        validation.run_totals(warehouse),
        warehouse_sql.ADDITIONS_PER_RUN,
        connect_duckdb(odd_folder),
    )
    files_after_recovery = list_data_files(tmp_path)
    loading.refresh_warehouse(staging, warehouse)
    assert first_run_files < files_after_recovery == list_data_files(tmp_path)
    with pytest.raises(DataQualityError, match="older than"):
        loading.load_run(staging, warehouse, datetime(2016, 1, 1))


def test_validation_reconciles_entire_fact_table_in_both_directions(
    spark, sources, table, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    items_df = sources["src_order_items"].select("order_item_id")
    loading.load_warehouse(Staging.from_sources(sources), warehouse)
    assert (
        "customer_password"
        not in spark.read.parquet(f"{tmp_path}/dim_customer").columns
    )
    valid_df = warehouse.fact.read().checkpoint()
    min_id_df, max_id_df = (
        valid_df.orderBy(sort_order("order_item_id")).limit(1)
        for sort_order in (asc, desc)
    )

    def assert_validation_fails(fact_df, expected_error, *validation_args):
        warehouse.fact.replace(fact_df)
        with pytest.raises(DataQualityError, match=expected_error):
            validation.validate_warehouse(warehouse, *validation_args)

    later_run_args = max_id_df, [datetime(2030, 1, 1)]
    validation.validate_warehouse(warehouse, *later_run_args)
    assert_validation_fails(
        valid_df, "'fact_rows': 0", items_df.union(table("order_item_id long", (999,)))
    )
    assert_validation_fails(
        valid_df.union(min_id_df.withColumn("order_item_id", lit(999))),
        "'has_source': False",
        items_df,
    )
    assert_validation_fails(valid_df, "'has_source': False", items_df.limit(0))
    assert_validation_fails(
        valid_df.union(min_id_df), "'fact_rows': 2", *later_run_args
    )
    assert_validation_fails(
        valid_df.exceptAll(min_id_df).union(
            min_id_df.withColumn("customer_key", lit(5))
        ),
        "customer_key",
        *later_run_args,
    )
    warehouse.locations.replace(warehouse.locations.read().limit(0).checkpoint())
    assert_validation_fails(valid_df, "location_key", items_df)


def test_load_reports_dropped_columns_that_fail_cleaning_checks(
    spark, sources, tmp_path, caplog
):
    staging = Staging.from_sources(sources)
    warehouse = Warehouse(spark, str(tmp_path))
    modified_staging = replace(
        staging,
        products=staging.products.withColumn(
            "product_description", lit(None).cast("string")
        ),
        order_addresses=staging.order_addresses.withColumn(
            "order_zipcode", lit("12345")
        ),
        shipments=staging.shipments.withColumn(
            "late_delivery_risk", col("order_id") % 2
        ),
    )
    loading.load_warehouse(modified_staging, warehouse)
    assert_rows(
        warehouse.cleaning_checks.read().select("column_name", "still_holds"),
        [
            ("product_description", True),
            ("order_zipcode", False),
            ("late_delivery_risk", False),
        ],
    )
    assert "order_zipcode is dropped, but is no longer sparse" in caplog.text


def test_reapplying_completion_feed_writes_no_data_files(sources, tmp_path):
    fact_table = updates.write_fact_table(
        updates.build_accumulating_fact(
            sources["src_order_items"], sources["src_orders"]
        ),
        str(tmp_path),
    )
    assert updates.write_completions(fact_table, sources["completion_feed"])
    files_before_rerun = list_data_files(tmp_path)
    updates.update_completions(fact_table, sources["completion_feed"])
    assert list_data_files(tmp_path) == files_before_rerun
