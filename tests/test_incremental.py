"""Tests that small incremental updates stay cheap regardless of the amount of historical data."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr

from starwright.operators import batches
from starwright.operators.batches import BatchKeys
from starwright.operators.columns import conform_to_schema
from starwright.operators.facts import COMPLETE_TIME_COLUMN, add_accumulating_columns
from starwright.plans import loading, updates
from starwright.plans.inputs import Staging
from starwright.plans.warehouse import (
    PRICE_HISTORY,
    SEGMENT_HISTORY,
    HistoryTable,
    Warehouse,
)
from starwright.sources.parquet import BatchTable, overwrite_table
from starwright.sources.tables import SOURCE_TABLES
from starwright.streaming.facts import LineLoader, stream_history
from starwright.streaming.inbox import Inbox
from starwright.streaming.monitors import OverdueLineMonitor
from starwright.streaming.ranges import RangeIndexedBatchTable
from tests.compare import assert_rows

HISTORY_ROW_COUNT = 50_000
FIRST = datetime(2016, 1, 1)
SECOND = datetime(2016, 2, 1)
# A duplicate of a very old order line, plus two new order lines.
LATE_IDS = [7, HISTORY_ROW_COUNT, HISTORY_ROW_COUNT + 1]


@pytest.fixture
def source(spark, tmp_path):
    """Return a function that appends to a source table: the full history for ``FIRST``, three rows for ``SECOND``."""

    def append_run(table_name, run_at):
        ids_df = spark.range(
            HISTORY_ROW_COUNT + 2 * (table_name in ("src_orders", "src_shipments"))
        )
        ids_df = (
            ids_df
            if run_at == FIRST
            else spark.range(HISTORY_ROW_COUNT + 2).filter(col("id").isin(LATE_IDS))
        )
        run_df = ids_df.selectExpr(
            *(
                f"id AS {column}"
                for column in (
                    "order_id",
                    "order_item_id",
                    "order_customer_id",
                    "customer_id",
                )
            ),
            *(
                f"id + {HISTORY_ROW_COUNT * run_at.month} AS {column}"
                for column in ("row_no", "line_no")
            ),
            *(
                f"TIMESTAMP_NTZ '{run_at}' AS {column}"
                for column in ("run_at", "received_at", COMPLETE_TIME_COLUMN)
            ),
            "'12/31/2015 10:00' AS order_date",
            "'Same Day' AS shipping_mode",
            f"'{run_at:%B}' AS customer_segment",
        )
        conform_to_schema(run_df, SOURCE_TABLES[table_name]).write.parquet(
            f"{tmp_path}/{table_name}", mode="append"
        )
        return spark.read.parquet(f"{tmp_path}/{table_name}")

    return append_run


def inbox(spark, source_dir, table_name):
    return Inbox(
        spark, f"{source_dir}/{table_name}", SOURCE_TABLES[table_name].schema
    ).stream()


def test_narrow_reads_only_files_containing_batch_keys(
    spark, table, recorded, tmp_path, monkeypatch
):
    stored_df = overwrite_table(spark.range(0, HISTORY_ROW_COUNT, 1, 50), str(tmp_path))
    batch_df = table(
        "id long", (7,), (None,), (HISTORY_ROW_COUNT - 9,), (HISTORY_ROW_COUNT - 1,)
    )
    with recorded() as metrics:
        assert_rows(
            BatchKeys(batch_df, "id").narrow(stored_df),
            [(7,), (HISTORY_ROW_COUNT - 9,), (HISTORY_ROW_COUNT - 1,)],
        )
    assert metrics.rows_read <= 2 * HISTORY_ROW_COUNT / 50
    assert BatchKeys(batch_df.limit(0), "id").narrow(stored_df).isEmpty()
    assert_rows(
        BatchKeys(table("id long", (-(2**63),), (5,), (2**63 - 1,)), "id").narrow(
            stored_df
        ),
        [(5,)],
    )
    monkeypatch.setattr(batches, "MAX_BROADCAST_KEYS", 2)
    assert BatchKeys(batch_df, "id").narrow(stored_df).count() == 10


def test_range_index_prunes_batches_without_matching_keys(spark, table, tmp_path):
    def create_ids(*values):
        return table("id long", *((value,) for value in values))

    indexed_table = RangeIndexedBatchTable(
        spark, str(tmp_path), create_ids().schema, ranges={"id": "id"}
    )
    for batch_id, batch_df in enumerate(
        [
            create_ids(-(2**63), -5),
            create_ids(1, 9),
            create_ids(None),
            create_ids(),
            create_ids(10, 19),
            create_ids(10),
        ]
    ):
        indexed_table.publish(batch_id, batch_df)
    # Simulate batch 5 failing just before it is published, and write batch 6 without key range metadata.
    (tmp_path / "_published" / "5").unlink()
    BatchTable(spark, indexed_table.path, indexed_table.schema).publish(
        6, create_ids(30, 31)
    )

    matched_df = indexed_table.matching(BatchKeys(create_ids(-5, 10, 30, None), "id"))
    assert_rows(matched_df, [(-5,), (10,), (30,)])
    assert {file.split("/")[-2] for file in matched_df.inputFiles()} == {
        "batch=0",
        "batch=4",
        "batch=6",
    }


def test_single_late_completion_rewrites_one_file_once(
    spark, table, recorded, tmp_path
):
    lines_df = (
        spark.range(HISTORY_ROW_COUNT).repartition(5).selectExpr("id AS order_item_id")
    )
    lines_df = add_accumulating_columns(lines_df, expr(f"TIMESTAMP_NTZ '{FIRST}'"))
    fact_table = updates.write_fact_table(lines_df, str(tmp_path), rows_per_file=1000)
    feed_df = table(
        f"order_item_id long, {COMPLETE_TIME_COLUMN} timestamp_ntz, received_at timestamp_ntz",
        (7, SECOND, SECOND),
    )
    with recorded() as metrics:
        updates.update_completions(fact_table, feed_df)
    assert metrics.rows_written == 1000 and metrics.rows_read < HISTORY_ROW_COUNT / 10
    assert_rows(
        fact_table.read().selectExpr("count(*)", "sum(txn_process_time_hours)"),
        [(HISTORY_ROW_COUNT, 31 * 24)],
    )


def test_incremental_load_does_not_reprocess_history(spark, source, recorded, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/star")
    static_sources = {
        name: source(f"src_{name}", FIRST) for name in ("orders", "shipments")
    }
    for run_at in (FIRST, SECOND):
        incremental_sources = {
            name: source(f"src_{name}", run_at)
            for name in ("order_addresses", "order_items")
        }
        with recorded() as metrics:
            loading.load_run(
                Staging.of(spark, **static_sources, **incremental_sources),
                warehouse,
                run_at,
            )
    assert metrics.rows_shuffled < 100
    new_lines_df = warehouse.lines().filter(
        f"loaded_at > '{FIRST}' AND first_run_at IS NOT NULL"
    )
    assert_rows(
        new_lines_df.select("order_customer_id", "shipping_mode"),
        [(n, "Same Day") for n in LATE_IDS[1:]],
    )


def test_small_micro_batch_does_not_reprocess_history(
    spark, source, recorded, tmp_path
):
    orders_df = source("src_orders", FIRST)
    shipments_df = source("src_shipments", FIRST)
    loader = LineLoader(spark, f"{tmp_path}/lines")
    monitor = OverdueLineMonitor(spark, f"{tmp_path}/overdue")
    table_names = ("src_order_items", "completion_feed")
    prices_df = spark.createDataFrame([], PRICE_HISTORY.schema)
    for run_at in (FIRST, SECOND):
        for name in table_names:
            source(name, run_at)
        items_stream, feed_stream = (
            inbox(spark, tmp_path, name) for name in table_names
        )
        with recorded() as metrics:
            loader.start(
                items_stream, orders_df, shipments_df, prices_df
            ).awaitTermination()
            monitor.start(
                items_stream, feed_stream, orders_df, due_after_hours=1
            ).awaitTermination()
    assert metrics.rows_shuffled < 100 and metrics.rows_written < 100
    assert (
        loader.fact.read().count()
        == monitor.open_alerts().count()
        == HISTORY_ROW_COUNT + 2
    )


def test_snapshot_micro_batch_processes_only_affected_keys(
    spark, source, recorded, tmp_path
):
    history_table = HistoryTable(spark, f"{tmp_path}/history", SEGMENT_HISTORY)
    for run_at in (FIRST, SECOND):
        snapshots_df = source("src_customers", run_at)
        with recorded() as metrics:
            stream_history(
                inbox(spark, tmp_path, "src_customers"), history_table, str(tmp_path)
            ).awaitTermination()
    assert metrics.rows_shuffled < 100 and metrics.rows_written == 4
    for _ in range(2):
        assert_rows(
            history_table.current().groupBy("version_no").count(),
            [(1, HISTORY_ROW_COUNT + 1), (2, 1)],
        )
        assert history_table.read().count() == HISTORY_ROW_COUNT + 3
        history_table.merge(snapshots_df.limit(0))
