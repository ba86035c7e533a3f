"""Tests for streaming recovery when a job fails after writing a micro-batch but before Spark commits it."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc

from starwright.operators.history import build_history
from starwright.plans import updates
from starwright.plans.warehouse import PRICE_HISTORY, SEGMENT_HISTORY, HistoryTable
from starwright.queries import streaming_sql, warehouse_sql
from starwright.sources.tables import SourceTables
from starwright.streaming import facts, inbox, landing, monitors
from tests.brute_force import records
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb


@pytest.fixture
def sources(spark, odd_folder):
    return SourceTables(spark, odd_folder)


@pytest.fixture
def stream(sources, tmp_path):
    """Replay a source table in two batches, with file modification times in reverse order."""

    def create_replay(table_name, *order_by):
        replay = inbox.TableReplay(
            sources[table_name], order_by, f"{tmp_path}/{table_name}", min_batches=2
        )
        for age_minutes, file in enumerate(
            sorted(tmp_path.glob(f"{table_name}/*/part-*"))
        ):
            os.utime(file, (0, 1_700_000_000 - 60 * age_minutes))
        return replay

    return create_replay


@pytest.fixture
def crash_and_restart(monkeypatch):
    def start_failing_query(stream_df, handle_batch, *args, **kwargs):
        def handle_batch_then_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise ConnectionError("lost on purpose")

        return inbox.start(stream_df, handle_batch_then_fail, *args, **kwargs)

    def run(start_job, *replays):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost on purpose"
        ):
            for module in (facts, landing, monitors):
                patch.setattr(module, "start", start_failing_query)
            inbox.backfill(start_job, *replays)
        assert all([replay.deliver_next() for replay in replays])
        restarted_query = start_job(*(replay.stream() for replay in replays))
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            0,
            1,
        ]

    return run


@pytest.fixture
def assert_stored(odd_folder):
    conn = connect_duckdb(odd_folder)
    return lambda stored_df, sql: assert_matches_sql(
        stored_df.select(conn.sql(sql).columns), sql, conn
    )


def test_applies_completions_arriving_in_reverse_order(
    sources, stream, crash_and_restart, assert_stored, tmp_path
):
    fact_table = updates.write_fact_table(
        updates.build_accumulating_fact(
            sources["src_order_items"], sources["src_orders"]
        ),
        f"{tmp_path}/fact",
    )
    feed = stream("completion_feed", desc("received_at"))
    crash_and_restart(
        lambda df: facts.stream_completions(df, fact_table, str(tmp_path)), feed
    )
    assert_stored(fact_table.read(), warehouse_sql.COMPLETED_FACT)


def test_order_lines_are_loaded_or_quarantined_exactly_once(
    spark, sources, stream, crash_and_restart, assert_stored, tmp_path
):
    loader = facts.LineLoader(spark, str(tmp_path))
    items = stream("src_order_items", "run_at", "row_no")
    prices_df = build_history(sources["src_products"], PRICE_HISTORY)
    crash_and_restart(
        lambda df: loader.start(
            df, sources["src_orders"], sources["src_shipments"], prices_df
        ),
        items,
    )
    assert_stored(loader.fact.read(), streaming_sql.RESOLVED_LINES)
    assert_stored(
        loader.quarantine.read(), "FROM src_order_items WHERE order_item_id IS NULL"
    )


def test_restart_does_not_duplicate_history_versions(
    spark, stream, crash_and_restart, assert_stored, tmp_path
):
    history = HistoryTable(spark, f"{tmp_path}/history", SEGMENT_HISTORY)
    snapshots = stream("src_customers", "run_at", "customer_id")
    crash_and_restart(
        lambda df: facts.stream_history(df, history, str(tmp_path)), snapshots
    )
    assert_stored(history.read(), streaming_sql.SEGMENT_VERSIONS)


def test_files_are_staged_exactly_once(
    spark, stream, crash_and_restart, odd_folder, tmp_path
):
    stager = landing.LandingStager(spark, str(tmp_path), ["orders"])
    crash_and_restart(stager.start, stream("landing_files", "file_id"))
    stored_df = (
        stager.tables["orders"]
        .read()
        .unionByName(stager.quarantine.read(), allowMissingColumns=True)
    )
    expected = [
        (record.file_id, record.record_no, record.error_kind)
        for record in records(odd_folder, "orders")
    ]
    assert_rows(stored_df.select("file_id", "record_no", "error_kind"), expected)


def test_daily_counts_recover_state_after_restart(
    spark, stream, crash_and_restart, assert_stored, tmp_path
):
    monitor = monitors.DailyCompletionMonitor(spark, str(tmp_path))
    feed = stream("completion_feed", desc("received_at"))
    crash_and_restart(lambda df: monitor.start(df, state_partitions=3), feed)
    assert_stored(monitor.counts(), streaming_sql.DAILY_REPORT_COUNTS)


def test_on_time_report_retracts_late_count_without_growing_state(
    spark, table, tmp_path
):
    completed_at = datetime(2015, 1, 1)
    on_time = datetime(2015, 1, 3)
    late = datetime(2015, 2, 1)
    schema = "order_item_id long, accm_txn_complete_time timestamp_ntz, received_at timestamp_ntz"
    monitor = monitors.DailyCompletionMonitor(spark, str(tmp_path))
    counts_per_batch = []
    for received_times in ([late, late], [on_time, late, on_time], [on_time, late]):
        feed_df = table(
            schema, *((1, completed_at, received_at) for received_at in received_times)
        )
        feed_df.write.parquet(f"{tmp_path}/feed", mode="append")
        query = monitor.start(
            inbox.Inbox(spark, f"{tmp_path}/feed", feed_df.schema).stream(),
            state_partitions=2,
        )
        query.awaitTermination()
        assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [
            1
        ]
        counts_per_batch += [tuple(row) for row in monitor.counts().collect()]
    assert counts_per_batch == [
        (completed_at.date(), 1, 1),
        (completed_at.date(), 1, 0),
        (completed_at.date(), 1, 0),
    ]


def test_reports_are_buffered_until_lines_arrive(
    spark, sources, stream, crash_and_restart, assert_stored, tmp_path
):
    monitor = monitors.OverdueLineMonitor(spark, str(tmp_path))
    items = stream("src_order_items", "row_no")
    feed = stream("completion_feed", "received_at")
    crash_and_restart(
        lambda *streams: monitor.start(*streams, sources["src_orders"]), items, feed
    )
    max_received_at_sql = "(SELECT max(received_at) FROM completion_feed)"
    open_alerts_sql = (
        f"FROM ({streaming_sql.OVERDUE_LINES}) WHERE due_time < {max_received_at_sql}"
    )
    assert_stored(monitor.open_alerts(), open_alerts_sql)
    assert_stored(monitor.write_alerts(), streaming_sql.OVERDUE_LINES)
    due_before_2017_sql = (
        f"FROM ({streaming_sql.OVERDUE_LINES}) WHERE due_time < '2017-01-01'"
    )
    assert_stored(monitor.write_alerts(now=datetime(2017, 1, 1)), due_before_2017_sql)


def test_alert_is_raised_mid_stream_and_retracted_by_late_report(
    spark, table, tmp_path
):
    orders_df = table(
        "order_id long, order_date string",
        (1, "01/01/2015 00:00"),
        (2, "01/20/2015 00:00"),
    )
    items_df = table(
        "row_no long, order_item_id long, order_id long",
        (1, 10, 1),
        (2, 11, 1),
        (3, 20, 2),
    )
    feed_df = table(
        "order_item_id long, accm_txn_complete_time timestamp_ntz, received_at timestamp_ntz",
        (10, datetime(2015, 1, 2), datetime(2015, 1, 10)),
        (11, datetime(2015, 1, 3), datetime(2015, 3, 1)),
    )
    replays = [
        inbox.TableReplay(items_df, ["row_no"], f"{tmp_path}/items", min_batches=1),
        inbox.TableReplay(feed_df, ["received_at"], f"{tmp_path}/feed"),
    ]
    monitor = monitors.OverdueLineMonitor(spark, str(tmp_path))
    alerts_per_batch = []
    while sum(replay.deliver_next() for replay in replays):
        monitor.start(
            *(replay.stream() for replay in replays), orders_df
        ).awaitTermination()
        alerts_per_batch.append(
            [row.order_item_id for row in monitor.open_alerts().collect()]
        )
    assert alerts_per_batch == [[11], [20]]
