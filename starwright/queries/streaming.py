"""Streaming jobs, each backfilled from a stored table in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starwright.operators.history import VALIDITY, build_history
from starwright.plans import updates
from starwright.plans.warehouse import PRICE_HISTORY, SEGMENT_HISTORY, HistoryTable
from starwright.queries.warehouse import ACCUMULATING_COLUMNS
from starwright.session import (
    checkpoint,
    map_concurrently,
    new_scratch_path,
    temporary_folder,
)
from starwright.sources.tables import FILE_ENTITIES, SourceTables
from starwright.streaming.facts import LineLoader, stream_completions, stream_history
from starwright.streaming.inbox import TableReplay, backfill
from starwright.streaming.landing import LandingStager
from starwright.streaming.monitors import DailyCompletionMonitor, OverdueLineMonitor

FEED_ORDER = ["received_at", "order_item_id", "accm_txn_complete_time"]


def _backfill(
    start_job: Callable[..., StreamingQuery], *tables: tuple[DataFrame, list[str]]
) -> None:
    """Run a job on streams replayed from ``(df, sort_columns)`` pairs, then delete the replay files."""
    spark = tables[0][0].sparkSession
    with temporary_folder(spark, "replay") as folder:
        replays = map_concurrently(
            spark,
            lambda i: TableReplay(*tables[i], f"{folder}/{i}"),
            range(len(tables)),
        )
        backfill(start_job, *replays)


def stream_completions_into_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Apply completions to the fact table as they arrive and return the table once the feed ends."""
    sources = SourceTables(spark, folder)
    output_path = new_scratch_path(spark, "completions")
    lines_df = updates.build_accumulating_fact(
        sources["src_order_items"], sources["src_orders"]
    )
    fact = updates.write_fact_table(lines_df, f"{output_path}/fact")
    _backfill(
        lambda feed_df: stream_completions(feed_df, fact, output_path),
        (sources["completion_feed"], FEED_ORDER),
    )
    return fact.read().select(*ACCUMULATING_COLUMNS)


def stream_lines_into_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load each incoming order line once, with the price as of its run, and return the fact table."""
    sources = SourceTables(spark, folder)
    loader = LineLoader(spark, new_scratch_path(spark, "lines"))
    price_history_df = checkpoint(build_history(sources["src_products"], PRICE_HISTORY))
    _backfill(
        lambda items_df: loader.start(
            items_df, sources["src_orders"], sources["src_shipments"], price_history_df
        ),
        (sources["src_order_items"], ["run_at", "row_no"]),
    )
    return loader.fact.read().select(
        "order_item_id",
        "loaded_at",
        "order_id",
        "order_customer_id",
        "shipping_mode",
        "product_price",
        "order_item_total",
    )


def stream_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain SCD Type 2 segment history from a stream of customer snapshots and return all versions."""
    output_path = new_scratch_path(spark, "segments")
    history = HistoryTable(spark, f"{output_path}/history", SEGMENT_HISTORY)
    snapshots_df = SourceTables(spark, folder)["src_customers"]
    _backfill(
        lambda df: stream_history(df, history, output_path),
        (snapshots_df, ["run_at", "customer_id"]),
    )
    return history.read().select(
        "customer_id", "version_no", *VALIDITY, "customer_segment", "customer_email"
    )


def stream_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage text files and workbooks as they arrive and return the load log."""
    landing_df = SourceTables(spark, folder)["landing_files"]
    stager = LandingStager(spark, new_scratch_path(spark, "staging"))
    _backfill(
        stager.start,
        (landing_df.filter(landing_df.entity.isin(*FILE_ENTITIES)), ["file_id"]),
    )
    return stager.log.read()


def stream_daily_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running counts of completion events per day, including late arrivals."""
    feed_df = SourceTables(spark, folder)["completion_feed"]
    monitor = DailyCompletionMonitor(
        spark, new_scratch_path(spark, "daily-completions")
    )
    _backfill(
        lambda df: monitor.start(df, spark.sparkContext.defaultParallelism),
        (feed_df, FEED_ORDER),
    )
    return monitor.counts()


def stream_overdue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Match the order line and completion streams and return the lines not completed within a week."""
    sources = SourceTables(spark, folder)
    monitor = OverdueLineMonitor(spark, new_scratch_path(spark, "overdue"))
    _backfill(
        lambda items_df, feed_df: monitor.start(
            items_df, feed_df, sources["src_orders"]
        ),
        (sources["src_order_items"], ["row_no"]),
        (sources["completion_feed"], FEED_ORDER),
    )
    return monitor.write_alerts()
