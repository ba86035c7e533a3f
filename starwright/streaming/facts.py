"""Streaming updates to the fact table and the customer history dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType

from starwright import model
from starwright.operators.batches import BatchKeys
from starwright.operators.facts import exclude_existing_lines
from starwright.operators.history import lookup_as_of
from starwright.plans.lines import LINE_ID, assemble_lines
from starwright.plans.updates import write_completions
from starwright.plans.warehouse import HistoryTable
from starwright.session import run_concurrently
from starwright.sources.parquet import BatchTable, PartitionedTable
from starwright.sources.tables import SOURCE_TABLES
from starwright.streaming.inbox import start
from starwright.streaming.ranges import RangeIndexedBatchTable

BATCHES_PER_FULL_MERGE = 16

STREAMED_LINES = model.ORDER_ITEMS.extended(
    model.timestamp("loaded_at"),
    *model.ORDERS.pick("order_customer_id"),
    *model.SHIPMENTS.pick("shipping_mode"),
    *model.PRODUCTS.pick("product_price"),
)


def stream_completions(
    feed: DataFrame, fact: PartitionedTable, folder: str, every: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch of completion events to the fact table.

    The fact table records when each completion was received, so the stream needs no state or
    watermark. Late events are always accepted, and an older event never overwrites a newer one.
    """
    return start(
        feed, lambda batch_df, _: write_completions(fact, batch_df), folder, every
    )


def stream_history(
    snapshots_df: DataFrame,
    history: HistoryTable,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of snapshot rows into a dimension. Rows must arrive in ``run_at`` order.

    A batch may contain multiple runs or a partial run. The stream must be the dimension's only writer.
    Most batches merge only their own keys; a periodic full merge consolidates all open versions.
    """
    has_integer_ids = isinstance(history.spec.natural_key.type, IntegralType)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.merge(
            batch_df,
            batch_id,
            partial=has_integer_ids and batch_id % BATCHES_PER_FULL_MERGE > 0,
        )

    return start(snapshots_df, merge_batch, folder, every)


class LineLoader:
    """Loads incoming order lines into a fact table exactly once and quarantines rows with a null ID.

    Lines are deduplicated against the fact table, so duplicates are detected however late they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.fact = RangeIndexedBatchTable(
            spark, f"{folder}/fact", STREAMED_LINES.schema, ranges={LINE_ID: LINE_ID}
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", SOURCE_TABLES["src_order_items"].schema
        )

    def start(
        self,
        order_items: DataFrame,
        orders: DataFrame,
        shipments: DataFrame,
        products: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start loading order lines, enriched from static orders, shipments and a product dimension."""
        prices_df = products.select(
            "product_card_id", "recorded_at", "scd_end_date", "product_price"
        )
        order_tables = [
            orders.select("order_id", "order_customer_id"),
            shipments.select("order_id", "shipping_mode"),
        ]

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            existing_df = self.fact.matching(BatchKeys(batch_df, LINE_ID))
            new_lines_df = exclude_existing_lines(
                existing_df, batch_df, LINE_ID, ["run_at", "row_no"]
            )
            pruned_tables = map(BatchKeys(batch_df, "order_id").narrow, order_tables)
            enriched_df = lookup_as_of(
                assemble_lines(new_lines_df, *pruned_tables).withColumnRenamed(
                    "run_at", "loaded_at"
                ),
                prices_df,
                {"product_id_rfid": "product_card_id"},
                at="loaded_at",
                since="recorded_at",
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.fact.publish(batch_id, enriched_df),
                lambda: self.quarantine.publish(
                    batch_id, batch_df.filter(col(LINE_ID).isNull())
                ),
            )

        return start(order_items, load_batch, self.folder, every)
