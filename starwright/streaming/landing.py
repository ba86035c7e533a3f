"""Stream landing files into staging tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from starwright import model
from starwright.model import bigint, text
from starwright.operators.rows import union_all
from starwright.session import checkpoint, map_concurrently
from starwright.sources.landing import (
    REJECT_SCHEMA,
    UNREADABLE_FILE_ERROR,
    decode_files,
    record_schema,
    get_rejected_records,
    get_valid_records,
)
from starwright.sources.parquet import BatchTable
from starwright.sources.tables import FILE_ENTITIES
from starwright.spec import TableSpec
from starwright.streaming.inbox import start

LOAD_LOG = TableSpec(
    "load_log",
    (
        bigint("file_id"),
        text("entity"),
        text("status"),
        bigint("staged_records"),
        bigint("rejected_records"),
    ),
)


class LandingStager:
    """Appends valid records to per-entity staging tables, quarantines rejects and writes a load log."""

    def __init__(
        self, spark: SparkSession, folder: str, entities: Sequence[str] = FILE_ENTITIES
    ) -> None:
        self.folder = folder
        self.tables = {
            name: BatchTable(
                spark, f"{folder}/{name}", record_schema(model.FILE_LAYOUTS[name].table)
            )
            for name in entities
        }
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", REJECT_SCHEMA)
        self.log = BatchTable(spark, f"{folder}/load_log", LOAD_LOG.schema)

    def start(self, landing_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start staging a stream of landing files, ignoring entities that are not configured."""
        filtered_df = landing_df.filter(col("entity").isin(*self.tables))
        return start(filtered_df, self._stage, self.folder, every)

    def _stage(self, files: DataFrame, batch: int) -> None:
        def stage_entity(name: str) -> DataFrame:
            decoded_df = checkpoint(decode_files(files, model.FILE_LAYOUTS[name]))
            self.tables[name].publish(batch, get_valid_records(decoded_df))
            return get_rejected_records(decoded_df)

        rejected_dfs = map_concurrently(files.sparkSession, stage_entity, self.tables)
        self.quarantine.publish(batch, union_all(rejected_dfs))
        self.log.publish(batch, self._log_entries(files, batch))

    def _log_entries(self, files: DataFrame, batch: int) -> DataFrame:
        """Return the load status and the staged and rejected record counts for each file in the batch."""
        staged_dfs = [
            table.read_batches([batch]).selectExpr("file_id", "'staged' AS outcome")
            for table in self.tables.values()
        ]
        rejected_df = self.quarantine.read_batches([batch]).selectExpr(
            "file_id",
            f"if(error_kind = '{UNREADABLE_FILE_ERROR}', 'unreadable', 'rejected') AS outcome",
        )
        counts_df = (
            union_all([*staged_dfs, rejected_df])
            .groupBy("file_id")
            .agg(
                expr("count_if(outcome = 'staged') AS staged_records"),
                expr("count_if(outcome = 'rejected') AS rejected_records"),
                expr("bool_or(outcome = 'unreadable') AS unreadable"),
            )
        )
        status_sql = """CASE
            WHEN unreadable THEN 'unreadable'
            WHEN rejected_records > 0 THEN 'with_rejects'
            ELSE 'clean'
        END AS status"""
        entries_df = files.select("file_id", "entity").join(
            counts_df, "file_id", "left"
        )
        return entries_df.fillna(0, ["staged_records", "rejected_records"]).selectExpr(
            "*", status_sql
        )
