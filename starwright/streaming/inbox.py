"""Streaming file sources that read incoming Parquet files from inbox folders."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starwright.sources import folders

MIN_REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Inbox:
    """A streaming file source that reads oldest files first, up to ``files_per_batch`` per micro-batch."""

    spark: SparkSession
    folder: str
    schema: StructType
    files_per_batch: int = 1000

    def stream(self) -> DataFrame:
        """Read existing and newly arriving files as a stream."""
        # With the default maxFileAge, Spark skips files over a week older than the newest it has seen.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(self.schema).parquet(self.folder)


class TableReplay:
    """Replays a table, range-partitioned by ``order_by``, into a new inbox one batch at a time.

    Each file is roughly the size of an input split, and each batch has at most one file per core.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        folder: str,
        min_batches: int = MIN_REPLAY_BATCHES,
    ) -> None:
        spark = df.sparkSession
        self._waiting = f"{folder}/waiting"
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = max(min_batches * num_cores, df.rdd.getNumPartitions())
        df.repartitionByRange(num_partitions, *order_by).write.parquet(self._waiting)
        files = [
            name
            for name in folders.list_names(spark, self._waiting)
            if name.startswith("part-")
        ]
        self._batches = batched(
            files, min(math.ceil(len(files) / min_batches), num_cores)
        )
        folders.create_folder(spark, f"{folder}/inbox")
        self._inbox = Inbox(
            spark, f"{folder}/inbox", df.schema, files_per_batch=len(files)
        )

    def stream(self) -> DataFrame:
        """Read the batches delivered so far as a stream."""
        return self._inbox.stream()

    def deliver_next(self) -> bool:
        """Move the next batch of files into the inbox. Return ``False`` if there was none left."""
        batch_files = next(self._batches, ())
        for name in batch_files:
            folders.move(
                self._inbox.spark,
                f"{self._waiting}/{name}",
                f"{self._inbox.folder}/{name}",
            )
        return bool(batch_files)


def backfill(start_job: Callable[..., StreamingQuery], *replays: TableReplay) -> None:
    """Run a streaming job over the given replays until all their batches are processed.

    Each batch is delivered only after the job has processed the previous one, so ordering does not
    depend on file modification times, which are unreliable on object stores.
    """
    while sum(replay.deliver_next() for replay in replays):
        start_job(*(replay.stream() for replay in replays)).awaitTermination()


def start(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle_batch``, checkpointing under ``folder``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such
    as ``"1 minute"``. After a failure, the last batch is retried with the same batch ID, so handlers
    must be idempotent.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handle_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        process_cached_batch
    )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{folder}/_progress")
        .start()
    )
