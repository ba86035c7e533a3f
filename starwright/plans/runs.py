"""Warehouse runs, identified by their ``run_at`` timestamp, and the log of their completed steps."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.rows import union_all
from starwright.sources import folders

# Default run timestamp for a delivery with no received time.
UNDATED_RUN = datetime(1970, 1, 1)

_MARKER_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


def list_run_times(*tables: DataFrame) -> list[datetime]:
    """Return the distinct ``run_at`` values across the tables, in ascending order."""
    runs = union_all(table.select("run_at") for table in tables).distinct()
    return sorted(row.run_at for row in runs.collect())


def get_last_received_time(landing: DataFrame) -> datetime:
    """Return when the last file of a landing table arrived, as the time of the run that loads them."""
    return landing.selectExpr("max(received_at)").first()[0] or UNDATED_RUN


def get_batch_number(run_at: datetime) -> int:
    """Return a run's batch number in microseconds since the epoch. Later runs have higher numbers."""
    return (run_at - UNDATED_RUN) // timedelta(microseconds=1)


@dataclass(frozen=True)
class LoadLog:
    """Log of completed load steps, stored as one empty marker file per run and step."""

    spark: SparkSession
    folder: str

    def completed(self) -> set[tuple[datetime, str]]:
        """Return the ``(run_at, step)`` pairs recorded so far."""
        markers = (
            name.split("-") for name in folders.list_names(self.spark, self.folder)
        )
        return {
            (datetime.strptime(timestamp, _MARKER_TIME_FORMAT), step)
            for timestamp, step in markers
        }

    def record(self, run_at: datetime, step: str) -> None:
        """Mark a step as complete. Call this only after its tables have been written."""
        folders.create_marker(
            self.spark, f"{self.folder}/{run_at:{_MARKER_TIME_FORMAT}}-{step}"
        )
