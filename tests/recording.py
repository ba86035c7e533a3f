"""Capture executed query plans and task metrics for a block of test code using a temporary Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class QueryRecording:
    """Physical plans of all queries, including writes, and their total input, shuffle and output metrics."""

    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    bytes_shuffled: int = 0

    def add(self, event: dict) -> None:
        if event["Event"].endswith("SQLExecutionStart"):
            self.plans.append(event["physicalPlanDescription"])
        elif metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.rows_written += metrics["Output Metrics"]["Records Written"]
            self.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


@contextmanager
def record(spark: SparkSession, log_dir: Path) -> Iterator[QueryRecording]:
    """Yield a recording that is populated when the context exits. ``log_dir`` must be empty."""
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    recording = QueryRecording()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield recording
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events", encoding="utf-8") as event_log:
        for line in event_log:
            recording.add(json.loads(line))
