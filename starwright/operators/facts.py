"""Accumulating snapshot facts: rows are inserted once and later updated from completion events.

An event has a key, ``accm_txn_complete_time`` and ``received_at``. The most recently received event
takes precedence, with ties broken by the latest completion time. The fact table stores when each
completion was received, so applying events is idempotent and order-independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, when

from starwright.functions.sql import quoted
from starwright.functions.times import hours_between
from starwright.operators.batches import BatchKeys
from starwright.operators.rows import first_per_key

CREATE_TIME_COLUMN = "accm_txn_create_time"
COMPLETE_TIME_COLUMN = "accm_txn_complete_time"
PROCESS_HOURS_COLUMN = "txn_process_time_hours"
COMPLETION_RECEIVED_COLUMN = "completion_received_at"

_IS_NEWER = f"_report > named_struct('received', {COMPLETION_RECEIVED_COLUMN}, 'time', {COMPLETE_TIME_COLUMN})"


def deduplicate_lines(
    batch_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch to the fact table's grain, keeping the first row per non-null key."""
    return first_per_key(batch_df.filter(f"{quoted(key)} IS NOT NULL"), [key], order_by)


def find_new_lines(
    fact_df: DataFrame, batch_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each batch key that is not yet in ``fact_df``."""
    return exclude_existing_lines(
        BatchKeys(batch_df, key).narrow(fact_df), batch_df, key, order_by
    )


def exclude_existing_lines(
    existing_df: DataFrame, batch_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch and drop the keys already in ``existing_df``.

    Like :func:`find_new_lines`, but takes a fact table already pruned to the batch's keys.
    """
    # An anti join would be pushed below the deduplication, where a hot key would skew one task.
    existing_keys_df = existing_df.selectExpr(quoted(key), "true AS _loaded")
    joined_df = deduplicate_lines(batch_df, key, order_by).join(
        existing_keys_df, key, "left"
    )
    return joined_df.filter("_loaded IS NULL").drop("_loaded")


def add_accumulating_columns(lines_df: DataFrame, created_at: Column) -> DataFrame:
    """Add the creation time and initialise the completion columns to null."""
    null_ts = expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return lines_df.withColumns(
        {
            CREATE_TIME_COLUMN: created_at,
            COMPLETE_TIME_COLUMN: null_ts,
            PROCESS_HOURS_COLUMN: expr("bigint(NULL)"),
            COMPLETION_RECEIVED_COLUMN: null_ts,
        }
    )


def get_latest_completions(completions_df: DataFrame, key: str) -> DataFrame:
    """Return the latest completion event per key, ignoring null keys and null completion times."""
    valid_df = completions_df.filter(
        f"{quoted(key)} IS NOT NULL AND {COMPLETE_TIME_COLUMN} IS NOT NULL"
    )
    return first_per_key(
        valid_df, [key], [desc("received_at"), desc(COMPLETE_TIME_COLUMN)]
    )


def _reports(completions_df: DataFrame, key: str) -> DataFrame:
    return get_latest_completions(completions_df, key).selectExpr(
        quoted(key),
        f"named_struct('received', received_at, 'time', {COMPLETE_TIME_COLUMN}) AS _report",
    )


def find_completion_updates(
    fact_df: DataFrame, completions_df: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the completion events that would update a fact row, with that row's ``keep`` columns."""
    return (
        BatchKeys(completions_df, key)
        .narrow(fact_df)
        .join(_reports(completions_df, key), key)
        .filter(_IS_NEWER)
        .selectExpr(
            *map(quoted, [key, *keep]),
            f"_report.time AS {COMPLETE_TIME_COLUMN}",
            "_report.received AS received_at",
        )
    )


def apply_completions(
    fact_df: DataFrame, completions_df: DataFrame, key: str, mode: str = "boundary"
) -> DataFrame:
    """Update completion times and processing hours, without inserting or deleting fact rows."""
    is_newer = expr(_IS_NEWER)
    updates = {
        COMPLETE_TIME_COLUMN: col("_report.time"),
        PROCESS_HOURS_COLUMN: hours_between(
            col(CREATE_TIME_COLUMN), col("_report.time"), mode
        ),
        COMPLETION_RECEIVED_COLUMN: col("_report.received"),
    }
    return (
        fact_df.join(_reports(completions_df, key), key, "left")
        .withColumns(
            {
                c: when(is_newer, new_value).otherwise(col(c))
                for c, new_value in updates.items()
            }
        )
        .drop("_report")
    )


def check_completions(
    fact_df: DataFrame, key: str, mode: str = "boundary"
) -> DataFrame:
    """Return the fact rows whose completion is missing or invalid, with stored and expected hours.

    ``problem`` is the first match among ``open``, ``no_create_time``, ``mismatch`` (the stored
    hours differ from those computed from the timestamps) and ``negative``.
    """
    expected_hours = hours_between(
        col(CREATE_TIME_COLUMN), col(COMPLETE_TIME_COLUMN), mode
    )
    violation_type = f"""CASE
        WHEN {COMPLETE_TIME_COLUMN} IS NULL THEN 'open'
        WHEN {CREATE_TIME_COLUMN} IS NULL THEN 'no_create_time'
        WHEN NOT {PROCESS_HOURS_COLUMN} <=> expected_hours THEN 'mismatch'
        WHEN expected_hours < 0 THEN 'negative'
    END AS problem"""
    return (
        fact_df.withColumn("expected_hours", expected_hours)
        .selectExpr(
            quoted(key),
            violation_type,
            f"{PROCESS_HOURS_COLUMN} AS stored_hours",
            "expected_hours",
        )
        .filter("problem IS NOT NULL")
    )
