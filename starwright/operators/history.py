"""Type 2 slowly changing dimensions (SCD).

A version is valid from ``scd_start_date`` (inclusive) to ``scd_end_date`` (exclusive), which is null
for the current version. ``recorded_at`` is the time of the first snapshot containing the version.
It equals the start date, except that a member's first version is backdated to 1900 so that older
facts match it. ``last_seen_at`` is the time of the latest snapshot containing the version.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    lag,
    last,
    lead,
    when,
)
from pyspark.sql.types import (
    IntegerType,
    IntegralType,
    LongType,
    StructType,
    TimestampNTZType,
)

from starwright.functions.keys import coalesce_unknown_key, version_key
from starwright.functions.sql import literal, quoted, struct_of
from starwright.functions.times import time_literal
from starwright.operators.columns import project
from starwright.operators.joins import JoinKeys, lookup
from starwright.operators.rows import create_empty_df
from starwright.spec import Field, TableSpec

BEGINNING_OF_TIME = datetime(1900, 1, 1)
VALIDITY = ("scd_start_date", "scd_end_date")


@dataclass(frozen=True)
class HistorySpec:
    """An SCD definition. ``tracked`` fields are versioned (Type 2); ``overwritten`` ones are not (Type 1)."""

    key: str
    natural_key: Field
    tracked: tuple[Field, ...]
    overwritten: tuple[Field, ...] = ()

    @property
    def id(self) -> str:
        return self.natural_key.name

    @property
    def tracked_names(self) -> list[str]:
        return [field.name for field in self.tracked]

    @property
    def attributes(self) -> list[str]:
        return [field.name for field in (*self.overwritten, *self.tracked)]

    @property
    def schema(self) -> StructType:
        fields = (
            Field(self.key, LongType()),
            self.natural_key,
            *(Field(name, TimestampNTZType()) for name in VALIDITY),
            *self.overwritten,
            *self.tracked,
            Field("version_no", IntegerType()),
            Field("recorded_at", TimestampNTZType()),
            Field("last_seen_at", TimestampNTZType()),
        )
        return TableSpec(self.key, fields).schema


def get_current_versions(dimension_df: DataFrame) -> DataFrame:
    """Return the current version of each member."""
    return dimension_df.filter("scd_end_date IS NULL")


def build_history(
    snapshots_df: DataFrame, spec: HistorySpec, at: str = "run_at"
) -> DataFrame:
    """Build a Type 2 dimension by merging snapshots into an empty table. See :func:`scd2_merge`."""
    return scd2_merge(
        create_empty_df(snapshots_df.sparkSession, spec.schema), snapshots_df, spec, at
    )


def scd2_merge(
    dimension_df: DataFrame,
    snapshots_df: DataFrame,
    spec: HistorySpec,
    at: str = "run_at",
) -> DataFrame:
    """Merge snapshot rows into a dimension, using their ``at`` column as the effective time.

    A change to a tracked attribute closes the current version and inserts a new one, even if it
    reverts to earlier values. Other attributes are overwritten on the current version. Members
    missing from a snapshot and closed versions are unchanged, so re-merging a snapshot is idempotent.

    All snapshots are processed in one shuffle, with the same result as merging them sequentially. The
    job fails on a null key, a duplicate key within a snapshot, or a change no newer than the stored data.
    """
    current_df = get_current_versions(dimension_df).selectExpr(
        *map(quoted, [spec.id, *spec.attributes]),
        "last_seen_at AS _at",
        "false AS _incoming",
        f"struct({quoted(spec.key)} AS key, scd_start_date AS start, version_no, recorded_at) AS _stored",
    )
    incoming_df = snapshots_df.selectExpr(
        *map(quoted, [spec.id, *spec.attributes]),
        f"{quoted(at)} AS _at",
        "true AS _incoming",
    )
    window = Window.partitionBy(spec.id).orderBy("_incoming", "_at")
    events_df = _mark_changes(
        current_df.unionByName(incoming_df, allowMissingColumns=True), spec, window
    )
    versions_df = _collapse_to_versions(events_df, spec, window)
    return versions_df.unionByName(dimension_df.filter("scd_end_date IS NOT NULL"))


def _mark_changes(
    events_df: DataFrame, spec: HistorySpec, window: WindowSpec
) -> DataFrame:
    """Flag the rows that start a version in ``_opens``. Rows that cannot be merged fail the job."""
    natural_key = quoted(spec.id)

    def has_changed_sql(columns: list[str]) -> str:
        return f"NOT ({' AND '.join(f'{name} <=> _before.{name}' for name in map(quoted, columns))})"

    def raise_error_sql(message: str) -> str:
        return f"raise_error(concat_ws(' ', {literal(f'{message}: {spec.id}')}, string({natural_key})))"

    starts_version = f"""CASE
        WHEN {natural_key} IS NULL OR _at IS NULL THEN {raise_error_sql("null key or time in a snapshot")}
        WHEN _before IS NULL THEN true
        WHEN _at = _before._at AND _before._incoming THEN {raise_error_sql("repeated key in a snapshot")}
        WHEN _at > _newest_before THEN {has_changed_sql(spec.tracked_names)}
        WHEN {has_changed_sql(spec.tracked_names)} OR _at < _newest_before AND {has_changed_sql(spec.attributes)}
            THEN {raise_error_sql("backdated change")}
        ELSE false
    END"""
    lookback_columns = {
        "_before": lag(expr(struct_of(["_at", "_incoming", *spec.attributes]))).over(
            window
        ),
        "_newest_before": F.max("_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    change_columns = {
        "_opens": expr(starts_version),
        "last_seen_at": greatest("_at", "_newest_before"),
    }
    return (
        events_df.withColumns(lookback_columns)
        .withColumns(change_columns)
        .drop(*lookback_columns)
    )


def _collapse_to_versions(
    events_df: DataFrame, spec: HistorySpec, window: WindowSpec
) -> DataFrame:
    """Keep the last row of each version, which holds its final Type 1 attribute values."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start_event = expr("if(_opens, struct(_at, _stored), NULL)")
    version_offset = first(expr("coalesce(_stored.version_no - 1, 0)")).over(
        running_window
    )
    last_rows_df = events_df.withColumns(
        {
            "_opening": last(start_event, ignorenulls=True).over(running_window),
            "version_no": (
                version_offset + count_if("_opens").over(running_window)
            ).cast("int"),
            "scd_end_date": lead("_at").over(window),
            "_is_last": lead("_opens", default=True).over(window),
        }
    ).filter("_is_last")
    recorded_at = coalesce("_opening._stored.recorded_at", "_opening._at")
    start_date = when(col("version_no") > 1, recorded_at).otherwise(
        time_literal(BEGINNING_OF_TIME)
    )
    versions_df = last_rows_df.withColumns(
        {
            "recorded_at": recorded_at,
            "scd_start_date": coalesce("_opening._stored.start", start_date),
        }
    )
    new_key = version_key(
        spec.id, "version_no", isinstance(spec.natural_key.type, IntegralType)
    )
    surrogate_key = coalesce("_opening._stored.key", new_key)
    return project(versions_df.withColumn(spec.key, surrogate_key), spec.schema.names)


def classify_merge_actions(
    dimension_df: DataFrame, snapshot_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the action that merging one snapshot would apply to each member of either table.

    ``action`` is ``inserted``, ``absent``, ``versioned``, ``overwritten`` or ``unchanged``, and
    ``changed_columns`` lists the attributes that differ, alphabetically.
    """
    attributes_struct = struct_of(spec.attributes)
    current_df = get_current_versions(dimension_df).selectExpr(
        quoted(spec.id), f"{attributes_struct} AS old"
    )
    incoming_df = snapshot_df.selectExpr(quoted(spec.id), f"{attributes_struct} AS new")
    equality_checks = {
        name: f"old.{quoted(name)} <=> new.{quoted(name)}"
        for name in sorted(spec.attributes)
    }
    changed_columns = ", ".join(
        f"if({check}, NULL, {literal(name)})" for name, check in equality_checks.items()
    )
    return current_df.join(incoming_df, spec.id, "full").selectExpr(
        quoted(spec.id),
        f"""CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'absent'
            WHEN old = new THEN 'unchanged'
            WHEN {" AND ".join(equality_checks[name] for name in spec.tracked_names)} THEN 'overwritten'
            ELSE 'versioned'
        END AS action""",
        f"if(old <> new, concat_ws(',', {changed_columns}), '') AS changed_columns",
    )


def check_history(dimension_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return duplicate surrogate keys and members without exactly one current version."""
    key_counts_df = dimension_df.groupBy(spec.key).agg(count("*").alias("n"))
    current_counts_df = dimension_df.groupBy(spec.id).agg(
        expr("count_if(scd_end_date IS NULL) AS n")
    )
    return key_counts_df.unionByName(
        current_counts_df, allowMissingColumns=True
    ).filter("n <> 1")


def is_valid_at(timestamp: Column, since: str = "scd_start_date") -> Column:
    """Return a predicate that is true if a version is valid at ``timestamp``. Null never matches."""
    end_date = col("scd_end_date")
    return (col(since) <= timestamp) & (end_date.isNull() | (timestamp < end_date))


def lookup_key(
    df: DataFrame, dimension_df: DataFrame, spec: HistorySpec, join_key: str
) -> DataFrame:
    """Add the surrogate key of the current version matching ``join_key``, or -1 if there is none."""
    current_df = get_current_versions(dimension_df).select(spec.id, spec.key)
    return lookup(df, current_df, {join_key: spec.id}).withColumn(
        spec.key, coalesce_unknown_key(spec.key)
    )


def lookup_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    on: JoinKeys,
    at: str,
    since: str = "scd_start_date",
) -> DataFrame:
    """Point-in-time join each row to the version valid at its ``at`` column, with nulls if none is.

    ``since="recorded_at"`` matches the version known at that time, so first versions are not
    backdated. This is an equi-join on the member, so a row is compared only with that member's versions.
    """
    return lookup(df, versions_df, on, where=is_valid_at(col(at), since))


def lookup_key_as_of(
    df: DataFrame,
    dimension_df: DataFrame,
    spec: HistorySpec,
    join_key: str,
    at: str,
    since: str = "scd_start_date",
) -> DataFrame:
    """Add the surrogate key of the version matched by :func:`lookup_as_of`, or -1 if there is none."""
    versions_df = dimension_df.select(spec.id, spec.key, since, "scd_end_date")
    joined_df = lookup_as_of(df, versions_df, {join_key: spec.id}, at, since).drop(
        since, "scd_end_date"
    )
    return joined_df.withColumn(spec.key, coalesce_unknown_key(spec.key))
