"""Tests for SCD Type 2 dimensions: snapshot merges, persistence and version lookups."""

from __future__ import annotations

from datetime import datetime
from random import Random

import pytest

from starwright.model import bigint, text
from starwright.operators import history
from starwright.operators.history import (
    BEGINNING_OF_TIME,
    HistorySpec,
    build_history,
    scd2_merge,
)
from starwright.plans.warehouse import HistoryTable
from starwright.spec import DataQualityError
from tests.compare import assert_rows

SPEC = HistorySpec(
    "key", bigint("id"), tracked=(text("segment"),), overwritten=(text("name"),)
)
SNAPSHOT_SCHEMA = "id long, run_at timestamp_ntz, name string, segment string"
JAN, FEB, MAR, APR = (datetime(2017, month, 1) for month in range(1, 5))


def select_versions(dimension_df):
    return dimension_df.select(
        "id", "scd_start_date", "scd_end_date", "name", "segment"
    )


def test_merge_handles_all_change_types(table):
    first_snapshot_df = table(
        SNAPSHOT_SCHEMA,
        (1, JAN, "a", "C"),
        (2, JAN, "b", "C"),
        (3, JAN, "c", None),
        (4, JAN, "d", "C"),
        (6, JAN, "f", "C"),
    )
    second_snapshot_df = table(
        SNAPSHOT_SCHEMA,
        (1, FEB, "a", "C"),
        (2, FEB, "B", "H"),
        (3, FEB, "c", "C"),
        (5, FEB, "e", "H"),
        (6, FEB, None, "C"),
    )
    dimension_df = build_history(first_snapshot_df, SPEC)
    merged_df = scd2_merge(dimension_df, second_snapshot_df, SPEC)
    assert_rows(
        select_versions(merged_df),
        [
            (1, BEGINNING_OF_TIME, None, "a", "C"),
            (2, BEGINNING_OF_TIME, FEB, "b", "C"),
            (2, FEB, None, "B", "H"),
            (3, BEGINNING_OF_TIME, FEB, "c", None),
            (3, FEB, None, "c", "C"),
            (4, BEGINNING_OF_TIME, None, "d", "C"),
            (5, BEGINNING_OF_TIME, None, "e", "H"),
            (6, BEGINNING_OF_TIME, None, None, "C"),
        ],
    )
    assert_rows(scd2_merge(merged_df, second_snapshot_df, SPEC), merged_df.collect())
    assert_rows(
        history.classify_merge_actions(dimension_df, second_snapshot_df, SPEC),
        [
            (1, "unchanged", ""),
            (2, "versioned", "name,segment"),
            (3, "versioned", "segment"),
            (4, "absent", ""),
            (5, "inserted", ""),
            (6, "overwritten", "name"),
        ],
    )


def test_incremental_merges_match_full_rebuild(spark, table, tmp_path):
    rng = Random(3)
    snapshots = [
        [
            (n, run_at, rng.choice(["a", None]), rng.choice(["C", "H", None]))
            for n in rng.sample(range(40), 30)
        ]
        for run_at in (JAN, FEB, MAR, APR)
    ]
    history_table = HistoryTable(spark, str(tmp_path), SPEC)
    for snapshot in (*snapshots, snapshots[-1]):
        history_table.merge(table(SNAPSHOT_SCHEMA, *snapshot))
    assert_rows(
        history_table.read(),
        build_history(table(SNAPSHOT_SCHEMA, *sum(snapshots, [])), SPEC).collect(),
    )


def test_merge_preserves_externally_assigned_surrogate_keys(table):
    dimension_df = build_history(
        table(SNAPSHOT_SCHEMA, (1, JAN, "a", "C")), SPEC
    ).selectExpr("77L AS key", "* EXCEPT (key)")
    merged_df = scd2_merge(
        dimension_df, table(SNAPSHOT_SCHEMA, (1, FEB, "a", "H")), SPEC
    )
    assert_rows(merged_df.filter("version_no = 1").select("key"), [(77,)])


@pytest.mark.parametrize(
    ("snapshot", "problem"),
    [
        ([(None, APR, "a", "C")], "null key"),
        ([(2, APR, "a", "C"), (2, APR, "a", "C")], "repeated key"),
        ([(1, APR, "a", "X")], "backdated change"),
        ([(1, MAR, "a", "X")], "backdated change"),
        ([(1, FEB, "a", "H"), (1, MAR, "a", "X")], "backdated change"),
        ([(1, FEB, "older name", "H")], "backdated change"),
    ],
)
def test_rejected_snapshot_leaves_stored_dimension_unchanged(
    spark, table, tmp_path, snapshot, problem
):
    history_table = HistoryTable(spark, str(tmp_path), SPEC)
    history_table.merge(
        table(
            SNAPSHOT_SCHEMA, (1, JAN, "a", "C"), (1, FEB, "a", "H"), (1, APR, "a", "H")
        )
    )
    with pytest.raises(DataQualityError, match=problem):
        history_table.merge(table(SNAPSHOT_SCHEMA, *snapshot))
    assert_rows(
        select_versions(history_table.read()),
        [(1, BEGINNING_OF_TIME, FEB, "a", "C"), (1, FEB, None, "a", "H")],
    )


def test_check_history_detects_integrity_violations(table):
    invalid_df = table(
        "key long, id long, scd_end_date timestamp_ntz",
        (1, 1, None),
        (1, 2, None),
        (3, 2, None),
        (4, 3, JAN),
    )
    assert_rows(
        history.check_history(invalid_df, SPEC).select("key", "id", "n"),
        [(1, None, 2), (None, 2, 2), (None, 3, 0)],
    )


def test_version_lookups(table):
    dimension_df = build_history(
        table(SNAPSHOT_SCHEMA, (1, FEB, "a", "C"), (1, MAR, "a", "H")), SPEC
    )
    old_key, new_key = (row.key for row in dimension_df.orderBy("version_no").collect())
    orders_df = table(
        "n int, member long, at timestamp_ntz",
        (0, 1, JAN),
        (1, 1, FEB),
        (2, 1, MAR),
        (3, 1, None),
        (4, 2, MAR),
    )

    def collect_keys(df):
        return [row.key for row in df.orderBy("n").collect()]

    assert collect_keys(
        history.lookup_key(orders_df, dimension_df, SPEC, "member")
    ) == [new_key, new_key, new_key, new_key, -1]
    assert collect_keys(
        history.lookup_key_as_of(orders_df, dimension_df, SPEC, "member", "at")
    ) == [old_key, old_key, new_key, -1, -1]
    as_recorded_df = history.lookup_key_as_of(
        orders_df, dimension_df, SPEC, "member", "at", since="recorded_at"
    )
    assert collect_keys(as_recorded_df) == [-1, old_key, new_key, -1, -1]
