"""Tests for data profiling, covering hand-computed cases and the error bounds of approximate profiles."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
import regex

from starwright import model
from starwright.operators.columns import conform_to_schema
from starwright.profiling import columns, discovery, pruning, report, rules, sketches
from starwright.queries import profiling
from starwright.queries.shared_sql import STAGING_CTES
from starwright.session import session_settings
from starwright.sources.tables import SHOP_TABLES, SOURCE_TABLES
from tests.compare import assert_rows, connect_duckdb


@pytest.fixture
def twenty(table):
    """Build 20 rows where ``code`` is unique and ``status`` determines ``flag``, except in the last row."""
    rows = [
        (
            n,
            min(n, 19),
            "Late" if n <= 10 else "OK",
            int(n <= 10 or n == 20),
            f" {n}\x01 " if n <= 2 else None,
        )
        for n in range(1, 21)
    ]
    return {
        "t": table(
            "id long, code long, status string, flag int, `zip.code` string", *rows
        )
    }


def read_non_null_values(folder, table_name):
    values_by_column = pq.read_table(f"{folder}/{table_name}.parquet").to_pydict()
    return {
        column: [v for v in values if v is not None]
        for column, values in values_by_column.items()
        if column != "line_no"
    }


def close_enough(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_length_distribution_can_ignore_leading_and_trailing_spaces(twenty):
    for leading, trailing, length in (
        (False, False, 4),
        (False, True, 3),
        (True, True, 2),
    ):
        lengths = columns.length_distribution(twenty, leading, trailing).filter(
            "column_name = 'zip.code'"
        )
        assert_rows(lengths, [("t", "zip.code", length, 2, 1.0)])


def test_only_sparse_or_functionally_dependent_columns_are_dropped(twenty):
    assert pruning.drop_sparse_columns(twenty)[0]["t"].columns == [
        "id",
        "code",
        "status",
        "flag",
    ]
    pruned, _ = pruning.drop_redundant_columns(
        twenty, {"t": [("status", "flag"), ("id", "code")]}
    )
    assert pruned["t"].columns == ["id", "status", "flag", "zip.code"]


def test_each_table_gets_one_well_formed_xml_report(table, twenty, tmp_path):
    tables = twenty | {"empty": table("id long, name string")}
    summary = report.summarise(
        report.write_profile(report.profile_tables(tables), str(tmp_path))
    )
    assert_rows(
        summary.filter("table_name = 'empty' OR column_name IN ('code', 'zip.code')"),
        [
            ("empty", "id", 0, 0, 0, 0, None, False, 0),
            ("empty", "name", 0, 0, 0, 0, None, False, 0),
            ("t", "code", 20, 0, 19, 19, None, True, 1),
            ("t", "zip.code", 20, 18, 2, 2, 3, False, 2),
        ],
    )
    (xml_path,) = (tmp_path / "table_name=t").glob("*.xml")
    sections = {
        section.tag
        for column in ElementTree.parse(xml_path).getroot()
        for section in column
    }
    assert sections >= {
        "nulls",
        "statistics",
        "lengths",
        "values",
        "patterns",
        "key_violations",
        "dependency_violations",
    }


def test_tables_without_text_or_with_one_column_can_be_profiled(spark, tmp_path):
    profile = report.write_profile(
        report.profile_tables({"t": spark.range(3)}), str(tmp_path), "parquet"
    )
    assert_rows(report.summarise(profile), [("t", "id", 3, 0, 3, 3, None, True, 0)])


def test_sampling_prunes_only_composite_keys_below_uniqueness_threshold(
    spark, recorded
):
    num_partitions = spark.sparkContext.defaultParallelism

    def build_pairs(distinct_count):
        ids = spark.range(0, 10_000, 1, num_partitions)
        return {
            "t": ids.selectExpr(
                f"id % {distinct_count} % 97 AS a", f"id % {distinct_count} % 101 AS b"
            )
        }

    assert_rows(
        discovery.composite_keys(build_pairs(9500), max_columns=2),
        [("t", "a,b", 2, 0.95)],
    )
    assert discovery.composite_keys(build_pairs(9499), max_columns=2).isEmpty()
    with recorded() as execution:
        assert discovery.composite_keys(build_pairs(5000), max_columns=2).isEmpty()
    single_column_shuffle_rows = (97 + 101) * num_partitions
    assert 0 < execution.rows_shuffled - single_column_shuffle_rows < 2000


def test_candidate_keys_with_same_anchor_column_share_a_shuffle(spark, recorded):
    ids = spark.range(0, 6000, 1, spark.sparkContext.defaultParallelism)
    df = ids.selectExpr("id div 3 AS a", *(f"(id + {n}) % 3 AS b{n}" for n in range(8)))
    with recorded() as execution:
        assert_rows(
            discovery.composite_keys({"t": df}),
            [("t", f"a,b{n}", 2, 1.0) for n in range(8)],
        )
    assert execution.rows_shuffled < 2 * 6000


def test_composite_keys_are_exact_with_skewed_anchor_column(table, monkeypatch):
    monkeypatch.setattr(discovery, "_COMMON_ROWS", 10)
    edge_cases = [None, "", "#", "|", "a|", "a", "|a"]
    rows = [(None, b, c) for b in edge_cases for c in edge_cases]
    rows += [
        (a, b, c) for a in range(12) for b in edge_cases[:2] for c in edge_cases[:2]
    ]
    keys = discovery.composite_keys(
        {"t": table("a int, b string, c string", *rows, *rows[47:50])}
    )
    assert_rows(keys, [("t", "a,b,c", 3, 0.97)])


def test_inclusion_dependencies_support_more_than_64_columns(spark):
    wide = spark.range(20).selectExpr(*(f"id + {100 * n} AS c{n}" for n in range(70)))
    child = spark.range(20).selectExpr(
        "6301 + id AS near", "6900 + id % 2 AS inside", "2 + id AS outside"
    )
    assert_rows(
        discovery.inclusion_dependencies({"wide": wide, "child": child}).filter(
            "child_table = 'child'"
        ),
        [
            ("child", "near", "wide", "c63", 20, 1, 0.95),
            ("child", "inside", "wide", "c69", 2, 0, 1.0),
        ],
    )


def test_learned_rules_cover_every_text_column(spark, folder):
    patterns = defaultdict(list)
    for rule in profiling.learn_column_patterns(spark, folder).collect():
        patterns[rule.table_name, rule.column_name].append(
            regex.compile(rule.regex.removesuffix(r"\z"))
        )
    for name in SHOP_TABLES:
        for column, values in read_non_null_values(folder, name).items():
            if values and isinstance(values[0], str):
                matched = [
                    any(rule.fullmatch(value) for rule in patterns[name, column])
                    for value in values
                ]
                assert len(patterns[name, column]) <= 10
                assert sum(matched) >= 0.95 * len(values), (name, column)


def test_rules_accept_only_values_matching_learned_patterns(table):
    baseline = table(
        "zip string, mode string",
        *[(f"{n:05d}", ["Air", "Sea (slow)"][n % 2]) for n in range(40)],
    )
    incoming = table(
        "zip string, mode string",
        ("99999", "SEA (SLOW)"),
        ("725.0", "Rail"),
        ("725.0", None),
        ("1", "air"),
    )
    result = rules.check_rules({"t": incoming}, rules.learn_rules({"t": baseline}))
    assert_rows(
        result, [("t", "zip", 1, 4, 3, "725.0"), ("t", "mode", 2, 3, 1, "Rail")]
    )


def test_latest_run_check_is_exact_even_for_columns_without_rules(
    spark, table, tmp_path
):
    earlier = [(datetime(2016, 1, 1), f"{n:05d}", None) for n in range(40)]
    latest = [
        (datetime(2016, 2, 1), code, city)
        for code, city in (("12345", "?"), ("1", "?"), (None, "!"))
    ]
    df = table(
        "run_at timestamp_ntz, customer_zipcode string, customer_city string",
        *earlier,
        *latest,
    )
    for name in profiling.TABLES_WITH_RUNS:
        conform_to_schema(df, SOURCE_TABLES[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows(
        profiling.check_latest_run_patterns(spark, str(tmp_path)).drop("table_name"),
        [("customer_zipcode", 1, 2, 1, "1"), ("customer_city", 0, 3, 3, "?")],
    )


def test_rules_from_earlier_runs_hold_for_latest_run(spark, sample_folder):
    results = profiling.check_latest_run_patterns(spark, sample_folder).collect()
    assert len(results) == 20
    assert all(row.unmatched_values <= 0.1 * row.checked_values for row in results)


def test_distinct_estimates_are_within_tolerance(spark, folder):
    estimates = {
        row.column_name: row
        for row in profiling.approx_distinct_profile(spark, folder).collect()
    }
    assert len(estimates) == 53
    for column, values in read_non_null_values(folder, "wide_extract").items():
        assert estimates[column].non_null_count == len(values)
        assert close_enough(estimates[column].distinct_estimate, len(set(values)))


@pytest.mark.parametrize("tables", ["large_sample_folder", "odd_folder"])
def test_frequent_value_estimates_are_within_error_bounds(spark, request, tables):
    folder = request.getfixturevalue(tables)
    estimates = {
        (c, v): n
        for c, v, n in profiling.approx_frequent_values(spark, folder).collect()
    }
    values_by_column = read_non_null_values(folder, "wide_extract")
    profiled_columns = [
        f.name
        for f in model.EXTRACT.fields
        if f.type.simpleString() in ("string", "bigint")
    ]
    exact = Counter(
        (column, str(value))
        for column in profiled_columns
        for value in values_by_column[column]
    )
    row_count = pq.read_metadata(f"{folder}/wide_extract.parquet").num_rows
    assert {
        key for key, n in exact.items() if n >= 0.001 * row_count
    } <= estimates.keys()
    assert all(
        0 <= exact[key] - n <= 0.0005 * row_count <= exact[key]
        for key, n in estimates.items()
    )


def test_frequent_value_is_detected_when_spread_across_batches(spark):
    # The value just misses the per-batch cutoff in nine batches; the last brings it to the overall threshold.
    values = spark.range(0, 1000, 1, 1).selectExpr(
        "if(id % 100 < if(id < 900, 5, 55), -1, id) AS v"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        assert_rows(
            sketches.estimate_frequent_values(values, threshold=0.1), [("v", "-1", 55)]
        )


def test_quantile_estimates_are_within_rank_error_bounds(spark, folder):
    values_by_column = read_non_null_values(folder, "src_order_items")
    estimates = profiling.approx_measure_quantiles(spark, folder).collect()
    assert len(estimates) == 35
    for column, percent, count, estimate in estimates:
        values = values_by_column[column]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values) <= (percent + 0.5) * count
        )
        assert (
            100 * sum(value <= estimate for value in values) >= (percent - 0.5) * count
        )


def test_active_customer_estimates_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        WITH {STAGING_CTES},
        o AS (SELECT date_trunc('month', order_time)::DATE AS m, order_customer_id AS c FROM timed_orders)
        SELECT m, count(*), count(DISTINCT c),
               (SELECT count(DISTINCT c) FROM o y WHERE y.m <= o.m AND y.m > o.m - INTERVAL 1 YEAR)
        FROM o WHERE m IS NOT NULL GROUP BY m ORDER BY m
    """)
    for row, expected in zip(
        sorted(profiling.approx_active_customers(spark, folder).collect()),
        exact.fetchall(),
        strict=True,
    ):
        assert row[:2] == expected[:2] and all(map(close_enough, row[2:], expected[2:]))
