"""Tests for the generic operators, using hand-computed cases and skewed data."""

from __future__ import annotations

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from starwright import model
from starwright.operators import (
    columns,
    constraints,
    dimensions,
    facts,
    joins,
    rows,
    summaries,
)
from starwright.operators.emails import assign_emails, flag_stratified_sample
from starwright.operators.linking import connected_components, build_edges_by_value
from starwright.session import session_settings
from starwright.spec import DataQualityError, TableSpec
from tests.compare import assert_rows

TOWNS = TableSpec(
    "towns",
    (model.bigint("id", required=True), model.text("name", 3), model.double("size")),
)


def test_first_per_key_keeps_entire_row_and_groups_null_keys(table):
    lines = table(
        "seq int, id int, amount int",
        (3, 7, 30),
        (1, 7, None),
        (4, None, 20),
        (2, None, 10),
    )
    assert_rows(
        rows.first_per_key(lines, ["id"], ["seq"]), [(1, 7, None), (2, None, 10)]
    )


def test_first_per_key_partially_deduplicates_before_shuffle(spark, capsys):
    rows.first_per_key(
        spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
    ).explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]


def test_sorting_puts_nulls_last(table):
    assert rows.sort_by_key(
        table("id int", (2,), (None,), (-1,)), ["id"]
    ).collect() == [(-1,), (2,), (None,)]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_match_window_when_group_spans_partitions(spark, within):
    skewed = spark.range(3000).selectExpr(
        "xxhash64(id) AS place", "if(id % 3 > 0, NULL, id % 40) AS key"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = rows.add_row_numbers(skewed, ["place"], "n", within)
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*within).orderBy("place"))
    )
    assert_rows(numbered, expected.collect())


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, capsys):
    lines = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 7, id) AS key", "md5(string(id)) AS load"
    )
    names = (
        spark.range(60_000)
        .groupBy(expr("id % 50000 AS key"))
        .agg(F.min("id").alias("name"))
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_settings(spark, skew_settings):
        result = (
            joins.lookup(lines, names, ["key"])
            .groupBy("key")
            .agg(F.max("load"), F.max("name"))
        )
        assert len(result.collect()) == 30_000
        result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_matches_null_keys_only_when_null_safe(table):
    left = table("k int", (1,), (None,))
    right = table("id int, v string", (None, "none"), (2, "two"))
    assert_rows(joins.lookup(left, right, {"k": "id"}), [(1, None), (None, None)])
    assert_rows(
        joins.lookup(left, right, {"k": "id"}, null_safe=True),
        [(1, None), (None, "none")],
    )


def test_map_by_key_overwrites_and_defaults(table):
    lines = table(
        "id int, email string", (1, "old"), (1, "old"), (2, "old"), (3, "old")
    )
    mapped = joins.map_by_key(
        lines, table("id int, email string", (1, "new"), (2, None)), ["id"], "email"
    )
    assert_rows(mapped, [(1, "new"), (1, "new"), (2, ""), (3, "")])


def test_translation_allows_duplicate_entries_but_rejects_conflicts(table):
    places = table("place string", ("Suiza",), ("Peru",))
    schema = "a string, b string"
    duplicates = table(schema, ("Suiza", "Switzerland"), ("Suiza", "Switzerland"))
    assert_rows(
        joins.translate_values(places, "place", duplicates),
        [("Switzerland",), ("Peru",)],
    )
    with pytest.raises(Exception, match="several translations for Suiza"):
        joins.translate_values(
            places, "place", duplicates.union(table(schema, ("Suiza", "Sweden")))
        ).collect()


def test_positional_renaming_requires_matching_column_count(table):
    assert columns.rename_positional(table("a int, b int"), ["x", "y"]).columns == [
        "x",
        "y",
    ]
    with pytest.raises(DataQualityError, match="expected 1 columns, found 2"):
        columns.rename_positional(table("a int, b int"), ["x"])


def test_project(table):
    projected = columns.project(
        table("a int, b int, c int"), ["c", "b", "a"], drop=["b"], rename={"a": "z"}
    )
    assert projected.columns == ["c", "z"]


def test_conform_maps_by_name_and_fills_missing_columns_with_null(table):
    conformed = columns.conform_to_schema(
        table("extra int, name string, id double", (0, "Ulm", 5.0)), TOWNS
    )
    assert conformed.schema == TOWNS.schema
    assert_rows(conformed, [(5, "Ulm", None)])


def test_errors_are_redirected_or_fail_the_load(table):
    raw = table(
        "id string, name string",
        ("1", "😀😀😀"),
        (None, None),
        ("2.7", "long"),
        ("3", "Ulm "),
    )
    valid, rejects = columns.route_errors(raw, TOWNS, "redirect")
    assert_rows(valid, [(1, "😀😀😀"), (None, None)])
    assert_rows(
        rejects,
        [
            ("conversion", "id", '{"id":"2.7","name":"long"}'),
            ("truncation", "name", '{"id":"3","name":"Ulm "}'),
        ],
    )
    with pytest.raises(DataQualityError, match="does not fit the table towns"):
        columns.route_errors(raw, TOWNS)


def test_constraint_checks_report_violations(table):
    towns = table(
        "line int, id long, name string",
        (1, 1, "Ulm"),
        (2, 1, None),
        (3, None, ""),
        (4, 2, "Bonn"),
    )
    assert_rows(
        constraints.check_primary_key(towns, ["id"]),
        [(1, "duplicate", 2), (None, "null_key", 1)],
    )
    assert_rows(
        constraints.check_not_null(towns, ["id", "name"], ["line"]),
        [(2, "name", 1), (3, "id", 1)],
    )
    assert_rows(
        constraints.check_foreign_key(
            towns, table("k long", (2,), (2,), (None,)), "id", "k"
        ),
        [(1, 2)],
    )
    with_size = towns.withColumn("size", lit(1.0))
    assert_rows(
        with_size.filter(constraints.violates_row_constraints(TOWNS)).select("line"),
        [(3,), (4,)],
    )


def test_value_counts_and_row_counts(table):
    towns = table("name string", ("Ulm",), ("Ulm",), ("",), (None,))
    assert_rows(summaries.value_counts(towns, "name"), [("Ulm", 2), ("", 1)])
    row_counts = summaries.count_rows(
        {"a": towns, "b": table("name string")}, {"a": col("name") != ""}
    )
    assert_rows(row_counts, [("a", 4, 2), ("b", 0, None)])


def test_exact_percentiles_do_not_interpolate(table):
    histogram = table(
        "g int, v long, n long",
        (1, 10, 10),
        (1, 20, 9),
        (1, 99, 1),
        (1, None, 5),
        (2, None, 1),
    )
    result = summaries.exact_percentiles(
        histogram, ["g"], "v", {"p50": 50, "p51": 51, "p95": 95, "p96": 96}
    )
    assert_rows(
        result,
        [(1, 25, 20, 18.95, 10, 20, 20, 99), (2, 1, 0, None, None, None, None, None)],
    )


def test_email_addresses(table):
    # The names are fictional. Of the two consumers, only ID 3 is sampled.
    cases = [
        (1, "Mary", "Smith", "Corporate", "smith.mary"),
        (2, "Mary", "Smith", "Consumer", None),
        (3, " MARY ", "Smith", "Consumer", "smith.mary1"),
        (4, "Ann Lee", "Wu", "Home Office", "annlee.wu"),
        (5, "Annlee", "Wu", "Corporate", "annlee.wu1"),
        (6, "Smith", "Mary", "Corporate", "smith.mary2"),
        (7, "Bo", "Li", "corporate", None),
        (8, "Bo", "Li", "Corporate", "li.bo"),
        (9, "Eve", None, "Corporate", None),
    ]
    customers = table(
        "id long, given string, family string, segment string",
        *[case[:4] for case in cases],
    )
    with_emails = assign_emails(
        customers.repartition(5), "id", "given", "family", "segment", ["id"]
    )
    assert_rows(
        with_emails,
        [(*case[:4], f"{case[4]}@example.com" if case[4] else "") for case in cases],
    )


def test_stratified_sample_matches_rate_and_is_deterministic_per_seed(spark):
    consumers = spark.range(10_000).withColumn("segment", lit("Consumer"))

    def sample_ids(df, seed):
        return {
            row.id
            for row in flag_stratified_sample(df, "id", "segment", seed=seed).collect()
            if row.selected
        }

    selected_ids = sample_ids(consumers, 42)
    assert abs(len(selected_ids) - 4000) < 150
    assert (
        selected_ids
        == sample_ids(consumers.repartition(3), 42)
        != sample_ids(consumers, 43)
    )


def test_date_dimension(spark):
    date_dim = dimensions.build_date_dimension(spark)
    assert date_dim.count() == 5844
    assert date_dim.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in dimensions.CALENDAR_SCHEMA
    ]
    assert_rows(
        date_dim.filter("date_key = 20160103"),
        [(20160103, date(2016, 1, 3), 2016, 1, 1, "January", 3, 53, 7, True)],
    )


def test_insert_only_dimension_adds_each_combination_once(table):
    schema = "key long, a string, b string"
    source = table("a string, b string", ("x", None), ("x", None), (None, "x"))
    members = dimensions.get_new_members(table(schema), source, "key", ["a", "b"])
    assert_rows(members.drop("key"), [("x", None), (None, "x")])
    assert dimensions.get_new_members(members, source, "key", ["a", "b"]).isEmpty()

    colliding_member = table(schema, (members.first().key, "y", "y"))
    with pytest.raises(Exception, match="key collision"):
        dimensions.get_new_members(
            colliding_member, source, "key", ["a", "b"]
        ).collect()


def test_completions_are_independent_of_batch_order(table):
    def make_time(hour, minute=0):
        return datetime(2017, 1, 1, hour, minute)

    schema = "id long, accm_txn_complete_time timestamp_ntz, received_at timestamp_ntz"
    fact = facts.add_accumulating_columns(
        table(
            "id long, t timestamp_ntz", *[(n, make_time(10, 59)) for n in range(1, 5)]
        ),
        col("t"),
    )
    earlier_batch = table(
        schema,
        (1, make_time(11, 1), make_time(20)),
        (4, make_time(19), make_time(20)),
        (99, make_time(12), make_time(20)),
    )
    later_batch = table(
        schema,
        (1, None, make_time(21)),
        (2, make_time(12), make_time(21)),
        (2, make_time(15, 59), make_time(21)),
        (4, make_time(8, 59), make_time(21)),
    )
    for batches in (
        [earlier_batch, later_batch, later_batch],
        [later_batch, earlier_batch],
    ):
        updated = fact
        for batch in batches:
            updated = facts.apply_completions(updated, batch, "id")
        assert_rows(
            updated.select("id", facts.PROCESS_HOURS_COLUMN),
            [(1, 1), (2, 5), (3, None), (4, -2)],
        )

    stale = updated.withColumn(
        facts.PROCESS_HOURS_COLUMN, expr(f"if(id = 1, 0, {facts.PROCESS_HOURS_COLUMN})")
    )
    assert_rows(
        facts.check_completions(stale, "id"),
        [(1, "mismatch", 0, 1), (3, "open", None, None), (4, "negative", -2, -2)],
    )


def test_null_and_high_frequency_values_create_no_edges(table):
    df = table(
        "id long, v string",
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, "b"),
        (5, "b"),
        (6, None),
        (7, None),
    )
    assert_rows(build_edges_by_value(df, "id", "v", max_holders=2), [(2, 1)])


def test_connected_components_handles_long_chains_and_large_stars(table):
    chain = Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 1500)),
        (2001, 2000),
        (2000, 2001),
        (9000, 9000),
    ]
    expected = [
        *((n, 0) for n in range(1, 300)),
        *((n, 1000) for n in range(1001, 1501)),
        (2001, 2000),
    ]
    assert_rows(connected_components(table("node long, other long", *edges)), expected)
