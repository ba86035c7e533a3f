"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import DoubleType, StringType

from starwright import model
from starwright.functions import keys, text, times
from starwright.functions.conversion import try_cast_sql
from starwright.functions.sql import literal, quoted


@pytest.fixture
def check(table):
    """Return a function asserting that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(build_expr, cases, data_type="string"):
        input_df = table(f"x {data_type}", *[(value,) for value in cases])
        assert dict(input_df.select("x", build_expr(col("x"))).collect()) == cases

    return assert_cases


def test_quoting_escapes_special_characters_in_identifiers_and_literals(spark):
    special_chars = "a.b `c' \\d\n"
    assert spark.sql(
        f"SELECT {literal(special_chars)} AS {quoted(special_chars)}"
    ).first().asDict() == {special_chars: special_chars}


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip,
        {
            "\t\u00a0 a\u00a0b \u3000\n": "a\u00a0b",
            "\u200bx": "\u200bx",
            "à": "à",
            None: None,
        },
    )


def test_fill_blank(check):
    check(
        lambda x: text.fill_blank(x, "n/a"),
        {None: "n/a", "": "n/a", " \t": "n/a", " a ": " a "},
    )


def test_name_key(table):
    names_df = table("a string, b string", (" Ann Lee\t", "WÜ"), ("Eve", None))
    keys_df = names_df.select(
        text.name_key(["a", "b"], "_"), text.name_key(["b", "a"], ".", strip_inner=True)
    )
    assert keys_df.collect() == [("ann lee_wü", "wü.annlee"), (None, None)]


def test_split_street(check):
    unsplit_streets = [
        "Main Street",
        "123",
        "12-14 High St",
        "12AB Oak",
        "1 a\nb",
        "a\nb 1",
    ]
    cases = {
        "5365 Noble Island": ("Noble Island", "5365"),
        " 12B\u00a0 Oak St\t": ("Oak St", "12B"),
        "Calle  Luna  7": ("Calle  Luna", "7"),
        "10 Route 66": ("Route 66", "10"),
        "٣ Elm": ("Elm", "٣"),
        "  ": ("", ""),
        None: ("", ""),
    }
    check(
        lambda x: struct(*text.split_street(x)),
        cases | {street: (street, "") for street in unsplit_streets},
    )


def test_derive_flag(check):
    check(lambda x: text.derive_flag(x, ["Late"]), {"Late": 1, "late": 0, None: 0})


def test_text_shape(check):
    check(
        text.text_shape,
        {"Flat \t12-b": "A 99-A", "é李_😀$": "AXXX", "[a\\b]^": "[A\\A]^", "": ""},
    )
    check(
        lambda x: text.text_shape(x, True, delimiters="_", symbols="$"),
        {"McX_$1 ": "AaA $9X"},
    )


def test_lenient_parsing_returns_null_for_invalid_timestamps(check):
    invalid = [
        "2/30/2015 1:00",
        "1/1/15 1:00",
        "001/1/2015 1:00",
        "1/1/2015 24:00",
        "1/1/0000 1:00",
        " ",
        None,
    ]
    valid = {
        "3/8/2015 2:30": datetime(2015, 3, 8, 2, 30),
        "01/01/0001 00:00": datetime.min,
    }
    check(times.parse_timestamp_lenient, valid | dict.fromkeys(invalid))


def test_lenient_parsing_tries_each_format(check):
    cases = {
        "2016-02-29 01:02:03": datetime(2016, 2, 29, 1, 2, 3),
        "29.2.16": datetime(2016, 2, 29),
    }
    check(
        lambda x: times.parse_timestamp_lenient(x, ["yyyy-MM-dd HH:mm:ss", "d.M.yy"]),
        cases,
    )


def test_strict_parsing_raises_on_invalid_text_but_allows_null(check):
    check(
        times.parse_timestamp, {"1/3/2018 9:05": datetime(2018, 1, 3, 9, 5), None: None}
    )
    with pytest.raises(Exception, match="not a time in the format"):
        check(times.parse_timestamp, {"soon": None})


def test_format_by_year_uses_year_specific_formats(check):
    cases = {
        datetime(2014, 12, 1, 8, 0): "01/12/2014 08:00",
        datetime(2015, 3, 8, 2, 30): "03/08/2015 02:30",
        datetime(2016, 2, 29, 0, 0): "02/29/16 00:00",
        datetime(2017, 3, 4, 10, 5): "04/03/2017 10:05",
        None: None,
    }
    check(times.format_by_year, cases, "timestamp_ntz")


def test_normalise_mixed_dates_round_trips_all_year_formats(check):
    timestamps = [
        datetime(2014, 1, 1) + timedelta(minutes=601 * step) for step in range(4400)
    ]
    check(
        lambda x: times.normalise_mixed_dates(times.format_by_year(x)),
        {ts: ts for ts in timestamps},
        "timestamp_ntz",
    )


def test_normalise_mixed_dates_selects_format_by_year_only(check):
    invalid = [
        "13/1/2015 1:00",
        "1/13/2017 1:00",
        "1/1/015 1:00",
        "1/1/0000 1:00",
        "1/1/16 1:60",
        "1/1/16 1:00\n",
        "",
    ]
    valid = {
        "4/3/2017 9:05": datetime(2017, 3, 4, 9, 5),
        "4/3/96 9:05": datetime(2096, 4, 3, 9, 5),
    }
    check(times.normalise_mixed_dates, valid | dict.fromkeys(invalid))


def test_hours_between_counts_wall_clock_hours(check):
    def compute_hours(end):
        start = times.time_literal(datetime(2015, 3, 8, 1, 45))
        return struct(
            times.hours_between(start, end), times.hours_between(start, end, "elapsed")
        )

    cases = {
        datetime(2015, 3, 8, 2, 0): (1, 0.25),
        datetime(2015, 3, 9, 1, 15): (24, 23.5),
        datetime(2015, 3, 7, 23, 45): (-2, -2.0),
        None: (None, None),
    }
    check(compute_hours, cases, "timestamp_ntz")


def test_surrogate_keys_distinguish_nulls_and_column_boundaries(table):
    natural_keys = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    surrogate_keys = [
        row[0]
        for row in table("a string, b string", *natural_keys)
        .select(keys.surrogate_key(["a", "b"]))
        .collect()
    ]
    assert len(set(surrogate_keys)) == len(natural_keys) and min(surrogate_keys) >= 0


def test_version_keys_are_unique_for_boundary_values(table):
    versions = [
        (i, v)
        for i in (-(2**63), -1, 0, 1, 2**47 - 1, 2**47, 2**63 - 1)
        for v in (1, 32767, 32768, 32769)
    ]
    version_keys = [
        row[0]
        for row in table("id long, v int", *versions)
        .select(keys.version_key("id", "v"))
        .collect()
    ]
    assert len(set(version_keys)) == len(versions) and min(version_keys) >= 0


def test_hash_to_uniform_uses_md5_prefix(check):
    cases = {
        key: int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in (2, 3, -7)
    }
    check(lambda x: keys.hash_to_uniform(x, 42), cases | {None: None}, "long")


@pytest.mark.parametrize(
    ("target", "good", "bad"),
    [
        (
            model.bigint("x"),
            {"-007": -7, str(2**63 - 1): 2**63 - 1},
            ["2.7", "7.0", " 7", "+7", "٣", str(2**63)],
        ),
        (model.unsigned_byte("x"), {"0": 0, "255": 255}, ["-1", "256"]),
        (
            model.double("x"),
            {"5E-2": 0.05, "-12": -12.0},
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", "1\n"],
        ),
        (
            model.decimal("x", 4, 2),
            {"99.994": Decimal("99.99"), "5E-2": Decimal("0.05")},
            ["99.995", "x"],
        ),
        (
            model.timestamp("x"),
            {"2015-03-08 02:30:00": datetime(2015, 3, 8, 2, 30)},
            ["2015-02-30 00:00:00", "2015"],
        ),
    ],
)
def test_try_cast_converts_strings_only_if_well_formed_and_in_range(
    check, target, good, bad
):
    check(
        lambda _: expr(try_cast_sql("x", StringType(), target)),
        good | dict.fromkeys(bad),
    )


def test_try_cast_converts_doubles_to_integers_only_if_integral_and_in_range(check):
    cases = {7.0: 7, -(2.0**63): -(2**63), 2.0**63: None, 2.7: None, float("inf"): None}
    check(
        lambda _: expr(try_cast_sql("x", DoubleType(), model.bigint("x"))),
        cases,
        "double",
    )
