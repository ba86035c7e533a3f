"""Timestamp parsing, formatting and comparison.

All timestamps are timezone-naive (``TIMESTAMP_NTZ``). Many Spark functions convert them through the
session time zone, which shifts values in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    datediff,
    dayofmonth,
    expr,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    raise_error,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    when,
)

MONTH_FIRST_FORMAT = "M/d/yyyy H:mm"

# The order system's year-specific date formats, and the default for all other years.
DATE_FORMAT_BY_YEAR = {2015: "MM/dd/yyyy", 2016: "MM/dd/yy"}
DEFAULT_DATE_FORMAT = "dd/MM/yyyy"
MONTH_FIRST_YEARS = (2015,)

MIXED_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/(?:\d{4}|\d{2}) \d{1,2}:\d{2}\z"
_MICROSECONDS_BEFORE_1970 = (datetime(1970, 1, 1) - datetime.min).days * 86_400_000_000


def time_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def _date_format_to_regex(pattern: str) -> str:
    """Convert a numeric date pattern to a regex, since Spark's ``M`` alone also accepts ``003``."""

    def token_to_regex(token: re.Match[str]) -> str:
        return r"\d{1,2}" if len(token[0]) == 1 else rf"\d{{{len(token[0])}}}"

    if re.search("[A-Za-z]", re.sub("[yMdHmsS]", "", pattern)):
        raise ValueError(
            f"only the pattern letters y, M, d, H, m, s and S are supported: {pattern}"
        )
    return "^" + re.sub(r"([yMdHmsS])\1*", token_to_regex, re.escape(pattern)) + r"\z"


def parse_timestamp_lenient(
    text: Column, formats: Sequence[str] = (MONTH_FIRST_FORMAT,)
) -> Column:
    """Parse a timestamp using the first matching format, or return null if none matches."""
    utc_text = concat(text, lit("Z"))
    candidates = [
        when(
            text.rlike(_date_format_to_regex(pattern)),
            try_to_timestamp(utc_text, lit(pattern + "X")),
        )
        for pattern in formats
    ]
    # Spark accepts year 0000. Its offset from 0001-01-01 is negative, which is mapped to null.
    microseconds = unix_micros(coalesce(*candidates)) + _MICROSECONDS_BEFORE_1970
    valid_offset = nullif(greatest(microseconds, lit(-1)), lit(-1))
    return timestamp_add("MICROSECOND", valid_offset, time_literal(datetime.min))


def parse_timestamp(text: Column, pattern: str = MONTH_FIRST_FORMAT) -> Column:
    """Parse a timestamp using ``pattern``. Nulls are preserved; malformed values fail the job."""
    parse_error = raise_error(
        concat(lit(f"not a time in the format {pattern}: "), text)
    )
    return coalesce(
        parse_timestamp_lenient(text, [pattern]), when(text.isNotNull(), parse_error)
    )


def format_by_year(
    timestamp: Column,
    date_formats: Mapping[int, str] = DATE_FORMAT_BY_YEAR,
    default: str = DEFAULT_DATE_FORMAT,
) -> Column:
    """Format a timestamp using the date format for its year, followed by ``HH:mm``."""
    date = timestamp.cast("date")
    formatted_dates = [
        when(F.year(date) == year, date_format(date, pattern))
        for year, pattern in date_formats.items()
    ]
    time_suffix = substring(timestamp.cast("string"), 11, 6)
    return concat(coalesce(*formatted_dates, date_format(date, default)), time_suffix)


def split_mixed_date(text: Column) -> tuple[Column, Column, Column, Column, Column]:
    """Split ``first/second/year hour:minute`` into five string columns."""
    date_part = substring_index(text, " ", 1)
    time_part = substring_index(text, " ", -1)
    return (
        substring_index(date_part, "/", 1),
        substring_index(substring_index(date_part, "/", 2), "/", -1),
        substring_index(date_part, "/", -1),
        substring_index(time_part, ":", 1),
        substring_index(time_part, ":", -1),
    )


def detect_mixed_date_format(
    text: Column, month_first_years: Sequence[int] = MONTH_FIRST_YEARS
) -> Column:
    """Detect the date format from the year: ``short_year``, ``month_first`` or ``day_first``."""
    year_text = substring_index(substring_index(text, " ", 1), "/", -1)
    return (
        when(length(year_text) == 2, "short_year")
        .when(year_text.isin([str(year) for year in month_first_years]), "month_first")
        .otherwise("day_first")
    )


def normalise_mixed_dates(
    text: Column, month_first_years: Sequence[int] = MONTH_FIRST_YEARS
) -> Column:
    """Parse the output of :func:`format_by_year`, returning null for malformed or invalid timestamps.

    The year alone determines the format. Trying formats in order would silently parse ``04/03/2017``
    (4 March) as 3 April. Dates with a two-digit year are parsed month first, in the year 20yy.
    """
    first_part, second_part, year_text, hour, minute = split_mixed_date(text)
    is_day_first = detect_mixed_date_format(text, month_first_years) == "day_first"
    year = nullif(lpad(year_text, 4, "20"), lit("0000"))
    month = when(is_day_first, second_part).otherwise(first_part)
    day = when(is_day_first, first_part).otherwise(second_part)
    components = [part.try_cast("int") for part in (year, month, day, hour, minute)]
    return when(
        text.rlike(MIXED_DATE_PATTERN), try_make_timestamp_ntz(*components, lit(0))
    )


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate a timestamp to a date."""
    return timestamp.cast("date")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def month_key(timestamp: Column) -> Column:
    """Return the timestamp's month as a yyyyMM integer key."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def date_key(timestamp: Column) -> Column:
    """Return the timestamp's date as a yyyyMMdd integer key."""
    return month_key(timestamp) * 100 + dayofmonth(timestamp)


def hours_between(start: Column, end: Column, mode: str = "boundary") -> Column:
    """Return the hours from ``start`` to ``end``, negative if ``end`` is earlier.

    ``"boundary"`` counts the hour boundaries crossed, so 10:59 to 11:01 returns 1.
    ``"elapsed"`` returns fractional hours.
    """
    if mode == "boundary":
        return datediff(end, start).cast("long") * 24 + F.hour(end) - F.hour(start)
    if mode == "elapsed":
        return (end - start).cast("decimal(20,6)").cast("double") / 3600
    raise ValueError(f"mode must be 'boundary' or 'elapsed', not {mode!r}")
