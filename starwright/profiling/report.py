"""Run all seven exact profiles on a set of tables and write one report per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_replace

from starwright.functions.sql import quoted, struct_of
from starwright.operators.rows import union_all
from starwright.profiling.cells import Cells, Tables
from starwright.profiling.columns import (
    NULL_METRICS,
    compute_column_metrics,
    select_column_statistics,
    length_histogram,
)
from starwright.profiling.dependencies import Dependencies
from starwright.profiling.values import ValueCounts
from starwright.session import checkpoint, map_concurrently

_COLUMN_KEYS = ["table_name", "column_name"]
_SINGLE_ROW_PROFILES = ("nulls", "statistics", "candidate_key")
# These characters are invalid in XML even when escaped, so reports replace them with U+FFFD.
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"


def profile_tables(tables: Tables) -> dict[str, DataFrame]:
    """Run every profile on every column and return one long-format DataFrame per result type.

    Value counts are computed once and reused for the length, value, pattern and key profiles. Only
    column pairs whose dependency cannot be decided from those counts are rescanned.
    """
    cells = Cells(tables)
    metrics, counts = map_concurrently(
        cells.spark, checkpoint, [compute_column_metrics(tables), cells.value_counts()]
    )
    values = ValueCounts(cells, counts)
    dependencies = Dependencies.from_counts(cells, counts).stored()
    return {
        "nulls": metrics.select(*_COLUMN_KEYS, *NULL_METRICS),
        "statistics": select_column_statistics(metrics),
        "lengths": length_histogram(values.cells, values.texts()),
        "values": values.value_distribution(),
        "patterns": values.pattern_profile(),
        "candidate_key": values.candidate_keys(),
        "key_violations": values.key_violations(),
        "dependencies": dependencies.reaching(),
        "dependency_violations": dependencies.violations(),
    }


def nest_by_column(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Nest the profile results into one row per column, listing dependencies under their dependent column.

    The collected arrays stay small: every profile is capped, except for one entry per string length.
    """
    sections, aggregates = [], []
    for name, profile_df in profiles.items():
        profile_df = profile_df.withColumnRenamed("dependent", "column_name")
        detail_columns = [
            column for column in profile_df.columns if column not in _COLUMN_KEYS
        ]
        sections.append(
            profile_df.selectExpr(
                *_COLUMN_KEYS, f"{struct_of(detail_columns)} AS {quoted(name)}"
            )
        )
        agg_template = (
            "max({})"
            if name in _SINGLE_ROW_PROFILES
            else "sort_array(collect_list({}))"
        )
        aggregates.append(expr(agg_template.format(quoted(name))).alias(name))
    return union_all(sections, pad=True).groupBy(*_COLUMN_KEYS).agg(*aggregates)


def write_profile(
    profiles: Mapping[str, DataFrame], path: str, file_format: str = "xml"
) -> DataFrame:
    """Write one report file per table under ``path`` and return the reports read back from storage.

    ``file_format`` may be ``xml``, ``json`` or ``parquet``. Existing reports for the same tables are
    overwritten; reports for other tables are preserved.
    """
    if file_format == "xml":
        profiles = {
            name: _sanitise_for_xml(profile_df) for name, profile_df in profiles.items()
        }
    report = nest_by_column(profiles)
    options = {
        "rootTag": "profile",
        "rowTag": "column",
        "ignoreSurroundingSpaces": False,
    }
    writer = (
        report.repartition("table_name")
        .sortWithinPartitions(*_COLUMN_KEYS)
        .write.partitionBy("table_name")
    )
    writer.save(
        path, file_format, "overwrite", partitionOverwriteMode="dynamic", **options
    )
    return report.sparkSession.read.load(path, file_format, report.schema, **options)


def summarise(report: DataFrame) -> DataFrame:
    """Return summary metrics for each column in the saved reports."""
    return report.selectExpr(
        *_COLUMN_KEYS,
        "nulls.row_count",
        "nulls.null_count",
        "`values`[0].distinct_count AS distinct_count",
        "bigint(size(filter(`values`, entry -> entry.n IS NOT NULL))) AS frequent_values",
        "array_max(lengths.length) AS max_length",
        "candidate_key IS NOT NULL AS is_candidate_key",
        "coalesce(array_size(dependencies), 0) AS determinants",
    )


def _sanitise_for_xml(df: DataFrame) -> DataFrame:
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in _COLUMN_KEYS
    ]
    return df.withColumns(
        {
            name: regexp_replace(name, _INVALID_XML_CHARS, "\ufffd")
            for name in string_columns
        }
    )
