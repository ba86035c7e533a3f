"""Measure column-level data drift between consecutive loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from starwright.functions.sql import quoted
from starwright.profiling.cells import Cells, Tables


def measure_drift_between_runs(tables: Tables, run_column: str = "run_at") -> DataFrame:
    """Profile each run separately and compare it with the table's previous run.

    ``new_values`` counts the distinct non-null values absent from the previous run, and
    ``lost_values`` the reverse. The comparison columns are null for a table's first run.
    """
    cells = Cells(tables, without=[run_column])
    value_counts = (
        cells.long_form(keep=[f"{quoted(run_column)} AS run"])
        .groupBy("column_no", "value", "run")
        .agg(count("*").alias("n"))
        .selectExpr(
            "*",
            "lag(run) OVER (PARTITION BY column_no, value ORDER BY run) AS last_seen",
        )
    )
    counts_by_last_seen = value_counts.groupBy("column_no", "run", "last_seen").agg(
        expr("sum(n) AS row_count"),
        expr("sum(if(value IS NULL, n, 0)) AS null_count"),
        expr("count(value) AS values"),
    )
    run_metrics = counts_by_last_seen.groupBy("column_no", "run").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(null_count) / sum(row_count) AS null_ratio"),
        expr("sum(values) AS distinct_count"),
        expr("max(struct(last_seen, values)) AS most_recent"),
    )
    previous_sql = "lag(struct(run, null_ratio, distinct_count)) OVER (PARTITION BY column_no ORDER BY run)"
    retained_count_sql = """CASE
        WHEN most_recent.last_seen = previous.run THEN most_recent.values
        WHEN previous IS NOT NULL THEN 0
    END"""
    report = cells.named(
        run_metrics.selectExpr("*", f"{previous_sql} AS previous"),
        f"run AS {quoted(run_column)}",
        "row_count",
        "null_ratio",
        "distinct_count",
        "previous.null_ratio AS previous_null_ratio",
        f"distinct_count - {retained_count_sql} AS new_values",
        f"previous.distinct_count - {retained_count_sql} AS lost_values",
    )
    return report.selectExpr(
        "table_name", quoted(run_column), f"* EXCEPT (table_name, {quoted(run_column)})"
    )
