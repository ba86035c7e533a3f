"""DuckDB reference SQL for the exact profiles, using brute-force counts of every column and column pair."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from starwright.queries.profiling import TABLES_WITH_RUNS
from starwright.sources.tables import (
    POSITION_COLUMNS,
    INGESTION_COLUMNS,
    SHOP_TABLES,
    SOURCE_TABLES,
)


def _get_column_names(
    table: str,
    data_type: type[DataType] = DataType,
    without: Sequence[str] = INGESTION_COLUMNS,
) -> list[str]:
    fields = SOURCE_TABLES[table].fields
    return [
        f.name
        for f in fields
        if isinstance(f.type, data_type) and f.name not in without
    ]


def _cast_to_text(table: str, column: str) -> str:
    """Return SQL that casts a column to VARCHAR, normalizing -0.0 to 0.0 so they still compare equal."""
    value_sql = (
        f"if({column} = 0, 0, {column})"
        if column in _get_column_names(table, DoubleType)
        else column
    )
    return f"{value_sql}::VARCHAR"


def _union_per_column(
    template: str,
    data_type: type[DataType] = DataType,
    tables: Iterable[str] = SHOP_TABLES,
) -> str:
    """Build a UNION ALL with one SELECT per column of type ``data_type``.

    In ``template``, ``{0}`` is the column name and ``{text}`` is the column cast to VARCHAR.
    """
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name,"
        f" {template.format(name, text=_cast_to_text(table, name))} FROM {table}"
        for table in tables
        for name in _get_column_names(table, data_type)
    )


NULL_RATIOS = f"""
SELECT *, null_count / nullif(row_count, 0) AS null_ratio
FROM ({_union_per_column("count(*) AS row_count, count(*) FILTER ({0} IS NULL) AS null_count")})
"""

_NUMERIC_AGGREGATES = """min({0})::DOUBLE AS min_value, max({0})::DOUBLE AS max_value, avg({0}) AS mean,
    stddev_samp({0}) AS stddev"""

COLUMN_STATISTICS = f"""
FROM ({_union_per_column(_NUMERIC_AGGREGATES, NumericType)})
UNION ALL BY NAME
FROM ({_union_per_column("min({0}) AS min_time, max({0}) AS max_time", TimestampNTZType)})
"""

LENGTH_DISTRIBUTION = f"""
SELECT table_name, column_name, length, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM ({_union_per_column("length(rtrim({0}, ' '))::INT AS length", StringType)})
WHERE length IS NOT NULL GROUP BY table_name, column_name, length
"""

_VALUE_COUNT_CTES = f"""
counts AS (SELECT *, count(*) AS n FROM ({_union_per_column("{text} AS value")}) GROUP BY ALL),
totals AS ({_union_per_column("count(*) AS row_count, count(DISTINCT {0}) AS distinct_count")}),
keys AS (
    SELECT table_name, column_name, count(*) AS distinct_count, count(*) / sum(n) AS strength,
           count(*) FILTER (n > 1) AS repeated_values
    FROM counts GROUP BY ALL HAVING strength >= 0.95
)"""

VALUE_DISTRIBUTION = f"""
WITH {_VALUE_COUNT_CTES}
SELECT t.table_name, t.column_name, value, distinct_count, n, n / row_count AS share
FROM totals t LEFT JOIN counts c ON c.table_name = t.table_name AND c.column_name = t.column_name
    AND value IS NOT NULL AND n * 1000 >= row_count
"""

CANDIDATE_KEYS = f"WITH {_VALUE_COUNT_CTES} FROM keys"

KEY_VIOLATIONS = f"""
WITH {_VALUE_COUNT_CTES}
SELECT table_name, column_name, (row_number() OVER (
           PARTITION BY table_name, column_name ORDER BY n DESC, value NULLS FIRST))::INT AS rank,
       value, n
FROM counts SEMI JOIN keys USING (table_name, column_name) WHERE n > 1 QUALIFY rank <= 100
"""

_PATTERN = r"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    value, '\p{L}+', 'A', 'g'), '[0-9]', '9', 'g'), '[ \t\r\n]+', ' ', 'g'),
    '[^A9 ,.;:\-"''`~=&/\\@!?()<>\[\]{}|#*^%]', 'X', 'g')"""

TEXT_PATTERNS = f"""
WITH counts AS (
    SELECT table_name, column_name, {_PATTERN} AS pattern, count(*) AS n
    FROM ({_union_per_column("{0} AS value", StringType)}) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, (row_number() OVER ranked)::INT AS rank, pattern, n,
       n / sum(n) OVER whole AS share
FROM counts
WINDOW whole AS (PARTITION BY table_name, column_name),
       ranked AS (PARTITION BY table_name, column_name ORDER BY n DESC, pattern)
QUALIFY rank <= 10 AND (sum(n) OVER ranked - n) * 100 < 95 * sum(n) OVER whole
"""


def _dependency_ctes(tables: Iterable[str]) -> str:
    cells = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, row_id, unnest({_get_column_names(table)}) AS name,
               unnest([{", ".join(_cast_to_text(table, name) for name in _get_column_names(table))}]) AS value
        FROM (SELECT *, row_number() OVER () AS row_id FROM {table})"""
        for table in tables
    )
    return f"""
cells AS MATERIALIZED ({cells}),
pairs AS (
    SELECT table_name, a.name AS determinant, b.name AS dependent, a.value AS x, b.value AS y,
           count(*) AS n
    FROM cells a JOIN cells b USING (table_name, row_id) WHERE a.name <> b.name GROUP BY ALL
),
dependencies AS (
    SELECT table_name, determinant, dependent, sum(commonest) / sum(n) AS strength,
           sum(n - commonest)::BIGINT AS violating_rows
    FROM (SELECT * EXCLUDE (y, n), max(n) AS commonest, sum(n) AS n FROM pairs GROUP BY ALL)
    GROUP BY ALL HAVING strength >= 0.95
)"""


FUNCTIONAL_DEPENDENCIES = f"WITH {_dependency_ctes(SHOP_TABLES)} FROM dependencies"

DEPENDENCY_VIOLATIONS = f"""
WITH {_dependency_ctes(SHOP_TABLES)},
expected AS (
    SELECT *, first_value(y) OVER (
        PARTITION BY table_name, determinant, dependent, x ORDER BY n DESC, y NULLS FIRST
    ) AS expected_y
    FROM pairs SEMI JOIN dependencies USING (table_name, determinant, dependent)
)
SELECT table_name, determinant, dependent, (row_number() OVER (
           PARTITION BY table_name, determinant, dependent
           ORDER BY n DESC, x NULLS FIRST, y NULLS FIRST))::INT AS rank,
       x, y, expected_y, n
FROM expected WHERE y IS DISTINCT FROM expected_y QUALIFY rank <= 100
"""

EXTRACT_DEPENDENCIES = f"""
WITH {_dependency_ctes(["wide_extract"])}
SELECT d.determinant, d.dependent, d.strength, r.strength IS NOT NULL AS mutual
FROM dependencies d
LEFT JOIN dependencies r ON r.determinant = d.dependent AND r.dependent = d.determinant
"""

COLUMN_SUMMARIES = f"""
WITH frequent AS (
    SELECT table_name, column_name, distinct_count, count(n) AS frequent_values
    FROM ({VALUE_DISTRIBUTION}) GROUP BY ALL
),
lengths AS (
    SELECT table_name, column_name, max(length) AS max_length FROM ({LENGTH_DISTRIBUTION}) GROUP BY ALL
),
determined AS (
    SELECT table_name, dependent AS column_name, count(*) AS n
    FROM ({FUNCTIONAL_DEPENDENCIES}) GROUP BY ALL
)
SELECT table_name, column_name, row_count, null_count, frequent.distinct_count, frequent_values,
       max_length, strength IS NOT NULL AS is_candidate_key, coalesce(n, 0)::INT AS determinants
FROM ({NULL_RATIOS})
LEFT JOIN frequent USING (table_name, column_name)
LEFT JOIN lengths USING (table_name, column_name)
LEFT JOIN ({CANDIDATE_KEYS}) USING (table_name, column_name)
LEFT JOIN determined USING (table_name, column_name)
"""

DRIFT_BETWEEN_RUNS = f"""
WITH runs AS (
    SELECT table_name, run_at, column_name, count(*) AS row_count,
           count(*) FILTER (value IS NULL) / count(*) AS null_ratio, list_distinct(list(value)) AS seen
    FROM ({_union_per_column("run_at, {text} AS value", tables=TABLES_WITH_RUNS)}) GROUP BY ALL
),
compared AS (
    SELECT *, lag(null_ratio) OVER timeline AS previous_null_ratio, lag(seen) OVER timeline AS earlier
    FROM runs WINDOW timeline AS (PARTITION BY table_name, column_name ORDER BY run_at)
)
SELECT table_name, run_at, column_name, row_count, null_ratio, len(seen) AS distinct_count,
       previous_null_ratio,
       len(list_distinct(seen || earlier)) - len(earlier) AS new_values,
       len(earlier) - len(list_intersect(seen, earlier)) AS lost_values
FROM compared
"""

DATE_FIELD_ORDERS = r"""
SELECT parts[3] AS year_text, count(*) AS row_count,
       count(*) FILTER (a > 12 AND b < 13) AS only_day_first,
       count(*) FILTER (b > 12 AND a < 13) AS only_month_first,
       count(*) FILTER (greatest(a, b) < 13 AND a <> b) AS ambiguous,
       CASE sign(only_day_first - only_month_first) WHEN 1 THEN 'day_first' WHEN -1 THEN 'month_first'
           END AS inferred_order
FROM (
    SELECT regexp_split_to_array(order_date, '[/ ]') AS parts, parts[1]::INT AS a, parts[2]::INT AS b
    FROM src_orders WHERE regexp_full_match(order_date, '\d\d?/\d\d?/(\d\d){1,2} \d\d?:\d\d')
) GROUP BY year_text
"""

ID_INCLUSION_DEPENDENCIES = f"""
WITH ids AS (
    SELECT DISTINCT * FROM ({_union_per_column("{0} AS id", LongType, [*SHOP_TABLES, "completion_feed"])})
    WHERE id IS NOT NULL
),
children AS (SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS size FROM ids)
SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
       p.column_name AS parent_column, max(size) AS child_values,
       max(size) - count(*) AS missing_values, count(*) / max(size) AS inclusion
FROM children c JOIN ids p ON p.id = c.id AND p.table_name <> c.table_name
GROUP BY ALL HAVING inclusion >= 0.95
"""


def _subsets(columns: Sequence[str], max_size: int) -> list[list[str]]:
    return [
        list(s)
        for size in range(1, max_size + 1)
        for s in combinations(sorted(columns), size)
    ]


_KEY_STRENGTHS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, unnest({column_sets}) AS names,
           unnest([{", ".join(f"count(DISTINCT row({', '.join(key_columns)}))" for key_columns in column_sets)}])
               / nullif(count(*), 0) AS strength
    FROM {table}"""
    for table in SHOP_TABLES
    for column_sets in [_subsets(_get_column_names(table, without=POSITION_COLUMNS), 3)]
)

COMPOSITE_KEYS = f"""
WITH keys AS MATERIALIZED (FROM ({_KEY_STRENGTHS}) WHERE strength >= 0.95)
SELECT table_name, array_to_string(names, ',') AS key_columns, len(names)::INT AS column_count,
       strength
FROM keys k WHERE NOT EXISTS (
    FROM keys s
    WHERE s.table_name = k.table_name AND s.names <> k.names AND list_has_all(k.names, s.names)
)
"""


def _cube_strengths(table: str) -> str:
    columns = sorted(_get_column_names(table, without=["order_id", *INGESTION_COLUMNS]))
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, names, '{dependent}' AS dependent,
               sum(commonest) / nullif(sum(n), 0) AS strength
        FROM (
            SELECT names, max(n) AS commonest, sum(n) AS n
            FROM (
                SELECT {", ".join(determinants)}, count(*) AS n, list_sort(list_distinct(
                    [{", ".join(f"if(grouping({column}) = 0, '{column}', NULL)" for column in determinants)}])) AS names
                FROM {table} GROUP BY {dependent}, CUBE ({", ".join(determinants)})
            ) GROUP BY names, {", ".join(determinants)}
        ) WHERE len(names) > 0 GROUP BY names"""
        for dependent in columns
        for determinants in [[column for column in columns if column != dependent]]
    )


MINIMAL_DEPENDENCIES = f"""
WITH found AS MATERIALIZED (
    FROM ({_cube_strengths("src_shipments")} UNION ALL {_cube_strengths("src_order_addresses")})
    WHERE strength >= 0.95
)
SELECT table_name, array_to_string(names, ',') AS determinant, dependent,
       len(names)::INT AS column_count, strength
FROM found d WHERE NOT EXISTS (
    FROM found s WHERE s.table_name = d.table_name AND s.dependent = d.dependent
        AND s.names <> d.names AND list_has_all(d.names, s.names)
)
"""
