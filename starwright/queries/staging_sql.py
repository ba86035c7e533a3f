"""DuckDB reference SQL for the staging and export queries that can be expressed in SQL."""

from __future__ import annotations

from pyspark.sql.types import StringType

from pyspark.sql.types import IntegralType

from starwright import model
from starwright.queries.shared_sql import first_per_key_sql
from starwright.sources.tables import SOURCE_TABLES
from starwright.sources.workbook_writer import ROWS_PER_WORKBOOK

STAGED_ORDER_ADDRESSES = r"""
WITH files AS (
    SELECT file_id, regexp_split_to_array(try(decode(content)), '\r?\n') AS lines
    FROM landing_files WHERE entity = 'order_addresses'
),
records AS (
    SELECT file_id, generate_subscripts(lines, 1) AS record_no, split(unnest(lines), '|') AS f
    FROM files WHERE len(split(lines[1], '|')) = 7
)
SELECT file_id, record_no, try_cast(f[1] AS BIGINT) AS order_id, nullif(f[2], '') AS order_city,
       nullif(f[3], '') AS order_country, nullif(f[4], '') AS order_region,
       nullif(f[5], '') AS order_state, nullif(f[6], '') AS order_zipcode, nullif(f[7], '') AS market
FROM records
WHERE record_no > 1 AND len(f) = 7
  AND (f[1] = '' OR regexp_full_match(f[1], '-?\d+') AND order_id IS NOT NULL)
  AND greatest(length(f[2]), length(f[3]), length(f[4]), length(f[5])) <= 500
  AND length(f[6]) <= 30 AND length(f[7]) <= 50
"""

BATCH_VALIDATION_RESULTS = """
WITH checked AS (
    SELECT *, (order_id IS NULL OR length(order_zipcode) > 30 OR length(market) > 50
        OR length(order_city) > 500 OR length(order_country) > 500
        OR length(order_region) > 500 OR length(order_state) > 500) IS TRUE AS bad
    FROM src_order_addresses
),
batches AS (
    SELECT run_at, count(*) AS offered_rows, count(*) FILTER (bad) AS bad_rows,
           min(line_no) FILTER (bad) AS first_bad_line, NOT bool_or(bad) AS committed
    FROM checked GROUP BY run_at
)
SELECT *, (sum(if(committed, offered_rows, 0)) OVER (ORDER BY run_at))::BIGINT AS table_rows
FROM batches
"""


def _export_totals(table: str) -> str:
    spec = SOURCE_TABLES[table]
    empty_count_sql = " + ".join(
        f"count(*) FILTER (coalesce({column}::VARCHAR, '') = '')"
        for column in spec.columns
    )
    string_columns = [
        field.name for field in spec.fields if isinstance(field.type, StringType)
    ]
    char_count_sql = " + ".join(
        f"coalesce(sum(length({column})), 0)" for column in string_columns
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, min({spec.id}) AS min_id,
           max({spec.id}) AS max_id, {empty_count_sql} AS empty_fields, ({char_count_sql})::BIGINT AS text_chars,
           0::BIGINT AS out_of_order
    FROM {table}"""


EXPORT_TOTALS = " UNION ALL ".join(
    _export_totals(f"src_{entity}")
    for entity in ("customers", "categories", "products", "orders", "shipments")
)

EXPORTED_ORDER_ADDRESSES = f"""
SELECT row_number() OVER (ORDER BY order_id NULLS LAST) AS position, order_id,
       nullif(order_city, '') AS order_city, nullif(order_country, '') AS order_country,
       nullif(order_region, '') AS order_region, nullif(order_state, '') AS order_state,
       nullif(order_zipcode, '') AS order_zipcode, nullif(market, '') AS market
FROM {first_per_key_sql("src_order_addresses", "order_id")}
"""

_CELL_LIMIT_CHECKS = [
    (
        f"abs({field.name}::HUGEINT) <= {2**53}"
        if isinstance(field.type, IntegralType)
        else f"isfinite({field.name})"
    )
    for field in model.ORDER_ITEMS.fields
]

EXPORTED_ORDER_ITEMS = f"""
SELECT n // {ROWS_PER_WORKBOOK} + 1 AS file_id, n % {ROWS_PER_WORKBOOK} + 2 AS record_no,
       {", ".join(model.ORDER_ITEMS.columns)}
FROM (SELECT *, if(fits, row_number() OVER (PARTITION BY fits ORDER BY line_no) - 1, NULL) AS n
      FROM (SELECT *, least({", ".join(_CELL_LIMIT_CHECKS)}) AS fits FROM wide_extract))
"""
