"""DuckDB reference SQL for the data cleaning and validation queries."""

from __future__ import annotations

from starwright import model
from starwright.plans.validation import PRIMARY_KEYS, RELATIONSHIPS
from starwright.queries.quality import SUSPECTED_REDUNDANCIES
from starwright.queries.shared_sql import STAGING_CTES, trim_sql
from starwright.sources.tables import SHOP_TABLES, SOURCE_TABLES

_NULL_RATIOS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
           avg(({column} IS NULL)::INT) AS null_ratio, (null_ratio >= 0.85) IS TRUE AS dropped
    FROM {table}"""
    for table in SHOP_TABLES
    for position, column in enumerate(SOURCE_TABLES[table].columns)
)

SPARSE_COLUMNS = f"""
SELECT * EXCLUDE (position), if(dropped, NULL,
           row_number() OVER (PARTITION BY table_name, dropped ORDER BY position))::INT AS new_position
FROM ({_NULL_RATIOS})
"""

REDUNDANT_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{determinant}' AS determinant, '{dependent}' AS dependent,
           sum(commonest) / sum(n) AS strength,
           coalesce(sum(n - commonest), 0)::BIGINT AS violating_rows, (strength = 1) IS TRUE AS dropped
    FROM (
        SELECT max(n) AS commonest, sum(n) AS n
        FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {determinant}
    )"""
    for table, pairs in SUSPECTED_REDUNDANCIES.items()
    for determinant, dependent in pairs
)

TRANSLATED_PLACES = """
SELECT line_no, order_id, coalesce(c.english_name, a.order_country) AS order_country,
       coalesce(r.english_name, a.order_region) AS order_region,
       c.english_name IS NOT NULL AS country_translated, r.english_name IS NOT NULL AS region_translated
FROM src_order_addresses a
LEFT JOIN place_lookup c ON c.spanish_name = a.order_country
LEFT JOIN place_lookup r ON r.spanish_name = a.order_region
"""

UNTRANSLATED_PLACES = f"""
WITH in_use AS (
    SELECT 'order_country' AS column_name, order_country AS place, count(*) AS row_count
    FROM src_order_addresses GROUP BY ALL
    UNION ALL
    SELECT 'order_region', order_region, count(*) FROM src_order_addresses GROUP BY ALL
)
SELECT *, (
    SELECT min(english_name) FROM place_lookup WHERE lower({trim_sql("place")})
        IN (lower({trim_sql("spanish_name")}), lower({trim_sql("english_name")}))
) AS suggestion
FROM in_use WHERE place IS NOT NULL AND NOT EXISTS (
    FROM place_lookup WHERE english_name IS NOT NULL AND place IN (spanish_name, english_name)
)
"""

FEED_OUTCOMES = """
WITH outcomes AS (
    SELECT received_at, CASE
        WHEN order_item_id IS NULL OR accm_txn_complete_time IS NULL THEN 'incomplete'
        WHEN (order_item_id IN (SELECT order_item_id FROM src_order_items)) IS NOT TRUE THEN 'unknown'
        WHEN row_number() OVER newest_first = 1 THEN 'applied'
        WHEN rank() OVER newest_first = 1 THEN 'repeated'
        ELSE 'superseded' END AS outcome
    FROM completion_feed WINDOW newest_first AS (
        PARTITION BY order_item_id, accm_txn_complete_time IS NULL
        ORDER BY received_at DESC, accm_txn_complete_time DESC
    )
)
SELECT received_at, count(*) AS feed_rows, count(*) FILTER (outcome = 'applied') AS applied,
       count(*) FILTER (outcome = 'repeated') AS repeated,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'unknown') AS unknown_line,
       count(*) FILTER (outcome = 'incomplete') AS incomplete
FROM outcomes GROUP BY received_at
"""

CLEAN_ORDER_DATES = rf"""
WITH {STAGING_CTES}
SELECT order_id,
       CASE WHEN order_time IS NULL THEN NULL
            WHEN regexp_matches(order_date, '/\d\d ') THEN 'short_year'
            WHEN year(order_time) = 2015 THEN 'month_first'
            ELSE 'day_first' END AS date_format,
       order_time, order_time::DATE AS order_date_clean,
       strftime(order_time, '%Y%m%d')::INT AS order_date_key, shipping_date::DATE AS shipping_date_clean
FROM timed_orders LEFT JOIN src_shipments USING (order_id)
"""

PRIMARY_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {keys[0]} AS key_id,
           {"run_at" if "run_at" in keys else "NULL::TIMESTAMP"} AS run_at,
           if({keys[0]} IS NULL, 'null_key', 'duplicate') AS problem, count(*) AS row_count
    FROM {table} GROUP BY {", ".join(keys)} HAVING {keys[0]} IS NULL OR count(*) > 1"""
    for table, keys in PRIMARY_KEYS.items()
)

_MISSING = " UNION ALL ".join(
    f"SELECT line_no, '{column}' AS column_name FROM wide_extract WHERE {column} IS NULL"
    for column in model.EXTRACT.required
)

MISSING_REQUIRED_VALUES = f"""
SELECT *, count(*) OVER (PARTITION BY column_name) AS column_violations FROM ({_MISSING})
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{fk.column}' AS child_column, c.{fk.column} AS missing_id,
           '{fk.parent}' AS parent_table, count(*) AS child_rows
    FROM {child} c ANTI JOIN {fk.parent} p ON p.{fk.parent_column} = c.{fk.column}
    WHERE c.{fk.column} IS NOT NULL GROUP BY ALL"""
    for child, fk in RELATIONSHIPS
)


def _normalise_sql(column: str) -> str:
    return f"nullif(lower({trim_sql(f'customer_{column}')}), '') AS {column}"


CUSTOMER_GROUPS = f"""
WITH RECURSIVE {STAGING_CTES},
people AS (
    SELECT customer_id, {_normalise_sql("email")}, {_normalise_sql("first_name")}, {_normalise_sql("last_name")},
           {_normalise_sql("street_name")}, {_normalise_sql("house_number")}, {_normalise_sql("city")}
    FROM latest_customers
),
mailboxes AS (FROM people QUALIFY count(*) OVER (PARTITION BY email) <= 20),
links AS MATERIALIZED (
    SELECT a.customer_id AS one, b.customer_id AS other FROM mailboxes a JOIN mailboxes b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM people a JOIN people b USING (first_name, last_name, street_name, house_number, city)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM people
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS master_id, count(*) AS group_size FROM reach GROUP BY ALL
"""
