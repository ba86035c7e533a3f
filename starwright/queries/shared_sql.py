"""Building blocks of the DuckDB statements that the tests compare the queries with."""

from __future__ import annotations


def first_per_key_sql(table: str, key: str, order_by: str = "line_no") -> str:
    """Select the first row of each key."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def trim_sql(text: str) -> str:
    """Remove Unicode white space from both ends."""
    space = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{space}|{space}$', '', 'g')"


def parse_month_first_sql(text: str) -> str:
    """Read the extract's date format."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
        THEN try_strptime({text}, '%m/%d/%Y %H:%M') END"""


def date_key_sql(time: str) -> str:
    """Give yyyyMMdd, or -1 outside the calendar."""
    return (
        f"if(year({time}) BETWEEN 2015 AND 2030, strftime({time}, '%Y%m%d')::INT, -1)"
    )


def translate_place_sql(place: str) -> str:
    """Give a place's English name if it has one."""
    return f"coalesce((SELECT english_name FROM place_lookup WHERE spanish_name = {place}), {place})"


def scd2_versions_sql(snapshots: str, member: str, tracked: str) -> str:
    """Select the last row of each stretch of equal tracked values, with the stretch's validity."""
    return f"""(
    WITH marked AS (
        SELECT *, row({tracked}) IS DISTINCT FROM lag(row({tracked})) OVER timeline AS changed
        FROM {snapshots} WINDOW timeline AS (PARTITION BY {member} ORDER BY run_at)
    ),
    numbered AS (
        SELECT *, (count_if(changed) OVER (PARTITION BY {member} ORDER BY run_at))::INT AS version_no
        FROM marked
    ),
    stretches AS (
        SELECT *, min(run_at) OVER stretch AS first_run
        FROM numbered WINDOW stretch AS (PARTITION BY {member}, version_no)
        QUALIFY run_at = max(run_at) OVER stretch
    )
    SELECT *, if(version_no = 1, TIMESTAMP '1900-01-01', first_run) AS scd_start_date,
           lead(first_run) OVER (PARTITION BY {member} ORDER BY version_no) AS scd_end_date
    FROM stretches
)"""


def snapshot_validity_sql(snapshots: str, member: str) -> str:
    """Give each snapshot row the span in which it is the latest; the first one reaches back."""
    return f"""(
    SELECT *, if(row_number() OVER timeline = 1, TIMESTAMP '-infinity', run_at) AS valid_from,
           lead(run_at, 1, TIMESTAMP 'infinity') OVER timeline AS valid_until
    FROM {snapshots} WINDOW timeline AS (PARTITION BY {member} ORDER BY run_at)
)"""


ADDRESS_COLUMNS_SQL = """customer_street_name, customer_house_number, customer_city, customer_zipcode,
    customer_state, customer_country"""

STAGING_CTES = rf"""
lines AS (
    FROM {first_per_key_sql("src_order_items", "order_item_id", "row_no")} WHERE order_item_id IS NOT NULL
),
first_deliveries AS (
    SELECT * RENAME (run_at AS loaded_at)
    FROM {first_per_key_sql("src_order_items", "order_item_id", "run_at, row_no")}
    WHERE order_item_id IS NOT NULL
),
timed_orders AS (
    SELECT *, CASE
        WHEN regexp_full_match(order_date, '\d\d?/\d\d?/2015 \d\d?:\d\d')
            THEN try_strptime(order_date, '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d\d \d\d?:\d\d')
            THEN try_strptime(regexp_replace(order_date, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
        WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
            THEN try_strptime(order_date, '%d/%m/%Y %H:%M')
        END AS order_time
    FROM src_orders
),
addresses AS (SELECT * EXCLUDE (line_no, run_at) FROM {first_per_key_sql("src_order_addresses", "order_id")}),
customer_rows AS (
    FROM src_customers
    LEFT JOIN {first_per_key_sql("src_customer_addresses", "customer_id, run_at")} USING (customer_id, run_at)
),
latest_customers AS {first_per_key_sql("customer_rows", "customer_id", "run_at DESC")},
product_rows AS (FROM src_products LEFT JOIN src_categories USING (category_id)),
latest_products AS {first_per_key_sql("product_rows", "product_card_id", "run_at DESC")},
completions AS (
    SELECT order_item_id,
           last(accm_txn_complete_time ORDER BY received_at, accm_txn_complete_time) AS completed_at
    FROM completion_feed WHERE accm_txn_complete_time IS NOT NULL GROUP BY ALL
)"""
