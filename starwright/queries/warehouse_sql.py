"""DuckDB reference SQL that computes the warehouse queries' expected results from the source tables."""

from __future__ import annotations

from starwright.queries.shared_sql import (
    ADDRESS_COLUMNS_SQL,
    STAGING_CTES,
    date_key_sql,
    translate_place_sql,
    snapshot_validity_sql,
    scd2_versions_sql,
)

_CUSTOMER_VERSIONS = scd2_versions_sql(
    "customer_rows", "customer_id", f"customer_segment, {ADDRESS_COLUMNS_SQL}"
)
_PRODUCT_VERSIONS = scd2_versions_sql(
    "product_rows", "product_card_id", "product_price"
)

LINES_WITH_LATEST_ATTRIBUTES = f"""
WITH {STAGING_CTES}
SELECT order_item_id, order_id, customer_id, customer_segment, customer_city, product_card_id,
       product_price, department_name, order_city, {translate_place_sql("a.order_country")} AS order_country,
       {translate_place_sql("a.order_region")} AS order_region, market, shipping_mode, delivery_status,
       if(s.order_id IS NULL, NULL, (delivery_status = 'Late delivery') IS TRUE)::SMALLINT
           AS late_delivery_risk,
       {date_key_sql("order_time")} AS order_date_key,
       {date_key_sql("shipping_date")} AS shipping_date_key,
       order_item_quantity, order_item_total, order_time AS accm_txn_create_time
FROM lines
LEFT JOIN timed_orders USING (order_id)
LEFT JOIN addresses a USING (order_id)
LEFT JOIN src_shipments s USING (order_id)
LEFT JOIN latest_customers ON customer_id = order_customer_id
LEFT JOIN latest_products ON product_card_id = product_id_rfid
"""

LINES_AS_OF_THEIR_RUN = f"""
WITH {STAGING_CTES}
SELECT order_item_id, loaded_at, customer_id IS NOT NULL AS customer_found, customer_segment,
       customer_city, product_card_id IS NOT NULL AS product_found, product_price, order_item_total
FROM first_deliveries
LEFT JOIN src_orders USING (order_id)
ASOF LEFT JOIN customer_rows c ON customer_id = order_customer_id AND loaded_at >= c.run_at
ASOF LEFT JOIN src_products p ON product_card_id = product_id_rfid AND loaded_at >= p.run_at
"""

ADDITIONS_PER_RUN = f"""
WITH {STAGING_CTES},
runs AS (
    SELECT run_at FROM src_customers UNION SELECT run_at FROM src_customer_addresses
    UNION SELECT run_at FROM src_products UNION SELECT run_at FROM src_order_items
),
customer_history AS {_CUSTOMER_VERSIONS},
product_history AS {_PRODUCT_VERSIONS}
SELECT run_at,
       (SELECT count(*) FROM customer_history WHERE first_run = runs.run_at) AS customer_versions,
       (SELECT count(*) FROM product_history WHERE first_run = runs.run_at) AS product_versions,
       count(order_item_id) AS fact_lines, coalesce(sum(order_item_total), 0) AS net_sales
FROM runs LEFT JOIN first_deliveries ON loaded_at = run_at GROUP BY run_at
"""

COMPLETED_FACT = f"""
WITH {STAGING_CTES}
SELECT order_item_id, order_time AS accm_txn_create_time, completed_at AS accm_txn_complete_time,
       date_diff('hour', order_time, completed_at) AS txn_process_time_hours
FROM lines LEFT JOIN timed_orders USING (order_id) LEFT JOIN completions USING (order_item_id)
"""

CALENDAR_WITH_ORDERS = f"""
WITH {STAGING_CTES},
days AS (SELECT DATE '2015-01-01' + n::INT AS d FROM range(5844) numbers(n))
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
       day(d)::INT AS day_of_month, weekofyear(d)::INT AS iso_week, isodow(d)::INT AS iso_weekday,
       isodow(d) > 5 AS is_weekend, count(order_id) AS order_count
FROM days LEFT JOIN timed_orders ON order_time::DATE = d GROUP BY d
"""

# The next four queries omit the surrogate key because its values are arbitrary.
LOCATIONS = f"""
SELECT order_city, order_state, country AS order_country, region AS order_region, market,
       min(run_at) AS first_run_at
FROM (
    SELECT *, {translate_place_sql("order_country")} AS country, {translate_place_sql("order_region")} AS region
    FROM src_order_addresses
) GROUP BY order_city, order_state, country, region, market
"""

SHIPMENT_TYPES = """
SELECT shipping_mode, delivery_status,
       ((delivery_status = 'Late delivery') IS TRUE)::SMALLINT AS late_delivery_risk,
       count(*) AS shipment_count
FROM src_shipments GROUP BY shipping_mode, delivery_status
"""

CUSTOMER_HISTORY = f"""
WITH {STAGING_CTES}
SELECT customer_id, scd_start_date, scd_end_date, customer_first_name, customer_last_name,
       customer_email, customer_segment, {ADDRESS_COLUMNS_SQL}
FROM {_CUSTOMER_VERSIONS}
"""

PRODUCT_HISTORY = f"""
WITH {STAGING_CTES}
SELECT product_card_id, scd_start_date, scd_end_date, product_price, product_name, product_status,
       category_name, department_name
FROM {_PRODUCT_VERSIONS}
"""

_TRACKED_COLUMNS = [
    "customer_segment",
    *(name.strip() for name in ADDRESS_COLUMNS_SQL.split(",")),
]
_DIFFERENCES = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in sorted(
        [
            *_TRACKED_COLUMNS,
            "customer_first_name",
            "customer_last_name",
            "customer_email",
        ]
    )
)

MERGE_ACTIONS = f"""
WITH {STAGING_CTES},
newest AS (FROM customer_rows QUALIFY run_at = max(run_at) OVER ()),
older AS (
    FROM customer_rows WHERE run_at < (SELECT max(run_at) FROM src_customers)
    QUALIFY run_at = max(run_at) OVER (PARTITION BY customer_id)
),
compared AS (
    SELECT customer_id, o.run_at AS old_run, n.run_at AS new_run, [{_DIFFERENCES}] AS changed
    FROM older o FULL JOIN newest n USING (customer_id)
)
SELECT customer_id,
       CASE WHEN old_run IS NULL THEN 'inserted'
            WHEN new_run IS NULL THEN 'absent'
            WHEN list_has_any(changed, {_TRACKED_COLUMNS}) THEN 'versioned'
            WHEN list_count(changed) > 0 THEN 'overwritten'
            ELSE 'unchanged' END AS action,
       if(action IN ('versioned', 'overwritten'), array_to_string(changed, ','), '') AS changed_columns
FROM compared
"""

ASSEMBLED_LINES = f"""
WITH {STAGING_CTES}
SELECT row_no, order_item_id, order_id, product_id_rfid, order_item_quantity, order_item_total,
       order_customer_id, order_date, order_status, transaction_type, order_city, order_state,
       order_country, order_region, market, shipping_mode, delivery_status, shipping_date
FROM src_order_items
LEFT JOIN src_orders USING (order_id)
LEFT JOIN addresses USING (order_id)
LEFT JOIN src_shipments USING (order_id)
"""

VERSIONS_AT_ORDER_TIME = f"""
WITH {STAGING_CTES}
SELECT order_item_id, order_time, customer_id IS NOT NULL AS customer_found, customer_segment,
       customer_city, product_card_id IS NOT NULL AS product_found, product_price
FROM lines
LEFT JOIN timed_orders USING (order_id)
LEFT JOIN {snapshot_validity_sql("customer_rows", "customer_id")} c
    ON customer_id = order_customer_id AND order_time >= c.valid_from AND order_time < c.valid_until
LEFT JOIN {snapshot_validity_sql("src_products", "product_card_id")} p
    ON product_card_id = product_id_rfid AND order_time >= p.valid_from AND order_time < p.valid_until
"""

_LINE_VALUES = """row(order_id, product_id_rfid, order_item_quantity, order_item_discount,
    order_item_discount_rate, product_price_before_discount, order_item_profit_ratio,
    order_item_total, order_profit_per_order) AS line_values"""

LINE_OUTCOMES = f"""
WITH {STAGING_CTES}
SELECT i.row_no, order_item_id,
       CASE WHEN order_item_id IS NULL THEN 'null_id'
            WHEN i.row_no = f.row_no THEN 'loaded'
            WHEN run_at = loaded_at THEN 'repeat_in_run'
            ELSE 'already_loaded' END AS outcome,
       f.row_no AS loaded_row_no,
       order_item_id IS NOT NULL AND i.line_values IS DISTINCT FROM f.line_values AS differs
FROM (SELECT *, {_LINE_VALUES} FROM src_order_items) i
LEFT JOIN (SELECT *, {_LINE_VALUES} FROM first_deliveries) f USING (order_item_id)
"""

LATE_CUSTOMER_REPAIRS = f"""
WITH {STAGING_CTES},
debuts AS (FROM src_customers QUALIFY run_at = min(run_at) OVER (PARTITION BY customer_id))
SELECT order_item_id, loaded_at, order_customer_id AS customer_id, run_at IS NOT NULL AS repaired,
       run_at AS known_at, customer_segment
FROM first_deliveries
LEFT JOIN src_orders USING (order_id)
LEFT JOIN debuts ON debuts.customer_id = order_customer_id
WHERE run_at IS NULL OR run_at > loaded_at
"""

LATE_DIMENSION_REPAIRS = f"""
WITH {STAGING_CTES},
debuts AS (
    SELECT product_card_id, min(run_at) AS product_run, first(product_price ORDER BY run_at) AS price
    FROM src_products GROUP BY ALL
),
arrivals AS (SELECT order_id, min(run_at) AS address_run FROM src_order_addresses GROUP BY ALL),
gaps AS (
    SELECT *, (product_run <= loaded_at) IS NOT TRUE AS lacked_product,
           (address_run <= loaded_at) IS NOT TRUE AS lacked_location
    FROM first_deliveries
    LEFT JOIN debuts ON product_card_id = product_id_rfid
    LEFT JOIN arrivals USING (order_id)
    LEFT JOIN addresses USING (order_id)
)
SELECT order_item_id, loaded_at,
       if(lacked_product, product_run IS NOT NULL, NULL) AS product_repaired,
       if(lacked_product, price, NULL) AS product_price,
       if(lacked_location, address_run IS NOT NULL, NULL) AS location_repaired,
       if(lacked_location, {translate_place_sql("order_country")}, NULL) AS order_country
FROM gaps WHERE lacked_product OR lacked_location
"""

CLEANING_CHECKS = """
SELECT *, coalesce(measure >= if(reason = 'sparse', 0.85, 1), true) AS still_holds
FROM (
    SELECT 'products' AS table_name, 'product_description' AS column_name, 'sparse' AS reason,
           avg((product_description IS NULL)::INT) AS measure
    FROM src_products
    UNION ALL
    SELECT 'order_addresses', 'order_zipcode', 'sparse', avg((order_zipcode IS NULL)::INT)
    FROM src_order_addresses
    UNION ALL
    SELECT 'shipments', 'late_delivery_risk', 'redundant', sum(agreeing) / sum(n)
    FROM (SELECT max(n) AS agreeing, sum(n) AS n
          FROM (SELECT delivery_status, late_delivery_risk, count(*) AS n FROM src_shipments GROUP BY ALL)
          GROUP BY delivery_status)
)
"""

FACT_RECONCILIATION = f"""
WITH {STAGING_CTES},
found AS (
    SELECT (order_customer_id IN (SELECT customer_id FROM src_customers)) IS TRUE AS customer,
           (product_id_rfid IN (SELECT product_card_id FROM src_products)) IS TRUE AS product,
           (order_id IN (SELECT order_id FROM src_order_addresses)) IS TRUE AS place,
           (order_id IN (SELECT order_id FROM src_shipments)) IS TRUE AS shipment,
           (year(order_time) BETWEEN 2015 AND 2030) IS TRUE AS dated
    FROM lines LEFT JOIN timed_orders USING (order_id)
),
source AS (
    SELECT count(*) AS source_rows, count(*) FILTER (order_item_id IS NULL) AS null_id_rows,
           count(order_item_id) - (SELECT count(*) FROM lines) AS repeated_rows
    FROM src_order_items
),
fact AS (
    SELECT count(*) AS fact_rows, count(*) FILTER (NOT customer) AS no_customer,
           count(*) FILTER (NOT product) AS no_product, count(*) FILTER (NOT place) AS no_location,
           count(*) FILTER (NOT shipment) AS no_shipment, count(*) FILTER (NOT dated) AS no_date,
           count(*) FILTER (customer AND product AND place AND shipment AND dated) AS fully_resolved
    FROM found
)
FROM source POSITIONAL JOIN fact
"""
