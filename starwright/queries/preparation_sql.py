"""DuckDB reference SQL for the preparation queries."""

from __future__ import annotations

from starwright import model
from starwright.queries.preparation import CONFLICT_CHECK_ATTRIBUTES
from starwright.queries.shared_sql import (
    STAGING_CTES,
    first_per_key_sql,
    parse_month_first_sql,
    trim_sql,
)

_CUSTOMER_CTES = f"""
named AS (
    SELECT *, lower({trim_sql("customer_first_name")}) AS given,
           lower({trim_sql("customer_last_name")}) AS surname,
           given || '_' || surname AS name_key,
           {trim_sql("customer_segment")} AS segment,
           ('0x' || md5('42:' || customer_id)[:8])::BIGINT / 2 ** 32 AS draw
    FROM {first_per_key_sql("wide_extract", "customer_id")}
),
customers AS (
    SELECT *, count(name_key) OVER (PARTITION BY name_key) AS name_count,
           (segment IN ('Corporate', 'Home Office') OR segment = 'Consumer' AND draw < 0.4) IS TRUE
               AND customer_id IS NOT NULL AS selected
    FROM named
)"""

CUSTOMERS_WITH_EMAILS = f"""
WITH {_CUSTOMER_CTES},
based AS (
    SELECT *, CASE WHEN selected THEN replace(
        if(name_count > 1, surname || '.' || given, given || '.' || surname), ' ', '') END AS base
    FROM customers
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY base ORDER BY line_no) - 1 AS n FROM based)
SELECT customer_id, customer_first_name, customer_last_name,
       coalesce(base || if(n = 0, '', n::VARCHAR) || '@example.com', '') AS customer_email,
       customer_segment, customer_password
FROM numbered
"""

SELECTED_CUSTOMERS = f"""
WITH {_CUSTOMER_CTES} SELECT customer_id, segment, selected FROM customers WHERE customer_id IS NOT NULL
"""

SHARED_NAMES = f"""
WITH {_CUSTOMER_CTES} SELECT customer_id, name_key, name_count, name_count > 1 AS is_shared FROM customers
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_HOUSE_NUMBER_PATTERN = r"(\p{Nd}+[A-Za-z]?)"

SPLIT_ADDRESSES = f"""
WITH streets AS (
    SELECT *, coalesce({trim_sql("customer_street")}, '') AS street,
           regexp_extract(street, '^{_HOUSE_NUMBER_PATTERN}{_WHITESPACE_PATTERN}(.+)$', ['number', 'name']) AS front,
           regexp_extract(street, '^(.+?){_WHITESPACE_PATTERN}{_HOUSE_NUMBER_PATTERN}$', ['name', 'number']) AS back
    FROM {first_per_key_sql("wide_extract", "customer_id")}
)
SELECT customer_id,
       coalesce(nullif(front.name, ''), nullif(back.name, ''), street) AS customer_street_name,
       coalesce(nullif(front.number, ''), back.number) AS customer_house_number,
       customer_city, customer_zipcode, customer_state, customer_country
FROM streets
"""

PRODUCT_CATALOG = f"""
SELECT p.product_card_id, p.category_id, p.product_name, p.product_price, p.product_status,
       p.product_image_url, p.product_description, c.category_name, c.department_id,
       d.department_name, d.store_latitude, d.store_longitude
FROM {first_per_key_sql("wide_extract", "product_card_id")} p
LEFT JOIN {first_per_key_sql("wide_extract", "category_id")} c ON c.category_id = p.category_id
LEFT JOIN {first_per_key_sql("wide_extract", "department_id")} d ON d.department_id = c.department_id
"""

ORDERS_WITH_ADDRESSES = f"""
WITH timed AS (
    SELECT *, {parse_month_first_sql("order_date")} AS t FROM {first_per_key_sql("wide_extract", "order_id")}
)
SELECT order_id, order_customer_id,
       CASE year(t) WHEN 2015 THEN strftime(t, '%m/%d/%Y %H:%M')
                    WHEN 2016 THEN strftime(t, '%m/%d/%y %H:%M')
                    ELSE strftime(t, '%d/%m/%Y %H:%M') END AS order_date,
       order_status, transaction_type, order_profit, sales_amount, customer_total_sales,
       order_city, order_country, order_region, order_state, order_zipcode, market
FROM timed
"""

SHIPMENTS = f"""
SELECT order_id, shipping_mode, actual_shipping_days, scheduled_shipping_days, delivery_status,
       late_delivery_risk, {parse_month_first_sql("shipping_date")} AS shipping_date
FROM {first_per_key_sql("wide_extract", "order_id")}
"""

ORDER_ITEMS = (
    f"SELECT {', '.join(model.ORDER_ITEMS.columns)} FROM wide_extract ORDER BY line_no"
)

ENTITY_COUNTS = " UNION ALL ".join(
    [
        f"""SELECT 'customers' AS entity, count(*) AS row_count,
            count(*) FILTER (customer_email <> '') AS with_email FROM ({CUSTOMERS_WITH_EMAILS})""",
        "SELECT 'order_items', count(*), NULL FROM wide_extract",
        *(
            f"SELECT '{name}', count(*), NULL FROM (SELECT DISTINCT {entity.id} FROM wide_extract)"
            for name, entity in model.ENTITIES.items()
            if name not in ("customers", "order_items")
        ),
    ]
)

ORDER_EMAILS = f"""
WITH {STAGING_CTES}
SELECT order_id, order_customer_id, coalesce(customer_email, '') AS customer_email
FROM src_orders LEFT JOIN latest_customers ON customer_id = order_customer_id
"""

ATTRIBUTE_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, '{attribute}' AS attribute, count(DISTINCT k) AS key_count,
           count(DISTINCT k) FILTER (own IS DISTINCT FROM kept) AS conflicting_keys,
           count(*) FILTER (own IS DISTINCT FROM kept) AS conflicting_rows,
           count(DISTINCT k) FILTER (kept IS NULL AND own IS NOT NULL) AS hidden_values
    FROM (
        SELECT {key} AS k, {attribute} AS own,
               first_value({attribute}) OVER (PARTITION BY {key} ORDER BY line_no) AS kept
        FROM wide_extract WHERE {key} IS NOT NULL
    )"""
    for key, attributes in CONFLICT_CHECK_ATTRIBUTES.items()
    for attribute in attributes
)
