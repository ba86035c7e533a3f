"""DuckDB reference SQL for the report queries."""

from __future__ import annotations

from starwright.queries.shared_sql import (
    STAGING_CTES,
    first_per_key_sql,
    parse_month_first_sql,
    translate_place_sql,
    snapshot_validity_sql,
    scd2_versions_sql,
)

_NET_SALES = "coalesce(sum(order_item_total), 0) AS net_sales"
_UNITS = "coalesce(sum(order_item_quantity), 0)::BIGINT AS units"

SALES_AND_LATENESS = f"""
WITH orders AS (
    SELECT * EXCLUDE (order_item_total), year({parse_month_first_sql("order_date")}) AS y
    FROM {first_per_key_sql("wide_extract", "order_id")}
),
lines AS (
    SELECT order_id, order_item_total FROM {first_per_key_sql("wide_extract", "order_item_id")}
    WHERE order_item_id IS NOT NULL
)
SELECT market, shipping_mode, if(y BETWEEN 2015 AND 2030, y, NULL)::INT AS order_year,
       count(*) AS line_count, {_NET_SALES},
       count(*) FILTER (delivery_status = 'Late delivery') AS late_lines,
       late_lines / line_count AS late_rate
FROM lines LEFT JOIN orders USING (order_id) GROUP BY market, shipping_mode, order_year
"""

SALES_CUBE = f"""
WITH {STAGING_CTES},
described AS (
    SELECT *, year(order_time)::INT AS order_year
    FROM lines
    LEFT JOIN timed_orders USING (order_id)
    LEFT JOIN addresses USING (order_id)
    LEFT JOIN src_shipments USING (order_id)
)
SELECT grouping(market, shipping_mode, order_year)::INT AS grouping_level, market, shipping_mode,
       order_year, count(*) AS line_count, count(DISTINCT order_id) AS order_count, {_NET_SALES},
       coalesce(sum(order_profit_per_order), 0) AS profit
FROM described GROUP BY CUBE (market, shipping_mode, order_year) HAVING line_count > 0
"""

PRODUCT_ROLLUP = f"""
WITH {STAGING_CTES},
levels AS (
    SELECT grouping(department_id, category_id, product_card_id) AS g, department_id, category_id,
           product_card_id, count(*) AS line_count, {_UNITS}, {_NET_SALES}
    FROM lines LEFT JOIN latest_products ON product_card_id = product_id_rfid
    GROUP BY ROLLUP (department_id, category_id, product_card_id) HAVING line_count > 0
)
SELECT CASE g WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'department' ELSE 'total' END
           AS level,
       * EXCLUDE (g),
       if(g = 7, NULL, net_sales / nullif(sum(net_sales) OVER (
           PARTITION BY g, if(g <= 1, department_id, NULL), if(g = 0, category_id, NULL)), 0)
       ) AS parent_share
FROM levels
"""

TOP_PRODUCTS = f"""
WITH {STAGING_CTES},
sold AS (
    SELECT market, year(order_time)::INT AS order_year, product_id_rfid AS product_id, {_UNITS},
           {_NET_SALES}
    FROM lines JOIN timed_orders USING (order_id) JOIN addresses USING (order_id)
    WHERE market IS NOT NULL AND order_time IS NOT NULL AND product_id_rfid IS NOT NULL GROUP BY ALL
)
SELECT market, order_year, (row_number() OVER (
           PARTITION BY market, order_year ORDER BY units DESC, product_id))::INT AS rank,
       product_id, product_name, units, net_sales
FROM sold LEFT JOIN latest_products ON product_card_id = product_id QUALIFY rank <= 10
"""

DELIVERY_PERFORMANCE = f"""
WITH {STAGING_CTES},
described AS (
    SELECT *, {translate_place_sql("order_region")} AS region,
           actual_shipping_days::BIGINT - scheduled_shipping_days AS delay
    FROM src_shipments LEFT JOIN addresses USING (order_id)
)
SELECT region AS order_region, shipping_mode, count(*) AS shipments,
       count(*) FILTER (delivery_status = 'Late delivery') AS late_shipments,
       count(*) FILTER (delivery_status = 'Shipping canceled') AS canceled_shipments,
       late_shipments / shipments AS late_rate, avg(delay) AS mean_delay_days,
       max(delay) AS max_delay_days
FROM described GROUP BY region, shipping_mode
"""

MONTHLY_SALES = f"""
WITH {STAGING_CTES},
sold AS (
    SELECT market, date_trunc('month', order_time)::DATE AS m, count(*) AS line_count, {_NET_SALES}
    FROM lines JOIN timed_orders USING (order_id) LEFT JOIN addresses USING (order_id)
    WHERE order_time IS NOT NULL GROUP BY ALL
),
spans AS (SELECT DISTINCT market, min(m) OVER () AS low, max(m) OVER () AS high FROM sold),
grid AS (SELECT market, unnest(generate_series(low, high, INTERVAL 1 MONTH))::DATE AS m FROM spans),
filled AS (
    SELECT g.market, g.m AS month_start, coalesce(line_count, 0) AS line_count,
           coalesce(net_sales, 0) AS net_sales
    FROM grid g LEFT JOIN sold s ON s.market IS NOT DISTINCT FROM g.market AND s.m = g.m
)
SELECT f.*, sum(f.net_sales) OVER (PARTITION BY f.market, year(f.month_start) ORDER BY f.month_start)
           AS year_to_date,
       p.net_sales AS prior_year_sales
FROM filled f LEFT JOIN filled p
    ON p.market IS NOT DISTINCT FROM f.market AND p.month_start + INTERVAL 1 YEAR = f.month_start
"""

SALES_BY_SEGMENT_MOVE = f"""
WITH {STAGING_CTES}
SELECT past.customer_segment AS segment_then, today.customer_segment AS segment_now,
       count(DISTINCT order_customer_id) AS customer_count, count(*) AS line_count, {_NET_SALES}
FROM lines
JOIN timed_orders USING (order_id)
JOIN {snapshot_validity_sql("src_customers", "customer_id")} past
    ON past.customer_id = order_customer_id AND order_time >= valid_from AND order_time < valid_until
JOIN latest_customers today ON today.customer_id = order_customer_id
GROUP BY ALL
"""

SALES_PER_PRICE = f"""
WITH {STAGING_CTES},
prices AS (
    SELECT *, lag(product_price) OVER (PARTITION BY product_card_id ORDER BY run_at) AS previous_price
    FROM {scd2_versions_sql("src_products", "product_card_id", "product_price")}
)
SELECT product_card_id, scd_start_date, scd_end_date, product_price, previous_price,
       count(order_item_id) AS line_count, {_UNITS}, {_NET_SALES}
FROM prices LEFT JOIN (FROM lines JOIN timed_orders USING (order_id))
    ON product_id_rfid = product_card_id AND order_time >= scd_start_date
    AND order_time < coalesce(scd_end_date, 'infinity')
GROUP BY ALL
"""

PROCESS_HOURS = f"""
WITH {STAGING_CTES},
timed AS (
    SELECT shipping_mode, date_diff('hour', order_time, completed_at) AS h
    FROM lines
    LEFT JOIN timed_orders USING (order_id)
    LEFT JOIN src_shipments USING (order_id)
    LEFT JOIN completions USING (order_item_id)
)
SELECT shipping_mode, count(*) AS line_count, count(h) AS timed_lines, avg(h) AS mean_hours,
       list(h ORDER BY h NULLS LAST)[(count(h) * 50 + 99) // 100] AS median_hours,
       list(h ORDER BY h NULLS LAST)[(count(h) * 95 + 99) // 100] AS p95_hours
FROM timed GROUP BY shipping_mode
"""

DAILY_BACKLOG = f"""
WITH {STAGING_CTES},
spans AS (
    SELECT order_time::DATE AS opened, if(completed_at < order_time, order_time, completed_at)::DATE
               AS closed
    FROM lines JOIN timed_orders USING (order_id) LEFT JOIN completions USING (order_item_id)
    WHERE order_time IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(opened), max(coalesce(closed, opened)), INTERVAL 1 DAY))::DATE AS d
    FROM spans
)
SELECT d AS calendar_date, (SELECT count(*) FROM spans WHERE opened = d) AS opened_lines,
       (SELECT count(*) FROM spans WHERE closed = d) AS closed_lines,
       (SELECT count(*) FROM spans WHERE opened <= d AND coalesce(closed, 'infinity') > d) AS open_lines
FROM days
"""
