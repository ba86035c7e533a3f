"""DuckDB reference SQL for the final output of the streaming jobs."""

from __future__ import annotations

from starwright.queries.shared_sql import STAGING_CTES, scd2_versions_sql

RESOLVED_LINES = f"""
WITH {STAGING_CTES}
SELECT order_item_id, loaded_at, order_id, order_customer_id, shipping_mode, product_price,
       order_item_total
FROM first_deliveries
LEFT JOIN src_orders USING (order_id)
LEFT JOIN src_shipments USING (order_id)
ASOF LEFT JOIN src_products ON product_card_id = product_id_rfid AND loaded_at >= run_at
"""

SEGMENT_VERSIONS = f"""
SELECT customer_id, version_no, scd_start_date, scd_end_date, customer_segment, customer_email
FROM {scd2_versions_sql("src_customers", "customer_id", "customer_segment")}
"""

DAILY_REPORT_COUNTS = """
SELECT completed_at::DATE AS completion_date, count(*) AS reports,
       count(*) FILTER (arrival > completed_at + INTERVAL 48 HOUR) AS late_reports
FROM (
    SELECT order_item_id, accm_txn_complete_time AS completed_at, min(received_at) AS arrival
    FROM completion_feed GROUP BY ALL
)
WHERE order_item_id IS NOT NULL AND completed_at IS NOT NULL GROUP BY ALL
"""

OVERDUE_LINES = f"""
WITH {STAGING_CTES}
SELECT order_item_id, order_id, order_time, order_time + INTERVAL 168 HOUR AS due_time
FROM lines JOIN timed_orders USING (order_id)
WHERE order_time IS NOT NULL AND NOT EXISTS (
    FROM completion_feed f WHERE f.order_item_id = lines.order_item_id
        AND accm_txn_complete_time BETWEEN order_time AND order_time + INTERVAL 168 HOUR
)
"""
