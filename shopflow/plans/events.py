"""Jobs over the order status change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import events as ops
from shopflow.sources import load_tables

_EVENTS = """
ev AS (SELECT DISTINCT * FROM order_events),
ms AS (SELECT order_id,
              min(event_ts) FILTER (WHERE status_id = 2) AS shipped_ts,
              min(event_ts) FILTER (WHERE status_id = 3) AS delivered_ts,
              bool_or(status_id IN (2, 3)) AS shipped, bool_or(status_id = 3) AS delivered,
              bool_or(status_id = 4) AS cancelled
       FROM ev GROUP BY order_id),
orders AS (SELECT DISTINCT * FROM customer_orders)"""


def dedupe_order_events(spark: SparkSession, path: str) -> DataFrame:
    """The status feed with redelivered copies removed."""
    return ops.distinct_events(load_tables(spark, path))


DEDUPE_ORDER_EVENTS_SQL = "SELECT DISTINCT * FROM order_events"


def order_current_status(spark: SparkSession, path: str) -> DataFrame:
    """Every order's current status from its status change events."""
    return ops.order_current_status(load_tables(spark, path))


ORDER_CURRENT_STATUS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM order_events),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, status_id DESC) AS rn,
             count(*) OVER (PARTITION BY order_id) AS n_events,
             max(received_at) OVER (PARTITION BY order_id) AS last_received_at
      FROM ev)
SELECT order_id, status_id, event_ts AS status_ts, n_events, last_received_at FROM r WHERE rn = 1
"""


def status_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Orders per month that reached shipping, delivery or cancellation."""
    return ops.status_funnel(load_tables(spark, path))


STATUS_FUNNEL_SQL = f"""
WITH {_EVENTS.strip()}
SELECT CAST(date_trunc('month', o.order_ts AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_orders,
       count(*) FILTER (WHERE ms.shipped) AS n_shipped, count(*) FILTER (WHERE ms.delivered) AS n_delivered,
       count(*) FILTER (WHERE ms.cancelled) AS n_cancelled
FROM orders o LEFT JOIN ms USING (order_id) GROUP BY 1
"""


def delivery_lead_times(spark: SparkSession, path: str) -> DataFrame:
    """Hours from placement to shipping and delivery per delivered order."""
    return ops.delivery_lead_times(load_tables(spark, path))


DELIVERY_LEAD_TIMES_SQL = f"""
WITH {_EVENTS.strip()}
SELECT o.order_id, o.order_ts, ms.shipped_ts, ms.delivered_ts,
       (epoch_us(ms.shipped_ts) - epoch_us(o.order_ts)) / 3600000000.0 AS hours_to_ship,
       (epoch_us(ms.delivered_ts) - epoch_us(o.order_ts)) / 3600000000.0 AS hours_to_deliver
FROM orders o JOIN ms USING (order_id) WHERE ms.delivered_ts IS NOT NULL
"""


def late_event_report(spark: SparkSession, path: str) -> DataFrame:
    """How late status events arrive, per source and day."""
    return ops.late_event_report(load_tables(spark, path))


LATE_EVENT_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT * FROM order_events),
d AS (SELECT source, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
             CAST(floor((epoch_us(received_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS delay
      FROM ev)
SELECT source, event_date, count(*) AS n_events, count(*) FILTER (WHERE delay > 86400) AS n_late,
       max(delay) AS max_delay_seconds
FROM d GROUP BY ALL
"""


def supplier_delivery_performance(spark: SparkSession, path: str) -> DataFrame:
    """Delivery hours of orders containing each supplier's products."""
    return ops.supplier_delivery_performance(load_tables(spark, path))


SUPPLIER_DELIVERY_PERFORMANCE_SQL = f"""
WITH {_EVENTS.strip()},
dl AS (SELECT o.order_id, (epoch_us(ms.delivered_ts) - epoch_us(o.order_ts)) / 3600000000.0 AS hours
       FROM orders o JOIN ms USING (order_id) WHERE ms.delivered_ts IS NOT NULL),
os AS (SELECT DISTINCT i.order_id, p.supplier_id FROM order_items i JOIN products p USING (product_id)
       WHERE p.supplier_id IS NOT NULL),
per AS (SELECT os.supplier_id, dl.hours FROM os JOIN dl USING (order_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY hours) AS rn,
             count(*) OVER (PARTITION BY supplier_id) AS n FROM per)
SELECT supplier_id, count(*) AS n_orders, avg(hours) AS avg_hours,
       max(hours) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_hours, max(hours) AS max_hours
FROM r GROUP BY supplier_id
"""


def daily_order_backlog(spark: SparkSession, path: str, first: str = "2024-01-01", last: str = "2025-12-31") -> DataFrame:
    """Orders still open at the end of each day, by status, and since when the oldest waits."""
    return ops.daily_order_backlog(load_tables(spark, path), dt.date.fromisoformat(first), dt.date.fromisoformat(last))


DAILY_ORDER_BACKLOG_SQL = """
WITH ev AS (SELECT DISTINCT * FROM order_events WHERE order_id IN (SELECT order_id FROM customer_orders)),
stays AS (SELECT status_id, event_ts, lead(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts, status_id) AS until FROM ev),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, s.status_id, count(*) AS n_orders, min(s.event_ts) AS waiting_since
FROM days d JOIN stays s ON s.event_ts < CAST(d.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
  AND (s.until IS NULL OR s.until >= CAST(d.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
WHERE s.status_id IN (SELECT status_id FROM order_status WHERE NOT is_final)
GROUP BY d.day, s.status_id
"""
