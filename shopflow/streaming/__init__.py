"""Structured Streaming jobs over the arriving feeds.

Each job reads a landing folder of Parquet files with the table's declared
schema, keeps its progress in a checkpoint folder, and writes to a sink
folder so that a stop and restart, redelivered rows and late rows give the
same final table as a batch job over all rows.
"""

from shopflow.streaming.feeds import (
    event_dedupe_stream,
    hourly_revenue_stream,
    incremental_order_ingest,
    order_status_stream,
    overdue_order_stream,
    publish_order_status,
    publish_reviews,
    read_alerts,
    read_hourly_revenue,
    read_ledger,
    restock_stream,
    review_stream,
)

__all__ = [
    "event_dedupe_stream",
    "hourly_revenue_stream",
    "incremental_order_ingest",
    "order_status_stream",
    "overdue_order_stream",
    "publish_order_status",
    "publish_reviews",
    "read_alerts",
    "read_hourly_revenue",
    "read_ledger",
    "restock_stream",
    "review_stream",
]
