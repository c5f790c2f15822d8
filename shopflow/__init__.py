"""shopflow: retail order analytics on Spark.

Customers, products, suppliers, orders, stock and reviews, kept as Parquet
tables and processed with the DataFrame API: order totals and history,
product search, customer and category reports, integrity checks, and bulk
business rules (verified reviews, guarded updates and deletes, restocking on
cancellation), in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
