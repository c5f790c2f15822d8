"""Orders and their lines are dealt into more parts the larger their files are."""

import pytest
from pyspark.sql import functions as F

from shopflow.operators import common
from shopflow.sources import load_tables
from shopflow.sources.tables import Tables
from tests.tables import line, make_tables, order


@pytest.mark.parametrize("from_files", [True, False])
def test_no_part_grows_with_the_tables(spark, tmp_path, monkeypatch, from_files):
    orders = [order(i, i % 7) for i in range(4000)]
    made = make_tables(spark, customer_orders=orders, order_items=[line(i, 1, i % 5, 1, "2.00") for i in range(4000)] * 2)
    for name in ("customer_orders", "order_items"):
        made[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    t = load_tables(spark, str(tmp_path))
    if not from_files:
        t = Tables.of(spark, **{name: t[name].filter(F.lit(True)) for name in ("customer_orders", "order_items")})
    monkeypatch.setattr(common, "PART_BYTES", t.size("customer_orders") // 20)
    for rows in (common.sales_lines(t), common.distinct_orders(t), common.distinct_lines(t), common.open_orders(t)):
        parts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(parts) == 4000
        assert len(parts) >= 20 and max(parts) < 400
