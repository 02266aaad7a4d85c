"""Streaming jobs on hand-written landing files: restart without loss or
doubling, dedup across batches, and hourly counts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from starmart.streaming import landing as stream

HEADER = "a,b,c,d,e\n"


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(lines))


def test_ingest_resumes_without_reloading_files(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / p) for p in ("landing", "table", "ckpt"))
    land(landing, "day1.csv", ['"1","10","5","2","2020-01-01 10:00:00"\n',
                               '"2","10","6","1","2020-01-01 10:00:00"\n'])
    stream.ingest_order_lines(spark, landing, table, ckpt)
    assert spark.read.parquet(table).count() == 2
    stream.ingest_order_lines(spark, landing, table, ckpt)
    assert spark.read.parquet(table).count() == 2
    land(landing, "day2.csv", ['"3","11","5","4","2020-01-02 09:00:00.250000"\n'])
    stream.ingest_order_lines(spark, landing, table, ckpt)
    rows = spark.read.parquet(table).collect()
    assert sorted(r.OrderDetailID for r in rows) == [1, 2, 3]


def test_dedup_across_batches(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / p) for p in ("landing", "table", "ckpt"))
    row = '"1","10","5","2","2020-01-01 10:00:00"\n'
    land(landing, "a.csv", [row, row])
    stream.dedup_order_lines(spark, landing, table, ckpt)
    land(landing, "b.csv", [row, '"2","10","6","1","2020-01-01 11:00:00"\n'])
    stream.dedup_order_lines(spark, landing, table, ckpt)
    assert sorted(r.OrderDetailID for r in stream.deduplicated_lines(spark, table).collect()) == [1, 2]


def test_late_files_lose_no_rows(spark, tmp_path):
    """A later day lands first; its successors are years older."""
    landing, table, log = (str(tmp_path / p) for p in ("landing", "table", "log"))
    old = '"1","10","5","2","2019-01-01 10:00:00"\n'
    for name, lines in (("a.csv", ['"2","11","5","2","2024-01-01 10:00:00"\n']), ("b.csv", [old]), ("c.csv", [old])):
        land(landing, name, lines)
        stream.dedup_order_lines(spark, landing, table, str(tmp_path / "dedup"))
        stream.count_landings(spark, landing, log, str(tmp_path / "counts"))
    assert sorted(r.OrderDetailID for r in stream.deduplicated_lines(spark, table).collect()) == [1, 2]
    assert sorted((r.lines, r.orders) for r in stream.landing_counts(spark, log).collect()) == [(1, 1), (2, 1)]


def test_hourly_counts_count_lines_and_distinct_orders(spark, tmp_path):
    landing, log, ckpt = (str(tmp_path / p) for p in ("landing", "log", "ckpt"))
    land(landing, "a.csv", ['"1","10","5","2","2020-01-01 10:05:00"\n',
                            '"2","10","6","1","2020-01-01 10:55:00"\n'])
    stream.count_landings(spark, landing, log, ckpt)
    land(landing, "b.csv", ['"3","11","5","4","2020-01-01 10:59:59"\n',
                            '"4","10","5","4","2020-01-01 12:00:00"\n'])
    stream.count_landings(spark, landing, log, ckpt)
    got = sorted((str(r.window_start), r.lines, r.orders)
                 for r in stream.landing_counts(spark, log).collect())
    assert got == [("2020-01-01 10:00:00", 3, 2), ("2020-01-01 12:00:00", 1, 1)]


def products(spark):
    return spark.createDataFrame([(5, Decimal("2.00"), 1, 1), (6, Decimal("3.50"), 1, 1)],
                                 "ProductID long, Price decimal(10,2), CategoryID long, SupplierID long")


def test_lines_and_orders_match_whichever_lands_first(spark, tmp_path):
    orders, lines, table, ckpt = (str(tmp_path / p) for p in ("orders", "lines", "table", "ckpt"))
    run = lambda: stream.fact_join_stream(spark, orders, lines, products(spark), table, ckpt)
    found = lambda: sorted((r.fact_orderdetailID, r.CustomerID, r.FinalPrice) for r in stream.joined_facts(spark, table).collect())
    os.makedirs(orders)
    land(lines, "a.csv", ['"1","10","5","2","2020-01-01 10:00:00"\n', '"2","11","6","2","2020-01-01 10:00:00"\n'])
    run()
    assert found() == []
    order = lambda i, customer: f'"{i}","{customer}","1","2020-01-01 09:00:00","1","2020-01-05 10:00:00"\n'
    with open(os.path.join(orders, "a.csv"), "w") as f:
        f.write("a,b,c,d,e,f\n" + order(10, 7))
    run()
    run()
    assert found() == [(1, 7, Decimal("4.00"))]
    with open(os.path.join(orders, "b.csv"), "w") as f:  # a correction of order 10, and the order of line 2
        f.write("a,b,c,d,e,f\n" + order(10, 8) + order(11, 9))
    land(lines, "b.csv", ['"3","10","6","1","2020-01-09 10:00:00"\n'])
    run()
    assert found() == [(1, 7, Decimal("4.00")), (1, 8, Decimal("4.00")), (2, 9, Decimal("7.00")),
                       (3, 7, Decimal("3.50")), (3, 8, Decimal("3.50"))]


def test_daily_revenue_keeps_the_last_result_when_a_write_fails(spark, tmp_path):
    landing, result, ckpt = (str(tmp_path / p) for p in ("landing", "result", "ckpt"))
    orders = spark.createDataFrame([(10, dt.datetime(2020, 1, 1, 9), 1, 7, 1)],
                                   "OrderID long, OrderDate timestamp_ntz, ShipperID long, CustomerID long, EmployeeID long")
    run = lambda: stream.daily_revenue_stream(spark, landing, orders, products(spark), result, ckpt)
    found = lambda: [(r.Revenue, r.Lines) for r in stream.daily_revenue(spark, result).collect()]
    land(landing, "a.csv", ['"1","10","5","2","2020-01-01 10:00:00"\n'])
    run()
    os.makedirs(os.path.join(result, "batch_id=1", "_temporary"))  # what a writer that was stopped leaves
    assert found() == [(Decimal("4.00"), 1)]
    land(landing, "b.csv", ['"2","10","6","2","2020-02-01 10:00:00"\n'])
    run()
    assert found() == [(Decimal("11.00"), 2)]
