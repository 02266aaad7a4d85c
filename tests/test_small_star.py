"""Charts, restated revenue and reconciliation over a few rows made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.operators.reports import duplicate_keys
from starmart.plans import analytics, dashboard
from tests.conftest import canonical, spark_rows
from tests.helpers import frame, money, ts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    jan, feb, march = ts("2020-01-05"), ts("2020-02-02"), ts("2020-03-10")
    tables = {
        "stg_categories": [(1, "Drinks", None), (2, "Ware", None), (3, "Drinks", None)],
        "stg_products": [(1, "tea", 1, 1, None, money("2.00")), (2, "cup", 1, 2, None, money("5.00")),
                         (3, "milk", 1, 3, None, money("1.00")), (4, "pot", 1, 9, None, money("10.00"))],
        "stg_customers": [(1, "a", None, None, "Ulm", None, "Germany"), (2, "b", None, None, "Bern", None, "Switzerland"),
                          (3, "c", None, None, "Bonn", None, "Germany")],
        # order 11 lands ten days after the end of its month, 13 has an unknown customer, 14 no date
        "stg_orders": [(10, 1, 1, jan, 1, jan), (11, 2, 1, ts("2020-01-31"), 1, ts("2020-02-10")),
                       (12, 3, 1, ts("2020-02-01"), 1, feb), (13, 9, 1, feb, 1, feb), (14, 1, 1, None, 1, jan)],
        # the last three have no date, no order and no product
        "stg_order_details": [(1, 10, 1, 3, jan), (2, 10, 2, 1, jan), (3, 11, 3, 4, jan), (4, 12, 2, 2, march),
                              (5, 13, 4, 1, feb), (6, 14, 1, 1, jan), (7, 99, 1, 1, jan), (8, 10, 77, 1, jan)],
    }
    root = tmp_path_factory.mktemp("small-star")
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_charts(spark, folder):
    assert spark_rows(dashboard.category_sales(spark, folder)) == [("Ware", money("15.00")), ("Drinks", money("10.00"))]
    assert spark_rows(dashboard.top_products(spark, folder)) == [
        ("cup", money("15.00"), 3), ("pot", money("10.00"), 1), ("tea", money("6.00"), 3), ("milk", money("4.00"), 4)]
    assert spark_rows(dashboard.country_revenue(spark, folder)) == [
        ("Germany", money("21.00")), ("Switzerland", money("4.00"))]


def test_revenue_known_three_days_after_the_month(spark, folder):
    assert canonical(spark_rows(analytics.late_revenue_restatement(spark, folder))) == [
        (dt.date(2020, 1, 1), money("11.00"), money("15.00"), money("4.00")),
        (dt.date(2020, 2, 1), money("10.00"), money("20.00"), money("10.00"))]


def test_reconciliation(spark, folder):
    assert spark_rows(analytics.warehouse_reconciliation(spark, folder)) == [
        (8, 5, 3, money("35.00"), money("25.00"), money("35.00"), money("10.00"))]


def test_duplicate_keys_tell_copies_from_other_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, None), (2, "a"), (3, "c"), (None, "d"), (None, "d")],
                                 "id long, name string")
    assert canonical(spark_rows(duplicate_keys(rows, "id", "t"))) == [
        ("t", None, 2, True), ("t", 1, 2, True), ("t", 2, 3, False)]
