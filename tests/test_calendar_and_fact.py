"""Calendar conventions and the order-line fact on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators import dashboard as q
from starmart.operators import dimensions as dims
from starmart.operators.fact import dropped_lines, fact_lines, fact_orderdetails
from tests.helpers import frame, money, ts

T0 = ts("2020-01-01 00:00:00")


def orders(spark, rows):
    return frame(spark, "stg_orders", [(o, c, 1, d, 1, T0) for o, c, d in rows])


def lines(spark, rows):
    return frame(spark, "stg_order_details", [(i, o, p, q_, T0) for i, o, p, q_ in rows])


def products(spark, rows):
    return frame(spark, "stg_products", [(p, n, 1, c, "box", pr) for p, n, c, pr in rows])


def test_weekday_month_and_quarter(spark):
    d = dims.dim_date(orders(spark, [(1, 1, ts("1996-07-07 10:00:00"))])).collect()[0]
    assert (d.dayOfWeek, d.dayOfWeekAsString, d.monthAsString, d.quarter) == (0, "Sun", "Jul", 3)
    assert d.timestamp == dt.date(1996, 7, 7) and d.day == 7 and d.dim_dateID == 1


def test_iso_week_differs_from_year_at_new_year(spark):
    d = dims.dim_date(orders(spark, [(1, 1, ts("1996-12-30 00:00:00"))])).collect()[0]
    assert (d.year, d.week) == (1996, 1)


def test_time_of_day_truncates_to_seconds_and_splits_at_noon(spark):
    o = orders(spark, [(1, 1, ts("2020-01-01 00:00:00")), (2, 1, ts("2020-01-01 11:59:59")),
                       (3, 1, ts("2020-01-01 12:00:00")), (4, 1, ts("2020-01-01 12:00:00.5")),
                       (5, 1, None)])
    rows = dims.dim_time(o).orderBy("dim_timeID").collect()
    assert [(r.dim_timeID, r.timestamp, r.hour, r.ampm) for r in rows] == [
        (1, "00:00:00", 0, "AM"), (2, "11:59:59", 11, "AM"), (3, "12:00:00", 12, "PM")]


def test_two_times_on_one_day_do_not_multiply_the_fact(spark):
    o = orders(spark, [(1, 1, ts("2020-03-02 09:00:00")), (2, 1, ts("2020-03-02 15:00:00"))])
    ln = lines(spark, [(10, 1, 1, 1), (20, 2, 1, 1)])
    p = products(spark, [(1, "tea", 1, money("2.00"))])
    dates, times = dims.dim_date(o), dims.dim_time(o)
    assert dates.count() == 1 and times.count() == 2
    fact = fact_orderdetails(ln, o, p, dates, times)
    assert sorted((r.fact_orderdetailID, r.DateID, r.TimeID) for r in fact.collect()) == [
        (10, 1, 1), (20, 1, 2)]


def test_line_value_keeps_cents_and_whole_units_round_half_away(spark):
    o = orders(spark, [(1, 1, T0)])
    ln = lines(spark, [(10, 1, 1, 2)])
    p = products(spark, [(1, "jam", 1, money("18.50"))])
    assert fact_lines(ln, o, p).collect()[0].FinalPrice == Decimal("37.00")
    whole = fact_lines(ln, o, p, whole_unit_prices=True).collect()[0]
    assert whole.FinalPrice == Decimal("38.00")


def test_line_value_overflow_raises(spark):
    o = orders(spark, [(1, 1, T0)])
    ln = lines(spark, [(10, 1, 1, 100_000_000)])
    p = products(spark, [(1, "gold", 1, money("1.00"))])
    with pytest.raises(Exception):
        fact_lines(ln, o, p).collect()


def test_lines_without_order_product_or_date_drop_out_with_reasons(spark):
    o = orders(spark, [(1, 1, T0), (2, 1, None), (3, 99, T0)])
    ln = lines(spark, [(10, 1, 1, 1), (11, 7, 1, 1), (12, 2, 1, 1), (13, 1, 5, 1),
                       (14, 3, 1, 1)])
    p = products(spark, [(1, "tea", 1, money("2.00"))])
    fact = fact_lines(ln, o, p)
    assert sorted(r.fact_orderdetailID for r in fact.collect()) == [10, 14]
    reasons = {r.OrderDetailID: r.reason for r in dropped_lines(ln, o, p).collect()}
    assert reasons == {11: "unknown_order", 12: "no_order_date", 13: "unknown_product"}
    # An unknown customer (99) stays in the tiles.
    assert q.unique_customers(fact).collect()[0][0] == 2


def test_repeated_rows_multiply(spark):
    o = orders(spark, [(1, 1, T0), (1, 1, T0)])
    ln = lines(spark, [(10, 1, 1, 1), (10, 1, 1, 1)])
    p = products(spark, [(1, "tea", 1, money("2.00"))])
    assert fact_lines(ln, o, p).count() == 4
