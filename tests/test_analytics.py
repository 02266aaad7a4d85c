"""Approximate, ranking and basket jobs against exact or brute-force answers."""

from __future__ import annotations

import itertools
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import approximate as approx
from starmart.operators import baskets
from starmart.plans import analytics
from starmart.plans.inputs import StarInputs
from tests.conftest import data_dir


def test_approximate_distinct_within_five_percent(spark):
    fact = StarInputs(spark, data_dir("sf0.01")).fact_lines
    exact = {r[0]: r[1] for r in fact.groupBy(F.trunc(F.to_date("OrderDate"), "month"))
             .agg(F.count_distinct("CustomerID")).collect()}
    est = {r.YearMonth: r.UniqueCustomersEstimate
           for r in approx.approx_monthly_unique_customers(fact).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantile_ranks_within_one_percent(spark):
    s = StarInputs(spark, data_dir("sf0.01"))
    got = approx.approx_quantity_percentiles(s.fact_lines, s.staging.categories).collect()
    q = (s.fact_lines.where(F.col("Quantity").isNotNull())
         .join(s.staging.categories, "CategoryID").groupBy("CategoryName")
         .agg(F.sort_array(F.collect_list("Quantity")).alias("qs")).collect())
    sorted_q = {r.CategoryName: r.qs for r in q}
    for r in got:
        qs = sorted_q[r.CategoryName]
        assert r.Lines == len(qs)
        for value, p in ((r.P50, 0.5), (r.P90, 0.9)):
            lo = sum(1 for x in qs if x < value)
            hi = sum(1 for x in qs if x <= value)
            target = p * len(qs)
            assert lo - 0.01 * len(qs) <= target <= hi + 0.01 * len(qs)


def test_heavy_hitters_cover_products_above_one_percent(spark):
    fact = StarInputs(spark, data_dir("sf0.01")).fact_lines
    n = fact.count()
    counts = {r.ProductID: r[1] for r in fact.groupBy("ProductID").count().collect()}
    got = {r.ProductID: r.LinesEstimate for r in approx.heavy_hitter_products(fact).collect()}
    assert {p for p, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_frequent_sets_and_pairs_match_brute_force(spark):
    # Baskets made up for the test, including a repeated product within an order.
    rows = [(o, p) for o, items in enumerate([
        [1, 2, 3], [1, 2], [1, 2, 3, 3], [2, 3], [1, 4], [1, 2, 3], [5], [2, 3, 4]]) for p in items]
    fact = spark.createDataFrame(rows, "OrderID long, ProductID long")
    baskets_py = {}
    for o, p in rows:
        baskets_py.setdefault(o, set()).add(p)
    support = Counter()
    for items in baskets_py.values():
        for k in range(2, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                support[combo] += 1
    min_count = 0.25 * len(baskets_py)
    want = {c: n for c, n in support.items() if n >= min_count}
    got = {tuple(r.products): r.baskets
           for r in baskets.frequent_product_sets(fact, min_support=0.25).collect()}
    assert got == want
    pairs = {(r.ProductA, r.ProductB): r.Orders for r in baskets.co_purchased_pairs(fact).collect()}
    assert pairs == {c: n for c, n in support.items() if len(c) == 2 and n >= 2}


def test_forecast_and_segments_have_expected_shape(spark):
    folder = data_dir("sf0.01")
    fc = analytics.monthly_revenue_forecast(spark, folder)
    kinds = Counter(r.kind for r in fc.collect())
    assert kinds["forecast"] == 6 and kinds["history"] > 0
    seg = analytics.customer_segments_kmeans(spark, folder)
    buyers = StarInputs(spark, folder).fact_lines.where("CustomerID IS NOT NULL") \
        .select("CustomerID").distinct().count()
    assert seg.count() == buyers
    assert seg.select("Segment").distinct().count() <= 4


def test_reconciliation_laws_on_odd_rows(spark):
    folder = data_dir("odd")
    row = analytics.warehouse_reconciliation(spark, folder).collect()[0]
    s = StarInputs(spark, folder)
    assert row.fact_lines + row.dropped_lines >= row.staged_lines
    assert row.fact_revenue == row.month_revenue
    known = s.staging.categories.select("CategoryID")
    unknown = s.fact_lines.join(known, "CategoryID", "left_anti") \
        .agg(F.sum("FinalPrice")).collect()[0][0]
    assert row.revenue_gap == (unknown or 0)


def test_reconciliation_fails_on_unequal_totals(spark):
    columns = "staged_lines long, fact_lines long, dropped_lines long, fact_revenue decimal(30,2), category_revenue decimal(30,2), month_revenue decimal(30,2)"
    row = lambda month: spark.createDataFrame([(3, 2, 1, Decimal(10), Decimal(9), Decimal(month))], columns)
    assert analytics.reconciled(row(10)).first()["revenue_gap"] == 1
    with pytest.raises(Exception, match="differs from monthly sales"):
        analytics.reconciled(row(8)).collect()
