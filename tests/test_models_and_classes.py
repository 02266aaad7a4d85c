"""Classes, seasons, shared customers and recommendations on made-up sales."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import approximate, recommend, reports


def test_abc_classes_match_a_plain_loop_with_equal_and_negative_revenues(spark):
    g = random.Random(2)
    revenue = {p: Decimal(g.choice([0, -5, 1, 2, 2, 3, 10, 10, 50, 400])) for p in range(200)}
    fact = spark.createDataFrame([(p, v / 2) for p, v in revenue.items() if v for _ in (1, 2)] + [(1, None)], "ProductID long, FinalPrice decimal(10,2)")
    products = spark.createDataFrame([(p, "same") for p in revenue], "ProductID long, ProductName string")
    total = sum(v for v in revenue.values() if v > 0)
    for row in reports.product_abc_classes(fact, products).collect():
        ahead = sum(v for v in revenue.values() if v > 0 and v > revenue[row.ProductID])
        want = "A" if ahead * 100 < total * 80 else "B" if ahead * 100 < total * 95 else "C"
        assert (row.Revenue, row.abc_class) == (revenue[row.ProductID], want)
        assert abs(row.ShareAhead - float(ahead / total)) < 1e-12
    nothing = reports.product_abc_classes(fact.limit(0), products).collect()
    assert {(r.ShareAhead, r.abc_class) for r in nothing} == {(None, "C")}


def month(i):
    return dt.date(2019 + i // 12, i % 12 + 1, 1)


def test_shared_customers_lie_within_their_bounds(spark):
    g = random.Random(4)
    months = defaultdict(set)
    rows = []
    for customer in range(30000):
        for m in g.sample(range(4), g.randint(1, 3)):
            months[m].add(customer)
            rows += [(customer, dt.datetime(2020, m + 1, d)) for d in (g.randint(1, 28), 5)]
    fact = spark.createDataFrame(rows + [(None, dt.datetime(2021, 1, 1))], "CustomerID long, OrderDate timestamp_ntz")
    sketches = approximate.daily_customer_sketches(fact)
    found = approximate.shared_customers(sketches, F.trunc("OrderDay", "month")).collect()
    assert len(found) == 6
    for row in found:
        a, b = months[row.First.month - 1], months[row.Second.month - 1]
        assert row.First < row.Second
        assert abs(row.EitherEstimate - len(a | b)) <= 0.05 * len(a | b)
        assert abs(row.BothEstimate - len(a & b)) <= 0.03 * len(a | b)


def test_recommendations_stay_within_groups_of_taste_and_have_no_gaps(spark):
    g = random.Random(6)
    rows = [(100 * group + i, 40 * group + p) for group in range(4) for i in range(100) for p in g.sample(range(40), 20)]
    rows += [(1000, p) for p in range(160)] + [(1001, p) for p in range(155)] + [(None, 3)]
    fact = spark.createDataFrame(rows + rows[:50], "CustomerID long, ProductID long")
    bought = defaultdict(set)
    for c, p in rows:
        bought[c].add(p)
    found = defaultdict(list)
    for r in recommend.recommendations(fact).orderBy("CustomerID", "rank").collect():
        found[r.CustomerID].append(r)
    assert set(found) == set(bought) - {None, 1000}
    for c, recommended in found.items():
        assert [r["rank"] for r in recommended] == list(range(1, min(10, 160 - len(bought[c])) + 1))
        products = [r.ProductID for r in recommended]
        assert len(set(products)) == len(products) and not bought[c] & set(products)
        assert all(a.score >= b.score for a, b in zip(recommended, recommended[1:]))
    own = [r.ProductID // 40 == c // 100 for c, recommended in found.items() if c < 400 for r in recommended]
    assert sum(own) >= 0.8 * len(own)
    assert recommend.recommendations(fact.limit(0)).count() == 0
