"""Market-basket analysis over orders.

A basket is the set of distinct products on an order's fact lines.
Frequent product sets of any size come from Spark ML's FP-growth, whose
parallel algorithm partitions the baskets by item; the frequent single
items it first collects number at most 1/min_support.  Pair counts come from
a self-join of (order, product) rows on the order, after dropping products
and orders that cannot contribute a pair seen in enough orders.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def order_products(fact: DataFrame) -> DataFrame:
    """Distinct (OrderID, ProductID) pairs."""
    return fact.select("OrderID", "ProductID").distinct()


def frequent_product_sets(fact: DataFrame, min_support: float = 0.005,
                          min_size: int = 2) -> DataFrame:
    """Product sets of at least ``min_size`` items contained in at least
    ``min_support`` of all baskets, with their basket count and support."""
    baskets = materialize(order_products(fact).groupBy("OrderID")
                          .agg(F.collect_set("ProductID").alias("items")))
    n = baskets.select(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return (sets.where(F.size("items") >= min_size)
            .select(F.array_sort(F.col("items").cast("array<bigint>")).alias("products"),
                    F.col("freq").cast("long").alias("baskets"))
            .withColumn("support", F.col("baskets").cast("double") / n))


def co_purchased_pairs(fact: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` orders.

    Only products on at least ``min_orders`` orders can qualify, and only
    orders with two or more such products carry a pair, so both are pruned
    before the self-join; a very large order is split by adaptive skew
    handling rather than joined in one task.
    """
    op = order_products(fact)
    popular = (op.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_orders"))
               .where(F.col("_orders") >= min_orders).select("ProductID"))
    kept = op.join(popular, "ProductID", "left_semi")
    multi = (kept.groupBy("OrderID").agg(F.count(F.lit(1)).alias("_k"))
             .where(F.col("_k") >= 2).select("OrderID"))
    kept = kept.join(multi, "OrderID", "left_semi")
    a = kept.select("OrderID", F.col("ProductID").alias("ProductA"))
    b = kept.select("OrderID", F.col("ProductID").alias("ProductB"))
    pairs = a.join(b, "OrderID").where(F.col("ProductA") < F.col("ProductB"))
    return (pairs.groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("Orders"))
            .where(F.col("Orders") >= min_orders))
