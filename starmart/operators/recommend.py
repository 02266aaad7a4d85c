"""Product recommendations from what customers of like taste buy.

Customers are grouped by k-means over short profiles of their purchases: every product has a
random direction, and a profile adds up the directions of a customer's products, rare ones weighing more.
Each group ranks all products. A customer with n purchases needs no more than the first n + 10 of
their group's ranking to find ten products they lack, so the work grows with the purchases, not
with customers times products.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: Numbers in a profile: the signs are the bits of a product's hash.
DIRECTIONS = 64
#: Customers whose worth of average taste is mixed into a group's.
PRIOR = 10.0


def taste_groups(purchases: DataFrame, groups: int, seed: int) -> DataFrame:
    """``CustomerID`` and ``taste``, the customer's group."""
    customers = purchases.select(F.count_distinct("CustomerID")).scalar()
    weight = purchases.groupBy("ProductID").agg(F.log(1 + customers / F.count(F.lit(1))).alias("_weight"))
    signed = purchases.join(weight, "ProductID").withColumn("_bits", F.xxhash64("ProductID"))
    along = [F.sum(F.when(F.shiftright("_bits", i).bitwiseAND(1) == 1, F.col("_weight")).otherwise(-F.col("_weight")))
             for i in range(DIRECTIONS)]
    # The last number keeps a profile whose directions cancel out from being zero, which has no angle.
    profiles = materialize(signed.groupBy("CustomerID").agg(F.array(*along, F.lit(1e-3)).alias("_profile")))
    profiles = profiles.select("CustomerID", array_to_vector("_profile").alias("features"))
    model = KMeans(k=groups, seed=seed, maxIter=10, distanceMeasure="cosine", predictionCol="taste").fit(profiles)
    return model.transform(profiles).select("CustomerID", "taste")


def recommendations(fact: DataFrame, count: int = 10, groups: int = 32, seed: int = 7) -> DataFrame:
    """``CustomerID``, ``rank``, ``ProductID`` and ``score`` of up to ``count`` products that a customer hasn't bought.

    The score is the share of the customer's group that bought the product, drawn towards the share of all customers.
    """
    purchases = materialize(fact.select("CustomerID", "ProductID").where("CustomerID is not null and ProductID is not null").distinct())
    if purchases.isEmpty():
        return purchases.select("CustomerID", F.lit(1).alias("rank"), "ProductID", F.lit(0.0).alias("score"))
    tastes = materialize(taste_groups(purchases, groups, seed))
    bought = materialize(purchases.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("_bought")))
    everywhere = purchases.groupBy("ProductID").agg((F.count(F.lit(1)) / bought.select(F.count(F.lit(1))).scalar()).alias("_share"))
    sizes = tastes.groupBy("taste").agg(F.count(F.lit(1)).alias("_size"))
    within = purchases.join(tastes, "CustomerID").groupBy("taste", "ProductID").agg(F.count(F.lit(1)).alias("_buyers"))
    catalogue = everywhere.crossJoin(F.broadcast(sizes))  # products times the fixed number of groups
    score = (F.coalesce("_buyers", F.lit(0)) + PRIOR * F.col("_share")) / (F.col("_size") + PRIOR)
    ranked = catalogue.join(within, ["taste", "ProductID"], "left").select("taste", "ProductID", score.alias("score"))
    deepest = bought.select(F.max("_bought") + count).scalar()
    place = F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("score"), "ProductID"))
    ranked = ranked.withColumn("_place", place).where(F.col("_place") <= deepest)

    wanted = bought.join(tastes, "CustomerID").select(
        "CustomerID", "taste", F.explode(F.sequence(F.lit(1), (F.col("_bought") + count).cast("int"))).alias("_place"))
    new = wanted.join(ranked, ["taste", "_place"]).join(purchases, ["CustomerID", "ProductID"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("CustomerID").orderBy("_place"))
    return new.withColumn("rank", rank).where(F.col("rank") <= count).select("CustomerID", "rank", "ProductID", "score")
