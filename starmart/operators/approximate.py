"""Approximate aggregates for fast dashboards.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-
Khanna sketch of ``percentile_approx``; both combine map-side, so their
shuffle is a few kilobytes per group however many rows feed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import month_start


def approx_monthly_unique_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (relative std. dev. ``rsd``)."""
    return (fact.groupBy(month_start("OrderDate").alias("YearMonth"))
            .agg(F.approx_count_distinct("CustomerID", rsd).cast("double")
                 .alias("UniqueCustomersEstimate")))


def approx_quantity_percentiles(fact: DataFrame, categories: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of line quantity per category name.

    The rank error is at most 1/``accuracy`` of the group's lines.  The
    category list is joined before aggregating because quantile sketches
    cannot be merged across ids afterwards; Spark broadcasts it when its
    measured size allows.
    """
    names = categories.select("CategoryID", "CategoryName")
    q = F.percentile_approx("Quantity", [0.5, 0.9], accuracy)
    return (fact.where(F.col("Quantity").isNotNull()).join(names, "CategoryID")
            .groupBy("CategoryName")
            .agg(F.count(F.lit(1)).alias("Lines"), q.alias("_q"))
            .select("CategoryName", "Lines", F.col("_q")[0].cast("long").alias("P50"),
                    F.col("_q")[1].cast("long").alias("P90")))


def heavy_hitter_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all fact lines, with their line counts.

    Per-product counts combine map-side, so the shuffle carries one partial
    count per product and task, and the counts are exact (an estimate with
    zero error); the total is a scalar subquery.
    """
    per = fact.groupBy("ProductID").agg(F.count(F.lit(1)).alias("_n"))
    total = fact.select(F.count(F.lit(1))).scalar()
    return (per.where(F.col("_n") > F.lit(share) * total)
            .select("ProductID", F.col("_n").cast("double").alias("LinesEstimate")))


def daily_customer_sketches(fact: DataFrame, log_entries: int = 14) -> DataFrame:
    """One theta sketch of the buying customers per order date.

    A sketch keeps at most 2^``log_entries`` hashes (128 kB), however many customers buy; the relative
    standard error of a union is about 1 / 2^(``log_entries`` / 2), below one percent.
    """
    return (fact.where(F.col("CustomerID").isNotNull()).groupBy(F.to_date("OrderDate").alias("OrderDay"))
            .agg(F.theta_sketch_agg("CustomerID", log_entries).alias("customers")))


def shared_customers(sketches: DataFrame, period: F.Column, log_entries: int = 14) -> DataFrame:
    """For each pair of periods, estimates of the customers of either and of both, from daily sketches alone.

    ``period`` maps ``OrderDay`` to the first day of its period. Periods are few, so all pairs of them are formed.
    """
    periods = sketches.groupBy(period.alias("_period")).agg(F.theta_union_agg("customers", log_entries).alias("_customers"))
    side = lambda name: periods.select(F.col("_period").alias(name), F.col("_customers").alias(f"_{name}"))
    pairs = side("First").join(side("Second"), F.col("First") < F.col("Second"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select("First", "Second", estimate(F.theta_union("_First", "_Second", log_entries)).alias("EitherEstimate"),
                        estimate(F.theta_intersection("_First", "_Second")).alias("BothEstimate"))
