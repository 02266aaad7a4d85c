"""Jobs for trends, late-landing restatement, reconciliation, approximate
aggregates, basket analysis, segmentation and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import month_start
from starmart.functions.money import null_as_zero
from starmart.operators import approximate as approx
from starmart.operators import baskets, modeling, recommend, trends
from starmart.operators import dashboard as q
from starmart.operators import views as v
from starmart.operators.fact import dropped_lines, fact_lines_with_landing
from starmart.plans.inputs import StarInputs
from starmart.session import materialize
from starmart.sources.warehouse import DWH_LAYER, Warehouse


def revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return trends.revenue_running_total(q.monthly_sales(v.v_sales_trends_by_order_date(
        s.fact_lines)))


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return trends.month_over_month_growth(q.monthly_sales(v.v_sales_trends_by_order_date(
        s.fact_lines)))


def late_revenue_restatement(spark: SparkSession, source_dir: str,
                             grace_hours: int = 72) -> DataFrame:
    """Per month, revenue known ``grace_hours`` after month end versus final.

    A fact row counts as known early when both its line and its order header
    landed before the first instant of the next month plus the grace period.
    """
    s = StarInputs(spark, source_dir).staging
    f = fact_lines_with_landing(s.order_details, s.orders, s.products)
    month = month_start("OrderDate")
    cut = (F.add_months(month, 1).cast("timestamp_ntz")
           + F.make_dt_interval(F.lit(0), F.lit(grace_hours)))
    early = (F.col("line_landed_at") < cut) & (F.col("order_landed_at") < cut)
    g = f.groupBy(month.alias("YearMonth")).agg(
        F.sum(F.when(early, F.col("FinalPrice"))).cast("decimal(20,2)").alias("EarlyRevenue"),
        F.sum("FinalPrice").cast("decimal(20,2)").alias("FinalRevenue"))
    restated = null_as_zero(F.col("FinalRevenue")) - null_as_zero(F.col("EarlyRevenue"))
    return g.withColumn("Restated", restated.cast("decimal(21,2)"))


def warehouse_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row reconciling staged lines, the fact and the dashboard totals.

    Evaluating the row fails (``raise_error``) when the fact's revenue differs
    from the sum of monthly sales, so a build that loses revenue between the
    fact and the charts is rejected.
    """
    s = StarInputs(spark, source_dir)
    st = s.staging
    staged = st.order_details.select(F.count(F.lit(1))).scalar()
    dropped = dropped_lines(st.order_details, st.orders, st.products).select(
        F.count(F.lit(1))).scalar()
    # The fact is built once; every total below reads its few rows per category and month.
    sums = materialize(s.fact_lines.groupBy("CategoryID", month_start("OrderDate").alias("YearMonth"))
                       .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("Quantity"),
                            F.sum("FinalPrice").alias("FinalPrice")))
    fact_n = sums.select(F.coalesce(F.sum("lines"), F.lit(0))).scalar()
    fact_rev = q.total_revenue(sums).scalar()
    cat_rev = (q.category_sales(v.v_sales_by_category(sums, s.dim_categories))
               .select(F.sum("TotalSales").cast("decimal(30,2)")).scalar())
    month_rev = (sums.groupBy("YearMonth").agg(F.sum("FinalPrice").cast("decimal(20,2)").alias("MonthlySales"))
                 .select(F.sum("MonthlySales").cast("decimal(30,2)")).scalar())
    row = spark.range(1).select(
        staged.alias("staged_lines"), fact_n.alias("fact_lines"),
        dropped.alias("dropped_lines"), fact_rev.alias("fact_revenue"),
        cat_rev.alias("category_revenue"), month_rev.alias("month_revenue"))
    return reconciled(row)


def reconciled(totals: DataFrame) -> DataFrame:
    """Add the revenue gap; reading ``month_revenue`` fails where it isn't the fact's revenue."""
    gap = null_as_zero(F.col("fact_revenue")) - null_as_zero(F.col("category_revenue"))
    failure = F.raise_error(F.lit("fact revenue differs from monthly sales")).cast("decimal(30,2)")
    month = F.when(F.col("fact_revenue").eqNullSafe(F.col("month_revenue")),
                   F.col("month_revenue")).otherwise(failure)
    return (totals.withColumn("revenue_gap", gap.cast("decimal(31,2)"))
            .withColumn("month_revenue", month)
            .select("staged_lines", "fact_lines", "dropped_lines", "fact_revenue",
                    "category_revenue", "month_revenue", "revenue_gap"))


def approx_monthly_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_unique_customers(StarInputs(spark, source_dir).fact_lines)


def approx_quantity_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return approx.approx_quantity_percentiles(s.fact_lines, s.staging.categories)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.heavy_hitter_products(StarInputs(spark, source_dir).fact_lines)


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(StarInputs(spark, source_dir).fact_lines)


def co_purchased_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.co_purchased_pairs(StarInputs(spark, source_dir).fact_lines)


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.customer_segments(StarInputs(spark, source_dir).fact_lines)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.revenue_forecast(StarInputs(spark, source_dir).fact_lines)


def sales_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal index of each calendar month against the long-term trend."""
    s = StarInputs(spark, source_dir)
    return trends.sales_seasonality(q.monthly_sales(v.v_sales_trends_by_order_date(s.fact_lines)))


def customers_shared_between_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save one sketch of customers per order date, then estimate what each pair of months has in common."""
    sketches = approx.daily_customer_sketches(StarInputs(spark, source_dir).fact_lines)
    saved = Warehouse.for_session(spark).publish({"daily_customers": sketches}, DWH_LAYER)["daily_customers"]
    return approx.shared_customers(saved, F.trunc("OrderDay", "month")).withColumnsRenamed({"First": "FirstMonth", "Second": "SecondMonth"})


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten products for each buying customer that customers of like taste buy."""
    return recommend.recommendations(StarInputs(spark, source_dir).fact_lines)
