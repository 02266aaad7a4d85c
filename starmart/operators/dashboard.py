"""The eight dashboard result sets and the headline tiles.

Tiles read the fact; charts read the views.  Sorting spells out NULL order
and breaks ties by name, so a chart is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import views as v


def total_revenue(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("FinalPrice").cast("decimal(20,2)").alias("TotalRevenue"))


def total_orders(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("OrderID").alias("TotalOrders"))


def unique_customers(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_distinct("CustomerID").alias("UniqueCustomers"))


def headline_tiles(fact: DataFrame) -> DataFrame:
    """The three tiles in one pass over the fact."""
    return fact.agg(F.sum("FinalPrice").cast("decimal(20,2)").alias("TotalRevenue"),
                    F.count_distinct("OrderID").alias("TotalOrders"),
                    F.count_distinct("CustomerID").alias("UniqueCustomers"))


def category_sales(sales_by_category: DataFrame) -> DataFrame:
    return (sales_by_category.select("CategoryName", "TotalSales")
            .orderBy(F.desc_nulls_last("TotalSales"), F.asc_nulls_last("CategoryName")))


def top_products(top_products_view: DataFrame, n: int = 5) -> DataFrame:
    """The n product names with the highest revenue (a top-k report)."""
    return (top_products_view.select("ProductName", "TotalRevenue", "TotalQuantity")
            .orderBy(F.desc_nulls_last("TotalRevenue"), F.asc_nulls_last("ProductName"))
            .limit(n))


def country_revenue(customer_metrics: DataFrame) -> DataFrame:
    return (customer_metrics.groupBy("Country")
            .agg(F.sum("TotalRevenue").cast("decimal(20,2)").alias("CountryRevenue"))
            .orderBy(F.desc_nulls_last("CountryRevenue"), F.asc_nulls_last("Country")))


def _year_month(trends: DataFrame, measure: str, out_type: str) -> DataFrame:
    return (trends.groupBy("year", "month")
            .agg(F.sum(measure).cast(out_type).alias(measure))
            .select(F.make_date("year", "month", F.lit(1)).alias("YearMonth"), measure)
            .orderBy("YearMonth"))


def monthly_customers(sales_trends: DataFrame) -> DataFrame:
    """Distinct buying customers per month; the view has one row per month."""
    return _year_month(sales_trends, "UniqueCustomers", "long")


def monthly_sales(sales_trends: DataFrame) -> DataFrame:
    return _year_month(sales_trends, "MonthlySales", "decimal(20,2)")


def chart_rollups(fact: DataFrame) -> DataFrame:
    """One pass over the fact giving the partial aggregates every chart needs.

    Grouping sets produce, in a single scan with map-side combining, sums per
    category id, per (date id, customer) for monthly sales and distinct
    customers, per product id, and per customer id.  ``grain`` names the set.
    """
    sets = [["CategoryID"], ["DateID", "CustomerID"], ["ProductID"], ["CustomerID"]]
    g = fact.groupingSets(sets, "CategoryID", "DateID", "CustomerID", "ProductID").agg(
        F.sum("FinalPrice").alias("sales"), F.sum("Quantity").alias("qty"),
        F.grouping("CategoryID").alias("_gc"), F.grouping("DateID").alias("_gd"),
        F.grouping("ProductID").alias("_gp"))
    grain = (F.when(F.col("_gc") == 0, "category").when(F.col("_gd") == 0, "day_customer")
             .when(F.col("_gp") == 0, "product").otherwise("customer"))
    return g.select(grain.alias("grain"), "CategoryID", "DateID", "CustomerID", "ProductID",
                    "sales", "qty")


def charts_from_rollups(rollups: DataFrame, categories: DataFrame, dates: DataFrame,
                        products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The five dashboard charts from :func:`chart_rollups` and the dimensions.

    Each view's measures are sums of the rollup's partial sums, which equal
    the sums over the joined fact rows (a dimension key listed twice counts
    twice, as in the join).
    """
    def grain(name: str) -> DataFrame:
        return rollups.where(F.col("grain") == name).withColumnRenamed("sales", "FinalPrice") \
            .withColumnRenamed("qty", "Quantity")

    by_category = v.v_sales_by_category(grain("category"), categories)
    trends = v.v_sales_trends(grain("day_customer"), dates)
    by_product = (grain("product")
                  .join(products.select(F.col("dim_productID").alias("ProductID"),
                                        "ProductName"), "ProductID")
                  .groupBy("ProductName")
                  .agg(F.sum("FinalPrice").cast("decimal(20,2)").alias("TotalRevenue"),
                       F.sum("Quantity").cast("long").alias("TotalQuantity")))
    by_customer = v.v_customer_metrics(grain("customer"), customers)
    return {
        "chart_category_sales": category_sales(by_category),
        "chart_top_products": top_products(by_product),
        "chart_country_revenue": country_revenue(by_customer),
        "chart_monthly_customers": monthly_customers(trends),
        "chart_monthly_sales": monthly_sales(trends),
    }
