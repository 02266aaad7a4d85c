"""Jobs for the reporting views and dashboard queries over staged tables,
and the dashboard refresh over the saved star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dashboard as q
from starmart.operators import views as v
from starmart.operators.fact import fact_lines
from starmart.plans.inputs import StarInputs
from starmart.plans.star import build_star
from starmart.sources.staging import Staging
from starmart.session import checkpoint_root
from starmart.sources.warehouse import DWH_LAYER, Warehouse


def v_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return v.v_sales_by_category(s.fact_lines, s.dim_categories)


def v_sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return v.v_sales_trends_by_order_date(StarInputs(spark, source_dir).fact_lines)


def v_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return v.v_top_products(s.fact_lines, s.dim_products)


def v_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return v.v_customer_metrics(s.fact_lines, s.dim_customers)


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.total_revenue(StarInputs(spark, source_dir).fact_lines)


def total_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.total_orders(StarInputs(spark, source_dir).fact_lines)


def unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.unique_customers(StarInputs(spark, source_dir).fact_lines)


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.category_sales(v_sales_by_category(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.top_products(v_top_products(spark, source_dir))


def country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.country_revenue(v_customer_metrics(spark, source_dir))


def monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.monthly_customers(v_sales_trends(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.monthly_sales(v_sales_trends(spark, source_dir))


def total_revenue_whole_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue with every product price first rounded to whole units."""
    s = StarInputs(spark, source_dir).staging
    return q.total_revenue(fact_lines(s.order_details, s.orders, s.products,
                                      whole_unit_prices=True))


def refresh_dashboard(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Recompute the dashboard from the saved star and save the five charts.

    The fact is read twice: once for the chart rollups (grouping sets, then
    written to the shared checkpoint folder because five charts read them)
    and once for the headline tiles, which need exact distinct orders.
    Returns the tiles (revenue, orders, customers) in one row.
    """
    star = warehouse.tables_of_one_run(DWH_LAYER, ["fact_orderdetails", "dim_date"])
    fact = star["fact_orderdetails"]
    checkpoint_root(spark)
    rollups = q.chart_rollups(fact).checkpoint(eager=True)
    charts = q.charts_from_rollups(
        rollups, warehouse.table(DWH_LAYER, "dim_categories"),
        star["dim_date"], warehouse.table(DWH_LAYER, "dim_products"),
        warehouse.table(DWH_LAYER, "dim_customers"))
    warehouse.publish(charts, DWH_LAYER)
    return q.headline_tiles(fact)


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star from staged tables, then refresh the dashboard from it."""
    warehouse = Warehouse.for_session(spark)
    build_star(spark, Staging(spark, source_dir), warehouse)
    return refresh_dashboard(spark, warehouse)
