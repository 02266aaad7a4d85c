"""Jobs for the sales reports over a folder of staged tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import reports as r
from starmart.plans.inputs import StarInputs
from starmart.sources.staging import Staging


def employee_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.employee_sales(s.fact_lines, s.staging.employees)


def customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.customer_activity(s.fact_lines, s.staging.customers)


def supplier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.supplier_sales(s.fact_lines, s.staging.suppliers)


def hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.hourly_sales(StarInputs(spark, source_dir).fact_lines)


def shipper_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.shipper_sales(s.fact_lines, s.staging.shippers)


def shipper_delivery_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.shipper_delivery_mix_monthly(s.fact_lines, s.staging.shippers)


def weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.weekday_sales(StarInputs(spark, source_dir).fact_lines)


def quarterly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.quarterly_sales(StarInputs(spark, source_dir).fact_lines)


def country_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.country_month_revenue(s.fact_lines, s.staging.customers)


def category_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.category_month_sales(s.fact_lines, s.staging.categories)


def sales_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.sales_calendar_rollup(StarInputs(spark, source_dir).fact_lines)


def supplier_country_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.supplier_country_sales(s.fact_lines, s.staging.suppliers)


def employee_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.employee_monthly_rank(s.fact_lines, s.staging.employees)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.top_customers(s.fact_lines, s.staging.customers)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.top_products_per_category(s.fact_lines, s.staging.categories, s.staging.products)


def average_order_value_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.average_order_value_monthly(StarInputs(spark, source_dir).fact_lines)


def order_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.order_size_histogram(StarInputs(spark, source_dir).fact_lines)


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Staging(spark, source_dir)
    return r.products_never_sold(s.products, s.order_details)


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Staging(spark, source_dir)
    return r.customers_without_orders(s.customers, s.orders)


def country_revenue_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    s = StarInputs(spark, source_dir)
    return r.country_revenue_normalized(s.fact_lines, s.staging.customers)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.customer_cohort_retention(StarInputs(spark, source_dir).fact_lines)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.repeat_purchase_rate(StarInputs(spark, source_dir).fact_lines)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.customer_rfm_scores(StarInputs(spark, source_dir).fact_lines)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return r.late_arrival_report(Staging(spark, source_dir).orders)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Staging(spark, source_dir)
    return reduce(DataFrame.unionByName, [
        r.duplicate_keys(s.orders, "OrderID", "stg_orders"),
        r.duplicate_keys(s.order_details, "OrderDetailID", "stg_order_details")])


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Staging(spark, source_dir)
    return r.orders_without_lines(s.orders, s.order_details)


def category_country_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category revenue mix per customer country."""
    s = StarInputs(spark, source_dir)
    return r.category_country_mix(s.fact_lines, s.staging.customers, s.staging.categories)


def customer_churn_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers flagged when inactive for more than 180 days."""
    return r.customer_churn_flags(StarInputs(spark, source_dir).fact_lines)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A, B and C products by their part in revenue."""
    s = StarInputs(spark, source_dir)
    return r.product_abc_classes(s.fact_lines, s.staging.products)
