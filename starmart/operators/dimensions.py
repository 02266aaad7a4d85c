"""Dimension builders.

The six entity dimensions are plain copies of their staging tables with the
key renamed (no trimming, cleaning or deduplication), so repeated staging
rows stay repeated.  The date and time-of-day dimensions are derived from
the order timestamps and numbered 1..n in calendar order.

Numbering uses one window without a partition.  It runs after a
``distinct`` that already collapsed the data to calendar days (a few
hundred per year) or seconds of the day (at most 86,400), so the single
task that numbers them handles a bounded number of rows however large the
order table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import (am_pm, calendar_date, date_attributes,
                                         hour_of_time, time_of_day)


def dim_shippers(shippers: DataFrame) -> DataFrame:
    return shippers.select(F.col("ShipperID").alias("dim_shipperID"), "ShipperName", "Phone")


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("CustomerID").alias("dim_customerID"), "CustomerName",
                            "ContactName", "Address", "City", "PostalCode", "Country")


def dim_employees(employees: DataFrame) -> DataFrame:
    """Identity and birth date; photo and notes are not carried."""
    return employees.select(F.col("EmployeeID").alias("dim_employeeID"), "LastName",
                            "FirstName", "BirthDate")


def dim_categories(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("CategoryID").alias("dim_categoryID"), "CategoryName",
                             "Description")


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(F.col("SupplierID").alias("dim_supplierID"), "SupplierName",
                            "ContactName", "Address", "City", "PostalCode", "Country", "Phone")


def dim_products(products: DataFrame) -> DataFrame:
    """Name, unit and exact two-decimal price; supplier and category go to the fact."""
    return products.select(F.col("ProductID").alias("dim_productID"), "ProductName", "Unit",
                           F.col("Price").cast("decimal(10,2)").alias("Price"))


def distinct_dates(orders: DataFrame, ts_col: str = "OrderDate") -> DataFrame:
    """Distinct non-NULL calendar dates of a timestamp column, as column ``d``."""
    return (orders.select(calendar_date(ts_col).alias("d"))
            .where(F.col("d").isNotNull()).distinct())


def distinct_times(orders: DataFrame, ts_col: str = "OrderDate") -> DataFrame:
    """Distinct non-NULL 'HH:mm:ss' times of day of a timestamp column, as column ``t``."""
    return (orders.select(time_of_day(ts_col).alias("t"))
            .where(F.col("t").isNotNull()).distinct())


def date_rows(dates: DataFrame, id_col: F.Column) -> DataFrame:
    """Date-dimension rows from a frame with the date ``d`` and an id expression."""
    return dates.select(id_col.cast("long").alias("dim_dateID"), *date_attributes(F.col("d")))


def time_rows(times: DataFrame, id_col: F.Column) -> DataFrame:
    t = F.col("t")
    return times.select(id_col.cast("long").alias("dim_timeID"), t.alias("timestamp"),
                        hour_of_time(t).alias("hour"), am_pm(hour_of_time(t)).alias("ampm"))


def dim_date(orders: DataFrame, ts_col: str = "OrderDate") -> DataFrame:
    """One row per calendar date on which any order was placed, numbered in date order."""
    numbering = F.row_number().over(Window.orderBy("d"))
    return date_rows(distinct_dates(orders, ts_col), numbering)


def dim_time(orders: DataFrame, ts_col: str = "OrderDate") -> DataFrame:
    """One row per second of the day at which any order was placed, numbered in time order."""
    numbering = F.row_number().over(Window.orderBy("t"))
    return time_rows(distinct_times(orders, ts_col), numbering)
