"""Jobs that build and save the star: six entity dimensions, the two
calendars and the order-line fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators.fact import dropped_lines, fact_orderdetails
from starmart.sources.staging import Staging
from starmart.sources.warehouse import DWH_LAYER, Warehouse

STAR_TABLES = ["dim_shippers", "dim_customers", "dim_employees", "dim_categories",
               "dim_suppliers", "dim_products", "dim_date", "dim_time", "fact_orderdetails"]


def star_frames(staging: Staging) -> dict:
    """The nine star tables in write order: entities, calendars, then the fact,
    which is keyed against the calendars as saved."""
    def fact(written: dict[str, DataFrame]) -> DataFrame:
        return fact_orderdetails(staging.order_details, staging.orders, staging.products,
                                 written["dim_date"], written["dim_time"])

    return {
        "dim_shippers": dims.dim_shippers(staging.shippers),
        "dim_customers": dims.dim_customers(staging.customers),
        "dim_employees": dims.dim_employees(staging.employees),
        "dim_categories": dims.dim_categories(staging.categories),
        "dim_suppliers": dims.dim_suppliers(staging.suppliers),
        "dim_products": dims.dim_products(staging.products),
        "dim_date": dims.dim_date(staging.orders),
        "dim_time": dims.dim_time(staging.orders),
        "fact_orderdetails": fact,
    }


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def build_star(spark: SparkSession, staging: Staging,
               warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """Write all nine star tables together; returns them as saved."""
    warehouse = warehouse or Warehouse.for_session(spark)
    return warehouse.publish(star_frames(staging), DWH_LAYER)


def star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and save the star from a folder of staged tables; row count per table."""
    return table_counts(build_star(spark, Staging(spark, source_dir)))


def _publish_one(spark: SparkSession, source_dir: str, name: str,
                 saved_as: str | None = None) -> DataFrame:
    saved_as = saved_as or name
    frame = star_frames(Staging(spark, source_dir))[name]
    return Warehouse.for_session(spark).publish({saved_as: frame}, DWH_LAYER)[saved_as]


def build_dim_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, source_dir, "dim_shippers")


def build_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, source_dir, "dim_customers")


def build_dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, source_dir, "dim_employees")


def build_dim_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, source_dir, "dim_categories")


def build_dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, source_dir, "dim_suppliers")


def build_dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, source_dir, "dim_products")


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar of the staged orders, saved as ``calendar_dates``.

    The table ``dim_date`` stays as it is: the saved fact holds its numbers, and
    only a build that writes both may renumber it.
    """
    return _publish_one(spark, source_dir, "dim_date", "calendar_dates")


def build_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The times of day of the staged orders, saved as ``calendar_times``; see :func:`build_dim_date`."""
    return _publish_one(spark, source_dir, "dim_time", "calendar_times")


def build_fact_orderdetails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the calendars, then the fact keyed against them; returns the saved fact."""
    staging = Staging(spark, source_dir)
    frames = star_frames(staging)
    order = ["dim_date", "dim_time", "fact_orderdetails"]
    written = Warehouse.for_session(spark).publish({k: frames[k] for k in order}, DWH_LAYER)
    return written["fact_orderdetails"]


def fact_dropped_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines that the fact leaves out, with the reason."""
    s = Staging(spark, source_dir)
    return dropped_lines(s.order_details, s.orders, s.products)
