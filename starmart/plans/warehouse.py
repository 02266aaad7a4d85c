"""Whole-warehouse jobs: declare the namespaces and tables, stage, build the
star, publish the reporting views and drop staging once everything else is
written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.loading import load_all
from starmart.plans.star import STAR_TABLES, build_star, table_counts
from starmart.schemas import STAGING, STAR
from starmart.sources.staging import Staging
from starmart.sources.warehouse import DWH_LAYER, STAGING_LAYER, Warehouse

# The four reporting views, in Spark SQL over the saved star tables.  The fact is first
# summed per key, so that a frequent key is one row when it meets its dimension.
VIEW_QUERIES = {
    "v_sales_by_category": """
        WITH sold AS (SELECT CategoryID, SUM(FinalPrice) AS value, SUM(Quantity) AS pieces
                      FROM {dwh}.fact_orderdetails GROUP BY CategoryID)
        SELECT CategoryName, CAST(SUM(value) AS DECIMAL(20,2)) AS TotalSales, SUM(pieces) AS TotalQuantity
        FROM sold JOIN {dwh}.dim_categories ON dim_categoryID = CategoryID GROUP BY CategoryName""",
    "v_sales_trends": """
        WITH sold AS (SELECT DateID, CustomerID, SUM(FinalPrice) AS value
                      FROM {dwh}.fact_orderdetails GROUP BY DateID, CustomerID)
        SELECT year, month, monthAsString, CAST(SUM(value) AS DECIMAL(20,2)) AS MonthlySales,
               COUNT(DISTINCT CustomerID) AS UniqueCustomers
        FROM sold JOIN {dwh}.dim_date ON dim_dateID = DateID
        GROUP BY year, month, monthAsString ORDER BY year, month""",
    "v_top_products": """
        WITH sold AS (SELECT ProductID, CustomerID, SUM(FinalPrice) AS value, SUM(Quantity) AS pieces
                      FROM {dwh}.fact_orderdetails GROUP BY ProductID, CustomerID)
        SELECT ProductName, CAST(SUM(value) AS DECIMAL(20,2)) AS TotalRevenue,
               SUM(pieces) AS TotalQuantity, COUNT(DISTINCT CustomerID) AS UniqueCustomers
        FROM sold JOIN {dwh}.dim_products ON dim_productID = ProductID GROUP BY ProductName""",
    "v_customer_metrics": """
        WITH sold AS (SELECT CustomerID, SUM(FinalPrice) AS value
                      FROM {dwh}.fact_orderdetails GROUP BY CustomerID)
        SELECT Country, City, COUNT(DISTINCT CustomerID) AS CustomerCount,
               CAST(SUM(value) AS DECIMAL(20,2)) AS TotalRevenue
        FROM sold JOIN {dwh}.dim_customers ON dim_customerID = CustomerID GROUP BY Country, City""",
}


def publish_views(warehouse: Warehouse) -> list[str]:
    """Create or replace the four views in the warehouse namespace."""
    dwh = f"`{warehouse.namespace(DWH_LAYER)}`"
    for name, query in VIEW_QUERIES.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {dwh}.`{name}` AS "
                            + query.format(dwh=dwh))
    return list(VIEW_QUERIES)


def view_counts(warehouse: Warehouse) -> DataFrame:
    return table_counts({name: warehouse.table(DWH_LAYER, name) for name in VIEW_QUERIES})


def stage_parquet(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> Staging:
    """Copy a folder of staged Parquet tables into the staging namespace."""
    source = Staging(spark, source_dir)
    warehouse.publish({spec.name: source.table(spec.name) for spec in STAGING}, STAGING_LAYER)
    return catalog_staging(spark, warehouse)


def catalog_staging(spark: SparkSession, warehouse: Warehouse) -> Staging:
    """The staging tables of the warehouse catalog."""
    return Staging(spark, warehouse.root,
                   reader=lambda name: warehouse.table(STAGING_LAYER, name))


def drop_staging(warehouse: Warehouse) -> DataFrame:
    """Drop the eight staging tables (and their quarantines) if present."""
    names = [spec.name for spec in STAGING]
    dropped = set(warehouse.drop_tables(STAGING_LAYER, names))
    warehouse.drop_tables(STAGING_LAYER, [f"{n}_quarantine" for n in names])
    rows = [(n, n in dropped) for n in names]
    return warehouse.spark.createDataFrame(rows, "table_name string, dropped boolean")


def warehouse_schema_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create both namespaces and the empty declared tables.

    Returns one row per declared table with its namespace, column count and
    the row count of the matching staged input (NULL for star tables); the
    staged inputs are read with the declared types, so a layout mismatch
    fails here.
    """
    warehouse = Warehouse.for_session(spark)
    warehouse.setup()
    source = Staging(spark, source_dir)
    parts = []
    for layer, specs in ((STAGING_LAYER, STAGING), (DWH_LAYER, STAR)):
        for spec in specs:
            declared = warehouse.table(layer, spec.name)
            row = (source.table(spec.name).agg(F.count(F.lit(1)).cast("long").alias("n"))
                   if layer == STAGING_LAYER else
                   spark.range(1).select(F.lit(None).cast("long").alias("n")))
            parts.append(row.select(
                F.lit(warehouse.namespace(layer)).alias("namespace"),
                F.lit(spec.name).alias("table_name"),
                F.lit(len(declared.columns)).alias("column_count"),
                F.col("n").alias("source_rows")))
    return reduce(DataFrame.unionByName, parts)


def views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star from staged tables and create or replace the views over
    it; returns the row count of each view."""
    warehouse = Warehouse.for_session(spark)
    build_star(spark, Staging(spark, source_dir), warehouse)
    publish_views(warehouse)
    return view_counts(warehouse)


def staging_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, build the star, publish the views, then drop staging.

    Staging is dropped only after every star table and view was written.
    Returns the dropped tables plus each view's row count read afterwards,
    showing that the views still answer without staging.
    """
    warehouse = Warehouse.for_session(spark)
    staging = stage_parquet(spark, source_dir, warehouse)
    build_star(spark, staging, warehouse)
    publish_views(warehouse)
    dropped = drop_staging(warehouse)
    counts = view_counts(warehouse)
    return (dropped.select("table_name", F.col("dropped").cast("long").alias("row_count"))
            .withColumn("kind", F.lit("staging_dropped"))
            .unionByName(counts.withColumn("kind", F.lit("view_rows"))))


def full_build(spark: SparkSession, raw_dir: str,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Raw files to dashboard-ready warehouse.

    Stage every file (quarantining over-long rows), build the star from the
    accepted rows, publish the views, and only then drop staging.  Returns
    the row count of each star table.  A rerun gives the same tables.
    """
    warehouse = warehouse or Warehouse.for_session(spark)
    load_all(spark, raw_dir, warehouse)
    star = build_star(spark, catalog_staging(spark, warehouse), warehouse)
    publish_views(warehouse)
    counts = table_counts({name: star[name] for name in STAR_TABLES})
    drop_staging(warehouse)
    return counts
