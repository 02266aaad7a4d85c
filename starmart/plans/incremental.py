"""Incremental warehouse loads: extend the calendars without renumbering
(type 0) and append the fact lines a newly landed batch adds.

The fact is stored per load batch (``batch=<label>`` folders under one
table folder).  A refresh overwrites only its own batch folder, so replaying
a refresh rewrites the same rows and never appends them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators import history as h
from starmart.operators.fact import FACT_COLUMNS, fact_lines, incremental_fact_lines, \
    with_calendar_keys
from starmart.sources.warehouse import DWH_LAYER, Warehouse

FACT_TABLE = "fact_orderdetails_batches"


def extend_date_dimension(existing: DataFrame, incoming_orders: DataFrame) -> DataFrame:
    return h.scd0_extend_dates(existing, dims.distinct_dates(incoming_orders))


def extend_time_dimension(existing: DataFrame, incoming_orders: DataFrame) -> DataFrame:
    return h.scd0_extend_times(existing, dims.distinct_times(incoming_orders))


def _fact_root(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/{DWH_LAYER}/{FACT_TABLE}"


def _write_batch(warehouse: Warehouse, rows: DataFrame, label: str) -> DataFrame:
    root = _fact_root(warehouse)
    rows.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{root}/batch={label}")
    warehouse.register(DWH_LAYER, FACT_TABLE, root)
    return warehouse.spark.read.parquet(root).select(*FACT_COLUMNS)


def initial_load(spark: SparkSession, warehouse: Warehouse, lines: DataFrame,
                 orders: DataFrame, products: DataFrame, label: str = "1") -> DataFrame:
    """First batch: build and save the calendars, then the fact keyed to them."""
    saved = warehouse.publish({"dim_date": dims.dim_date(orders),
                               "dim_time": dims.dim_time(orders)}, DWH_LAYER)
    rows = with_calendar_keys(fact_lines(lines, orders, products),
                              saved["dim_date"], saved["dim_time"])
    return _write_batch(warehouse, rows, label)


def refresh(spark: SparkSession, warehouse: Warehouse, old_lines: DataFrame,
            new_lines: DataFrame, old_orders: DataFrame, new_orders: DataFrame,
            products: DataFrame, label: str) -> DataFrame:
    """Add a landed batch: extend the saved calendars (existing ids unchanged),
    save them, then append the new fact lines, including earlier lines whose
    order header arrived only now.  Returns the whole fact."""
    dates = extend_date_dimension(warehouse.table(DWH_LAYER, "dim_date"), new_orders)
    times = extend_time_dimension(warehouse.table(DWH_LAYER, "dim_time"), new_orders)
    saved = warehouse.publish({"dim_date": dates, "dim_time": times}, DWH_LAYER)
    added = with_calendar_keys(
        incremental_fact_lines(old_lines, new_lines, old_orders, new_orders, products),
        saved["dim_date"], saved["dim_time"])
    return _write_batch(warehouse, added, label)


def landed_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Rows that had landed before a wall-clock instant."""
    return df.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"))


def landed_from(df: DataFrame, cutoff: str) -> DataFrame:
    return df.where(F.col("landed_at") >= F.lit(cutoff).cast("timestamp_ntz"))
