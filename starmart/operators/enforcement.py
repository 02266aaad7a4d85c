"""Make staged tables keep the keys they declare: one row per key, and references with a parent or none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_orders(orders: DataFrame) -> DataFrame:
    """One row per order, the one that landed last; a correction thus wins.

    Of rows that landed together the greatest by date, customer, employee and shipper counts, NULL being lowest.
    """
    rank = F.struct("landed_at", "OrderDate", "CustomerID", "EmployeeID", "ShipperID")
    latest = orders.groupBy("OrderID").agg(F.max(rank).alias("_latest")).select("OrderID", "_latest.*")
    return latest.select(*orders.columns)


def replaced_orders(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """The distinct order rows that a later one replaced."""
    return orders.subtract(latest)


def with_parents(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``<column>_known`` for each reference: the same value if its parent (a one-column frame) has it, else NULL."""
    for column, keys in parents.items():
        known = keys.toDF(f"{column}_known").distinct()
        child = child.join(known, F.col(column) == F.col(f"{column}_known"), "left")
    return child


def enforced(checked: DataFrame, references: list[str]) -> DataFrame:
    """The rows of :func:`with_parents` with unknown references set to NULL."""
    return checked.withColumns({c: F.col(f"{c}_known") for c in references}).drop(*[f"{c}_known" for c in references])


def unknown_references(checked: DataFrame, table_name: str, key: str, references: list[str]) -> DataFrame:
    """One row per reference of :func:`with_parents` that became NULL, with its old value."""
    lost = [F.when(F.col(c).isNotNull() & F.col(f"{c}_known").isNull(),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"))) for c in references]
    return (checked.select(F.lit(table_name).alias("table_name"), F.col(key).alias("row_key"),
                           F.explode(F.array_compact(F.array(*lost))).alias("_lost"))
            .select("table_name", "row_key", "_lost.*"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
