"""Read staged tables (and change feeds) saved as Parquet.

A staged table is stored as ``<folder>/<table>.parquet``.  The declared
schema is always passed to the reader, so no footer inference happens and
a file with another layout fails instead of silently changing types.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SPECS
from starmart.session import bound_tasks, split_hot_keys


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one staged table or change feed with its declared schema."""
    spec = SPECS[name]
    return spark.read.schema(spec.struct).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Staging:
    """The staged tables of one load, read lazily.

    By default each table is ``<folder>/<table>.parquet``; ``reader`` may
    instead supply tables from elsewhere, such as the warehouse catalog.
    """

    spark: SparkSession
    folder: str
    reader: Callable[[str], DataFrame] | None = None

    def __post_init__(self) -> None:
        split_hot_keys(self.spark)
        bound_tasks(self.spark)

    def table(self, name: str) -> DataFrame:
        if self.reader is not None:
            return self.reader(name)
        return read_table(self.spark, self.folder, name)

    @property
    def categories(self) -> DataFrame:
        return self.table("stg_categories")

    @property
    def shippers(self) -> DataFrame:
        return self.table("stg_shippers")

    @property
    def employees(self) -> DataFrame:
        return self.table("stg_employees")

    @property
    def suppliers(self) -> DataFrame:
        return self.table("stg_suppliers")

    @property
    def customers(self) -> DataFrame:
        return self.table("stg_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("stg_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("stg_orders")

    @property
    def order_details(self) -> DataFrame:
        return self.table("stg_order_details")

    @property
    def employee_updates(self) -> DataFrame:
        return self.table("employee_updates")

    @property
    def product_changes(self) -> DataFrame:
        return self.table("product_changes")

    @property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @property
    def supplier_updates(self) -> DataFrame:
        return self.table("supplier_updates")
