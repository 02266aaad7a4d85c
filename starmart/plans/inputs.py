"""Lazily built inputs shared by the jobs: the staged tables, the calendars
and the order-line fact, all derived from one folder of staged tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as dims
from starmart.operators.fact import fact_lines, with_calendar_keys
from starmart.sources.staging import Staging


class StarInputs:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.staging = Staging(spark, source_dir)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.staging.orders)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dims.dim_time(self.staging.orders)

    @cached_property
    def fact_lines(self) -> DataFrame:
        """Fact rows without calendar keys: what reports aggregate."""
        s = self.staging
        return fact_lines(s.order_details, s.orders, s.products)

    @cached_property
    def fact(self) -> DataFrame:
        """The full 13-column fact, keyed to the calendars."""
        return with_calendar_keys(self.fact_lines, self.dim_date, self.dim_time)

    @cached_property
    def dim_categories(self) -> DataFrame:
        return dims.dim_categories(self.staging.categories)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dims.dim_products(self.staging.products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dims.dim_customers(self.staging.customers)
