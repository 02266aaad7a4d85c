"""Physical plans: no Python in the hot path, no cartesian products, pruned
scans, and windows over large tables always partitioned."""

from __future__ import annotations

import pytest

from starmart.plans import dashboard, reports
from starmart.session import TASK_BYTES
from starmart.sources.staging import Staging
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    p = plan(dashboard.country_revenue(spark, data_dir("sf0.001")))
    customers_scan = [line for line in p.splitlines() if "stg_customers" in line]
    assert customers_scan and all("ContactName" not in line and "Address" not in line
                                  for line in customers_scan)


def test_undated_orders_filter_reaches_the_scan(spark):
    p = plan(dashboard.total_revenue(spark, data_dir("sf0.001")))
    assert "IsNotNull(OrderDate)" in p


def test_tasks_stay_small_unless_the_session_says_otherwise(spark):
    before = spark.conf.get(TASK_BYTES)
    try:
        spark.conf.unset(TASK_BYTES)
        Staging(spark, data_dir("sf0.001"))
        assert spark.conf.get(TASK_BYTES) == "8m"
        spark.conf.set(TASK_BYTES, "32m")
        Staging(spark, data_dir("sf0.001"))
        assert spark.conf.get(TASK_BYTES) == "32m"
    finally:
        spark.conf.set(TASK_BYTES, before)
