"""Keys of the saved star: faults are counted, and a calendar saved alone leaves them whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starmart.plans import integrity, star
from starmart.plans.dashboard import refresh_dashboard
from starmart.sources.warehouse import DWH_LAYER, Warehouse
from tests.conftest import data_dir


def test_audit_covers_every_declared_key_of_the_saved_star(spark):
    found = {(r.table_name, r.column_name): r for r in integrity.star_key_audit(spark, data_dir("sf0.001")).collect()}
    assert len(found) == 17
    fact = Warehouse.for_session(spark).table(DWH_LAYER, "fact_orderdetails")
    for column in ("DateID", "TimeID", "ProductID"):
        assert found["fact_orderdetails", column].bad_rows == 0
    unknown = fact.where(F.col("ShipperID") == 9).count()
    assert found["fact_orderdetails", "ShipperID"].bad_rows == unknown


def test_a_calendar_saved_alone_does_not_renumber_the_star(spark):
    star.star_build(spark, data_dir("sf0.001"))
    warehouse = Warehouse.for_session(spark)
    before = warehouse.table(DWH_LAYER, "dim_date").orderBy("dim_dateID").collect()
    assert star.build_dim_date(spark, data_dir("sf0.01")).count() != len(before)
    assert warehouse.table(DWH_LAYER, "dim_date").orderBy("dim_dateID").collect() == before


def test_a_dashboard_over_two_builds_is_refused(spark):
    star.star_build(spark, data_dir("sf0.001"))
    warehouse = Warehouse.for_session(spark)
    refresh_dashboard(spark, warehouse)
    warehouse.publish({"dim_date": warehouse.table(DWH_LAYER, "dim_date").where("dim_dateID > 1")}, DWH_LAYER)
    with pytest.raises(RuntimeError, match="different builds"):
        refresh_dashboard(spark, warehouse)
