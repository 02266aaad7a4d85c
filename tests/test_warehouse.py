"""Saved tables: declared tables, positional inserts, table swaps and views."""

from __future__ import annotations

import pytest

from starmart.plans import warehouse as wh
from starmart.plans.star import build_star
from starmart.schemas import STAGING
from starmart.sources.staging import Staging
from starmart.sources.warehouse import DWH_LAYER, STAGING_LAYER, Warehouse
from tests.conftest import canonical, data_dir
from tests.helpers import frame, ts


def fresh(spark, tmp_path, prefix):
    return Warehouse.for_session(spark, prefix=prefix, root=str(tmp_path / prefix))


def test_insert_binds_by_position_and_enforces_declared_lengths(spark, tmp_path):
    w = fresh(spark, tmp_path, "ins")
    w.setup()
    rows = spark.createDataFrame([(1, "Rail", "555")], "a long, b string, c string")
    got = w.insert_into(rows, STAGING_LAYER, "stg_shippers").collect()
    assert [(r.ShipperID, r.ShipperName, r.Phone) for r in got] == [(1, "Rail", "555")]
    w.insert_into(rows, STAGING_LAYER, "stg_shippers")
    assert w.table(STAGING_LAYER, "stg_shippers").count() == 2
    too_long = spark.createDataFrame([(2, "x" * 30, None)], "a long, b string, c string")
    with pytest.raises(Exception):
        w.insert_into(too_long, STAGING_LAYER, "stg_shippers")


def test_rebuild_replaces_the_star_and_views_survive_staging_drop(spark, tmp_path):
    w = fresh(spark, tmp_path, "full")
    staging = wh.stage_parquet(spark, data_dir("sf0.001"), w)
    first = {n: df.count() for n, df in build_star(spark, staging, w).items()}
    second = {n: df.count() for n, df in build_star(spark, staging, w).items()}
    assert first == second
    assert w.table(DWH_LAYER, "fact_orderdetails").count() == first["fact_orderdetails"]
    wh.publish_views(w)
    dropped = {r.table_name: r.dropped for r in wh.drop_staging(w).collect()}
    assert dropped == {s.name: True for s in STAGING}
    assert not w.has_table(STAGING_LAYER, "stg_orders")
    assert w.table(DWH_LAYER, "v_sales_by_category").count() > 0
    again = {r.table_name: r.dropped for r in wh.drop_staging(w).collect()}
    assert set(again.values()) == {False}


def test_loads_work_in_any_order(spark, tmp_path):
    w = fresh(spark, tmp_path, "order")
    products = frame(spark, "stg_products", [(1, "tea", 9, 9, "box", None)])
    orders = frame(spark, "stg_orders", [(1, 5, 1, ts("2020-01-01 00:00:00"), 1,
                                          ts("2020-01-01 00:00:00"))])
    w.publish({"stg_products": products, "stg_orders": orders}, STAGING_LAYER)
    s = Staging(spark, w.root, reader=lambda n: w.table(STAGING_LAYER, n))
    assert s.products.count() == 1 and s.orders.count() == 1


def test_refreshed_charts_equal_the_charts_over_staging(spark, tmp_path):
    from starmart.plans import dashboard
    folder = data_dir("odd")
    w = fresh(spark, tmp_path, "refresh")
    build_star(spark, Staging(spark, folder), w)
    tiles = dashboard.refresh_dashboard(spark, w).collect()
    assert tiles == dashboard.dashboard_refresh(spark, folder).collect()
    pairs = {"chart_category_sales": dashboard.category_sales,
             "chart_top_products": dashboard.top_products,
             "chart_country_revenue": dashboard.country_revenue,
             "chart_monthly_customers": dashboard.monthly_customers,
             "chart_monthly_sales": dashboard.monthly_sales}
    for table, job in pairs.items():
        saved = canonical(w.table(DWH_LAYER, table).collect())
        direct = canonical(job(spark, folder).collect())
        assert saved == direct, table
