"""Shared fixtures: one local Spark session per test run, a scratch folder
per session, and DuckDB over the staged Parquet tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from starmart.session import build_session

TABLES = ["stg_categories", "stg_shippers", "stg_employees", "stg_suppliers", "stg_customers",
          "stg_products", "stg_orders", "stg_order_details", "employee_updates",
          "product_changes", "customer_updates", "supplier_updates"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="starmart-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = build_session("local[*]", "starmart-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row):
    return tuple((0, "") if v is None else (1, v) for v in row)


def canonical(rows):
    """Rows as a sorted list of tuples, NULLs ordered first."""
    return sorted((tuple(r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
