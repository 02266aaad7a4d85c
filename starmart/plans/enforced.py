"""A load of the star whose declared keys really hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import dimensions as dims
from starmart.operators import enforcement as keys
from starmart.operators.fact import fact_orderdetails
from starmart.schemas import STAR, STG_ORDERS, STG_PRODUCTS, TableSpec
from starmart.session import materialize
from starmart.sources.staging import Staging
from starmart.sources.warehouse import DWH_LAYER, Warehouse, run_concurrently


def _checked(rows: DataFrame, spec: TableSpec, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with the known value of each reference; both the load and its report read them."""
    return materialize(keys.with_parents(rows, {column: tables[parent].select(key) for column, parent, key in spec.foreign_keys}))


def load_star(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Fill the nine declared star tables, dimensions first, and return the fact.

    Every staged table counts one row per key: of an order's rows the latest, of other repeats any, as they are
    copies. References that their staged table lacks become NULL. What was mended is saved beside the
    star: ``replaced_orders``, and ``unknown_references`` with the old values.
    """
    tables = {name: staging.table(name).dropDuplicates([staging.table(name).columns[0]])
              for name in ("stg_categories", "stg_shippers", "stg_employees", "stg_suppliers", "stg_customers",
                           "stg_products", "stg_order_details")}
    latest = keys.latest_orders(staging.orders)
    orders, products = _checked(latest, STG_ORDERS, tables), _checked(tables["stg_products"], STG_PRODUCTS, tables)
    order_refs, product_refs = ([column for column, _, _ in spec.foreign_keys] for spec in (STG_ORDERS, STG_PRODUCTS))

    warehouse.declare_empty(STAR, DWH_LAYER)
    filled = {
        "dim_shippers": dims.dim_shippers(tables["stg_shippers"]),
        "dim_customers": dims.dim_customers(tables["stg_customers"]),
        "dim_employees": dims.dim_employees(tables["stg_employees"]),
        "dim_categories": dims.dim_categories(tables["stg_categories"]),
        "dim_suppliers": dims.dim_suppliers(tables["stg_suppliers"]),
        "dim_products": dims.dim_products(tables["stg_products"]),
        "dim_date": dims.dim_date(staging.orders),
        "dim_time": dims.dim_time(staging.orders),
    }
    run_concurrently([lambda n=n, f=f: warehouse.insert_into(f, DWH_LAYER, n) for n, f in filled.items()])
    fact = fact_orderdetails(tables["stg_order_details"], keys.enforced(orders, order_refs), keys.enforced(products, product_refs),
                             warehouse.table(DWH_LAYER, "dim_date"), warehouse.table(DWH_LAYER, "dim_time"))
    warehouse.insert_into(fact, DWH_LAYER, "fact_orderdetails")
    warehouse.publish({
        "replaced_orders": keys.replaced_orders(staging.orders, latest),
        "unknown_references": keys.union_all([keys.unknown_references(orders, "stg_orders", "OrderID", order_refs),
                                              keys.unknown_references(products, "stg_products", "ProductID", product_refs)]),
    }, DWH_LAYER)
    return warehouse.table(DWH_LAYER, "fact_orderdetails")


def enforced_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`load_star` from a folder of staged tables, into namespaces of its own."""
    return load_star(Staging(spark, source_dir), Warehouse.for_session(spark, prefix="starmart_enforced"))
