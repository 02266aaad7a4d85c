"""Declared table layouts of the warehouse.

Each staging table has an ordered list of columns with a Spark type and,
for text, a declared maximum length in Unicode characters.  Columns bind by
position when files are loaded, so the order here is the order of the raw
files.  The first column is the table's primary key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def text_string_struct(self) -> T.StructType:
        """All columns as strings: the shape in which raw text files are read."""
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])

    @property
    def bounded(self) -> list[Column]:
        return [c for c in self.columns if c.max_length is not None]

    def ddl(self, bounded: bool = True) -> str:
        """Column list for CREATE TABLE, with VARCHAR(n) for bounded text, or text of any length."""
        parts = []
        for c in self.columns:
            if bounded and c.max_length is not None:
                parts.append(f"`{c.name}` VARCHAR({c.max_length})")
            else:
                parts.append(f"`{c.name}` {c.dtype.simpleString()}")
        return ", ".join(parts)


LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
BOOL = T.BooleanType()



def text(name: str, n: int | None) -> Column:
    return Column(name, T.StringType(), n)


# Staging tables, columns in file order, with declared text lengths.
STG_CATEGORIES = TableSpec("stg_categories", (
    Column("CategoryID", LONG), text("CategoryName", 25), text("Description", 255)))

STG_SHIPPERS = TableSpec("stg_shippers", (
    Column("ShipperID", LONG), text("ShipperName", 25), text("Phone", 15)))

STG_EMPLOYEES = TableSpec("stg_employees", (
    Column("EmployeeID", LONG), text("LastName", 15), text("FirstName", 15),
    Column("BirthDate", TS), text("Photo", 25), text("Notes", 1024)))

STG_SUPPLIERS = TableSpec("stg_suppliers", (
    Column("SupplierID", LONG), text("SupplierName", 50), text("ContactName", 50),
    text("Address", 50), text("City", 20), text("PostalCode", 10), text("Country", 15),
    text("Phone", 15)))

STG_CUSTOMERS = TableSpec("stg_customers", (
    Column("CustomerID", LONG), text("CustomerName", 50), text("ContactName", 50),
    text("Address", 50), text("City", 20), text("PostalCode", 10), text("Country", 15)))

STG_PRODUCTS = TableSpec("stg_products", (
    Column("ProductID", LONG), text("ProductName", 50), Column("SupplierID", LONG),
    Column("CategoryID", LONG), text("Unit", 25), Column("Price", MONEY)),
    foreign_keys=(("SupplierID", "stg_suppliers", "SupplierID"),
                  ("CategoryID", "stg_categories", "CategoryID")))

STG_ORDERS = TableSpec("stg_orders", (
    Column("OrderID", LONG), Column("CustomerID", LONG), Column("EmployeeID", LONG),
    Column("OrderDate", TS), Column("ShipperID", LONG), Column("landed_at", TS)),
    foreign_keys=(("CustomerID", "stg_customers", "CustomerID"),
                  ("EmployeeID", "stg_employees", "EmployeeID"),
                  ("ShipperID", "stg_shippers", "ShipperID")))

STG_ORDER_DETAILS = TableSpec("stg_order_details", (
    Column("OrderDetailID", LONG), Column("OrderID", LONG), Column("ProductID", LONG),
    Column("Quantity", LONG), Column("landed_at", TS)),
    foreign_keys=(("OrderID", "stg_orders", "OrderID"),
                  ("ProductID", "stg_products", "ProductID")))

# Change feeds: the entity's columns plus the instant of the change.
EMPLOYEE_UPDATES = TableSpec("employee_updates", STG_EMPLOYEES.columns + (Column("UpdatedAt", TS),))
PRODUCT_CHANGES = TableSpec("product_changes", STG_PRODUCTS.columns + (Column("ChangedAt", TS),))
CUSTOMER_UPDATES = TableSpec("customer_updates", STG_CUSTOMERS.columns + (Column("UpdatedAt", TS),))
SUPPLIER_UPDATES = TableSpec("supplier_updates", STG_SUPPLIERS.columns + (Column("UpdatedAt", TS),))

# The eight staging tables, in the order a full load processes them.
STAGING = (STG_CATEGORIES, STG_SHIPPERS, STG_EMPLOYEES, STG_SUPPLIERS, STG_CUSTOMERS,
           STG_PRODUCTS, STG_ORDERS, STG_ORDER_DETAILS)

FEEDS = (EMPLOYEE_UPDATES, PRODUCT_CHANGES, CUSTOMER_UPDATES, SUPPLIER_UPDATES)

SPECS: dict[str, TableSpec] = {s.name: s for s in STAGING + FEEDS}


# Warehouse (star) tables.
DIM_SHIPPERS = TableSpec("dim_shippers", (
    Column("dim_shipperID", LONG), text("ShipperName", 25), text("Phone", 15)))
DIM_CUSTOMERS = TableSpec("dim_customers", (
    Column("dim_customerID", LONG), text("CustomerName", 50), text("ContactName", 50),
    text("Address", 50), text("City", 20), text("PostalCode", 10), text("Country", 15)))
DIM_EMPLOYEES = TableSpec("dim_employees", (
    Column("dim_employeeID", LONG), text("LastName", 15), text("FirstName", 15),
    Column("BirthDate", TS)))
DIM_CATEGORIES = TableSpec("dim_categories", (
    Column("dim_categoryID", LONG), text("CategoryName", 25), text("Description", 255)))
DIM_SUPPLIERS = TableSpec("dim_suppliers", (
    Column("dim_supplierID", LONG), text("SupplierName", 50), text("ContactName", 50),
    text("Address", 50), text("City", 20), text("PostalCode", 10), text("Country", 15),
    text("Phone", 15)))
DIM_PRODUCTS = TableSpec("dim_products", (
    Column("dim_productID", LONG), text("ProductName", 50), text("Unit", 25),
    Column("Price", MONEY)))
DIM_DATE = TableSpec("dim_date", (
    Column("dim_dateID", LONG), Column("timestamp", DATE), Column("day", INT),
    Column("dayOfWeek", INT), text("dayOfWeekAsString", 45), Column("month", INT),
    text("monthAsString", 45), Column("year", INT), Column("week", INT),
    Column("quarter", INT)))
DIM_TIME = TableSpec("dim_time", (
    Column("dim_timeID", LONG), Column("timestamp", T.StringType()), Column("hour", INT),
    text("ampm", 2)))
FACT_ORDERDETAILS = TableSpec("fact_orderdetails", (
    Column("fact_orderdetailID", LONG), Column("FinalPrice", MONEY), Column("Quantity", LONG),
    Column("OrderDate", TS), Column("OrderID", LONG), Column("ShipperID", LONG),
    Column("CustomerID", LONG), Column("EmployeeID", LONG), Column("CategoryID", LONG),
    Column("SupplierID", LONG), Column("ProductID", LONG), Column("DateID", LONG),
    Column("TimeID", LONG)),
    foreign_keys=(("ShipperID", "dim_shippers", "dim_shipperID"),
                  ("CustomerID", "dim_customers", "dim_customerID"),
                  ("EmployeeID", "dim_employees", "dim_employeeID"),
                  ("CategoryID", "dim_categories", "dim_categoryID"),
                  ("SupplierID", "dim_suppliers", "dim_supplierID"),
                  ("ProductID", "dim_products", "dim_productID"),
                  ("DateID", "dim_date", "dim_dateID"),
                  ("TimeID", "dim_time", "dim_timeID")))

STAR = (DIM_SHIPPERS, DIM_CUSTOMERS, DIM_EMPLOYEES, DIM_CATEGORIES, DIM_SUPPLIERS,
        DIM_PRODUCTS, DIM_DATE, DIM_TIME, FACT_ORDERDETAILS)

STAR_SPECS: dict[str, TableSpec] = {s.name: s for s in STAR}
