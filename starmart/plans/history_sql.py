"""Reference SQL (DuckDB dialect) for the history jobs, used by the tests."""

from starmart.plans.star_sql import STAR_CTES


def scd2_sql(feed: str, key: str, tracked: list[str], changed_at: str) -> str:
    """Versions of a change feed: rows whose tracked values differ (NULL-safe)
    from the previous row's open a version."""
    cols = ", ".join(tracked)
    differs = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in tracked)
    return f"""
WITH r AS (SELECT DISTINCT {key}, {cols}, {changed_at} FROM {feed}),
l AS (SELECT *, row_number() OVER w AS rn, {lags} FROM r
      WINDOW w AS (PARTITION BY {key} ORDER BY {changed_at})),
o AS (SELECT {key}, {cols}, {changed_at} AS valid_from FROM l WHERE rn = 1 OR {differs})
SELECT {key}, {cols}, valid_from,
       lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from) IS NULL AS is_current
FROM o"""


PRODUCT_SCD2_HISTORY_SQL = scd2_sql(
    "product_changes", "ProductID",
    ["ProductName", "SupplierID", "CategoryID", "Unit", "Price"], "ChangedAt")

CUSTOMER_SCD2_HISTORY_SQL = scd2_sql(
    "customer_updates", "CustomerID",
    ["CustomerName", "ContactName", "Address", "City", "PostalCode", "Country"], "UpdatedAt")

SUPPLIER_SCD2_HISTORY_SQL = scd2_sql(
    "supplier_updates", "SupplierID",
    ["SupplierName", "ContactName", "Address", "City", "PostalCode", "Country", "Phone"],
    "UpdatedAt")

EMPLOYEE_SCD1_UPSERT_SQL = """
WITH latest AS (
  SELECT EmployeeID, arg_max((LastName, FirstName, BirthDate), UpdatedAt) AS v
  FROM employee_updates GROUP BY EmployeeID)
SELECT EmployeeID AS dim_employeeID, LastName, FirstName, BirthDate FROM stg_employees
WHERE EmployeeID NOT IN (SELECT EmployeeID FROM latest)
UNION ALL
SELECT EmployeeID, v[1], v[2], v[3] FROM latest"""

PRODUCT_PRICE_HISTORY_SUMMARY_SQL = "WITH h AS (" + PRODUCT_SCD2_HISTORY_SQL + """),
l AS (SELECT *, lag(Price) OVER (PARTITION BY ProductID ORDER BY valid_from) AS prev,
             row_number() OVER (PARTITION BY ProductID ORDER BY valid_from) AS rn FROM h)
SELECT ProductID, CAST(count(*) AS BIGINT) AS Versions,
       CAST(count(*) FILTER (WHERE rn > 1 AND Price IS DISTINCT FROM prev) AS BIGINT)
         AS PriceChanges,
       min(Price) AS MinPrice, max(Price) AS MaxPrice,
       max(Price) FILTER (WHERE is_current) AS CurrentPrice
FROM l GROUP BY ProductID"""

_PRICED = STAR_CTES + ", h AS (" + PRODUCT_SCD2_HISTORY_SQL + """),
priced AS (
  SELECT f.fact_orderdetailID, f.OrderID, f.ProductID, f.OrderDate, f.Quantity,
         h.Price, CAST(f.Quantity * h.Price AS DECIMAL(10,2)) AS FinalPrice,
         f.FinalPrice AS StagedFinalPrice
  FROM fact f LEFT JOIN h ON f.ProductID = h.ProductID AND h.valid_from <= f.OrderDate
       AND (h.valid_to IS NULL OR f.OrderDate < h.valid_to))
"""

FACT_PRICE_AT_ORDER_TIME_SQL = _PRICED + """
SELECT fact_orderdetailID, OrderID, ProductID, OrderDate, Quantity, Price, FinalPrice
FROM priced"""

PRICE_CHANGE_REVENUE_IMPACT_SQL = _PRICED + """
, g AS (
  SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS YearMonth,
         CAST(sum(StagedFinalPrice) AS DECIMAL(20,2)) AS StagedRevenue,
         CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS HistoricRevenue
  FROM priced GROUP BY 1)
SELECT YearMonth, StagedRevenue, HistoricRevenue,
       CAST(coalesce(HistoricRevenue, 0) - coalesce(StagedRevenue, 0) AS DECIMAL(21,2))
         AS Difference
FROM g"""

COUNTRY_REVENUE_AS_OF_ORDER_SQL = STAR_CTES + ", h AS (" + CUSTOMER_SCD2_HISTORY_SQL + """)
SELECT h.Country, CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(DISTINCT f.CustomerID) AS BIGINT) AS Customers
FROM fact f LEFT JOIN h ON f.CustomerID = h.CustomerID AND h.valid_from <= f.OrderDate
     AND (h.valid_to IS NULL OR f.OrderDate < h.valid_to)
GROUP BY h.Country"""


VERSIONED_STAR_BUILD_SQL = (STAR_CTES + ", p AS (" + PRODUCT_SCD2_HISTORY_SQL + "), s AS (" + SUPPLIER_SCD2_HISTORY_SQL
                            + "), c AS (" + CUSTOMER_SCD2_HISTORY_SQL + """)
SELECT fact_orderdetailID, OrderID, OrderDate, Quantity, CAST(Quantity * p.Price AS DECIMAL(10,2)) AS FinalPrice,
       f.ProductID, p.valid_from AS ProductValidFrom, p.CategoryID, p.SupplierID, s.valid_from AS SupplierValidFrom,
       f.CustomerID, c.valid_from AS CustomerValidFrom
FROM fact f
LEFT JOIN p ON p.ProductID = f.ProductID AND OrderDate >= p.valid_from AND OrderDate < coalesce(p.valid_to, 'infinity')
LEFT JOIN s ON s.SupplierID = p.SupplierID AND OrderDate >= s.valid_from AND OrderDate < coalesce(s.valid_to, 'infinity')
LEFT JOIN c ON c.CustomerID = f.CustomerID AND OrderDate >= c.valid_from AND OrderDate < coalesce(c.valid_to, 'infinity')""")
