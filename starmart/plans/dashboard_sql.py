"""Reference SQL (DuckDB dialect) for the dashboard queries, used by the
tests to check the Spark jobs."""

from starmart.plans.star_sql import STAR_CTES

TOTAL_REVENUE_SQL = STAR_CTES + """
SELECT CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS TotalRevenue FROM fact"""

TOTAL_ORDERS_SQL = STAR_CTES + """
SELECT CAST(count(DISTINCT OrderID) AS BIGINT) AS TotalOrders FROM fact"""

UNIQUE_CUSTOMERS_SQL = STAR_CTES + """
SELECT CAST(count(DISTINCT CustomerID) AS BIGINT) AS UniqueCustomers FROM fact"""

MONTHLY_CUSTOMERS_SQL = STAR_CTES + """
SELECT make_date(d.year, d.month, 1) AS YearMonth,
       CAST(count(DISTINCT f.CustomerID) AS BIGINT) AS UniqueCustomers
FROM fact f JOIN dim_date d ON f.DateID = d.dim_dateID
GROUP BY d.year, d.month ORDER BY YearMonth"""

MONTHLY_SALES_SQL = STAR_CTES + """
SELECT make_date(d.year, d.month, 1) AS YearMonth,
       CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS MonthlySales
FROM fact f JOIN dim_date d ON f.DateID = d.dim_dateID
GROUP BY d.year, d.month ORDER BY YearMonth"""

TOTAL_REVENUE_WHOLE_UNITS_SQL = STAR_CTES + """
SELECT CAST(sum(CAST(f.Quantity * CAST(round(p.Price, 0) AS DECIMAL(10,2)) AS DECIMAL(10,2)))
            AS DECIMAL(20,2)) AS TotalRevenue
FROM fact f JOIN stg_products p ON f.ProductID = p.ProductID"""

DASHBOARD_REFRESH_SQL = STAR_CTES + """
SELECT CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS TotalRevenue,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS TotalOrders,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS UniqueCustomers
FROM fact"""
