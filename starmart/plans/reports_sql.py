"""Reference SQL (DuckDB dialect) for the sales reports, used by the tests
to check the Spark jobs over the same staged tables."""

from starmart.plans.star_sql import STAR_CTES

EMPLOYEE_SALES_SQL = STAR_CTES + """
SELECT f.EmployeeID, e.LastName, e.FirstName,
       CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(sum(f.Quantity) AS BIGINT) AS Quantity,
       CAST(count(DISTINCT f.OrderID) AS BIGINT) AS Orders
FROM fact f JOIN stg_employees e ON f.EmployeeID = e.EmployeeID
GROUP BY f.EmployeeID, e.LastName, e.FirstName"""

CUSTOMER_ACTIVITY_SQL = STAR_CTES + """
SELECT CustomerID, CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(sum(Quantity) AS BIGINT) AS Quantity,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders,
       CAST(min(OrderDate) AS DATE) AS FirstOrderDate,
       CAST(max(OrderDate) AS DATE) AS LastOrderDate
FROM fact WHERE CustomerID IN (SELECT CustomerID FROM stg_customers)
GROUP BY CustomerID"""

SUPPLIER_SALES_SQL = STAR_CTES + """
SELECT f.SupplierID, s.SupplierName, CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(sum(f.Quantity) AS BIGINT) AS Quantity,
       CAST(count(DISTINCT f.OrderID) AS BIGINT) AS Orders
FROM fact f JOIN stg_suppliers s ON f.SupplierID = s.SupplierID
GROUP BY f.SupplierID, s.SupplierName"""

HOURLY_SALES_SQL = STAR_CTES + """
SELECT CAST(hour(OrderDate) AS INTEGER) AS hour,
       CASE WHEN hour(OrderDate) < 12 THEN 'AM' ELSE 'PM' END AS ampm,
       CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(sum(Quantity) AS BIGINT) AS Quantity,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders
FROM fact GROUP BY 1, 2"""

SHIPPER_SALES_SQL = STAR_CTES + """
SELECT f.ShipperID, s.ShipperName, CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(count(DISTINCT f.OrderID) AS BIGINT) AS Orders, CAST(count(*) AS BIGINT) AS Lines
FROM fact f JOIN stg_shippers s ON f.ShipperID = s.ShipperID
GROUP BY f.ShipperID, s.ShipperName"""

SHIPPER_DELIVERY_MIX_MONTHLY_SQL = STAR_CTES + """
SELECT CAST(date_trunc('month', f.OrderDate) AS DATE) AS YearMonth, s.ShipperID, s.ShipperName,
       CAST(count(DISTINCT f.OrderID) AS BIGINT) AS Orders,
       CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue
FROM fact f LEFT JOIN (SELECT DISTINCT ShipperID, ShipperName FROM stg_shippers) s ON f.ShipperID = s.ShipperID
GROUP BY ALL"""

WEEKDAY_SALES_SQL = STAR_CTES + """
SELECT CAST(dayofweek(OrderDate) AS INTEGER) AS dayOfWeek,
       strftime(OrderDate, '%a') AS dayOfWeekAsString,
       CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders
FROM fact GROUP BY 1, 2"""

QUARTERLY_SALES_SQL = STAR_CTES + """
SELECT CAST(year(OrderDate) AS INTEGER) AS year, CAST(quarter(OrderDate) AS INTEGER) AS quarter,
       CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(sum(Quantity) AS BIGINT) AS Quantity,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders
FROM fact GROUP BY 1, 2"""

COUNTRY_MONTH_REVENUE_SQL = STAR_CTES + """
, c AS (SELECT DISTINCT CustomerID, Country FROM stg_customers)
SELECT c.Country, CAST(date_trunc('month', f.OrderDate) AS DATE) AS YearMonth,
       CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(count(DISTINCT f.CustomerID) AS BIGINT) AS Customers
FROM fact f JOIN c ON f.CustomerID = c.CustomerID
GROUP BY 1, 2"""

CATEGORY_MONTH_SALES_SQL = STAR_CTES + """
SELECT c.CategoryName, CAST(date_trunc('month', f.OrderDate) AS DATE) AS YearMonth,
       CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Sales,
       CAST(sum(f.Quantity) AS BIGINT) AS Quantity
FROM fact f JOIN stg_categories c ON f.CategoryID = c.CategoryID
GROUP BY 1, 2"""

SALES_CALENDAR_ROLLUP_SQL = STAR_CTES + """
, g AS (
  SELECT CAST(year(OrderDate) AS INTEGER) AS y, CAST(quarter(OrderDate) AS INTEGER) AS q,
         CAST(month(OrderDate) AS INTEGER) AS m, FinalPrice, OrderID FROM fact)
SELECT 'month' AS level, y AS year, q AS quarter, m AS month,
       CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders FROM g GROUP BY y, q, m
UNION ALL
SELECT 'quarter', y, q, NULL, CAST(sum(FinalPrice) AS DECIMAL(20,2)),
       count(DISTINCT OrderID) FROM g GROUP BY y, q
UNION ALL
SELECT 'year', y, NULL, NULL, CAST(sum(FinalPrice) AS DECIMAL(20,2)),
       count(DISTINCT OrderID) FROM g GROUP BY y
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(sum(FinalPrice) AS DECIMAL(20,2)),
       count(DISTINCT OrderID) FROM g"""

SUPPLIER_COUNTRY_SALES_SQL = STAR_CTES + """
SELECT s.Country, CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(count(DISTINCT f.SupplierID) AS BIGINT) AS Suppliers
FROM fact f JOIN stg_suppliers s ON f.SupplierID = s.SupplierID
GROUP BY s.Country"""

EMPLOYEE_MONTHLY_RANK_SQL = STAR_CTES + """
, per AS (
  SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS YearMonth, EmployeeID,
         CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue
  FROM fact WHERE EmployeeID IN (SELECT EmployeeID FROM stg_employees) GROUP BY 1, 2)
SELECT YearMonth, EmployeeID, Revenue,
       CAST(rank() OVER (PARTITION BY YearMonth ORDER BY Revenue DESC NULLS LAST) AS INTEGER)
         AS rank
FROM per"""

TOP_CUSTOMERS_SQL = STAR_CTES + """
, per AS (
  SELECT CustomerID, CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue FROM fact
  WHERE CustomerID IN (SELECT CustomerID FROM stg_customers) GROUP BY CustomerID),
names AS (SELECT DISTINCT CustomerID, CustomerName FROM stg_customers)
SELECT CAST(row_number() OVER (ORDER BY p.Revenue DESC NULLS LAST, p.CustomerID) AS INTEGER)
         AS rank,
       p.CustomerID, n.CustomerName, p.Revenue
FROM per p JOIN names n ON p.CustomerID = n.CustomerID
ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_CTES + """
, per AS (
  SELECT c.CategoryName, f.ProductID, CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue
  FROM fact f JOIN stg_categories c ON f.CategoryID = c.CategoryID GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY CategoryName
                                    ORDER BY Revenue DESC NULLS LAST, ProductID) AS INTEGER)
              AS rank
  FROM per)
SELECT r.CategoryName, r.rank, r.ProductID, p.ProductName, r.Revenue
FROM ranked r LEFT JOIN stg_products p ON r.ProductID = p.ProductID
WHERE r.rank <= 3"""

AVERAGE_ORDER_VALUE_MONTHLY_SQL = STAR_CTES + """
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS YearMonth,
       CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders,
       CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(sum(FinalPrice) AS DOUBLE) / count(DISTINCT OrderID) AS AverageOrderValue
FROM fact GROUP BY 1"""

ORDER_SIZE_HISTOGRAM_SQL = STAR_CTES + """
SELECT lines, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT OrderID, CAST(count(*) AS BIGINT) AS lines FROM fact GROUP BY OrderID)
GROUP BY lines"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT ProductID, ProductName, CategoryID, Price FROM stg_products p
WHERE NOT EXISTS (SELECT 1 FROM stg_order_details d WHERE d.ProductID = p.ProductID)"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT CustomerID, CustomerName, Country FROM stg_customers c
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.CustomerID = c.CustomerID)"""

COUNTRY_REVENUE_NORMALIZED_SQL = STAR_CTES + """
, c AS (
  SELECT DISTINCT CustomerID,
         nullif(upper(regexp_replace(Country, '^\\s+|\\s+$', '', 'g')), '') AS Country
  FROM stg_customers)
SELECT c.Country, CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue,
       CAST(count(DISTINCT f.CustomerID) AS BIGINT) AS Customers
FROM fact f JOIN c ON f.CustomerID = c.CustomerID
GROUP BY c.Country"""

CUSTOMER_COHORT_RETENTION_SQL = STAR_CTES + """
, active AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS m
  FROM fact WHERE CustomerID IS NOT NULL),
cohort AS (SELECT CustomerID, min(m) AS CohortMonth FROM active GROUP BY CustomerID),
sizes AS (SELECT CohortMonth, CAST(count(*) AS BIGINT) AS CohortSize FROM cohort
          GROUP BY CohortMonth)
SELECT c.CohortMonth, CAST(date_diff('month', c.CohortMonth, a.m) AS INTEGER) AS MonthsSince,
       CAST(count(*) AS BIGINT) AS Customers, s.CohortSize
FROM active a JOIN cohort c ON a.CustomerID = c.CustomerID
JOIN sizes s ON c.CohortMonth = s.CohortMonth
GROUP BY c.CohortMonth, a.m, s.CohortSize"""

REPEAT_PURCHASE_RATE_SQL = STAR_CTES + """
, per AS (
  SELECT CAST(year(OrderDate) AS INTEGER) AS year, CustomerID,
         count(DISTINCT OrderID) AS n FROM fact WHERE CustomerID IS NOT NULL GROUP BY 1, 2)
SELECT year, CAST(count(*) AS BIGINT) AS Customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS RepeatCustomers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS RepeatRate
FROM per GROUP BY year"""

CUSTOMER_RFM_SCORES_SQL = STAR_CTES + """
, latest AS (SELECT max(CAST(OrderDate AS DATE)) AS d FROM fact),
per AS (
  SELECT CustomerID,
         CAST(date_diff('day', max(CAST(OrderDate AS DATE)), (SELECT d FROM latest)) AS INTEGER)
           AS Recency,
         CAST(count(DISTINCT OrderID) AS BIGINT) AS Frequency,
         CAST(coalesce(sum(FinalPrice), 0) AS DECIMAL(20,2)) AS Monetary
  FROM fact WHERE CustomerID IS NOT NULL GROUP BY CustomerID),
w AS (
  SELECT *, rank() OVER (ORDER BY Recency DESC) - 1 AS wr,
         rank() OVER (ORDER BY Frequency) - 1 AS wf,
         rank() OVER (ORDER BY Monetary) - 1 AS wm,
         count(*) OVER () AS n
  FROM per)
SELECT CustomerID, Recency, Frequency, Monetary,
       CAST(1 + floor(5 * wr / n) AS INTEGER) AS R,
       CAST(1 + floor(5 * wf / n) AS INTEGER) AS F,
       CAST(1 + floor(5 * wm / n) AS INTEGER) AS M
FROM w"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS YearMonth,
       CAST(count(*) AS BIGINT) AS order_rows,
       CAST(count(*) FILTER (WHERE landed_at - OrderDate > INTERVAL 72 HOUR) AS BIGINT)
         AS late_rows,
       CAST(count(*) FILTER (WHERE landed_at < OrderDate) AS BIGINT) AS early_rows,
       max(epoch_us(landed_at) - epoch_us(OrderDate)) / 3.6e9 AS max_delay_hours
FROM stg_orders WHERE OrderDate IS NOT NULL GROUP BY 1"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'stg_orders' AS table_name, OrderID AS key_value, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (OrderID, CustomerID, EmployeeID, OrderDate, ShipperID, landed_at)) = 1
         AS identical
FROM stg_orders GROUP BY OrderID HAVING count(*) > 1
UNION ALL
SELECT 'stg_order_details', OrderDetailID, count(*),
       count(DISTINCT (OrderDetailID, OrderID, ProductID, Quantity, landed_at)) = 1
FROM stg_order_details GROUP BY OrderDetailID HAVING count(*) > 1"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT OrderID, CAST(count(*) AS BIGINT) AS header_rows FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_order_details d WHERE d.OrderID = o.OrderID)
GROUP BY OrderID"""

CATEGORY_COUNTRY_MIX_SQL = STAR_CTES + """
, c AS (SELECT DISTINCT CustomerID, Country FROM stg_customers),
g AS (
  SELECT c.Country, k.CategoryName, CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS Revenue
  FROM fact f JOIN c ON f.CustomerID = c.CustomerID
  JOIN stg_categories k ON f.CategoryID = k.CategoryID
  GROUP BY c.Country, k.CategoryName)
SELECT Country, CategoryName, Revenue,
       CASE WHEN sum(Revenue) OVER (PARTITION BY Country) <> 0
            THEN CAST(Revenue AS DOUBLE) / CAST(sum(Revenue) OVER (PARTITION BY Country) AS DOUBLE)
       END AS Share
FROM g"""

CUSTOMER_CHURN_FLAGS_SQL = STAR_CTES + """
, latest AS (SELECT max(CAST(OrderDate AS DATE)) AS d FROM fact),
per AS (
  SELECT CustomerID, CAST(max(OrderDate) AS DATE) AS LastOrderDate,
         CAST(count(DISTINCT OrderID) AS BIGINT) AS Orders,
         CAST(sum(FinalPrice) AS DECIMAL(20,2)) AS Revenue
  FROM fact WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT CustomerID, LastOrderDate, Orders, Revenue,
       CAST(date_diff('day', LastOrderDate, (SELECT d FROM latest)) AS INTEGER)
         AS DaysSinceLastOrder,
       date_diff('day', LastOrderDate, (SELECT d FROM latest)) > 180 AS Churned
FROM per"""


PRODUCT_ABC_CLASSES_SQL = STAR_CTES + """
, r AS (
  SELECT ProductID, ProductName, coalesce(sum(FinalPrice), 0)::DECIMAL(20,2) AS Revenue
  FROM stg_products LEFT JOIN fact USING (ProductID) GROUP BY ALL
), a AS (
  SELECT *, coalesce(sum(greatest(Revenue, 0)) OVER (ORDER BY greatest(Revenue, 0) DESC RANGE BETWEEN UNBOUNDED PRECEDING
                                                     AND CURRENT ROW EXCLUDE GROUP), 0) AS ahead,
         nullif(sum(greatest(Revenue, 0)) OVER (), 0) AS total
  FROM r)
SELECT ProductID, ProductName, Revenue, ahead::DOUBLE / total::DOUBLE AS ShareAhead,
       CASE WHEN 100 * ahead < 80 * total THEN 'A' WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM a"""
