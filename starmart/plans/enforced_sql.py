"""Reference SQL (DuckDB dialect) for the load that enforces keys, used by the tests."""

ENFORCED_STAR_LOAD_SQL = """
WITH orders AS (
  SELECT * FROM stg_orders
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY landed_at DESC, OrderDate DESC NULLS LAST,
                             CustomerID DESC NULLS LAST, EmployeeID DESC, ShipperID DESC NULLS LAST) = 1
), dates AS (
  SELECT OrderDate, dense_rank() OVER (ORDER BY OrderDate::DATE) AS DateID,
         dense_rank() OVER (ORDER BY strftime(OrderDate, '%H:%M:%S')) AS TimeID
  FROM (SELECT DISTINCT OrderDate FROM stg_orders WHERE OrderDate IS NOT NULL)
), lines AS (SELECT DISTINCT OrderDetailID, OrderID, ProductID, Quantity FROM stg_order_details)
SELECT OrderDetailID AS fact_orderdetailID, (Quantity * Price)::DECIMAL(10,2) AS FinalPrice, Quantity, OrderDate, OrderID,
       s.ShipperID, c.CustomerID, e.EmployeeID, g.CategoryID, u.SupplierID, ProductID, DateID, TimeID
FROM lines JOIN orders o USING (OrderID) JOIN dates USING (OrderDate) JOIN stg_products p USING (ProductID)
LEFT JOIN stg_shippers s ON s.ShipperID = o.ShipperID
LEFT JOIN (SELECT DISTINCT CustomerID FROM stg_customers) c ON c.CustomerID = o.CustomerID
LEFT JOIN stg_employees e ON e.EmployeeID = o.EmployeeID
LEFT JOIN stg_categories g ON g.CategoryID = p.CategoryID
LEFT JOIN stg_suppliers u ON u.SupplierID = p.SupplierID"""
