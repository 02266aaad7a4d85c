"""Reference SQL (DuckDB dialect) for the exact analytics jobs, used by the
tests.  Approximate and model-based jobs are tested against bounds instead."""

from starmart.plans.star_sql import STAR_CTES

_MONTHLY = STAR_CTES + """
, monthly AS (
  SELECT make_date(d.year, d.month, 1) AS YearMonth,
         CAST(sum(f.FinalPrice) AS DECIMAL(20,2)) AS MonthlySales
  FROM fact f JOIN dim_date d ON f.DateID = d.dim_dateID GROUP BY d.year, d.month)
"""

REVENUE_RUNNING_TOTAL_SQL = _MONTHLY + """
SELECT YearMonth, MonthlySales,
       CAST(sum(MonthlySales) OVER (ORDER BY YearMonth ROWS BETWEEN UNBOUNDED PRECEDING
                                    AND CURRENT ROW) AS DECIMAL(30,2)) AS RunningTotal
FROM monthly"""

MONTH_OVER_MONTH_GROWTH_SQL = _MONTHLY + """
SELECT m.YearMonth, m.MonthlySales, p.MonthlySales AS PreviousSales,
       CASE WHEN p.MonthlySales <> 0 THEN
         (CAST(m.MonthlySales AS DOUBLE) - CAST(p.MonthlySales AS DOUBLE))
         / CAST(p.MonthlySales AS DOUBLE) END AS Growth
FROM monthly m LEFT JOIN monthly p ON p.YearMonth = m.YearMonth - INTERVAL 1 MONTH"""

CO_PURCHASED_PRODUCT_PAIRS_SQL = STAR_CTES + """
, op AS (SELECT DISTINCT OrderID, ProductID FROM fact)
SELECT a.ProductID AS ProductA, b.ProductID AS ProductB, CAST(count(*) AS BIGINT) AS Orders
FROM op a JOIN op b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID
GROUP BY 1, 2 HAVING count(*) >= 2"""


SALES_SEASONALITY_SQL = _MONTHLY + """
, trend AS (
  SELECT m.YearMonth, any_value(m.MonthlySales) AS sales,
         sum(n.MonthlySales * CASE WHEN abs(datediff('month', m.YearMonth, n.YearMonth)) = 6 THEN 1 ELSE 2 END)::DOUBLE / 24 AS level
  FROM monthly m JOIN monthly n ON n.YearMonth BETWEEN m.YearMonth - INTERVAL 6 MONTH AND m.YearMonth + INTERVAL 6 MONTH
  GROUP BY m.YearMonth HAVING count(n.MonthlySales) = 13)
SELECT month(YearMonth)::INTEGER AS month, strftime(YearMonth, '%b') AS monthAsString,
       avg(sales::DOUBLE / level) AS SeasonalIndex, count(*) AS Years
FROM trend WHERE level > 0 GROUP BY 1, 2"""
