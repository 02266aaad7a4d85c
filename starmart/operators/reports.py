"""Sales reports over the order-line fact.

Every report takes fact rows (see ``starmart.operators.fact``) and, where it
names members, the staged entity table.  Aggregation happens before any
join to an entity, so the join meets one row per key instead of every
order line.  Money stays decimal; sums skip NULLs and are NULL when every
value is NULL.  Distinct order counts are exact: Spark aggregates on
(group, OrderID) first, which also spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import am_pm, day_name, day_of_week, month_start
from starmart.operators.ranking import count_below, sum_above
from starmart.session import materialize



def _revenue() -> F.Column:
    return F.sum("FinalPrice").cast("decimal(20,2)")


def _quantity() -> F.Column:
    return F.sum("Quantity").cast("long")


def _orders() -> F.Column:
    return F.count_distinct("OrderID")


def _lines() -> F.Column:
    return F.count(F.lit(1))


def _unique_members(members: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per key of an entity table whose repeated rows are copies."""
    return members.select(key, *cols).dropDuplicates([key])


def employee_sales(fact: DataFrame, employees: DataFrame) -> DataFrame:
    per = fact.groupBy("EmployeeID").agg(_revenue().alias("Revenue"),
                                         _quantity().alias("Quantity"),
                                         _orders().alias("Orders"))
    names = _unique_members(employees, "EmployeeID", "LastName", "FirstName")
    return per.join(names, "EmployeeID").select("EmployeeID", "LastName", "FirstName",
                                                "Revenue", "Quantity", "Orders")


def customer_activity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per listed customer: revenue, quantity, orders, first and last order date.

    The fact is aggregated per CustomerID first and only then semi-joined to
    the customer list, so the join meets one row per customer.
    """
    per = fact.groupBy("CustomerID").agg(
        _revenue().alias("Revenue"), _quantity().alias("Quantity"), _orders().alias("Orders"),
        F.to_date(F.min("OrderDate")).alias("FirstOrderDate"),
        F.to_date(F.max("OrderDate")).alias("LastOrderDate"))
    return per.join(customers.select("CustomerID"), "CustomerID", "left_semi")


def supplier_sales(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    per = fact.groupBy("SupplierID").agg(_revenue().alias("Revenue"),
                                         _quantity().alias("Quantity"),
                                         _orders().alias("Orders"))
    names = _unique_members(suppliers, "SupplierID", "SupplierName")
    return per.join(names, "SupplierID").select("SupplierID", "SupplierName", "Revenue",
                                                "Quantity", "Orders")


def hourly_sales(fact: DataFrame) -> DataFrame:
    hour = F.hour("OrderDate").cast("int")
    return (fact.groupBy(hour.alias("hour"))
            .agg(_revenue().alias("Revenue"), _quantity().alias("Quantity"),
                 _orders().alias("Orders"))
            .select("hour", am_pm(F.col("hour")).alias("ampm"), "Revenue", "Quantity",
                    "Orders"))


def shipper_sales(fact: DataFrame, shippers: DataFrame) -> DataFrame:
    per = fact.groupBy("ShipperID").agg(_revenue().alias("Revenue"), _orders().alias("Orders"),
                                        _lines().alias("Lines"))
    names = _unique_members(shippers, "ShipperID", "ShipperName")
    return per.join(names, "ShipperID").select("ShipperID", "ShipperName", "Revenue",
                                               "Orders", "Lines")


def shipper_delivery_mix_monthly(fact: DataFrame, shippers: DataFrame) -> DataFrame:
    """Orders and revenue per month and shipper.

    Rows whose shipper is missing or not listed make one row per month with
    NULL ShipperID and ShipperName, so revenue adds up to the total.
    """
    per_order = fact.groupBy(month_start("OrderDate").alias("YearMonth"), "ShipperID", "OrderID").agg(
        F.sum("FinalPrice").alias("FinalPrice"))
    known = _unique_members(shippers.where(F.col("ShipperID").isNotNull()), "ShipperID", "ShipperName")
    known = known.withColumnRenamed("ShipperID", "_known")
    named = per_order.join(known, F.col("ShipperID") == F.col("_known"), "left")
    return (named.groupBy("YearMonth", F.col("_known").alias("ShipperID"), "ShipperName")
            .agg(_orders().alias("Orders"), _revenue().alias("Revenue")))


def weekday_sales(fact: DataFrame) -> DataFrame:
    d = F.to_date("OrderDate")
    return (fact.groupBy(day_of_week(d).alias("dayOfWeek"),
                         day_name(d).alias("dayOfWeekAsString"))
            .agg(_revenue().alias("Revenue"), _orders().alias("Orders")))


def quarterly_sales(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.year("OrderDate").cast("int").alias("year"),
                         F.quarter("OrderDate").cast("int").alias("quarter"))
            .agg(_revenue().alias("Revenue"), _quantity().alias("Quantity"),
                 _orders().alias("Orders")))


def country_month_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    countries = _unique_members(customers, "CustomerID", "Country")
    per = (fact.groupBy("CustomerID", month_start("OrderDate").alias("YearMonth"))
           .agg(F.sum("FinalPrice").alias("_rev")))
    return (per.join(countries, "CustomerID").groupBy("Country", "YearMonth")
            .agg(F.sum("_rev").cast("decimal(20,2)").alias("Revenue"),
                 F.count_distinct("CustomerID").alias("Customers")))


def category_month_sales(fact: DataFrame, categories: DataFrame) -> DataFrame:
    per = (fact.groupBy("CategoryID", month_start("OrderDate").alias("YearMonth"))
           .agg(F.sum("FinalPrice").alias("_s"), F.sum("Quantity").alias("_q")))
    names = categories.select("CategoryID", "CategoryName")
    return (per.join(names, "CategoryID").groupBy("CategoryName", "YearMonth")
            .agg(F.sum("_s").cast("decimal(20,2)").alias("Sales"),
                 F.sum("_q").cast("long").alias("Quantity")))


def sales_calendar_rollup(fact: DataFrame) -> DataFrame:
    """Month, quarter, year and grand-total rows in one result; distinct
    orders are recounted at every level."""
    g = (fact.rollup(F.year("OrderDate").cast("int").alias("year"),
                     F.quarter("OrderDate").cast("int").alias("quarter"),
                     F.month("OrderDate").cast("int").alias("month"))
         .agg(_revenue().alias("Revenue"), _orders().alias("Orders"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return g.select(level.alias("level"), "year", "quarter", "month", "Revenue", "Orders")


def supplier_country_sales(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    per = fact.groupBy("SupplierID").agg(F.sum("FinalPrice").alias("_rev"))
    countries = _unique_members(suppliers, "SupplierID", "Country")
    return (per.join(countries, "SupplierID").groupBy("Country")
            .agg(F.sum("_rev").cast("decimal(20,2)").alias("Revenue"),
                 F.count_distinct("SupplierID").alias("Suppliers")))


def employee_monthly_rank(fact: DataFrame, employees: DataFrame) -> DataFrame:
    per = (fact.groupBy(month_start("OrderDate").alias("YearMonth"), "EmployeeID")
           .agg(_revenue().alias("Revenue"))
           .join(employees.select("EmployeeID"), "EmployeeID", "left_semi"))
    w = Window.partitionBy("YearMonth").orderBy(F.desc_nulls_last("Revenue"))
    return per.select("YearMonth", "EmployeeID", "Revenue",
                      F.rank().over(w).cast("int").alias("rank"))


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue (a top-k report)."""
    names = _unique_members(customers, "CustomerID", "CustomerName")
    per = (fact.groupBy("CustomerID").agg(_revenue().alias("Revenue"))
           .join(customers.select("CustomerID"), "CustomerID", "left_semi"))
    order = [F.desc_nulls_last("Revenue"), F.asc("CustomerID")]
    top = per.orderBy(*order).limit(n)
    return (top.join(names, "CustomerID")
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "CustomerID", "CustomerName", "Revenue"))


def top_k_per_group(df: DataFrame, group: str, order: list, k: int,
                    salt_buckets: int = 64, salt_col: str | None = None) -> DataFrame:
    """Exact top-k rows per group, with a ``rank`` column 1..k.

    A plain window over each group would put a group holding a third of all
    rows into one task.  Instead rows are first ranked within (group, salt)
    sub-groups, salted by a hash of ``salt_col``, keeping k per sub-group;
    the final ranking per group then sees at most k × ``salt_buckets`` rows.
    """
    salt = F.abs(F.xxhash64(F.col(salt_col or group))) % salt_buckets
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    candidates = (df.withColumn("_salt", salt)
                  .withColumn("_r", F.row_number().over(first))
                  .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(group).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(final).cast("int"))
            .where(F.col("rank") <= k))


def top_products_per_category(fact: DataFrame, categories: DataFrame, products: DataFrame,
                              n: int = 3) -> DataFrame:
    """The n highest-revenue products (by id) within each category name."""
    per = (fact.groupBy("CategoryID", "ProductID").agg(F.sum("FinalPrice").alias("_rev"))
           .join(categories.select("CategoryID", "CategoryName"), "CategoryID")
           .groupBy("CategoryName", "ProductID")
           .agg(F.sum("_rev").cast("decimal(20,2)").alias("Revenue")))
    top = top_k_per_group(per, "CategoryName", [F.desc_nulls_last("Revenue"), F.asc("ProductID")],
                          n, salt_col="ProductID")
    names = _unique_members(products, "ProductID", "ProductName")
    return top.join(names, "ProductID", "left").select("CategoryName", "rank", "ProductID",
                                                       "ProductName", "Revenue")


def average_order_value_monthly(fact: DataFrame) -> DataFrame:
    g = fact.groupBy(month_start("OrderDate").alias("YearMonth")).agg(
        _orders().alias("Orders"), _revenue().alias("Revenue"))
    return g.withColumn("AverageOrderValue",
                        F.col("Revenue").cast("double") / F.col("Orders").cast("double"))


def order_size_histogram(fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy("OrderID").agg(_lines().alias("lines"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def products_never_sold(products: DataFrame, lines: DataFrame) -> DataFrame:
    sold = lines.select("ProductID").distinct()  # a bestseller's lines become one row before they meet products
    return (products.join(sold, "ProductID", "left_anti")
            .select("ProductID", "ProductName", "CategoryID", "Price"))


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return (_unique_members(customers, "CustomerID", "CustomerName", "Country")
            .join(orders.select("CustomerID").distinct(), "CustomerID", "left_anti"))


def normalized_country(country) -> F.Column:
    """Country with surrounding white space removed and letters upper-cased;
    NULL when nothing remains."""
    cleaned = F.upper(F.regexp_replace(country, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def country_revenue_normalized(fact: DataFrame, customers: DataFrame) -> DataFrame:
    countries = _unique_members(customers, "CustomerID", "Country")
    per = fact.groupBy("CustomerID").agg(F.sum("FinalPrice").alias("_rev"))
    return (per.join(countries, "CustomerID")
            .groupBy(normalized_country(F.col("Country")).alias("Country"))
            .agg(F.sum("_rev").cast("decimal(20,2)").alias("Revenue"),
                 F.count_distinct("CustomerID").alias("Customers")))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    active = (fact.where(F.col("CustomerID").isNotNull())
              .select("CustomerID", month_start("OrderDate").alias("month")).distinct())
    cohorts = active.groupBy("CustomerID").agg(F.min("month").alias("CohortMonth"))
    sizes = cohorts.groupBy("CohortMonth").agg(F.count(F.lit(1)).alias("CohortSize"))
    since = F.months_between("month", "CohortMonth").cast("int")
    return (active.join(cohorts, "CustomerID")
            .groupBy("CohortMonth", since.alias("MonthsSince"))
            .agg(F.count(F.lit(1)).alias("Customers"))
            .join(sizes, "CohortMonth"))


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    per = (fact.where(F.col("CustomerID").isNotNull())
           .groupBy(F.year("OrderDate").cast("int").alias("year"), "CustomerID")
           .agg(F.count_distinct("OrderID").alias("_orders")))
    return (per.groupBy("year")
            .agg(F.count(F.lit(1)).alias("Customers"),
                 F.count(F.when(F.col("_orders") >= 2, 1)).alias("RepeatCustomers"))
            .withColumn("RepeatRate", F.col("RepeatCustomers") / F.col("Customers")))


def customer_rfm_scores(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary values with 1..5 scores.

    A score is 1 + floor(5 W / N), W being the customers strictly worse on
    that measure; W comes from the distributed ``count_below``.
    """
    customers = materialize(fact.groupBy("CustomerID").agg(
        F.unix_date(F.to_date(F.max("OrderDate"))).alias("_day"),
        F.count_distinct("OrderID").alias("Frequency"),
        F.coalesce(F.sum("FinalPrice"), F.lit(0)).cast("decimal(20,2)").alias("Monetary")))
    latest = customers.select(F.max("_day")).scalar()  # orders without a customer count here too
    per = customers.where(F.col("CustomerID").isNotNull())
    total = per.select(F.count(F.lit(1))).scalar()

    def score(w: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(w) / total)).cast("int")

    out = (per.join(count_below(per, "_day").withColumnRenamed("below", "_wr"), "_day")
           .join(count_below(per, "Frequency").withColumnRenamed("below", "_wf"), "Frequency")
           .join(count_below(per, "Monetary").withColumnRenamed("below", "_wm"), "Monetary"))
    return out.select("CustomerID", (latest - F.col("_day")).cast("int").alias("Recency"), "Frequency", "Monetary",
                      score("_wr").alias("R"), score("_wf").alias("F"), score("_wm").alias("M"))


def late_arrival_report(orders: DataFrame, late_after_hours: int = 72) -> DataFrame:
    dated = orders.where(F.col("OrderDate").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("OrderDate"), F.col("landed_at"))
    late = F.lit(late_after_hours * 3_600_000_000)
    return (dated.withColumn("_delay", delay)
            .groupBy(month_start("OrderDate").alias("YearMonth"))
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.count(F.when(F.col("_delay") > late, 1)).alias("late_rows"),
                 F.count(F.when(F.col("_delay") < 0, 1)).alias("early_rows"),
                 (F.max("_delay").cast("double") / 3.6e9).alias("max_delay_hours")))


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values on more than one row, and whether all their rows are equal
    (NULL equal to NULL).  Equal rows merge first, so a row repeated many times reaches its key's group once."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("_n").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "key_value", "copies", "identical"))


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return (orders.groupBy("OrderID").agg(F.count(F.lit(1)).alias("header_rows"))
            .join(lines.select("OrderID"), "OrderID", "left_anti"))


def category_country_mix(fact: DataFrame, customers: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Each category name's share of a customer country's revenue.

    Fact rows count once each, for listed customers and known categories.
    The fact is reduced to one row per (customer, category id) before the
    joins; the country total is a window over one country's categories.
    """
    per = (fact.groupBy("CustomerID", "CategoryID")
           .agg(F.sum("FinalPrice").alias("_rev")))
    countries = _unique_members(customers, "CustomerID", "Country")
    names = _unique_members(categories, "CategoryID", "CategoryName")
    g = (per.join(countries, "CustomerID").join(names, "CategoryID")
         .groupBy("Country", "CategoryName")
         .agg(F.sum("_rev").cast("decimal(20,2)").alias("Revenue")))
    total = F.sum("Revenue").over(Window.partitionBy("Country"))
    share = F.when(total != 0, F.col("Revenue").cast("double") / total.cast("double"))
    return g.select("Country", "CategoryName", "Revenue", share.alias("Share"))


def customer_churn_flags(fact: DataFrame, inactive_days: int = 180) -> DataFrame:
    """Buying customers with their last order, lifetime revenue and whether
    they have been inactive for more than ``inactive_days`` before the latest
    order date in the fact."""
    per = materialize(fact.groupBy("CustomerID").agg(
        F.to_date(F.max("OrderDate")).alias("LastOrderDate"),
        _orders().alias("Orders"), _revenue().alias("Revenue")))
    latest = per.select(F.max("LastOrderDate")).scalar()  # orders without a customer count here too
    idle = F.datediff(latest, F.col("LastOrderDate")).cast("int")
    return per.where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", "LastOrderDate", "Orders", "Revenue",
        idle.alias("DaysSinceLastOrder"), (idle > inactive_days).alias("Churned"))


def product_abc_classes(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with its revenue, the share of revenue that better sellers make, and its class.

    Class A lies within the first 80 % of revenue, B within the first 95 %; products of equal revenue share a
    class, and those without revenue are in C.  Shares are compared as exact decimals.
    """
    sold = fact.groupBy("ProductID").agg(F.sum("FinalPrice").cast("decimal(20,2)").alias("Revenue"))
    revenue = materialize(products.select("ProductID", "ProductName").join(sold, "ProductID", "left")
                          .withColumn("Revenue", F.coalesce("Revenue", F.lit(0)).cast("decimal(20,2)")))
    earning = revenue.where("Revenue > 0")
    total = earning.select(F.sum("Revenue").cast("decimal(30,2)")).scalar()
    ahead = F.when(F.col("Revenue") > 0, F.col("above")).otherwise(total)
    ranked = revenue.join(sum_above(earning, "Revenue"), "Revenue", "left").withColumns({"_ahead": ahead, "_total": total})
    letter = (F.when(100 * F.col("_ahead") < 80 * F.col("_total"), "A")
              .when(100 * F.col("_ahead") < 95 * F.col("_total"), "B").otherwise("C"))
    return ranked.select("ProductID", "ProductName", "Revenue",
                         (F.col("_ahead").cast("double") / F.col("_total").cast("double")).alias("ShareAhead"),
                         letter.alias("abc_class"))
