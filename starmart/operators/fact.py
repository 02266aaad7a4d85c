"""The order-line fact.

A fact row is one combination of an order line, an order header with the
line's OrderID and a non-NULL OrderDate, and a product with the line's
ProductID: inner joins, so lines with an unknown order or product or an
undated order drop out, and repeated headers or lines multiply exactly as
the joins say.  Customer, employee, shipper, category and supplier keys are
carried through unchecked; the foreign-key audit reports orphans.

Join plan: lines and orders are both large and join on OrderID, which has
no hot value, so they meet in a sort-merge (or, when AQE measures a small
side, broadcast) join.  Products join on ProductID, which can be very
skewed (a bestseller on a tenth of all lines); Spark broadcasts the product
side when its measured size is under the threshold and otherwise splits the
skewed partitions adaptively.  The calendars are hinted for broadcast: their
size is bounded by the number of calendar days and of seconds in a day, not
by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_date, time_of_day
from starmart.functions.money import line_value, whole_units

FACT_COLUMNS = ["fact_orderdetailID", "FinalPrice", "Quantity", "OrderDate", "OrderID",
                "ShipperID", "CustomerID", "EmployeeID", "CategoryID", "SupplierID",
                "ProductID", "DateID", "TimeID"]


def dated_orders(orders: DataFrame, *more: str) -> DataFrame:
    return (orders.where(F.col("OrderDate").isNotNull())
            .select("OrderID", "OrderDate", "ShipperID", "CustomerID", "EmployeeID", *more))


def fact_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
               price_col: str = "Price", whole_unit_prices: bool = False,
               order_columns: Sequence[str] = ()) -> DataFrame:
    """Fact rows without the calendar keys, with further ``order_columns`` of their order if named.

    Every non-NULL OrderDate has its date and time in calendars built from
    the same orders, so these are exactly the rows of the full fact.
    Reports use this form, which spares the two calendar joins.
    """
    price = F.col(price_col)
    if whole_unit_prices:
        price = whole_units(price)
    p = products.select("ProductID", price.alias("_price"), "CategoryID", "SupplierID")
    joined = (lines.select(F.col("OrderDetailID").alias("fact_orderdetailID"), "OrderID",
                           "ProductID", "Quantity")
              .join(dated_orders(orders, *order_columns), "OrderID")
              .join(p, "ProductID"))
    return joined.select(
        "fact_orderdetailID",
        line_value(F.col("Quantity"), F.col("_price")).alias("FinalPrice"),
        "Quantity", "OrderDate", "OrderID", "ShipperID", "CustomerID", "EmployeeID",
        "CategoryID", "SupplierID", "ProductID", *order_columns)


def with_calendar_keys(fact: DataFrame, dates: DataFrame, times: DataFrame) -> DataFrame:
    """Attach DateID and TimeID by looking up the order's date and time of day."""
    d = F.broadcast(dates.select(F.col("timestamp").alias("_date"),
                                 F.col("dim_dateID").alias("DateID")))
    t = F.broadcast(times.select(F.col("timestamp").alias("_time"),
                                 F.col("dim_timeID").alias("TimeID")))
    keyed = (fact.withColumn("_d", calendar_date("OrderDate"))
             .withColumn("_t", time_of_day("OrderDate"))
             .join(d, F.col("_d") == F.col("_date"))
             .join(t, F.col("_t") == F.col("_time")))
    return keyed.select(*FACT_COLUMNS)


def fact_orderdetails(lines: DataFrame, orders: DataFrame, products: DataFrame,
                      dates: DataFrame, times: DataFrame) -> DataFrame:
    """The 13-column fact, keyed to the given date and time dimensions."""
    return with_calendar_keys(fact_lines(lines, orders, products), dates, times)


def dropped_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines that yield no fact row, with the first reason that applies.

    'unknown_order': no header has the OrderID; 'no_order_date': every header
    with it lacks an OrderDate; 'unknown_product': no product has the id.
    Headers and products are first reduced to one row per key, so the left
    joins never multiply lines.
    """
    order_state = orders.groupBy("OrderID").agg(
        F.max(F.col("OrderDate").isNotNull().cast("int")).alias("_dated"))
    # Spark splits a bestseller's lines only if both join sides are shuffled for the join itself;
    # partitions by another value keep it from reusing those of the reduction.
    product_keys = (products.groupBy("ProductID").agg(F.lit(1).alias("_known"))
                    .repartition(F.hash("ProductID")))
    j = (lines.select("OrderDetailID", "OrderID", "ProductID")
         .join(order_state, "OrderID", "left")
         .join(product_keys, "ProductID", "left"))
    reason = (F.when(F.col("_dated").isNull(), F.lit("unknown_order"))
              .when(F.col("_dated") == 0, F.lit("no_order_date"))
              .when(F.col("_known").isNull(), F.lit("unknown_product")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("OrderDetailID", "OrderID", "ProductID", "reason"))


def fact_lines_with_landing(lines: DataFrame, orders: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Fact rows with when their line and their order header landed."""
    o = (orders.where(F.col("OrderDate").isNotNull())
         .select("OrderID", "OrderDate", "CustomerID",
                 F.col("landed_at").alias("order_landed_at")))
    p = products.select("ProductID", "Price")
    return (lines.select("OrderID", "ProductID", "Quantity",
                         F.col("landed_at").alias("line_landed_at"))
            .join(o, "OrderID").join(p, "ProductID")
            .select("OrderID", "OrderDate", "CustomerID", "order_landed_at", "line_landed_at",
                    line_value(F.col("Quantity"), F.col("Price")).alias("FinalPrice")))


def incremental_fact_lines(old_lines: DataFrame, new_lines: DataFrame, old_orders: DataFrame,
                           new_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows that a new batch adds to a fact built from the old batch.

    Every fact row pairs one line with one order header; the rows not yet in
    the fact are exactly those where the line or the header is new: new
    lines with any header, plus old lines with new headers (late matches).
    Together with the old fact this is the fact over both batches, as a
    multiset.
    """
    all_orders = old_orders.unionByName(new_orders)
    return fact_lines(new_lines, all_orders, products).unionByName(
        fact_lines(old_lines, new_orders, products))
