"""Streaming jobs over landed order-line and order-header files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import line_value
from starmart.operators.fact import dated_orders
from starmart.schemas import STG_ORDER_DETAILS, STG_ORDERS, TableSpec
from starmart.sources.landed import LandedBatches
from starmart.sources.raw_files import CSV_OPTIONS, typed


def read_landing(spark: SparkSession, path: str, spec: TableSpec,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of typed rows from CSV files landing under ``path`` (a folder
    or glob).  The declared schema applies to every file."""
    reader = spark.readStream.schema(spec.text_string_struct).options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return typed(reader.csv(path), spec)


def event_time(c: str) -> F.Column:
    """A wall-clock landing time as the zoned timestamp watermarks require.

    Warehouse sessions run in UTC (see ``starmart.session``), so the cast
    keeps the wall-clock value.
    """
    return F.col(c).cast("timestamp")


def _run(writer, available_now: bool = True) -> StreamingQuery:
    """Start a stream; with ``available_now`` process every new file and stop."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.trigger(processingTime="1 second").start()


# -- ingest --------------------------------------------------------------------
def ingest_order_lines(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every newly landed order-line file to the staging table, once.

    The file source records processed files in the checkpoint, so a restart
    skips them (landed files are treated as immutable); the Parquet sink
    commits each batch atomically.
    """
    lines = read_landing(spark, landing, STG_ORDER_DETAILS, max_files_per_trigger)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _run(writer, available_now)


# -- dedup ---------------------------------------------------------------------
def dedup_order_lines(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each OrderDetailID once to the staging table; ``deduplicated_lines`` reads it.

    Repeated lines are identical copies, landing at the same instant.  A batch is
    therefore compared with the lines staged for its own landing days only, however late
    its files come.  A batch that is run again replaces what it wrote before.
    """
    lines = read_landing(spark, landing, STG_ORDER_DETAILS, max_files_per_trigger)
    keys = ["OrderDetailID", "landed_day"]

    def stage(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("landed_day", F.to_date("landed_at")).dropDuplicates(["OrderDetailID"])
        if batch_id > 0:
            days = [r[0] for r in fresh.select("landed_day").distinct().collect()]
            earlier = (_staged(batch.sparkSession, table_path)
                       .where((F.col("batch_id") < batch_id) & F.col("landed_day").isin(days)).select(*keys))
            fresh = fresh.join(earlier, keys, "left_anti")
        (fresh.hint("rebalance", "landed_day").write.mode("overwrite")
         .partitionBy("landed_day").parquet(f"{table_path}/batch_id={batch_id}"))

    return _run(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(stage),
                available_now)


def _staged(spark: SparkSession, table_path: str) -> DataFrame:
    schema = (STG_ORDER_DETAILS.struct.add("batch_id", "long").add("landed_day", "date"))
    return spark.read.schema(schema).parquet(table_path)


def deduplicated_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines that ``dedup_order_lines`` has staged."""
    return _staged(spark, table_path).drop("batch_id", "landed_day")


# -- hourly landing counts ---------------------------------------------------------
def _write_batch_log(log_path: str):
    """A foreachBatch sink writing each batch to its own folder (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
    return write


def count_landings(spark: SparkSession, landing: str, log_path: str, checkpoint: str,
                   available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Log the lines of each batch per landing hour and order.

    The stream keeps no state: ``landing_counts`` adds up the batches, so files may
    come in any order and as late as they like.
    """
    lines = read_landing(spark, landing, STG_ORDER_DETAILS, max_files_per_trigger)
    hour = F.window(event_time("landed_at"), "1 hour")
    write = _write_batch_log(log_path)

    def log(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(hour.alias("w"), "OrderID").agg(F.count(F.lit(1)).alias("lines"))
        write(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "OrderID", "lines"), batch_id)

    return _run(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(log),
                available_now)


def landing_counts(spark: SparkSession, log_path: str) -> DataFrame:
    """Lines and distinct orders per landing hour, over all logged batches."""
    log = spark.read.parquet(log_path)
    per_order = (log.groupBy("window_start", "window_end", "OrderID")
                 .agg(F.sum("lines").alias("lines")))
    return (per_order.groupBy("window_start", "window_end")
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.count(F.lit(1)).alias("orders"))
            .select(F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                    F.col("window_end").cast("timestamp_ntz").alias("window_end"),
                    "lines", "orders"))


# -- daily revenue ---------------------------------------------------------------
def daily_revenue_stream(spark: SparkSession, landing: str, orders: DataFrame,
                         products: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep revenue and line counts per order date current as lines land.

    Landed lines join the order and product tables (a stream-static join,
    re-read every batch), then aggregate by order date with no watermark, so
    a line landing weeks late still counts.  State is one row per calendar
    day.  Every batch writes the complete result to a folder of its own, so a failed
    write leaves the last one; ``daily_revenue`` reads the newest.
    """
    lines = read_landing(spark, landing, STG_ORDER_DETAILS, max_files_per_trigger)
    priced = (lines.select("OrderID", "ProductID", "Quantity")
              .join(dated_orders(orders).select("OrderID", "OrderDate"), "OrderID")
              .join(products.select("ProductID", "Price"), "ProductID")
              .select(F.to_date("OrderDate").alias("OrderDay"),
                      line_value(F.col("Quantity"), F.col("Price")).alias("FinalPrice")))
    daily = priced.groupBy("OrderDay").agg(
        F.sum("FinalPrice").cast("decimal(20,2)").alias("Revenue"),
        F.count(F.lit(1)).alias("Lines"))

    writer = (daily.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(_write_batch_log(result_path)))
    return _run(writer, available_now)


def daily_revenue(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest complete result of ``daily_revenue_stream``."""
    results = spark.read.parquet(result_path)
    return results.where(F.col("batch_id") == results.select(F.max("batch_id")).scalar()).drop("batch_id")


# -- fact join ---------------------------------------------------------
def fact_join_stream(spark: SparkSession, order_landing: str, line_landing: str,
                     products: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Build fact lines as order headers and lines land, whichever comes first; ``joined_facts`` reads them.

    Landed rows wait in saved tables (see :mod:`starmart.sources.landed`), not in the stream's state,
    so the state doesn't grow, a line may land any time before or after its order, and a
    corrected order matches earlier lines too.  A batch that is run again replaces what it wrote before.
    """
    order, line = F.lit("order").alias("_kind"), F.lit("line").alias("_kind")
    rows = read_landing(spark, order_landing, STG_ORDERS, max_files_per_trigger).select("*", order).unionByName(
        read_landing(spark, line_landing, STG_ORDER_DETAILS, max_files_per_trigger).select("*", line), allowMissingColumns=True)

    def match(batch: DataFrame, batch_id: int) -> None:
        landed = LandedBatches(batch.sparkSession, f"{table_path}/landed")
        fact = landed.add(str(batch_id), batch.where("_kind = 'line'"), batch.where("_kind = 'order'"), products,
                          F.col("batch").cast("long") < batch_id)
        fact.select(*JOINED).write.mode("overwrite").parquet(f"{table_path}/facts/batch_id={batch_id}")

    return _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(match), available_now)


JOINED = ["fact_orderdetailID", "FinalPrice", "Quantity", "OrderDate", "OrderID", "CustomerID", "ProductID"]


def joined_facts(spark: SparkSession, table_path: str) -> DataFrame:
    """The fact lines that ``fact_join_stream`` has built."""
    return spark.read.parquet(f"{table_path}/facts").select(*JOINED)
