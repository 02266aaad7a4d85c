"""Small helpers shared by the corpus operators: reading, saving, numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starmart.session import checkpoint_root, new_run_id

#: Bytes of a bucket, which one task reads.
BUCKET_BYTES = 16 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files every executor can reach, and Spark knows the
    table's true size when it decides whether a join side may be broadcast.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm/{name}-{new_run_id()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_buckets(df: DataFrame, name: str, key: str, bytes_: int) -> DataFrame:
    """Like ``save``, for a large table that several steps join by ``key``: it is shuffled here and not again.

    ``bytes_`` is its size. Spark keeps the buckets if there are at least as many as its usual partitions.
    """
    spark, table = df.sparkSession, f"{name}_{new_run_id()}"
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), bytes_ // BUCKET_BYTES)
    (df.repartition(buckets, key).write.format("parquet").option("compression", "zstd").bucketBy(buckets, key)
     .option("path", f"{checkpoint_root(spark)}/llm/{table}").saveAsTable(table))
    saved = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the name only; its files stay
    return saved


def once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add costly columns so that each is computed a single time per row.

    Spark moves filters on a column below its expression and repeats the expression
    there. It doesn't do so for generated rows; here every row generates one.
    """
    return df.select("*", F.explode(F.array(F.struct(*columns))).alias("_once")).select(*df.columns, "_once.*")


def numbered(rows: DataFrame, group: str, mix: Column, ties: list[str], parts: int,
             name: str) -> DataFrame:
    """Add column ``name``: a gapless number from 0 within each ``group``, in an order mixed by ``mix``.

    ``mix`` (a long) deals every group into ``parts`` sub-groups that are numbered on
    their own and then shifted by the sizes of those before them, so a group
    that holds most rows is still sorted by many tasks. ``ties`` settle equal ``mix``.
    """
    keyed = rows.withColumn("_mix", mix).withColumn("_part", F.pmod("_mix", F.lit(parts)))
    sizes = keyed.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_p"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_part").orderBy("_mix", *ties)
    out = keyed.withColumn("_row", F.row_number().over(within) - 1)
    out = out.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")))
    return out.select(*rows.columns, (F.col("_start") + F.col("_row")).cast("long").alias(name))
