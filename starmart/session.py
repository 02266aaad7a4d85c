"""Spark session defaults and shared storage locations.

The defaults turn on adaptive query execution with skew-join splitting, so
that a hot join key (one product on a tenth of all order lines, one
customer on a large share of orders) is split across tasks at run time,
and let Spark convert a sort-merge join into a broadcast join only when the
measured size of a side is under the broadcast threshold.  Shuffled data is
dealt out in small pieces: sorted keys compress thirtyfold, and a task holds
its piece uncompressed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Lets Spark split a hot join key even where the next step then needs a shuffle of its own.
SPLIT_HOT_KEYS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
#: Shuffled bytes, compressed, that Spark gives to one task.
TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

DEFAULTS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SPLIT_HOT_KEYS: "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    TASK_BYTES: "8m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def split_hot_keys(spark: SparkSession) -> None:
    """Turn on splitting of every hot join key, unless the session says otherwise.

    Without it, a grouping by the join key (revenue per product after the
    product join) keeps all rows of a bestseller in one task.
    """
    if spark.conf.get(SPLIT_HOT_KEYS, None) is None:
        spark.conf.set(SPLIT_HOT_KEYS, "true")


def bound_tasks(spark: SparkSession) -> None:
    """Keep the pieces that tasks hold in memory small, unless the session says otherwise.

    Spark's own 64 MB of order ids take 2 GB in a task that counts distinct orders.
    """
    if spark.conf.get(TASK_BYTES, None) is None:
        spark.conf.set(TASK_BYTES, DEFAULTS[TASK_BYTES])


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of saved warehouse tables.

    ``spark.starmart.warehouse.dir`` wins when set; otherwise the session's
    SQL warehouse folder, which a cluster points at shared storage.
    """
    root = spark.conf.get("spark.starmart.warehouse.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session does not name one, a folder under the warehouse root is
    used and registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame that several later steps read to the shared checkpoint
    folder, so they read it back instead of recomputing its lineage (and a
    lost executor does not force a recomputation either)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """A unique suffix for a run's output location."""
    return uuid.uuid4().hex[:12]
