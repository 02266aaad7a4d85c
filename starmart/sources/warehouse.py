"""Saved warehouse tables: staging and star layers in the Spark catalog.

Tables live under one root folder (see ``starmart.session.warehouse_root``)
as Parquet, and are registered as external tables in two namespaces,
``<prefix>_staging`` and ``<prefix>_dwh``.  Every name is qualified, so no
step depends on the session's current namespace.

A build never overwrites files that a table is being read from.  Each
publish writes every table of the set to a fresh folder and, only after all
writes have succeeded, points the catalog tables at the new folders.  A
failed build therefore leaves the previous tables in place, and a rerun
replaces the whole set together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from starmart.schemas import STAGING, STAR, TableSpec
from starmart.session import new_run_id, warehouse_root

Builder = Callable[[dict[str, DataFrame]], DataFrame]


def run_concurrently(tasks: list[Callable[[], object]], workers: int = 4) -> list[object]:
    """Run independent Spark actions from a few threads, so small jobs overlap
    instead of queueing; the first failure is raised."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]

STAGING_LAYER = "staging"
DWH_LAYER = "dwh"


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    prefix: str = "starmart"

    @classmethod
    def for_session(cls, spark: SparkSession, prefix: str = "starmart",
                    root: str | None = None) -> Warehouse:
        return cls(spark, (root or f"{warehouse_root(spark)}/{prefix}").rstrip("/"), prefix)

    # -- names and locations ---------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.namespace(layer)}`.`{name}`"

    def new_location(self, layer: str, name: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{name}/run={run_id}"

    # -- namespaces and declared tables ------------------------------------
    def create_namespaces(self) -> None:
        for layer in (STAGING_LAYER, DWH_LAYER):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.namespace(layer)}` "
                           f"LOCATION '{self.root}/{layer}'")

    def create_declared_tables(self, specs: Iterable[TableSpec], layer: str) -> list[str]:
        """Create empty typed tables (VARCHAR(n) for bounded text) if absent."""
        made = []
        for spec in specs:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, spec.name)} ({spec.ddl()}) "
                f"USING parquet LOCATION '{self.root}/{layer}/{spec.name}/declared'")
            made.append(spec.name)
        return made

    def declare_empty(self, specs: Iterable[TableSpec], layer: str) -> None:
        """Point the names of ``specs`` at new, empty tables of their declared types that take text of any length."""
        run_id = new_run_id()
        self.create_namespaces()
        for spec in specs:
            self.drop_tables(layer, [spec.name])
            self.spark.sql(f"CREATE TABLE {self.qualified(layer, spec.name)} ({spec.ddl(bounded=False)}) "
                           f"USING parquet LOCATION '{self.new_location(layer, spec.name, run_id)}'")

    def setup(self) -> None:
        self.create_namespaces()
        self.create_declared_tables(STAGING, STAGING_LAYER)
        self.create_declared_tables(STAR, DWH_LAYER)

    # -- publishing ---------------------------------------------------------
    def publish(self, frames: Mapping[str, DataFrame | Builder], layer: str,
                run_id: str | None = None) -> dict[str, DataFrame]:
        """Write each frame to a fresh folder, then repoint the catalog tables.

        Plain frames are independent and are written concurrently (separate
        Spark jobs sharing the cluster).  A value may instead be a builder,
        run afterwards in the mapping's order with the tables written so far,
        read back from storage, so a fact is keyed against the saved calendars
        rather than a recomputation.  Returns every written table, read back
        from its new folder.
        """
        run_id = run_id or new_run_id()
        self.create_namespaces()
        written: dict[str, DataFrame] = {}
        locations = {name: self.new_location(layer, name, run_id) for name in frames}

        def write(name: str, df: DataFrame) -> None:
            df.write.mode("errorifexists").parquet(locations[name])

        ready = {n: f for n, f in frames.items() if not callable(f)}
        run_concurrently([lambda n=n, f=f: write(n, f) for n, f in ready.items()])
        for name in ready:
            written[name] = self.spark.read.parquet(locations[name])
        for name, frame in frames.items():
            if callable(frame):
                write(name, frame(written))
                written[name] = self.spark.read.parquet(locations[name])
        for name, path in locations.items():
            self.register(layer, name, path)
        return {name: written[name] for name in frames}

    def publish_split(self, df: DataFrame, flag: Column, layer: str, if_true: str,
                      if_false: str, run_id: str | None = None) -> dict[str, DataFrame]:
        """Write rows once, split by a boolean into two tables.

        One pass over the input writes both sides (as the two partitions of
        one folder); each side is then registered as its own table.  Both
        folders always exist, so an empty side is an empty table.
        """
        run_id = run_id or new_run_id()
        self.create_namespaces()
        base = self.new_location(layer, if_false, run_id)
        df.withColumn("_side", flag).write.partitionBy("_side").mode("errorifexists") \
            .parquet(base)
        empty = self.spark.createDataFrame([], df.schema)
        written = {}
        for value, name in ((True, if_true), (False, if_false)):
            path = f"{base}/_side={str(value).lower()}"
            empty.write.mode("append").parquet(path)
            written[name] = self.spark.read.schema(df.schema).parquet(path)
            self.register(layer, name, path)
        return written

    def register(self, layer: str, name: str, path: str) -> None:
        """Point a catalog table at a folder: one metadata change when the table
        exists, so readers never find it missing; created otherwise."""
        table = self.qualified(layer, name)
        if self.has_table(layer, name):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")

    def table(self, layer: str, name: str) -> DataFrame:
        """A saved table or view by layer and name (always qualified)."""
        return self.spark.table(self.qualified(layer, name))

    def run_of(self, layer: str, name: str) -> str:
        """The run whose folder a saved table points at."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}")
        return described.where("col_name = 'Location'").first()["data_type"].rsplit("/run=", 1)[-1]

    def tables_of_one_run(self, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """Saved tables that hold each other's numbers.

        The catalog switches tables one by one.  If a build stops in between, or one of
        the tables is saved alone, this fails until the next build saves them together.
        """
        runs = {name: self.run_of(layer, name) for name in names}
        if len(set(runs.values())) > 1:
            raise RuntimeError(f"tables of different builds, build them again together: {runs}")
        return {name: self.table(layer, name) for name in runs}

    def insert_into(self, df: DataFrame, layer: str, name: str,
                    overwrite: bool = False) -> DataFrame:
        """Append (or overwrite) rows into a declared table by column position,
        converting to its declared types; a VARCHAR(n) column rejects longer
        text.  Returns the table."""
        df.write.insertInto(self.qualified(layer, name), overwrite=overwrite)
        return self.table(layer, name)

    def has_table(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{name}")

    def drop_tables(self, layer: str, names: Iterable[str]) -> list[str]:
        """Drop the named tables of a layer if present; returns those dropped."""
        dropped = []
        for name in names:
            if self.has_table(layer, name):
                self.spark.sql(f"DROP TABLE {self.qualified(layer, name)}")
                dropped.append(name)
        return dropped
