"""Jobs that audit staged tables: primary keys, foreign keys and declared
text lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import integrity as audit
from starmart.plans.star import build_star
from starmart.schemas import STAGING, STAR, SPECS
from starmart.sources.staging import Staging
from starmart.sources.warehouse import STAGING_LAYER, Warehouse


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Staging(spark, source_dir)
    return audit.primary_key_audit({spec.name: (s.table(spec.name), spec.key)
                                    for spec in STAGING})


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared staging foreign key, as child and parent 'table.column'."""
    s = Staging(spark, source_dir)
    relations = []
    for spec in STAGING:
        for column, parent, parent_key in spec.foreign_keys:
            relations.append((s.table(spec.name), column, s.table(parent), parent_key,
                              f"{spec.name}.{column}", f"{parent}.{parent_key}"))
    return audit.foreign_key_audit(relations)


def star_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and save the star, then check every key it declares on the saved tables."""
    return audit.declared_key_faults(build_star(spark, Staging(spark, source_dir)), STAR)


def quarantine_report(staging: Staging) -> DataFrame:
    tables = [spec for spec in STAGING if spec.bounded]
    return reduce(DataFrame.unionByName,
                  [audit.length_violations(staging.table(spec.name), spec) for spec in tables])


def staging_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged value over its declared length.

    The offending source rows are also written, unchanged, to one quarantine
    table per source (``<table>_quarantine`` in the staging namespace).
    """
    s = Staging(spark, source_dir)
    rejected = {f"{spec.name}_quarantine":
                s.table(spec.name).where(~audit.within_lengths(SPECS[spec.name]))
                for spec in STAGING if spec.bounded}
    Warehouse.for_session(spark).publish(rejected, STAGING_LAYER)
    return quarantine_report(s)
