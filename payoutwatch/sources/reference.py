"""Lookups: transaction types (current version per id) and metric definitions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.sources.tables import read_table


def current_types(types: DataFrame) -> DataFrame:
    """One row per dttypid: the version with the greatest lastmoddate, name as stored.

    ``max_by`` is an aggregate, so each task keeps one candidate per id before the
    shuffle.  Versions equal in (dttypid, lastmoddate) are copies, so the pick is exact.
    """
    newest = F.max_by(F.struct("dttypname", "lastmoddate"), "lastmoddate")
    return (
        types.where(F.col("dttypid").isNotNull())
        .groupBy("dttypid")
        .agg(newest.alias("v"))
        .select("dttypid", "v.dttypname", "v.lastmoddate")
    )


def reference_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_types(read_table(spark, tables_dir, "devtranstype"))


def metric_definitions(metricdefs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """(metric, dttypid, trans_source) for the given metric names, one row per type id."""
    return (
        metricdefs.where(F.col("metric").isin(list(metrics)))
        .select("metric", "dttypid", "trans_source")
        .dropDuplicates(["metric", "dttypid"])
    )
