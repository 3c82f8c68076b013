"""The device ledger: typed scan, load-window scan, validation and the file ingest.

The ledger arrives as daily files per property.  The typed scan casts every column to
its declared type (a no-op cast is removed by Catalyst); the load-window scan selects
files by ``load_date`` only, which prunes partitions on a ``load_date``-partitioned
layout and pushes a row-group filter into the Parquet reader otherwise.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import LEDGER_COLUMNS, LEDGER_NAMES, RuleParams, RunWindow
from payoutwatch.functions.columns import date_lit
from payoutwatch.sources.tables import read_table

# Upper bound on rows per written file, so files stay splittable at any scale.
MAX_RECORDS_PER_FILE = 5_000_000

# Reasons a ledger row is set aside instead of loaded.
NULL_TRANSID = "null transid"
NULL_LASTMODDATE = "null lastmoddate"


def typed_ledger(raw: DataFrame, columns: Sequence[tuple[str, str]] = LEDGER_COLUMNS) -> DataFrame:
    """The ten declared columns and the two layout columns, cast to their declared types."""
    return raw.select(*[F.col(name).cast(type_name).alias(name) for name, type_name in columns])


def typed_source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row, repeats included, with the declared column list and types."""
    return typed_ledger(read_table(spark, tables_dir, "devtrans"))


def in_load_window(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of the files whose load date lies in [first, last]; event time plays no part."""
    return ledger.where(F.col("load_date").between(date_lit(first), date_lit(last)))


def load_window_scan(ledger: DataFrame, params: RuleParams, process_date: dt.date) -> DataFrame:
    """The L + 3 load dates that end on the process date."""
    window = RunWindow(process_date, params)
    return in_load_window(ledger, window.load_start, window.load_end)


def quarantine_reasons() -> Column:
    """Array of the reasons a row fails validation; empty for a valid row."""
    return F.filter(
        F.array(
            F.when(F.col("transid").isNull(), F.lit(NULL_TRANSID)),
            F.when(F.col("lastmoddate").isNull(), F.lit(NULL_LASTMODDATE)),
        ),
        lambda reason: reason.isNotNull(),
    )


def is_valid() -> Column:
    return F.col("transid").isNotNull() & F.col("lastmoddate").isNotNull()


def with_reason(ledger: DataFrame) -> DataFrame:
    """All rows with the first reason they fail validation, NULL for valid ones."""
    return ledger.withColumn("reason", F.get(quarantine_reasons(), F.lit(0)))


def valid_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_valid())


def quarantined_rows(ledger: DataFrame) -> DataFrame:
    """Invalid rows with the first reason they fail: ``null transid`` before ``null lastmoddate``."""
    return ledger.where(~is_valid()).withColumn("reason", quarantine_reasons()[0])


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write a typed ledger partitioned by property and load date.

    Valid and invalid rows of a delivery share its partition, told apart by ``reason``,
    so a repaired delivery replaces both at once.

    Dynamic partition overwrite replaces exactly the (property, load_date) partitions the
    written rows touch, so re-ingesting a span of dates is idempotent and leaves other
    dates alone.  The rebalance hint clusters rows by (property, load_date) so each
    partition gets few files, while AQE splits a very large property-day over several
    tasks and merges small ones; files are also capped in rows.
    """
    (
        ledger.hint("rebalance", "property", "load_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("property", "load_date")
        .parquet(path)
    )


def read_ingested_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows of an ingested ledger, in table column order."""
    return typed_ledger(spark.read.parquet(path).where("reason IS NULL")).select(*LEDGER_NAMES)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The invalid rows of an ingested ledger with their reason."""
    return spark.read.parquet(path).where("reason IS NOT NULL")
