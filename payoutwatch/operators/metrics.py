"""From the current ledger to metric rows: review span, type names, metric selection."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutwatch.config import METRIC_COLUMNS, RunWindow
from payoutwatch.functions.columns import date_lit, day_of
from payoutwatch.operators.versions import latest_by_primary_key


def review_window_filter(loaded: DataFrame, window: RunWindow) -> DataFrame:
    """Current versions among the loaded rows whose event day lies in the review span.

    Rows modified before the span are dropped before versions are compared: such a row
    can never be the newest version of a key that has a version inside the span, and if
    it is the newest the key falls outside the span anyway.  The bound is a plain
    comparison on ``lastmoddate`` and reaches the Parquet scan.  Versions modified after
    the span are kept, since they supersede older ones inside it.
    """
    span_start = date_lit(window.review_start).cast("timestamp_ntz")
    candidates = loaded.where(F.col("lastmoddate") >= span_start)
    current = latest_by_primary_key(candidates)
    return current.where(
        day_of("lastmoddate").between(date_lit(window.review_start), date_lit(window.review_end))
    )


def transaction_type_join(ledger: DataFrame, types: DataFrame) -> DataFrame:
    """Attach the current type name; rows whose type id is unknown are dropped."""
    return ledger.join(types.select("dttypid", "dttypname"), "dttypid", "inner")


def metric_rows(
    ledger: DataFrame, definitions: DataFrame, types: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Metric rows of every metric in ``definitions``, in one pass over the ledger.

    source is the metric's trans_source, txn_type the current type name as stored and
    amount the debit amount; no amount filter is applied here.  ``scope`` columns (such
    as a process date) are carried through after the nine metric columns.
    """
    defs = definitions.select("dttypid", "metric", "trans_source")
    typed = transaction_type_join(ledger.join(defs, "dttypid", "inner"), types)
    return typed.select(
        F.col("trans_source").alias("source"),
        "property",
        F.col("ptnid").alias("patron_id"),
        F.col("transid").alias("txn_id"),
        F.col("lastmoddate").alias("txn_ts"),
        F.col("dttypname").alias("txn_type"),
        F.col("debitamt").alias("amount"),
        F.col("paperrefnum").alias("paper_ref"),
        F.col("checknum").alias("check_num"),
        *scope,
    )


def union_metrics(*frames: DataFrame) -> DataFrame:
    """Multiset union by column name; column order and input order do not matter."""
    aligned = [frame.select(*METRIC_COLUMNS, *[c for c in frame.columns if c not in METRIC_COLUMNS]) for frame in frames]
    return reduce(DataFrame.unionByName, aligned)


def metric_frames(
    ledger: DataFrame, metricdefs: DataFrame, types: DataFrame, metrics: Sequence[str]
) -> list[DataFrame]:
    """One metric-row frame per metric name."""
    return [
        metric_rows(ledger, metricdefs.where(F.col("metric") == name), types) for name in metrics
    ]
