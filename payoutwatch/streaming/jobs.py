"""Streaming jobs wired to the input tables: the lookups come from ``tables_dir``, the
ledger from files landing under ``landing``; state and outputs live under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payoutwatch.config import DEFAULT_SETTINGS, LOAD_BUFFER_DAYS, JobSettings
from payoutwatch.operators.store import CaseStore, RunStamp
from payoutwatch.plans.backfill import backfill_case_rows
from payoutwatch.plans.inputs import Tables
from payoutwatch.plans.reports import summarize_property_days
from payoutwatch.plans.rule import rule_row
from payoutwatch.session import materialize
from payoutwatch.streaming import ledger_stream


def ledger_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    landing: str,
    root: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Current version of every transaction, merged in as ledger files land."""
    return ledger_stream.ledger_stream_ingest(spark, landing, root, files_per_trigger)


def streaming_duplicate_drop(
    spark: SparkSession,
    tables_dir: str,
    landing: str,
    root: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Each distinct ledger row once, re-delivered copies dropped as files land."""
    return ledger_stream.streaming_duplicate_drop(spark, landing, root, files_per_trigger=files_per_trigger)


def streaming_property_daily_totals(
    spark: SparkSession,
    tables_dir: str,
    landing: str,
    root: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Per-property daily payout totals kept current as ledger files land."""
    tables = Tables(spark, tables_dir)
    return ledger_stream.streaming_property_daily_totals(
        spark, landing, root, tables.metricdefs, summarize_property_days, files_per_trigger
    )


def streaming_rolling_window_transactions(
    spark: SparkSession,
    tables_dir: str,
    landing: str,
    root: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Rolling N + 1 day count and total per qualifying payout, kept current."""
    tables = Tables(spark, tables_dir)
    params = tables.rule(settings.rule_id)
    types = materialize(tables.types)
    return ledger_stream.streaming_rolling_window_transactions(
        spark, landing, root, tables.metricdefs, types, params, files_per_trigger
    )


def streaming_case_alerts(
    spark: SparkSession,
    tables_dir: str,
    landing: str,
    root: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    files_per_trigger: int | None = 1,
    first_process_date: dt.date | None = None,
    last_date_complete: bool = True,
) -> DataFrame:
    """Rule cases raised per completed load date, new fingerprints stored as they appear."""
    tables = Tables(spark, tables_dir)
    params = tables.rule(settings.rule_id)
    case_store = CaseStore(spark, f"{root}/case_store")
    stamp = RunStamp(settings.job_run_id, settings.source_name, settings.is_lookback)
    rule_dimension_row = materialize(rule_row(tables, params.rule_id))

    def evaluate(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
        return backfill_case_rows(tables, params, first, last, ledger)

    def store(cases: DataFrame) -> None:
        case_store.append_run(cases, rule_dimension_row, stamp, params)

    return ledger_stream.streaming_case_alerts(
        spark,
        landing,
        root,
        evaluate,
        store,
        first_process_date or settings.stream_first_process_date,
        params.load_days + LOAD_BUFFER_DAYS - 1,
        files_per_trigger,
        last_date_complete,
    )
