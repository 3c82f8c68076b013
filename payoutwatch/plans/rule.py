"""Jobs of the cancel-credit-and-jackpot rule, one per step of the rule and for the whole run.

Each job reads the input tables under ``tables_dir`` and evaluates the rule for the
process date in ``settings`` (rule parameters come from the parameter table).  The step
jobs expose the intermediate results of the same plan, so each step can be checked
and reused on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, METRIC_COLUMNS, RULE_METRICS, JobSettings
from payoutwatch.operators import alerts, cases, metrics, rolling, store, versions
from payoutwatch.plans.inputs import Run, Tables
from payoutwatch.session import dataset_tag, fresh_path, materialize, work_path
from payoutwatch.sources import ledger as ledger_source
from payoutwatch.sources import params as params_source
from payoutwatch.sources.directory import resolved_names


def open_job_run(spark: SparkSession, tables_dir: str, settings: JobSettings, process_date: dt.date | None = None) -> Run:
    """One run under the settings: the rule, its metrics, the declared ledger columns and the day."""
    tables = Tables(spark, tables_dir, settings.ledger_columns)
    return Run(tables, tables.rule(settings.rule_id), process_date or settings.process_date, metrics=settings.metrics)


def qualifying_payouts(run: Run) -> DataFrame:
    return rolling.window_bounds(
        rolling.amount_floor_filter(run.metric_rows(), run.params.min_amount), run.params.preceding_days
    )


def latest_windows(run: Run) -> DataFrame:
    """Latest breaching window per patron, NULL patron included, no recency bound."""
    daily = rolling.rolling_daily(rolling.daily_totals(qualifying_payouts(run)), run.params.preceding_days)
    return alerts.latest_alert_window(daily.where(alerts.is_breach(run.params)))


def run_evidence(run: Run) -> DataFrame:
    return cases.evidence_range_join(qualifying_payouts(run).select(*METRIC_COLUMNS), latest_windows(run))


def case_rows(run: Run) -> DataFrame:
    """The 16 case columns of one run."""
    return cases.rule_case_transactions(run.metric_rows(), run.tables.directory, run.params, run.window)


# Sources and version handling ----------------------------------------------------------


def typed_source_scan(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The device ledger with its declared column list and types."""
    return Tables(spark, tables_dir).ledger


def load_window_scan(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ledger rows of the L + 3 load dates ending on the process date."""
    return open_job_run(spark, tables_dir, settings).loaded()


def reference_table_scan(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The transaction-type lookup, current version per type id."""
    return Tables(spark, tables_dir).types


def latest_by_primary_key(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The newest version of every ledger transaction in the whole table."""
    return versions.latest_by_primary_key(Tables(spark, tables_dir).ledger)


def rule_parameter_lookup(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row with the rule's six parameters in force, typed."""
    return params_source.rule_parameter_lookup(spark, tables_dir, settings.rule_id)


def patron_directory_scan(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """(patron_id, customer_name) per directory row, as stored."""
    return Tables(spark, tables_dir).directory


def rule_dimension(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per rule with its known parameters in force as text."""
    return params_source.rule_dimension_scan(spark, tables_dir)


# Metric rows ---------------------------------------------------------------------------


def review_window_filter(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current versions of the loaded rows whose event day lies in the review span."""
    return open_job_run(spark, tables_dir, settings).in_span()


def transaction_type_join(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Review-span rows with their current type name; unknown types dropped."""
    run = open_job_run(spark, tables_dir, settings)
    joined = metrics.transaction_type_join(run.in_span(), run.tables.types)
    return joined.select("transid", "property", "ptnid", "dttypid", "dttypname")


def _metric(spark: SparkSession, tables_dir: str, settings: JobSettings, metric: str) -> DataFrame:
    return open_job_run(spark, tables_dir, settings).metric_rows((metric,))


def ticket_redemptions(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ticket-in ticket-out redemptions in the review span, as metric rows."""
    return _metric(spark, tables_dir, settings, "tito_redeemed")


def cancel_credit_redemptions(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Redeemed cancelled credits in the review span, as metric rows."""
    return _metric(spark, tables_dir, settings, "cancel_credit_redeemed")


def jackpot_redemptions(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Redeemed gaming-machine jackpots in the review span, as metric rows."""
    return _metric(spark, tables_dir, settings, "eg_jackpot_redeemed")


def metric_union(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The three metrics' rows as one multiset, matched by column name."""
    run = open_job_run(spark, tables_dir, settings)
    in_span = run.in_span()
    frames = metrics.metric_frames(in_span, run.tables.metricdefs, run.tables.types, RULE_METRICS)
    return metrics.union_metrics(*frames)


# Rolling windows -----------------------------------------------------------------------


def amount_floor_filter(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Metric rows with amount >= F."""
    run = open_job_run(spark, tables_dir, settings)
    return rolling.amount_floor_filter(run.metric_rows(), run.params.min_amount)


def window_bounds(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying payouts with the bounds of the window ending on their day."""
    return qualifying_payouts(open_job_run(spark, tables_dir, settings))


def rolling_window_transactions(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per qualifying payout, the patron's rolling N + 1 day count and total."""
    run = open_job_run(spark, tables_dir, settings)
    return rolling.rolling_window_transactions(run.metric_rows(), run.params)


def rolling_count(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying payouts with the patron's rolling count."""
    return rolling_window_transactions(spark, tables_dir, settings).drop("window_amount")


def rolling_sum(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying payouts with the patron's rolling total."""
    return rolling_window_transactions(spark, tables_dir, settings).drop("window_count")


# Alerts and cases ----------------------------------------------------------------------


def threshold_alert_filter(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per-payout rolling windows that breach a threshold branch."""
    run = open_job_run(spark, tables_dir, settings)
    return alerts.threshold_alert_filter(rolling.rolling_window_transactions(run.metric_rows(), run.params), run.params)


def latest_alert_window(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each patron's most recent breaching window in the review span."""
    return latest_windows(open_job_run(spark, tables_dir, settings))


def alert_recency_filter(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest breaching windows that end recently enough to be reported."""
    run = open_job_run(spark, tables_dir, settings)
    return alerts.alert_recency_filter(latest_windows(run), run.window)


def evidence_range_join(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The payouts inside each carded patron's latest breaching window, with its totals."""
    return run_evidence(open_job_run(spark, tables_dir, settings))


def case_transaction_ids(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each patron's evidence ids as text, sorted as text, repeats kept."""
    return cases.case_transaction_ids(run_evidence(open_job_run(spark, tables_dir, settings)))


def patron_name_join(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Evidence rows with the directory name attached (unknown patrons keep NULL)."""
    run = open_job_run(spark, tables_dir, settings)
    return cases.patron_name_join(run_evidence(run), run.tables.directory)


def case_row_dedup(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Named evidence reduced to one row per property and transaction id."""
    run = open_job_run(spark, tables_dir, settings)
    return cases.case_row_dedup(cases.patron_name_join(run_evidence(run), run.tables.directory))


def case_projection(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fingerprint input and SHA-256 per patron and source of the run's case rows.

    The ids come from all of the patron's evidence rows, so a source whose only row was
    deduplicated away still has its pair dropped, while its ids still count for others.
    """
    run = open_job_run(spark, tables_dir, settings)
    qualifying = materialize(qualifying_payouts(run))
    reported = cases.reported_windows(qualifying, run.params, run.window)
    evidence = materialize(cases.evidence_range_join(qualifying.select(*METRIC_COLUMNS), reported))
    named = cases.patron_name_join(evidence, resolved_names(run.tables.directory))
    pairs = cases.case_row_dedup(named).select("patron_id", "source").distinct()
    fingerprints = cases.case_projection(evidence, run.params.rule_id)
    return rolling.attach_by_key(pairs, fingerprints, ["patron_id", "source"])


def rule_case_transactions(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Case rows of the rule for the process date."""
    return case_rows(open_job_run(spark, tables_dir, settings))


# Case store ----------------------------------------------------------------------------


def default_store_path(spark: SparkSession, tables_dir: str) -> str:
    """The case store of a dataset, under the shared work folder."""
    return work_path(spark, "case-store", dataset_tag(tables_dir))


def rule_row(tables: Tables, rule_id: str) -> DataFrame:
    return params_source.rule_dimension(tables.ruleparams).where(F.col("rule_id") == rule_id)


def store_cases(
    spark: SparkSession,
    run: Run,
    case_frame: DataFrame,
    store_path: str,
    settings: JobSettings,
    is_lookback: str | None = None,
) -> DataFrame:
    """Append the new cases of ``case_frame`` (with ``process_date``) to a case store."""
    stamp = store.RunStamp(settings.job_run_id, settings.source_name, is_lookback or settings.is_lookback)
    return store.CaseStore(spark, store_path).append_run(
        case_frame, rule_row(run.tables, run.params.rule_id), stamp, run.params
    )


def daily_monitoring_run(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    store_path: str | None = None,
) -> DataFrame:
    """The scheduled run: case rows for the process date, new cases written to the store.

    The case rows are checkpointed once, so the returned rows and every store table are
    fed by exactly the same result.  Rows without a fingerprint are returned but never
    stored; a rerun for the same date adds nothing to the store.
    """
    run = open_job_run(spark, tables_dir, settings)
    result = materialize(case_rows(run))
    store_cases(spark, run, store.with_process_date(result, run.process_date),
                store_path or default_store_path(spark, tables_dir), settings)
    return result


def new_case_anti_join(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Today's case rows whose fingerprint the previous day's run did not raise."""
    today = open_job_run(spark, tables_dir, settings)
    yesterday = open_job_run(spark, tables_dir, settings, settings.process_date - dt.timedelta(days=1))
    return store.new_case_anti_join(case_rows(today), case_rows(yesterday).select("case_hash"))


def case_dimension(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per case fingerprint of the run, with its window and totals."""
    return store.case_dimension(case_rows(open_job_run(spark, tables_dir, settings)))


def case_attribute_dimension(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Six name/value rows per case fingerprint of the run."""
    return store.case_attribute_dimension(case_dimension(spark, tables_dir, settings))


def case_creation_fact(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Creation facts of the run's cases, as written to an empty store."""
    run = open_job_run(spark, tables_dir, settings)
    stamp = store.RunStamp(settings.job_run_id, settings.source_name, settings.is_lookback)
    return store.case_creation_fact(store.case_dimension(case_rows(run)), stamp, run.window)


def case_detail_fact(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Case transactions of the run with their JSON detail payload."""
    detail = store.case_detail_fact(case_rows(open_job_run(spark, tables_dir, settings)))
    return detail.select("case_hash", "property", "txn_id", "trans_attribute_val")


def case_store_append(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    store_path: str | None = None,
) -> DataFrame:
    """Store the previous day's run, then the process date's run, into a fresh store.

    Returns the case-detail rows the second run added: its fingerprinted rows whose
    fingerprint the first run had not stored.
    """
    path = store_path or fresh_path(spark, "case-store-append")
    first = open_job_run(spark, tables_dir, settings, settings.process_date - dt.timedelta(days=1))
    second = open_job_run(spark, tables_dir, settings)
    store_cases(spark, first, store.with_process_date(materialize(case_rows(first)), first.process_date), path, settings)
    added = store_cases(
        spark, second, store.with_process_date(materialize(case_rows(second)), second.process_date), path, settings
    )
    return added.select("case_hash", "property", "txn_id", "patron_id")


def ledger_file_ingest(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    target_path: str | None = None,
    first_load_date: dt.date | None = None,
    last_load_date: dt.date | None = None,
) -> DataFrame:
    """Load daily ledger files into a typed table partitioned by property and load date.

    Rows without a transaction id or modification time are set aside with their reason
    (``read_quarantine``).  Without a date span the whole table is ingested.
    Returns the valid rows as written.
    """
    target = target_path or work_path(spark, "ledger", dataset_tag(tables_dir))
    ledger = Tables(spark, tables_dir).ledger
    if first_load_date is not None or last_load_date is not None:
        ledger = ledger_source.in_load_window(
            ledger, first_load_date or dt.date.min, last_load_date or dt.date.max
        )
    ledger_source.write_ledger(ledger_source.with_reason(ledger), target)
    written = ledger_source.read_ingested_ledger(spark, target)
    if first_load_date is not None or last_load_date is not None:
        written = ledger_source.in_load_window(written, first_load_date or dt.date.min, last_load_date or dt.date.max)
    return written
