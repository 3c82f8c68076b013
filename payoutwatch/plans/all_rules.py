"""Every monitoring rule of the parameter table in one run, so that a new rule needs only data.

The ledger is scanned, resolved and joined to its metrics once for all rules; each rule
then takes the payouts that its own load and review spans let it see.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import CASE_SCHEMA, DEFAULT_SETTINGS, METRIC_COLUMNS, JobSettings, RuleParams, RunWindow
from payoutwatch.functions.columns import date_lit, day_of
from payoutwatch.operators import cases, metrics, versions
from payoutwatch.operators.store import CaseStore, RunStamp, with_process_date
from payoutwatch.plans.inputs import Tables
from payoutwatch.plans.rule import default_store_path
from payoutwatch.session import materialize
from payoutwatch.sources.ledger import in_load_window
from payoutwatch.sources.params import every_rule, rule_dimension
from payoutwatch.sources.reference import metric_definitions


def shared_payouts(tables: Tables, windows: list[RunWindow], metric_names: tuple[str, ...]) -> DataFrame:
    """Metric rows that any of the runs may see, with ``load_date`` and ``newer_loads``."""
    first_day = min(w.review_start for w in windows)
    loaded = in_load_window(tables.ledger, min(w.load_start for w in windows), max(w.load_end for w in windows))
    versioned = versions.with_newer_loads(loaded.where(F.col("lastmoddate") >= date_lit(first_day).cast("timestamp_ntz")))
    in_review = versioned.where(day_of("lastmoddate") <= date_lit(max(w.review_end for w in windows)))
    definitions = metric_definitions(tables.metricdefs, metric_names)
    return metrics.metric_rows(in_review, definitions, tables.types, ("load_date", "newer_loads"))


def seen_by(payouts: DataFrame, window: RunWindow) -> DataFrame:
    """The payouts current within a run's load window whose day lies in its review span."""
    start = date_lit(window.load_start)
    return payouts.where(
        (F.col("load_date") >= start)
        & ~F.exists("newer_loads", lambda loaded: loaded >= start)
        & day_of("txn_ts").between(date_lit(window.review_start), date_lit(window.review_end))
    ).select(*METRIC_COLUMNS)


def configured_rules(tables: Tables, settings: JobSettings) -> list[RuleParams]:
    """The chosen rules that have a rolling window; a rule without one reports nothing."""
    return [
        rule
        for rule in every_rule(tables.ruleparams)
        if rule.preceding_days is not None and (settings.rule_ids is None or rule.rule_id in settings.rule_ids)
    ]


def all_rules_monitoring_run(
    spark: SparkSession,
    tables_dir: str | Mapping[str, str],
    settings: JobSettings = DEFAULT_SETTINGS,
    store_path: str | None = None,
) -> DataFrame:
    """Case rows of every rule for the process date; new cases go to the case store.

    A missing threshold drops its own condition only.  Without any rule that has a rolling
    window there are no rows.  A rerun adds nothing to the store.
    """
    tables = Tables(spark, tables_dir, settings.ledger_columns)
    rules = configured_rules(tables, settings)
    if not rules:
        return spark.createDataFrame([], CASE_SCHEMA)
    windows = [RunWindow(settings.process_date, rule) for rule in rules]
    payouts = materialize(shared_payouts(tables, windows, settings.metrics))
    runs = [
        cases.rule_case_transactions(seen_by(payouts, window), tables.directory, window.params, window)
        for window in windows
    ]
    result = materialize(reduce(DataFrame.unionByName, runs))
    CaseStore(spark, store_path or default_store_path(spark, tables_dir)).append_run(
        with_process_date(result, settings.process_date),
        rule_dimension(tables.ruleparams).where(F.col("rule_id").isin([rule.rule_id for rule in rules])),
        RunStamp(settings.job_run_id, settings.source_name, settings.is_lookback),
        *rules,
    )
    return result
