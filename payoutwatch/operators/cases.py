"""From breaching windows to case rows: evidence, fingerprints, names, one row per transaction.

The rule: pool the payouts, drop those below the floor, total each patron's payouts
over rolling windows of N + 1 calendar days, take the patron's most recent window that
breaches a threshold and, if it ends recently enough, emit the payouts inside it, each
carrying the window's totals, the patron's name and the case fingerprint.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutwatch.config import CASE_COLUMNS, METRIC_COLUMNS, ROLLING_COLUMNS, RuleParams, RunWindow
from payoutwatch.functions.columns import date_lit, day_of, preference_order
from payoutwatch.functions.hashing import case_fingerprints
from payoutwatch.operators.alerts import is_breach, latest_alert_window
from payoutwatch.operators.rolling import (
    amount_floor_filter,
    attach_by_key,
    daily_totals,
    rolling_daily,
    window_bounds,
)
from payoutwatch.session import materialize
from payoutwatch.sources.directory import resolved_names

def evidence_range_join(
    rows: DataFrame, chosen: DataFrame, scope: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Rows inside each patron's chosen window, with that window's totals.

    ``rows`` are metric rows (already above the floor); ``chosen`` holds one window per
    (scope, patron).  The date range is turned into an equi-join: each chosen window is
    expanded to its N + 1 days (a bounded fan-out) and joined on (scope, patron, day),
    which spreads a busy patron over several join keys and lets AQE broadcast the small
    side or split a hot key.  NULL patrons match nothing.  ``carry`` names further
    columns of ``chosen`` to keep (such as a scenario id).
    """
    days = chosen.where(F.col("patron_id").isNotNull()).select(
        *scope,
        *carry,
        "patron_id",
        F.explode(F.sequence("window_start", "window_end")).alias("_day"),
        "window_start",
        "window_end",
        "window_count",
        "window_amount",
    )
    keyed = rows.where(F.col("patron_id").isNotNull()).withColumn("_day", day_of("txn_ts"))
    return keyed.join(days, [*scope, "patron_id", "_day"], "inner").select(*ROLLING_COLUMNS, *scope, *carry)


def case_transaction_ids(evidence: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per patron: every non-NULL evidence id as text, repeats kept, sorted as text.

    The output is the array itself, so it is built per patron with one aggregate.
    """
    ids = F.array_sort(F.collect_list(F.col("txn_id").cast("string")))
    return (
        evidence.groupBy(*scope, "patron_id")
        .agg(ids.alias("txn_ids"))
        .withColumn("id_count", F.size("txn_ids").cast("bigint"))
    )


def patron_name_join(evidence: DataFrame, directory: DataFrame) -> DataFrame:
    """Attach the directory name; a number listed twice doubles the row, an unknown
    patron keeps one row with a NULL name."""
    return evidence.join(directory.select("patron_id", "customer_name"), "patron_id", "left").select(
        *evidence.columns, "customer_name"
    )


def case_row_dedup(named: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, property, txn_id), NULL ids forming one group per property.

    The latest window wins, then the smallest remaining columns in output order with
    NULLs last.  A ``row_number() == 1`` filter is planned as a window group limit, which
    also trims each group to one row before the shuffle.
    """
    rest = [c for c in named.columns if c not in (*scope, "property", "txn_id", "window_end")]
    order = preference_order([F.col("window_end").desc_nulls_last()], rest)
    window = Window.partitionBy(*scope, "property", "txn_id").orderBy(*order)
    return named.withColumn("_case_rank", F.row_number().over(window)).where("_case_rank = 1").drop("_case_rank")


def case_projection(evidence: DataFrame, rule_id: str, scope: Sequence[str] = ()) -> DataFrame:
    """(patron_id, source, hash_input, case_hash) per distinct patron and source."""
    return case_fingerprints(evidence, rule_id, scope, with_input=True).select(
        *scope, "patron_id", "source", "hash_input", "case_hash"
    )


def recency_floor(window: RunWindow | None, params: RuleParams, scope: Sequence[str]) -> Column:
    """E - N for one run, or per process date when runs are keyed by ``process_date``."""
    if "process_date" in scope:
        return F.date_sub(F.col("process_date"), 1 + params.preceding_days)
    return date_lit(window.recency_floor)


def reported_windows(
    qualifying: DataFrame, params: RuleParams, window: RunWindow | None, scope: Sequence[str] = ()
) -> DataFrame:
    """Each carded patron's latest breaching window, if it ends on or after E - N.

    Works on day totals: breaches are filtered first, the latest is picked second, and
    the recency bound removes whole patrons, so applying it before the evidence join
    gives the same rows as filtering case rows afterwards.
    """
    rolling = rolling_daily(daily_totals(qualifying, scope), params.preceding_days, scope)
    latest = latest_alert_window(rolling.where(is_breach(params)), scope)
    return latest.where(
        F.col("patron_id").isNotNull() & (F.col("window_end") >= recency_floor(window, params, scope))
    )


def cases_from_evidence(
    evidence: DataFrame, directory: DataFrame, rule_id: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint, name and deduplicate evidence rows into the 16 case columns."""
    patrons = evidence.select("patron_id").distinct()
    names = resolved_names(directory.join(patrons, "patron_id", "left_semi"))
    named = patron_name_join(evidence, names)
    deduped = case_row_dedup(named, scope)
    hashes = case_fingerprints(evidence, rule_id, scope)
    with_hash = attach_by_key(deduped, hashes, [*scope, "patron_id", "source"], "left")
    return with_hash.select(
        *scope, *[c for c in CASE_COLUMNS if c != "rule_id"], F.lit(rule_id).alias("rule_id")
    )


def rule_case_transactions(
    metric_rows: DataFrame,
    directory: DataFrame,
    params: RuleParams,
    window: RunWindow | None,
    scope: Sequence[str] = (),
    stage: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Case rows of one run (or of several runs keyed by ``scope``).

    ``metric_rows`` are the pooled payouts of the review span; ``directory`` gives
    (patron_id, customer_name).  One output row per (scope, property, txn_id).

    The qualifying payouts feed both the window totals and the evidence, and the
    evidence feeds the fingerprints, the names and the case rows.  ``stage`` computes
    each of the two once (by default a checkpoint in the shared folder), so the ledger
    scan, version resolution and joins behind them run once instead of once per branch.
    Pass ``stage=lambda df: df`` for a fully lazy plan.
    """
    qualifying = stage(
        window_bounds(amount_floor_filter(metric_rows, params.min_amount), params.preceding_days)
    )
    chosen = reported_windows(qualifying, params, window, scope)
    evidence = stage(evidence_range_join(qualifying.select(*METRIC_COLUMNS, *scope), chosen, scope))
    return cases_from_evidence(evidence, directory, params.rule_id, scope)
