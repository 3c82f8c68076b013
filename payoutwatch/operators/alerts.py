"""Threshold breaches, the latest breaching window per patron, and the recency bound."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutwatch.config import RuleParams, RunWindow
from payoutwatch.functions.columns import breach_condition, date_lit

ALERT_COLUMNS = ("patron_id", "window_start", "window_end", "window_count", "window_amount")


def is_breach(params: RuleParams):
    return breach_condition(
        F.col("window_count"),
        F.col("window_amount"),
        params.min_count,
        params.count_branch_amount,
        params.amount_only_threshold,
    )


def threshold_alert_filter(rolling: DataFrame, params: RuleParams, scope: Sequence[str] = ()) -> DataFrame:
    """Windows with (count >= K and total > A1) or total >= A2, as alert columns."""
    return rolling.where(is_breach(params)).select(*scope, *ALERT_COLUMNS)


def latest_alert_window(breaches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Each patron's breaching window with the greatest end day (NULL patron: one group).

    An aggregate rather than a ranking window: each task keeps one candidate per patron
    before the shuffle, so a patron with many breaching rows costs no more than one.
    Rows that tie on the end day are same-day peers with equal values.
    """
    latest = F.max(F.struct("window_end", "window_start", "window_count", "window_amount"))
    return (
        breaches.groupBy(*scope, "patron_id")
        .agg(latest.alias("w"))
        .select(*scope, "patron_id", "w.window_start", "w.window_end", "w.window_count", "w.window_amount")
    )


def alert_recency_filter(latest: DataFrame, window: RunWindow) -> DataFrame:
    """Keep windows that end on or after E - N; an older latest breach drops the patron."""
    return latest.where(F.col("window_end") >= date_lit(window.recency_floor))
