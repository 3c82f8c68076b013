"""Rolling seven-day counts and totals per patron.

A window frame over a patron's raw rows would put a very active patron's rows (or all
uncarded rows) into one task.  Instead the rows are first summed per (patron, day),
which Spark does map-side before the shuffle, so the frame runs over at most one row
per patron and day.  Same-day rows share their totals, so this is exact.  Per-row
results join the day totals back on (patron, day); that join is an equi-join on a key
that is unique on the totals side, which AQE can split when one key is hot.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payoutwatch.config import METRIC_COLUMNS, MONEY_TOTAL, RuleParams
from payoutwatch.functions.columns import day_of, money_lit


def reaches_floor(amount: str, min_amount: Decimal | None) -> Column:
    """Whether amount >= F, compared as decimals; NULL amounts fail, also without a floor."""
    return F.col(amount).isNotNull() if min_amount is None else F.col(amount) >= money_lit(min_amount)


def amount_floor_filter(rows: DataFrame, min_amount: Decimal | None) -> DataFrame:
    return rows.where(reaches_floor("amount", min_amount))


def window_bounds(rows: DataFrame, preceding_days: int) -> DataFrame:
    """Add window_end, the row's own calendar day, and window_start = window_end - N."""
    return rows.withColumn("window_end", day_of("txn_ts")).withColumn(
        "window_start", F.date_sub("window_end", preceding_days)
    ).select(*rows.columns, "window_start", "window_end")


def daily_totals(bounded: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """(scope, patron_id, window_end, day_count, day_amount) per patron and day.

    day_count counts non-NULL ids; day_amount sums every row, NULL ids included.
    NULL patron_id is a group of its own.
    """
    return bounded.groupBy(*scope, "patron_id", "window_end").agg(
        F.count("txn_id").alias("day_count"), F.sum("amount").alias("day_amount")
    )


def rolling_daily(daily: DataFrame, preceding_days: int, scope: Sequence[str] = ()) -> DataFrame:
    """Rolling totals over days [d - N, d] for every day d that has a qualifying row.

    The frame ranges over the day number, so it counts calendar days, both ends
    inclusive, and only days with rows end a window.
    """
    frame = (
        Window.partitionBy(*scope, "patron_id")
        .orderBy(F.unix_date("window_end"))
        .rangeBetween(-preceding_days, 0)
    )
    return daily.select(
        *scope,
        "patron_id",
        F.date_sub("window_end", preceding_days).alias("window_start"),
        "window_end",
        F.sum("day_count").over(frame).alias("window_count"),
        F.sum("day_amount").over(frame).cast(MONEY_TOTAL).alias("window_amount"),
    )


def attach_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left key columns."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    condition = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, condition, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def rolling_window_transactions(
    rows: DataFrame, params: RuleParams, scope: Sequence[str] = ()
) -> DataFrame:
    """Per qualifying payout: its window bounds and the patron's rolling count and total.

    Floor, window bounds, then the day totals of the rolling frame joined back on
    (scope, patron_id, window_end).  Duplicated rows each count and each appear.
    """
    bounded = window_bounds(amount_floor_filter(rows, params.min_amount), params.preceding_days)
    # Rows without a timestamp have no day: they are totalled among themselves.
    rolling = rolling_daily(daily_totals(bounded, scope), params.preceding_days, scope).drop("window_start")
    joined = attach_by_key(bounded, rolling, [*scope, "patron_id", "window_end"])
    return joined.select(
        *METRIC_COLUMNS,
        "window_start",
        "window_end",
        "window_count",
        "window_amount",
        *scope,
    )
