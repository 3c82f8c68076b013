"""Threshold sweep: what the rule would raise under alternative thresholds, for tuning.

All grid points run in one plan.  Metric rows are expanded once per distinct floor they
pass (a bounded fan-out: the number of floors in the grid), day totals and rolling
windows are computed once per floor, and only the small breach step fans out to the
(K, A1, A2) combinations of each floor.  The grid itself is a parameter table of a few
rows and is broadcast.  Qualifying rows and evidence are checkpointed once, as in the
daily rule, because several branches read each.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.config import DEFAULT_SETTINGS, METRIC_COLUMNS, MONEY_TOTAL, JobSettings
from payoutwatch.functions.columns import breach_condition, money_lit
from payoutwatch.operators import alerts, cases, rolling
from payoutwatch.plans.rule import open_job_run
from payoutwatch.session import materialize

GRID_SCHEMA = T.StructType(
    [
        T.StructField("_g", T.IntegerType()),
        T.StructField("_f", T.IntegerType()),
        T.StructField("min_amount", T.DecimalType(14, 2)),
        T.StructField("min_count", T.IntegerType()),
        T.StructField("count_branch_amount", T.DecimalType(14, 2)),
        T.StructField("amount_only_threshold", T.DecimalType(14, 2)),
    ]
)


def threshold_grid(settings: JobSettings) -> list[tuple]:
    floors = sorted(set(settings.sweep_min_amount))
    points = itertools.product(
        floors, settings.sweep_min_count, settings.sweep_count_branch_amount, settings.sweep_amount_only_threshold
    )
    return [(g, floors.index(f), f, k, a1, a2) for g, (f, k, a1, a2) in enumerate(points)]


def rule_threshold_sweep(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Patrons, case rows, cases and case amount per grid point of (F, K, A1, A2)."""
    run = open_job_run(spark, tables_dir, settings)
    points = threshold_grid(settings)
    floors = sorted(set(settings.sweep_min_amount))
    grid = F.broadcast(spark.createDataFrame(points, GRID_SCHEMA))

    passes = F.array(*[F.when(F.col("amount") >= money_lit(f), F.lit(i)) for i, f in enumerate(floors)])
    rows = (
        run.metric_rows()
        .withColumn("_f", F.explode(F.filter(passes, lambda i: i.isNotNull())))
    )
    qualifying = materialize(rolling.window_bounds(rows, run.params.preceding_days))
    windows = rolling.rolling_daily(rolling.daily_totals(qualifying, ["_f"]), run.params.preceding_days, ["_f"])
    breaches = windows.join(grid, "_f").where(
        breach_condition(
            F.col("window_count"),
            F.col("window_amount"),
            F.col("min_count"),
            F.col("count_branch_amount"),
            F.col("amount_only_threshold"),
        )
    )
    latest = alerts.latest_alert_window(breaches, ["_g", "_f"])
    reported = latest.where(
        F.col("patron_id").isNotNull() & (F.col("window_end") >= F.lit(run.window.recency_floor))
    )
    evidence = materialize(
        cases.evidence_range_join(
            qualifying.select(*METRIC_COLUMNS, "_f"), reported, scope=["_f"], carry=["_g"]
        ).drop("_f")
    )
    case_frame = cases.cases_from_evidence(evidence, run.tables.directory, run.params.rule_id, ["_g"])
    totals = case_frame.groupBy("_g").agg(
        F.countDistinct("patron_id").alias("patrons"),
        F.count(F.lit(1)).alias("case_rows"),
        F.countDistinct("case_hash").alias("cases"),
        F.sum("amount").alias("case_amount"),
    )
    return grid.join(totals, "_g", "left").select(
        "min_amount",
        "min_count",
        "count_branch_amount",
        "amount_only_threshold",
        F.coalesce("patrons", F.lit(0)).cast("bigint").alias("patrons"),
        F.coalesce("case_rows", F.lit(0)).cast("bigint").alias("case_rows"),
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        F.coalesce(F.col("case_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("case_amount"),
    )
