"""Approximate answers that stay cheap at scale: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, JobSettings
from payoutwatch.functions.columns import day_of
from payoutwatch.plans.inputs import Tables

# HyperLogLog++ relative standard deviation: about 1% error, well inside 5%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# At most 200 patrons can hold 0.5% of the rows each.  Tracking this many items keeps the
# sketch's counts within about 0.03% of all rows.
TOP_ITEMS = 200
TRACKED_ITEMS = 10_000
# Patrons with at least 1% of the rows must be reported and those under 0.5% must not.
REPORT_CUT = 0.0075


def approx_distinct_patrons_per_day(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimated distinct carded patrons per property and day (HyperLogLog++)."""
    current = Tables(spark, tables_dir).current_ledger("ptnid").where(F.col("lastmoddate").isNotNull())
    return current.groupBy("property", day_of("lastmoddate").alias("day")).agg(
        F.approx_count_distinct("ptnid", DISTINCT_RSD).cast("double").alias("patrons_estimate")
    )


def _payouts(tables: Tables) -> DataFrame:
    """Current rows of metric types, once for each metric that lists the type."""
    defs = tables.metricdefs.select("dttypid", "metric").distinct()
    return tables.current_ledger("debitamt").join(defs, "dttypid")


def approx_payout_quantiles(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimated median, 90th and 99th percentile payout per metric."""
    payouts = _payouts(Tables(spark, tables_dir)).where(F.col("debitamt").isNotNull())
    q = F.percentile_approx(F.col("debitamt").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return payouts.groupBy("metric").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "metric",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_patrons(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Patrons with the largest shares of payout rows, from a frequent-items sketch.

    Every patron with at least 1% of the rows is reported and none with under 0.5%.
    Rows without a patron number count in the total only.
    """
    tables = Tables(spark, tables_dir)
    payouts = tables.current_ledger("debitamt").join(tables.metricdefs.select("dttypid").distinct(), "dttypid", "left_semi")
    found = payouts.agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(ptnid, {TOP_ITEMS}, {TRACKED_ITEMS})").alias("top")
    )
    shares = found.select("total", F.explode("top").alias("top")).select(
        F.col("top.item").alias("ptnid"), (F.col("top.count") / F.col("total")).alias("share_estimate")
    )
    return shares.where(F.col("ptnid").isNotNull() & (F.col("share_estimate") >= REPORT_CUT))
