"""Reports around the rule: alert branches, dropped patrons, daily payouts, top patrons.

All are aggregates that Spark combines map-side before the shuffle, so a patron or a
property holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, MONEY_TOTAL, RULE_METRICS, JobSettings
from payoutwatch.functions.columns import breach_condition, date_lit, day_of, money_lit
from payoutwatch.operators import rolling
from payoutwatch.plans.inputs import Tables
from payoutwatch.plans.rule import latest_windows, qualifying_payouts, open_job_run
from payoutwatch.sources.directory import resolved_names
from payoutwatch.sources.reference import metric_definitions


def alert_branch_breakdown(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Carded patrons by the branch their latest breaching window meets, or too old."""
    run = open_job_run(spark, tables_dir, settings)
    p = run.params
    count_branch = (F.col("window_count") >= p.min_count) & (
        F.col("window_amount") > money_lit(p.count_branch_amount)
    )
    amount_branch = F.col("window_amount") >= money_lit(p.amount_only_threshold)
    branch = (
        F.when(F.col("window_end") < date_lit(run.window.recency_floor), "too_old")
        .when(count_branch & amount_branch, "both")
        .when(count_branch, "count_only")
        .when(amount_branch, "amount_only")
    )
    return (
        latest_windows(run)
        .where(F.col("patron_id").isNotNull())
        .withColumn("branch", branch)
        .groupBy("branch")
        .agg(
            F.count(F.lit(1)).alias("patrons"),
            F.sum("window_amount").cast(MONEY_TOTAL).alias("window_amount"),
        )
    )


def recency_dropped_patrons(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Patrons whose latest breach in the review span ends too early to be reported."""
    run = open_job_run(spark, tables_dir, settings)
    dropped = latest_windows(run).where(
        F.col("patron_id").isNotNull() & (F.col("window_end") < date_lit(run.window.recency_floor))
    )
    names = resolved_names(run.tables.directory.join(dropped.select("patron_id"), "patron_id", "left_semi"))
    return dropped.join(names, "patron_id", "left")


def _current_payouts(tables: Tables) -> DataFrame:
    """Current versions of every transaction whose type is a rule metric, with the metric."""
    defs = metric_definitions(tables.metricdefs, RULE_METRICS).select("dttypid", "metric")
    types = tables.types.select("dttypid")
    return tables.current_ledger("debitamt").join(defs, "dttypid").join(types, "dttypid")


def patron_daily_payouts(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per patron and day, count and total of qualifying payouts over the whole ledger."""
    run = open_job_run(spark, tables_dir, settings)
    payouts = _current_payouts(run.tables).where(
        F.col("lastmoddate").isNotNull() & (F.col("debitamt") >= money_lit(run.params.min_amount))
    )
    return (
        payouts.groupBy(F.col("ptnid").alias("patron_id"), day_of("lastmoddate").alias("day"))
        .agg(
            F.count("transid").alias("payouts"),
            F.sum("debitamt").cast(MONEY_TOTAL).alias("amount"),
            F.countDistinct("metric").alias("metrics"),
        )
    )


def property_daily_payout_summary(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per property, day and metric: rows, total, distinct patrons, uncarded rows, largest."""
    tables = Tables(spark, tables_dir)
    defs = tables.metricdefs.select("dttypid", "metric").distinct()
    payouts = tables.current_ledger("debitamt").where(F.col("lastmoddate").isNotNull()).join(defs, "dttypid")
    return summarize_property_days(payouts)


def summarize_property_days(payouts: DataFrame) -> DataFrame:
    return payouts.groupBy("property", day_of("lastmoddate").alias("day"), "metric").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("debitamt").cast(MONEY_TOTAL).alias("amount"),
        F.countDistinct("ptnid").alias("patrons"),
        F.count(F.when(F.col("ptnid").isNull(), 1)).alias("uncarded"),
        F.max("debitamt").alias("max_amount"),
    )


def top_patrons_by_payout(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The carded patrons with the largest qualifying totals over the review span.

    The top-k is taken with a global ordered limit, which keeps k rows per task and
    merges them; ranks are numbered over those k rows only.
    """
    run = open_job_run(spark, tables_dir, settings)
    floor = rolling.amount_floor_filter(run.metric_rows(), run.params.min_amount)
    totals = (
        floor.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id")
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("total"), F.count(F.lit(1)).alias("payouts"))
    )
    top = totals.orderBy(F.col("total").desc(), F.col("patron_id").asc()).limit(settings.top_patrons)
    names = resolved_names(run.tables.directory.join(top.select("patron_id"), "patron_id", "left_semi"))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("patron_id").asc()))
    )
    return ranked.join(names, "patron_id", "left").select("rank", "patron_id", "total", "payouts", "customer_name")


def patron_daily_window_spine(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every patron's rolling count and total for each of the run's reported end days.

    Day totals are pushed forward to the end days their window covers (at most N + 1 of
    them) and summed; a spine of the patrons times the end days fills the days without
    payouts with zeros.  No range join is needed.
    """
    run = open_job_run(spark, tables_dir, settings)
    n = run.params.preceding_days
    first_end, last_end = run.window.recency_floor, run.window.review_end
    qualifying = qualifying_payouts(run).where(F.col("patron_id").isNotNull())
    daily = rolling.daily_totals(qualifying)
    reach = F.sequence(
        F.greatest(F.col("window_end"), date_lit(first_end)),
        F.least(F.date_add("window_end", n), date_lit(last_end)),
    )
    covered = (
        daily.where(F.col("window_end") <= date_lit(last_end))
        .where(F.date_add("window_end", n) >= date_lit(first_end))
        .select("patron_id", F.explode(reach).alias("end_day"), "day_count", "day_amount")
        .groupBy("patron_id", "end_day")
        .agg(F.sum("day_count").alias("window_count"), F.sum("day_amount").alias("window_amount"))
    )
    spine = (
        qualifying.select("patron_id")
        .distinct()
        .select("patron_id", F.explode(F.sequence(date_lit(first_end), date_lit(last_end))).alias("end_day"))
    )
    filled = spine.join(covered, ["patron_id", "end_day"], "left").select(
        "patron_id",
        F.col("end_day").alias("window_end"),
        F.coalesce("window_count", F.lit(0)).cast("bigint").alias("window_count"),
        F.coalesce("window_amount", F.lit(0)).cast(MONEY_TOTAL).alias("window_amount"),
    )
    p = run.params
    return filled.withColumn(
        "breach",
        breach_condition(
            F.col("window_count"), F.col("window_amount"), p.min_count, p.count_branch_amount, p.amount_only_threshold
        ),
    )


def uncarded_payouts(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying payouts without a patron number, per property and day."""
    tables = Tables(spark, tables_dir)
    params = tables.rule(settings.rule_id)
    defs = tables.metricdefs.select("dttypid").distinct()
    rows = (
        tables.current_ledger("devid")
        .where(
            F.col("ptnid").isNull()
            & F.col("lastmoddate").isNotNull()
            & (F.col("debitamt") >= money_lit(params.min_amount))
        )
        .join(defs, "dttypid")
    )
    return rows.groupBy("property", day_of("lastmoddate").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("debitamt").cast(MONEY_TOTAL).alias("amount"),
        F.max("debitamt").alias("largest"),
        F.countDistinct("devid").alias("devices"),
    )

