"""People behind several patron numbers, found by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, MONEY_TOTAL, JobSettings, RuleParams
from payoutwatch.functions.columns import day_of
from payoutwatch.operators.alerts import is_breach
from payoutwatch.operators.names import matching_names
from payoutwatch.operators.rolling import amount_floor_filter
from payoutwatch.plans.inputs import Tables
from payoutwatch.session import materialize
from payoutwatch.sources.reference import metric_definitions


def patron_identity_matches(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pairs of patron numbers whose names agree but for two edits, case, accents and word order."""
    return matching_names(Tables(spark, tables_dir).directory)


def split_alerts(daily: DataFrame, pairs: DataFrame, rule: RuleParams) -> DataFrame:
    """Windows in which matching patron numbers breach the rule together, but none alone.

    ``daily`` has each patron's ``payouts`` and ``amount`` by ``day``; ``pairs`` has
    ``patron_id`` and ``other_id``, each pair once.  A number's group is itself and the
    numbers it is paired with; pairs of pairs don't count.  Each number's own windows are
    summed once, at most N + 1 rows for a day with payouts, before groups are put together.
    """
    both = pairs.select("patron_id", "other_id").union(pairs.select("other_id", "patron_id"))
    paired = both.select("patron_id").distinct()
    groups = both.union(paired.select("patron_id", "patron_id"))
    daily = materialize(daily.join(paired, "patron_id", "left_semi"))
    windows = F.sequence("day", F.date_add("day", rule.preceding_days))
    own = daily.select(F.col("patron_id").alias("other_id"), F.explode(windows).alias("window_end"), "payouts", "amount")
    own = own.groupBy("other_id", "window_end").agg(
        F.sum("payouts").alias("window_count"), F.sum("amount").cast(MONEY_TOTAL).alias("window_amount")
    ).withColumn("alone", is_breach(rule))
    ends = daily.select("patron_id", F.col("day").alias("window_end"))
    together = ends.join(groups, "patron_id").join(own, ["other_id", "window_end"]).groupBy("patron_id", "window_end").agg(
        F.count(F.lit(1)).alias("patrons"), F.sum("window_count").alias("window_count"),
        F.sum("window_amount").cast(MONEY_TOTAL).alias("window_amount"), F.bool_or("alone").alias("alone"),
    )
    return together.where(~F.col("alone") & is_breach(rule)).drop("alone")


def split_identity_alerts(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """People who stay below the rule's limits by using several patron numbers.

    Looks at the whole current ledger, for numbers held under matching names.
    """
    tables = Tables(spark, tables_dir, settings.ledger_columns)
    rule = tables.rule(settings.rule_id)
    current = tables.current_ledger("debitamt").where("ptnid IS NOT NULL AND lastmoddate IS NOT NULL")
    payouts = (
        amount_floor_filter(current.withColumnRenamed("debitamt", "amount"), rule.min_amount)
        .join(metric_definitions(tables.metricdefs, settings.metrics), "dttypid").join(tables.types, "dttypid", "left_semi")
    )
    daily = payouts.groupBy(F.col("ptnid").alias("patron_id"), day_of("lastmoddate").alias("day")).agg(
        F.count("transid").alias("payouts"), F.sum("amount").alias("amount")
    )
    return split_alerts(daily, materialize(matching_names(tables.directory)), rule)
