"""How patrons behave over time: bursts of small payouts, lasting rises, telling sequences."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, MONEY_TOTAL, JobSettings
from payoutwatch.functions.columns import breach_condition, date_lit, day_of, money_lit
from payoutwatch.plans.inputs import Tables
from payoutwatch.plans.rule import case_rows, open_job_run
from payoutwatch.session import materialize
from payoutwatch.sources.reference import metric_definitions

# A payout belongs to the session of the one before it if it comes at most this much later.
SESSION_GAP_HOURS = 6
# A cancelled credit pays back money fed in at most this long before it.
PLAY_HOURS = 24
# A rise counts from this score, which chance reaches in about 5% of steady series.
RISE_SCORE = 1.224


def _carded_payouts(tables: Tables, upto: str = "debitamt") -> DataFrame:
    """Current dated rows of patrons whose type belongs to a metric, each once."""
    types = tables.metricdefs.select("dttypid").distinct()
    return (
        tables.current_ledger(upto).where("ptnid IS NOT NULL AND lastmoddate IS NOT NULL")
        .join(types, "dttypid", "left_semi")
    )


def payout_sessions(payouts: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Each patron's payouts in sessions without a pause of more than ``gap_hours``.

    Payouts of one clock hour always belong together, so they are summed first, where they
    are read.  Spark's session windows then join at most 24 rows for each patron and day,
    however busy the patron is.
    """
    hours = payouts.groupBy("ptnid", day_of("lastmoddate").alias("day"), F.hour("lastmoddate").alias("hour")).agg(
        F.min("lastmoddate").alias("first"), F.max("lastmoddate").alias("last"), F.count(F.lit(1)).alias("payouts"),
        F.sum("debitamt").alias("amount"), F.max("debitamt").alias("largest"), F.collect_set("property").alias("properties"),
    )

    def seconds(ts: str) -> Column:
        return F.minute(ts) * 60 + F.extract(F.lit("SECOND"), F.col(ts))

    # A window reaches from an hour's first payout to the gap after its last; those that meet are joined.
    reach = F.make_interval(secs=seconds("last") - seconds("first") + gap_hours * 3600)
    return hours.groupBy(F.col("ptnid").alias("patron_id"), F.session_window("first", reach)).agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("payouts").alias("payouts"),
        F.sum("amount").cast(MONEY_TOTAL).alias("amount"), F.max("largest").alias("largest"),
        F.size(F.array_distinct(F.flatten(F.collect_list("properties")))).cast("long").alias("properties"),
    ).drop("session_window")


def structured_payout_sessions(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Bursts of payouts that each stay under the rule's floor but together reach it.

    ``over_limit`` tells whether the burst would breach the rule's limits.  A rule without
    a floor has no payouts under it.
    """
    tables = Tables(spark, tables_dir, settings.ledger_columns)
    rule = tables.rule(settings.rule_id)
    small = (F.col("debitamt") > 0) & (F.col("debitamt") < money_lit(rule.min_amount or 0))
    sessions = payout_sessions(_carded_payouts(tables, "checknum").where(small))
    over = breach_condition(
        F.col("payouts"), F.col("amount"), rule.min_count, rule.count_branch_amount, rule.amount_only_threshold
    )
    return sessions.where((F.col("payouts") >= (rule.min_count or 0)) & (F.col("amount") >= money_lit(rule.min_amount or 0))).withColumn(
        "over_limit", over
    )


def money_returned(rows: DataFrame, reach_hours: int = PLAY_HOURS) -> DataFrame:
    """Cancelled credits with ``money_in``, what their patron fed into the device for them.

    ``rows`` are ledger rows with ``is_cancelled``.  A credit takes the money fed in since the
    patron's previous one on that device, at most ``reach_hours`` (up to 24) before it.  Each
    day is looked at together with the one before, which hold all of that, so no task sorts
    more than two days of a patron at a device.
    """
    place = ["property", "devid", "ptnid", "seen_on"]
    day = day_of("lastmoddate")
    moves = rows.where(F.col("is_cancelled") | (F.col("creditamt") != 0)).select(
        "*", F.explode(F.array(day, F.date_add(day, 1))).alias("seen_on")
    )
    # Latest first, the least time so far is that of the next credit, at or after the row.
    from_now_on = Window.partitionBy(*place).orderBy(F.desc("lastmoddate")).rangeBetween(Window.unboundedPreceding, 0)
    moves = moves.withColumn("taken_at", F.min(F.when(F.col("is_cancelled"), F.col("lastmoddate"))).over(from_now_on))
    in_reach = F.col("lastmoddate") >= F.col("taken_at") - F.make_dt_interval(hours=F.lit(reach_hours))
    fed = F.sum(F.when(in_reach, F.col("creditamt"))).over(Window.partitionBy(*place, "taken_at"))
    return moves.withColumn("money_in", fed.cast(MONEY_TOTAL)).where(F.col("is_cancelled") & (F.col("seen_on") == day)).drop(
        "seen_on", "taken_at"
    )


def cancelled_credit_play(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How much of the money fed into a device came back as a cancelled credit.

    A share near 1 means that hardly anything was played, as when money is laundered.
    """
    tables = Tables(spark, tables_dir, settings.ledger_columns)
    cancelling = metric_definitions(tables.metricdefs, ("cancel_credit_redeemed",)).select("dttypid", F.lit(True).alias("cancels"))
    rows = tables.current_ledger("devid").dropna(subset=["transid", "ptnid", "devid", "lastmoddate"])
    rows = rows.join(cancelling.distinct(), "dttypid", "left").withColumn(
        "is_cancelled", F.coalesce(F.col("cancels") & (F.col("debitamt") > 0), F.lit(False))
    )
    return money_returned(rows).where("money_in > 0").select(
        "property", "transid", "ptnid", "devid", F.col("lastmoddate").alias("redeemed_at"), "money_in",
        F.col("debitamt").alias("amount"), (F.col("debitamt").cast("double") / F.col("money_in").cast("double")).alias("returned_share"),
    )


def lasting_rises(daily: DataFrame, first: dt.date, last: dt.date, least_score: float = RISE_SCORE) -> DataFrame:
    """The day from which each patron's daily totals rose for good, by cumulative sums.

    ``daily`` has ``patron_id``, ``day`` and ``amount`` for days with payouts, and every day
    from ``first`` to ``last`` counts, without payouts as 0.  The running sum
    of what exceeds the mean is least on the day before a lasting rise.  Between payouts it
    moves in a straight line, so only the ends of such stretches need a look.
    """
    n = (last - first).days + 1
    series = daily.select("patron_id", "amount", (F.datediff("day", date_lit(first)) + 1).alias("k"))
    patron = Window.partitionBy("patron_id")
    before = patron.orderBy("k")
    series = series.withColumns({
        "total": F.sum("amount").over(patron), "so_far": F.sum("amount").over(before),
        "until": F.coalesce(F.lead("k").over(before) - 1, F.lit(n)), "is_first": F.row_number().over(before) == 1,
    })

    def place(k: Column, paid: Column) -> Column:
        # n times the cumulative sum, in exact money.
        excess = paid.cast("decimal(26,2)") * n - F.col("total").cast("decimal(26,2)") * k
        return F.struct(excess.alias("excess"), k.alias("k"), paid.cast("decimal(26,2)").alias("paid"))

    nothing = F.lit(0)
    mean = F.col("total").cast("double") / n
    ends = F.array(place(F.col("k"), F.col("so_far")), place(F.col("until"), F.col("so_far")))
    start = F.array(place(F.lit(1), nothing), place(F.col("k") - 1, nothing))
    ends = F.when(F.col("is_first") & (F.col("k") > 1), F.concat(start, ends)).otherwise(ends)
    found = series.groupBy("patron_id", "total").agg(
        F.min(F.array_min(ends)).alias("low"),
        F.sum((F.col("amount") - mean) ** 2).alias("squares"), F.count(F.lit(1)).alias("days"),
        (F.min("amount") < F.max("amount")).alias("differ"), F.max(F.col("amount") != 0).alias("paid"),
    )
    k, paid = F.col("low.k"), F.col("low.paid").cast("double")
    spread = F.sqrt((F.col("squares") + (n - F.col("days")) * mean * mean) / n)
    varies = F.col("differ") | (F.col("paid") & (F.col("days") < n))
    return found.where(varies & (k < n)).select(
        "patron_id", F.date_add(date_lit(first), k).alias("changed_on"), (paid / k).alias("mean_before"),
        ((F.col("total").cast("double") - paid) / (n - k)).alias("mean_after"),
        (-F.col("low.excess").cast("double") / n / (spread * math.sqrt(n))).alias("score"),
    ).where(F.col("score") >= least_score)


def payout_change_points(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Patrons whose daily payouts rose for good, with the day and the means before and after."""
    payouts = _carded_payouts(Tables(spark, tables_dir, settings.ledger_columns))
    daily = materialize(payouts.groupBy(F.col("ptnid").alias("patron_id"), day_of("lastmoddate").alias("day")).agg(
        F.coalesce(F.sum("debitamt"), F.lit(0)).cast(MONEY_TOTAL).alias("amount")
    ))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    return lasting_rises(daily, first or dt.date.min, last or dt.date.min)


def turning_points(rows: DataFrame, *keys: str) -> DataFrame:
    """Few rows of each of the ``keys`` that hold the same orders of up to three types as all do.

    ``rows`` has ``dttypid`` and ``place``, by which rows are ordered.  A type's next row after
    another type first came up is its first with that many types before it.  So of rows that
    agree in type and in the number of types before them, the first and the last tell all.
    """
    before = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.withColumn("seen", F.size(F.collect_set("dttypid").over(before))).groupBy(*keys, "seen", "dttypid").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    return ends.select(*keys, "dttypid", F.explode(F.array_distinct(F.array("first", "last"))).alias("place"))


def _held_patterns(types: str) -> Column:
    """The orders of two or three types that a sequence holds, each once."""

    def after(sequence: Column, first: Column) -> Column:
        return F.slice(sequence, F.array_position(sequence, first).cast("int") + 1, F.size(sequence))

    def from_pair(one: Column, two: Column, rest: Column) -> Column:
        triples = F.transform(F.array_distinct(after(rest, two)), lambda three: F.array(one, two, three))
        return F.concat(F.array(F.array(one, two)), triples)

    def from_type(one: Column) -> Column:
        rest = after(F.col(types), one)
        return F.flatten(F.transform(F.array_distinct(rest), lambda two: from_pair(one, two, rest)))

    return F.flatten(F.transform(F.array_distinct(types), from_type))


def telling_patterns(rows: DataFrame, alerted: DataFrame, least_share: float = 0.2) -> DataFrame:
    """Orders of two or three types that more of the ``alerted`` patrons show than of the others.

    ``rows`` has ``ptnid``, ``dttypid`` and ``place``, the row's place in the patron's
    sequence; ``alerted`` has ``ptnid``.  Patterns are mined from the alerted patrons'
    sequences, then counted among the others.  Only turning points are put into sequences,
    which stay short, however busy the patron is.
    """
    everyone = materialize(turning_points(rows, "ptnid").groupBy("ptnid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "dttypid"))), lambda r: r.dttypid).alias("types")
    ))
    sequences = materialize(everyone.join(alerted, "ptnid", "left_semi").select(F.transform("types", lambda t: F.array(t)).alias("sequence")))
    alerted_count = sequences.count()
    others_count = everyone.count() - alerted_count
    # The miner rounds the share up to whole patrons, so it gets a little less; the exact test follows.
    miner = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=3)
    found = miner.findFrequentSequentialPatterns(sequences).where(F.size("sequence") >= 2).select(
        F.flatten("sequence").alias("types"), F.col("freq").alias("alerted")
    )
    others = everyone.join(alerted, "ptnid", "left_anti").select(F.explode(_held_patterns("types")).alias("types"))
    held = others.groupBy("types").agg(F.count(F.lit(1)).alias("others"))
    return (
        found.join(held, "types", "left").withColumn("others", F.coalesce("others", F.lit(0).cast("long")))
        .withColumn("alerted_share", F.col("alerted") / max(alerted_count, 1))
        .withColumn("others_share", F.col("others") / max(others_count, 1))
        .where((F.col("alerted_share") >= least_share) & (F.col("alerted") * max(others_count, 1) > F.col("others") * alerted_count))
        .select(F.array_join(F.col("types").cast("array<string>"), ">").alias("pattern"), "alerted", "others", "alerted_share", "others_share")
    )


def pre_alert_type_patterns(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Orders of transaction types more common before an alert than among other patrons.

    Sequences cover the 13 days before the review span.
    """
    run = open_job_run(spark, tables_dir, settings)
    alerted = materialize(case_rows(run).where("patron_id IS NOT NULL").select(F.col("patron_id").alias("ptnid")).distinct())
    last = run.window.review_start - dt.timedelta(days=1)
    first = last - dt.timedelta(days=run.params.review_span_days - 1)
    rows = run.tables.current_ledger("dttypid", settings.process_date).where(
        F.col("transid").isNotNull() & F.col("ptnid").isNotNull() & day_of("lastmoddate").between(date_lit(first), date_lit(last))
    )
    # Hour by hour first, so that the rows of a very busy patron are shared among tasks.
    hourly = turning_points(rows.select(
        "ptnid", day_of("lastmoddate").alias("day"), F.hour("lastmoddate").alias("hour"), "dttypid",
        F.struct("lastmoddate", "transid", "property").alias("place"),
    ), "ptnid", "day", "hour")
    return telling_patterns(hourly, alerted)
