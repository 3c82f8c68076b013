"""What a case reviewer needs beside the case rows: which cases replace which, and patron background."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, MONEY_TOTAL, JobSettings
from payoutwatch.functions.columns import day_of
from payoutwatch.plans.backfill import backfill_case_rows
from payoutwatch.plans.rule import case_rows, open_job_run
from payoutwatch.session import materialize
from payoutwatch.sources.directory import resolved_names


def replaced_cases(rows: DataFrame) -> DataFrame:
    """Cases whose transactions a later case of the same patron and source all has, and more.

    ``rows`` are case rows of several process dates.  A fingerprint covers all of its
    patron's transactions of the date, so dates are compared per patron.  Rows are joined on
    the transaction, which occurs on no more dates than two rolling windows span.
    """
    stored = (
        rows.where("case_hash IS NOT NULL")
        .groupBy("case_hash")
        .agg(F.min(F.struct("process_date", "patron_id", "source")).alias("first"))
        .select("case_hash", "first.*")
    )
    members = (
        rows.where("txn_id IS NOT NULL")
        .join(stored.select("patron_id", "process_date"), ["patron_id", "process_date"], "left_semi")
        .select("patron_id", "process_date", "property", "txn_id")
        .distinct()
    )
    sizes = members.groupBy("patron_id", "process_date").agg(F.count(F.lit(1)).alias("size"))
    later = members.withColumnRenamed("process_date", "replaced_on")
    grown = (
        members.join(later, ["patron_id", "property", "txn_id"])
        .where("replaced_on > process_date")
        .groupBy("patron_id", "process_date", "replaced_on")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(sizes.withColumnRenamed("size", "transactions"), ["patron_id", "process_date"])
        .join(sizes.withColumnRenamed("process_date", "replaced_on"), ["patron_id", "replaced_on"])
        .where("shared = transactions AND size > transactions")
    )
    newer = stored.select(
        F.col("case_hash").alias("replaced_by"), F.col("process_date").alias("replaced_on"), "patron_id", "source"
    )
    return (
        stored.join(grown, ["patron_id", "process_date"])
        .join(newer, ["patron_id", "source", "replaced_on"])
        .groupBy("case_hash", "patron_id", "source", "process_date", "transactions")
        .agg(F.min(F.struct("replaced_on", "replaced_by", "size")).alias("next"))
        .select(
            "case_hash",
            "patron_id",
            "source",
            "process_date",
            "next.replaced_by",
            "next.replaced_on",
            "transactions",
            (F.col("next.size") - F.col("transactions")).alias("added"),
        )
    )


def with_current_case(replaced: DataFrame, longest: int) -> DataFrame:
    """Add ``current_hash``, the end of each chain of at most ``longest`` replacements.

    Each pass follows a link twice as far as the one before.
    """
    reached = replaced.select("case_hash", F.col("replaced_by").alias("current_hash"))
    followed = 1
    while followed < longest:
        onward = reached.select(F.col("case_hash").alias("current_hash"), F.col("current_hash").alias("onward"))
        reached = materialize(
            reached.join(onward, "current_hash", "left").select(
                "case_hash", F.coalesce("onward", "current_hash").alias("current_hash")
            )
        )
        followed *= 2
    return replaced.join(reached, "case_hash")


def case_supersession(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Each case of a range of process dates that a later, grown case replaces."""
    run = open_job_run(spark, tables_dir, settings)
    first = first or settings.stream_first_process_date
    last = last or run.tables.ledger.agg(F.max("load_date")).first()[0] or first
    rows = backfill_case_rows(run.tables, run.params, first, last)
    narrow = materialize(rows.select("process_date", "patron_id", "source", "property", "txn_id", "case_hash"))
    return with_current_case(materialize(replaced_cases(narrow)), (last - first).days + 1)


def linked_patrons(tickets: DataFrame, alerted: DataFrame) -> DataFrame:
    """Per alerted patron, how many others share a ticket number with them, and how many of
    those are alerted too.  ``tickets`` holds (paperrefnum, ptnid) pairs."""
    pairs = tickets.where("ptnid IS NOT NULL AND paperrefnum <> ''").distinct()
    own = pairs.join(alerted.select(F.col("patron_id").alias("ptnid")), "ptnid", "left_semi")
    links = (
        own.withColumnRenamed("ptnid", "patron_id")
        .join(pairs, "paperrefnum")
        .where("ptnid <> patron_id")
        .select("patron_id", "ptnid")
        .distinct()
    )
    flagged = links.join(alerted.select(F.col("patron_id").alias("ptnid"), F.lit(1).alias("alerted")), "ptnid", "left")
    return flagged.groupBy("patron_id").agg(
        F.count(F.lit(1)).alias("linked_patrons"), F.count("alerted").alias("linked_alerted")
    )


def case_review_file(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    first_stored: dt.date | None = None,
) -> DataFrame:
    """One row of background per alerted patron of the process date.

    Gives the breaching window, the patron's whole ledger activity known on that date, how
    many cases earlier process dates raised, and patrons linked by shared ticket numbers.
    """
    run = open_job_run(spark, tables_dir, settings)
    alerted = materialize(
        case_rows(run)
        .groupBy("patron_id")
        .agg(*[F.min(c).alias(c) for c in ("window_end", "window_count", "window_amount")])
    )
    current = materialize(
        run.tables.current_ledger("paperrefnum", loaded_by=run.process_date).select(
            F.col("ptnid").alias("patron_id"), "property", "lastmoddate", "creditamt", "debitamt", "paperrefnum"
        )
    )
    activity = (
        current.join(alerted, "patron_id", "left_semi")
        .groupBy("patron_id")
        .agg(
            F.min("lastmoddate").alias("first_seen"),
            F.max("lastmoddate").alias("last_seen"),
            F.size(F.collect_set(day_of("lastmoddate"))).cast("bigint").alias("active_days"),
            F.size(F.collect_set("property")).cast("bigint").alias("properties"),
            F.coalesce(F.sum("creditamt"), F.lit(0)).cast(MONEY_TOTAL).alias("money_in"),
            F.coalesce(F.sum("debitamt"), F.lit(0)).cast(MONEY_TOTAL).alias("money_out"),
        )
    )
    first = first_stored or settings.stream_first_process_date
    earlier = (
        backfill_case_rows(run.tables, run.params, first, run.process_date - dt.timedelta(days=1))
        .groupBy("patron_id")
        .agg(F.countDistinct("case_hash").alias("earlier_cases"))
    )
    links = linked_patrons(current.select("paperrefnum", F.col("patron_id").alias("ptnid")), alerted)
    names = resolved_names(run.tables.directory)
    joined = alerted
    for part in (names, activity, earlier, links):
        joined = joined.join(part, "patron_id", "left")
    return joined.select(
        "patron_id",
        "customer_name",
        "window_end",
        "window_count",
        "window_amount",
        "first_seen",
        "last_seen",
        "active_days",
        "properties",
        "money_in",
        "money_out",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("earlier_cases", "linked_patrons", "linked_alerted")],
    )
