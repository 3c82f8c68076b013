"""Runs over many process dates at once: lookback backfill and cross-run case analyses.

A backfill must equal separate daily runs: each process date P sees only the files of
its own load window and resolves versions among them.  Rather than looping over dates on
the driver, one pass over the ledger works out for every version the dates whose run
reports it.  Only payouts above the floor are then copied to those dates, and the rule runs
once with ``process_date`` added to every key.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, LOAD_BUFFER_DAYS, METRIC_COLUMNS, RULE_METRICS, JobSettings, RuleParams
from payoutwatch.functions.columns import date_lit, day_of
from payoutwatch.functions.hashing import set_digests
from payoutwatch.operators import cases, metrics, versions
from payoutwatch.operators.rolling import amount_floor_filter, reaches_floor
from payoutwatch.plans.inputs import Tables
from payoutwatch.plans.rule import open_job_run, case_rows, store_cases
from payoutwatch.session import dataset_tag, work_path
from payoutwatch.sources.ledger import in_load_window
from payoutwatch.sources.reference import metric_definitions

SCOPE = ("process_date",)


def with_run_dates(ledger: DataFrame, params: RuleParams, first: dt.date, last: dt.date) -> DataFrame:
    """Each version with the process dates in [first, last] that report it, as ``_runs_from``
    to ``_runs_to``; versions that no run reports are dropped.

    P sees a row when its load date lies in [P - (L + 2), P] and its event in P's review
    span.  A newer version hides it from the runs that see both: from all up to a certain
    date if it was loaded no later, from all after a certain date if it was loaded later.
    What is left is one span of dates, so every row is shuffled once, not once for each run.
    """
    reach = params.load_days + LOAD_BUFFER_DAYS - 1
    oldest = date_lit(first - dt.timedelta(days=params.review_span_days)).cast("timestamp_ntz")
    loaded = in_load_window(ledger, first - dt.timedelta(days=reach), last).where(F.col("lastmoddate") >= oldest)
    hidden_until = F.array_max(F.filter("newer_loads", lambda newer: newer <= F.col("load_date")))
    hidden_from = F.array_min(F.filter("newer_loads", lambda newer: newer > F.col("load_date")))
    event_day = day_of("lastmoddate")
    return (
        versions.with_newer_loads(loaded)
        .withColumn(
            "_runs_from",
            F.greatest(
                "load_date", date_lit(first), F.date_add(event_day, 1), F.date_add(hidden_until, reach + 1)
            ),
        )
        .withColumn(
            "_runs_to",
            F.least(
                F.date_add("load_date", reach),
                date_lit(last),
                F.date_add(event_day, params.review_span_days),
                F.date_sub(hidden_from, 1),
            ),
        )
        .where("_runs_from <= _runs_to")
        .drop("newer_loads")
    )


def backfill_payouts(
    tables: Tables, params: RuleParams, first: dt.date, last: dt.date, ledger: DataFrame | None = None
) -> DataFrame:
    """Payouts above the floor of every run in [first, last], keyed by ``process_date``.

    ``ledger`` replaces the table's ledger, e.g. with the rows a stream has seen so far.
    """
    ledger = tables.ledger if ledger is None else ledger
    dated = with_run_dates(versions.details_of(ledger, reaches_floor("debitamt", params.min_amount)), params, first, last)
    defs = metric_definitions(tables.metricdefs, RULE_METRICS)
    rows = metrics.metric_rows(dated, defs, tables.types, ("_runs_from", "_runs_to"))
    return amount_floor_filter(rows, params.min_amount).select(
        *METRIC_COLUMNS, F.explode(F.sequence("_runs_from", "_runs_to")).alias("process_date")
    )


def backfill_case_rows(
    tables: Tables, params: RuleParams, first: dt.date, last: dt.date, ledger: DataFrame | None = None
) -> DataFrame:
    """Case rows of every run in [first, last], ``process_date`` first."""
    rows = backfill_payouts(tables, params, first, last, ledger)
    result = cases.rule_case_transactions(rows, tables.directory, params, None, SCOPE)
    return result.select("process_date", *[c for c in result.columns if c != "process_date"])


def lookback_backfill(
    spark: SparkSession,
    tables_dir: str,
    settings: JobSettings = DEFAULT_SETTINGS,
    store_path: str | None = None,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Re-run the rule for every process date in a range and store the cases as lookback.

    Each fingerprint is stored once, under the first process date that raised it, with
    lookback flag 1.  Dates are evaluated in steps of ``settings.backfill_step_days``, whose
    case rows and cases are written before the step is noted as done.  A backfill of the
    same range that was stopped goes on after its last finished step; one that was finished
    starts afresh.
    """
    first = first or settings.backfill_first
    last = last or settings.backfill_last
    run = open_job_run(spark, tables_dir, settings, last)
    store_path = store_path or work_path(spark, "lookback-store", dataset_tag(tables_dir))
    attempt, start = _open_attempt(spark, store_path, first, last)
    rows_path = f"{store_path}/lookback_rows/{attempt}"
    while start <= last:
        end = min(last, start + dt.timedelta(days=settings.backfill_step_days - 1))
        step_path = f"{rows_path}/{start}"
        backfill_case_rows(run.tables, run.params, start, end).write.mode("overwrite").parquet(step_path)
        store_cases(spark, run, spark.read.parquet(step_path), store_path, settings, is_lookback="1")
        done = spark.createDataFrame([(attempt, first, last, end)], ATTEMPT_SCHEMA)
        done.write.mode("append").parquet(f"{store_path}/lookback_progress")
        start = end + dt.timedelta(days=1)
    return spark.read.parquet(f"{rows_path}/*")


ATTEMPT_SCHEMA = "attempt string, first_date date, last_date date, done_to date"


def _open_attempt(spark: SparkSession, store_path: str, first: dt.date, last: dt.date) -> tuple[str, dt.date]:
    """The unfinished backfill of a range and its next date, or a new one."""
    try:
        progress = spark.read.schema(ATTEMPT_SCHEMA).parquet(f"{store_path}/lookback_progress")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return uuid.uuid4().hex, first
    same_range = (F.col("first_date") == date_lit(first)) & (F.col("last_date") == date_lit(last))
    reached = progress.where(same_range).groupBy("attempt").agg(F.max("done_to").alias("done_to"))
    stopped = reached.where(F.col("done_to") < date_lit(last)).first()
    return (stopped["attempt"], stopped["done_to"] + dt.timedelta(days=1)) if stopped else (uuid.uuid4().hex, first)


def case_hash_collisions(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fingerprints that stand for different transaction sets on different process dates.

    Each (fingerprint, date) set of (property, txn_id) is reduced to a SHA-256 digest of
    its sorted members, so sets are compared by digest without collecting them.
    """
    run = open_job_run(spark, tables_dir, settings)
    rows = backfill_case_rows(run.tables, run.params, settings.backfill_first, settings.backfill_last)
    members = rows.where(F.col("case_hash").isNotNull()).select(
        "case_hash",
        "process_date",
        F.concat(
            F.col("property"), F.lit("\u001f"), F.coalesce(F.col("txn_id").cast("string"), F.lit("\u001e"))
        ).alias("member"),
    )
    digests = set_digests(members, ["case_hash", "process_date"], "member")
    return (
        digests.groupBy("case_hash")
        .agg(
            F.countDistinct("digest").alias("sets"),
            F.min("process_date").alias("first_date"),
            F.max("process_date").alias("last_date"),
        )
        .where(F.col("sets") >= 2)
    )


def case_overlap_across_runs(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pairs of fingerprints raised on consecutive days that share transactions.

    Case rows are unique per (property, txn_id) within a run, so joining the two runs on
    that key pairs each shared transaction once; no pairs are formed within a case.
    """
    today = case_rows(open_job_run(spark, tables_dir, settings)).where(F.col("case_hash").isNotNull())
    yesterday = case_rows(
        open_job_run(spark, tables_dir, settings, settings.process_date - dt.timedelta(days=1))
    ).where(F.col("case_hash").isNotNull())
    old = yesterday.select(
        F.col("case_hash").alias("old_hash"), "property", F.col("txn_id").alias("_old_txn"), "patron_id"
    )
    new = today.select(F.col("case_hash").alias("new_hash"), F.col("property").alias("_p"), "txn_id")
    shared = (
        new.join(old, (new["_p"] == old["property"]) & new["txn_id"].eqNullSafe(old["_old_txn"]), "inner")
        .where(F.col("old_hash") != F.col("new_hash"))
        .groupBy("old_hash", "new_hash")
        .agg(F.min("patron_id").alias("patron_id"), F.count(F.lit(1)).alias("shared"))
    )
    new_sizes = today.groupBy(F.col("case_hash").alias("new_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    return shared.join(new_sizes, "new_hash").select(
        "old_hash", "new_hash", "patron_id", "shared", (F.col("_rows") - F.col("shared")).alias("only_new")
    )



def rule_run_summary(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per process date of the backfill range: what the rule raised and what was new.

    patrons, cases and case_rows count the date's carded patrons, fingerprints and rows;
    new_cases counts fingerprints no earlier date of the range raised; case_amount sums
    the rows' amounts.  Built on the backfill plan, so every date sees only its own
    load window.
    """
    run = open_job_run(spark, tables_dir, settings)
    rows = backfill_case_rows(run.tables, run.params, settings.backfill_first, settings.backfill_last)
    first_seen = (
        rows.where(F.col("case_hash").isNotNull())
        .groupBy("case_hash")
        .agg(F.min("process_date").alias("_first"))
    )
    flagged = rows.join(first_seen, "case_hash", "left")
    return flagged.groupBy("process_date").agg(
        F.countDistinct("patron_id").alias("patrons"),
        F.countDistinct("case_hash").alias("cases"),
        F.count(F.lit(1)).alias("case_rows"),
        F.countDistinct(F.when(F.col("_first") == F.col("process_date"), F.col("case_hash"))).alias("new_cases"),
        F.sum("amount").cast("decimal(24,2)").alias("case_amount"),
    )


def late_version_impact(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How versions loaded after a run restate its case rows.

    The run for the process date is evaluated twice: as it ran (its own load window) and
    with every file loaded since.  One row per (property, txn_id) whose case row was
    dropped, added, or changed in fingerprint, window count or window amount.  Both
    sides are case rows, unique per (property, txn_id), so the full outer join pairs
    each transaction at most once.
    """
    run = open_job_run(spark, tables_dir, settings)
    restated = dataclasses.replace(run, with_later_loads=True)
    before = case_rows(run).select(
        "property",
        F.col("txn_id").alias("_txn_b"),
        F.col("patron_id").alias("_patron_b"),
        F.col("case_hash").alias("case_hash_before"),
        F.col("window_count").alias("window_count_before"),
        F.col("window_amount").alias("window_amount_before"),
    ).withColumn("_in_b", F.lit(True))
    after = case_rows(restated).select(
        F.col("property").alias("_prop_a"),
        F.col("txn_id").alias("_txn_a"),
        F.col("patron_id").alias("_patron_a"),
        F.col("case_hash").alias("case_hash_after"),
        F.col("window_count").alias("window_count_after"),
        F.col("window_amount").alias("window_amount_after"),
    ).withColumn("_in_a", F.lit(True))
    joined = before.join(
        after, (before["property"] == after["_prop_a"]) & before["_txn_b"].eqNullSafe(after["_txn_a"]), "full_outer"
    )
    status = (
        F.when(F.col("_in_a").isNull(), "dropped")
        .when(F.col("_in_b").isNull(), "added")
        .when(
            ~F.col("case_hash_before").eqNullSafe(F.col("case_hash_after"))
            | (F.col("window_count_before") != F.col("window_count_after"))
            | (F.col("window_amount_before") != F.col("window_amount_after")),
            "changed",
        )
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            F.coalesce("property", "_prop_a").alias("property"),
            F.coalesce("_txn_b", "_txn_a").alias("txn_id"),
            F.coalesce("_patron_b", "_patron_a").alias("patron_id"),
            "status",
            "case_hash_before",
            "case_hash_after",
            "window_count_before",
            "window_count_after",
            "window_amount_before",
            "window_amount_after",
        )
    )
