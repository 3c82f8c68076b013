"""The ledger's past: when each version was current, and each ticket from issue to redemption."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from payoutwatch.config import DEFAULT_SETTINGS, LEDGER_NAMES, JobSettings
from payoutwatch.functions.columns import date_lit, day_of
from payoutwatch.operators import versions
from payoutwatch.plans.inputs import Tables
from payoutwatch.session import dataset_tag, finished_tables, fresh_path, materialize, work_path
from payoutwatch.sources.reference import metric_definitions
from payoutwatch.sources.tables import read_table


def version_history(ledger: DataFrame) -> DataFrame:
    """Every version that was current on some date, with ``current_to``, its last such date.

    ``load_date`` is the first.  A version that arrived with or after a newer one was never
    current and is left out, as are rows without a transid.
    """
    replaced = F.array_min("newer_loads")
    return (
        versions.with_newer_loads(ledger.where(F.col("transid").isNotNull()))
        .where(replaced.isNull() | (replaced > F.col("load_date")))
        .select(*LEDGER_NAMES, F.date_sub(replaced, 1).alias("current_to"))
    )


def ledger_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The ledger as it stood on a past load date."""
    shown = (F.col("load_date") <= date_lit(day)) & (F.col("current_to").isNull() | (F.col("current_to") >= date_lit(day)))
    return history.where(shown).select(*LEDGER_NAMES)


def ledger_version_history(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS, target_path: str | None = None
) -> DataFrame:
    """Write the version history as a new table, by load date, and return it."""
    target = target_path or fresh_path(spark, "ledger-history")
    history = version_history(Tables(spark, tables_dir).ledger)
    history.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(target)
    return spark.read.parquet(target).select(*history.columns)


# Later than any event, so that the smallest distance to it marks the latest event.
_END_OF_TIME = dt.datetime(9999, 1, 1)
_SIDE = ("property", "transid", "ptnid", "lastmoddate", "debitamt")


def match_issues(issues: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Redemptions with ``issue``, the latest issue of their ticket at or before them, or NULL.

    An issue of the redemption's own day is found by a running minimum within (ticket, day);
    failing that, the best issue of each earlier day is carried over the ticket's days.  No
    task thus sorts more than one day of a ticket number that very many rows share.
    """
    # The smallest struct is the latest issue; ties go to the smallest transid, then property.
    age = F.lit(_END_OF_TIME).cast("timestamp_ntz") - F.col("lastmoddate")
    issue = F.struct(age.alias("age"), "transid", "property", "ptnid", "lastmoddate", "debitamt")
    events = issues.withColumn("issue", issue).unionByName(
        redemptions.withColumn("redeemed", F.lit(True)), allowMissingColumns=True
    ).withColumn("day", day_of("lastmoddate"))
    same_day = Window.partitionBy("paperrefnum", "day").orderBy("lastmoddate")
    matched = events.withColumn("issue", F.min("issue").over(same_day)).where("redeemed")
    earlier = Window.partitionBy("paperrefnum").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("paperrefnum", "day")
        .agg(F.min("issue").alias("best"))
        .select("paperrefnum", "day", F.min("best").over(earlier).alias("carried"))
        .where("carried IS NOT NULL")
    )
    return (
        matched.join(carried, ["paperrefnum", "day"], "left")
        .withColumn("issue", F.coalesce("issue", "carried"))
        .drop("carried", "redeemed", "day")
    )


def ticket_lifecycle(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each redeemed ticket with its issue, and issues not redeemed yet.

    Shows tickets cashed by another patron than the one they were issued to, redemptions
    without an issue and tickets still outstanding.
    """
    tables = Tables(spark, tables_dir)
    issue_types = tables.types.where(F.upper(F.trim("dttypname")) == "TICKET OUT").select(
        "dttypid", F.lit(True).alias("is_issue")
    )
    redemption_types = metric_definitions(tables.metricdefs, ("tito_redeemed",)).select(
        "dttypid", F.lit(True).alias("is_redemption")
    )
    roles = issue_types.join(redemption_types, "dttypid", "full_outer")
    tickets = materialize(
        tables.current_ledger("paperrefnum")
        .where("transid IS NOT NULL AND lastmoddate IS NOT NULL AND paperrefnum <> ''")
        .join(roles, "dttypid")
        .select("paperrefnum", *_SIDE, "is_issue", "is_redemption")
    )
    issues = tickets.where("is_issue").select("paperrefnum", *_SIDE)
    redemptions = match_issues(issues, tickets.where("is_redemption").select("paperrefnum", *_SIDE))
    used = redemptions.select(F.col("issue.property"), F.col("issue.transid"))
    outstanding = issues.join(used, ["property", "transid"], "left_anti").select(
        "paperrefnum", F.struct(*_SIDE).alias("issue"), F.lit(None).cast(redemptions.select(F.struct(*_SIDE)).schema[0].dataType).alias("redemption")
    )
    paired = redemptions.select(
        "paperrefnum",
        F.when(F.col("issue").isNotNull(), F.struct(*[F.col(f"issue.{c}") for c in _SIDE])).alias("issue"),
        F.struct(*_SIDE).alias("redemption"),
    ).unionByName(outstanding)
    status = F.when(F.col("issue").isNull(), "no issue").when(F.col("redemption").isNull(), "outstanding")
    return paired.select(
        "paperrefnum",
        status.otherwise("redeemed").alias("status"),
        F.col("issue.property").alias("issue_property"),
        F.col("issue.transid").alias("issue_transid"),
        F.col("issue.ptnid").alias("issue_ptnid"),
        F.col("issue.lastmoddate").alias("issued_at"),
        F.col("issue.debitamt").alias("issue_amount"),
        F.col("redemption.property").alias("redemption_property"),
        F.col("redemption.transid").alias("redemption_transid"),
        F.col("redemption.ptnid").alias("redemption_ptnid"),
        F.col("redemption.lastmoddate").alias("redeemed_at"),
        F.col("redemption.debitamt").alias("redemption_amount"),
        F.coalesce(F.col("issue.ptnid") != F.col("redemption.ptnid"), F.lit(False)).alias("other_patron"),
    )


def write_patron_history(current: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Write current ledger rows so that one patron's can be read without the others'.

    Rows are sorted by patron over all files, so a busy patron fills files of their own.
    The least and greatest number of each row group tell readers which ones to skip, and
    Bloom filters settle numbers that lie between but don't occur.
    """
    (
        current.where("ptnid IS NOT NULL").repartitionByRange("ptnid", "lastmoddate", "transid")
        .sortWithinPartitions("ptnid", "lastmoddate")
        .write.option("parquet.bloom.filter.enabled#ptnid", "true").option("parquet.block.size", row_group_bytes)
        .parquet(path)
    )


def read_patron_history(spark: SparkSession, path: str, patron_id: int) -> DataFrame:
    """One patron's rows; an unknown number gives none."""
    return spark.read.parquet(path).where(F.col("ptnid") == patron_id)


def patron_history_lookup(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A patron's whole current ledger history.

    The first lookup writes the current ledger sorted by patron; later ones, of any patron,
    only read it.  It is written anew once a ledger file was added or changed.
    """
    source = read_table(spark, tables_dir, "devtrans")
    files = source.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    root = work_path(spark, "patron-history", dataset_tag(tables_dir), f"{state or 0}")
    written = finished_tables(spark, root)
    if not written:
        # A write that was stopped leaves a folder that no lookup takes for a finished one.
        written = [f"{root}/{uuid.uuid4().hex}"]
        write_patron_history(Tables(spark, tables_dir, settings.ledger_columns).current_ledger(), written[0])
    return read_patron_history(spark, written[0], settings.looked_up_patron)
