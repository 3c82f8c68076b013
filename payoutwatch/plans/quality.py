"""Data-quality checks on the ledger, the type lookup and the patron directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, LEDGER_NAMES, LOAD_BUFFER_DAYS, MONEY_TOTAL, JobSettings
from payoutwatch.functions.columns import date_lit, day_of, normalised_text, preference_order
from payoutwatch.operators.versions import KEY
from payoutwatch.plans.inputs import Tables
from payoutwatch.sources.ledger import quarantine_reasons
from payoutwatch.sources.tables import read_table


def ledger_quarantine_rows(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Failing rows per load date, property and reason (a row may fail for two reasons)."""
    ledger = Tables(spark, tables_dir).ledger
    failing = ledger.where(F.col("transid").isNull() | F.col("lastmoddate").isNull())
    return (
        failing.select("load_date", "property", F.explode(quarantine_reasons()).alias("reason"))
        .groupBy("load_date", "property", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_ledger_rows(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Row contents delivered two or more times (all twelve columns equal, NULL = NULL)."""
    ledger = Tables(spark, tables_dir).ledger.where(F.col("transid").isNotNull())
    return (
        ledger.groupBy(*LEDGER_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("property", "transid", "lastmoddate", "load_date", "copies")
    )


def version_change_audit(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions whose amount, patron or cheque number changed between first and last version."""
    versions = (
        Tables(spark, tables_dir)
        .ledger.where(F.col("transid").isNotNull() & F.col("lastmoddate").isNotNull())
        .distinct()
    )
    rest = [c for c in LEDGER_NAMES if c not in (*KEY, "lastmoddate", "load_date")]
    by_key = Window.partitionBy(*KEY)
    oldest = by_key.orderBy(
        *preference_order([F.col("lastmoddate").asc(), F.col("load_date").desc_nulls_last()], rest)
    )
    newest = by_key.orderBy(
        *preference_order([F.col("lastmoddate").desc(), F.col("load_date").desc_nulls_last()], rest)
    )
    ranked = (
        versions.withColumn("_first", F.row_number().over(oldest))
        .withColumn("_last", F.row_number().over(newest))
        .withColumn("_versions", F.size(F.collect_set("lastmoddate").over(by_key)))
    )
    first = ranked.where("_first = 1").select(
        *KEY,
        F.col("_versions").cast("bigint").alias("versions"),
        F.col("lastmoddate").alias("first_modified"),
        F.col("debitamt").alias("first_debitamt"),
        F.col("checknum").alias("first_checknum"),
        F.col("ptnid").alias("_first_ptnid"),
    )
    last = ranked.where("_last = 1").select(
        *KEY,
        F.col("lastmoddate").alias("last_modified"),
        F.col("debitamt").alias("last_debitamt"),
        F.col("checknum").alias("last_checknum"),
        F.col("ptnid").alias("_last_ptnid"),
    )
    changed = (
        ~F.col("first_debitamt").eqNullSafe(F.col("last_debitamt"))
        | ~F.col("_first_ptnid").eqNullSafe(F.col("_last_ptnid"))
        | ~F.col("first_checknum").eqNullSafe(F.col("last_checknum"))
    )
    return (
        first.join(last, list(KEY))
        .where((F.col("versions") >= 2) & changed)
        .select(
            *KEY,
            "versions",
            "first_modified",
            "last_modified",
            "first_debitamt",
            "last_debitamt",
            "first_checknum",
            "last_checknum",
        )
    )


def late_arrival_report(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows per property and days between event and load, and those beyond the load buffer."""
    ledger = Tables(spark, tables_dir).ledger.where(F.col("lastmoddate").isNotNull())
    lag = F.datediff("load_date", day_of("lastmoddate"))
    return (
        ledger.groupBy("property", lag.alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("debitamt").cast(MONEY_TOTAL).alias("debit"),
        )
        .withColumn(
            "beyond_buffer",
            F.when(F.col("lag_days") > LOAD_BUFFER_DAYS, F.col("rows")).otherwise(F.lit(0)).cast("bigint"),
        )
    )


def unknown_type_rows(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current ledger rows whose type id is NULL or missing from the type lookup."""
    tables = Tables(spark, tables_dir)
    known = tables.types.select("dttypid")
    unknown = tables.current_ledger("debitamt").join(known, "dttypid", "left_anti")
    return unknown.groupBy("dttypid", "property").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("debitamt").cast(MONEY_TOTAL).alias("debit"),
        F.min("lastmoddate").alias("first_seen"),
        F.max("lastmoddate").alias("last_seen"),
    )


def orphan_patron_rows(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Carded activity whose patron number the directory does not list."""
    tables = Tables(spark, tables_dir)
    listed = tables.patrons.select(F.col("customernumber").alias("ptnid")).distinct()
    payout_types = tables.metricdefs.select("dttypid").distinct().withColumn("_payout", F.lit(1))
    orphans = (
        tables.current_ledger("debitamt")
        .where(F.col("ptnid").isNotNull())
        .join(listed, "ptnid", "left_anti")
        .join(payout_types, "dttypid", "left")
    )
    return orphans.groupBy("ptnid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_payout").alias("payout_rows"),
        F.sum("debitamt").cast(MONEY_TOTAL).alias("debit"),
        F.countDistinct("property").alias("properties"),
    )


def directory_name_conflicts(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Patron numbers listed more than once, with the name a case uses."""
    patrons = Tables(spark, tables_dir).patrons
    return (
        patrons.groupBy("customernumber")
        .agg(
            F.count(F.lit(1)).alias("_listed"),
            (
                F.countDistinct("customername")
                + F.max(F.when(F.col("customername").isNull(), 1).otherwise(0))
            ).cast("bigint").alias("names"),
            F.min("customername").alias("chosen_name"),
            (F.countDistinct(normalised_text("customername")) <= 1).alias("differs_only_in_format"),
        )
        .where(F.col("_listed") >= 2)
        .drop("_listed")
    )


def type_name_changes(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Types whose name changed between versions, and whether only case or spacing changed."""
    types = read_table(spark, tables_dir, "devtranstype")
    summary = types.groupBy("dttypid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("dttypname", "lastmoddate").alias("oldest_name"),
        F.max_by("dttypname", "lastmoddate").alias("current_name"),
    )
    return (
        summary.where(F.col("versions") >= 2)
        .withColumn("renamed", ~F.col("oldest_name").eqNullSafe(F.col("current_name")))
        .withColumn(
            "format_only",
            normalised_text("oldest_name", upper=True).eqNullSafe(normalised_text("current_name", upper=True)),
        )
        .select("dttypid", "versions", "oldest_name", "current_name", "renamed", "format_only")
    )


def load_completeness(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every (property, load date) from the first to the last load date, with row counts.

    The two ends of the date range are one aggregate row brought to the driver; the grid
    is each property's row expanded over that range, so no cross join is planned.
    """
    ledger = Tables(spark, tables_dir).ledger
    bounds = ledger.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi")).first()
    counts = ledger.groupBy("property", "load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(day_of("lastmoddate") == F.col("load_date"), 1)).alias("events_same_day"),
    )
    if bounds is None or bounds["lo"] is None:
        return counts.select(
            "property", "load_date", "rows", (F.col("rows") > 0).alias("present"), "events_same_day"
        )
    grid = ledger.select("property").distinct().select(
        "property", F.explode(F.sequence(date_lit(bounds["lo"]), date_lit(bounds["hi"]))).alias("load_date")
    )
    return grid.join(counts, ["property", "load_date"], "left").select(
        "property",
        "load_date",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("rows", F.lit(0)) > 0).alias("present"),
        F.coalesce("events_same_day", F.lit(0)).cast("bigint").alias("events_same_day"),
    )
