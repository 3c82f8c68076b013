"""Ticket passing: references redeemed under several patrons, the patron networks they
link, and how close patrons are to alerted ones in them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.config import DEFAULT_SETTINGS, MONEY_TOTAL, JobSettings
from payoutwatch.operators.components import connected_components
from payoutwatch.operators.ranking import closeness
from payoutwatch.plans.inputs import Tables
from payoutwatch.plans.rule import case_rows, open_job_run
from payoutwatch.session import materialize


def _referenced(tables: Tables, loaded_by: dt.date = dt.date.max) -> DataFrame:
    """Current carded rows carrying a non-empty ticket or jackpot reference."""
    return tables.current_ledger(loaded_by=loaded_by).where(
        F.col("ptnid").isNotNull() & F.col("paperrefnum").isNotNull() & (F.col("paperrefnum") != "")
    )


def shared_ticket_redemptions(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """References redeemed under two or more patron numbers."""
    return (
        _referenced(Tables(spark, tables_dir))
        .groupBy("paperrefnum")
        .agg(
            F.countDistinct("ptnid").alias("patrons"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("debitamt").cast(MONEY_TOTAL).alias("debit"),
            F.min("lastmoddate").alias("first_seen"),
            F.max("lastmoddate").alias("last_seen"),
        )
        .where(F.col("patrons") >= 2)
    )


def link_components(links: DataFrame) -> DataFrame:
    """Connected components of a bipartite (ref, ptnid) graph, as (ptnid, component_id).

    Every patron of a reference is linked to the reference's least patron number, so a
    widely shared reference costs one link for each patron and no pairs are formed.
    """
    least = links.groupBy("ref").agg(F.min("ptnid").alias("least"))
    components = connected_components(links.join(least, "ref").select("ptnid", "least"))
    return links.select("ptnid").distinct().join(components, F.col("ptnid") == F.col("node"), "left").select(
        "ptnid", F.coalesce("component_id", "ptnid").alias("component_id")
    )


def _shared_references(referenced: DataFrame) -> DataFrame:
    """Distinct (ref, ptnid) of references that several patrons have."""
    refs = referenced.select(F.col("paperrefnum").alias("ref"), "ptnid").distinct()
    shared = refs.groupBy("ref").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return materialize(refs.join(shared.select("ref"), "ref", "left_semi"))


def patron_ticket_link_components(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Patrons in networks of two or more linked by shared references."""
    links = _shared_references(_referenced(Tables(spark, tables_dir)))
    components = link_components(links)
    sizes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component_id").select("ptnid", "component_id", "component_size")


def patron_risk_ranking(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Alerted patrons and those tied to them by shared references, scored by closeness.

    Only networks with an alerted patron are ranked; no score can reach the others.
    """
    run = open_job_run(spark, tables_dir, settings)
    alerted = materialize(case_rows(run).where("patron_id IS NOT NULL").select(F.col("patron_id").alias("node")).distinct())
    links = _shared_references(_referenced(run.tables, settings.process_date))
    networks = link_components(links).withColumnRenamed("ptnid", "node")
    reached = networks.join(alerted, "node").select("component_id").distinct()
    members = networks.join(reached, "component_id", "left_semi").select("node")
    links = materialize(links.select(F.col("ptnid").alias("node"), F.col("ref").alias("via")).join(members, "node"))
    counts = links.groupBy("node").agg(F.count(F.lit(1)).alias("references"))
    return (
        closeness(links, alerted).join(alerted.withColumn("alerted", F.lit(True)), "node", "left").join(counts, "node", "left")
        .select(
            F.col("node").alias("patron_id"), "score", F.coalesce("alerted", F.lit(False)).alias("alerted"),
            F.coalesce("references", F.lit(0).cast("long")).alias("shared_references"),
        )
    )
