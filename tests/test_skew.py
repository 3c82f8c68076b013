"""A patron holding most of the rows: the evidence join is split, and no rows are lost.

Thresholds are lowered so that small test data counts as skewed; broadcasts are off so
the joins are shuffled, as they would be at scale.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payoutwatch.functions.hashing import ordered_pieces
from payoutwatch.operators import cases
from test_rule_scenarios import PARAMS, WINDOW

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_patron_join_is_split_and_complete(spark):
    previous = {key: spark.conf.get(key, None) for key in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    try:
        # Made-up payouts: patron 1 holds 30,000 of 40,000 rows, all in one window.
        ids = spark.range(0, 40000)
        rows = ids.select(
            F.lit("S").alias("source"),
            F.lit("A").alias("property"),
            F.when(F.col("id") < 30000, F.lit(1)).otherwise(F.col("id") % 2000 + 2).cast("long").alias("patron_id"),
            F.col("id").alias("txn_id"),
            (F.lit(dt.datetime(2023, 6, 13, 12)) + F.make_interval(days=(F.col("id") % 7).cast("int")))
            .cast("timestamp_ntz")
            .alias("txn_ts"),
            F.lit("TICKET").alias("txn_type"),
            F.lit(Decimal("6000.00")).cast("decimal(14,2)").alias("amount"),
            F.lit(None).cast("string").alias("paper_ref"),
            F.lit(None).cast("string").alias("check_num"),
        )
        directory = spark.createDataFrame([(1, "One")], "patron_id bigint, customer_name string")
        result = cases.rule_case_transactions(rows, directory, PARAMS, WINDOW, stage=lambda df: df)
        collected = result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in plan
    assert len(collected) == 40000
    hot = [r for r in collected if r.patron_id == 1]
    assert len(hot) == 30000
    assert {(r.window_count, r.window_amount) for r in hot} == {(30000, Decimal("180000000.00"))}


def test_ids_of_one_patron_are_sorted_over_many_tasks(spark):
    texts = spark.range(40_000).selectExpr("IF(id % 9 = 0, id % 50, 7L) AS patron_id", "CAST(id * 7919 % 30011 AS string) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = ordered_pieces(texts, ["patron_id"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    busy = sorted((p.at, p.n, p.text) for p in pieces if p.patron_id == 7)
    tasks = {at >> 32 for at, _, _ in busy}
    assert len(tasks) >= 6 and sum(n for _, n, _ in busy) == texts.where("patron_id = 7").count()
    ids = sorted(r.text for r in texts.where("patron_id = 7").collect())
    assert "".join(text for _, _, text in busy) == "".join(ids)
