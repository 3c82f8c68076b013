"""Jobs without a single SQL statement of their result: sketches against exact counts,
the store and ingest against reruns, the backfill against separate daily runs, and
the physical plans against what must not appear in them."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows
from payoutwatch.config import DEFAULT_SETTINGS
from payoutwatch.operators import store
from payoutwatch.plans import approx, backfill, network, reports_sql, rule
from payoutwatch.plans.inputs import Tables
from payoutwatch.sources.ledger import read_quarantine


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_approx_distinct_patrons_within_tolerance(spark, odd):
    estimates = {(r.property, r.day): r.patrons_estimate for r in approx.approx_distinct_patrons_per_day(spark, odd).collect()}
    sql = f"""WITH {reports_sql._CURRENT_ALL}
    SELECT property, CAST(lastmoddate AS DATE) AS day, count(DISTINCT ptnid) FROM current_all
    WHERE lastmoddate IS NOT NULL GROUP BY 1, 2"""
    _, exact = duckdb_rows(odd, sql)
    assert len(exact) == len(estimates)
    for prop, day, count in exact:
        estimate = estimates[(prop, day)]
        assert abs(estimate - count) <= (2 if count < 40 else 0.05 * count)


def test_approx_quantiles_within_rank_tolerance(spark, odd):
    rows = {r.metric: r for r in approx.approx_payout_quantiles(spark, odd).collect()}
    sql = f"""WITH {reports_sql._CURRENT_ALL}
    SELECT m.metric, CAST(c.debitamt AS DOUBLE) FROM current_all c
    JOIN (SELECT DISTINCT metric, dttypid FROM metricdefs) m ON c.dttypid = m.dttypid
    WHERE c.debitamt IS NOT NULL"""
    _, values = duckdb_rows(odd, sql)
    by_metric: dict[str, list[float]] = {}
    for metric, value in values:
        by_metric.setdefault(metric, []).append(value)
    assert set(by_metric) == set(rows)
    for metric, amounts in by_metric.items():
        amounts.sort()
        n = len(amounts)
        assert rows[metric].rows == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            estimate = getattr(rows[metric], column)
            ranks = [i + 1 for i, v in enumerate(amounts) if v == estimate]
            assert ranks, f"{metric} {column} is not a value of the metric"
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_approx_top_patrons_reports_heavy_hitters(spark, odd):
    reported = {r.ptnid: r.share_estimate for r in approx.approx_top_patrons(spark, odd).collect()}
    sql = f"""WITH {reports_sql._CURRENT_ALL}
    SELECT ptnid FROM current_all WHERE dttypid IN (SELECT dttypid FROM metricdefs)"""
    _, rows = duckdb_rows(odd, sql)
    total = len(rows)
    counts = Counter(r[0] for r in rows if r[0] is not None)
    for patron, count in counts.items():
        share = count / total
        if share >= 0.01:
            assert patron in reported
        if share < 0.005:
            assert patron not in reported
        if patron in reported:
            assert abs(reported[patron] - share) <= 0.001


def test_ledger_ingest_is_repeatable(spark, odd, tmp_path):
    target = str(tmp_path / "ledger")
    first = rule.ledger_file_ingest(spark, odd, target_path=target).count()
    again = rule.ledger_file_ingest(spark, odd, target_path=target).count()
    quarantine = read_quarantine(spark, target)
    quarantined = quarantine.count()
    total = Tables(spark, odd).ledger.count()
    assert first == again
    assert first + quarantined == total
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"null transid", "null lastmoddate"}


def test_repaired_delivery_replaces_valid_and_quarantined_rows(spark, tmp_path):
    # Made-up deliveries: the second repairs the first one's row without an id.
    from payoutwatch.streaming.ledger_stream import LEDGER_SCHEMA

    def deliver(*transids):
        rows = [
            (i, 1, 2, None, None, None, None, None, None, dt.datetime(2025, 4, 1), "P1", dt.date(2025, 4, 2))
            for i in transids
        ]
        folder = tmp_path / f"delivery-{transids[-1]}"
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.parquet(str(folder / "devtrans.parquet"))
        return rule.ledger_file_ingest(spark, str(folder), target_path=str(tmp_path / "target")).count()

    assert deliver(1, None) == 1
    assert deliver(1, 2) == 2
    assert read_quarantine(spark, str(tmp_path / "target")).count() == 0


def test_long_chain_of_shared_references_is_one_network(spark):
    links = [(f"r{i}", p) for i in range(250) for p in (1000 - i, 999 - i)]
    rows = network.link_components(spark.createDataFrame(links, "ref string, ptnid long")).collect()
    assert {r.component_id for r in rows} == {750} and len(rows) == 251


def test_case_store_append_and_rerun(spark, odd, tmp_path):
    path = str(tmp_path / "store")
    added = rule.case_store_append(spark, odd, store_path=path)
    today = rule.case_rows(rule.open_job_run(spark, odd, DEFAULT_SETTINGS)).where(F.col("case_hash").isNotNull())
    yesterday = rule.case_rows(
        rule.open_job_run(spark, odd, DEFAULT_SETTINGS, DEFAULT_SETTINGS.process_date - dt.timedelta(days=1))
    ).select("case_hash")
    expected = today.join(yesterday, "case_hash", "left_anti").select("case_hash", "property", "txn_id", "patron_id")
    assert sorted(map(tuple, added.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    details = store.CaseStore(spark, path).read("case_detail").count()
    again = rule.store_cases(
        spark,
        rule.open_job_run(spark, odd, DEFAULT_SETTINGS),
        store.with_process_date(today, DEFAULT_SETTINGS.process_date),
        path,
        DEFAULT_SETTINGS,
    )
    assert again.count() == 0
    assert store.CaseStore(spark, path).read("case_detail").count() == details


def test_store_retry_completes_an_interrupted_write(spark, odd, tmp_path):
    path = str(tmp_path / "store")
    run = rule.open_job_run(spark, odd, DEFAULT_SETTINGS)
    cases = store.with_process_date(rule.case_rows(run), run.process_date)
    # Simulate a run stopped after its detail rows were written: only part of the store exists.
    partial = store.case_detail_fact(cases.limit(5), extra=("process_date",))
    partial.write.parquet(f"{path}/case_detail")
    rule.store_cases(spark, run, cases, path, DEFAULT_SETTINGS)
    case_store = store.CaseStore(spark, path)
    stored = case_store.read("case_detail")
    assert stored.count() == cases.where(F.col("case_hash").isNotNull()).count()
    assert stored.select("case_hash", "property", "txn_id").distinct().count() == stored.count()
    assert case_store.read("case").count() == cases.where(F.col("case_hash").isNotNull()).select("case_hash").distinct().count()


def test_backfill_equals_separate_daily_runs(spark, odd, tmp_path):
    settings = dataclasses.replace(
        DEFAULT_SETTINGS, backfill_first=dt.date(2025, 4, 18), backfill_last=dt.date(2025, 4, 20)
    )
    together = backfill.lookback_backfill(spark, odd, settings, store_path=str(tmp_path / "store"))
    separate = None
    for day in (dt.date(2025, 4, 18), dt.date(2025, 4, 19), dt.date(2025, 4, 20)):
        rows = rule.case_rows(rule.open_job_run(spark, odd, settings, day)).withColumn("process_date", F.lit(day))
        rows = rows.select("process_date", *[c for c in rows.columns if c != "process_date"])
        separate = rows if separate is None else separate.unionByName(rows)
    assert sorted(map(tuple, together.collect()), key=repr) == sorted(map(tuple, separate.collect()), key=repr)
    creation = store.CaseStore(spark, str(tmp_path / "store")).read("case_creation")
    assert {r.is_lookback for r in creation.collect()} == {"1"}
    first_dates = together.where(F.col("case_hash").isNotNull()).groupBy("case_hash").agg(
        F.min("process_date").alias("process_date")
    )
    assert sorted(map(tuple, creation.select("case_hash", "process_date").collect())) == sorted(
        map(tuple, first_dates.collect())
    )


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [rule.rule_case_transactions, rule.rolling_window_transactions, rule.latest_alert_window],
)
def test_plans_have_no_cartesian_product_or_row_udf(spark, odd, job):
    plan = _plan(job(spark, odd))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_review_bounds_reach_the_parquet_scan(spark, odd):
    plan = rule.review_window_filter(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
    assert "load_date" in plan.split("PushedFilters")[1].split("]")[0]


def test_work_paths_are_fresh(spark):
    from payoutwatch.session import fresh_path

    assert fresh_path(spark, "x") != fresh_path(spark, "x")
    assert uuid.UUID(fresh_path(spark, "x").rsplit("/", 1)[1])
