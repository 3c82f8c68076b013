"""A stopped backfill goes on where it stopped; changed rule parameters reach the store."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from payoutwatch.config import DEFAULT_SETTINGS, JobSettings
from payoutwatch.operators.store import CaseStore
from payoutwatch.plans import all_rules, backfill, rule


def test_stopped_backfill_resumes(spark, data_dir, tmp_path, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    first, last = dt.date(2025, 4, 15), dt.date(2025, 4, 20)
    settings = dataclasses.replace(DEFAULT_SETTINGS, backfill_first=first, backfill_last=last, backfill_step_days=3)
    evaluated, evaluate, store_cases = [], backfill.backfill_case_rows, backfill.store_cases

    def noted(tables, params, start, end, *rest):
        evaluated.append(start)
        return evaluate(tables, params, start, end, *rest)

    def stopping(*args, **kwargs):
        if len(evaluated) == 2:
            raise RuntimeError("stopped")
        return store_cases(*args, **kwargs)

    monkeypatch.setattr(backfill, "backfill_case_rows", noted)
    monkeypatch.setattr(backfill, "store_cases", stopping)
    path = str(tmp_path / "store")
    with pytest.raises(RuntimeError):
        backfill.lookback_backfill(spark, folder, settings, path)
    resumed = backfill.lookback_backfill(spark, folder, settings, path)

    second = first + dt.timedelta(days=3)
    assert evaluated == [first, second, second]
    tables = backfill.Tables(spark, folder)
    at_once = evaluate(tables, tables.rule("20"), first, last)
    assert Counter(map(tuple, resumed.collect())) == Counter(map(tuple, at_once.collect()))
    raised = at_once.where("case_hash IS NOT NULL").groupBy("case_hash").agg({"process_date": "min"})
    stored = CaseStore(spark, path).read("case_creation").select("case_hash", "process_date")
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, raised.collect()))


def test_changed_parameters_replace_the_stored_rule(spark, tmp_path):
    store = CaseStore(spark, str(tmp_path / "store"))
    columns = store.read("rule").schema
    rules = [("7", "1", None, None, None, None, None, 1), ("20", "6", "1500", "3", "5000", "10000", "14", 6)]
    store._refresh_rules(spark.createDataFrame(rules, columns))
    changed = ("20", "6", "1000", "3", "5000", "10000", "14", 6)
    store._refresh_rules(spark.createDataFrame([changed], columns))
    assert sorted(map(tuple, store.read("rule").collect())) == sorted([rules[0], changed])


def test_rules_survive_a_write_that_stops(spark, tmp_path, monkeypatch):
    store = CaseStore(spark, str(tmp_path / "store"))
    columns = store.read("rule").schema
    rules = [(rule_id, "6", "1000", "3", "5000", "10000", "14", 6) for rule_id in ("7", "20", "31")]
    store._refresh_rules(spark.createDataFrame(rules, columns))
    changed = ("20", "6", "900", "3", "5000", "10000", "14", 6)

    def stop(writer, path, *args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            store._refresh_rules(spark.createDataFrame([changed], columns))
    assert sorted(map(tuple, store.read("rule").collect())) == sorted(rules)
    for _ in range(2):
        store._refresh_rules(spark.createDataFrame([changed], columns))
    assert sorted(map(tuple, store.read("rule").collect())) == sorted([rules[0], changed, rules[2]])
    store._refresh_rules(spark.createDataFrame([rules[1]], columns))
    assert sorted(map(tuple, store.read("rule").collect())) == sorted(rules)


def test_parameters_without_a_window_give_no_cases(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    tables = {name: f"{folder}/{name}.parquet" for name in ("devtrans", "devtranstype", "metricdefs", "patrons")}
    spark.read.parquet(f"{folder}/ruleparams.parquet").where("param_name <> 'days_to_generate_rolling_window'").write.parquet(
        str(tmp_path / "ruleparams")
    )
    found = all_rules.all_rules_monitoring_run(spark, tables | {"ruleparams": str(tmp_path / "ruleparams")}, store_path=str(tmp_path / "store"))
    whole = all_rules.all_rules_monitoring_run(spark, folder, store_path=str(tmp_path / "whole"))
    assert found.count() == 0 and found.schema.simpleString() == whole.schema.simpleString()


def test_a_run_pools_the_metrics_of_its_settings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    jackpots = rule.amount_floor_filter(spark, folder, JobSettings(metrics=("eg_jackpot_redeemed",)))
    whole = rule.amount_floor_filter(spark, folder)
    assert 0 < jackpots.count() < whole.count()
    assert jackpots.exceptAll(whole).count() == 0
