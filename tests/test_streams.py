"""Streams stopped in the middle of a batch, and load dates whose files land one by one."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from payoutwatch.operators.versions import latest_by_primary_key
from payoutwatch.plans.backfill import backfill_case_rows
from payoutwatch.plans.inputs import Tables
from payoutwatch.streaming import jobs, ledger_stream


def _counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _land(ledger, landing) -> None:
    ledger.coalesce(1).write.mode("append").parquet(str(landing))


@pytest.mark.parametrize("failing_write", [0, 1, 2, 3])
def test_target_survives_a_stop_between_writes(spark, data_dir, tmp_path, monkeypatch, failing_write):
    tables = os.path.join(data_dir, "odd")
    ledger = Tables(spark, tables).ledger
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(ledger.where("load_date < '2025-04-10'"), landing)
    jobs.ledger_stream_ingest(spark, tables, landing, root)
    _land(ledger.where("load_date >= '2025-04-10'"), landing)

    write, calls = ledger_stream._overwrite_partitions, []

    def stopping_write(df, path, *columns):
        if len(calls) == failing_write:
            raise RuntimeError("stopped")
        calls.append(path)
        write(df, path, *columns)
        if len(calls) == failing_write == 3:
            raise RuntimeError("all written, but the batch was never noted as finished")

    monkeypatch.setattr(ledger_stream, "_overwrite_partitions", stopping_write)
    with pytest.raises(StreamingQueryException):
        jobs.ledger_stream_ingest(spark, tables, landing, root)
    monkeypatch.setattr(ledger_stream, "_overwrite_partitions", write)

    valid = ledger.where("transid IS NOT NULL AND lastmoddate IS NOT NULL")
    assert _counted(jobs.ledger_stream_ingest(spark, tables, landing, root)) == _counted(latest_by_primary_key(valid))


def test_current_rows_of_changed_days(spark, data_dir, tmp_path):
    ledger = Tables(spark, os.path.join(data_dir, "odd")).ledger
    log = ledger_stream.VersionLog(spark, str(tmp_path / "state"))
    first, second = ledger.where("load_date < '2025-04-10'"), ledger.where("load_date >= '2025-04-10'")
    log.append(first, 0)
    before = _counted(log.current_on(log.changed_days(first)).drop("day"))
    assert before == _counted(latest_by_primary_key(first))
    log.append(second, 1)
    days = log.changed_days(second)
    after = _counted(latest_by_primary_key(ledger))
    assert _counted(log.current_on(days).drop("day")) == Counter({r: n for r, n in after.items() if (r[9] and r[9].date()) in days})
    assert {r[9] and r[9].date() for r in (before - after) + (after - before)} <= set(days)


def test_cases_wait_for_all_files_of_a_date(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    first, last = dt.date(2025, 4, 15), dt.date(2025, 4, 18)
    raw = pq.read_table(os.path.join(folder, "devtrans.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(rows, order):
        path = landing / f"{order:03}.parquet"
        pq.write_table(rows, path)
        os.utime(path, (1_700_000_000 + order,) * 2)

    land(raw.filter(pc.less(raw["load_date"], first)), 0)
    order = 1
    for k in range((last - first).days + 1):
        of_date = raw.filter(pc.equal(raw["load_date"], first + dt.timedelta(days=k)))
        for name in sorted(set(of_date["property"].to_pylist())):
            land(of_date.filter(pc.equal(of_date["property"], name)), order)
            order += 1

    root = str(tmp_path / "state")
    alerts = jobs.streaming_case_alerts(
        spark, folder, str(landing), root, files_per_trigger=3, first_process_date=first
    )
    tables = Tables(spark, folder)
    expected = _counted(backfill_case_rows(tables, tables.rule("20"), first, last))
    assert expected and _counted(alerts) == expected
    stored = {r[0] for r in spark.read.parquet(f"{root}/case_store/case").select("case_hash").collect()}
    assert stored == {r.case_hash for r in alerts.collect() if r.case_hash}


def _rows(spark, *rows):
    """Invented ledger rows: transid, debitamt, paperrefnum, event day and load date in April 2025."""
    return spark.createDataFrame(
        [(i, 1, 1, None, Decimal(amount), 1, None, ref, None, dt.datetime(2025, 4, day), "P1", dt.date(2025, 4, loaded))
         for i, amount, ref, day, loaded in rows],
        ledger_stream.LEDGER_SCHEMA,
    )


@pytest.mark.parametrize("job", [ledger_stream.ledger_stream_ingest, ledger_stream.streaming_duplicate_drop])
def test_a_batch_is_written_to_its_tables_alone(spark, tmp_path, monkeypatch, job):
    def written_elsewhere(df):
        raise AssertionError("the batch is written once more")

    monkeypatch.setattr(ledger_stream, "materialize", written_elsewhere)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(_rows(spark, (1, 10, "a", 1, 2), (1, 10, "a", 1, 2), (2, 20, "b", 1, 2)), landing)
    job(spark, landing, root)
    _land(_rows(spark, (1, 10, "a", 1, 2), (3, 30, "c", 2, 3)), landing)
    assert sorted(r.transid for r in job(spark, landing, root).collect()) == [1, 2, 3]


def test_versions_compare_alike_without_the_details_of_small_payouts(spark, tmp_path):
    log = ledger_stream.VersionLog(spark, str(tmp_path / "state"))
    log.append(_rows(spark, (1, 900, "z", 1, 2), (1, 2000, "a", 1, 2), (2, 2000, "y", 1, 2), (2, 2000, "x", 1, 2), (3, 10, "w", 1, 2)), 0)
    batch = log.append(_rows(spark, (3, 5000, "v", 3, 4)), 1)
    days = log.changed_days(batch, batch_id=1)
    assert days == log.changed_days(batch) == [dt.date(2025, 4, 1), dt.date(2025, 4, 3)]
    found = log.current_on(days, details=F.col("debitamt") >= 1000).select("transid", "debitamt", "paperrefnum")
    assert sorted(map(tuple, found.collect())) == [(1, Decimal(900), None), (2, Decimal(2000), "x"), (3, Decimal(5000), "v")]
