"""Edge cases of the rule on small hand-built payouts.

Process date 2023-06-20: the review span is 06-07 to 06-19 and a reported window must
end on or after 06-13.  Thresholds: N = 6, F = 1000.00, K = 3, A1 = 5000.00 (strict),
A2 = 10000.00.  Every payout is at 12:00:00 at property A from source S unless stated.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.config import RuleParams, RunWindow
from payoutwatch.operators import cases, metrics, rolling, store

PARAMS = RuleParams(
    rule_id="20",
    preceding_days=6,
    min_amount=Decimal("1000.00"),
    min_count=3,
    count_branch_amount=Decimal("5000.00"),
    amount_only_threshold=Decimal("10000.00"),
    load_days=14,
)
WINDOW = RunWindow(dt.date(2023, 6, 20), PARAMS)

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("property", T.StringType()),
        T.StructField("patron_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("amount", T.DecimalType(14, 2)),
        T.StructField("paper_ref", T.StringType()),
        T.StructField("check_num", T.StringType()),
    ]
)
DIRECTORY_SCHEMA = T.StructType(
    [T.StructField("patron_id", T.LongType()), T.StructField("customer_name", T.StringType())]
)


def payout(patron, txn_id, day, amount, time="12:00:00", source="S", prop="A"):
    ts = dt.datetime.fromisoformat(f"2023-06-{day:02d}T{time}")
    value = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    return (source, prop, patron, txn_id, ts, "TICKET", value, None, None)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Each scenario: (rows, expected output {(property, txn_id): hash input}, window end, count, sum)
SCENARIOS = {
    "count branch, inclusive floor": (
        [payout(1, 101, 15, "2000.01"), payout(1, 102, 17, 2000), payout(1, 103, 19, 1000)],
        {("A", 101): "120S101102103", ("A", 102): "120S101102103", ("A", 103): "120S101102103"},
        (19, 3, "5000.01"),
    ),
    "A1 is strict": (
        [payout(2, 201, 15, 2000), payout(2, 202, 17, 2000), payout(2, 203, 19, 1000)],
        {},
        None,
    ),
    "A2 is inclusive": ([payout(3, 301, 18, 10000)], {("A", 301): "320S301"}, (18, 1, "10000.00")),
    "floor applies before the sum": ([payout(4, 401, 18, 9500), payout(4, 402, 18, "999.99")], {}, None),
    "seventh day is inside": (
        [payout(5, 501, 13, 5000, time="00:00:00"), payout(5, 502, 19, 5000, time="23:59:59")],
        {("A", 501): "520S501502", ("A", 502): "520S501502"},
        (19, 2, "10000.00"),
    ),
    "eighth day is outside": (
        [payout(6, 601, 12, 5000, time="23:59:59"), payout(6, 602, 19, 5000, time="00:00:00")],
        {},
        None,
    ),
    "latest breach wins": (
        [payout(7, 701, 7, 9000), payout(7, 702, 13, 1000), payout(7, 703, 19, 9000)],
        {("A", 702): "720S702703", ("A", 703): "720S702703"},
        (19, 2, "10000.00"),
    ),
    "breach is too old": ([payout(8, 801, 12, 10000)], {}, None),
    "oldest allowed end, later row left out": (
        [payout(9, 901, 7, 9000), payout(9, 902, 13, 1000), payout(9, 903, 15, 1000)],
        {("A", 901): "920S901902", ("A", 902): "920S901902"},
        (13, 2, "10000.00"),
    ),
    "text order and two sources": (
        [payout(10, 9, 18, 5000), payout(10, 10, 18, 5000, source="T")],
        {("A", 9): "1020S109", ("A", 10): "1020T109"},
        (18, 2, "10000.00"),
    ),
    "duplicate input": (
        [payout(11, 1101, 18, 5000), payout(11, 1101, 18, 5000)],
        {("A", 1101): "1120S11011101"},
        (18, 2, "10000.00"),
    ),
    "one id at two properties": (
        [payout(12, 1201, 18, 5000), payout(12, 1201, 18, 5000, prop="B")],
        {("A", 1201): "1220S12011201", ("B", 1201): "1220S12011201"},
        (18, 2, "10000.00"),
    ),
    "null source": ([payout(13, 1301, 18, 10000, source=None)], {("A", 1301): None}, (18, 1, "10000.00")),
    "null id and null amount": (
        [payout(14, None, 18, 9000), payout(14, 1401, 18, 1000), payout(14, 1402, 18, None)],
        {("A", None): "1420S1401", ("A", 1401): "1420S1401"},
        (18, 1, "10000.00"),
    ),
    "null patron": ([payout(None, 1501, 18, 10000)], {}, None),
}


def directory(spark, rows=((1, "One"), (5, "Alpha"), (5, "Beta"), (9, None), (9, "Nine"))):
    return spark.createDataFrame(list(rows), DIRECTORY_SCHEMA)


def run_rule(spark, rows, names=None):
    frame = spark.createDataFrame(rows, METRIC_SCHEMA)
    return cases.rule_case_transactions(frame, names if names is not None else directory(spark), PARAMS, WINDOW)


@pytest.mark.parametrize("name", list(SCENARIOS))
def test_scenario(spark, name):
    rows, expected, window = SCENARIOS[name]
    result = run_rule(spark, rows).collect()
    got = {(r.property, r.txn_id): r.case_hash for r in result}
    assert got == {key: (sha(text) if text else None) for key, text in expected.items()}
    if window:
        end, count, total = window
        assert {(r.window_end, r.window_count, r.window_amount) for r in result} == {
            (dt.date(2023, 6, end), count, Decimal(total))
        }
        assert {r.window_start for r in result} == {dt.date(2023, 6, end) - dt.timedelta(days=6)}
        assert {r.rule_id for r in result} == {"20"}


def test_same_day_rows_share_totals(spark):
    rows = SCENARIOS["text order and two sources"][0]
    rolled = rolling.rolling_window_transactions(spark.createDataFrame(rows, METRIC_SCHEMA), PARAMS).collect()
    assert {(r.window_count, r.window_amount) for r in rolled} == {(2, Decimal("10000.00"))}


def test_directory_names(spark):
    rows = SCENARIOS["A2 is inclusive"][0] + SCENARIOS["seventh day is inside"][0]
    result = {r.txn_id: r.customer_name for r in run_rule(spark, rows).collect()}
    assert result == {301: None, 501: "Alpha", 502: "Alpha"}


def test_name_join_doubles_rows_before_dedup(spark):
    rows = SCENARIOS["seventh day is inside"][0]
    evidence = spark.createDataFrame(rows, METRIC_SCHEMA).withColumns(
        {
            "window_start": F.lit(dt.date(2023, 6, 13)),
            "window_end": F.lit(dt.date(2023, 6, 19)),
            "window_count": F.lit(2).cast("bigint"),
            "window_amount": F.lit(Decimal("10000.00")).cast("decimal(24,2)"),
        }
    )
    named = cases.patron_name_join(evidence, directory(spark))
    assert named.count() == 4
    assert {r.customer_name for r in cases.case_row_dedup(named).collect()} == {"Alpha"}


def test_union_ignores_order_and_empty_frames(spark):
    rows = [r for scenario in SCENARIOS.values() for r in scenario[0]]
    frames = [spark.createDataFrame(rows[i::3], METRIC_SCHEMA) for i in range(3)]
    reordered = [frames[0], frames[1].select(*reversed(frames[1].columns)), frames[2].limit(0), frames[2]]
    union = metrics.union_metrics(*reordered)
    expected = run_rule(spark, rows)
    got = cases.rule_case_transactions(union, directory(spark), PARAMS, WINDOW)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_result_does_not_depend_on_partitioning(spark):
    rows = [r for scenario in SCENARIOS.values() for r in scenario[0]]
    base = spark.createDataFrame(rows, METRIC_SCHEMA)
    one = cases.rule_case_transactions(base.coalesce(1), directory(spark), PARAMS, WINDOW)
    many = cases.rule_case_transactions(base.repartition(13), directory(spark), PARAMS, WINDOW)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


def test_store_adds_only_new_fingerprints(spark, tmp_path):
    rows = SCENARIOS["A2 is inclusive"][0]
    first = store.with_process_date(run_rule(spark, rows), WINDOW.process_date)
    case_store = store.CaseStore(spark, str(tmp_path / "store"))
    rule_row = spark.createDataFrame(
        [("20", "6", "1000.00", "3", "5000.00", "10000.00", "14", 6)], store.STORE_SCHEMAS["rule"]
    )
    stamp = store.RunStamp(1, "LEDGER", "0")
    assert case_store.append_run(first, rule_row, stamp, PARAMS).count() == 1
    assert case_store.append_run(first, rule_row, stamp, PARAMS).count() == 0
    grown = store.with_process_date(run_rule(spark, rows + [payout(3, 302, 19, 1000)]), WINDOW.process_date)
    added = case_store.append_run(grown, rule_row, stamp, PARAMS).collect()
    assert {r.case_hash for r in added} == {sha("320S301302")}
    assert case_store.read("case").count() == 2
    assert case_store.read("rule").count() == 1
    assert case_store.read("case_attribute").count() == 12
