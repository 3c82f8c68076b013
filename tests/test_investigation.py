"""Jobs that look into patrons, against direct calculations on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import statistics
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from oracle import assert_same_rows
from payoutwatch.config import RuleParams
from payoutwatch.operators import names, ranking
from payoutwatch.plans import behaviour, history, identity, investigation_sql, network, rule_sql
from payoutwatch.plans.inputs import Tables

START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (identity.patron_identity_matches, investigation_sql.PATRON_IDENTITY_MATCHES_SQL),
    (identity.split_identity_alerts, investigation_sql.SPLIT_IDENTITY_ALERTS_SQL),
    (behaviour.structured_payout_sessions, investigation_sql.STRUCTURED_PAYOUT_SESSIONS_SQL),
    (behaviour.cancelled_credit_play, investigation_sql.CANCELLED_CREDIT_PLAY_SQL),
])
def test_matches_reference_sql(spark, data_dir, job, sql, tables):
    tables = os.path.join(data_dir, tables)
    assert_same_rows(job(spark, tables), tables, sql)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_comparison_form():
    assert names.comparison_form("  O'Brien,  ZOË ") == "brien o zoe"
    assert names.comparison_form("Zoë o-brien") == "brien o zoe"
    assert names.comparison_form("-- !") == ""


def test_names_match_as_in_a_comparison_of_all_pairs(spark):
    r = random.Random(3)
    people = ["".join(r.choice("abcdé") for _ in range(n)) for n in (1, 1, 2, 3, 5, 8, 13, 30, 31, 32, 33, 34, 35, 36, 60, 200) for _ in range(3)]

    def typo(name: str) -> str:
        at = r.randrange(len(name) + 1)
        return r.choice((name[:at] + "x" + name[at:], name[:at] + name[at + 1 :], name[:at] + "y" + name[at + 1 :]))

    people += [typo(p) for p in people] + [typo(typo(p)) for p in people] + [typo(typo(typo(p))) for p in people]
    rows = [*enumerate(people), (3, "Other Name"), (4, "name OTHER"), (5, None), (6, "!"), (7, "!"), (None, people[0]), (0, people[0])]
    found = names.matching_names(spark.createDataFrame(rows, "patron_id long, customer_name string")).collect()
    forms: dict = {}
    for i, name in rows:
        if i is not None and name and names.comparison_form(name):
            forms.setdefault(i, set()).add(names.comparison_form(name))
    expected = {}
    for a in forms:
        for b in forms:
            if a < b and (least := min(edits(x, y) for x in forms[a] for y in forms[b])) <= 2:
                expected[a, b] = least
    assert len(found) == len(expected) and {(p.patron_id, p.other_id): p.edits for p in found} == expected


def test_sessions_end_after_a_longer_pause_only(spark):
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    r = random.Random(5)
    times = {1: [START + 6 * k * hour for k in range(4)], 2: [START, START + 6 * hour + tick, START + 6 * hour + tick]}
    times[3] = [START + r.random() * 300 * hour for _ in range(150)]
    rows = [(p, t, "a" if k % 2 else "b", 10) for p, ts in times.items() for k, t in enumerate(ts)]
    payouts = spark.createDataFrame(rows, "ptnid long, lastmoddate timestamp_ntz, property string, debitamt int")
    payouts = payouts.withColumn("debitamt", payouts.debitamt.cast("decimal(14,2)"))
    expected = []
    for p, ts in times.items():
        run: list = []
        for t in [*sorted(ts), dt.datetime.max]:
            if run and t - run[-1] > 6 * hour:
                expected.append((p, run[0], run[-1], len(run)))
                run = []
            run.append(t)
    found = behaviour.payout_sessions(payouts).collect()
    assert sorted((s.patron_id, s.started_at, s.ended_at, s.payouts) for s in found) == sorted(expected)
    assert all(s.amount == 10 * s.payouts for s in found)


def plain_rise(x: list[float]) -> tuple | None:
    n, total = len(x), sum(x)
    spread = statistics.pstdev(x)
    low, at = min((n * sum(x[:k]) - k * total, k) for k in range(1, n + 1))
    if spread == 0 or -low / n / (spread * math.sqrt(n)) < behaviour.RISE_SCORE:
        return None
    return START.date() + dt.timedelta(days=at), sum(x[:at]) / at, sum(x[at:]) / (n - at), -low / n / (spread * math.sqrt(n))


def test_lasting_rises_match_a_direct_loop(spark):
    r = random.Random(7)
    days = 40
    series = {p: [r.choice((0, 0, r.randrange(900))) + (500 if d > p % days else 0) * (p % 3 > 0) for d in range(days)] for p in range(90)}
    series |= {200: [0] * days, 201: [5] * days, 202: [0] * 39 + [9], 203: [9] + [0] * 39, 204: [-5] * 20 + [5] * 20, 205: [0] * 20 + [7] * 20}
    rows = [(p, START.date() + dt.timedelta(days=d), a) for p, x in series.items() for d, a in enumerate(x) if a or p == 200 and d == 3]
    daily = spark.createDataFrame(rows, "patron_id long, day date, amount int").selectExpr(
        "patron_id", "day", "CAST(amount AS decimal(24,2)) AS amount"
    )
    last = START.date() + dt.timedelta(days=days - 1)
    found = {f.patron_id: (f.changed_on, f.mean_before, f.mean_after, f.score) for f in behaviour.lasting_rises(daily, START.date(), last).collect()}
    expected = {p: rise for p, x in series.items() if (rise := plain_rise(x))}
    assert found.keys() == expected.keys() and len(found) > 20
    for p, rise in expected.items():
        assert found[p][0] == rise[0] and found[p][1:] == pytest.approx(rise[1:])


def test_change_points_cover_every_patron_of_the_ledger(spark, data_dir):
    rows = behaviour.payout_change_points(spark, os.path.join(data_dir, "odd")).collect()
    assert rows and all(r.score >= behaviour.RISE_SCORE and r.mean_after > r.mean_before for r in rows)


def dense_scores(links: set[tuple], chosen: set, nodes: list) -> np.ndarray:
    at, refs = {p: i for i, p in enumerate(nodes)}, sorted({v for _, v in links})
    linked = np.zeros((len(nodes), len(refs)))
    for p, v in links:
        linked[at[p], refs.index(v)] = 1
    there = linked / np.maximum(linked.sum(axis=1, keepdims=True), 1)
    back = (linked / np.maximum(linked.sum(axis=0), 1)).T
    start = np.array([0.15 / len(chosen) * (p in chosen) for p in nodes])
    return np.linalg.solve(np.eye(len(nodes)) - 0.85 * (there @ back).T, start)


def test_closeness_agrees_with_a_dense_solution(spark):
    r = random.Random(2)
    links = {(r.randrange(60), f"t{r.randrange(40)}") for _ in range(110)} | {(p, "common") for p in range(0, 60, 2)}
    chosen = {3, 4, 999}
    found = ranking.closeness(
        spark.createDataFrame([*links, *links], "node long, via string"), spark.createDataFrame([(c,) for c in chosen], "node long")
    ).collect()
    nodes = sorted({p for p, _ in links} | chosen)
    assert sorted(f.node for f in found) == nodes
    assert np.abs(np.array([f.score for f in sorted(found)]) - dense_scores(links, chosen, nodes)).sum() < 1e-10


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_risk_ranking_covers_the_networks_of_alerted_patrons(spark, data_dir, tables):
    tables = os.path.join(data_dir, tables)
    con = duckdb.connect()
    for name in ("devtrans", "devtranstype", "metricdefs", "patrons"):
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{tables}/{name}.parquet')")
    alerted = {p for (p,) in con.execute(f"SELECT DISTINCT patron_id FROM ({rule_sql.RULE_CASE_TRANSACTIONS_SQL})").fetchall()}
    known = rule_sql._newest_version("(FROM devtrans WHERE load_date <= DATE '2025-04-20')")
    pairs = con.execute(f"SELECT DISTINCT ptnid, paperrefnum FROM {known} WHERE ptnid IS NOT NULL AND paperrefnum <> ''").fetchall()
    holders: dict = {}
    for p, v in pairs:
        holders.setdefault(v, set()).add(p)
    links = {(p, v) for p, v in pairs if len(holders[v]) > 1}
    tied, size = set(alerted), 0
    while len(tied) > size:
        size = len(tied)
        tied |= {p for group in holders.values() if group & tied for p in group}
    nodes = sorted(tied)
    links = {(p, v) for p, v in links if p in tied}
    found = sorted(network.patron_risk_ranking(spark, tables).collect())
    assert [f.patron_id for f in found] == nodes and {f.patron_id for f in found if f.alerted} == alerted
    assert [f.shared_references for f in found] == [sum(p == n for p, _ in links) for n in nodes]
    assert np.abs(np.array([f.score for f in found]) - dense_scores(links, alerted, nodes)).max() < 1e-10


def test_telling_patterns_match_a_direct_count(spark):
    r = random.Random(8)
    sequences = {p: [r.choice((101, 102, 103, 104)[: 2 + p % 3]) for _ in range(r.choice((1, 2, 3, 5, 9)))] for p in range(70)}
    sequences[70] = [101, 102] * 400
    alerted = {p for p in sequences if p % 4 == 0} | {555}
    rows = spark.createDataFrame([(p, t, i) for p, x in sequences.items() for i, t in enumerate(x)], "ptnid long, dttypid long, place int")
    found = behaviour.telling_patterns(rows, spark.createDataFrame([(p,) for p in alerted], "ptnid long")).collect()

    def holds(sequence: list[int], pattern: tuple) -> bool:
        rest = iter(sequence)
        return all(t in rest for t in pattern)

    groups = [[x for p, x in sequences.items() if (p in alerted) == group] for group in (True, False)]
    expected = {}
    for pattern in (p for n in (2, 3) for p in itertools.product((101, 102, 103, 104), repeat=n)):
        counts = [sum(holds(x, pattern) for x in group) for group in groups]
        shares = [c / len(group) for c, group in zip(counts, groups)]
        if 5 * counts[0] >= len(groups[0]) and shares[0] > shares[1]:
            expected[">".join(map(str, pattern))] = (*counts, *shares)
    assert expected and {f.pattern: tuple(f)[1:] for f in found} == expected


def test_turning_points_are_few_and_hold_every_short_pattern(spark):
    r = random.Random(5)
    # Made-up patrons; the last is very busy and changes its habits late.
    sequences = [[r.randrange(1 + p % 5) for _ in range(r.randrange(1, 12))] for p in range(60)]
    sequences.append([r.randrange(4) for _ in range(3000)] + [r.randrange(6) for _ in range(3000)])
    rows = spark.createDataFrame(
        [(p, i // 4 if p < 60 else i // 500, t, i) for p, x in enumerate(sequences) for i, t in enumerate(x)],
        "ptnid long, hour int, dttypid long, place int",
    )
    hourly = behaviour.turning_points(rows, "ptnid", "hour")
    found = {p: [] for p in range(len(sequences))}
    for row in behaviour.turning_points(hourly, "ptnid").orderBy("ptnid", "place").collect():
        found[row.ptnid].append(row.dttypid)

    def short_patterns(sequence: list[int]) -> set:
        pairs: set = set()
        held, seen = set(), set()
        for t in sequence:
            held |= {(*pair, t) for pair in pairs}
            pairs |= {(s, t) for s in seen}
            seen.add(t)
        return held | pairs

    assert all(short_patterns(found[p]) == short_patterns(x) for p, x in enumerate(sequences))
    # At most two rows for a type and a number of types before it, in every hour.
    assert hourly.where("ptnid = 60").count() <= 12 * 2 * 6 * 7 and len(found[60]) <= 2 * 6 * 7


def test_type_patterns_of_the_ledger(spark, data_dir):
    rows = behaviour.pre_alert_type_patterns(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and all(r.alerted_share >= 0.2 and r.alerted_share > r.others_share for r in rows)


def test_patron_history_is_whole_and_skips_other_rows(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.01")
    current = Tables(spark, tables).current_ledger()
    history.write_patron_history(current, str(tmp_path / "history"), row_group_bytes=64 << 10)
    total = current.count()
    some = [r.ptnid for r in current.where("ptnid <> 7000000001").groupBy("ptnid").count().orderBy("count", "ptnid").limit(2).collect()]
    for patron in (7000000001, *some, -1):
        found = history.read_patron_history(spark, str(tmp_path / "history"), patron)
        expected = current.where(current.ptnid == patron)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() < total / (2 if patron == 7000000001 else 5)


def test_history_lookup_reads_what_was_written_once(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    first, second = (history.patron_history_lookup(spark, tables) for _ in range(2))
    assert first.inputFiles() == second.inputFiles()
    assert_same_rows(second, tables, investigation_sql.PATRON_HISTORY_LOOKUP_SQL)


def test_money_returned_as_in_a_direct_sum(spark):
    r = random.Random(11)
    hours = [r.choice((r.random() * 90, r.randrange(90))) for _ in range(400)]
    rows = [(k, r.choice("ab"), r.randrange(2), r.randrange(2), START + dt.timedelta(hours=h), r.choice((None, 0, 5, 70)), r.random() < 0.2)
            for k, h in enumerate(hours)]
    # A credit exactly 24 hours after the money, and two credits of one instant.
    rows += [(1000, "c", 1, 1, START, 9, False), *((1001 + k, "c", 1, 1, START + dt.timedelta(hours=24), 0, True) for k in range(2))]
    frame = spark.createDataFrame(
        rows, "transid long, property string, devid long, ptnid long, lastmoddate timestamp_ntz, creditamt int, is_cancelled boolean"
    )
    found = {m.transid: m.money_in for m in behaviour.money_returned(frame).collect()}
    expected = {}
    for i, *place, at, _, cancelled in rows:
        if cancelled:
            here = [x for x in rows if list(x[1:4]) == place and x[4] <= at]
            since = max((x[4] for x in here if x[6] and x[4] < at), default=dt.datetime.min)
            expected[i] = sum(x[5] or 0 for x in here if x[4] > since and x[4] >= at - dt.timedelta(hours=24))
    assert {i: m or 0 for i, m in found.items()} == expected
    assert found[1001] == found[1002] == 9


def test_numbers_of_one_person_breach_only_together(spark):
    # Made-up patrons: 1, 2 and 3 belong together; 4 breaches alone, so 5 gives no alert; 6 and 7 are a week apart.
    day = START.date()
    later = day + dt.timedelta(days=6)
    rows = [(1, day, 1, 2000), (2, day, 1, 2000), (3, later, 1, 2000), (4, day, 1, 10000), (5, day, 1, 1000), (6, day, 2, 4000), (7, day + dt.timedelta(days=7), 2, 4000)]
    daily = spark.createDataFrame(rows, "patron_id long, day date, payouts long, amount int")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (4, 5), (6, 7)], "patron_id long, other_id long")
    rule = RuleParams("20", 6, Decimal(1000), 3, Decimal(5000), Decimal(10000), 7)
    assert [tuple(a) for a in identity.split_alerts(daily, pairs, rule).collect()] == [(3, later, 3, 3, Decimal(6000))]


def test_the_keys_of_names_are_never_broadcast(spark, tmp_path):
    # A small file of short names has hundreds of keys for each.
    spark.createDataFrame([("ann lee",), ("ann leigh",), ("anne lee",)], "form string").write.parquet(str(tmp_path / "forms"))
    close = names.close_forms(spark.read.parquet(str(tmp_path / "forms")))
    plan = close._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [key" in plan and "HashJoin [key" not in plan
    assert [tuple(r) for r in close.collect()] == [("ann lee", "anne lee", 1)]
