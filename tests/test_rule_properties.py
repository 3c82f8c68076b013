"""The rule on random small payout sets, against a direct Python statement of it.

Rows are drawn from a few patrons (one of them NULL), ids (NULL and repeats allowed),
days across the review span, amounts at and around the thresholds (NULL too), two
properties and sources (NULL too), so ties, duplicates and NULL groups are common.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payoutwatch.operators import cases
from test_rule_scenarios import METRIC_SCHEMA, PARAMS, WINDOW

AMOUNTS = [None, Decimal("999.99"), Decimal("1000.00"), Decimal("2500.00"), Decimal("5000.00"), Decimal("10000.00")]
NAMES = {1: ["Ann"], 2: ["Bob", "bob"], 3: [None, "Cy"]}

row = st.tuples(
    st.sampled_from(["S", "T", None]),
    st.sampled_from(["A", "B"]),
    st.sampled_from([1, 2, 3, 4, None]),
    st.sampled_from([9, 10, 11, 100, None]),
    st.integers(min_value=5, max_value=21),
    st.sampled_from([0, 12, 23]),
    st.sampled_from(AMOUNTS),
)


def as_metric_row(source, prop, patron, txn_id, day, hour, amount):
    ts = dt.datetime(2023, 6, day, hour, 0, 0)
    return (source, prop, patron, txn_id, ts, "TICKET", amount, f"R{day}", None)


def expected_cases(rows):
    """The rule, stated directly over Python tuples."""
    n, e = PARAMS.preceding_days, WINDOW.review_end
    qualifying = [r for r in rows if r[6] is not None and r[6] >= PARAMS.min_amount]

    def totals(patron, end):
        start = end - dt.timedelta(days=n)
        inside = [q for q in qualifying if q[2] == patron and start <= q[4].date() <= end]
        return sum(1 for q in inside if q[3] is not None), sum(q[6] for q in inside)

    latest = {}
    for r in qualifying:
        end = r[4].date()
        count, total = totals(r[2], end)
        breach = (count >= PARAMS.min_count and total > PARAMS.count_branch_amount) or (
            total >= PARAMS.amount_only_threshold
        )
        if breach and (r[2] not in latest or end > latest[r[2]][1]):
            latest[r[2]] = (end - dt.timedelta(days=n), end, count, total)
    chosen = {p: w for p, w in latest.items() if p is not None and w[1] >= e - dt.timedelta(days=n)}
    evidence = [
        r + chosen[r[2]] for r in qualifying if r[2] in chosen and chosen[r[2]][0] <= r[4].date() <= chosen[r[2]][1]
    ]
    ids = {p: "".join(sorted(str(r[3]) for r in evidence if r[2] == p and r[3] is not None)) for p in chosen}

    def name(patron):
        known = [x for x in NAMES.get(patron, []) if x is not None]
        return min(known) if known else None

    named = [r + (name(r[2]),) for r in evidence]

    def order(r):
        rest = (r[0], r[2], r[4], r[5], r[6], r[7], r[8], r[9], r[11], r[12], r[13])
        return (-r[10].toordinal(),) + tuple((v is None, v if v is not None else 0) for v in rest)

    best = {}
    for r in named:
        key = (r[1], r[3])
        if key not in best or order(r) < order(best[key]):
            best[key] = r
    out = []
    for r in best.values():
        digest = None
        if r[0] is not None:
            digest = hashlib.sha256(f"{r[2]}20{r[0]}{ids[r[2]]}".encode()).hexdigest()
        out.append(r[:13] + (digest, r[13], "20"))
    return out


def normalise(r: tuple) -> tuple:
    return tuple(v.normalize() if isinstance(v, Decimal) else v for v in r)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14))
def test_rule_matches_direct_statement(spark, drawn):
    rows = [as_metric_row(*r) for r in drawn]
    directory = spark.createDataFrame(
        [(p, nm) for p, names in NAMES.items() for nm in names], "patron_id bigint, customer_name string"
    )
    frame = spark.createDataFrame(rows, METRIC_SCHEMA)
    got = cases.rule_case_transactions(frame, directory, PARAMS, WINDOW, stage=lambda df: df)
    assert Counter(normalise(tuple(r)) for r in got.collect()) == Counter(
        normalise(r) for r in expected_cases(rows)
    )
