"""Reference SQL (DuckDB dialect) for the rule's queries, used to test the Spark plans.

Each constant states, over the raw tables registered as views under their own names,
what one query returns for the standard settings: rule 20 in force (N = 6, F = 1000.00,
K = 3, A1 = 5000.00, A2 = 10000.00, L = 14) and process date 2025-04-20.  The SQL is
written the straightforward way (ranking windows, self-joins, per-row frames) so it is
an independent statement of the result, not a copy of the Spark plan.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Ledger columns other than the key, lastmoddate and load_date, in table order: the
# tie-break of equal versions.
_VERSION_TIEBREAK = "ptnid, dttypid, creditamt, debitamt, devid, compexpire, paperrefnum, checknum"
_RULE_METRICS = "'tito_redeemed', 'cancel_credit_redeemed', 'eg_jackpot_redeemed'"


def _newest_version(source: str) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in _VERSION_TIEBREAK.split(", "))
    return f"""(
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY property, transid
      ORDER BY lastmoddate DESC NULLS LAST, load_date DESC NULLS LAST, {order}) AS rn
    FROM {source} WHERE transid IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM {source} WHERE transid IS NULL
)"""


def _d(value: dt.date) -> str:
    return f"DATE '{value.isoformat()}'"


def rule_chain(
    process_date: dt.date,
    tag: str = "",
    n: int = 6,
    min_amount: Decimal = Decimal("1000.00"),
    min_count: int = 3,
    a1: Decimal = Decimal("5000.00"),
    a2: Decimal = Decimal("10000.00"),
    load_days: int = 14,
    metrics: str = _RULE_METRICS,
    later_loads: bool = False,
    rule_id: str = "20",
) -> str:
    """CTEs of one run of the rule, each name suffixed with ``tag``.

    With ``later_loads`` the run also sees every file loaded after its process date.
    """
    e = process_date - dt.timedelta(days=1)
    span_start = e - dt.timedelta(days=7 + n - 1)
    load_start = process_date - dt.timedelta(days=load_days + 2)
    recency = e - dt.timedelta(days=n)
    t = tag
    dedup_order = (
        "window_end DESC, source ASC NULLS LAST, patron_id ASC NULLS LAST, txn_ts ASC NULLS LAST, "
        "txn_type ASC NULLS LAST, amount ASC NULLS LAST, paper_ref ASC NULLS LAST, "
        "check_num ASC NULLS LAST, window_start ASC NULLS LAST, window_count ASC NULLS LAST, "
        "window_amount ASC NULLS LAST, customer_name ASC NULLS LAST"
    )
    return f"""
loaded{t} AS (
  SELECT * FROM devtrans WHERE load_date >= {_d(load_start)}{"" if later_loads else f" AND load_date <= {_d(process_date)}"}
),
current{t} AS {_newest_version(f"loaded{t}")},
in_span{t} AS (
  SELECT * FROM current{t}
  WHERE CAST(lastmoddate AS DATE) BETWEEN {_d(span_start)} AND {_d(e)}
),
types{t} AS (
  SELECT dttypid, arg_max(dttypname, lastmoddate) AS dttypname FROM devtranstype GROUP BY dttypid
),
metric_rows{t} AS (
  SELECT m.trans_source AS source, l.property, l.ptnid AS patron_id, l.transid AS txn_id,
         l.lastmoddate AS txn_ts, ty.dttypname AS txn_type, l.debitamt AS amount,
         l.paperrefnum AS paper_ref, l.checknum AS check_num, m.metric
  FROM in_span{t} l
  JOIN (SELECT DISTINCT metric, dttypid, trans_source FROM metricdefs WHERE metric IN ({metrics})) m
    ON l.dttypid = m.dttypid
  JOIN types{t} ty ON l.dttypid = ty.dttypid
),
qualifying{t} AS (
  SELECT source, property, patron_id, txn_id, txn_ts, txn_type, amount, paper_ref, check_num,
         CAST(txn_ts AS DATE) - {n} AS window_start, CAST(txn_ts AS DATE) AS window_end
  FROM metric_rows{t} WHERE amount >= {min_amount}
),
rolling{t} AS (
  SELECT q.*,
    (SELECT count(o.txn_id) FROM qualifying{t} o
      WHERE o.patron_id IS NOT DISTINCT FROM q.patron_id
        AND o.window_end BETWEEN q.window_start AND q.window_end) AS window_count,
    (SELECT CAST(sum(o.amount) AS DECIMAL(24,2)) FROM qualifying{t} o
      WHERE o.patron_id IS NOT DISTINCT FROM q.patron_id
        AND o.window_end BETWEEN q.window_start AND q.window_end) AS window_amount
  FROM qualifying{t} q
),
breaches{t} AS (
  SELECT patron_id, window_start, window_end, window_count, window_amount FROM rolling{t}
  WHERE (window_count >= {min_count} AND window_amount > {a1}) OR window_amount >= {a2}
),
latest{t} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY window_end DESC) AS rn
    FROM breaches{t})
  WHERE rn = 1
),
recent{t} AS (
  SELECT * FROM latest{t} WHERE window_end >= {_d(recency)}
),
evidence{t} AS (
  SELECT r.source, r.property, r.patron_id, r.txn_id, r.txn_ts, r.txn_type, r.amount,
         r.paper_ref, r.check_num, w.window_start, w.window_end, w.window_count, w.window_amount
  FROM qualifying{t} r
  JOIN latest{t} w ON r.patron_id = w.patron_id
   AND CAST(r.txn_ts AS DATE) BETWEEN w.window_start AND w.window_end
),
ids{t} AS (
  SELECT patron_id,
         coalesce(string_agg(CAST(txn_id AS VARCHAR), '' ORDER BY CAST(txn_id AS VARCHAR)), '') AS ids_text
  FROM evidence{t} GROUP BY patron_id
),
named{t} AS (
  SELECT e.*, p.customername AS customer_name
  FROM evidence{t} e LEFT JOIN patrons p ON e.patron_id = p.customernumber
),
dedup{t} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY property, txn_id ORDER BY {dedup_order}) AS rn
    FROM named{t})
  WHERE rn = 1
),
cases{t} AS (
  SELECT d.source, d.property, d.patron_id, d.txn_id, d.txn_ts, d.txn_type, d.amount,
         d.paper_ref, d.check_num, d.window_start, d.window_end, d.window_count, d.window_amount,
         sha256(CAST(d.patron_id AS VARCHAR) || '{rule_id}' || d.source || i.ids_text) AS case_hash,
         d.customer_name, '{rule_id}' AS rule_id
  FROM dedup{t} d JOIN ids{t} i ON d.patron_id = i.patron_id
  WHERE d.window_end >= {_d(recency)}
)"""


P = dt.date(2025, 4, 20)
_CHAIN = rule_chain(P)
_PREVIOUS_CHAIN = rule_chain(P - dt.timedelta(days=1), tag="_prev")
_METRIC_COLS = "source, property, patron_id, txn_id, txn_ts, txn_type, amount, paper_ref, check_num"

LOAD_WINDOW_SCAN_SQL = f"WITH {_CHAIN} SELECT * FROM loaded"
REVIEW_WINDOW_FILTER_SQL = f"WITH {_CHAIN} SELECT * FROM in_span"
TRANSACTION_TYPE_JOIN_SQL = f"""WITH {_CHAIN}
SELECT l.transid, l.property, l.ptnid, l.dttypid, ty.dttypname
FROM in_span l JOIN types ty ON l.dttypid = ty.dttypid"""
TICKET_REDEMPTIONS_SQL = f"WITH {_CHAIN} SELECT {_METRIC_COLS} FROM metric_rows WHERE metric = 'tito_redeemed'"
CANCEL_CREDIT_REDEMPTIONS_SQL = (
    f"WITH {_CHAIN} SELECT {_METRIC_COLS} FROM metric_rows WHERE metric = 'cancel_credit_redeemed'"
)
JACKPOT_REDEMPTIONS_SQL = f"WITH {_CHAIN} SELECT {_METRIC_COLS} FROM metric_rows WHERE metric = 'eg_jackpot_redeemed'"
METRIC_UNION_SQL = f"WITH {_CHAIN} SELECT {_METRIC_COLS} FROM metric_rows"
AMOUNT_FLOOR_FILTER_SQL = f"WITH {_CHAIN} SELECT {_METRIC_COLS} FROM metric_rows WHERE amount >= 1000.00"
WINDOW_BOUNDS_SQL = f"WITH {_CHAIN} SELECT * FROM qualifying"
ROLLING_COUNT_SQL = f"WITH {_CHAIN} SELECT * EXCLUDE (window_amount) FROM rolling"
ROLLING_SUM_SQL = f"WITH {_CHAIN} SELECT * EXCLUDE (window_count) FROM rolling"
ROLLING_WINDOW_TRANSACTIONS_SQL = f"WITH {_CHAIN} SELECT * FROM rolling"
THRESHOLD_ALERT_FILTER_SQL = f"WITH {_CHAIN} SELECT * FROM breaches"
LATEST_ALERT_WINDOW_SQL = f"WITH {_CHAIN} SELECT * FROM latest"
ALERT_RECENCY_FILTER_SQL = f"WITH {_CHAIN} SELECT * FROM recent"
EVIDENCE_RANGE_JOIN_SQL = f"WITH {_CHAIN} SELECT * FROM evidence"
CASE_TRANSACTION_IDS_SQL = f"""WITH {_CHAIN}
SELECT patron_id,
       coalesce(list_sort(list(CAST(txn_id AS VARCHAR)) FILTER (WHERE txn_id IS NOT NULL)), []) AS txn_ids,
       CAST(count(txn_id) AS BIGINT) AS id_count
FROM evidence GROUP BY patron_id"""
PATRON_NAME_JOIN_SQL = f"WITH {_CHAIN} SELECT * FROM named"
CASE_ROW_DEDUP_SQL = f"WITH {_CHAIN} SELECT * FROM dedup"
CASE_PROJECTION_SQL = f"""WITH {_CHAIN}
SELECT s.patron_id, s.source,
       CAST(s.patron_id AS VARCHAR) || '20' || s.source || i.ids_text AS hash_input,
       sha256(CAST(s.patron_id AS VARCHAR) || '20' || s.source || i.ids_text) AS case_hash
FROM (SELECT DISTINCT patron_id, source FROM cases) s JOIN ids i ON s.patron_id = i.patron_id"""
RULE_CASE_TRANSACTIONS_SQL = f"WITH {_CHAIN} SELECT * FROM cases"
DAILY_MONITORING_RUN_SQL = RULE_CASE_TRANSACTIONS_SQL
NEW_CASE_ANTI_JOIN_SQL = f"""WITH {_CHAIN}, {_PREVIOUS_CHAIN}
SELECT * FROM cases
WHERE case_hash IS NOT NULL
  AND case_hash NOT IN (SELECT case_hash FROM cases_prev WHERE case_hash IS NOT NULL)"""
CASE_DIMENSION_SQL = f"""WITH {_CHAIN}
SELECT case_hash, min(rule_id) AS rule_id, min(patron_id) AS patron_id, min(source) AS source,
       min(window_start) AS window_start, min(window_end) AS window_end,
       min(window_count) AS window_count, min(window_amount) AS window_amount,
       count(*) AS case_rows, CAST(sum(amount) AS DECIMAL(24,2)) AS case_amount
FROM cases WHERE case_hash IS NOT NULL GROUP BY case_hash"""
CASE_ATTRIBUTE_DIMENSION_SQL = f"""WITH {_CHAIN}, dims AS (
  SELECT case_hash, min(patron_id) AS patron_id, min(source) AS source,
         min(window_start) AS window_start, min(window_end) AS window_end,
         min(window_count) AS window_count, min(window_amount) AS window_amount
  FROM cases WHERE case_hash IS NOT NULL GROUP BY case_hash)
SELECT case_hash, 'patron_id' AS attribute_name, CAST(patron_id AS VARCHAR) AS attribute_value FROM dims
UNION ALL SELECT case_hash, 'source', source FROM dims
UNION ALL SELECT case_hash, 'window_start', strftime(window_start, '%Y-%m-%d') FROM dims
UNION ALL SELECT case_hash, 'window_end', strftime(window_end, '%Y-%m-%d') FROM dims
UNION ALL SELECT case_hash, 'window_count', CAST(window_count AS VARCHAR) FROM dims
UNION ALL SELECT case_hash, 'window_amount', CAST(window_amount AS VARCHAR) FROM dims"""
CASE_CREATION_FACT_SQL = f"""WITH {_CHAIN}
SELECT DISTINCT case_hash, '20' AS rule_id, CAST(1 AS BIGINT) AS job_run_id, 'LEDGER' AS source_name,
       '0' AS is_lookback, DATE '2025-04-07' AS review_start, DATE '2025-04-19' AS review_end,
       DATE '2025-04-20' AS process_date
FROM cases WHERE case_hash IS NOT NULL"""
CASE_DETAIL_FACT_SQL = f"""WITH {_CHAIN}
SELECT case_hash, property, txn_id,
       json_object('CustomerNumber', patron_id, 'LegalCustomerName', customer_name,
                   'TransactionType', txn_type, 'TransactionDebitAmt', CAST(amount AS DOUBLE),
                   'DebitAmt', CAST(window_amount AS DOUBLE), 'TotalCustomerTransactions', window_count,
                   'PreviousValue', paper_ref, 'Change_Attribute', check_num)::VARCHAR AS trans_attribute_val
FROM cases WHERE case_hash IS NOT NULL"""

# Runs over several process dates ----------------------------------------------------

BACKFILL_DATES = [dt.date(2025, 4, 14) + dt.timedelta(days=i) for i in range(7)]
_BACKFILL_CHAINS = ",".join(rule_chain(d, tag=f"_{d:%m%d}") for d in BACKFILL_DATES)
_BACKFILL_UNION = " UNION ALL ".join(
    f"SELECT {_d(d)} AS process_date, * FROM cases_{d:%m%d}" for d in BACKFILL_DATES
)
LOOKBACK_BACKFILL_SQL = f"WITH {_BACKFILL_CHAINS}, backfill AS ({_BACKFILL_UNION}) SELECT * FROM backfill"
CASE_HASH_COLLISIONS_SQL = f"""WITH {_BACKFILL_CHAINS}, backfill AS ({_BACKFILL_UNION}),
sets AS (
  SELECT case_hash, process_date,
         list_sort(list(DISTINCT property || '|' || coalesce(CAST(txn_id AS VARCHAR), '~'))) AS members
  FROM backfill WHERE case_hash IS NOT NULL GROUP BY case_hash, process_date
)
SELECT case_hash, count(DISTINCT members) AS sets, min(process_date) AS first_date,
       max(process_date) AS last_date
FROM sets GROUP BY case_hash HAVING count(DISTINCT members) >= 2"""
CASE_OVERLAP_ACROSS_RUNS_SQL = f"""WITH {_CHAIN}, {_PREVIOUS_CHAIN},
a AS (SELECT * FROM cases_prev WHERE case_hash IS NOT NULL),
b AS (SELECT * FROM cases WHERE case_hash IS NOT NULL),
pairs AS (
  SELECT a.case_hash AS old_hash, b.case_hash AS new_hash, min(a.patron_id) AS patron_id,
         count(*) AS shared
  FROM a JOIN b ON a.property = b.property AND a.txn_id IS NOT DISTINCT FROM b.txn_id
  WHERE a.case_hash <> b.case_hash
  GROUP BY a.case_hash, b.case_hash
)
SELECT p.old_hash, p.new_hash, p.patron_id, p.shared,
       (SELECT count(*) FROM b WHERE b.case_hash = p.new_hash) - p.shared AS only_new
FROM pairs p"""

SWEEP_GRID = [
    (Decimal(f), k, Decimal("5000.00"), Decimal(a2))
    for f in ("500.00", "1000.00")
    for k in (3, 5)
    for a2 in ("10000.00", "20000.00")
]
_SWEEP_CHAINS = ",".join(
    rule_chain(P, tag=f"_g{i}", min_amount=f, min_count=k, a1=a1, a2=a2)
    for i, (f, k, a1, a2) in enumerate(SWEEP_GRID)
)
RULE_THRESHOLD_SWEEP_SQL = f"WITH {_SWEEP_CHAINS} " + " UNION ALL ".join(
    f"""SELECT CAST({f} AS DECIMAL(14,2)) AS min_amount, {k} AS min_count,
       CAST({a1} AS DECIMAL(14,2)) AS count_branch_amount, CAST({a2} AS DECIMAL(14,2)) AS amount_only_threshold,
       count(DISTINCT patron_id) AS patrons, count(*) AS case_rows, count(DISTINCT case_hash) AS cases,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS case_amount
FROM cases_g{i}"""
    for i, (f, k, a1, a2) in enumerate(SWEEP_GRID)
)


def keyed_rule_chain(dates_sql: str) -> str:
    """CTEs of the rule for every process date ``p`` listed by ``dates_sql``, at once.

    The result CTE is ``keyed_cases``: the case rows of each date with ``p`` first.
    """
    tie = ", ".join(f"{c} ASC NULLS LAST" for c in _VERSION_TIEBREAK.split(", "))
    dedup_order = (
        "window_end DESC, source ASC NULLS LAST, patron_id ASC NULLS LAST, txn_ts ASC NULLS LAST, "
        "txn_type ASC NULLS LAST, amount ASC NULLS LAST, paper_ref ASC NULLS LAST, "
        "check_num ASC NULLS LAST, window_start ASC NULLS LAST, window_count ASC NULLS LAST, "
        "window_amount ASC NULLS LAST, customer_name ASC NULLS LAST"
    )
    return f"""
k_dates AS ({dates_sql}),
k_loaded AS (
  SELECT d.p, t.* FROM devtrans t JOIN k_dates d ON t.load_date BETWEEN d.p - 16 AND d.p
),
k_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY p, property, transid
      ORDER BY lastmoddate DESC NULLS LAST, load_date DESC NULLS LAST, {tie}) AS rn
    FROM k_loaded WHERE transid IS NOT NULL)
  WHERE rn = 1
  UNION ALL SELECT * FROM k_loaded WHERE transid IS NULL
),
k_types AS (
  SELECT dttypid, arg_max(dttypname, lastmoddate) AS dttypname FROM devtranstype GROUP BY dttypid
),
k_qualifying AS (
  SELECT l.p, m.trans_source AS source, l.property, l.ptnid AS patron_id, l.transid AS txn_id,
         l.lastmoddate AS txn_ts, ty.dttypname AS txn_type, l.debitamt AS amount,
         l.paperrefnum AS paper_ref, l.checknum AS check_num,
         CAST(l.lastmoddate AS DATE) - 6 AS window_start, CAST(l.lastmoddate AS DATE) AS window_end
  FROM k_current l
  JOIN (SELECT DISTINCT metric, dttypid, trans_source FROM metricdefs WHERE metric IN ({_RULE_METRICS})) m
    ON l.dttypid = m.dttypid
  JOIN k_types ty ON l.dttypid = ty.dttypid
  WHERE CAST(l.lastmoddate AS DATE) BETWEEN l.p - 13 AND l.p - 1 AND l.debitamt >= 1000.00
),
k_rolling AS (
  SELECT q.*,
    (SELECT count(o.txn_id) FROM k_qualifying o
      WHERE o.p = q.p AND o.patron_id IS NOT DISTINCT FROM q.patron_id
        AND o.window_end BETWEEN q.window_start AND q.window_end) AS window_count,
    (SELECT CAST(sum(o.amount) AS DECIMAL(24,2)) FROM k_qualifying o
      WHERE o.p = q.p AND o.patron_id IS NOT DISTINCT FROM q.patron_id
        AND o.window_end BETWEEN q.window_start AND q.window_end) AS window_amount
  FROM k_qualifying q
),
k_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p, patron_id, window_start, window_end, window_count, window_amount,
           row_number() OVER (PARTITION BY p, patron_id ORDER BY window_end DESC) AS rn
    FROM k_rolling
    WHERE (window_count >= 3 AND window_amount > 5000.00) OR window_amount >= 10000.00)
  WHERE rn = 1 AND window_end >= p - 7
),
k_evidence AS (
  SELECT r.p, r.source, r.property, r.patron_id, r.txn_id, r.txn_ts, r.txn_type, r.amount,
         r.paper_ref, r.check_num, w.window_start, w.window_end, w.window_count, w.window_amount
  FROM k_qualifying r JOIN k_latest w
    ON r.p = w.p AND r.patron_id = w.patron_id
   AND CAST(r.txn_ts AS DATE) BETWEEN w.window_start AND w.window_end
),
k_ids AS (
  SELECT p, patron_id,
         coalesce(string_agg(CAST(txn_id AS VARCHAR), '' ORDER BY CAST(txn_id AS VARCHAR)), '') AS ids_text
  FROM k_evidence GROUP BY p, patron_id
),
k_named AS (
  SELECT e.*, n.customer_name FROM k_evidence e
  LEFT JOIN (SELECT customernumber, min(customername) AS customer_name FROM patrons GROUP BY customernumber) n
    ON e.patron_id = n.customernumber
),
k_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY p, property, txn_id ORDER BY {dedup_order}) AS rn
    FROM k_named)
  WHERE rn = 1
),
keyed_cases AS (
  SELECT d.p AS process_date, d.source, d.property, d.patron_id, d.txn_id, d.txn_ts, d.txn_type,
         d.amount, d.paper_ref, d.check_num, d.window_start, d.window_end, d.window_count,
         d.window_amount,
         sha256(CAST(d.patron_id AS VARCHAR) || '20' || d.source || i.ids_text) AS case_hash,
         d.customer_name, '20' AS rule_id
  FROM k_dedup d JOIN k_ids i ON d.p = i.p AND d.patron_id = i.patron_id
)"""

LEDGER_FILE_INGEST_SQL = "SELECT * FROM devtrans WHERE transid IS NOT NULL AND lastmoddate IS NOT NULL"
CASE_STORE_APPEND_SQL = f"""WITH {_CHAIN}, {_PREVIOUS_CHAIN}
SELECT case_hash, property, txn_id, patron_id FROM cases
WHERE case_hash IS NOT NULL
  AND case_hash NOT IN (SELECT case_hash FROM cases_prev WHERE case_hash IS NOT NULL)"""
RULE_RUN_SUMMARY_SQL = f"""WITH {_BACKFILL_CHAINS}, backfill AS ({_BACKFILL_UNION}),
first_seen AS (
  SELECT case_hash, min(process_date) AS first_date FROM backfill
  WHERE case_hash IS NOT NULL GROUP BY case_hash
)
SELECT b.process_date, count(DISTINCT b.patron_id) AS patrons, count(DISTINCT b.case_hash) AS cases,
       count(*) AS case_rows,
       count(DISTINCT CASE WHEN f.first_date = b.process_date THEN b.case_hash END) AS new_cases,
       CAST(sum(b.amount) AS DECIMAL(24,2)) AS case_amount
FROM backfill b LEFT JOIN first_seen f ON b.case_hash = f.case_hash
GROUP BY b.process_date"""

_LATE_CHAIN = rule_chain(P, tag="_late", later_loads=True)
LATE_VERSION_IMPACT_SQL = f"""WITH {_CHAIN}, {_LATE_CHAIN},
paired AS (
  SELECT coalesce(b.property, a.property) AS property, coalesce(b.txn_id, a.txn_id) AS txn_id,
         coalesce(b.patron_id, a.patron_id) AS patron_id,
         CASE WHEN a.property IS NULL THEN 'dropped'
              WHEN b.property IS NULL THEN 'added'
              WHEN b.case_hash IS DISTINCT FROM a.case_hash OR b.window_count <> a.window_count
                   OR b.window_amount <> a.window_amount THEN 'changed' END AS status,
         b.case_hash AS case_hash_before, a.case_hash AS case_hash_after,
         b.window_count AS window_count_before, a.window_count AS window_count_after,
         b.window_amount AS window_amount_before, a.window_amount AS window_amount_after
  FROM cases b FULL OUTER JOIN cases_late a
    ON b.property = a.property AND b.txn_id IS NOT DISTINCT FROM a.txn_id
)
SELECT * FROM paired WHERE status IS NOT NULL"""

# The other rules of the parameter table: a missing threshold is stated as a value that
# every row passes, or that none does where its whole branch is missing.
_NEVER, _ALWAYS = Decimal(10**12), Decimal(-(10**12))
ALL_RULES_MONITORING_RUN_SQL = f"""WITH {_CHAIN},
{rule_chain(P, "_7", 29, Decimal("200.00"), 20, _ALWAYS, _NEVER, 35, rule_id="7")},
{rule_chain(P, "_31", 0, _ALWAYS, 10**9, _NEVER, Decimal("25000.00"), 10_000, rule_id="31")}
SELECT * FROM cases UNION ALL SELECT * FROM cases_7 UNION ALL SELECT * FROM cases_31"""

_ALL_DATES = keyed_rule_chain(
    "SELECT CAST(d AS DATE) AS p FROM range(DATE '2025-03-02', "
    "(SELECT max(load_date) FROM devtrans) + 1, INTERVAL 1 DAY) t(d)"
)
CASE_SUPERSESSION_SQL = f"""WITH RECURSIVE {_ALL_DATES},
stored AS (
  SELECT case_hash, min(process_date) AS process_date, any_value(patron_id) AS patron_id, any_value(source) AS source
  FROM keyed_cases WHERE case_hash IS NOT NULL GROUP BY case_hash
),
sets AS (
  SELECT patron_id, process_date, list(DISTINCT property || ':' || txn_id) AS txns
  FROM keyed_cases WHERE txn_id IS NOT NULL GROUP BY ALL
),
sized AS (SELECT s.*, t.txns FROM stored s JOIN sets t USING (patron_id, process_date)),
replaced AS (
  SELECT o.case_hash, o.patron_id, o.source, o.process_date, n.case_hash AS replaced_by,
         n.process_date AS replaced_on, len(o.txns) AS transactions, len(n.txns) - len(o.txns) AS added
  FROM sized o JOIN sized n ON o.patron_id = n.patron_id AND o.source = n.source
   AND n.process_date > o.process_date AND list_has_all(n.txns, o.txns) AND len(n.txns) > len(o.txns)
  QUALIFY row_number() OVER (PARTITION BY o.case_hash ORDER BY n.process_date) = 1
),
chain AS (
  SELECT case_hash, replaced_by AS reached FROM replaced
  UNION ALL SELECT c.case_hash, r.replaced_by FROM chain c JOIN replaced r ON c.reached = r.case_hash
)
SELECT r.*, c.reached AS current_hash FROM replaced r JOIN chain c ON r.case_hash = c.case_hash
WHERE c.reached NOT IN (SELECT case_hash FROM replaced)"""

CASE_REVIEW_FILE_SQL = f"""WITH {_CHAIN}, {_ALL_DATES},
known AS (SELECT * FROM devtrans WHERE load_date <= {_d(P)}),
c AS {_newest_version("known")},
alerted AS (SELECT DISTINCT patron_id, window_end, window_count, window_amount FROM cases),
shared AS (
  SELECT DISTINCT a.ptnid AS patron_id, b.ptnid AS other FROM c a JOIN c b
    ON a.paperrefnum = b.paperrefnum AND a.paperrefnum <> '' AND a.ptnid <> b.ptnid
)
SELECT a.patron_id, (SELECT min(customername) FROM patrons WHERE customernumber = a.patron_id) AS customer_name,
       a.window_end, a.window_count, a.window_amount,
       min(c.lastmoddate) AS first_seen, max(c.lastmoddate) AS last_seen,
       count(DISTINCT CAST(c.lastmoddate AS DATE)) AS active_days, count(DISTINCT c.property) AS properties,
       CAST(sum(coalesce(c.creditamt, 0)) AS DECIMAL(24,2)) AS money_in,
       CAST(sum(coalesce(c.debitamt, 0)) AS DECIMAL(24,2)) AS money_out,
       (SELECT count(DISTINCT case_hash) FROM keyed_cases k
         WHERE k.patron_id = a.patron_id AND k.process_date < {_d(P)}) AS earlier_cases,
       (SELECT count(*) FROM shared s WHERE s.patron_id = a.patron_id) AS linked_patrons,
       (SELECT count(*) FROM shared s JOIN alerted o ON s.other = o.patron_id
         WHERE s.patron_id = a.patron_id) AS linked_alerted
FROM alerted a JOIN c ON c.ptnid = a.patron_id GROUP BY ALL"""

TICKET_LIFECYCLE_SQL = f"""WITH c AS {_newest_version("devtrans")},
tickets AS (SELECT * FROM c WHERE transid IS NOT NULL AND lastmoddate IS NOT NULL AND paperrefnum <> ''),
issues AS (
  SELECT * FROM tickets WHERE dttypid IN (
    SELECT dttypid FROM devtranstype GROUP BY 1 HAVING upper(trim(arg_max(dttypname, lastmoddate))) = 'TICKET OUT')
),
redemptions AS (
  SELECT * FROM tickets WHERE dttypid IN (SELECT dttypid FROM metricdefs WHERE metric = 'tito_redeemed')
),
matched AS (
  SELECT r.paperrefnum AS ref, r, i FROM redemptions r LEFT JOIN issues i
    ON i.paperrefnum = r.paperrefnum AND i.lastmoddate <= r.lastmoddate
  QUALIFY row_number() OVER (PARTITION BY r.property, r.transid
                             ORDER BY i.lastmoddate DESC NULLS LAST, i.transid, i.property) = 1
),
paired AS (
  SELECT * FROM matched
  UNION ALL
  SELECT paperrefnum, NULL, issues FROM issues
  WHERE (property, transid) NOT IN (SELECT (i.property, i.transid) FROM matched WHERE i.transid IS NOT NULL)
)
SELECT ref AS paperrefnum,
       CASE WHEN r.transid IS NULL THEN 'outstanding' WHEN i.transid IS NULL THEN 'no issue' ELSE 'redeemed' END AS status,
       i.property AS issue_property, i.transid AS issue_transid, i.ptnid AS issue_ptnid,
       i.lastmoddate AS issued_at, i.debitamt AS issue_amount,
       r.property AS redemption_property, r.transid AS redemption_transid, r.ptnid AS redemption_ptnid,
       r.lastmoddate AS redeemed_at, r.debitamt AS redemption_amount,
       coalesce(i.ptnid <> r.ptnid, false) AS other_patron
FROM paired"""
