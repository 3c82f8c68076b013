"""Reference SQL (DuckDB dialect) for the reports and data-quality checks.

Standard settings as in ``rule_sql``: rule 20 in force and process date 2025-04-20.
"""

from __future__ import annotations

from payoutwatch.plans.rule_sql import _CHAIN, _newest_version

_CURRENT_ALL = f"current_all AS {_newest_version('devtrans')}"
_RULE_METRICS = "'tito_redeemed', 'cancel_credit_redeemed', 'eg_jackpot_redeemed'"

ALERT_BRANCH_BREAKDOWN_SQL = f"""WITH {_CHAIN},
branches AS (
  SELECT patron_id, window_amount,
    CASE WHEN window_end < DATE '2025-04-13' THEN 'too_old'
         WHEN (window_count >= 3 AND window_amount > 5000.00) AND window_amount >= 10000.00 THEN 'both'
         WHEN (window_count >= 3 AND window_amount > 5000.00) THEN 'count_only'
         WHEN window_amount >= 10000.00 THEN 'amount_only' END AS branch
  FROM latest WHERE patron_id IS NOT NULL
)
SELECT branch, count(*) AS patrons, CAST(sum(window_amount) AS DECIMAL(24,2)) AS window_amount
FROM branches GROUP BY branch"""

RECENCY_DROPPED_PATRONS_SQL = f"""WITH {_CHAIN}
SELECT l.patron_id, l.window_start, l.window_end, l.window_count, l.window_amount,
       (SELECT min(customername) FROM patrons p WHERE p.customernumber = l.patron_id) AS customer_name
FROM latest l WHERE l.patron_id IS NOT NULL AND l.window_end < DATE '2025-04-13'"""

PATRON_DAILY_PAYOUTS_SQL = f"""WITH {_CURRENT_ALL}
SELECT c.ptnid AS patron_id, CAST(c.lastmoddate AS DATE) AS day, count(c.transid) AS payouts,
       CAST(sum(c.debitamt) AS DECIMAL(24,2)) AS amount, count(DISTINCT m.metric) AS metrics
FROM current_all c
JOIN (SELECT DISTINCT metric, dttypid FROM metricdefs WHERE metric IN ({_RULE_METRICS})) m ON c.dttypid = m.dttypid
WHERE c.dttypid IN (SELECT dttypid FROM devtranstype)
  AND c.lastmoddate IS NOT NULL AND c.debitamt >= 1000.00
GROUP BY 1, 2"""

PROPERTY_DAILY_PAYOUT_SUMMARY_SQL = f"""WITH {_CURRENT_ALL}
SELECT c.property, CAST(c.lastmoddate AS DATE) AS day, m.metric, count(*) AS rows,
       CAST(sum(c.debitamt) AS DECIMAL(24,2)) AS amount, count(DISTINCT c.ptnid) AS patrons,
       count(*) FILTER (WHERE c.ptnid IS NULL) AS uncarded, max(c.debitamt) AS max_amount
FROM current_all c JOIN (SELECT DISTINCT metric, dttypid FROM metricdefs) m ON c.dttypid = m.dttypid
WHERE c.lastmoddate IS NOT NULL
GROUP BY 1, 2, 3"""

TOP_PATRONS_BY_PAYOUT_SQL = f"""WITH {_CHAIN},
totals AS (
  SELECT patron_id, CAST(sum(amount) AS DECIMAL(24,2)) AS total, count(*) AS payouts
  FROM qualifying WHERE patron_id IS NOT NULL GROUP BY patron_id
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, patron_id ASC) AS INTEGER) AS rank, * FROM totals
)
SELECT r.rank, r.patron_id, r.total, r.payouts,
       (SELECT min(customername) FROM patrons p WHERE p.customernumber = r.patron_id) AS customer_name
FROM ranked r WHERE r.rank <= 100"""

PATRON_DAILY_WINDOW_SPINE_SQL = f"""WITH {_CHAIN},
pats AS (SELECT DISTINCT patron_id FROM qualifying WHERE patron_id IS NOT NULL),
ends AS (SELECT CAST(d AS DATE) AS window_end FROM range(DATE '2025-04-13', DATE '2025-04-20', INTERVAL 1 DAY) t(d)),
spine AS (
  SELECT p.patron_id, e.window_end,
    (SELECT count(q.txn_id) FROM qualifying q WHERE q.patron_id = p.patron_id
       AND q.window_end BETWEEN e.window_end - 6 AND e.window_end) AS window_count,
    (SELECT CAST(coalesce(sum(q.amount), 0) AS DECIMAL(24,2)) FROM qualifying q WHERE q.patron_id = p.patron_id
       AND q.window_end BETWEEN e.window_end - 6 AND e.window_end) AS window_amount
  FROM pats p, ends e
)
SELECT *, (window_count >= 3 AND window_amount > 5000.00) OR window_amount >= 10000.00 AS breach FROM spine"""

UNCARDED_PAYOUTS_SQL = f"""WITH {_CURRENT_ALL}
SELECT property, CAST(lastmoddate AS DATE) AS day, count(*) AS rows,
       CAST(sum(debitamt) AS DECIMAL(24,2)) AS amount, max(debitamt) AS largest,
       count(DISTINCT devid) AS devices
FROM current_all
WHERE ptnid IS NULL AND lastmoddate IS NOT NULL AND debitamt >= 1000.00
  AND dttypid IN (SELECT dttypid FROM metricdefs)
GROUP BY 1, 2"""

TYPED_SOURCE_SCAN_SQL = "SELECT * FROM devtrans"
LATEST_BY_PRIMARY_KEY_SQL = f"WITH {_CURRENT_ALL} SELECT * FROM current_all"
REFERENCE_TABLE_SCAN_SQL = """SELECT dttypid, arg_max(dttypname, lastmoddate) AS dttypname,
       max(lastmoddate) AS lastmoddate FROM devtranstype GROUP BY dttypid"""
PATRON_DIRECTORY_SCAN_SQL = "SELECT customernumber AS patron_id, customername AS customer_name FROM patrons"
_IN_FORCE = """in_force AS (
  SELECT rule_id, param_name, trim(arg_max(param_value, lastmoddate)) AS v
  FROM ruleparams GROUP BY rule_id, param_name
)"""
RULE_PARAMETER_LOOKUP_SQL = f"""WITH {_IN_FORCE}
SELECT
  TRY_CAST(max(v) FILTER (WHERE param_name = 'days_to_generate_rolling_window') AS INTEGER) AS preceding_days,
  TRY_CAST(max(v) FILTER (WHERE param_name = 'transactionAmountThreshold') AS DECIMAL(14,2)) AS min_amount,
  TRY_CAST(max(v) FILTER (WHERE param_name = 'transactionCountThreshold') AS INTEGER) AS min_count,
  TRY_CAST(max(v) FILTER (WHERE param_name = 'debitAmountThreshold_1') AS DECIMAL(14,2)) AS count_branch_amount,
  TRY_CAST(max(v) FILTER (WHERE param_name = 'debitAmountThreshold_2') AS DECIMAL(14,2)) AS amount_only_threshold,
  TRY_CAST(max(v) FILTER (WHERE param_name = 'RawDataLoadDays') AS INTEGER) AS load_days
FROM in_force WHERE rule_id = '20'"""
RULE_DIMENSION_SQL = f"""WITH {_IN_FORCE}
SELECT rule_id,
  max(v) FILTER (WHERE param_name = 'days_to_generate_rolling_window') AS days_to_generate_rolling_window,
  max(v) FILTER (WHERE param_name = 'transactionAmountThreshold') AS transactionAmountThreshold,
  max(v) FILTER (WHERE param_name = 'transactionCountThreshold') AS transactionCountThreshold,
  max(v) FILTER (WHERE param_name = 'debitAmountThreshold_1') AS debitAmountThreshold_1,
  max(v) FILTER (WHERE param_name = 'debitAmountThreshold_2') AS debitAmountThreshold_2,
  max(v) FILTER (WHERE param_name = 'RawDataLoadDays') AS RawDataLoadDays,
  count(DISTINCT param_name) AS param_count
FROM in_force GROUP BY rule_id"""

LEDGER_QUARANTINE_ROWS_SQL = """
SELECT load_date, property, 'null transid' AS reason, count(*) AS rows FROM devtrans
WHERE transid IS NULL GROUP BY 1, 2
UNION ALL
SELECT load_date, property, 'null lastmoddate' AS reason, count(*) AS rows FROM devtrans
WHERE lastmoddate IS NULL GROUP BY 1, 2"""

DUPLICATE_LEDGER_ROWS_SQL = """
SELECT property, transid, lastmoddate, load_date, count(*) AS copies
FROM devtrans WHERE transid IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2""".replace(
    "GROUP BY ALL",
    "GROUP BY transid, ptnid, dttypid, creditamt, debitamt, devid, compexpire, paperrefnum, checknum, "
    "lastmoddate, property, load_date",
)

_TIE = "ptnid, dttypid, creditamt, debitamt, devid, compexpire, paperrefnum, checknum"
_TIE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _TIE.split(", "))
VERSION_CHANGE_AUDIT_SQL = f"""WITH v AS (
  SELECT DISTINCT * FROM devtrans WHERE transid IS NOT NULL AND lastmoddate IS NOT NULL
),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY property, transid ORDER BY lastmoddate ASC, load_date DESC, {_TIE_ORDER}) AS rf,
    row_number() OVER (PARTITION BY property, transid ORDER BY lastmoddate DESC, load_date DESC, {_TIE_ORDER}) AS rl,
    count(DISTINCT lastmoddate) OVER (PARTITION BY property, transid) AS versions
  FROM v
)
SELECT f.property, f.transid, f.versions, f.lastmoddate AS first_modified, l.lastmoddate AS last_modified,
       f.debitamt AS first_debitamt, l.debitamt AS last_debitamt,
       f.checknum AS first_checknum, l.checknum AS last_checknum
FROM r f JOIN r l ON f.property = l.property AND f.transid = l.transid AND f.rf = 1 AND l.rl = 1
WHERE f.versions >= 2
  AND (f.debitamt IS DISTINCT FROM l.debitamt OR f.ptnid IS DISTINCT FROM l.ptnid
       OR f.checknum IS DISTINCT FROM l.checknum)"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT property, CAST(load_date - CAST(lastmoddate AS DATE) AS INTEGER) AS lag_days, count(*) AS rows,
       CAST(sum(debitamt) AS DECIMAL(24,2)) AS debit,
       count(*) FILTER (WHERE load_date - CAST(lastmoddate AS DATE) > 3) AS beyond_buffer
FROM devtrans WHERE lastmoddate IS NOT NULL GROUP BY 1, 2"""

UNKNOWN_TYPE_ROWS_SQL = f"""WITH {_CURRENT_ALL}
SELECT dttypid, property, count(*) AS rows, CAST(sum(debitamt) AS DECIMAL(24,2)) AS debit,
       min(lastmoddate) AS first_seen, max(lastmoddate) AS last_seen
FROM current_all
WHERE dttypid IS NULL OR dttypid NOT IN (SELECT dttypid FROM devtranstype)
GROUP BY 1, 2"""

ORPHAN_PATRON_ROWS_SQL = f"""WITH {_CURRENT_ALL}
SELECT ptnid, count(*) AS rows,
       count(*) FILTER (WHERE dttypid IN (SELECT dttypid FROM metricdefs)) AS payout_rows,
       CAST(sum(debitamt) AS DECIMAL(24,2)) AS debit, count(DISTINCT property) AS properties
FROM current_all
WHERE ptnid IS NOT NULL AND ptnid NOT IN (SELECT customernumber FROM patrons WHERE customernumber IS NOT NULL)
GROUP BY ptnid"""

DIRECTORY_NAME_CONFLICTS_SQL = """
SELECT customernumber,
       count(DISTINCT customername) + max(CASE WHEN customername IS NULL THEN 1 ELSE 0 END) AS names,
       min(customername) AS chosen_name,
       count(DISTINCT lower(trim(regexp_replace(customername, '\\s+', ' ', 'g')))) <= 1 AS differs_only_in_format
FROM patrons GROUP BY customernumber HAVING count(*) >= 2"""

TYPE_NAME_CHANGES_SQL = """
SELECT dttypid, count(*) AS versions, arg_min(dttypname, lastmoddate) AS oldest_name,
       arg_max(dttypname, lastmoddate) AS current_name,
       arg_min(dttypname, lastmoddate) IS DISTINCT FROM arg_max(dttypname, lastmoddate) AS renamed,
       upper(trim(regexp_replace(arg_min(dttypname, lastmoddate), '\\s+', ' ', 'g')))
         = upper(trim(regexp_replace(arg_max(dttypname, lastmoddate), '\\s+', ' ', 'g'))) AS format_only
FROM devtranstype GROUP BY dttypid HAVING count(*) >= 2"""

LOAD_COMPLETENESS_SQL = """WITH props AS (SELECT DISTINCT property FROM devtrans),
dates AS (
  SELECT CAST(d AS DATE) AS load_date
  FROM range((SELECT min(load_date) FROM devtrans), (SELECT max(load_date) FROM devtrans) + 1, INTERVAL 1 DAY) t(d)
),
counts AS (
  SELECT property, load_date, count(*) AS rows,
         count(*) FILTER (WHERE CAST(lastmoddate AS DATE) = load_date) AS events_same_day
  FROM devtrans GROUP BY 1, 2
)
SELECT p.property, d.load_date, coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) > 0 AS present,
       coalesce(c.events_same_day, 0) AS events_same_day
FROM props p CROSS JOIN dates d
LEFT JOIN counts c ON c.property = p.property AND c.load_date = d.load_date"""

SHARED_TICKET_REDEMPTIONS_SQL = f"""WITH {_CURRENT_ALL}
SELECT paperrefnum, count(DISTINCT ptnid) AS patrons, count(*) AS rows,
       CAST(sum(debitamt) AS DECIMAL(24,2)) AS debit, min(lastmoddate) AS first_seen, max(lastmoddate) AS last_seen
FROM current_all
WHERE ptnid IS NOT NULL AND paperrefnum IS NOT NULL AND paperrefnum <> ''
GROUP BY paperrefnum HAVING count(DISTINCT ptnid) >= 2"""

PATRON_TICKET_LINK_COMPONENTS_SQL = f"""WITH RECURSIVE {_CURRENT_ALL},
refs AS (
  SELECT DISTINCT paperrefnum AS ref, ptnid FROM current_all
  WHERE ptnid IS NOT NULL AND paperrefnum IS NOT NULL AND paperrefnum <> ''
),
edges AS (SELECT DISTINCT a.ptnid AS a, b.ptnid AS b FROM refs a JOIN refs b ON a.ref = b.ref AND a.ptnid <> b.ptnid),
reach(src, dst) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT r.src, e.b FROM reach r JOIN edges e ON r.dst = e.a
),
comp AS (SELECT src AS ptnid, min(dst) AS component_id FROM reach GROUP BY src)
SELECT ptnid, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""
