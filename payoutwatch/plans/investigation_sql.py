"""Reference SQL (DuckDB dialect) for the jobs that look into patrons.

Standard settings as in ``rule_sql``: rule 20 in force and process date 2025-04-20.
"""

from __future__ import annotations

from payoutwatch.plans.rule_sql import _newest_version

PATRON_IDENTITY_MATCHES_SQL = """WITH names AS (
  SELECT DISTINCT customernumber AS id, array_to_string(list_sort(list_filter(
    string_split(regexp_replace(lower(strip_accents(customername)), '[^\\p{L}\\p{Nd}]', ' ', 'g'), ' '), lambda w: w <> '')), ' ') AS form
  FROM patrons WHERE customername IS NOT NULL
)
SELECT a.id AS patron_id, b.id AS other_id, CAST(min(levenshtein(a.form, b.form)) AS INTEGER) AS edits
FROM names a JOIN names b ON a.id < b.id
WHERE a.form <> '' AND b.form <> '' AND abs(length(a.form) - length(b.form)) <= 2 AND levenshtein(a.form, b.form) <= 2
GROUP BY ALL"""

STRUCTURED_PAYOUT_SESSIONS_SQL = f"""WITH c AS {_newest_version("devtrans")},
small AS (
  SELECT * FROM c WHERE ptnid IS NOT NULL AND lastmoddate IS NOT NULL AND debitamt > 0 AND debitamt < 1000.00
    AND dttypid IN (SELECT dttypid FROM metricdefs)
),
marked AS (
  SELECT *, lastmoddate > lag(lastmoddate) OVER (PARTITION BY ptnid ORDER BY lastmoddate) + INTERVAL 6 HOUR AS starts FROM small
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY ptnid ORDER BY lastmoddate) AS session FROM marked
)
SELECT ptnid AS patron_id, min(lastmoddate) AS started_at, max(lastmoddate) AS ended_at, count(*) AS payouts,
       CAST(sum(debitamt) AS DECIMAL(24,2)) AS amount, max(debitamt) AS largest, count(DISTINCT property) AS properties,
       (count(*) >= 3 AND sum(debitamt) > 5000.00) OR sum(debitamt) >= 10000.00 AS over_limit
FROM numbered GROUP BY ptnid, session HAVING count(*) >= 3 AND sum(debitamt) >= 1000.00"""

PATRON_HISTORY_LOOKUP_SQL = f"SELECT * FROM {_newest_version('devtrans')} WHERE ptnid = 7000000001"

SPLIT_IDENTITY_ALERTS_SQL = f"""WITH matches AS ({PATRON_IDENTITY_MATCHES_SQL}),
groups AS (
  SELECT patron_id, other_id AS member FROM matches UNION SELECT other_id, patron_id FROM matches
  UNION SELECT patron_id, patron_id FROM matches UNION SELECT other_id, other_id FROM matches
),
payouts AS (
  SELECT ptnid, transid, CAST(lastmoddate AS DATE) AS day, debitamt FROM {_newest_version("devtrans")} c
  JOIN (SELECT DISTINCT metric, dttypid, trans_source FROM metricdefs) m ON c.dttypid = m.dttypid
  WHERE c.dttypid IN (SELECT dttypid FROM devtranstype) AND debitamt >= 1000.00 AND ptnid IS NOT NULL AND lastmoddate IS NOT NULL
),
own AS (
  SELECT g.patron_id, e.day, g.member, count(p.transid) AS n, sum(p.debitamt) AS amount
  FROM groups g JOIN (SELECT DISTINCT ptnid, day FROM payouts) e ON g.patron_id = e.ptnid
  JOIN payouts p ON p.ptnid = g.member AND p.day BETWEEN e.day - 6 AND e.day
  GROUP BY ALL
)
SELECT patron_id, day AS window_end, count(*) AS patrons, CAST(sum(n) AS BIGINT) AS window_count,
       CAST(sum(amount) AS DECIMAL(24,2)) AS window_amount
FROM own GROUP BY patron_id, day
HAVING ((sum(n) >= 3 AND sum(amount) > 5000.00) OR sum(amount) >= 10000.00)
   AND NOT bool_or((n >= 3 AND amount > 5000.00) OR amount >= 10000.00)"""

CANCELLED_CREDIT_PLAY_SQL = f"""WITH c AS (
  SELECT *, debitamt > 0 AND dttypid IN (SELECT dttypid FROM metricdefs WHERE metric = 'cancel_credit_redeemed') AS cancelled
  FROM {_newest_version("devtrans")} WHERE transid IS NOT NULL AND ptnid IS NOT NULL AND devid IS NOT NULL AND lastmoddate IS NOT NULL
),
credits AS (
  SELECT *, (SELECT max(p.lastmoddate) FROM c p WHERE p.cancelled AND p.property = k.property AND p.devid = k.devid
             AND p.ptnid = k.ptnid AND p.lastmoddate < k.lastmoddate) AS previous
  FROM c k WHERE cancelled
)
SELECT *, CAST(amount AS DOUBLE) / CAST(money_in AS DOUBLE) AS returned_share FROM (
  SELECT k.property, k.transid, k.ptnid, k.devid, k.lastmoddate AS redeemed_at, k.debitamt AS amount,
         CAST(sum(i.creditamt) AS DECIMAL(24,2)) AS money_in
  FROM credits k JOIN c i ON i.property = k.property AND i.devid = k.devid AND i.ptnid = k.ptnid
   AND i.lastmoddate BETWEEN k.lastmoddate - INTERVAL 24 HOUR AND k.lastmoddate
   AND (k.previous IS NULL OR i.lastmoddate > k.previous)
  GROUP BY ALL)
WHERE money_in > 0"""
