"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("devtrans", "devtranstype", "metricdefs", "ruleparams", "patrons")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return ("dec", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("float", "nan")
        return ("dec", str(Decimal(repr(value)).normalize()) if value != 0 else "0")
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("dec", str(Decimal(value)))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, str):
        stripped = value.strip()
        if stripped.startswith("{") and stripped.endswith("}"):
            try:
                parsed = json.loads(value)
                return ("json", tuple(sorted((k, _norm(v)) for k, v in parsed.items())))
            except ValueError:
                pass
        return ("str", value)
    return ("other", repr(value))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same_rows(df, tables_dir: str, sql: str) -> int:
    """Assert that the Spark DataFrame and the SQL return the same multiset of rows,
    column by column in the DataFrame's order.  Returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    lower = [c.lower() for c in d_cols]
    missing = [c for c in s_cols if c.lower() not in lower]
    assert not missing, f"columns missing from the SQL result: {missing}"
    order = [lower.index(c.lower()) for c in s_cols]
    left = Counter(tuple(_norm(v) for v in row) for row in s_rows)
    right = Counter(tuple(_norm(row[i]) for i in order) for row in d_rows)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_sql = list((right - left).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}"
        )
    return len(s_rows)
