"""Keep the newest version of each ledger transaction."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payoutwatch.config import LEDGER_NAMES
from payoutwatch.functions.columns import preference_order

KEY = ("property", "transid")


def newest_version_order(columns: Sequence[str]) -> list:
    """Greatest lastmoddate (NULL lowest), then greatest load_date, then the smallest
    remaining columns in table order, NULLs last."""
    rest = [c for c in columns if c not in (*KEY, "lastmoddate", "load_date")]
    return preference_order(
        [F.col("lastmoddate").desc_nulls_last(), F.col("load_date").desc_nulls_last()], rest
    )


def details_of(ledger: DataFrame, wanted: Column) -> DataFrame:
    """The ledger with the columns after ``debitamt`` only where ``wanted`` holds, else NULL.

    For callers that drop all other rows once versions are compared.  ``wanted`` may depend on
    columns up to ``debitamt``: versions that differ in it are then told apart by these.
    """
    late = LEDGER_NAMES[LEDGER_NAMES.index("debitamt") + 1 :]
    details = [c for c in late if c not in (*KEY, "lastmoddate", "load_date")]
    return ledger.withColumns({c: F.when(wanted, F.col(c)) for c in details})


def _version_window(columns: Sequence[str], scope: Sequence[str] = ()) -> WindowSpec:
    """A key's versions, newest first; rows without a transid are apart, by their content."""
    unkeyed = F.when(F.col("transid").isNull(), F.xxhash64(*columns))
    return Window.partitionBy(*scope, *KEY, unkeyed).orderBy(*newest_version_order(columns))


def with_newer_loads(ledger: DataFrame) -> DataFrame:
    """Every row with ``newer_loads``, the load dates on which a newer version of its key came.

    One pass tells for any span of load dates which version is current in it: a row inside
    the span none of whose ``newer_loads`` lies there.  The array holds each date once, so
    it stays short however often a key is delivered.  An exact repeat counts as newer than
    its copy; rows without a transid have no versions and get an empty array.
    """
    columns = [c for c in ledger.columns if c in LEDGER_NAMES]
    newer = _version_window(columns).rowsBetween(Window.unboundedPreceding, -1)
    return ledger.withColumn("newer_loads", F.collect_set("load_date").over(newer)).withColumn(
        "newer_loads", F.when(F.col("transid").isNull(), F.slice("newer_loads", 1, 0)).otherwise(F.col("newer_loads"))
    )


def latest_by_primary_key(ledger: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per (scope, property, transid): the newest version.

    Exact repeats become one row; the same id at two properties stays two rows.  Rows
    with a NULL transid have no key and pass through unchanged, repeats kept: each gets
    a private window partition keyed by a hash of its content, so they neither pile up
    in one task nor need a second scan of the input.  The shuffle is on the key, which
    no hot patron or property can skew.
    """
    columns = [c for c in ledger.columns if c in LEDGER_NAMES]
    return (
        ledger.withColumn("_version_rank", F.row_number().over(_version_window(columns, scope)))
        .where((F.col("_version_rank") == 1) | F.col("transid").isNull())
        .drop("_version_rank")
    )
