"""Scalar column expressions.  All of them are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from payoutwatch.config import MONEY


def day_of(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp, with no time-zone shift."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def date_lit(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def money_lit(value: Decimal | str | int, type_name: str = MONEY) -> Column:
    """A money constant, compared as a decimal rather than a double."""
    return F.lit(Decimal(str(value))).cast(type_name)


def breach_condition(
    count: Column,
    amount: Column,
    min_count: Column | int | None,
    count_branch_amount: Column | Decimal | None,
    amount_only_threshold: Column | Decimal | None,
) -> Column:
    """(count >= K and amount > A1) or amount >= A2: K and A2 inclusive, A1 strict.

    A NULL part makes a branch fail rather than the whole condition NULL, so the result
    is always a plain Boolean.  A threshold of None drops its own comparison; a branch
    left without any never breaches.
    """
    count_branch = []
    if min_count is not None:
        count_branch.append(count >= min_count)
    if count_branch_amount is not None:
        count_branch.append(amount > _money(count_branch_amount))
    amount_branch = [] if amount_only_threshold is None else [amount >= _money(amount_only_threshold)]
    branches = [reduce(Column.__and__, branch) for branch in (count_branch, amount_branch) if branch]
    return reduce(Column.__or__, [F.coalesce(branch, F.lit(False)) for branch in branches], F.lit(False))


def _money(value: Column | Decimal) -> Column:
    return value if isinstance(value, Column) else money_lit(value)


def preference_order(first: Iterable[Column], rest: Iterable[str]) -> list[Column]:
    """An ordering that puts `first` ahead, then the smallest `rest`, NULLs last.

    Used wherever one row of a group must be chosen deterministically.
    """
    return list(first) + [F.col(c).asc_nulls_last() for c in rest]


def normalised_text(col: Column | str, upper: bool = False) -> Column:
    """Trim, collapse inner white space to one space and fold case."""
    c = F.col(col) if isinstance(col, str) else col
    squeezed = F.trim(F.regexp_replace(c, r"\s+", " "))
    return F.upper(squeezed) if upper else F.lower(squeezed)
