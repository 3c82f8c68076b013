"""Typed configuration: rule parameters, run settings and column names."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Names under which a rule's parameters are stored in the parameter table, mapped to
# the typed fields of RuleParams that hold them.
PARAMETER_NAMES = {
    "days_to_generate_rolling_window": "preceding_days",
    "transactionAmountThreshold": "min_amount",
    "transactionCountThreshold": "min_count",
    "debitAmountThreshold_1": "count_branch_amount",
    "debitAmountThreshold_2": "amount_only_threshold",
    "RawDataLoadDays": "load_days",
}

# Metrics whose payouts the cancel-credit-and-jackpot rule pools, in the order the
# rule combines them.
RULE_METRICS = ("tito_redeemed", "cancel_credit_redeemed", "eg_jackpot_redeemed")

# Days of files loaded beyond RawDataLoadDays, so rows that arrive late still count.
LOAD_BUFFER_DAYS = 3

MONEY = "decimal(14,2)"
MONEY_TOTAL = "decimal(24,2)"

# Ledger columns as declared, plus the two layout columns of the daily files.
LEDGER_COLUMNS = (
    ("transid", "bigint"),
    ("ptnid", "bigint"),
    ("dttypid", "bigint"),
    ("creditamt", MONEY),
    ("debitamt", MONEY),
    ("devid", "bigint"),
    ("compexpire", "timestamp_ntz"),
    ("paperrefnum", "string"),
    ("checknum", "string"),
    ("lastmoddate", "timestamp_ntz"),
    ("property", "string"),
    ("load_date", "date"),
)
LEDGER_NAMES = tuple(name for name, _ in LEDGER_COLUMNS)

# Columns of a metric row, shared by every metric.
METRIC_COLUMNS = (
    "source",
    "property",
    "patron_id",
    "txn_id",
    "txn_ts",
    "txn_type",
    "amount",
    "paper_ref",
    "check_num",
)
WINDOW_COLUMNS = ("window_start", "window_end", "window_count", "window_amount")
ROLLING_COLUMNS = METRIC_COLUMNS + WINDOW_COLUMNS
CASE_COLUMNS = ROLLING_COLUMNS + ("case_hash", "customer_name", "rule_id")
_CASE_TYPES = {
    "patron_id": "bigint", "txn_id": "bigint", "txn_ts": "timestamp_ntz", "amount": MONEY,
    "window_start": "date", "window_end": "date", "window_count": "bigint", "window_amount": MONEY_TOTAL,
}
CASE_SCHEMA = ", ".join(f"{name} {_CASE_TYPES.get(name, 'string')}" for name in CASE_COLUMNS)


@dataclass(frozen=True)
class RuleParams:
    """Thresholds of one monitoring rule, typed.

    A field is None where the parameter is missing; its condition then does not apply.

    preceding_days (N): days before the window's last day; a window spans N+1 days.
    min_amount (F): inclusive floor for a single payout.
    min_count (K), count_branch_amount (A1): count branch, count >= K and total > A1.
    amount_only_threshold (A2): amount branch, total >= A2.
    load_days (L): days of files to load before the buffer.
    """

    rule_id: str
    preceding_days: int
    min_amount: Decimal | None
    min_count: int | None
    count_branch_amount: Decimal | None
    amount_only_threshold: Decimal | None
    load_days: int | None
    review_days: int | None = None

    @property
    def review_span_days(self) -> int:
        """Days of events under review; 7 + N unless overridden."""
        return self.review_days if self.review_days is not None else 7 + self.preceding_days


@dataclass(frozen=True)
class RunWindow:
    """Dates derived from one process date P under a rule's parameters."""

    process_date: dt.date
    params: RuleParams

    @property
    def review_end(self) -> dt.date:
        """E: the last day under review, the day before the process date."""
        return self.process_date - dt.timedelta(days=1)

    @property
    def review_start(self) -> dt.date:
        return self.review_end - dt.timedelta(days=self.params.review_span_days - 1)

    @property
    def recency_floor(self) -> dt.date:
        """Earliest end day of a window still reported by this run: E - N."""
        return self.review_end - dt.timedelta(days=self.params.preceding_days)

    @property
    def load_start(self) -> dt.date:
        """First load date read: P - (L + buffer - 1), or every earlier date without L."""
        if self.params.load_days is None:
            return dt.date.min
        return self.process_date - dt.timedelta(days=self.params.load_days + LOAD_BUFFER_DAYS - 1)

    @property
    def load_end(self) -> dt.date:
        return self.process_date


@dataclass(frozen=True)
class JobSettings:
    """Run settings of the catalogued jobs: which rule, which day, how to stamp cases.

    ``rule_ids``, ``metrics`` and ``ledger_columns`` steer the run of several rules: the
    rules to evaluate (None: all in the parameter table), the metrics they pool and the
    declared (column, type) pairs of the ledger.
    """

    rule_id: str = "20"
    rule_ids: tuple[str, ...] | None = None
    metrics: tuple[str, ...] = RULE_METRICS
    ledger_columns: tuple[tuple[str, str], ...] = LEDGER_COLUMNS
    process_date: dt.date = dt.date(2025, 4, 20)
    backfill_first: dt.date = dt.date(2025, 4, 14)
    backfill_last: dt.date = dt.date(2025, 4, 20)
    backfill_step_days: int = 14
    job_run_id: int = 1
    source_name: str = "LEDGER"
    is_lookback: str = "0"
    sweep_min_amount: tuple = (Decimal("500.00"), Decimal("1000.00"))
    sweep_min_count: tuple = (3, 5)
    sweep_count_branch_amount: tuple = (Decimal("5000.00"),)
    sweep_amount_only_threshold: tuple = (Decimal("10000.00"), Decimal("20000.00"))
    top_patrons: int = 100
    looked_up_patron: int = 7000000001
    stream_first_process_date: dt.date = dt.date(2025, 3, 2)


DEFAULT_SETTINGS = JobSettings()
