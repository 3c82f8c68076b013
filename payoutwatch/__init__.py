"""payoutwatch: payout monitoring for a gaming-device ledger, written as Spark jobs.

The library loads a typed transaction ledger, keeps the current version of every
transaction, turns ticket, cancel-credit and jackpot payouts into metric rows,
computes each patron's rolling seven-day count and total, flags windows that breach
configurable thresholds and turns the supporting transactions into fingerprinted
cases that can be stored repeatably or backfilled over past dates.  Data-quality,
reporting, approximate and streaming jobs sit beside the rule.

Every job is a DataFrame plan: Catalyst prunes, pushes filters into the Parquet scan
and picks join strategies; Python runs only inside Arrow-batched tasks where a plan
needs ordered streaming work (the case fingerprint and the heavy-hitter sketch).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
