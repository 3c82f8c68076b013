"""The input tables of a run, read once and shared by the plans built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from payoutwatch.config import LEDGER_COLUMNS, LEDGER_NAMES, RULE_METRICS, RuleParams, RunWindow
from payoutwatch.operators.metrics import metric_rows, review_window_filter
from payoutwatch.operators.versions import latest_by_primary_key
from payoutwatch.sources.directory import patron_directory
from payoutwatch.sources.ledger import in_load_window, load_window_scan, typed_ledger
from payoutwatch.sources.params import load_rule_params
from payoutwatch.sources.reference import current_types, metric_definitions
from payoutwatch.sources.tables import read_table


@dataclass
class Tables:
    """Lazy handles on the five input tables, in one folder or each at its own location."""

    spark: SparkSession
    tables_dir: str | Mapping[str, str]
    ledger_columns: Sequence[tuple[str, str]] = LEDGER_COLUMNS

    @cached_property
    def ledger(self) -> DataFrame:
        return typed_ledger(read_table(self.spark, self.tables_dir, "devtrans"), self.ledger_columns)

    @cached_property
    def types(self) -> DataFrame:
        return current_types(read_table(self.spark, self.tables_dir, "devtranstype"))

    @cached_property
    def metricdefs(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "metricdefs")

    @cached_property
    def ruleparams(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "ruleparams")

    @cached_property
    def patrons(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "patrons")

    @cached_property
    def directory(self) -> DataFrame:
        return patron_directory(self.patrons)

    def rule(self, rule_id: str) -> RuleParams:
        return load_rule_params(self.ruleparams, rule_id)

    def rule_definitions(self) -> DataFrame:
        return metric_definitions(self.metricdefs, RULE_METRICS)

    def current_ledger(self, upto: str = LEDGER_NAMES[-1], loaded_by: dt.date = dt.date.max) -> DataFrame:
        """The newest version of every transaction among the files loaded by a date (default: all).

        Versions equal in time and load date are told apart column by column in table
        order.  A caller that needs no column after ``upto`` gets the same values from
        the columns up to there, and only these are read and shuffled.
        """
        needed = LEDGER_NAMES[: LEDGER_NAMES.index(upto) + 1]
        loaded = self.ledger if loaded_by == dt.date.max else in_load_window(self.ledger, dt.date.min, loaded_by)
        return latest_by_primary_key(
            loaded.select([c for c in LEDGER_NAMES if c in (*needed, "lastmoddate", "property", "load_date")])
        )


@dataclass(frozen=True)
class Run:
    """One evaluation of a rule for one process date."""

    tables: Tables
    params: RuleParams
    process_date: dt.date
    with_later_loads: bool = False
    metrics: Sequence[str] = RULE_METRICS

    @property
    def window(self) -> RunWindow:
        return RunWindow(self.process_date, self.params)

    def loaded(self) -> DataFrame:
        """The run's load window; with ``with_later_loads`` also every file loaded since,
        to see how later versions restate the run."""
        if self.with_later_loads:
            return in_load_window(self.tables.ledger, self.window.load_start, dt.date.max)
        return load_window_scan(self.tables.ledger, self.params, self.process_date)

    def in_span(self) -> DataFrame:
        return review_window_filter(self.loaded(), self.window)

    def metric_rows(self, metrics: Sequence[str] | None = None) -> DataFrame:
        """Rows of the given metrics, by default those that the run pools."""
        defs = metric_definitions(self.tables.metricdefs, metrics or self.metrics)
        return metric_rows(self.in_span(), defs, self.tables.types)

