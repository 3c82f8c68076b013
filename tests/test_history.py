"""The version history shows the ledger as it stood on any past load date."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from payoutwatch.operators.versions import latest_by_primary_key
from payoutwatch.plans.history import ledger_as_of, ledger_version_history
from payoutwatch.plans.inputs import Tables
from payoutwatch.sources.ledger import in_load_window


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_history_restores_every_past_ledger(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    ledger = Tables(spark, folder).ledger.where("transid IS NOT NULL")
    history = ledger_version_history(spark, folder).cache()
    for day in (dt.date(2025, 3, 4), dt.date(2025, 4, 1), dt.date(2025, 4, 20), dt.date(2025, 6, 1)):
        stood = latest_by_primary_key(in_load_window(ledger, dt.date.min, day))
        restored = ledger_as_of(history, day)
        assert restored.exceptAll(stood).isEmpty() and stood.exceptAll(restored).isEmpty()
