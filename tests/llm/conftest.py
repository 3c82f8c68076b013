"""Small tables for the operator tests; all rows are made up for them."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    """Builds documents from (doc_id, text) rows with further columns, one named like a result's."""

    def build(*rows):
        return spark.createDataFrame(
            [(i, t, "x", None if t is None else len(t)) for i, t in rows], "doc_id long, text string, kept string, n_chars long"
        )

    return build
