"""The case store: five Parquet tables fed from a run's case rows.

Tables under one store folder:

- ``rule``: every rule's parameters, with a row for each change; reads give the newest,
- ``case``: one row per case fingerprint (written last; it marks a case as stored),
- ``case_attribute``: six name/value rows per case,
- ``case_creation``: one row per new case, stamped with run details,
- ``case_detail``: one row per case transaction with its JSON payload.

Plain Parquet has no MERGE, so an append is made repeatable instead: the new cases are
checkpointed first (so no read sees the run's own writes), every table is anti-joined
on its own key before its append, and the case table is appended last.  A rerun adds
nothing, and a run interrupted between tables completes on retry.  One writer at a
time is assumed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.config import MONEY_TOTAL, PARAMETER_NAMES, RuleParams, RunWindow
from payoutwatch.session import materialize

CASE_DIMENSION_COLUMNS = (
    "case_hash",
    "rule_id",
    "patron_id",
    "source",
    "window_start",
    "window_end",
    "window_count",
    "window_amount",
    "case_rows",
    "case_amount",
)
CASE_ATTRIBUTES = ("patron_id", "source", "window_start", "window_end", "window_count", "window_amount")

STORE_SCHEMAS = {
    "rule": T.StructType(
        [T.StructField("rule_id", T.StringType())]
        + [T.StructField(name, T.StringType()) for name in PARAMETER_NAMES]
        + [T.StructField("param_count", T.LongType())]
    ),
    "case": T.StructType(
        [
            T.StructField("case_hash", T.StringType()),
            T.StructField("rule_id", T.StringType()),
            T.StructField("patron_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("window_start", T.DateType()),
            T.StructField("window_end", T.DateType()),
            T.StructField("window_count", T.LongType()),
            T.StructField("window_amount", T.DecimalType(24, 2)),
            T.StructField("case_rows", T.LongType()),
            T.StructField("case_amount", T.DecimalType(24, 2)),
        ]
    ),
    "case_attribute": T.StructType(
        [
            T.StructField("case_hash", T.StringType()),
            T.StructField("attribute_name", T.StringType()),
            T.StructField("attribute_value", T.StringType()),
        ]
    ),
    "case_creation": T.StructType(
        [
            T.StructField("case_hash", T.StringType()),
            T.StructField("rule_id", T.StringType()),
            T.StructField("job_run_id", T.LongType()),
            T.StructField("source_name", T.StringType()),
            T.StructField("is_lookback", T.StringType()),
            T.StructField("review_start", T.DateType()),
            T.StructField("review_end", T.DateType()),
            T.StructField("process_date", T.DateType()),
        ]
    ),
    "case_detail": T.StructType(
        [
            T.StructField("case_hash", T.StringType()),
            T.StructField("property", T.StringType()),
            T.StructField("txn_id", T.LongType()),
            T.StructField("patron_id", T.LongType()),
            T.StructField("trans_attribute_val", T.StringType()),
            T.StructField("process_date", T.DateType()),
        ]
    ),
}
# The rule table numbers the changes of a rule's parameters.
RULE_LOG_SCHEMA = T.StructType([*STORE_SCHEMAS["rule"], T.StructField("change", T.LongType())])
STORE_KEYS = {
    "rule": ("rule_id",),
    "case": ("case_hash",),
    "case_attribute": ("case_hash", "attribute_name"),
    "case_creation": ("case_hash",),
    "case_detail": ("case_hash", "property", "txn_id"),
}


@dataclass(frozen=True)
class RunStamp:
    """What a case-creation row records about the run that raised the case."""

    job_run_id: int
    source_name: str
    is_lookback: str


def case_dimension(cases: DataFrame) -> DataFrame:
    """One row per non-NULL fingerprint with the values its rows share and its totals.

    ``window_amount`` is the whole window's total, shared by every case of the window.
    """
    return (
        cases.where(F.col("case_hash").isNotNull())
        .groupBy("case_hash")
        .agg(
            F.min("rule_id").alias("rule_id"),
            F.min("patron_id").alias("patron_id"),
            F.min("source").alias("source"),
            F.min("window_start").alias("window_start"),
            F.min("window_end").alias("window_end"),
            F.min("window_count").alias("window_count"),
            F.min("window_amount").alias("window_amount"),
            F.count(F.lit(1)).alias("case_rows"),
            F.sum("amount").cast(MONEY_TOTAL).alias("case_amount"),
        )
        .select(*CASE_DIMENSION_COLUMNS)
    )


def case_attribute_dimension(case_dim: DataFrame) -> DataFrame:
    """Six (attribute_name, attribute_value) rows per case, values as plain text."""
    as_text = case_dim.select(
        "case_hash",
        *[F.col(name).cast("string").alias(name) for name in CASE_ATTRIBUTES],
    )
    return as_text.unpivot(
        ["case_hash"], list(CASE_ATTRIBUTES), "attribute_name", "attribute_value"
    )


def case_creation_fact(case_dim: DataFrame, stamp: RunStamp, window: RunWindow) -> DataFrame:
    """One row per case with the run's id, source name, lookback flag and review span."""
    return case_dim.select(
        "case_hash",
        "rule_id",
        F.lit(stamp.job_run_id).cast("bigint").alias("job_run_id"),
        F.lit(stamp.source_name).alias("source_name"),
        F.lit(stamp.is_lookback).alias("is_lookback"),
        F.lit(window.review_start).alias("review_start"),
        F.lit(window.review_end).alias("review_end"),
        F.lit(window.process_date).alias("process_date"),
    )


def detail_payload():
    """The eight-field JSON payload of a case transaction; NULL fields are written as null."""
    payload = F.struct(
        F.col("patron_id").cast("bigint").alias("CustomerNumber"),
        F.col("customer_name").cast("string").alias("LegalCustomerName"),
        F.col("txn_type").cast("string").alias("TransactionType"),
        F.col("amount").cast("double").alias("TransactionDebitAmt"),
        F.col("window_amount").cast("double").alias("DebitAmt"),
        F.col("window_count").cast("bigint").alias("TotalCustomerTransactions"),
        F.col("paper_ref").cast("string").alias("PreviousValue"),
        F.col("check_num").cast("string").alias("Change_Attribute"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def case_detail_fact(cases: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per case transaction with a non-NULL fingerprint."""
    return cases.where(F.col("case_hash").isNotNull()).select(
        "case_hash",
        "property",
        "txn_id",
        "patron_id",
        detail_payload().alias("trans_attribute_val"),
        *extra,
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key, NULL equal to NULL, is not in ``right``."""
    other = right.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    condition = [left[k].eqNullSafe(other[f"_s_{k}"]) for k in keys]
    return left.join(other, condition, "left_anti")


def new_case_anti_join(cases: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Case rows with a fingerprint that the store does not hold yet."""
    return cases.where(F.col("case_hash").isNotNull()).join(
        stored_hashes.select("case_hash").where(F.col("case_hash").isNotNull()), "case_hash", "left_anti"
    )


class CaseStore:
    """A case store rooted at one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """A table of the store; of ``rule`` the newest row per rule."""
        rows = self._newest_rules() if table == "rule" else self._rows(table, STORE_SCHEMAS[table])
        return rows.select(*STORE_SCHEMAS[table].names)

    def _rows(self, table: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _newest_rules(self) -> DataFrame:
        """Each rule's row of the greatest ``change``; a row without a number is its first."""
        log = self._rows("rule", RULE_LOG_SCHEMA).fillna(0, ["change"])
        return log.groupBy("rule_id").agg(F.max_by(F.struct(*log.columns), "change").alias("row")).select("row.*")

    def stored_hashes(self) -> DataFrame:
        return self.read("case").select("case_hash")

    def _append(self, table: str, rows: DataFrame, keep: bool = False) -> DataFrame | None:
        """Append the rows whose key the table lacks.

        The table's file listing is fixed when the append is planned, so the anti-join
        never sees the rows being added.  With ``keep`` the added rows are checkpointed
        first and returned, so the caller sees exactly what was written.
        """
        fresh = null_safe_anti_join(
            rows.select(*STORE_SCHEMAS[table].names), self.read(table), STORE_KEYS[table]
        )
        if keep:
            fresh = materialize(fresh)
        fresh.write.mode("append").parquet(self.path(table))
        return fresh if keep else None

    def _refresh_rules(self, rows: DataFrame) -> None:
        """Append new rules and those whose parameters differ from the stored ones.

        Stored rows are never rewritten, so a write that fails loses none of them.
        """
        rows = rows.select(*STORE_SCHEMAS["rule"].names)
        stored = self._newest_rules()
        changed = null_safe_anti_join(rows, stored, rows.columns)
        numbers = stored.select("rule_id", (F.col("change") + 1).alias("change"))
        changed = changed.join(numbers, "rule_id", "left").fillna(0, ["change"])
        materialize(changed.select(*RULE_LOG_SCHEMA.names)).write.mode("append").parquet(self.path("rule"))

    def append_run(
        self,
        cases: DataFrame,
        rule_row: DataFrame,
        stamp: RunStamp,
        *rules: RuleParams,
    ) -> DataFrame:
        """Store the new cases of one or more runs; returns the case-detail rows added.

        ``cases`` holds case rows of ``rules`` with a ``process_date`` column.  A fingerprint
        raised on several process dates is stored once, under its first date.
        """
        candidates = new_case_anti_join(cases, self.stored_hashes())
        first_date = candidates.groupBy("case_hash").agg(F.min("process_date").alias("process_date"))
        new_rows = materialize(candidates.join(first_date, ["case_hash", "process_date"], "inner"))

        self._refresh_rules(rule_row)
        detail = case_detail_fact(new_rows, extra=("process_date",))
        added = self._append("case_detail", detail, keep=True)
        dims = case_dimension(new_rows)
        self._append("case_attribute", case_attribute_dimension(dims))
        creation = _creation_rows(dims, new_rows, stamp, rules)
        self._append("case_creation", creation)
        self._append("case", dims)
        return added


def _creation_rows(dims: DataFrame, new_rows: DataFrame, stamp: RunStamp, rules: Sequence[RuleParams]) -> DataFrame:
    """Creation facts whose review span follows each case's own rule and process date."""
    spans = F.create_map(*[F.lit(part) for rule in rules for part in (rule.rule_id, rule.review_span_days)])
    span = spans[F.col("rule_id")]
    dates = new_rows.select("case_hash", "process_date").dropDuplicates(["case_hash"])
    return dims.join(dates, "case_hash").select(
        "case_hash",
        "rule_id",
        F.lit(stamp.job_run_id).cast("bigint").alias("job_run_id"),
        F.lit(stamp.source_name).alias("source_name"),
        F.lit(stamp.is_lookback).alias("is_lookback"),
        F.date_sub("process_date", span).alias("review_start"),
        F.date_sub("process_date", 1).alias("review_end"),
        "process_date",
    )


def with_process_date(cases: DataFrame, process_date: dt.date) -> DataFrame:
    return cases.withColumn("process_date", F.lit(process_date))
