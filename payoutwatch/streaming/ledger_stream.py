"""The ledger as a stream: file source, version log and derived tables kept current.

Every micro-batch appends its valid rows to a version log partitioned by load date and
batch id (a replayed batch overwrites its own partitions, so nothing is counted twice)
and invalid rows to a quarantine beside it.  The log alone holds state.  Everything else
is derived from it, day by day: a batch finds the event days on which its transactions
have versions, works out the current rows of these days from the log, and replaces the
days in its table.  A batch stopped at any point can thus simply run again.  Case alerts
read only the load dates their runs need.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.config import LEDGER_COLUMNS, LEDGER_NAMES, ROLLING_COLUMNS, RULE_METRICS, RuleParams
from payoutwatch.functions.columns import date_lit, day_of
from payoutwatch.operators import metrics, rolling, versions
from payoutwatch.operators.versions import KEY
from payoutwatch.operators.store import null_safe_anti_join
from payoutwatch.session import materialize
from payoutwatch.sources.ledger import quarantined_rows, typed_ledger, valid_rows
from payoutwatch.sources.reference import metric_definitions

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "decimal(14,2)": T.DecimalType(14, 2),
    "timestamp_ntz": T.TimestampNTZType(),
    "string": T.StringType(),
    "date": T.DateType(),
}
LEDGER_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in LEDGER_COLUMNS])


def ledger_file_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ledger rows from Parquet files landing under ``landing``.

    Files are taken oldest first; ``files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return typed_ledger(reader.parquet(landing))


# Conditions that Spark reports for a table that holds no file yet.
NO_ROWS_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NO_ROWS_YET:
            raise
        return None


class VersionLog:
    """Append-only store of ledger versions under one folder, partitioned by load date.

    Each micro-batch writes its rows under (load_date, batch_id) partitions with dynamic
    overwrite, so a replayed batch replaces exactly its own files, and readers that need
    a span of load dates prune to it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch's valid and invalid rows under its batch id; returns them as logged."""
        rows = typed_ledger(batch).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(valid_rows(rows), self.log_path, "load_date", "batch_id")
        _overwrite_partitions(quarantined_rows(rows), self.quarantine_path, "load_date", "batch_id")
        return self.ledger(batches=F.col("batch_id") == batch_id)

    def versions(
        self, first_load: dt.date | None = None, last_load: dt.date | None = None, batches: Column | None = None
    ) -> DataFrame:
        """Valid versions appended so far (a replayed batch appears once), optionally
        only those of a span of load dates or of the ``batches`` for which a condition holds."""
        logged = _read_or_none(self.spark, self.log_path)
        if logged is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return _load_span(logged, first_load, last_load, batches).select(*LEDGER_NAMES)

    def current(self) -> DataFrame:
        """The newest version of every valid transaction in the log."""
        return versions.latest_by_primary_key(self.versions())

    def quarantine(
        self, first_load: dt.date | None = None, last_load: dt.date | None = None, batches: Column | None = None
    ) -> DataFrame:
        logged = _read_or_none(self.spark, self.quarantine_path)
        if logged is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA).withColumn("reason", F.lit(None).cast("string"))
        return _load_span(logged, first_load, last_load, batches).select(*LEDGER_NAMES, "reason")

    def ledger(self, valid_only: bool = False, batches: Column | None = None) -> DataFrame:
        return self.versions(batches=batches) if valid_only else self.all_rows(batches=batches)

    def changed_days(
        self, batch: DataFrame, valid_only: bool = False, batch_id: int | None = None
    ) -> list[dt.date | None]:
        """The event days whose current rows a logged batch may have changed.

        These are the days of its rows and of all other versions of the same transactions.
        Only keys and times of the log are read, and with ``batch_id`` only those of other
        batches.  Keys are compared by hash: one that meets another adds a day at worst.
        """
        batch = valid_rows(batch) if valid_only else batch
        others = None if batch_id is None else F.col("batch_id") != batch_id
        key, day = F.xxhash64(*KEY).alias("key"), day_of("lastmoddate").alias("day")
        keyed = F.col("transid").isNotNull()
        versions_of_keys = self.ledger(valid_only, others).where(keyed).select(key, day).join(
            batch.where(keyed).select(key), "key", "left_semi"
        )
        days = [r["day"] for r in versions_of_keys.select("day").union(batch.select(day)).distinct().collect()]
        return sorted(days, key=lambda d: (d is None, d))

    def current_on(
        self, days: list[dt.date | None], valid_only: bool = False, details: Column | None = None
    ) -> DataFrame:
        """Current rows of the given event days, with their ``day``; None stands for undated rows.

        A newer version is never dated earlier, so older rows of the log aren't read.  Rows
        without a transaction id count each time they arrived.  With a condition ``details``,
        other rows lack the columns after ``debitamt`` (see ``versions.details_of``).
        """
        ledger, dated = self.ledger(valid_only), [d for d in days if d is not None]
        if details is not None:
            ledger = versions.details_of(ledger, details)
        first = date_lit(min(dated, default=dt.date.max)).cast("timestamp_ntz")
        current = versions.latest_by_primary_key(ledger.where(F.col("lastmoddate") >= first)).where(
            day_of("lastmoddate").isin(dated) if dated else F.lit(False)
        )
        if None in days:
            undated = ledger.where(F.col("lastmoddate").isNull())
            rivals = ledger.where(F.col("lastmoddate").isNotNull()).join(undated.select(*KEY), [*KEY], "left_semi")
            newest = versions.latest_by_primary_key(undated.unionByName(rivals))
            current = current.unionByName(newest.where(F.col("lastmoddate").isNull()))
        return current.withColumn("day", day_of("lastmoddate"))

    def all_rows(
        self, first_load: dt.date | None = None, last_load: dt.date | None = None, batches: Column | None = None
    ) -> DataFrame:
        """Valid and quarantined rows alike, in ledger columns."""
        return self.versions(first_load, last_load, batches).unionByName(
            self.quarantine(first_load, last_load, batches).drop("reason")
        )


def _load_span(
    df: DataFrame, first: dt.date | None, last: dt.date | None, batches: Column | None = None
) -> DataFrame:
    if batches is not None:
        df = df.where(batches)
    if first is not None:
        df = df.where(F.col("load_date") >= date_lit(first))
    if last is not None:
        df = df.where(F.col("load_date") <= date_lit(last))
    return df


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything available now, one micro-batch at a time, then stop.

    The checkpoint records finished batches; a restart resumes after the last one and
    replays an unfinished one, which every handler here makes repeatable.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def _overwrite_days(df: DataFrame, path: str, column: str, days: list) -> None:
    """Replace the partitions of ``days`` with ``df``'s rows, emptying those it has none for.

    Dynamic overwrite only touches partitions that receive rows, so each listed day also
    gets one marker row (``_marker``), which readers drop.
    """
    spark = df.sparkSession
    markers = spark.createDataFrame([(d,) for d in days], T.StructType([T.StructField(column, T.DateType())]))
    marked = df.withColumn("_marker", F.lit(False)).unionByName(
        markers.withColumn("_marker", F.lit(True)), allowMissingColumns=True
    )
    _overwrite_partitions(marked, path, column)


def _read_days(spark: SparkSession, path: str) -> DataFrame | None:
    written = _read_or_none(spark, path)
    return None if written is None else written.where(~F.col("_marker")).drop("_marker")


def _day_list(days: DataFrame) -> list[dt.date]:
    """The distinct days a batch touches: at most a few per load date, so a short list."""
    return sorted(r["day"] for r in days.distinct().collect())


def ledger_stream_ingest(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Ingest landing files: log every version, quarantine invalid rows and merge newer
    versions into the target table by (property, transid); returns the target.

    The target lies by event day, and a batch rewrites the days that it changes."""
    log = VersionLog(spark, root)
    target = f"{root}/target"

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = log.changed_days(log.append(batch, batch_id), valid_only=True, batch_id=batch_id)
        if days:
            _overwrite_days(log.current_on(days, valid_only=True), target, "day", days)

    run_stream(ledger_file_stream(spark, landing, files_per_trigger), handle, f"{root}/_checkpoint")
    written = _read_days(spark, target)
    return spark.createDataFrame([], LEDGER_SCHEMA) if written is None else written.select(*LEDGER_NAMES)


def streaming_duplicate_drop(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int | None = 1
) -> DataFrame:
    """Each distinct ledger row once, as files stream in.

    Copies share their load date.  A batch therefore drops its own copies and those of
    rows that earlier batches wrote for the same load dates, however late they arrive.
    Rows lie under their load date and batch, so a replayed batch replaces its own rows.
    """
    sink = f"{root}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(LEDGER_NAMES)
        written = _read_or_none(spark, sink)
        if written is not None:
            dates = [r[0] for r in batch.select("load_date").distinct().collect()]
            earlier = written.where(F.col("load_date").isin(dates) & (F.col("batch_id") != batch_id))
            known = [r[0] for r in earlier.select("load_date").distinct().collect()]
            if known:  # rows of other load dates have no copies there and aren't shuffled again
                late = F.coalesce(F.col("load_date").isin(known), F.lit(False))
                new = null_safe_anti_join(rows.where(late), typed_ledger(earlier), LEDGER_NAMES)
                rows = rows.where(~late).unionByName(new)
        _overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), sink, "load_date", "batch_id")

    run_stream(ledger_file_stream(spark, landing, files_per_trigger), handle, f"{root}/_checkpoint")
    written = _read_or_none(spark, sink)
    return spark.createDataFrame([], LEDGER_SCHEMA) if written is None else typed_ledger(written).select(*LEDGER_NAMES)


def streaming_property_daily_totals(
    spark: SparkSession,
    landing: str,
    root: str,
    metricdefs: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Per-property daily payout totals, recomputed for the days each batch changes.

    Only the event days a batch changed (new rows, and the days superseded versions are
    leaving) are re-summarised and their partitions replaced.  Rows without a transaction id count each time they arrive.
    """
    log = VersionLog(spark, root)
    defs = materialize(metricdefs.select("dttypid", "metric").distinct())
    totals_path = f"{root}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = [d for d in log.changed_days(log.append(batch, batch_id), batch_id=batch_id) if d is not None]
        if not days:
            return
        payouts = log.current_on(days, details=F.lit(False)).drop("day").join(defs, "dttypid")
        _overwrite_days(summarize(payouts), totals_path, "day", days)

    run_stream(ledger_file_stream(spark, landing, files_per_trigger), handle, f"{root}/_checkpoint")
    totals = _read_days(spark, totals_path)
    if totals is None:
        totals = summarize(log.all_rows().where(F.col("lastmoddate").isNotNull()).join(defs, "dttypid"))
    return totals.select("property", "day", "metric", "rows", "amount", "patrons", "uncarded", "max_amount")


def streaming_rolling_window_transactions(
    spark: SparkSession,
    landing: str,
    root: str,
    metricdefs: DataFrame,
    types: DataFrame,
    params: RuleParams,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Each qualifying payout's rolling count and total, kept current as files land.

    A batch changes the windows ending on the days it changed and the N days after;
    those end days are recomputed from the current rows of the N days before them and their
    partitions replaced.
    """
    log = VersionLog(spark, root)
    n = params.preceding_days
    defs = metric_definitions(metricdefs, RULE_METRICS)
    out_path = f"{root}/rolling"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = log.changed_days(log.append(batch, batch_id), batch_id=batch_id)
        if not changed:
            return
        dated = [d for d in changed if d is not None]
        ends = sorted({d + dt.timedelta(days=k) for d in dated for k in range(n + 1)})
        reach = sorted({e - dt.timedelta(days=k) for e in ends for k in range(n + 1)})
        undated = None in changed
        source_days = reach + ([None] if undated else [])
        payouts = rolling.reaches_floor("debitamt", params.min_amount)
        rows = metrics.metric_rows(log.current_on(source_days, details=payouts).drop("day"), defs, types)
        result = rolling.rolling_window_transactions(rows, params).where(_in_days_column("window_end", ends, undated))
        _overwrite_days(materialize(result), out_path, "window_end", ends + ([None] if undated else []))

    run_stream(ledger_file_stream(spark, landing, files_per_trigger), handle, f"{root}/_checkpoint")
    written = _read_days(spark, out_path)
    if written is None:
        written = rolling.rolling_window_transactions(metrics.metric_rows(log.all_rows(), defs, types), params)
    return written.select(*ROLLING_COLUMNS)


def _in_days_column(column: str, days: list, with_null: bool) -> Column:
    condition = F.col(column).isin(days) if days else F.lit(False)
    return condition | F.col(column).isNull() if with_null else condition


def streaming_case_alerts(
    spark: SparkSession,
    landing: str,
    root: str,
    evaluate: Callable[[DataFrame, dt.date, dt.date], DataFrame],
    store: Callable[[DataFrame], None],
    first_process_date: dt.date,
    load_reach_days: int,
    files_per_trigger: int | None = 1,
    last_date_complete: bool = True,
) -> DataFrame:
    """Evaluate the rule for each load date once all its files are in.

    Files land in load-date order, so a date is complete when a later one begins.  The
    newest date is evaluated after all files at hand are read; pass ``last_date_complete``
    as False to hold it until the next date begins.  A file that lands later still has its
    date and those after it evaluated again, and their results replaced.

    ``evaluate(ledger, first, last)`` returns case rows keyed by process date; it is given
    only the logged rows of the load dates those runs read (``load_reach_days`` before the
    first through the last), pruned by partition, so a batch's work does not grow with the
    log.  ``store`` appends new cases to a case store and must be repeatable.
    """
    log = VersionLog(spark, root)
    out_path, progress_path = f"{root}/cases", f"{root}/evaluated"
    one_day = dt.timedelta(days=1)

    def evaluated_to() -> dt.date:
        progress = _read_or_none(spark, progress_path)
        last = None if progress is None else progress.agg(F.max("last_date")).first()[0]
        return last or first_process_date - one_day

    def newest_waiting(done: dt.date) -> dt.date | None:
        return log.all_rows(first_load=done + one_day).agg(F.max("load_date")).first()[0]

    def evaluate_dates(first: dt.date, last: dt.date) -> None:
        if first > last:
            return
        span = log.all_rows(first - dt.timedelta(days=load_reach_days), last)
        result = materialize(evaluate(span, first, last))
        store(result)
        dates = [first + k * one_day for k in range((last - first).days + 1)]
        _overwrite_days(result, out_path, "process_date", dates)
        # Noted last, so that a stop before this line has the dates evaluated again.
        spark.createDataFrame([(last,)], "last_date date").write.mode("append").parquet(progress_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = _day_list(log.append(batch, batch_id).select(F.col("load_date").alias("day")))
        if arrived:
            done = evaluated_to()
            newest = newest_waiting(done)
            complete_to = done if newest is None else max(done, newest - one_day)
            evaluate_dates(max(first_process_date, min(done + one_day, arrived[0])), complete_to)

    run_stream(ledger_file_stream(spark, landing, files_per_trigger), handle, f"{root}/_checkpoint")
    if last_date_complete:
        done = evaluated_to()
        evaluate_dates(done + one_day, newest_waiting(done) or done)
    written = _read_days(spark, out_path)
    if written is None:
        return evaluate(log.all_rows(), first_process_date, first_process_date).where(F.lit(False))
    return written.select("process_date", *[c for c in written.columns if c != "process_date"])
