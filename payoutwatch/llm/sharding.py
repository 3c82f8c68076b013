"""Balanced shards by range partitioning on sampled, size-weighted splitters.

Rows are ordered by a hash of their text and then of their id, so equal texts lie side by
side.  Splitters drawn from a size-weighted sample cut that order into many ranges of
about equal bytes; ranges that turn out overfull (a sample is only a sample, and one text
may hold a third of all rows) are sampled again and subdivided.  Exact byte counts of the
ranges then place every row in its shard.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payoutwatch.session import staged

# Rows that one range should hold at most on average, so that a range sorts in one task.
RANGE_ROWS = 500_000
# Sampled keys for each range.  The driver holds this many keys for each range and no more.
SAMPLES = 24


def _position(keys: np.ndarray, ties: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The number of splitters at or below each (key, tie); ``cuts`` is sorted, two columns."""
    low, high = (np.searchsorted(cuts[:, 0], keys, side) for side in ("left", "right"))
    found = low.copy()
    inside = np.flatnonzero(high > low)
    for key in np.unique(keys[inside]):
        rows = inside[keys[inside] == key]
        a, b = low[rows[0]], high[rows[0]]
        found[rows] = a + np.searchsorted(cuts[a:b, 1], ties[rows], "right")
    return found


def _with_range(measured: DataFrame, cuts: np.ndarray) -> DataFrame:
    @F.pandas_udf("long")
    def place(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(_position(key.to_numpy(), tie.to_numpy(), cuts))

    return measured.withColumn("range", place("key", "tie"))


def _splitters(rows: DataFrame, target: float, salt: int) -> np.ndarray:
    """Cut points about ``target`` bytes apart within each range of ``rows``.

    A row is drawn with probability proportional to its size; larger rows than the
    sampling step are always drawn and count with their full size.
    """
    step = target / SAMPLES
    chance = (F.xxhash64("key", "tie", F.lit(salt)).bitwiseAND((1 << 52) - 1)) / float(1 << 52)
    sample = rows.where(chance * step < F.col("size")).select("range", "key", "tie", "size").toPandas()
    cuts = []
    for _, part in sample.sort_values(["range", "key", "tie"]).groupby("range"):
        filled = np.maximum(part["size"].to_numpy(), step).cumsum() // target
        cuts.append(part[["key", "tie"]].to_numpy(np.int64)[1:][np.diff(filled) > 0])
    return np.concatenate(cuts) if cuts else np.empty((0, 2), np.int64)


def shard_by_bytes(documents: DataFrame, shards: int = 8, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Place every row in one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law``
    ('bytes': shards differ by about one document), ``shard``, ``slot`` (gapless place in
    the shard) and ``grown_shard`` (null: this law doesn't fix where rows go when shards
    are added).  Null texts count as empty.  Equal texts share a shard unless they meet a
    shard's edge.  Repeated rows are placed one by one; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    measured = staged(documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64("doc_id").alias("tie"),
    ), "shards")
    rows, total = measured.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    target = total / max(16 * shards, rows // range_rows)

    cuts = _splitters(measured.withColumn("range", F.lit(0)), target, 0)
    for salt in count(1):
        ranged = _with_range(measured, cuts)
        counts = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        counts = counts.toPandas().sort_values("range")
        overfull = counts[(counts["bytes"] > 2 * target) & (counts["rows"] > 1)]["range"]
        more = np.empty((0, 2), np.int64)
        if len(overfull):
            more = _splitters(ranged.where(F.col("range").isin(overfull.tolist())), target, salt)
        grown = np.unique(np.concatenate([cuts, more]), axis=0)
        if len(grown) == len(cuts):
            break
        cuts = grown

    before = counts.assign(
        bytes_before=counts["bytes"].cumsum() - counts["bytes"], rows_before=counts["rows"].cumsum() - counts["rows"]
    )
    starts = measured.sparkSession.createDataFrame(
        before[["range", "bytes_before", "rows_before"]].astype("int64").values.tolist(),
        "range long, bytes_before long, rows_before long",
    )
    order = Window.partitionBy("range").orderBy("key", "tie", "doc_id")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = staged(ranged.join(starts, "range").select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(order) - 1).alias("place"),
    ), "shards")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
