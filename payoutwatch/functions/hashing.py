"""Case fingerprints: SHA-256 over a patron's sorted transaction ids, streamed.

The fingerprint of a case is SHA-256 of ``patron || rule || source || ids`` where ``ids``
is every evidence transaction id of the patron, as text, sorted as text and joined with
no separator.  SHA-256 consumes its input in order, so the exact value needs one ordered
pass over a patron's ids.  The ids are neither collected into one array nor sorted in one
task: Spark sorts them by range over all tasks, each task joins the ids of a patron that it
holds into a few long pieces, and only these reach the task that feeds them to one running
hash per (patron, source).  Memory per task stays at one Arrow batch plus a few hash states
whatever the size of a patron's case.
"""

from __future__ import annotations

import hashlib
import sys
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's task code by value, so Python workers need only pyarrow and numpy,
# not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Output rows buffered before a batch is handed back to Spark.
_OUTPUT_BATCH_ROWS = 8192


def _text_bytes(arr: pa.Array, start: int, stop: int) -> pa.Buffer:
    """The concatenated bytes of the non-NULL strings arr[start:stop], without copying."""
    offset_type = np.int64 if pa.types.is_large_string(arr.type) else np.int32
    offsets = np.frombuffer(arr.buffers()[1], dtype=offset_type)
    lo = int(offsets[arr.offset + start])
    hi = int(offsets[arr.offset + stop])
    data = arr.buffers()[2]
    if data is None or hi == lo:
        return pa.py_buffer(b"")
    return data.slice(lo, hi - lo)


def _group_starts(keys: Sequence[pa.Array], n: int) -> np.ndarray:
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for key in keys:
        values = key.to_numpy(zero_copy_only=False)
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def ordered_pieces(texts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The non-NULL ``text`` values of each group, sorted and joined, in pieces.

    Columns: key_cols..., ``at`` (orders a group's pieces), ``n`` (values in the piece) and
    ``text``.  The sort is by range, so a very large group is spread over many tasks.
    """
    ordered = texts.select(*key_cols, "text").repartitionByRange(*key_cols, "text").sortWithinPartitions(*key_cols, "text")

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            starts = _group_starts([batch.column(c) for c in key_cols], batch.num_rows)
            text = batch.column("text").cast(pa.large_string())
            # Neighbouring strings share one buffer, so a piece only needs other bounds.
            bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset + np.append(starts, batch.num_rows)]
            joined = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.tobytes()), text.buffers()[2])
            yield pa.RecordBatch.from_arrays([
                *batch.select(list(key_cols)).take(pa.array(starts)).columns, pa.array(at + np.arange(len(starts))),
                pa.array(np.diff(np.append(starts, batch.num_rows))), joined.cast(pa.string()),
            ], [*key_cols, "at", "n", "text"])
            at += len(starts)

    numbers = [T.StructField("at", T.LongType()), T.StructField("n", T.LongType())]
    keys = [ordered.schema[c] for c in key_cols]
    return ordered.mapInArrow(join, T.StructType([*keys, *numbers, T.StructField("text", T.StringType())]))


def _fingerprint_task(key_cols: Sequence[str], rule_id: str, with_input: bool, out_schema: pa.Schema):
    rule_bytes = rule_id.encode("utf-8")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = {name: [] for name in out_schema.names}
        current = {"key": None, "hashers": [], "parts": []}

        def flush():
            if current["key"] is None:
                return
            for source, hasher in current["hashers"]:
                for name, value in zip(key_cols, current["key"]):
                    out[name].append(value)
                out["source"].append(source)
                out["case_hash"].append(hasher.hexdigest() if hasher is not None else None)
                if with_input:
                    if hasher is None:
                        out["hash_input"].append(None)
                    else:
                        prefix = f"{current['key'][-1]}{rule_id}{source}"
                        ids = b"".join(bytes(p) for p in current["parts"]).decode("utf-8")
                        out["hash_input"].append(prefix + ids)

        def drain():
            batch = pa.RecordBatch.from_pydict(out, schema=out_schema)
            for values in out.values():
                values.clear()
            return batch

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(c) for c in key_cols]
            kinds = batch.column("kind").to_numpy(zero_copy_only=False)
            text = batch.column("text")
            starts = _group_starts(keys, n)
            stops = np.append(starts[1:], n)
            for start, stop in zip(starts.tolist(), stops.tolist()):
                key = tuple(k[start].as_py() for k in keys)
                if key != current["key"]:
                    flush()
                    current.update(key=key, hashers=[], parts=[])
                    if len(out["case_hash"]) >= _OUTPUT_BATCH_ROWS:
                        yield drain()
                # Rows of a group arrive sorted by kind: source headers, then ids.
                first_id = start + int(np.count_nonzero(kinds[start:stop] == 0))
                for i in range(start, first_id):
                    source = text[i].as_py()
                    if source is None:
                        current["hashers"].append((None, None))
                    else:
                        hasher = hashlib.sha256()
                        hasher.update(str(key[-1]).encode("utf-8") + rule_bytes + source.encode("utf-8"))
                        current["hashers"].append((source, hasher))
                if first_id < stop:
                    chunk = _text_bytes(text, first_id, stop)
                    for _, hasher in current["hashers"]:
                        if hasher is not None:
                            hasher.update(chunk)
                    if with_input:
                        current["parts"].append(bytes(chunk))
        flush()
        if out["case_hash"]:
            yield drain()

    return run


def case_fingerprints(
    evidence: DataFrame,
    rule_id: str,
    scope: Sequence[str] = (),
    with_input: bool = False,
) -> DataFrame:
    """One row per (scope, patron_id, source) of the evidence rows with a patron.

    Columns: scope..., patron_id, source, case_hash (and hash_input when asked for).
    ``case_hash`` is NULL for a NULL source.  The ids of all sources of a patron feed
    every one of the patron's hashes; NULL ids are left out.
    """
    key_cols = [*scope, "patron_id"]
    carded = evidence.where(F.col("patron_id").isNotNull())
    sources = carded.select(*key_cols, F.col("source").alias("text")).distinct()
    headers = sources.select(*key_cols, F.lit(0).alias("kind"), F.lit(0).cast("long").alias("at"), "text")
    ids = carded.where(F.col("txn_id").isNotNull()).select(*key_cols, F.col("txn_id").cast("string").alias("text"))
    pieces = ordered_pieces(ids, key_cols).select(*key_cols, F.lit(1).alias("kind"), "at", "text")
    stream = (
        headers.unionByName(pieces)
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "kind", "at", "text")
    )
    fields = [stream.schema[c] for c in key_cols] + [
        T.StructField("source", T.StringType()),
        T.StructField("case_hash", T.StringType()),
    ]
    if with_input:
        fields.append(T.StructField("hash_input", T.StringType()))
    spark_schema = T.StructType(fields)
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in spark_schema.fields]
    )
    task = _fingerprint_task(key_cols, rule_id, with_input, arrow_schema)
    return stream.mapInArrow(task, spark_schema)


def _arrow_type(data_type: T.DataType) -> pa.DataType:
    if isinstance(data_type, T.LongType):
        return pa.int64()
    if isinstance(data_type, T.IntegerType):
        return pa.int32()
    if isinstance(data_type, T.DateType):
        return pa.date32()
    if isinstance(data_type, T.StringType):
        return pa.string()
    raise TypeError(f"unsupported fingerprint key type: {data_type}")


def _set_digest_task(key_cols: Sequence[str], out_schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = {name: [] for name in out_schema.names}
        current = {"key": None, "hasher": None, "items": 0}

        def flush():
            if current["key"] is None:
                return
            for name, value in zip(key_cols, current["key"]):
                out[name].append(value)
            out["items"].append(current["items"])
            out["digest"].append(current["hasher"].hexdigest())

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(c) for c in key_cols]
            items, counts = batch.column("text"), batch.column("n").to_numpy()
            starts = _group_starts(keys, n)
            stops = np.append(starts[1:], n)
            for start, stop in zip(starts.tolist(), stops.tolist()):
                key = tuple(k[start].as_py() for k in keys)
                if key != current["key"]:
                    flush()
                    current.update(key=key, hasher=hashlib.sha256(), items=0)
                    if len(out["digest"]) >= _OUTPUT_BATCH_ROWS:
                        yield pa.RecordBatch.from_pydict(out, schema=out_schema)
                        for values in out.values():
                            values.clear()
                current["hasher"].update(_text_bytes(items, start, stop))
                current["items"] += int(counts[start:stop].sum())
        flush()
        if out["digest"]:
            yield pa.RecordBatch.from_pydict(out, schema=out_schema)

    return run


def set_digests(items: DataFrame, key_cols: Sequence[str], item: str) -> DataFrame:
    """SHA-256 of each group's distinct items, sorted, each ended by a NUL byte.

    Two groups get the same digest exactly when they hold the same set of items (up to
    SHA-256 collisions), so set equality across many groups becomes an equi-join or a
    distinct count.  Columns: key_cols..., items (set size), digest.
    """
    distinct = items.select(*key_cols, F.concat(F.col(item), F.lit("\u0000")).alias("text")).distinct()
    stream = ordered_pieces(distinct, key_cols).repartition(*key_cols).sortWithinPartitions(*key_cols, "at")
    spark_schema = T.StructType(
        [stream.schema[c] for c in key_cols]
        + [T.StructField("items", T.LongType()), T.StructField("digest", T.StringType())]
    )
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in spark_schema.fields])
    return stream.mapInArrow(_set_digest_task(list(key_cols), arrow_schema), spark_schema)
