"""Exact removal of long passages that occur more than once, across and within documents.

Every byte covered by a string of ``length`` bytes that also starts elsewhere goes.  A
corpus-wide suffix array isn't needed to find them.  Each window of that length is keyed
by the least hash of the short strings in it, so equal windows get equal keys wherever
they stand, and a run of neighbouring windows with one key forms a segment.  Segments
with a key of their own are unique.  Segments of one key that are alike throughout are
repeated throughout.  Only the others need a closer look: their distinct texts are
indexed by suffix array and Burrows-Wheeler transform, where common prefixes are derived
breadth first by increasing length, and whatever is still undivided at ``length`` repeats.

A short string that very many texts hold would give one key too much text to index.  The
windows of such a key are keyed again by longer strings, in the end by the whole window, so
equal windows still meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.llm.common import free_name, map_slices, replace_text, slices, whole_groups
from payoutwatch.llm.hashing import Powers, RunHashes, least_in_windows
from payoutwatch.session import scratch, staged

LENGTH = 400
# Length of the short strings whose least hash keys a window.
GRAM = 64
# Bytes indexed at once.  The windows of a key with more distinct text get longer keys.
INDEX_BYTES = 2 << 20

def segments(raw: bytes, length: int, gram: int, powers: Powers) -> tuple[np.ndarray, ...] | None:
    """Runs of windows with one key: key, content hash, first window, windows, loops.

    ``loops`` tells that the keyed string recurs inside the segment, so that the segment
    may repeat itself.
    """
    n = len(raw)
    if n < length:
        return None
    hashes = RunHashes(np.frombuffer(raw, np.uint8), powers)
    first = np.arange(n - gram + 1)
    grams = hashes.of(first, first + gram)
    span = length - gram + 1
    least = least_in_windows(grams, span)
    windows = len(least)

    start = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    count = np.diff(np.append(start, windows))
    key = least[start]
    stop = start + count - 1 + length
    content = hashes.of(start, stop)
    loops = [
        np.count_nonzero(grams[a : a + c - 1 + span] == k) > 1 for a, c, k in zip(start.tolist(), count.tolist(), key)
    ]
    return key.view(np.int64), content.view(np.int64), start, count, np.array(loops)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by their next ``depth`` bytes at least, by prefix doubling.

    The text counts as a ring, which keeps backward steps exact at its ends.
    """
    n = len(text)
    padded = np.resize(text, n + 8).astype(np.uint64)
    value = np.zeros(n, np.uint64)
    for i in range(8):
        value = (value << np.uint64(8)) | padded[i : i + n]
    known = 8
    while True:
        order = np.argsort(value)
        ordered = value[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([1], 1 + np.cumsum(ordered[1:] != ordered[:-1])))
        if known >= depth or rank[order[-1]] == n:
            return order
        value = rank * (n + 1) + np.roll(rank, -known)
        known *= 2


def repeated_positions(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position also start at another position.

    Works on the Burrows-Wheeler transform.  A border between neighbouring suffixes has
    level L if they share L bytes.  Suffixes with different first bytes share none; and
    where two neighbours begin with the same byte, they share one byte more than what
    follows that byte, so each level yields the next one by a backward step.  Borders
    without a level once ``length`` is reached lie between equal strings.
    """
    n = len(text)
    order = suffix_order(text, length)
    before = text[order - 1]
    step = np.argsort(before, kind="stable")
    low, high = step[:-1], step[1:]
    same = before[low] == before[high]
    target = np.arange(1, n)
    close = same & (high == low + 1)
    follows = np.zeros(n, np.int64)
    follows[high[close]] = target[close]
    wide = same & ~close
    low, high, wide_target = low[wide], high[wide], target[wide]

    undivided = np.ones(n + 1, bool)
    undivided[[0, n]] = False
    level = target[~same]
    for _ in range(length - 1):
        if not len(level):
            break
        undivided[level] = False
        new = follows[level]
        new = new[new > 0]
        if len(low):
            level = np.sort(level)
            nearest = np.searchsorted(level, low, "right")
            hit = np.append(level, n + 1)[nearest] <= high
            new = np.concatenate((new, wide_target[hit]))
            low, high, wide_target = low[~hit], high[~hit], wide_target[~hit]
        level = new
    undivided[level] = False
    found = np.empty(n, bool)
    found[order] = undivided[:-1] | undivided[1:]
    return found


def _runs(found: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], found.view(np.int8), [0])))).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _segments_of(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Segments of every text; with a column ``parts``, only those within these segments."""
    partly = "parts" in texts.columns
    names = ("doc", "key", "content", "start", "windows", "loops")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, "text"):
                row, found = [], []
                cuts = part.column("parts").to_pylist() if partly else None
                for i, text in enumerate(part.column("text").to_pylist()):
                    raw = (text or "").encode()
                    for at, end in [(p["start"], p["start"] + p["windows"] - 1 + length) for p in cuts[i]] if partly else [(0, len(raw))]:
                        some = segments(raw[at:end], length, gram, powers)
                        if some:
                            key, content, start, windows, loops = some
                            row.append(np.full(len(key), i))
                            found.append((key, content, start + at, windows, loops))
                if found:
                    doc = part.column("doc").take(pa.array(np.concatenate(row)))
                    yield pa.RecordBatch.from_arrays([doc, *(pa.array(np.concatenate(c)) for c in zip(*found))], names)

    schema = "doc long, key long, content long, start long, windows long, loops boolean"
    return texts.mapInArrow(run, schema)


def _shared_segments(texts: DataFrame, length: int, gram: int, index_bytes: int) -> DataFrame:
    """Segments whose key recurs, ``mixed`` if they aren't alike throughout."""
    settled, sources = None, texts
    for size in sorted({gram, (gram + length) // 2, length}):
        with scratch(_segments_of(sources, length, size), "passages") as found:
            keys = found.groupBy("key").agg(
                F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"), F.max("loops").alias("any_loops")
            )
            keys = keys.where("n > 1 OR any_loops").select("key", (F.col("any_loops") | (F.col("low") != F.col("high"))).alias("mixed"))
            shared = staged(found.join(keys, "key"), "passages")
        distinct = shared.where("mixed").groupBy("key", "content").agg(F.max("windows").alias("windows"))
        crowded = distinct.groupBy("key").agg(F.sum(F.col("windows") + length - 1).alias("bytes")).where(F.col("bytes") > index_bytes)
        crowded = staged(crowded.select("key"), "passages")
        done = size == length or crowded.isEmpty()
        calm = shared if done else shared.join(crowded, "key", "left_anti")
        settled = calm if settled is None else settled.union(calm)
        if done:
            return settled
        parts = shared.join(crowded, "key").groupBy("doc").agg(  # at most the segments of one document
            F.collect_set(F.struct("start", "windows")).alias("parts")
        )
        sources = texts.join(parts, "doc")


def _repeats_inside(texts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows in the distinct segment texts of each key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "key"):
            sizes = pa.compute.binary_length(table.column("text")).to_numpy()
            ends = np.cumsum(sizes + 1)
            # Whole keys are indexed together, up to INDEX_BYTES.
            cuts, taken = [0], 0
            for k in starts[1:].tolist():
                if ends[k - 1] - taken >= INDEX_BYTES or k == len(sizes):
                    cuts.append(k)
                    taken = ends[k - 1]
            for a, b in zip(cuts[:-1], cuts[1:]):
                texts = table.column("text").slice(a, b - a).to_pylist()
                # Byte 255 never occurs in UTF-8, so no repeated string runs over the end of a text.
                found = repeated_positions(np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8), length)
                rows, at = [], 0
                for i, text in enumerate(texts):
                    rows += [(a + i, first, last) for first, last in _runs(found[at : at + len(text) - length + 1])]
                    at += len(text) + 1
                if rows:
                    row, first, last = (pa.array(c) for c in zip(*rows))
                    yield pa.RecordBatch.from_arrays([
                        table.column("key").combine_chunks().take(row), table.column("content").combine_chunks().take(row),
                        first, last,
                    ], ["key", "content", "first", "last"])

    ordered = texts.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "key long, content long, first long, last long")


def repeated_spans(
    documents: DataFrame, length: int = LENGTH, gram: int = GRAM, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """``doc`` and the byte spans (``begin``, ``end``) covered by strings that recur."""
    texts = documents.select("text", F.xxhash64("doc_id", "text").alias("doc"))
    shared = _shared_segments(texts, length, gram, index_bytes)
    alike = shared.where("NOT mixed").select("doc", F.col("start").alias("begin"), (F.col("start") + F.col("windows")).alias("stop"))

    mixed = shared.where("mixed")
    first = mixed.groupBy("key", "content").agg(
        F.min(F.struct("doc", "start", "windows")).alias("at"), F.count(F.lit(1)).alias("copies")
    )
    cut_schema = "key long, content long, copies long, windows long, text binary"
    wanted = first.groupBy("at.doc").agg(  # at most the segments of one document
        F.collect_list(F.struct("key", "content", "copies", F.col("at.start").alias("start"), F.col("at.windows").alias("windows"))).alias("cuts")
    )

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, cuts in zip(part.column("text").to_pylist(), part.column("cuts").to_pylist()):
            raw = text.encode()
            for c in cuts:
                rows.append((c["key"], c["content"], c["copies"], c["windows"], raw[c["start"] : c["start"] + c["windows"] - 1 + length]))
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
            ["key", "content", "copies", "windows", "text"],
        )

    pieces = staged(map_slices(texts.dropDuplicates(["doc"]).join(wanted, "doc").select("text", "cuts"), cut_schema, "text", cut), "passages")
    inside = _repeats_inside(pieces.select("key", "content", "text"), length)
    whole = pieces.where("copies > 1").select("key", "content", F.lit(0).cast("long").alias("first"), F.col("windows").alias("last"))
    near = mixed.join(inside.union(whole), ["key", "content"]).select(
        "doc", (F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last")).alias("stop")
    )
    return alike.union(near).select("doc", "begin", (F.col("stop") - 1 + length).alias("end"))


def _with_spans(documents: DataFrame, length: int) -> tuple[DataFrame, str]:
    """The documents with a column that lists their repeated spans."""
    doc, spans = free_name(documents, "doc"), free_name(documents, "spans")
    listed = repeated_spans(documents, length).groupBy(F.col("doc").alias(doc)).agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias(spans)
    )
    joined = documents.withColumn(doc, F.xxhash64("doc_id", "text")).join(listed, doc, "left")
    return joined.select(*documents.columns, spans), spans


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of sorted spans that overlap or touch."""
    runs: list[tuple[int, int]] = []
    for span in spans or ():
        if runs and span["begin"] <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], span["end"])
        else:
            runs.append((span["begin"], span["end"]))
    return runs


def without(raw: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(at for run in runs for at in run), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


def passage_report(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` of the rest, and its ``text``.

    A character that a passage covers only in part is missing from ``text``.  Null texts count as empty.  Rows equal in id and text are separate texts, which
    repeat each other.  Matches never run from one document into another.
    """
    joined, spans = _with_spans(documents.select("doc_id", "text"), length)
    schema = T.StructType([
        documents.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
        T.StructField("kept_sha256", T.StringType()), T.StructField("text", T.StringType()),
    ])

    def task(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, found in zip(part.column("text").to_pylist(), part.column(spans).to_pylist()):
            raw, runs = (text or "").encode(), merged(found)
            rest = without(raw, runs)
            rows.append((len(raw), len(raw) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows))], names=schema.names)

    return map_slices(joined, schema, "text", task)


def drop_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without repeated passages; all rows and columns stay.

    A character that a passage covers only in part stays whole.  ``n_chars`` follows the
    new text.
    """
    joined, spans = _with_spans(documents, length)
    names = documents.columns
    text_at = names.index("text")

    def task(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").to_pylist()
        for i, found in enumerate(part.column(spans).to_pylist()):
            if found:
                raw, runs = texts[i].encode(), []
                for a, b in merged(found):
                    while a < b and raw[a] & 0xC0 == 0x80:
                        a += 1
                    while b > a and b < len(raw) and raw[b] & 0xC0 == 0x80:
                        b -= 1
                    runs.append((a, b))
                texts[i] = without(raw, runs).decode()
        return replace_text(part.select(names), text_at, texts)

    return map_slices(joined, documents.schema, "text", task)
