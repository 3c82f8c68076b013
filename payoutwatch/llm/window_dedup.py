"""Removal of word sequences that an earlier document already holds, window by window.

A window is ``length`` consecutive words of one document.  The short phrase of least hash
in a window is its minimiser, and consecutive windows that share one form a run.  A run
travels as one packed string to the bucket of its minimiser instead of as many overlapping
windows.  Equal windows have equal minimisers, so they meet in one bucket, where sorting
them tells in which document each one comes first.

Only phrases that stand in more than one document can be minimisers of repeated windows, so
other runs never travel, and equal runs travel once.  A bucket that would hold too many
words, because a phrase is very common, is dealt again by longer phrases, in the end by
whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutwatch.llm.common import free_name, map_slices, replace_text, slices, whole_groups
from payoutwatch.llm.hashing import Powers, RunHashes, least_in_windows
from payoutwatch.llm.substring_dedup import merged, without
from payoutwatch.session import scratch, staged

LENGTH = 50
# Distinct words in runs of one bucket, beyond which longer phrases deal its windows anew.
BUCKET_WORDS = 1 << 17
# Text bytes cut into runs at once; the hashes take about a hundred bytes for each.
CUT_BYTES = 1 << 20

RUN = "doc_id long, row long, key long, content long, starts array<int>, windows int"


def phrase_lengths(length: int) -> list[int]:
    """Words of a minimiser: short ones make long runs, whole windows split any bucket."""
    return sorted({max(1, length // 6), max(1, length // 2), length})


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in UTF-8 text; only ASCII white space ends a word."""
    inside = np.concatenate(([False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def runs_of(texts: list[bytes], length: int, phrase: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: text, minimiser, content hash, first window, windows."""
    raw = np.frombuffer(b"\n".join(texts), np.uint8)
    start, stop = word_bounds(raw)
    if len(start) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(ends, start, "right")
    words = RunHashes(RunHashes(raw, powers).of(start, stop), powers)
    at = np.arange(len(start) - phrase + 1)
    least = least_in_windows(words.of(at, at + phrase), length - phrase + 1)
    whole = text[: len(least)] == text[length - 1 :]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1])))
    first = np.flatnonzero(new & whole)
    # Windows over the end of a text follow all others of the text, so they end a run.
    breaks = np.flatnonzero(np.concatenate((new | ~whole, [True])))
    count = breaks[np.searchsorted(breaks, first, "right")] - first
    content = words.of(first, first + count - 1 + length)
    offset = np.searchsorted(text, np.arange(len(texts)))
    return text[first], least[first].view(np.int64), content.view(np.int64), first - offset[text[first]], count


def _cut_runs(documents: DataFrame, length: int, phrases: list[int], crowded: list[np.ndarray]) -> DataFrame:
    """The distinct runs of every text, keyed by the last of ``phrases``, and where they start in it.

    ``crowded`` has keys for each phrase length before the last: only windows that lie in a
    run with one of these keys are cut anew by the next length.  Cutting a text again costs
    less than shuffling it together with its runs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, "text", CUT_BYTES):
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                row, key, content, start, count = runs_of(texts, length, phrases[0], powers)
                words = [t.split() for t in texts] if crowded else []
                for keys, phrase in zip(crowded, phrases[1:]):
                    again = np.isin(key, keys)
                    row, start, count = row[again], start[again], count[again]
                    cuts = [b" ".join(words[i][s : s + n - 1 + length]) for i, s, n in zip(row.tolist(), start.tolist(), count.tolist())]
                    cut, key, content, inside, count = runs_of(cuts, length, phrase, powers)
                    row, start = row[cut], start[cut] + inside
                if len(row):
                    order = np.lexsort((start, content, key, row))
                    row, key, content, start = row[order], key[order], content[order], start[order].astype(np.int32)
                    new = np.append(True, (np.diff(row) != 0) | (np.diff(key) != 0) | (np.diff(content) != 0))
                    first = np.flatnonzero(new)
                    starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)).astype(np.int32)), pa.array(start))
                    yield pa.RecordBatch.from_arrays([
                        *part.select(["doc_id", "row"]).take(pa.array(row[first])).columns, pa.array(key[first]),
                        pa.array(content[first]), starts, pa.array(count[order][first].astype(np.int32)),
                    ], ["doc_id", "row", "key", "content", "starts", "windows"])

    return documents.mapInArrow(run, RUN)


def _shared_runs(texts: DataFrame, length: int, bucket_words: int) -> DataFrame:
    """All runs whose minimiser stands in several documents, in buckets of bounded size."""
    settled, phrases, crowded = None, phrase_lengths(length), []
    for i, phrase in enumerate(phrases):
        with scratch(_cut_runs(texts, length, phrases[: i + 1], crowded), "windows") as found:
            keys = found.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
            shared = staged(found.join(keys.select("key"), "key"), "windows")
        sizes = shared.groupBy("key", "content").agg(F.max("windows").alias("windows"))
        full = sizes.groupBy("key").agg(F.sum(F.col("windows") + length - 1).alias("words")).where(F.col("words") > bucket_words)
        full = staged(full.select("key"), "windows")
        # At most one key for every ``bucket_words`` words of the corpus.
        crowded.append(np.array([r.key for r in full.collect()], np.int64))
        if phrase == length or not len(crowded[-1]):
            return shared if settled is None else settled.union(shared)
        calm = shared.join(full, "key", "left_anti")
        settled = calm if settled is None else settled.union(calm)
    return settled


def _packed(texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Each distinct run as one string, taken from the first document that holds it."""
    first = shared.groupBy("key", "content").agg(
        F.min(F.struct("doc_id", "row", F.col("starts")[0].alias("start"), "windows")).alias("at"), F.max("doc_id").alias("last_doc")
    )
    cuts = first.groupBy("at.doc_id", "at.row").agg(  # at most the runs of one document
        F.collect_list(F.struct("key", "content", "last_doc", "at.start", "at.windows")).alias("cuts")
    )

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text, wanted in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "cuts"))):
            words = text.encode().split()
            for c in wanted:
                run = b" ".join(words[c["start"] : c["start"] + c["windows"] - 1 + length])
                rows.append((c["key"], c["content"], doc_id, c["last_doc"], run))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["key", "content", "doc_id", "last_doc", "words"]
        )

    sources = texts.dropDuplicates(["doc_id", "row"]).join(cuts, ["doc_id", "row"])
    return map_slices(sources, "key long, content long, doc_id long, last_doc long, words binary", "text", cut)


def window_classes(words: np.ndarray, length: int) -> np.ndarray:
    """A number for each window of ``length`` words, equal for equal windows only.

    Windows of doubling length are sorted by their two halves.  Two that overlap make the last.
    """
    known = 1
    while known < length:
        step = min(known, length - known)
        words = np.unique(words[:-step] * (words.max() + 1) + words[step:], return_inverse=True)[1]
        known += step
    return words


def first_documents(runs: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows in packed runs: run, first window, end, least document that has them."""
    lists = pa.compute.split_pattern(runs.column("words").cast(pa.large_binary()).combine_chunks(), b" ")
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    words = lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    windows = sizes - length + 1
    run = np.repeat(np.arange(len(sizes)), windows)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    kind = window_classes(words, length)[np.repeat(np.cumsum(sizes) - sizes, windows) + inside]
    doc = runs.column("doc_id").to_numpy()[run]
    order = np.argsort(kind, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(kind[order]) != 0)))
    least = np.empty(len(doc), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(doc))))
    new = np.flatnonzero(np.concatenate(([True], (run[1:] != run[:-1]) | (least[1:] != least[:-1]))))
    return run[new], inside[new], inside[np.append(new[1:], len(run)) - 1] + 1, least[new]


def repeated_windows(texts: DataFrame, length: int = LENGTH, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """For each text its windows that a document of lesser ``doc_id`` also has.

    ``texts`` has ``doc_id``, ``text`` and ``row``, which tells apart texts of one id.  The
    result lists, per ``doc_id`` and ``row``, where runs start (``starts``, in words) and
    which of their windows are repeated (``first`` to before ``last``).
    """
    shared = _shared_runs(texts.where("doc_id IS NOT NULL"), length, bucket_words)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "key"):
            run, first, last, least = first_documents(table, length)
            useful = least < table.column("last_doc").to_numpy()[run]
            run, stretches = run[useful], [pa.array(c[useful]) for c in (first, last, least)]
            starts = np.flatnonzero(np.diff(run, prepend=-1))
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(starts, len(run)).astype(np.int32)), pa.StructArray.from_arrays(stretches, ["first", "last", "least"])
            )
            ids = table.select(["key", "content"]).take(pa.array(run[starts])).combine_chunks()
            yield from pa.table([*ids.columns, lists], ["key", "content", "repeats"]).to_batches()

    buckets = _packed(texts, shared, length).repartition("key").sortWithinPartitions("key")
    schema = "key long, content long, repeats array<struct<first: long, last: long, least: long>>"
    found = staged(buckets.mapInArrow(sort, schema), "windows")
    earlier = F.filter("repeats", lambda r: r.least < F.col("doc_id")).alias("repeats")
    return (
        shared.join(found, ["key", "content"]).select("doc_id", "row", "starts", earlier).where("size(repeats) > 0")
        .groupBy("doc_id", "row").agg(F.collect_list(F.struct("starts", "repeats")).alias("runs"))  # those of one document
    )


def drop_repeated_windows(documents: DataFrame, length: int = LENGTH, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed``: each text without repeated words.

    A word goes if it lies in a window that also starts in a document of lesser ``doc_id``.
    The words left are joined by single spaces.  A null text counts as empty; rows of one
    id don't repeat each other; a row without an id keeps all its words.  Other columns of
    ``documents`` are of no account.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("row"))

    def clean(part: pa.RecordBatch) -> pa.RecordBatch:
        texts, counts, removed = [], [], []
        for text, found in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
            words = (text or "").encode().split()
            kept, at = [], 0
            spans = ((s + r["first"], s + r["last"] + length - 1) for run in found or () for s in run["starts"] for r in run["repeats"])
            for begin, end in sorted(spans):
                kept += words[at:begin]
                at = max(at, end)
            kept += words[at:]
            texts.append(b" ".join(kept).decode())
            counts.append(len(words))
            removed.append(len(words) - len(kept))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *map(pa.array, (texts, counts, removed))], ["doc_id", "text", "n_words", "n_removed"]
        )

    repeats = repeated_windows(texts, length, bucket_words)
    joined = texts.join(repeats, ["doc_id", "row"], "left").select("doc_id", "text", "runs")
    return map_slices(joined, "doc_id long, text string, n_words long, n_removed long", "text", clean)


def cut_repeated_windows(documents: DataFrame, length: int = LENGTH, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """The documents without repeated windows; all rows and columns stay.

    The same words go as in ``drop_repeated_windows``, but those left keep the white space
    between them.  ``n_chars`` follows the new text.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("row"))
    doc, row, runs = (free_name(documents, c) for c in ("doc", "row", "runs"))
    found = repeated_windows(texts, length, bucket_words).toDF(doc, row, runs)
    keyed = documents.withColumn(doc, F.col("doc_id").cast("long")).withColumn(row, F.xxhash64("text"))
    names = documents.columns
    text_at = names.index("text")

    def task(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").to_pylist()
        for i, found in enumerate(part.column(runs).to_pylist()):
            if found:
                raw = texts[i].encode()
                start, stop = word_bounds(np.frombuffer(raw, np.uint8))
                edges = [*start.tolist(), int(stop[-1])]
                spans = sorted((s + r["first"], s + r["last"] + length - 1) for run in found for s in run["starts"] for r in run["repeats"])
                gone = merged([{"begin": a, "end": b} for a, b in spans])
                texts[i] = without(raw, [(edges[a], edges[b]) for a, b in gone]).decode()
        return replace_text(part.select(names), text_at, texts)

    return map_slices(keyed.join(found, [doc, row], "left").select(*names, runs), documents.schema, "text", task)
