"""Packing of tokenised documents into fixed windows by non-negative least squares.

Documents longer than the window are cut into full windows and a rest.  Only the counts
of piece lengths decide how pieces combine: the driver enumerates shallow combinations
of lengths that fill a window exactly, solves how often to use each so that the counts
are met in the least-squares sense, rounds down, and packs what is left greedily.  The
plan's size depends on the window alone.  Spark then numbers the pieces of each length
and places each by its number, without gathering pieces anywhere.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.llm.common import slices
from payoutwatch.session import staged

WINDOW = 2048
END_ID = 1
# Distinct words whose ids a task remembers before it starts over.
REMEMBERED_WORDS = 800_000


class WordIds(dict):
    """Token ids by word, as little-endian unsigned 32-bit integers, worked out when first asked for.

    Where the tokenizer folds case and sets punctuation apart, a word and the mark after
    it are looked up separately, and plain words skip normalisation and go straight to
    the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = bool(
            normal and split and normal.normalize_str("AbC.") == "abc."
            and [part for part, _ in split.pre_tokenize_str("abc.")] == ["abc", "."]
        )

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if self.folds and word[-1:] in b".," and word[:-1].decode().isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            if self.folds and word.isalpha() and word.islower():  # of ASCII letters
                found = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
            else:
                found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


class WordEncoder:
    """Token ids of whole texts for tokenizers whose tokens never cross ASCII white space."""

    def __init__(self, tokenizer_json: str):
        self.ids = WordIds(tokenizer_json)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        raw = text.encode()
        # Names of special tokens, such as <|endoftext|>, are matched before case is folded.
        words = (raw.lower() if self.ids.folds and b"<" not in raw else raw).split()
        return b"".join(map(self.ids.__getitem__, words))


def pieces(documents: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every document's ids, ended by ``end_id``, cut into full windows and a rest.

    ``task`` and ``nth`` number the pieces of each length within a task.
    """
    schema = T.StructType([
        documents.schema["doc_id"],
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "task", "nth")),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        seen = np.zeros(window + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = encoder.encode(text or "") + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        rows.append((i, start, length, crc, total, task, seen[length]))
                        seen[length] += 1
                table = np.array(rows, np.int64).reshape(-1, 7).T
                doc_id = part.column("doc_id").take(pa.array(table[0]))
                yield pa.RecordBatch.from_arrays([doc_id, *map(pa.array, table[1:])], names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _combinations(window: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and repeats of combinations of two to eight pieces that fill the window.

    One piece of any length present, and the rest shared out evenly.
    """
    lengths, repeats = [], []
    for first in np.flatnonzero(counts[:window]):
        for others in range(1, 8):
            each, longer = divmod(window - int(first), others)
            if each:
                lengths.append((first, each, min(each + 1, window)))
                repeats.append((1, others - longer, longer))
    return np.array(lengths, np.int64).reshape(-1, 3), np.array(repeats, np.int64).reshape(-1, 3)


def _solve(lengths: np.ndarray, repeats: np.ndarray, counts: np.ndarray, steps: int = 600) -> np.ndarray:
    """Non-negative uses of each combination whose lengths best match ``counts``.

    Accelerated projected gradient steps on the squared difference.
    """
    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(lengths.ravel(), (repeats * x[:, None]).ravel(), len(counts))

    def back(r: np.ndarray) -> np.ndarray:
        return (repeats * r[lengths]).sum(axis=1)

    probe = np.ones(len(lengths))
    for _ in range(30):
        probe = back(used(probe))
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(lengths))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - back(used(ahead) - counts) / (1.05 * norm))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x


def plan(counts: np.ndarray, window: int = WINDOW) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill windows: (times, [(length, repeats), ...]) for each combination used.

    ``counts[n]`` is the number of pieces of length n; the plan uses each exactly once.
    """
    left = counts.astype(np.int64).copy()
    found = [(int(left[window]), [(window, 1)])] if left[window] else []
    left[window] = 0
    lengths, repeats = _combinations(window, left)
    if len(lengths):
        uses = np.floor(_solve(lengths, repeats, left.astype(float)) + 1e-6).astype(np.int64)
        for i in np.argsort(-uses, kind="stable"):
            need: dict[int, int] = {}
            for length, repeat in zip(lengths[i].tolist(), repeats[i].tolist()):
                if repeat:
                    need[length] = need.get(length, 0) + repeat
            times = min(int(uses[i]), *(int(left[n]) // k for n, k in need.items()))
            if times > 0:
                found.append((times, sorted(need.items(), reverse=True)))
                for n, k in need.items():
                    left[n] -= times * k
    while left.any():
        present = np.flatnonzero(left)
        space, need = window, {}
        while space:
            at = int(np.searchsorted(present, space, "right")) - 1
            if at < 0:
                break
            n = int(present[at])
            need[n] = min(int(left[n]), space // n)
            space -= n * need[n]
            present = present[:at]
        times = min(int(left[n]) // k for n, k in need.items())
        found.append((times, list(need.items())))
        for n, k in need.items():
            left[n] -= times * k
    return found


def _places(found: list, window: int) -> np.ndarray:
    """The plan as sorted runs of pieces: key, repeats, first sequence, first offset."""
    taken = np.zeros(window + 1, np.int64)
    runs, sequence = [], 0
    for times, parts in found:
        offset = 0
        for n, k in parts:
            runs.append(((n << 48) + int(taken[n]), k, sequence, offset))
            taken[n] += times * k
            offset += n * k
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack_documents(
    documents: DataFrame, tokenizer_json: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Null
    and empty texts hold the end id alone.  Repeated rows are packed one by one; an empty
    table gives no rows.
    """
    cut = staged(pieces(documents, tokenizer_json, window, end_id), "packing")
    tallies = staged(cut.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces")), "packing")
    counts = np.zeros(window + 1, np.int64)
    for length, n in tallies.groupBy("length").agg(F.sum("pieces")).collect():  # a row per length
        counts[length] = n
    runs = _places(plan(counts, window), window)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        run = runs[np.searchsorted(runs[:, 0], (length << 48) + number, "right") - 1]
        nth = (length << 48) + number - run[:, 0]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 1], "offset": run[:, 3] + nth % run[:, 1] * length})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = cut.join(before, ["task", "length"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset")
