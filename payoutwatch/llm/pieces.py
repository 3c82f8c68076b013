"""SentencePiece encoding that keeps track of where every piece comes from.

Texts are normalised by longest-prefix matches in the model's compiled character map;
each normalised byte remembers the source byte it stems from, which turns the pieces'
places into byte spans of the original text.  Pieces never cross a word start, so each
distinct word is segmented once and remembered.  Decoding needs the ids alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payoutwatch.llm.common import map_rows

SPACE_MARK = "▁"
REMEMBERED_WORDS = 300_000


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8 prefixes.

    Layout: size of the trie in bytes (32 bits), its units, then the replacements as
    texts that end in a zero byte.  A unit holds its label in the low byte (bit 31 marks a
    value), whether a value follows in bit 8, and the offset of its children from bit 10,
    in steps of 256 if bit 9 is set.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.texts = blob[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, raw: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``raw`` continues with."""
        node, found = self._children(self.units[0]), None
        for end in range(at, len(raw)):
            node ^= raw[end]
            unit = self.units[node]
            if unit & 0x800000FF != raw[end]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                text = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[text : self.texts.index(b"\0", text)]
        return found


class Encoded(NamedTuple):
    """Token ids and each piece's byte span in the source text."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Encodes with a BPE model given as its serialised bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.dummy_prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        longer = [p.piece for p in proto.pieces if len(p.piece) > 1 and p.type in (1, 4)]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in longer):
            raise ValueError("the model has pieces that cross a word start")
        # Words start at a run of space marks, and at a line break if no piece holds one.
        breaks = "" if any("\n" in p for p in longer) else "\n"
        self.words = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}{breaks}]*|[^{SPACE_MARK}][^{SPACE_MARK}{breaks}]*")
        # Words reach the segmenter normalised, so its own normalisation is turned off.
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.pieces = [p.piece for p in proto.pieces]
        self.kinds = [p.type for p in proto.pieces]
        self.begin, self.end = self.segmenter.bos_id(), self.segmenter.eos_id()
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and per normalised byte (and its end) the source byte offset."""
        raw = text.encode()
        mark = SPACE_MARK.encode()
        if self.map is None and not self.trim:
            prefix = mark if self.dummy_prefix and raw else b""
            source = np.frombuffer(raw, np.uint8)
            offsets = np.repeat(np.arange(len(raw)), np.where(source == 32, len(mark), 1))
            offsets = np.concatenate((np.zeros(len(prefix), np.int64), offsets, [len(raw)]))
            return (prefix + raw.replace(b" ", mark)).decode(), offsets
        out, offsets, at = [], [], 0
        spaced = True  # the text starts, or a space came last
        if self.dummy_prefix:
            out.append(mark)
            offsets += [0] * len(mark)
        while at < len(raw):
            found = self.map.longest(raw, at) if self.map else None
            if found is None:
                first = raw[at]
                taken = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                found = taken, raw[at : at + taken]
            taken, new = found
            for char in new.decode():
                if char == " " and self.trim and spaced:
                    continue
                spaced = char == " "
                data = mark if spaced else char.encode()
                out.append(data)
                offsets += [at] * len(data)
            at += taken
        if self.trim:
            while len(out) > self.dummy_prefix and out[-1] == mark:
                out.pop()
                at = offsets[-1]
                del offsets[-len(mark) :]
            if len(out) == self.dummy_prefix:
                out, offsets = [], []
        return b"".join(out).decode(), np.array([*offsets, at], np.int64)

    def _learn(self, words: list[str]) -> None:
        """Remember ids and piece lengths in normalised bytes of words."""
        for word, ids in zip(words, self.segmenter.encode(words, num_threads=1)):
            sizes, rest = [], word.encode()
            for k, i in enumerate(ids):
                if self.kinds[i] == 6:  # a single byte
                    size = 1
                elif self.kinds[i] == 2:
                    size = len(rest) if k + 1 == len(ids) else rest.index(self.pieces[ids[k + 1]].encode())
                else:
                    size = len(self.pieces[i].encode())
                rest = rest[size:]
                sizes.append(size)
            self.known[word] = np.array(ids, "<u4").tobytes(), np.array(sizes, "<u4").tobytes()

    def encode(self, text: str) -> Encoded:
        """Encode a text, with begin and end ids; these two have empty spans."""
        normal, offsets = self.normalise(text)
        words = self.words.findall(normal)
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known, new = {}, list(set(words))
            self._learn(new)
        found = [self.known[w] for w in words]
        ids = np.frombuffer(b"".join([f[0] for f in found]), "<u4")
        ends = np.frombuffer(b"".join([f[1] for f in found]), "<u4").cumsum(dtype=np.int64)
        begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        last = offsets[-1]
        return Encoded(
            np.concatenate(([self.begin], ids, [self.end])).astype("<u4"),
            np.concatenate(([0], offsets[begins], [last])),
            np.concatenate(([0], offsets[ends], [last])),
        )


class PieceDecoder:
    """Turns lists of token ids back into texts."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text of ids; those outside the model count as its unknown id."""
        if ids is None:
            return None
        known = np.where((ids >= 0) & (ids < self.library.vocab_size()), ids, self.library.unk_id())
        return self.library.decode(known.tolist()) if len(known) else ""


def _id_type(documents: DataFrame) -> pa.DataType:
    return pa.int64() if dict(documents.dtypes)["doc_id"] == "bigint" else pa.string()


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids``, and the byte spans ``begins`` and ``ends`` of every piece.

    Null texts count as empty and hold the begin and end ids alone.
    """
    many = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", _id_type(documents)), ("ids", many), ("begins", many), ("ends", many)])
    held: list[PieceEncoder] = []

    def task(part: pa.RecordBatch) -> dict:
        held or held.append(PieceEncoder(model))
        found = [held[0].encode(t or "") for t in part.column("text").to_pylist()]
        return {
            "doc_id": part.column("doc_id"), "ids": [f.ids for f in found],
            "begins": [f.begins for f in found], "ends": [f.ends for f in found],
        }

    return map_rows(documents.select("doc_id", "text"), schema, "text", task)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``text`` that each row's ``ids`` stand for.

    Begin, end and other control ids add nothing to it.  Null lists give null, empty ones an
    empty text, and null ids and those outside the model the mark of an unknown piece.  Where
    normalisation changed the source text, the normalised form comes back.
    """
    schema = pa.schema([("doc_id", _id_type(encoded)), ("text", pa.string())])
    held: list[PieceDecoder] = []

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held or held.append(PieceDecoder(model))
        for batch in batches:
            lists = (x.values for x in batch.column("ids"))
            texts = [held[0].decode(None if x is None else x.fill_null(-1).to_numpy()) for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], schema=schema)

    ids = F.col("ids").cast("array<long>").alias("ids")
    return encoded.select("doc_id", ids).mapInArrow(task, from_arrow_schema(schema))


def round_trip_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every text and keep digests, to compare tokenisations cheaply.

    ``n_tokens`` (all ids), ``ids_sha256`` (ids as little-endian unsigned 32-bit integers),
    ``decoded_sha256`` (UTF-8) and ``spanned_bytes``, the source bytes that pieces cover.
    """
    schema = pa.schema([
        ("doc_id", _id_type(documents)), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
        ("decoded_sha256", pa.string()), ("spanned_bytes", pa.int64()),
    ])
    held: list[tuple[PieceEncoder, PieceDecoder]] = []

    def task(part: pa.RecordBatch) -> dict:
        held or held.append((PieceEncoder(model), PieceDecoder(model)))
        encoder, decoder = held[0]
        found = [encoder.encode(t or "") for t in part.column("text").to_pylist()]
        return {
            "doc_id": part.column("doc_id"),
            "n_tokens": [len(f.ids) for f in found],
            "ids_sha256": [hashlib.sha256(f.ids.tobytes()).hexdigest() for f in found],
            "decoded_sha256": [hashlib.sha256(decoder.decode(f.ids).encode()).hexdigest() for f in found],
            "spanned_bytes": [int((f.ends - f.begins).sum()) for f in found],
        }

    return map_rows(documents.select("doc_id", "text"), schema, "text", task)
