"""Removal of repeated and nearly repeated lines through deletion neighbourhoods.

Two lines are alike if one word added, removed or replaced turns one into the other.
Leaving out any one word of each line gives variants that such lines share, so alike
lines meet in an equality join on hashed variants and no pairs are tried blindly.  A
line's variants are as many as its words; to hash them only where they can matter, lines
first meet on halves: one edit leaves either the first or the second half untouched.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.llm.common import free_name, map_slices, replace_text
from payoutwatch.session import staged

# In shorter lines one word is too large a part for them to count as nearly equal; they go
# only if an earlier line has the same words.
MIN_WORDS = 4
# Scripts written without spaces (Thai to Burmese, Khmer, kana, Han): each character is a word.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def words_of(line: str) -> list[bytes]:
    """The line's words: runs without ASCII white space, or characters of unspaced scripts."""
    return (line if line.isascii() else UNSPACED.sub(r" \1 ", line)).encode().split()


def _hash(*parts: bytes) -> int:
    value = xxhash.xxh64_intdigest(b" ".join(parts))
    return value - (1 << 64) if value >> 63 else value


def half_keys(words: list[bytes]) -> list[int]:
    """Hashes of the untouched half that a line shares with any line one word apart.

    With ``m`` the shorter length, the first m // 2 words or the last m - m // 2 are equal;
    a line is the shorter or equal one for m = n and the longer one for m = n - 1.
    """
    n, keys = len(words), []
    for m in (n, n - 1):
        half = m // 2
        keys.append(_hash(b"first", b"%d" % m, *words[:half]))
        keys.append(_hash(b"last", b"%d" % m, *words[n - m + half :]))
    return keys


def variants(words: list[bytes]) -> list[tuple[int, int]]:
    """The whole line (slot -1) and the line without each word, hashed."""
    return [(_hash(*words), -1)] + [(_hash(*words[:i], *words[i + 1 :]), i) for i in range(len(words))]


def within_one_word(a: str, b: str) -> bool:
    """Whether at most one word added, removed or replaced turns ``a`` into ``b``."""
    short, long = sorted((words_of(a), words_of(b)), key=len)
    if len(long) - len(short) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def _row_key(documents: DataFrame) -> Column:
    """Rows equal in id and text count as one document."""
    return F.xxhash64("doc_id", "text")


def _lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Every line with words: place, hash and, from ``min_words`` on, half keys."""
    schema = T.StructType([
        documents.schema["doc_id"],
        T.StructField("doc", T.LongType()),
        T.StructField("at", T.IntegerType()),
        T.StructField("line", T.LongType()),
        T.StructField("halves", T.ArrayType(T.LongType())),
    ])

    def task(part: pa.RecordBatch) -> pa.RecordBatch:
        row, at, line, halves = [], [], [], []
        for i, text in enumerate(part.column("text").to_pylist()):
            for j, raw in enumerate((text or "").split("\n")):
                words = words_of(raw)
                if words:
                    row.append(i)
                    at.append(j)
                    line.append(_hash(*words))
                    halves.append(half_keys(words) if len(words) >= min_words else [])
        row = pa.array(row, pa.int64())
        return pa.RecordBatch.from_arrays([
            part.column("doc_id").take(row), part.column("doc").take(row), pa.array(at, pa.int32()),
            pa.array(line, pa.int64()), pa.array(halves, pa.list_(pa.int64())),
        ], names=schema.names)

    return map_slices(documents.select("doc_id", "text", _row_key(documents).alias("doc")), schema, "text", task)


def _variant_rows(candidates: DataFrame) -> DataFrame:
    schema = "place struct<doc_id:{},doc:long,at:int>, variant long, slot int".format(
        candidates.schema["place"].dataType["doc_id"].dataType.simpleString()
    )

    def task(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [variants(words_of(t)) for t in part.column("text").to_pylist()]
        row = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
        return pa.RecordBatch.from_arrays([
            part.column("place").take(row), pa.array([v for x in found for v, _ in x], pa.int64()),
            pa.array([s for x in found for _, s in x], pa.int32()),
        ], names=["place", "variant", "slot"])

    return map_slices(candidates.select("place", "text"), schema, "text", task)


def _line_texts(documents: DataFrame, places: DataFrame) -> DataFrame:
    """``place`` and text of the lines at the given places."""
    wanted = places.groupBy("place.doc").agg(F.collect_set("place").alias("places"))  # at most a document's lines
    texts = documents.select("text", _row_key(documents).alias("doc")).join(wanted, "doc")
    lines = texts.select(F.split("text", "\n").alias("lines"), F.explode("places").alias("place"))
    return lines.select("place", F.element_at("lines", F.col("place.at") + 1).alias("text")).dropDuplicates(["place"])


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` and ``at`` (line number from 0) of every line that an earlier one makes redundant.

    Lines are ordered by doc_id, then by their number.  A line goes if an earlier line
    has the same words or is one word away, whether or not that one stays itself.  Only
    lines of at least ``min_words`` words are held against others one word away.
    """
    lines = staged(_lines(documents, min_words), "lines")
    place = F.struct("doc_id", "doc", "at")
    distinct = staged(lines.groupBy("line").agg(
        F.min(place).alias("place"), F.count(F.lit(1)).alias("copies"), F.any_value("halves").alias("halves")
    ), "lines")
    copies = (
        lines.join(distinct.where("copies > 1").select("line", "place"), "line")
        .where((F.col("place.doc") != F.col("doc")) | (F.col("place.at") != F.col("at")))
        .select("doc", "at")
    )

    halves = distinct.select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    places = halves.join(shared, "half", "left_semi").select("place").distinct()
    candidates = staged(_line_texts(documents, places), "lines")

    members = staged(_variant_rows(candidates), "lines")
    earliest = members.groupBy("variant", "slot").agg(F.min("place").alias("other"), F.count(F.lit(1)).alias("lines"))
    replaced = members.join(earliest.where("lines > 1 AND slot >= 0"), ["variant", "slot"])
    whole = members.where("slot < 0").select("variant", F.col("place").alias("other"))
    added = members.where("slot >= 0").join(whole, "variant")
    pairs = replaced.select("place", "other").union(added.select("place", "other")).where("place != other")
    pairs = pairs.select(F.greatest("place", "other").alias("place"), F.least("place", "other").alias("other")).distinct()

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_one_word(x, y) for x, y in zip(a, b)])

    texts = pairs.join(candidates, "place").join(
        candidates.select(F.col("place").alias("other"), F.col("text").alias("other_text")), "other"
    )
    near = texts.where(alike("text", "other_text")).select("place.doc", "place.at")
    return copies.union(near).distinct()


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without lines that repeat, or nearly repeat, an earlier line.

    All rows and columns of the input stay, ``n_chars`` follows the new text, and a
    document made up of repeats ends up empty.  Null and empty texts stay as they are.
    Rows equal in id and text count as one document and are treated alike.
    """
    doc, drop = free_name(documents, "doc"), free_name(documents, "drop")
    gone = repeated_lines(documents, min_words).groupBy("doc").agg(F.collect_set("at").alias(drop))
    joined = documents.withColumn(doc, _row_key(documents)).join(gone.withColumnRenamed("doc", doc), doc, "left")
    names = documents.columns
    text_at = names.index("text")

    def task(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").to_pylist()
        for i, gone in enumerate(part.column(drop).to_pylist()):
            if gone:
                gone = set(gone)
                texts[i] = "\n".join(x for j, x in enumerate(texts[i].split("\n")) if j not in gone)
        return replace_text(part.select(names), text_at, texts)

    return map_slices(joined.select(*names, drop), documents.schema, "text", task)
