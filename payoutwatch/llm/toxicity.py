"""Toxicity scores from two Kneser-Ney language models, one for each class of text.

Both models count word pairs of labelled documents, discount the counts, and back off where
they are thin: a pair to its last word, and a word to the counts of both classes together.
As in any Kneser-Ney model, a word counts by the different words it follows, so a text
copied many times adds nothing to it.  Rare expressions thus tell the classes apart only
as far as their counts bear it out.  A document's evidence is the difference of its two
log-likelihoods for each distinct pair, which makes long and short texts comparable.

The counts are tables that grow with the labelled text.  Most expressions turn out to tell
nothing, so documents send on only those that may carry a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payoutwatch.llm.common import map_slices, slices
from payoutwatch.session import release_shuffles, scratch, staged

DISCOUNT = 0.75
# Weight, in counts, of both classes together behind a word, and of the word behind a pair.
WORD_BACKOFF = 5.0
PAIR_BACKOFF = 20.0
# Log-likelihood ratios up to this size come from topic and language and count as none.
INDIFFERENT = 1.0
# Labelled documents from which the evidence's two weights are fitted: so many, or a share
# of all if that is less.
CALIBRATION_ROWS = 20_000
CALIBRATION_SHARE = 0.1
THRESHOLD = 0.3
# Word pairs are counted in so many passes over the labelled text, each for its own share of
# all pairs, so that only this share is shuffled at once.
PASSES = 4
# Bits of a filter that tells which keys a table may hold: 8 MB, whatever the table's size.
FILTER_BITS = 1 << 26

MARKS = bytes(32 if chr(b) in ".,;:!?\"'()[]{}<>|*#$%&/\\-_=+~`^@" else b for b in range(256))


def _pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the last word and of the whole of every word pair, and its text's position.

    A text's first word pairs with its start.
    """
    words = [(t or "").encode().lower().translate(MARKS).split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.frombuffer(b"".join(xxhash.xxh64_digest(w) for ws in words for w in ws), ">u8").astype(np.uint64)
    before = np.concatenate((np.zeros(1, np.uint64), hashes[:-1]))[: len(hashes)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 1  # the same context for the first word of any text
    pairs = (before * np.uint64(0x9E3779B97F4A7C15) + hashes) * np.uint64(0xC2B2AE3D27D4EB4F)
    return hashes.view(np.int64), pairs.view(np.int64), np.repeat(np.arange(len(sizes)), sizes)


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits set at the hashes in the only column of ``keys``.

    Other keys may meet a set bit too, so a join decides in the end; the filter only saves
    shuffling rows that can't match.
    """
    place = F.col(keys.columns[0]).bitwiseAND(FILTER_BITS - 1) + 1
    found = keys.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in found:
        bits[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key has its bit set in a filter made by ``key_filter``."""
    place = keys & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7)) & 1 == 1


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents; most texts without a label aren't shuffled."""
    bits = key_filter(labels.select(F.xxhash64("doc_id")))

    @F.pandas_udf("boolean")
    def may_be_labelled(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits, keys.to_numpy()))

    # Labels grow with the corpus, so they are never sent to every task.
    found = documents.where(may_be_labelled(F.xxhash64("doc_id"))).join(labels.hint("merge"), "doc_id")
    return found.select("text", F.col("toxic").cast("int").alias("toxic"))


def pair_counts(documents: DataFrame, passed: int = 0, passes: int = 1) -> DataFrame:
    """How often each word ``pair`` stands in ordinary and in toxic texts, with its last ``word``.

    Of several ``passes``, each counts other pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            word, pair, text = _pairs(part.column("text").to_pylist())
            own = np.flatnonzero((pair >> 32) % passes == passed)
            word, pair, text = word[own], pair[own], text[own]
            toxic = part.column("toxic").to_numpy()[text] > 0
            pairs, first, at = np.unique(pair, return_index=True, return_inverse=True)
            counts = [np.bincount(at[toxic == c], minlength=len(pairs)) for c in (False, True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (pairs, word[first], *counts)], names=["pair", "word", "ordinary", "toxic"]
            )

    found = documents.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        count, "pair long, word long, ordinary long, toxic long"
    )
    return found.groupBy("pair").agg(
        F.min("word").alias("word"), F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )


def word_counts(pairs: DataFrame) -> DataFrame:
    """How many different words each ``word`` follows in ordinary and in toxic texts."""
    return pairs.groupBy("word").agg(
        F.count_if(F.col("ordinary") > 0).alias("ordinary"), F.count_if(F.col("toxic") > 0).alias("toxic")
    )


def _likelihoods(counts: DataFrame, backoff: float, shorter: tuple[Column, Column]) -> tuple[Column, Column]:
    """Likelihood of an expression in each class, as a ratio to its likelihood in both.

    The discounted count in the class is held against its share of the count in both, with
    ``backoff`` further counts at the ratio of the shorter expression.  What both classes lose
    by the discount is dealt out by their shares.
    """
    sums = [n or 0 for n in counts.agg(F.sum("ordinary"), F.sum("toxic")).first()]
    names = ("ordinary", "toxic")
    lost = sum(F.least(F.col(c), F.lit(DISCOUNT)) for c in names)

    def ratio(c: int) -> Column:
        share = sums[c] / max(1, sum(sums))
        count = F.greatest(F.col(names[c]) - DISCOUNT, F.lit(0.0)) + lost * share
        return (count + backoff * shorter[c]) / ((F.col("ordinary") + F.col("toxic")) * share + backoff)

    return ratio(0), ratio(1)


def _telling(ordinary: Column, toxic: Column) -> Column:
    ratio = F.log(toxic) - F.log(ordinary)
    return F.signum(ratio) * F.greatest(F.abs(ratio) - INDIFFERENT, F.lit(0.0))


class Weights(NamedTuple):
    """Evidence of telling words, what telling pairs add to it, and a filter for each table."""

    words: DataFrame
    pairs: DataFrame
    word_bits: np.ndarray
    pair_bits: np.ndarray


def class_weights(documents: DataFrame) -> Weights:
    """Evidence of each telling ``word``, and what a ``pair`` adds to that of its last word."""
    with ExitStack() as steps:
        with scratch(documents, "toxicity") as texts:
            counted = []
            for passed in range(PASSES):
                release_shuffles(documents.sparkSession)  # those of the step before
                counted.append(steps.enter_context(scratch(pair_counts(texts, passed, PASSES), "toxicity")))
        pairs = reduce(DataFrame.union, counted)
        counts = steps.enter_context(scratch(word_counts(pairs), "toxicity"))
        in_ordinary, in_toxic = _likelihoods(counts, WORD_BACKOFF, (F.lit(1.0), F.lit(1.0)))
        known = counts.select("word", in_ordinary.alias("in_ordinary"), in_toxic.alias("in_toxic"))
        alone = _telling(F.col("in_ordinary"), F.col("in_toxic"))
        both = _telling(*_likelihoods(pairs, PAIR_BACKOFF, (F.col("in_ordinary"), F.col("in_toxic"))))
        words = staged(known.select("word", alone.alias("word_weight")).where("word_weight <> 0"), "toxicity")
        added = [part.join(known, "word").select("pair", (both - alone).alias("pair_weight")) for part in counted]
        telling = reduce(DataFrame.union, [staged(part.where("pair_weight <> 0"), "toxicity") for part in added])
    return Weights(words, telling, key_filter(words.select("word")), key_filter(telling.select("pair")))


def pairs_to_weigh(documents: DataFrame, weights: Weights) -> DataFrame:
    """Distinct pairs that may carry a weight, by the hash of their text; copies of a text count as one.

    ``size`` sums up to the text's number of distinct pairs.
    """
    word_bits, pair_bits = weights.word_bits, weights.pair_bits

    def task(part: pa.RecordBatch) -> pa.RecordBatch:
        word, pair, text = _pairs(part.column("text").to_pylist())
        order = np.lexsort((pair, text))
        word, pair, text = word[order], pair[order], text[order]
        once = np.ones(len(pair), bool)
        once[1:] = (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])
        sizes = np.bincount(text[once], minlength=part.num_rows)
        sent = np.flatnonzero(once & (may_hold(word_bits, word) | may_hold(pair_bits, pair)))
        # The text's number of pairs travels with the first that is sent.
        first = np.ones(len(sent), bool)
        first[1:] = text[sent][1:] != text[sent][:-1]
        columns = part.column("text_key").to_numpy()[text[sent]], word[sent], pair[sent], np.where(first, sizes[text[sent]], 0)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["text_key", "word", "pair", "size"])

    keyed = documents.select("text", F.xxhash64("text").alias("text_key"))
    return map_slices(keyed, "text_key long, word long, pair long, size long", "text", task).distinct()


def text_evidence(documents: DataFrame, weights: Weights) -> DataFrame:
    """Toxic minus ordinary log-likelihood for each distinct pair, by the hash of a text.

    Texts without any telling pair are left out.
    """
    found = pairs_to_weigh(documents, weights).join(weights.words, "word", "left").join(weights.pairs, "pair", "left")
    weight = F.coalesce("word_weight", F.lit(0.0)) + F.coalesce("pair_weight", F.lit(0.0))
    return found.groupBy("text_key").agg((F.sum(weight) / F.sum("size")).alias("evidence"))


def _fit(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Offset and weight of a logistic curve, by Newton steps with a slight pull to zero."""
    x = np.stack((np.ones(len(evidence)), evidence), axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 1e-3 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        if np.abs(slope).max() < 1e-6:
            break
    return w


def fold(doc_id: str = "doc_id") -> Column:
    """A fixed fold from 0 to 3 for each document."""
    return F.crc32(F.col(doc_id).cast("string")) % 4


def set_aside(share: float) -> Column:
    """Whether a document belongs to a fixed random ``share`` of all."""
    return F.xxhash64("doc_id").bitwiseAND((1 << 52) - 1) < share * (1 << 52)


def _with_evidence(documents: DataFrame, weights: Weights) -> DataFrame:
    """The documents' other columns and their evidence, 0 for texts that hold nothing telling."""
    rows = documents.withColumn("text_key", F.xxhash64("text")).drop("text")
    found = rows.join(text_evidence(documents, weights), "text_key", "left")
    return found.withColumn("evidence", F.coalesce("evidence", F.lit(0.0)))


def toxicity_scores(documents: DataFrame, labels: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every document.

    Labels of fold 2 are never read, so that part measures the scores fairly.  About
    ``calibration_rows`` of the others, or a tenth if that is less, turn the evidence into a
    probability; all the rest fill the class models.  Null and empty texts have no evidence
    and get the score of the offset alone.  Labels may be missing, null or repeated; a
    document with any toxic label is toxic.  Without labels every score is 0.5 or less.
    """
    documents = documents.select("doc_id", "text")
    known = labels.where(F.col("toxic").isNotNull() & (fold() != 2)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = set_aside(min(CALIBRATION_SHARE, calibration_rows / max(1, known.count())))
    weights = class_weights(labelled_texts(documents, known.where(~drawn)))

    # Bounded by calibration_rows, so it may be sent to every task.
    sample = staged(documents.join(F.broadcast(known.where(drawn)), "doc_id"), "toxicity")
    pairs = _with_evidence(sample, weights).select("evidence", "toxic").collect()
    offset, weight = _fit(np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])) if pairs else (-1.0, 1.0)

    score = 1 / (1 + F.exp(-(F.lit(float(offset)) + F.lit(float(weight)) * F.col("evidence"))))
    return _with_evidence(documents, weights).select(
        "doc_id", F.coalesce(fold() == 2, F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
    )
