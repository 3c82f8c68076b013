"""SimHash near-duplicate detection through an index on positional bytes.

A text's fingerprint has 64 bits; near-equal texts differ in few of them.  Two
fingerprints within ``max_bits`` bits differ in at most ``max_bits`` of their eight
bytes, so they hold at least ``8 - max_bits`` equal bytes at equal positions.  An index
on single bytes would have lists of 1/256 of all rows.  The lists here are keyed on
several positions at once, chosen so that any two fingerprints with that many equal
bytes meet in a list; there the equal bytes of a pair are tallied, pairs below the
guaranteed minimum are left out, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutwatch.llm.common import map_rows, whole_groups
from payoutwatch.operators.components import connected_components
from payoutwatch.session import staged

SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Bit majority of the XXH64 hashes of a text's word shingles, repeats included.

    A-Z are lower-cased; words are runs without ASCII white space.  A text with fewer
    words than a shingle is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    total = np.zeros(64, np.int64)
    n = max(1, len(words) - shingle_words + 1)
    for _ in range(0, n, SHINGLES_AT_ONCE):
        some = (b" ".join(run) for _, run in zip(range(SHINGLES_AT_ONCE), runs))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, some, repeat(SEED))), np.uint8)
        total += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint of every whole text as a signed 64-bit integer."""
    id_type = pa.int64() if dict(documents.dtypes)["doc_id"] == "bigint" else pa.string()
    schema = pa.schema([("doc_id", id_type), ("fingerprint", pa.int64())])

    def task(part: pa.RecordBatch) -> dict:
        prints = [fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
        return {"doc_id": part.column("doc_id"), "fingerprint": prints}

    return map_rows(documents.select("doc_id", "text"), schema, "text", task)


def positional_masks(max_bits: int) -> list[int]:
    """Byte positions of each posting key, as masks over a fingerprint.

    The eight positions are dealt to ``max_bits + 2`` blocks.  Differing bytes touch at
    most ``max_bits`` blocks, so two blocks at least are equal: one key for each two.
    """
    blocks = np.array_split(np.arange(8), max_bits + 2)
    return [sum(0xFF << (8 * int(p)) for p in np.concatenate(two)) for two in combinations(blocks, 2)]


def _linked(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of one posting list within ``max_bits`` bits."""
    left, right = [], []
    step = max(1, (1 << 21) // len(prints))
    for at in range(0, len(prints), step):
        differ = prints[at : at + step, None] ^ prints[None, :]
        equal_bytes = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2, dtype=np.int8)
        i, j = np.nonzero(equal_bytes >= 8 - max_bits)
        near = (np.bitwise_count(differ[i, j]) <= max_bits) & (i + at < j)
        left.append(i[near] + at)
        right.append(j[near])
    return np.concatenate(left), np.concatenate(right)


def least_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Per row of one list, the least id it reaches over the list's own links."""
    least = ids.copy()
    while len(left):
        before = least.copy()
        low = np.minimum(least[left], least[right])
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        if np.array_equal(before, least):
            break
    return least


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked, and
    ``component_id`` is the least ``doc_id`` reachable over links.  Null, empty and blank
    texts have fingerprint zero and link like any other.  ``doc_id`` must be an integer;
    repeated rows fall into one group, and rows without an id join the group of their text.  Equal fingerprints are merged
    before the search, so copies cost one index entry however many there are.
    """
    prints = staged(fingerprints(documents, shingle_words), "simhash")
    firsts = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    keys = F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(np.uint64(mask).astype(np.int64).item())))
        for i, mask in enumerate(positional_masks(max_bits))
    ))
    postings = firsts.where("first_id IS NOT NULL").select(F.explode(keys).alias("posting"), "fingerprint", "first_id")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "posting"):
            values = table.column("fingerprint").to_numpy().view(np.uint64)
            ids = table.column("first_id").to_numpy()
            nodes, roots = [], []
            for k in np.flatnonzero(np.diff(starts) > 1):
                here = slice(starts[k], starts[k + 1])
                left, right = _linked(values[here], max_bits)
                if len(left):
                    least = least_reachable(ids[here], left, right)
                    moved = least != ids[here]
                    nodes.append(ids[here][moved])
                    roots.append(least[moved])
            if nodes:
                yield pa.RecordBatch.from_arrays([np.concatenate(nodes), np.concatenate(roots)], ["a", "b"])

    sorted_postings = postings.repartition("posting").sortWithinPartitions("posting")
    components = connected_components(sorted_postings.mapInArrow(links, "a long, b long"))
    labelled = firsts.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents left when each near-duplicate group keeps the one with the least id.

    Of rows equal in id and text one stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    return documents.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(
        documents.columns
    ).dropDuplicates(["doc_id", "text"])
