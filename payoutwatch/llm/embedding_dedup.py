"""Near-duplicate vectors through spherical-cap filters.

A filter is a random direction and takes in the vectors whose cosine with it exceeds a
bound; close vectors tend to share filters, so only vectors of one filter are compared.
Directions come from random product codes: a book cuts the space at random into two halves
and joins every codeword of one half with every codeword of the other.  A vector is scored
against the codewords alone, and the pairs of them that exceed the bound are listed from
these scores.  As every book is turned at random, each direction is even over the sphere.
Any two vectors of equal cosine thus share the same number of filters on average, whatever
the data look like, and the exact size of two overlapping caps tells how many are needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payoutwatch.llm.common import numbered_groups, whole_groups
from payoutwatch.operators.components import connected_components
from payoutwatch.session import staged

# Filters that a pair right at the similarity bound shares on average.  In tables of up to 10
# million rows, about 1 in 10,000 such pairs shares none; closer pairs share more.
SHARED = 12
# Least number of unrelated vectors that a filter takes in on average.
CROWD = 1024
# Vectors of one filter that a task compares with as many others at most, and how many at once.
BLOCK_ROWS = 4096
ROWS_AT_ONCE = 128
# Independent product codes.  With few of them, a pair that lies badly to one misses many filters.
BOOKS = 256


@lru_cache(None)
def _book(dimensions: int, number: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Codewords of both halves of a random cut of the space, the same in every task.

    A codeword of each half add up to a direction of unit length.
    """
    random = np.random.default_rng((dimensions, number))
    axes = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
    halves = []
    for half in np.split(axes, [dimensions // 2]):
        code = random.standard_normal((words, len(half)))
        code *= math.sqrt(len(half) / dimensions) / np.linalg.norm(code, axis=1, keepdims=True)
        halves.append((code @ half).astype(np.float32))
    return halves[0], halves[1]


def cap_share(bound: float, dimensions: int, angle: float = 0.0) -> float:
    """Share of all directions whose cosine with each of two vectors ``angle`` apart exceeds ``bound``.

    A direction's shadow on the plane of both vectors has length r with density
    (d - 2) r (1 - r^2)^((d - 4) / 2), and every bearing is equally likely.
    """
    least = max(0.0, bound / math.cos(angle / 2))
    if least >= 1:
        return 0.0
    r = least + (1 - least) * (np.arange(20_000) + 0.5) / 20_000
    density = (dimensions - 2) * r * (1 - r * r) ** ((dimensions - 4) / 2)
    return float((density * np.maximum(0, 2 * np.arccos(bound / r) - angle)).mean() * (1 - least) / (2 * math.pi))


@lru_cache
def filter_plan(rows: int, dimensions: int, similarity: float) -> tuple[float, int]:
    """Cosine that a vector must exceed, and the number of directions.

    A filter takes in the square root of ``rows`` unrelated vectors, which balances the work of
    finding filters and of comparing.  Where that saves no comparisons, one filter takes in all.
    """
    crowd, angle = max(CROWD, math.isqrt(rows)), math.acos(min(1.0, similarity))
    if 2 * crowd >= rows or similarity <= 0:
        return -2.0, 1
    low, high = 0.0, 1.0
    for _ in range(50):
        bound = (low + high) / 2
        low, high = (bound, high) if cap_share(bound, dimensions) > crowd / rows else (low, bound)
    both = cap_share(bound, dimensions, angle)
    if both * rows * rows <= SHARED * crowd * crowd:
        return -2.0, 1
    return bound, math.ceil(SHARED / both)


def exceeded_filters(vectors: np.ndarray, rows: int, similarity: float) -> list[np.ndarray]:
    """For each unit vector, the sorted numbers of all filters that take it in."""
    # Zeros change no cosine; the density of cap_share needs four dimensions.
    vectors = np.pad(vectors, ((0, 0), (0, max(0, 4 - vectors.shape[1])))).astype(np.float32)
    bound, count = filter_plan(rows, vectors.shape[1], similarity)
    if count == 1:
        return [np.zeros(1, np.int64) for _ in vectors]
    words = max(1, math.isqrt(count // BOOKS))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for number in range(math.ceil(count / words**2)):
        ones, others = (vectors @ code.T for code in _book(vectors.shape[1], number, words))
        # Only these codewords can exceed the bound, with the best of the other half.
        row, one = np.nonzero(ones >= bound - others.max(axis=1, keepdims=True))
        at, other = np.nonzero(ones[row, one][:, None] + others[row] >= bound)
        found.append((row[at], (number * words + one[at]) * words + other))
    row, number = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(row, kind="stable")
    return np.split(number[order], np.searchsorted(row[order], np.arange(1, len(vectors))))


def _share_earlier(ones: pa.ListArray, others: pa.ListArray) -> np.ndarray:
    """Whether each of ``ones`` has a number in common with each of ``others``."""
    numbers = np.unique(ones.flatten().to_numpy())

    def marks(lists: pa.ListArray) -> np.ndarray:
        flat = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        known = np.isin(flat, numbers)
        found = np.zeros((len(lists), len(numbers)), np.float32)
        found[row[known], np.searchsorted(numbers, flat[known])] = 1
        return found

    return marks(ones) @ marks(others).T > 0


def _unit(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, scaled to unit length in double precision."""
    values = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # The largest component is scaled first, so squares neither overflow nor vanish.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _links(cell: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked ids of one cell, the vectors each links with, and the least id it reaches there.

    A pair counts only in the first filter that it shares.
    """
    ids, copies, block = (cell.column(c).to_numpy() for c in ("first_id", "copies", "block"))
    values, earlier = _unit(cell.column("vector").combine_chunks()), cell.column("earlier").combine_chunks()
    within = cell.column("low")[0] == cell.column("high")[0]
    ones = np.flatnonzero(block == cell.column("low")[0].as_py())
    others = ones if within else np.flatnonzero(block != cell.column("low")[0].as_py())
    links, least, facing = np.zeros(len(ids), np.int64), ids.copy(), values[others]
    for at in range(0, len(ones), ROWS_AT_ONCE):
        some = ones[at : at + ROWS_AT_ONCE]
        near = values[some] @ facing.T >= similarity
        if within:
            near[np.arange(len(some)), np.arange(at, at + len(some))] = False
        row, column = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(row):
            continue
        near, some, met = near[np.ix_(row, column)], some[row], others[column]
        near &= ~_share_earlier(earlier.take(pa.array(some)), earlier.take(pa.array(met)))
        links[some] += near @ copies[met]
        if not within:
            links[met] += near.T @ copies[some]
        for one, linked in zip(some, near):
            group = np.append(least[met[linked]], least[one])
            if (group != group.min()).any():
                least[np.isin(least, group)] = group.min()
    found = links > 0
    return ids[found], links[found], least[found]


def comparison_cells(listed: DataFrame, block_rows: int) -> DataFrame:
    """Every vector once for each cell that it is compared in.

    A filter of more than about ``block_rows`` vectors is dealt into blocks, and each two
    blocks (``low``, ``high``) make a cell of their own, as does each block with itself.
    ``earlier`` lists the vector's filters of lower number.
    """
    large = staged(
        listed.select("size", F.explode("filters").alias("filter")).groupBy("size", "filter")
        .agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks")).where("blocks > 1"),
        "vectors",
    )
    postings = listed.select("*", F.posexplode("filters").alias("at", "filter"))
    return (
        postings.withColumn("earlier", F.slice("filters", F.lit(1), F.col("at"))).drop("filters", "at")
        .join(large, ["size", "filter"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "size", "filter", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "first_id", "copies", "vector", "earlier",
        )
    )


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors are linked if their cosine, in double precision, is at least ``similarity``;
    every link found is verified.  ``n_links`` counts the linked vectors, ``component_id``
    is the least id reachable over links, and ``kept`` marks the vector of that id.  Null,
    empty and zero vectors and those with null or non-finite components link with nothing,
    nor do vectors of different length.  Equal vectors are compared once for all copies.
    """
    sound = (
        "embedding IS NOT NULL AND exists(embedding, x -> x <> 0) AND "
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"
    )
    # Single precision is kept where it is given: it halves what is shuffled.
    kind = "array<float>" if embeddings.schema["embedding"].dataType.elementType == T.FloatType() else "array<double>"
    vectors = embeddings.select("vec_id", F.when(F.expr(sound), F.col("embedding").cast(kind)).alias("vector"))
    distinct = staged(vectors.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).where("first_id IS NOT NULL"), "vectors")
    rows = distinct.count()

    def enlist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                filters = exceeded_filters(_unit(part.column("vector")), rows, similarity)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(len(filters), size, np.int32)), pa.array(filters, pa.list_(pa.int32()))],
                    names=[*part.schema.names, "size", "filters"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(numbered_groups(batches, ["size", "filter", "low", "high"]), "group"):
            for start, stop in zip(starts[:-1], starts[1:]):
                if stop - start > 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in _links(table.slice(start, stop - start), similarity)], ["id", "links", "least"]
                    )

    listed = staged(distinct.mapInArrow(enlist, f"vector {kind}, first_id long, copies long, size int, filters array<int>"), "vectors")
    cell = ["size", "filter", "low", "high"]
    cells = comparison_cells(listed, block_rows).repartition(*cell).sortWithinPartitions(*cell)
    found = staged(cells.mapInArrow(compare, "id long, links long, least long"), "vectors")
    components = connected_components(found.select("id", "least"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (
        distinct.join(links, F.col("first_id") == F.col("id"), "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select(
            F.col("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    result = vectors.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
