"""Clusters of vectors around centroids, with bounds that spare most comparisons.

Vectors and centroids are whole numbers, so the result doesn't depend on how the rows are
spread.  Each vector keeps the distances to its own and to the next centroid from the round
in which it was last compared with all.  A later round loosens them by how far centroids lie
from where they were in that round.  This is the norm of the total displacement, which is
never more than the sum of the steps between.  Only where the loosened bounds fail to
settle a vector is it compared with all centroids again, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutwatch.llm.lattice import WHOLE, exact, largest, matrix, summed, whole_components
from payoutwatch.session import staged

# Squared distances of vectors with whole components below this fit a long.
LARGEST = 2.0**27
# Bounds are distances in double precision; a margin far above their rounding keeps them safe.
MARGIN = 1e-9

STATE = "vec_id long, x array<long>, cluster int, before int, seen int, own double, next double"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    # Products of doubles are exact, and much faster, while they stay below 2^53.
    small = 4 * x.shape[1] * max(largest(x), largest(centroids), 1) ** 2 < 1 << 53
    x, c = (m.astype(np.float64 if small else np.int64) for m in (x, centroids))
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def displacements(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each centroid lies from its place in each earlier round, and the most of all others."""
    moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(axis=2))
    others = np.zeros_like(moved)
    for k in range(moved.shape[1]):
        others[:, k] = np.delete(moved, k, axis=1).max(axis=1, initial=0)
    return moved, others


def assign(x: np.ndarray, state: tuple[np.ndarray, ...], history: np.ndarray) -> tuple[tuple[np.ndarray, ...], int]:
    """Nearest centroid of every vector after the last round of ``history``.

    ``state`` holds the cluster, the round of the last full comparison and the distances
    found then to the own and to the next centroid.  Also returns how many vectors had to
    be compared with all centroids.
    """
    cluster, seen, own, other = (s.copy() for s in state)
    moved, others = displacements(history)
    known = np.flatnonzero(seen >= 0)
    far = other[known] - others[seen[known], cluster[known]]
    near = own[known] + moved[seen[known], cluster[known]]
    fails = np.ones(len(x), bool)
    fails[known] = near * (1 + MARGIN) >= far * (1 - MARGIN)
    again = np.flatnonzero(fails)
    if len(again):
        distance = squared_distances(x[again], history[-1])
        best = distance.argmin(axis=1)
        cluster[again], seen[again] = best, len(history) - 1
        own[again] = np.sqrt(distance[np.arange(len(again)), best])
        distance[np.arange(len(again)), best] = np.iinfo(np.int64).max
        other[again] = np.sqrt(distance.min(axis=1)) if len(history[-1]) > 1 else np.inf
    return (cluster, seen, own, other), len(again)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id has the least SHA-256, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "x").select("x").limit(clusters).collect()
    return np.array([r.x for r in rows], np.int64)


def clustered_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2
) -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, sums of it, and a digest of the centroid.

    Components count as whole multiples of 1/256.  Each round assigns every vector to its
    nearest centroid, the one of smaller number if tied, and moves centroids to the mean of
    their vectors, rounded down.  A centroid without vectors stays.  A last assignment follows.

    Null vectors, those of other than ``dimensions`` components and those with null,
    non-finite or very large ones (2^19 or more) are left out.  With fewer vectors than
    ``clusters`` there are fewer centroids.  An empty table gives no rows.
    """
    source = whole_components(embeddings, LARGEST).where(F.size("x") == dimensions)
    history = first_centroids(source, clusters, seed)[None]
    names = [column.split()[0] for column in STATE.split(", ")]
    state = source.selectExpr("*", "-1 AS cluster", "-1 AS before", "-1 AS seen", "0D AS own", "0D AS next")
    if not history.size:
        history = np.zeros((1, 1, dimensions), np.int64)
    sums = np.zeros((history.shape[1], dimensions + 1), object)

    def changes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = matrix(batch.column("x"))
        x = exact(np.column_stack([x, np.ones(len(x), np.int64)]), len(x) * max(largest(x), 1))
        for column, sign in (("cluster", 1), ("before", -1)):
            number = batch.column(column).to_numpy()
            for k in np.unique(number[number >= 0]).tolist():
                yield k, sign * x[number == k].sum(axis=0)

    for at in range(rounds + 1):

        def step(batches: Iterator[pa.RecordBatch], history: np.ndarray = history) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    known = tuple(batch.column(c).to_numpy() for c in ("cluster", "seen", "own", "next"))
                    (cluster, seen, own, other), _ = assign(matrix(batch.column("x")), known, history)
                    columns = [*batch.select(["vec_id", "x"]).columns, *map(pa.array, (cluster, known[0], seen, own, other))]
                    yield pa.RecordBatch.from_arrays(columns, names)

        state = state.mapInArrow(step, STATE)
        if at < rounds:
            state = staged(state, "clusters")
            # Only vectors that changed their cluster change its sum.
            for k, change in summed(state.where("cluster <> before"), WHOLE, changes).items():
                sums[k] += np.array(change, object)
            means = [[s // row[-1] for s in row[:-1]] if row[-1] else old.tolist() for row, old in zip(sums, history[-1])]
            history = np.concatenate([history, np.array([means], np.int64)])

    centroids = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = matrix(batch.column("x")) - centroids[batch.column("cluster").to_numpy()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(["vec_id", "cluster"]).columns, pa.array((away * away).sum(axis=1))], ["vec_id", "cluster", "distance"]
                )

    placed = staged(state.mapInArrow(measure, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [
        (k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for k, c in enumerate(centroids.tolist())
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return placed.join(F.broadcast(embeddings.sparkSession.createDataFrame(facts, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
