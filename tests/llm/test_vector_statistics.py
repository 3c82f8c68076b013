"""Whitening and clustering against direct calculations over all vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from payoutwatch.llm import centroids, whitening

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def vectors(spark):
    """Builds embeddings from (vec_id, vector) rows with further columns, some named like results."""

    def build(rows):
        table = [(i, v if v is None else [None if c is None else float(c) for c in v], 7, "x") for i, v in rows]
        return spark.createDataFrame(table, "vec_id long, embedding array<double>, cluster int, x string").repartition(3)

    return build


def sample(rows: int, size: int, seed: int = 1) -> list[tuple[int, list[float]]]:
    random = np.random.default_rng(seed)
    return list(enumerate((random.standard_normal((rows, size)) * np.linspace(0.1, 0.4, size)).tolist()))


def odd(size: int) -> list[tuple[int, list | None]]:
    return [(900, None), (901, []), (902, [NAN] * size), (903, [None] + [0.1] * (size - 1)), (904, [INF] * size), (905, [0.1] * (size + 1))]


def test_whitening_matches_a_direct_calculation(vectors):
    rows = sample(300, 12)
    rows += [(500, rows[0][1]), (500, rows[0][1]), (501, rows[1][1]), (502, [0.0] * 12)]
    found = whitening.whitened_components(vectors(rows + odd(12))).collect()
    x = np.array([[math.floor(256 * c) for c in v] for _, v in rows])
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = (fit - total / n).T @ (fit - total / n) / n
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {n}
    for component in range(1, 5):
        own = sorted((r for r in found if r.component == component), key=lambda r: (r.vec_id, r.deviation))
        expected = (x - total / n) @ axes[:, -component] / math.sqrt(values[-component])
        white = np.array([r.whitened for r in own])
        assert min(np.abs(white - expected).max(), np.abs(white + expected).max()) < 1e-9
        assert [r.deviation for r in own] == [int(d) for d in ((n * x - total) ** 2).sum(axis=1)]
        assert own[0].explained == pytest.approx(values[-component] / np.trace(covariance), rel=1e-12)
    assert max(r.identity_error for r in found) < 1e-9


@pytest.mark.parametrize("rows, varying", [([(1, [0.5, 0.25])], 0), ([(1, [0.5, 0.25]), (2, [0.5, 0.75])], 1), ([(1, [2.0**40, 0]), (2, [0, -(2.0**40)])], 1)])
def test_components_without_variance_are_null(vectors, rows, varying):
    found = whitening.whitened_components(vectors(rows)).collect()
    assert len(found) == 2 * len(rows)
    assert sum(r.whitened is not None for r in found) == varying * len(rows)


def test_tables_without_vectors_give_no_rows(vectors):
    for rows in ([(1, None)], [(1, [NAN, 1.0])], [(1, [])]):
        assert whitening.whitened_components(vectors(rows)).count() == 0
        assert centroids.clustered_vectors(vectors(rows)).count() == 0


def mirrored(values: list[float], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A symmetric matrix with known eigenvalues, and its eigenvectors."""
    random = np.random.default_rng(seed)
    q = np.eye(len(values), dtype=np.longdouble)
    for _ in range(3):
        v = random.standard_normal(len(values)).astype(np.longdouble)
        q = q - 2 * np.outer(q @ v, v) / (v @ v)
    return (q * np.array(values, np.longdouble)) @ q.T, q


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5], [5, 5, 5, 2, 2], [1] * 6, [0] * 4, [3, 2 + 1e-6, 2, 2 - 1e-6, 1e-9], [7, 1 + 1e-10, 1, 1 - 2e-10, 0.1], [1e200, 9e199, 1],
])
def test_eigenvectors_are_accurate_within_close_groups(values):
    a, q = mirrored(values, 4)
    found, x = whitening.eigenvectors(a.astype(np.float64))
    x = x.astype(np.longdouble)
    size = max(map(abs, values)) or 1
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-15
    assert np.abs(found - np.array(values)).max() < 4e-16 * len(values) * size
    assert np.abs(a.astype(np.float64) @ x - x * found).max() < 4e-16 * len(values) * size
    inner = x.T @ a.astype(np.float64) @ x
    assert np.abs(inner - np.diag(np.diag(inner))).max() < 1e-15 * size  # rounding of the entries


def plain_clusters(rows, clusters, rounds):
    kept = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [list(v) for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in rows:
            members[nearest(v)[1]].append(v)
        centres = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, centres)]
    return {i: nearest(v) for i, v in rows}, centres


@pytest.mark.parametrize("clusters, size", [(9, 6), (1, 6), (500, 3)])
def test_clusters_match_plain_rounds(vectors, clusters, size):
    rows = sample(240, size, 3)
    rows += [(1000 + i, rows[i][1]) for i in range(40)]
    found = {r.vec_id: r for r in centroids.clustered_vectors(vectors(rows + odd(size)), clusters, 4, size).collect()}
    whole = [(i, [math.floor(256 * c) for c in v]) for i, v in rows]
    expected, centres = plain_clusters(whole, clusters, 4)
    assert {i: (r.distance, r.cluster) for i, r in found.items()} == expected
    for r in found.values():
        assert r.cluster_inertia == sum(d for d, k in expected.values() if k == r.cluster)
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_bounds_spare_comparisons_without_changing_the_result():
    random = np.random.default_rng(6)
    middles = random.integers(-400, 400, (8, 16))
    x = np.repeat(middles, 200, axis=0) + random.integers(-40, 40, (1600, 16))
    history = middles[None] + random.integers(-90, 90, (1, 8, 16))
    state = tuple(np.full(len(x), v, k) for v, k in ((-1, np.int32), (-1, np.int32), (0, float), (0, float)))
    compared = []
    for _ in range(6):
        state, again = centroids.assign(x, state, history)
        compared.append(again)
        assert (state[0] == centroids.squared_distances(x, history[-1]).argmin(axis=1)).all()
        history = np.concatenate([history, [[x[state[0] == k].mean(axis=0).astype(int) for k in range(8)]]])
    assert compared[0] == len(x) and sum(compared[1:]) < len(x) / 10
