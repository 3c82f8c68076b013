"""Vector groups against all pairs, and archives against the pages they were made from."""

from __future__ import annotations

import io
import math

import numpy as np
import pytest

from payoutwatch.llm import embedding_dedup, warc


def test_vector_groups_match_all_pairs(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((30, 24))
    near = [c + 0.15 * random.standard_normal(24) for c in centres for _ in range(6)]
    vectors = [*near, *random.standard_normal((200, 24)), near[0], near[0]]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    v = np.array([r[1] for r in rows[: len(vectors)]])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.9
    expected = linked.sum() - len(v)
    assert 0.97 * expected <= sum(r.n_links for r in found.values()) <= expected
    assert all(r.n_links <= linked[i].sum() - 1 for i, r in found.items() if i < 1000)
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert found[len(vectors) - 1].component_id == found[0].component_id == 0


@pytest.mark.parametrize("rows", [50_000, 1_000_000, 10_000_000])
def test_pairs_at_the_bound_share_filters_in_large_tables(rows):
    random = np.random.default_rng(rows)
    one, other = random.standard_normal((2, 500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    filters = embedding_dedup.exceeded_filters(np.concatenate((one, 0.9 * one + math.sqrt(0.19) * other)), rows, 0.9)
    shared = [len(np.intersect1d(a, b)) for a, b in zip(filters[:500], filters[500:])]
    assert min(shared) > 0 and abs(np.mean(shared) - embedding_dedup.SHARED) < 1


def test_listed_filters_are_all_that_exceed_the_bound():
    random = np.random.default_rng(2)
    vectors = random.standard_normal((50, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    bound, count = embedding_dedup.filter_plan(5_000_000, 64, 0.9)
    words = math.isqrt(count // embedding_dedup.BOOKS)
    books = [embedding_dedup._book(64, b, words) for b in range(math.ceil(count / words**2))]
    directions = np.concatenate([(ones[:, None] + others).reshape(-1, 64) for ones, others in books])
    assert len(directions) >= count and np.allclose(np.linalg.norm(directions, axis=1), 1, atol=1e-5)
    scores = vectors @ directions.T
    for found, own in zip(embedding_dedup.exceeded_filters(vectors, 5_000_000, 0.9), scores):
        assert (np.diff(found) > 0).all() and (own[found] > bound - 1e-5).all()
        assert np.isin(np.flatnonzero(own > bound + 1e-5), found).all()


def test_vector_tables_without_rows_or_with_further_columns(spark):
    table = spark.createDataFrame(
        [(1, [1.0, 0.0], 5, "a"), (2, [1.0, 0.01], 6, None), (3, None, None, "c")], "vec_id long, embedding array<float>, links long, first_id string"
    )
    found = embedding_dedup.near_duplicate_vectors(table).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert embedding_dedup.near_duplicate_vectors(table.where("vec_id < 0")).count() == 0


def test_crowded_filters_are_compared_in_blocks(spark):
    random = np.random.default_rng(8)
    close = random.standard_normal(16) + 0.33 * random.standard_normal((500, 16))
    v = close / np.linalg.norm(close, axis=1, keepdims=True)
    linked = v @ v.T >= 0.9
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(close)], "vec_id long, embedding array<double>")
    found = embedding_dedup.near_duplicate_vectors(table, block_rows=60).collect()
    assert {r.vec_id: r.n_links for r in found} == {i: n - 1 for i, n in enumerate(linked.sum(axis=1).tolist())}
    least = np.arange(500)
    for _ in range(500):
        least = np.where(linked, least, 500).min(axis=1)
    assert {r.vec_id: r.component_id for r in found} == dict(enumerate(least.tolist()))

    listed = table.selectExpr("vec_id AS first_id", "1L AS copies", "embedding AS vector", "16 AS size", "array(3, 7) AS filters")
    sizes = embedding_dedup.comparison_cells(listed, 60).groupBy("filter", "low", "high").count().collect()
    assert len(sizes) == 2 * 9 * 10 / 2 and max(r["count"] for r in sizes) < 200


def test_pairs_in_several_filters_count_once(spark):
    random = np.random.default_rng(9)
    centres = np.repeat(random.standard_normal((5000, 64)), 4, axis=0)
    v = (centres + 0.2 * random.standard_normal(centres.shape)).astype(np.float32)
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<float>")
    assert embedding_dedup.filter_plan(len(v), 64, 0.95)[1] > 1
    v = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    found = embedding_dedup.near_duplicate_vectors(table, 0.95, block_rows=300).collect()
    expected = np.concatenate([(some @ v.T >= 0.95).sum(axis=1) - 1 for some in np.split(v, 20)])
    assert expected.sum() > 1000 and {r.vec_id: r.n_links for r in found} == dict(enumerate(expected.tolist()))


def test_archives_return_the_pages(spark, tmp_path):
    pages = [(3, "u\r\nx", "<p>é</p>"), (1, None, "same"), (2, "b", "same"), (5, "c", None), (4, "d", ""), (6, "e", "\r\n\r\n" + "long " * 50_000)]
    source = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(source, str(tmp_path / "a"))).collect()}
    refers = {2: 1, 5: 4}
    for page_id, _, html in pages:
        raw, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), warc.digest(raw))
        assert r.refers_to == refers.get(page_id) and r.record_type == ("revisit" if page_id in refers else "response")
        assert r.html == (None if page_id in refers else html or "")
    assert warc.read_archives(warc.write_archives(source.where("page_id < 0"), str(tmp_path / "b"))).count() == 0


def test_reader_finds_damage():
    good = [warc.record(i, "u", b"payload %d" % i, "2025-01-01T00:00:00Z") for i in range(3)]
    assert [h["warc-record-id"] for h, _ in warc.read_records(io.BytesIO(b"".join(good)))] == [f"<urn:page:{i}>" for i in range(3)]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(b"".join(good)[:-20])))
