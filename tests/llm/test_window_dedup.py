"""Word windows removed, against a count of all windows of all documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from payoutwatch.llm import window_dedup

WORDS = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(30)]


def text(seed: int, words: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice((" ", " ", "\n", "\t ")) for _ in range(words))


def expected(rows: list[tuple], length: int) -> list[tuple]:
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict = {}
    for doc_id, words in split:
        for at in range(len(words) - length + 1) if doc_id is not None else ():
            window = tuple(words[at : at + length])
            first[window] = min(first.get(window, doc_id), doc_id)
    found = []
    for doc_id, words in split:
        gone = set()
        for at in range(len(words) - length + 1) if doc_id is not None else ():
            if first[tuple(words[at : at + length])] < doc_id:
                gone.update(range(at, at + length))
        found.append((doc_id, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return sorted(found, key=str)


@pytest.mark.parametrize("bucket_words", [1 << 17, 60])
@pytest.mark.parametrize("length", [1, 7, 50])
def test_removed_words_match_a_count_of_all_windows(docs, length, bucket_words):
    passage, short = text(1, 90), text(2, length - 1)
    rows = [
        (9, text(3, 200)), (3, text(4, 40) + passage + text(5, 40)), (4, passage), (8, text(6, 10) + passage + passage),
        (2, passage.replace("w3", "w4", 1)), (5, "\x1c\x85 " + passage + "　end"), (7, "same " * 130), (11, "same " * 60),
        (6, None), (10, ""), (12, " \n"), (1, text(7, 49)), (13, text(7, 49)), (14, text(8, 50)), (15, text(8, 50)),
        (16, text(9, 80)), (16, text(9, 80)), (16, text(9, 60)), (None, passage), (-5, text(3, 120)),
        *((100 + i, text(100 + i, 20) + short + text(200 + i, 20)) for i in range(30)),
    ]
    found = window_dedup.drop_repeated_windows(docs(*rows), length, bucket_words).collect()
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in found), key=str) == expected(rows, length)


def test_words_left_keep_their_white_space(docs):
    passage = " ".join(text(1, 60).split())
    rows = [(1, f"one\n\n{passage}\nend"), (2, f"two \n\t{passage}\n\nlast  é\n"), (3, f"{passage}\n"), (4, None), (5, "a  b")]
    source = docs(*rows).selectExpr("doc_id", "text", "length(text) AS n_chars", "'x' AS row")
    found = {r.doc_id: r for r in window_dedup.cut_repeated_windows(source).collect()}
    assert [found[i].text for i in range(1, 6)] == [rows[0][1], "two \n\tlast  é\n", "\n", None, "a  b"]
    assert found[2].n_chars == len(found[2].text) and found[2].row == "x"


def test_the_corpus_loses_recurring_passages_under_400_bytes(spark, docs):
    passage = " ".join(text(1, 60).split())
    assert len(passage.encode()) < 400
    rows = [(1, f"one {passage} end"), (2, f"two {passage} last"), (3, passage), (4, "alone")]
    found = corpus_pipeline.without_repeated_passages(spark, docs(*rows), "")
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(1, rows[0][1]), (2, "two last"), (4, "alone")]


def test_a_crowded_phrase_does_not_shuffle_the_texts_again(docs, monkeypatch):
    phrase = text(1, 30)
    rows = [(i, text(1000 + i, 60) + phrase + text(5000 + i, 60)) for i in range(400)]
    source = docs(*rows).selectExpr("doc_id", "text", "xxhash64(text) AS row")
    plans, cut = [], window_dedup._cut_runs

    def watched(*args):
        plans.append(cut(*args))
        return plans[-1]

    monkeypatch.setattr(window_dedup, "_cut_runs", watched)
    window_dedup._shared_runs(source, 50, 3000)
    assert len(plans) > 1
    assert not any("Exchange" in p._jdf.queryExecution().executedPlan().toString() for p in plans)


def test_no_rows(docs):
    assert window_dedup.drop_repeated_windows(docs((1, "x")).where("doc_id < 0")).count() == 0


def test_very_common_phrases_are_dealt_by_longer_ones(docs):
    phrase = text(1, 30)
    rows = [(i, text(1000 + i, 60) + phrase + text(5000 + i, 60)) for i in range(400)]
    source = docs(*rows).selectExpr("doc_id", "text", "xxhash64(text) AS row")
    runs = window_dedup._shared_runs(source, 50, 3000)
    sizes = runs.groupBy("key").agg({"windows": "sum"}).collect()
    assert max(r["sum(windows)"] for r in sizes) < 3000
    found = window_dedup.drop_repeated_windows(docs(*rows), 50, 3000).collect()
    assert all(r.n_removed == 0 for r in found) and len(found) == 400


def test_windows_share_a_class_only_if_equal():
    words = np.random.default_rng(3).integers(0, 2, 400)
    for length in (1, 2, 5, 8, 13):
        classes = window_dedup.window_classes(words, length)
        seen = {}
        for at in range(len(words) - length + 1):
            assert seen.setdefault(tuple(words[at : at + length]), classes[at]) == classes[at]
        assert len(set(seen.values())) == len(seen)
