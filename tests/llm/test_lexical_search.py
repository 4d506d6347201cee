"""Ranked search against scoring all documents, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from vitrine.llm import lexical_search, queries

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return ["".join(c.lower() if c < "\x7f" else c for c in t) for t in TERMS.findall(text or "")]


def plain_ranking(texts: dict[int, str | None], item: str | None, k: int) -> list[tuple[int, int, int]]:
    docs = {i: split(t) for i, t in texts.items()}
    n_docs, all_terms = sum(map(bool, docs.values())), sum(map(len, docs.values()))
    scores = []
    for i, words in docs.items():
        score = 0
        for t in split(item):
            if t in words:
                holding = sum(t in d for d in docs.values())
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                m = 100 - 75 + 75 * len(words) * n_docs // all_terms
                score += w * (1_000_000_000 * words.count(t) // (1000 * words.count(t) + 8 * m))
        if score:
            scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


def made_up(rng: random.Random):
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    texts = {i: " ".join(word() for _ in range(rng.choice((1, 5, 60)))) for i in range(150)}
    texts |= {200 + i: texts[i % 3] for i in range(20)}
    texts |= {300: None, 301: "", 302: "?!", 303: "É été_w3-W4\x85x", 304: "w1 " * 50_000}
    items = {0: " ".join(word() for _ in range(40)), 1: texts[0], 2: "w1 w1 W2, w9", 3: None, 4: "", 5: "nowhere", 6: "É w4"}
    return texts, items


@pytest.mark.parametrize("leaf_docs, block_bytes", [(4, 1 << 20), (64, 1)])
def test_rankings_as_by_scoring_all(spark, leaf_docs, block_bytes):
    texts, items = made_up(random.Random(5))
    docs = spark.createDataFrame([*((i, t, 1, "x") for i, t in texts.items())], "doc_id long, text string, rank int, item string")
    rows = [(f"i{i}", t, 2) for i, t in items.items()]
    asked = spark.createDataFrame([*rows, rows[0]], "item_id string, text string, score int")
    found = lexical_search.best_documents(docs.repartition(3), asked, k=5, leaf_docs=leaf_docs, block_bytes=block_bytes).collect()
    want = [(f"i{i}", *r) for i, t in items.items() for r in plain_ranking(texts, t, 5)]
    assert sorted(map(tuple, found)) == want


def test_bounds_hold_for_all_documents_of_a_ball():
    rng = np.random.default_rng(6)
    sizes = rng.integers(1, 30, 300)
    places = np.concatenate([rng.choice(80, n, replace=False) for n in sizes])
    rows = lexical_search.Rows(np.arange(300), np.concatenate([[0], np.cumsum(sizes)]), places,
                               rng.integers(1, 1_000_000, len(places)))

    def documents(ball):
        if isinstance(ball.inside, lexical_search.Rows):
            own = [ball.inside.take(np.array([i])) for i in range(len(ball.inside.ids))]
        else:
            own = [r for half in ball.inside for r in documents(half)]
        for r in own:
            point = np.bincount(r.places, r.values, 80)
            assert np.linalg.norm(point - ball.centroid) <= ball.radius
        return own

    found = documents(lexical_search.build_tree(rows, 80, leaf_docs=10))
    assert sorted(int(r.ids[0]) for r in found) == list(range(300))


def test_a_search_skips_balls(monkeypatch):
    # Two kinds of documents without a common term: a query about one never opens the other's balls.
    places = np.repeat(np.arange(2), 512)
    rows = lexical_search.Rows(np.arange(1024), np.arange(1025), places, np.full(1024, 900_000))
    tree = lexical_search.build_tree(rows, 2, leaf_docs=8)
    scored = []
    times = lexical_search.Rows.times
    monkeypatch.setattr(lexical_search.Rows, "times", lambda self, dense: scored.append(len(self.ids)) or times(self, dense))
    best = lexical_search.search(tree, np.array([0]), np.array([7]), 2, 3, {})
    assert best == dict.fromkeys(range(3), 6_300_000) and sum(scored) <= 512


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.best_documents(docs, items).count() == 0
    assert lexical_search.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_query_columns(spark, tmp_path):
    spark.createDataFrame([(7, "a b c d"), (8, "x"), (9, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, "B a")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.documents_like_benchmarks(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert [tuple(r) for r in found.collect()] == [(3, *plain_ranking({7: "a b c d", 8: "x", 9: None}, "B a", 10)[0])]
