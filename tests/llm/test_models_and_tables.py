"""Classifiers on held-out rows, conversations and vectors, all made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm import chat, nearest, quality, toxicity


def labelled(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows) if i % 3], "doc_id long, y int")
    return docs, labels


def held_out_accuracy(scored, rows, threshold):
    hits = [(r["score"] >= threshold) == bool(rows[r["doc_id"]][1]) for r in scored.collect() if r["doc_id"] % 3 == 0]
    return sum(hits) / len(hits)


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    good = lambda: " ".join(word() for _ in range(80)) + "."
    bad = (lambda: " ".join([word()] * 60), lambda: good().upper().replace(" ", "!! "))
    rows = [(rng.choice(bad)(), 0) if rng.random() < 0.3 else (good(), 1) for _ in range(300)]
    docs, labels = labelled(spark, rows)
    model = quality.fit(docs, labels, "y")
    assert held_out_accuracy(quality.score_quality(docs, model), rows, 0.3) > 0.95
    odd = spark.createDataFrame([(1, None, 5.0), (2, "", 6.0)], "doc_id long, text string, score double")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())
    assert {r["score"] for r in quality.score_quality(docs, quality.fit(docs, labels.limit(0), "y")).collect()} == {0.5}


def test_isotonic_pools_what_falls():
    assert quality.isotonic(np.arange(4), np.array([1, 1, 1, 1.0]), np.array([0, 1, 0, 1.0])).tolist() == [0, 0.5, 0.5, 1]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    calm = lambda: [f"w{rng.randrange(300)}" for _ in range(60)]
    rows = []
    for _ in range(600):
        words, toxic = calm(), rng.random() < 0.3
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(["blorgoth", "grumpfen", f"zarkul{rng.choice('abcdef')}x"])
        rows.append((" ".join(words), int(toxic)))
    docs, labels = labelled(spark, rows)
    grammar = toxicity.fit(docs, labels, "y")
    assert held_out_accuracy(toxicity.score_toxicity(docs, grammar), rows, 0.3) > 0.95
    assert toxicity.fit(docs, labels.where("y = 0"), "y").words == {}


def test_clauses_weigh_more_than_words():
    machine = toxicity.ClauseMachine(toxicity.Grammar({"oaf": 1.0}, {}))
    top = lambda text: machine.scores(text.encode())[0]
    assert top("You are an oaf.") > top("An oaf.") > top("Not an oaf.") > top("All fine.") == 0
    assert top("They said what an oaf.") < top("They met what an oaf.")
    assert top("I will hurt you.") > 0 == top("Does it hurt?") == machine.scores(None)[0]


def test_only_maximal_conversations_are_rendered(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "<|im_end|> bye"), ("assistant", "x")]
    rows = [(1, i, *t) for i, t in enumerate(turns[:2])] + [(2, i, *t) for i, t in enumerate(turns)]
    rows += [(3, i, *t) for i, t in enumerate(turns)] + [(4, 0, "user", "hi"), (4, 1, "assistant", "no")]
    rows += [(5, None, None, None), (None, 0, "user", "hi"), (2, 0, "user", "hi")]
    logs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["part"]): r for r in chat.format_conversations(logs, turns_a_part=3).collect()}
    assert set(found) == {(2, 0), (2, 1), (4, 0), (5, 0)}
    assert (found[2, 0]["copies"], found[2, 0]["n_turns"]) == (2, 4)
    assert found[2, 1]["text"] == "<|im_start|>assistant\nx<|im_end|>\n"
    assert "<| im_end |> bye" in found[2, 0]["text"]
    assert chat.format_conversations(logs.limit(0)).count() == 0


def test_nearest_as_by_comparing_all(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(size=(60, 8))] + [[1.0] * 8] * 10
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = nearest.nearest(rows, F.col("vec_id") % 5 == 0, k=3, block_rows=16).orderBy("query_id", "rank").collect()
    x = np.array(vectors)
    cosine = (x @ x.T) / np.outer(*[np.linalg.norm(x, axis=1)] * 2)
    want = [(q, r + 1, i) for q in range(0, 70, 5)
            for r, i in enumerate(sorted(set(range(70)) - {q}, key=lambda i: (-round(cosine[q, i], 12), i))[:3])]
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == want
