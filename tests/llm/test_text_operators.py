"""Operators on texts against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pytest

from vitrine.llm import bpe, decontamination, line_dedup, lm_scoring, near_duplicates, passages, queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, n_lines string, `odd name` string"


def frame(spark, texts):
    """Documents with an extra column that has the name of a result, and one with a space."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_shared_lines_go_everywhere(spark):
    texts = [f"own {i}\n  Shared LINE\t\n\nÉ\nlast {i}" for i in range(4)] + ["shared line", None, "", "é", "own 1"]
    out = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(frame(spark, texts), min_docs=5).collect()}
    assert out[0]["text"] == "own 0\n\nÉ\nlast 0" and (out[0]["n_lines"], out[0]["n_dropped"]) == (5, 1)
    assert out[4]["text"] == "" and out[4]["n_dropped"] == 1
    assert out[5]["text"] is None and out[5]["n_lines"] == 1 and out[6]["text"] == "" and out[8]["text"] == "own 1"
    assert line_dedup.drop_shared_lines(frame(spark, [])).count() == 0


@pytest.mark.parametrize("table_chars", [1 << 20, 400])
def test_benchmark_windows_as_by_comparing_all(spark, table_chars):
    rng = random.Random(2)
    items = [" ".join(words(rng, n)) for n in (30, 20, 13, 5, 1, 0)] + [None]
    texts = [" ".join(words(rng, 60)) for _ in range(30)] + [None, "", "?!"]
    texts += [f"{texts[i]} {items[i % 5].upper()}, {texts[i + 1]}" for i in range(10)]
    texts += [" ".join(items[0].split()[4:18]) + " tail"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_text(frame(spark, texts), bench, table_chars=table_chars).collect()
    for r in found:
        doc = decontamination.plain_words((texts[r["doc_id"]] or "").encode())
        hit, ids = set(), set()
        for i, item in enumerate(items):
            w = decontamination.plain_words((item or "").encode())
            n = min(13, len(w))
            for a in range(len(w) - n + 1 if w else 0):
                for b in range(len(doc) - n + 1):
                    if doc[b:b + n] == w[a:a + n]:
                        hit |= set(range(b, b + n))
                        ids.add(str(i))
        assert (r["n_words"], r["item_ids"]) == (len(doc), sorted(ids))
        assert {k for s in r["hit_spans"] for k in range(s["start"], s["end"])} == hit


def test_tokens_equal_the_librarys(spark):
    definition = queries.word_tokenizer(os.environ["TOKENIZER_DIR"])
    library = bpe.load_tokenizer(definition)
    rng = random.Random(4)
    unsplit = ["".join(rng.choice("abcdét'!1") for _ in range(n)) for n in (300, 700)] + ["a" * 500]
    texts = ["Don't  stop!!\n12 É\x85ü \xa0", "<|endoftext|>x <|ENDOFTEXT|>", None, "", " ", *unsplit, unsplit[0],
             f"some words {unsplit[1]} and more"]
    for r in bpe.encode_texts(frame(spark, texts), definition, unsplit_chars=100).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("block", [2_000_000, 500])
def test_near_duplicates_as_by_comparing_all(spark, block):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.choice((2, 30, 80)), 5000)) for _ in range(25)]
    for base in (1, 2, 3):
        for _ in range(15):
            copy = texts[base].split()
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(99)
            texts.append(" ".join(copy))
    texts += [texts[4].upper(), None, "", "  ", None]
    sets = [frozenset(tuple(w[i:i + min(3, len(w))]) for i in range(max(1, len(w) - 2))) if w else frozenset()
            for w in ((t or "").translate(LOWER).split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(frame(spark, texts), 3, 85, block_shingles=block).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_shared_passages_are_found_and_others_not(spark):
    rng = random.Random(8)
    plain = [words(rng, 200, 100_000) for _ in range(8)]
    passage, line = words(rng, 60, 100_000), words(rng, 15, 100_000)
    edited = [*passage[:30], "new", *passage[31:]]
    texts = [" ".join(w[:90] + extra + w[90:]) for w, extra in zip(plain, (passage, passage, edited, line, line, [], []))]
    found = passages.shared_passages(frame(spark, [*texts, None, ""])).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2}
    assert {(r["start"], r["end"]) for r in found if r["doc_id"] == 1} == {(90, 150)}


def test_exact_passage_between_loosely_similar_texts(spark):
    rng = random.Random(9)
    loose, passage = words(rng, 300, 100_000), words(rng, 60, 100_000)
    # Every ninth word differs, so the texts around the passage never agree as asked.
    other = ["new%d" % i if i % 9 == 0 else w for i, w in enumerate(loose)]
    texts = [" ".join([*t[:150], "x", *passage, "x", *t[150:]]) for t in (loose, other)]
    found = {tuple(r) for r in passages.shared_passages(frame(spark, texts)).collect()}
    assert any(r[0] == 1 and r[1] <= 151 and r[2] >= 211 for r in found)
    for doc, start, end, other_id, other_start, other_end in found:
        a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in
                (texts[doc].split()[start:end], texts[other_id].split()[other_start:other_end]))
        assert 100 * len(a & b) >= 80 * len(a | b)


def test_every_copy_of_a_passage_is_found(spark):
    rng = random.Random(10)
    passage, junk = words(rng, 60, 100_000), ["same"]
    rest = lambda n: words(rng, n, 100_000)
    texts = [[*passage, *rest(70), *passage], [*rest(40), *passage, *rest(90), *passage, *rest(30), *passage],
             [*junk * 200, *rest(30)], [*rest(20), *junk * 70]]
    found = passages.shared_passages(frame(spark, [" ".join(t) for t in texts])).collect()
    covered = {i: {k for r in found if r["doc_id"] == i for k in range(r["start"], r["end"])} for i in range(4)}
    assert covered[0] == {*range(60), *range(130, 190)}
    assert covered[1] == {*range(40, 100), *range(190, 250), *range(280, 340)}
    assert covered[2] >= set(range(140)) and covered[3] == set(range(20, 90))


def test_a_repeated_word_is_covered_to_its_end(spark):
    rng = random.Random(15)
    rest = lambda n: words(rng, n, 100_000)
    # The first document's run is too short for a passage. The longest agrees with the last one part by part.
    texts = [[*rest(20), *["same"] * 30, *rest(20)], [*rest(30), *["same"] * 83, *rest(30)], [*rest(60), *["same"] * 53, *rest(20)]]
    found = passages.shared_passages(frame(spark, [" ".join(t) for t in texts])).collect()
    assert {k for r in found if r["doc_id"] == 1 for k in range(r["start"], r["end"])} == set(range(30, 113))


def test_passages_that_just_agree_have_a_common_key():
    rng = np.random.default_rng(11)
    run = passages.common_run(50, 80)
    assert run == 25 and passages.common_run(50, 100) == 50
    for size, edits in ((50, [25]), (50, [24]), (55, [27]), (95, [31, 63])):
        for _ in range(300):
            passage = rng.integers(0, 1 << 60, size, np.uint64)
            edited = passage.copy()
            edited[edits] += np.uint64(1)
            assert passages.agree(passage, edited, 80)
            texts = [np.concatenate([rng.integers(0, 1 << 60, 60, np.uint64), p, rng.integers(0, 1 << 60, 60, np.uint64)])
                     for p in (passage, edited)]
            assert np.intersect1d(*(passages.keys(t, run)[0] for t in texts)).size


def test_only_places_in_possible_passages_are_aligned():
    rng = np.random.default_rng(14)
    rest = lambda n: rng.integers(0, 1 << 60, n, np.uint64)
    passage, line = rest(50), rest(30)
    edited = passage.copy()
    edited[25] += np.uint64(1)
    text, other = (np.concatenate([rest(40), p, rest(60), line, rest(20)]) for p in (passage, edited))
    assert passages.agree(passage, edited, 80)
    at = np.array([40, 64, 69, 150, 160])
    found = passages.may_agree(*(passages.shingle_hashes(t, 5) for t in (text, other)), at, 50, 80)
    assert found.tolist() == [True, True, True, False, False]


def test_a_source_with_part_of_a_passage_hides_nothing(spark):
    rng = random.Random(12)
    rest = lambda n: words(rng, n, 100_000)
    passage = rest(50)
    # The first two documents hold all keys of the passage, but neither holds it whole.
    texts = [[*rest(40), *passage[:40], *rest(40)], [*rest(40), *passage[10:], *rest(40)],
             [*rest(30), *passage, *rest(30)], [*rest(20), *passage, *rest(60)]]
    found = {tuple(r) for r in passages.shared_passages(frame(spark, [" ".join(t) for t in texts])).collect()}
    assert found == {(2, 30, 80, 3, 20, 70), (3, 20, 70, 2, 30, 80)}


def test_edited_passage_is_found_behind_parts_of_it(spark):
    rng = random.Random(13)
    rest = lambda n: words(rng, n, 100_000)
    passage = rest(60)
    edited = [*passage[:30], "new", *passage[31:]]
    # The first two documents hold all keys that the edited passages have in common; the last ones only share a line.
    texts = [[*rest(40), *passage[:30], *rest(40)], [*rest(40), *passage[31:], *rest(40)], [*rest(30), *passage, *rest(30)],
             [*rest(20), *edited, *rest(60)], [*rest(50), *passage[:30], *rest(50)]]
    found = passages.shared_passages(frame(spark, [" ".join(t) for t in texts]))
    rows = {tuple(r) for r in passages.with_classes(found).collect()}
    assert rows == {(2, 30, 90, 3, 20, 80, 2), (3, 20, 80, 2, 30, 90, 2)}


def test_word_baseline_and_model(spark):
    definition = queries.word_tokenizer(os.environ["TOKENIZER_DIR"])
    texts = ["the cat sat on the mat " * 20, "the dog sat", None, "", "unseen Words the"]
    docs = frame(spark, texts)
    rows = {r["id"]: r for r in lm_scoring.score_texts(docs, docs["doc_id"] < 4, definition, frequent_words=2).collect()}
    tokens = {i: [*(t or "").translate(LOWER).split(), ""] for i, t in enumerate(texts)}
    seen = [w for i in range(4) for w in tokens[i]]
    for i, r in rows.items():
        base = sum(np.log10((seen.count(w) + 0.5) / (len(seen) + 0.5 * (len(set(seen)) + 1))) for w in tokens[i])
        assert r["base_score"] == pytest.approx(base) and r["train_tokens"] == len(seen)
        assert (r["n_tokens"], r["n_known"]) == (len(tokens[i]), sum(w in seen for w in tokens[i]))
        assert r["score"] < 0


def test_rare_words_are_scored_like_frequent_ones(spark):
    definition = queries.word_tokenizer(os.environ["TOKENIZER_DIR"])
    docs = frame(spark, ["the cat sat on the mat " * 20, "the dog sat", None, "", "unseen Words the"])
    few, all_words = ({r["id"]: r["score"] for r in
                       lm_scoring.score_texts(docs, docs["doc_id"] < 4, definition, frequent_words=n).collect()}
                      for n in (2, 1000))
    assert few == pytest.approx(all_words, rel=1e-5)


def test_texts_with_the_same_ids_share_their_likelihood(spark):
    definition = queries.word_tokenizer(os.environ["TOKENIZER_DIR"])
    # Every way to cut the same ids into words; together they can't be likelier than certain.
    parts = ["stop", "!", "go", "?", "now", "."]
    texts = ["".join(p + " " * (cut >> i & 1) for i, p in enumerate(parts)) for cut in range(32)]
    docs = frame(spark, ["stop! go? now."] * 200 + ["stop ! go ? now ."] * 200 + texts)
    scores = [r["score"] for r in lm_scoring.score_texts(docs, docs["doc_id"] < 400, definition).collect() if r["id"] >= 400]
    assert len(scores) == 32 and 0.05 < sum(10 ** s for s in scores) <= 1


def test_training_takes_windows_from_every_text():
    end, size = lm_scoring.CLASSES - 1, lm_scoring.WINDOW
    lengths = np.array([1, 5, size, 40 * size, 1, 200 * size + 3])
    path = np.repeat(np.arange(6), lengths)
    path[-1] = end
    turns = [lm_scoring.training_windows(path, lengths, t) for t in range(lm_scoring.TURNS)]
    for found in turns:
        assert set(found[:, 2].tolist()) == set(range(6)) and found.shape[1] == size + 2
        assert (found == 5).all(axis=1).sum() >= 200 // lm_scoring.TURNS - 1


def test_training_learns_from_every_place():
    size = lm_scoring.WINDOW
    lengths = np.array([1, 3 * size, 5, 2 * size + 1, 70 * size + 9])
    path = np.arange(lengths.sum())
    turns = [lm_scoring.training_windows(path, lengths, t)[:, 2:] for t in range(lm_scoring.TURNS)]
    assert set(np.concatenate(turns).ravel().tolist()) == set(path.tolist())


def test_most_frequent_words(spark):
    counts = spark.createDataFrame([("a", 9), ("b", 5), ("c", 5), ("d", 1), ("e", 1)], "word string, n long")
    found = [{r["word"] for r in lm_scoring.frequent_counts(counts, most).collect()} for most in (0, 1, 2, 3, 4, 5)]
    assert found == [set(), {"a"}, {"a"}, {"a", "b", "c"}, {"a", "b", "c"}, {"a", "b", "c", "d", "e"}]


def test_words_have_the_same_ids_alone_and_together():
    definition = queries.word_tokenizer(os.environ["TOKENIZER_DIR"])
    table = lm_scoring.WordTable(definition)
    words = ["it's", "\u00a0", "caf\u00e9", "e\u0301t\u00e9", "x" * 90, "\u4e2d\u6587!?", "a\u2003b", "\u00a0", "\U0001f600"]
    ids, sizes = table.spell(table.numbers([w.encode() for w in words]))
    alone = [bpe.load_tokenizer(definition).encode(w, add_special_tokens=False).ids or [table.blank] for w in words]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == alone


def random_layer(rng):
    pairs = rng.integers(0, 3, (lm_scoring.CLASSES,) * 2)
    w = lm_scoring.first_weights(pairs)
    return w | {n: rng.normal(size=w[n].shape) * 0.3 for n in ("high", "low")}


def test_attention_gradients():
    rng = np.random.default_rng(1)
    w = {k: v.astype(float) for k, v in random_layer(rng).items()}
    path = rng.integers(0, lm_scoring.CLASSES, (2, lm_scoring.WINDOW + 2))
    for name, g in lm_scoring.gradients(w, path)[1].items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value, ends = w[name][at], []
        for step in (1e-4, -1e-4):
            w[name][at] = value + step
            ends.append(lm_scoring.gradients(w, path)[0])
        w[name][at] = value
        assert (ends[0] - ends[1]) / 2e-4 == pytest.approx(g[at], rel=1e-2)


def test_every_id_is_scored_once_with_what_stands_before_it():
    rng = np.random.default_rng(2)
    w = {k: v.astype(np.float32) for k, v in random_layer(rng).items()}
    end, size, overlap = lm_scoring.CLASSES - 1, lm_scoring.WINDOW, lm_scoring.OVERLAP
    model = lm_scoring.AttentionModel(w, np.arange(end + 1), np.zeros(end + 1), np.ones(end + 1))
    texts = [np.append(rng.integers(0, end, n), end) for n in (0, 3, size - 1, size, 2 * size + 5, 200)]
    found = model.score(np.concatenate(texts), np.array([len(t) for t in texts]))
    want = []
    for text in texts:
        path = np.append(end, text)
        for i in range(len(text)):
            start = max(0, (i - overlap) // (size - overlap) * (size - overlap))
            x = w["embed"][path[start:i + 1]] + w["place"][:i + 1 - start]
            a = np.exp(x @ w["key"] @ (x[-1] @ w["query"]) / np.sqrt(lm_scoring.WIDTH))
            last = path[i - 1] if i > start else end
            h = np.tanh(a @ (x @ w["value"]) / a.sum() + w["now"][path[i]] + w["last"][last])
            high, low = divmod(text[i], lm_scoring.DIGIT)
            p = np.exp(h @ w["high"] + w["high_pair"][path[i]])
            q = np.exp(h * w["gate"][high] @ w["low"] + w["low_pair"][path[i] * lm_scoring.DIGIT + high])
            want.append(np.log(p[high] / p.sum() * q[low] / q.sum()))
    assert found == pytest.approx(np.array(want), rel=1e-3, abs=1e-3)
