"""Spelling variants against comparing all words, on words made up for the tests."""

from __future__ import annotations

import random

import pytest

from vitrine.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes one of the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    forms, rows = {}, []
    for w, n in counts.items():
        found = [v for v in counts if near(v, w)]
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = (best if best and counts[best] >= ratio * n else None, len(found))
    for w, n in counts.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        form, n_near = forms[w]
        rows.append((w, form, root, n, n_near, counts.get(form)))
    return sorted(rows)


def made_up(rng: random.Random) -> dict[str, int]:
    letters = "aabcdeé"
    words = {"".join(rng.choice(letters) for _ in range(rng.choice((1, 3, 7, 9)))) for _ in range(60)}
    for w in list(words):
        for _ in range(4):
            at = rng.randrange(len(w))
            w = rng.choice((w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + "b" + w[at + 1:])) or "a"
            words.add(w)
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500, "a" * 70, "a" * 71, "\U0001f600bc", "\U0001f600bd"}
    return {w: rng.choice((2, 3, 5, 30, 31, 400, 5000, 60_000)) for w in sorted(words)}


@pytest.mark.parametrize("symbols", [2, 8])
def test_variants_as_by_comparing_all(spark, symbols):
    counts = made_up(random.Random(7))
    rows = spark.createDataFrame([*((w, n, "x") for w, n in counts.items()), (None, 3, "x"), ("nothing", None, "x")],
                                 "word string, n long, form string")
    found = sorted(map(tuple, spelling.spelling_variants(rows, symbols=symbols).collect()))
    assert found == plain_variants(counts)
    assert any(form and root not in (word, form) for word, form, root, *_ in found)


def test_neighbours_of_reduced_words_have_common_keys():
    rng = random.Random(8)
    for _ in range(300):
        word = "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 12)))
        at = rng.randrange(len(word))
        for other in (word[:at] + word[at + 1:], word[:at] + "z" + word[at + 1:]):
            letters = [spelling.reduced([w, w]) for w in (word, other)]
            own = [spelling.own_keys(x)[1] for x in letters]
            around = [keys[rows == 1].tolist() for rows, keys in map(spelling.neighbour_keys, letters)]
            assert all(len(a) == len(set(a)) and k not in a for k, a in zip(own, around))
            assert own[0] == own[1] or own[0] in around[1] or own[1] in around[0]


def test_words_are_counted_over_all_texts(spark):
    texts = ["Maximum maximum, minimum MINIMUMÉ", "l'été maximum×2 minimumÉ", None, "", "seven77 abcdefg", "maximu m"]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {("maximum", 2), ("minimumÉ", 2)}
    assert {tuple(r) for r in spelling.count_words(docs, 3, 1).where("word in ('été', 'maximum×', 'seven')").collect()} == \
        {("été", 1), ("maximum×", 1), ("seven", 1)}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string, n long"), ratio=1)
