"""Composed transducers do what their parts do one after another."""

from __future__ import annotations

import random

from vitrine.llm.toxicity import CLAUSE, SYMBOLS, acceptor, modifier
from vitrine.llm.transducers import Arc, Transducer, compose, compose_all


def one_after_another(parts, symbols):
    factors = [1.0] * len(symbols)
    for part in parts:
        made = part.run(symbols)
        symbols, factors = [s for s, _ in made], [f * g for f, (_, g) in zip(factors, made)]
    return list(zip(symbols, factors))


def test_composition_reads_what_the_first_writes():
    swap = Transducer(0, {0: {"a": Arc(1, "b", 2.0)}, 1: {"a": Arc(0, "c", 3.0)}})
    mark = Transducer("x", {"x": {"b": Arc("y", "B", 5.0)}, "y": {"c": Arc("x", "C", 7.0)}})
    both = compose(swap, mark, "az")
    assert both.run("aza") == [("B", 10.0), ("z", 1.0), ("C", 21.0)]
    assert set(both.arcs) == {(0, "x"), (1, "y")}


def test_composition_of_many():
    rng = random.Random(3)
    parts = [modifier("target", 2.0, 3, aims=True), modifier("negation", 0.5, 2), modifier("report", 0.25, 4),
             acceptor(("insult", "aimed insult")), acceptor(("aimed threat",), ("threat",))]
    whole = compose_all(parts, SYMBOLS)
    for _ in range(300):
        symbols = rng.choices(SYMBOLS, k=rng.randrange(15))
        assert whole.run(symbols) == one_after_another(parts, symbols)


def test_clauses():
    assert CLAUSE.run(["threat"]) == [("other", 1.0)]
    assert CLAUSE.run(["target", "negation", "insult"])[-1] == ("match", 1.25 * 0.4)
    assert CLAUSE.run([]) == []
