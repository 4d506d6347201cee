"""Small weighted finite-state transducers, and their composition.

A transducer reads a sequence of symbols and writes one symbol for each. Every
arc has a factor. In a composition, the second transducer reads what the first
one writes; a state is a pair of theirs, and factors are multiplied.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from functools import reduce


@dataclass(frozen=True)
class Arc:
    """Where a symbol leads, what is written for it, and by how much that counts."""

    target: Hashable
    output: str
    factor: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """Arcs by state and symbol. A symbol without an arc is written unchanged and the state stays."""

    start: Hashable
    arcs: dict[Hashable, dict[str, Arc]]

    def step(self, state: Hashable, symbol: str) -> Arc:
        return self.arcs.get(state, {}).get(symbol) or Arc(state, symbol)

    def run(self, symbols: Iterable[str]) -> list[tuple[str, float]]:
        """The symbol written for each one read, with its factor."""
        state, out = self.start, []
        for symbol in symbols:
            arc = self.step(state, symbol)
            state = arc.target
            out.append((arc.output, arc.factor))
        return out


def compose(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``.

    ``symbols`` are those that may be read. Only states that they lead to are made.
    """
    symbols = list(symbols)
    start = (first.start, second.start)
    arcs, todo = {}, [start]
    while todo:
        state = todo.pop()
        if state in arcs:
            continue
        arcs[state] = {}
        for symbol in symbols:
            a = first.step(state[0], symbol)
            b = second.step(state[1], a.output)
            arcs[state][symbol] = Arc((a.target, b.target), b.output, a.factor * b.factor)
            todo.append((a.target, b.target))
    return Transducer(start, arcs)


def compose_all(parts: list[Transducer], symbols: Iterable[str]) -> Transducer:
    """The composition of several transducers, the first one reading the input."""
    symbols = list(symbols)
    return reduce(lambda a, b: compose(a, b, symbols), parts)
