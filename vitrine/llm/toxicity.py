"""A toxicity score from a weighted grammar of clauses.

Words are read as symbols: insult, threat, target, negation, report or other.
Finite-state transducers rewrite and weigh them. Those for a negation ("not an
idiot") and reported speech ("he said ...") make insults and threats after them
weigh less, that for a target makes them weigh more and marks them as aimed.
One accepts insults, and one threats that are aimed. These five are composed
into one transducer. A target may also follow ("kill you"), so another one has
read the clause from its end before.

Which words insult is learned from labelled documents: whole words, and stems
that share their first letters, found far more often in toxic documents than in
others. The small classes of function words are given. Clause scores of a
document are turned into a probability by a logistic fit on the same documents.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import extend
from vitrine.llm.transducers import Arc, Transducer, compose_all
from vitrine.session import work_path

# Function words by role, in English, German, French and Spanish.
TARGETS = "you your you're he she they du dich dein ihr euch sie tu toi vous ton tú te vosotros usted".split()
NEGATIONS = "not never no nicht kein keine nie pas jamais aucun nunca jamás tampoco".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()
THREATS = frozenset("kill hurt beat destroy töten umbringen schlagen tuer frapper matar golpear".split())
THREAT_WEIGHT = 2.0
STEM_LETTERS = (4, 5, 6, 7, 8)
_CLAUSES = re.compile(r"[.!?;:\n]+")
_LOWER = {ord(a): a.lower() for a in string.ascii_uppercase}
_NO_MARKS = _LOWER | dict.fromkeys(map(ord, ".,!?;:\"'()[]{}*&%$#"), " ")


SYMBOLS = ("other", "insult", "threat", "aimed insult", "aimed threat", "target", "negation", "report")
AIMED = {"insult": "aimed insult", "threat": "aimed threat"}


def modifier(role: str, factor: float, reach: int, aims: bool = False) -> Transducer:
    """Weighs insults and threats among the ``reach`` symbols after ``role``.

    The state is the number of symbols still in reach.
    """
    arcs = {}
    for left in range(reach + 1):
        after = max(left - 1, 0)
        arcs[left] = {s: Arc(after, s) for s in SYMBOLS}
        if left:
            for s in ("insult", "threat", "aimed insult", "aimed threat"):
                arcs[left][s] = Arc(after, AIMED.get(s, s) if aims else s, factor)
        arcs[left][role] = Arc(reach, role)
    return Transducer(0, arcs)


def acceptor(accepted: tuple[str, ...], refused: tuple[str, ...] = ()) -> Transducer:
    """Writes "match" for accepted symbols and "other" for refused ones."""
    return Transducer(0, {0: {s: Arc(0, "match") for s in accepted} | {s: Arc(0, "other") for s in refused}})


# Read from the end of a clause: a target up to three words later.
AIMED_LATER = modifier("target", 1.0, 3, aims=True)
CLAUSE = compose_all([modifier("target", 1.25, 6, aims=True), modifier("negation", 0.4, 2), modifier("report", 0.6, 8),
                      acceptor(("insult", "aimed insult")), acceptor(("aimed threat",), ("threat",))], SYMBOLS)


@dataclass(frozen=True)
class Grammar:
    """Insulting words and stems with their weights, and how scores become a probability."""

    words: dict[str, float]
    stems: dict[str, float]
    fit: tuple[float, ...] = (-6.0, 1.0, 1.0, 1.0)

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.fit[0] + evidence(scores) @ np.array(self.fit[1:]), -30, 30)))


def evidence(scores: np.ndarray) -> np.ndarray:
    """Strongest clause, all clauses and number of matches, on a log scale."""
    return np.log1p(scores)


class ClauseMachine:
    """Reads words as symbols and adds up what the transducers make of a clause."""

    def __init__(self, grammar: Grammar):
        classes = (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
        self.modifiers = {w: role for role, words in classes for w in words}
        self.words, self.stems = grammar.words, grammar.stems
        self.openings = {w[:4] for w in [*self.words, *self.stems, *THREATS]}

    def weight(self, word: str) -> float:
        """What an insult or threat weighs on its own; 0 for other words."""
        if word in THREATS:
            return THREAT_WEIGHT
        return max(self.words.get(word, 0.0), *(self.stems.get(word[:k], 0.0) for k in STEM_LETTERS if len(word) > k),
                   0.0)

    def clause(self, words: list[str], weights: dict[str, float]) -> tuple[float, int]:
        """Weight and number of the insults and threats in one clause."""
        if weights.keys().isdisjoint(words):
            return 0.0, 0
        symbols = [self.modifiers.get(w) or ("other" if w not in weights else "threat" if w in THREATS else "insult")
                   for w in words]
        aimed = [s for s, _ in AIMED_LATER.run(reversed(symbols))][::-1]
        found = [weights[w] * factor for w, (s, factor) in zip(words, CLAUSE.run(aimed)) if s == "match"]
        return sum(found), len(found)

    def scores(self, text: bytes | None) -> tuple[float, float, float]:
        """Weight of the strongest clause and of all, and number of matches."""
        text = (text or b"").decode(errors="replace")
        openings = self.openings
        near = {w for w in set(text.translate(_NO_MARKS).split()) if w[:4] in openings}
        weights = {w: x for w in near if (x := self.weight(w))}
        if not weights:
            return 0.0, 0.0, 0.0
        found = [self.clause(c.translate(_NO_MARKS).split(), weights) for c in _CLAUSES.split(text)]
        return max(x for x, _ in found), sum(x for x, _ in found), sum(n for _, n in found)


def document_terms(text: str | None) -> set[str]:
    """Distinct words of a text, and their stems marked by a hyphen."""
    words = set((text or "").translate(_NO_MARKS).split())
    return words | {w[:k] + "-" for w in words for k in STEM_LETTERS if len(w) > k}


def _term_counts(rows: DataFrame, only: Broadcast | None = None) -> DataFrame:
    """Number of documents that hold each term."""
    def count(batches):
        seen = Counter()
        for batch in batches:
            for body in batch.column("body").to_pylist():
                terms = document_terms(body)
                seen.update(terms & only.value if only else terms)
        yield pa.RecordBatch.from_pydict({"term": list(seen), "n": list(seen.values())},
                                         pa.schema({"term": pa.string(), "n": pa.int64()}))

    return rows.select("body").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
        fit_docs: int = 10_000, max_terms: int = 5_000) -> Grammar:
    """Learn insulting words from at most about ``fit_docs`` labelled documents.

    Documents of both labels are drawn evenly by a hash of their id. The
    grammar keeps the ``max_terms`` strongest words and stems. Rows with a null
    id or label are ignored; without toxic documents nothing scores high.
    """
    spark = docs.sparkSession
    named = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("int").alias("y")).dropna()
    sizes = {r["y"]: r["count"] for r in named.groupBy("y").count().collect()}
    keep = F.lit(False)
    for y, n in sizes.items():
        drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < min(1.0, fit_docs / 2 / n) * 1_000_000
        keep = keep | ((F.col("y") == y) & drawn)
    path = work_path(spark, "toxicity-training")
    (docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("body"))
     .join(F.broadcast(named.where(keep)), "id").select("body", "y").write.parquet(path))
    rows = spark.read.parquet(path)
    n_toxic, n = rows.agg(F.count_if(F.col("y") == 1), F.count("y")).first()
    if not n_toxic or n_toxic == n:
        return Grammar({}, {})

    # Terms look purer on the documents they come from, so others calibrate them.
    calibrates = F.pmod(F.xxhash64("body"), F.lit(3)) == 0
    learns = rows.where(~calibrates)
    toxic = _term_counts(learns.where("y = 1")).where(F.col("n") >= 3 + 0.002 * n_toxic).toPandas()
    others = _term_counts(learns.where("y != 1"), spark.sparkContext.broadcast(set(toxic["term"]))).toPandas()
    terms = toxic.merge(others, "left", "term", suffixes=("", "_other")).fillna(0)
    rate = (terms["n"] + 0.1) / (n_toxic + 1) / ((terms["n_other"] + 0.1) / (n - n_toxic + 1))
    terms = terms.assign(weight=np.log(rate) / 4, worth=np.log(rate) * np.log1p(terms["n"])).query("weight > 1")
    strong = terms.sort_values(["worth", "term"], ascending=[False, True])[:max_terms]
    grammar = Grammar(*({t.rstrip("-"): w for t, w in zip(strong["term"], strong["weight"]) if t.endswith("-") is stem}
                        for stem in (False, True)))

    fields = T.StructType([T.StructField(c, T.DoubleType()) for c in ("top", "all", "matches")])
    scored = extend(rows.where(calibrates), "body", fields, lambda: _score_columns(grammar)).select(*fields.names, "y").toPandas()
    intercept, *slopes = logistic(evidence(scored[fields.names].to_numpy()), scored["y"].to_numpy() == 1)
    # The sample holds more toxic documents than the corpus.
    drawn, whole = n_toxic / (n - n_toxic), sizes[1] / sum(k for y, k in sizes.items() if y != 1)
    return Grammar(grammar.words, grammar.stems, (intercept + float(np.log(whole / drawn)), *slopes))


def _score_columns(grammar: Grammar):
    machine = ClauseMachine(grammar)
    return lambda texts: [list(x) for x in zip(*map(machine.scores, texts))]


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.1) -> tuple[float, ...]:
    """Intercept and weights of a ridge-penalised logistic fit, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ w)
    return tuple(w.tolist())


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic and its strongest clause's weight.

    Adds ``out`` and ``clause_weight``; input columns of these names are
    replaced. Null and empty texts make no clause and get the lowest score.
    """
    fields = T.StructType([T.StructField(out, T.DoubleType()), T.StructField("clause_weight", T.DoubleType())])

    def prepare():
        machine = ClauseMachine(grammar)

        def work(texts):
            scores = np.array([machine.scores(t) for t in texts])
            return [grammar.probability(scores).tolist(), scores[:, 0].tolist()]
        return work

    return extend(docs, text, fields, prepare)
