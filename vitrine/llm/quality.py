"""A quality score for documents, learned from labelled ones.

A document is described by a few statistics of its whole text: how varied its
words and lines are, how often a word follows itself, and which kinds of
characters it is made of. They hold for any language. Random Fourier features
turn them into a vector whose inner products come close to a Gaussian kernel,
so a linear fit there separates what the statistics can't separate linearly.

The ridge fit needs only sums over the training rows, which partitions add up
on their own. Isotonic calibration then turns raw scores into probabilities; it
sees counts per narrow score bin, never rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import extend

STATISTICS = ("words", "word_bytes", "distinct_words", "repeats", "distinct_lines", "upper", "digits",
              "stops", "symbols", "line_ends", "beyond_ascii")
_KIND = np.zeros(256, np.intp)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~",
                                b"\n", bytes(range(128, 256))), 1):
    _KIND[list(_bytes)] = _kind
BINS, LOW, HIGH = 1000, -0.5, 1.5


def statistics(text: bytes | None) -> list[float]:
    """Language-independent numbers about a text; null counts as empty."""
    text = text or b""
    words, size = text.split(), max(1, len(text))
    n = max(1, len(words))
    kinds = np.bincount(_KIND, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 7)[1:] / size
    lines = text.split(b"\n")
    return [math.log1p(len(words)), math.log1p(size / n), math.log(max(1, len(set(words)))) / math.log(n + 1),
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), *np.sqrt(kinds)]


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.cos(x @ self.directions + self.offsets)
        return np.hstack([waves * math.sqrt(2 / len(self.offsets)), np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.levels)


def isotonic(x: np.ndarray, total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of ones along x: neighbours that fall are pooled."""
    blocks: list[list[float]] = []
    for n, y in zip(total.tolist(), ones.tolist()):
        blocks.append([n, y, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, y, k = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + y, blocks[-1][2] + k]
    return np.repeat([y / n for n, y, _ in blocks], [k for _, _, k in blocks])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
        waves: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn from the documents that ``labels`` names with a 0 or 1.

    Only the id, the text and the label are read. Rows with a null id or label
    are ignored. Without any labelled document every score is 0.5.
    """
    from vitrine.session import work_path

    spark = docs.sparkSession
    fields = T.StructType([T.StructField("stats", T.ArrayType(T.DoubleType()))])
    described = extend(docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("body")), "body",
                       fields, lambda: lambda texts: [[statistics(t) for t in texts]]).select("id", "stats")
    named = labels.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{label}`").cast("double").alias("y"))
    path = work_path(spark, "quality-training")
    described.join(named.dropna(), "id").select("stats", "y").write.parquet(path)
    rows = spark.read.parquet(path)

    d = len(STATISTICS)
    sums = rows.agg(F.count("y"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(d)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.zeros(d), np.ones(d), rng.normal(size=(d, waves)) / width,
                         rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.array([0.0]), np.array([0.5]))
    if not sums[0]:
        return model
    spread = np.array(sums[1 + d:], float)
    model = QualityModel(**model.__dict__ | {"mean": np.array(sums[1:1 + d], float),
                                            "spread": np.where(spread > 1e-9, spread, 1.0)})

    def add_up(batches):
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            z = model.features(np.stack(batch["stats"].to_numpy()))
            total += z.T @ np.column_stack([z, batch["y"].to_numpy()])
        yield pd.DataFrame({"row": range(waves + 1), "sums": list(total)})

    partial = rows.mapInPandas(add_up, "row int, sums array<double>")
    summed = partial.groupBy("row").applyInPandas(
        lambda g: pd.DataFrame({"row": g["row"].iloc[:1], "sums": [np.sum(np.stack(g["sums"].to_numpy()), axis=0)]}),
        "row int, sums array<double>")
    normal = np.stack([r["sums"] for r in sorted(summed.collect())])
    weights = np.linalg.solve(normal[:, :-1] + ridge * sums[0] / waves * np.eye(waves + 1), normal[:, -1])
    model = QualityModel(**model.__dict__ | {"weights": weights})

    def count(batches):
        for batch in batches:
            raw = model.raw(np.stack(batch["stats"].to_numpy()))
            place = np.clip((raw - LOW) / (HIGH - LOW) * BINS, 0, BINS - 1).astype(int)
            yield pd.DataFrame({"bin": place, "y": batch["y"]}).groupby("bin", as_index=False).agg(
                n=("y", "size"), ones=("y", "sum"))

    bins = sorted(rows.mapInPandas(count, "bin int, n long, ones double").groupBy("bin")
                  .agg(F.sum("n"), F.sum("ones")).collect())
    at, n, ones = (np.array(x, float) for x in zip(*bins))
    return QualityModel(**model.__dict__ | {"steps": LOW + (at + 0.5) * (HIGH - LOW) / BINS,
                                            "levels": isotonic(at, n, ones)})


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1; a column of that name is replaced."""
    fields = T.StructType([T.StructField(out, T.DoubleType())])
    return extend(docs, text, fields,
                  lambda: lambda texts: [model.score(np.array([statistics(t) for t in texts])).tolist()])
