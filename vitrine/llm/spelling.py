"""Spelling variants: rare words that are one edit away from a much more frequent one.

Comparing all words is out of the question, so letters are first hashed to a
few symbols. Words one edit apart then have reduced words at most one edit
apart. Every reduced word generates its neighbourhood: itself, and what one
deleted or replaced symbol makes of it. An equi-join finds these among the
reduced words of the vocabulary, and only what meets there is compared letter by
letter. An inserted symbol is the other word's deleted one, and of two symbols
the smaller is replaced by the greater, so each pair meets exactly once.

With few symbols a neighbourhood is small (about four per letter instead of
hundreds), and long words rarely meet by chance. Neighbourhoods are made of
rolling hashes and carry numbers instead of words, so a word of a million
letters costs a million short rows, not a million copies of itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import mix
from vitrine.session import work_path

LETTERS = "A-Za-zÀ-ÿ"
SYMBOLS = 8
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
# Neighbours made at once, unless a single word has more.
_PART = 1 << 18


def count_words(docs: DataFrame, min_letters: int = 7, min_count: int = 2, text: str = "text") -> DataFrame:
    """(word, n): runs of letters with A-Z in lower case, and how often they occur in all texts.

    Accented letters of Western European languages are letters, and keep their
    case. Shorter and rarer words are left out. Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (docs.select(F.explode(runs).alias("run")).select(F.translate("run", upper, lower).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def reduced(words: list[str], symbols: int = SYMBOLS) -> np.ndarray:
    """The letters of words of one length, hashed to the numbers from 1 to ``symbols``.

    The remainder keeps the commonest letters of Latin alphabets apart.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    return (points.reshape(len(words), -1) % symbols + 1).astype(np.uint64)


def own_keys(letters: np.ndarray) -> np.ndarray:
    """One key for each reduced word."""
    return mix((letters * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)).view(np.int64)


def neighbour_keys(letters: np.ndarray, symbols: int = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """Keys of reduced words without one symbol or with one raised, and the rows they belong to."""
    powers = _powers(letters.shape[1])
    sums = np.cumsum(letters * powers, axis=1, dtype=np.uint64)
    whole = sums[:, -1:]
    # In a run of one symbol, leaving out any gives the same; the last stands for all.
    ends = np.ones(letters.shape, bool)
    ends[:, :-1] = letters[:, 1:] != letters[:, :-1]
    keys = [(sums - letters * powers + (whole - sums) * _INVERSE)[ends]]
    rows = [np.nonzero(ends)[0]]
    for by in range(1, symbols):
        fits = letters + np.uint64(by) <= symbols
        keys.append((whole + np.uint64(by) * powers)[fits])
        rows.append(np.nonzero(fits)[0])
    return np.concatenate(rows), mix(np.concatenate(keys)).view(np.int64)


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _keyed(batches, symbols: int, neighbours: bool):
    """(key, id, own): keys of words, with their ``neighbours``' or without."""
    for batch in batches:
        lengths = batch["word"].str.len().to_numpy()
        for n in np.unique(lengths[lengths > 0]).tolist():
            some, step = batch[lengths == n], max(1, _PART // (n * symbols))
            for at in range(0, len(some), step):
                part = some[at:at + step]
                letters, ids = reduced(part["word"].tolist(), symbols), part["id"].to_numpy()
                yield pd.DataFrame({"key": own_keys(letters), "id": ids, "own": True})
                if neighbours:
                    rows, keys = neighbour_keys(letters, symbols)
                    yield pd.DataFrame({"key": keys, "id": ids[rows], "own": False})


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced code point apart, each pair once.

    ``words`` holds (id, word, n) with distinct ids and words; the result holds
    word, n, other and other_n.
    """
    def keyed(neighbours: bool) -> DataFrame:
        return words.select("word", "id").mapInPandas(lambda batches: _keyed(batches, symbols, neighbours),
                                                      "key long, id long, own boolean")

    met = (keyed(True).join(keyed(False).select("key", F.col("id").alias("other_id")), "key")
           .where("not own or id < other_id").select("id", "other_id"))
    others = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    # The limit keeps the comparison linear in a word's length.
    return (met.join(words, "id").join(others, "other_id")
            .where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n"))


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """(word, root): where the forms of words lead in the end.

    Each form is at least ``ratio`` times as frequent as its word, so chains are
    short; every round doubles how far a word has followed its own.
    """
    rounds, reach = 0, 1
    while ratio ** reach <= most:
        rounds, reach = rounds + 1, reach * 2
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(rounds):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(counts: DataFrame, ratio: int = 10, symbols: int = SYMBOLS) -> DataFrame:
    """Each word's usual spelling: word, form, root, n, n_near, form_n.

    ``counts`` holds (word, n) as ``count_words`` gives it, each word once;
    rows with a null and empty words are left out. Words are near if one code point inserted,
    deleted or replaced makes one of the other; ``n_near`` counts a word's near
    words. Its ``form`` is the most frequent of them, the first in code-point
    order among equals, if that is at least ``ratio`` times as frequent, else
    null. ``root`` is the word that following forms ends at, the word itself if
    it has none.
    """
    if ratio < 2 or symbols < 2:
        raise ValueError("ratio and symbols must be at least 2")
    spark = counts.sparkSession
    path = work_path(spark, "words")
    counts.select("word", F.col("n").cast("long").alias("n")).dropna().where("word != ''") \
        .withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    words = spark.read.parquet(path)
    pairs = near_words(words, symbols)
    both = pairs.union(pairs.select("other", "other_n", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    path = work_path(spark, "near-words")
    (both.groupBy("word").agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("n_near"), best.alias("best"))
     .select("word", "n_near", F.when(-F.col("best.less") >= ratio * F.col("n"),
                                      F.struct("best.form", (-F.col("best.less")).alias("form_n"))).alias("best"))
     .select("word", "n_near", "best.*").write.parquet(path))
    near = spark.read.parquet(path)
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(near.where("form is not null"), most, ratio)
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
