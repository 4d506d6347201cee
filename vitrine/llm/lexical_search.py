"""Ranked lexical search: each query text's best documents by common terms.

A document is a sparse vector of term weights that rise with a term's
occurrences and fall with the document's length (BM25 with k1 = 0.8 and
b = 0.75); a query is a vector of its terms' rarity. A document's score is
their inner product. All weights are whole numbers, so scores are exact and
don't depend on the order of sums.

Documents are kept in trees of balls. A ball has a centroid and a radius that
reaches its farthest document, so no document in it can score more than the
query's product with the centroid plus its length times the radius. Bounds are
floating-point numbers, rounded up by more than they can be off. A search opens
the most promising ball first and ends when no ball left can hold anything
better than what was found; documents are scored exactly at the leaves.

Every task searches the trees of its own documents, so documents are never
shuffled, only each task's best results. Only terms of the queries are kept in
vectors. Queries come in blocks of bounded size, each with a pass of its own.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import extend
from vitrine.session import work_path

# Text of the queries that are searched in one pass.
BLOCK_BYTES = 1 << 20
LEAF_DOCS = 128
# Relative error that bounds allow for; sums of a million terms stay far below it.
SLACK = 1e-9

# ASCII letters (in lower case), digits and all bytes of other characters stay; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return text.translate(_TERM_BYTES).split() if text else []


class Query(NamedTuple):
    item: object
    places: np.ndarray  # of its terms in the vocabulary
    counts: np.ndarray


class Rows(NamedTuple):
    """Documents as sparse vectors, one after the other."""
    ids: np.ndarray
    starts: np.ndarray  # one more than documents
    places: np.ndarray
    values: np.ndarray

    def take(self, which: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[which]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(self.starts[which] - starts[:-1], sizes) + np.arange(starts[-1])
        return Rows(self.ids[which], starts, self.places[entries], self.values[entries])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner products with one dense vector; no document is empty."""
        return np.add.reduceat(self.values * dense[self.places], self.starts[:-1])


class Ball(NamedTuple):
    centroid: np.ndarray
    radius: float
    inside: Rows | tuple[Ball, Ball]


def build_tree(rows: Rows, n_terms: int, leaf_docs: int = LEAF_DOCS) -> Ball:
    """Halve the documents, by which of two far ones is nearer, down to leaves."""
    squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts[:-1])
    centroid = np.bincount(rows.places, rows.values, n_terms) / len(rows.ids)

    def distances(point: np.ndarray) -> np.ndarray:
        square = point @ point
        return np.maximum(squares - 2 * rows.times(point) + square, 0) + SLACK * (squares + square)

    far = distances(centroid)
    radius = math.sqrt(far.max())
    if len(rows.ids) <= leaf_docs:
        return Ball(centroid, radius, rows)
    first = distances(_dense(rows, int(far.argmax()), n_terms))
    second = distances(_dense(rows, int(first.argmax()), n_terms))
    order = np.argsort(first - second, kind="stable")
    half = len(order) // 2
    return Ball(centroid, radius, (build_tree(rows.take(order[:half]), n_terms, leaf_docs),
                                   build_tree(rows.take(order[half:]), n_terms, leaf_docs)))


def _dense(rows: Rows, i: int, n_terms: int) -> np.ndarray:
    out = np.zeros(n_terms)
    out[rows.places[rows.starts[i]:rows.starts[i + 1]]] = rows.values[rows.starts[i]:rows.starts[i + 1]]
    return out


def search(tree: Ball, places: np.ndarray, weights: np.ndarray, n_terms: int, k: int, best: dict[int, int]) -> dict[int, int]:
    """``best`` (document: score) updated with the tree's; ``k`` at most, none without a score."""
    dense = np.zeros(n_terms, np.int64)
    dense[places] = weights
    length = math.sqrt(sum(w * w for w in weights.tolist()))
    least = min(best.values()) if len(best) == k else 1

    def bound(ball: Ball) -> float:
        return (float(ball.centroid[places] @ weights) + length * ball.radius) * (1 + SLACK) + 1

    order = 0  # of balls with equal bounds
    left = [(-bound(tree), order, tree)]
    while left and -left[0][0] >= least:
        ball = heapq.heappop(left)[2]
        if isinstance(ball.inside, Rows):
            scores = ball.inside.times(dense)
            for i in np.flatnonzero(scores >= least).tolist():
                doc = int(ball.inside.ids[i])
                best[doc] = max(int(scores[i]), best.get(doc, 0))
            if len(best) > k:
                best = dict(heapq.nsmallest(k, best.items(), key=lambda found: (-found[1], found[0])))
            least = min(best.values()) if len(best) == k else 1
        else:
            for half in ball.inside:
                order += 1
                heapq.heappush(left, (-bound(half), order, half))
    return best


def rarity(n_docs: int, holding: int) -> int:
    """A term's weight in a query."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def saturation(counts: np.ndarray, n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """Weights of terms in documents of ``n_terms`` terms, up to a million."""
    length = 25 + 75 * n_terms * n_docs // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[object, Counter]]]:
    """Queries (item, terms) with about ``block_bytes`` of text at a time."""
    block, size = [], 0
    for item, text in items.toLocalIterator():
        counts = Counter(terms(text))
        if counts:
            block.append((item, counts))
            size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, places, counts): each document's number of terms, and those of the vocabulary."""
    fields = T.StructType([T.StructField("n", T.LongType()), T.StructField("places", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def work(texts):
        sizes, found = [], []
        for i, text in enumerate(texts):
            words = terms(text)
            sizes.append(len(words))
            known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            found.append(known[known >= 0] + i * len(vocabulary))
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        rows, places = np.divmod(keys, len(vocabulary))
        starts = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return [sizes, *(pa.ListArray.from_arrays(pa.array(starts), pa.array(v.astype(np.int32))) for v in (places, counts))]

    return extend(docs, "body", fields, lambda: work).drop("body")


def _rows(batch: pa.RecordBatch, n_docs: int, all_terms: int) -> Rows:
    """A batch of stored vectors, with weights for counts."""
    ids, n = (np.asarray(batch[c]).astype(np.int64) for c in ("id", "n"))
    starts = np.asarray(batch["places"].offsets).astype(np.int64)
    counts = np.asarray(batch["counts"].flatten()).astype(np.int64)
    values = saturation(counts, np.repeat(n, np.diff(starts)), n_docs, all_terms)
    return Rows(ids, starts - starts[0], np.asarray(batch["places"].flatten()), values)


def _best_of_block(docs: DataFrame, queries: list[tuple[object, Counter]], item_type: T.DataType, k: int,
                   leaf_docs: int) -> DataFrame:
    """(item, id, score): the best documents of each task for each query."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    for _, counts in queries:
        for term in counts:
            vocabulary.setdefault(term, len(vocabulary))
    path = work_path(spark, "term-vectors")
    _vectors(docs, vocabulary).write.parquet(path)
    vectors = spark.read.parquet(path)
    n_docs, all_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = dict(vectors.select(F.explode("places").alias("place")).groupBy("place").agg(F.count(F.lit(1))).collect())
    weights = {p: rarity(n_docs, n) for p, n in holding.items()}
    asked = []
    for item, counts in queries:
        known = [(p, n * weights[p]) for t, n in counts.items() if weights.get(p := vocabulary[t])]
        if known:
            asked.append((item, *(np.array(x, np.int64) for x in zip(*known))))
    schema = T.StructType([T.StructField("item", item_type), T.StructField("id", T.LongType()),
                           T.StructField("score", T.LongType())])
    n_terms = len(vocabulary)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        best = [{} for _ in asked]
        for batch in batches:
            if batch.num_rows:
                tree = build_tree(_rows(batch, n_docs, all_terms), n_terms, leaf_docs)
                best = [search(tree, places, weights, n_terms, k, found)
                        for (_, places, weights), found in zip(asked, best)]
        rows = [(asked[i][0], doc, score) for i, found in enumerate(best) for doc, score in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type)
                                          for i, f in enumerate(to_arrow_schema(schema))], names=schema.names)

    return vectors.where(F.size("places") > 0).mapInArrow(run, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
                   leaf_docs: int = LEAF_DOCS) -> DataFrame:
    """The ``k`` best documents of each item: (item, rank, id, score).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case. Ranks start at 1 with the highest score; of equal scores, the
    smaller id comes first. Documents without a common term of any weight have
    no score and aren't returned. Null texts have no terms. Repeated items count
    once; if an item has several texts, a document counts with its best one.
    Document ids are whole numbers; rows without one take no part, and repeated
    rows of one id take one rank but count in the statistics.
    """
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("body")) \
        .where("id is not null")
    items = items.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").cast("binary").alias("text")) \
        .dropna().distinct()
    item_type = items.schema["item"].dataType
    found = docs.sparkSession.createDataFrame([], T.StructType([
        T.StructField("item", item_type), T.StructField("id", T.LongType()), T.StructField("score", T.LongType())]))
    for block in _blocks(items, block_bytes):
        found = found.union(_best_of_block(docs, block, item_type, k, leaf_docs))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.groupBy("item", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item", "rank", "id", "score"))
