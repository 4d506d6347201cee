"""Exact nearest neighbours by cosine, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and every pair of blocks is one
tile of the full distance matrix. Inside a tile, vectors are rounded to 8-bit
codes first. The product of the codes is off by no more than a bound that
follows from what rounding lost, so a candidate whose best possible cosine is
below the k-th best certain one is out. The few that survive are computed again
from the original vectors in double precision. Each tile keeps k per query, and
tiles are merged the same way.

A tile's size is fixed, whatever the table's size, and no vector is dropped.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEAREST = "query_id long, vec_id long, score double"


def codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the lengths lost by rounding."""
    scale = np.abs(unit).max(axis=1) / 127
    code = np.rint(unit / scale[:, None]).astype(np.int8)
    return code, scale, np.linalg.norm(unit - code * scale[:, None], axis=1)


def cosines(query: np.ndarray, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Row by row in the same order of sums, so equal vectors get equal scores."""
    return (rows * query).sum(axis=1) / (lengths * math.sqrt((query * query).sum()))


def tile(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, step: int = 2048) -> pd.DataFrame:
    """Each query's k nearest candidates of one tile."""
    best: dict[int, list[tuple[float, int]]] = {int(i): [] for i in queries["id"]}
    if len(queries) and len(candidates):
        q = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        c = np.stack(candidates["vector"].to_numpy()).astype(np.float64)
        q_ids, c_ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
        lengths = np.sqrt((c * c).sum(axis=1))
        c_code, c_scale, c_lost = codes(c / lengths[:, None])
        # Products of 8-bit codes are whole numbers that single precision holds exactly.
        c_code = c_code.astype(np.float32).T
        for at in range(0, len(q), step):
            some = q[at:at + step]
            code, scale, lost = codes(some / np.linalg.norm(some, axis=1)[:, None])
            near = (code.astype(np.float32) @ c_code) * scale[:, None] * c_scale
            error = lost[:, None] + (1 + lost[:, None]) * c_lost + 1e-9
            near[q_ids[at:at + step, None] == c_ids] = -np.inf
            least = near - error
            kth = np.partition(least, -k, axis=1)[:, -k] if len(c_ids) > k else np.full(len(some), -np.inf)
            for r, keep in enumerate((near + error >= kth[:, None]) & np.isfinite(near)):
                found = np.flatnonzero(keep)
                scores = cosines(some[r], c[found], lengths[found])
                best[int(q_ids[at + r])] = heapq.nsmallest(
                    k, zip((-scores).tolist(), c_ids[found].tolist()))
    rows = [(i, c, -s) for i, found in best.items() for s, c in found]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding", block_rows: int = 4096) -> DataFrame:
    """Each query's ``k`` nearest other vectors: query_id, rank, vec_id, score.

    Queries are the rows of ``vectors`` where ``is_query`` holds; rows with the
    query's own id are no candidates. Ties go to the smaller id. Null ids and
    vectors that are null, zero or hold null or non-finite components take no
    part; vectors of different lengths are never compared. A query with fewer
    than ``k`` candidates gets them all.
    """
    v = F.col(f"`{vector}`").cast("array<double>")
    fine = (F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
            & F.exists(v, lambda x: x != 0))
    rows = vectors.where(fine & F.col(f"`{vec_id}`").isNotNull()).select(
        F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{vector}`").alias("vector"),
        F.size(v).alias("width"), is_query.alias("asks"))
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    tall, wide = max(1, math.ceil(asked / block_rows)), max(1, math.ceil(n / block_rows))

    def dealt(own: int, others: int, mine: str, theirs: str) -> list[Column]:
        return ["id", "vector", "width", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(mine),
                F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(theirs)]

    keys = ["width", "q_block", "c_block"]
    queries = rows.where("asks").select(*dealt(tall, wide, "q_block", "c_block")).groupBy(*keys)
    candidates = rows.select(*dealt(wide, tall, "c_block", "q_block")).groupBy(*keys)
    found = queries.cogroup(candidates).applyInPandas(lambda q, c: tile(q, c, k), NEAREST)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
