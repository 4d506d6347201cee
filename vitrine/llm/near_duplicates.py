"""Groups of documents whose sets of word shingles nearly agree.

A document's MinHash signature has ``COORDINATES`` values. Two documents as
similar as asked agree in most of them, so a number of agreements that follows
from the similarity (``least_matches``) is a safe sign to look for. The signatures are posted as an inverted list: under
each coordinate and value stand the documents that have it. Two documents with
enough agreements must then share one of their rarest postings, so only those
(a prefix in order of rarity) are merged, and lists of common text are skipped.

Lists are not expanded into pairs. In each, the document that shares most with
others leads, and everything that meets a leader is compared in one block:
first with the leader, then only what is not linked to it yet, since documents
that hang together already need no further link. A comparison counts the
coordinates in which two signatures agree; pairs with enough are then compared
on full sets. Blocks have a bound
on their size; a larger group is dealt into several, and what stayed unlinked
in one is compared with the others.

Documents with equal sets are one node from the start.
"""

from __future__ import annotations

import hashlib
import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import extend, release_memory, shingle_hashes, space_words, word_hashes
from vitrine.operators.components import connected_components
from vitrine.session import work_path

COORDINATES = 32
# Share of pairs, exactly as similar as asked, that may agree in too few coordinates.
MISSED = 1e-5
BLOCK_SHINGLES = 2_000_000
# Shingles in a block after which memory is handed back.
LARGE_BLOCK = 500_000
_RNG = np.random.default_rng(20_240_601)
_FLIP = _RNG.integers(0, 1 << 63, (COORDINATES, 1)).astype(np.uint64)
_SPREAD = _RNG.integers(0, 1 << 63, (COORDINATES, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def least_matches(percent: int) -> int:
    """How many coordinates agree in all but ``MISSED`` of the pairs with this similarity."""
    p, missed = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        missed += math.comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if missed > MISSED:
            break
    if n < 2:
        raise ValueError("signatures are too short to find pairs with so little in common")
    return n


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return np.unique(shingle_hashes(word_hashes(space_words(text)), words))


def digest(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function, marked with its coordinate."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at:at + 4096] ^ _FLIP) * _SPREAD
        least = np.minimum(least, part.min(axis=1))
    return (least ^ _FLIP[:, 0]).view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    fields = T.StructType([T.StructField("n", T.LongType()), T.StructField("same", T.BinaryType()),
                           T.StructField("postings", T.ArrayType(T.LongType()))])

    def work(texts):
        sets = [shingle_set(t, words) for t in texts]
        return [[len(s) for s in sets], [digest(s.tobytes()) for s in sets],
                [signature(s) if len(s) else [] for s in sets]]

    return extend(docs, "body", fields, lambda: work).drop("body")


def _meetings(nodes: DataFrame, matches: int) -> DataFrame:
    """(leader, id) for all documents whose rarest postings meet others."""
    posted = nodes.select("id", F.explode("postings").alias("posting"))
    common = posted.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = F.sort_array(F.collect_list(F.struct("n", "posting")))
    # Postings that no other document has come first in the prefix.
    left = F.greatest(F.size("shared") - matches + 1, F.lit(0))
    prefix = (posted.join(common, "posting").groupBy("id").agg(shared.alias("shared"), F.sum("n").alias("fame"))
              .select("id", "fame", F.explode(F.slice("shared", F.lit(1), left)).alias("p"))
              .select("id", "fame", "p.posting"))
    leaders = prefix.groupBy("posting").agg(F.max(F.struct("fame", -F.col("id"))).alias("first"),
                                            F.count(F.lit(1)).alias("n")).where("n > 1")
    return prefix.join(leaders.select("posting", (-F.col("first.col2")).alias("leader")), "posting") \
        .select("leader", "id").distinct()


def attach(i: int, roots: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> None:
    """Link set ``i`` with all that are as similar as asked.

    ``roots`` holds the smallest id that each set hangs together with. Sets that
    hang together with ``i`` already are skipped, and of the others only those
    whose signatures agree in enough coordinates are read.
    """
    apart = np.flatnonzero(roots != roots[i])
    agreements = (signatures[apart] == signatures[i]).sum(axis=1)
    near, own = [i], sets[i]
    for k in apart[agreements >= least_matches(percent)].tolist():
        other = sets[k]
        # Sets are distinct values, so equal neighbours in order are common ones.
        both = np.sort(np.concatenate([own, other]), kind="stable")
        n_both = int(np.count_nonzero(both[1:] == both[:-1]))
        if 100 * n_both >= percent * (len(own) + len(other) - n_both):
            near.append(k)
    if len(near) > 1:
        joined = np.isin(roots, roots[near])
        roots[joined] = roots[joined].min()


def link_block(ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, leader: int,
               percent: int) -> np.ndarray:
    """The smallest id that each document hangs together with.

    The document numbered ``leader`` is compared with all, then every document
    that it doesn't lead to.
    """
    roots = ids.copy()
    attach(leader, roots, sets, signatures, percent)
    for i in range(len(ids)):
        if roots[i] != roots[leader]:
            attach(i, roots, sets, signatures, percent)
    return roots


LINKED = "leader long, id long, root long, apart boolean"


def _link(rows: DataFrame, percent: int, crossing: bool) -> DataFrame:
    """Compare what lies in a block; ``visits`` marks documents from other blocks."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        signatures = np.stack(rows["postings"].to_list())
        leader = int(np.flatnonzero(ids == rows["leader"].iloc[0])[0])
        if crossing:
            roots = _visit(ids, sets, signatures, np.flatnonzero(rows["visits"].to_numpy()), percent)
        else:
            roots = link_block(ids, sets, signatures, leader, percent)
        made = pd.DataFrame({"leader": rows["leader"], "id": ids, "root": roots, "apart": roots != roots[leader]})
        if sum(map(len, sets)) > LARGE_BLOCK:
            del rows, sets
            release_memory()
        return made

    return rows.groupBy("leader", "block", "part").applyInPandas(work, LINKED)


def _visit(ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, visitors: np.ndarray,
           percent: int) -> np.ndarray:
    """As link_block, but only ``visitors`` are compared with the others."""
    roots = ids.copy()
    for i in visitors.tolist():
        attach(i, roots, sets, signatures, percent)
    return roots


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Each document's group: (id, n_shingles, component).

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A document's set holds its distinct runs of ``words`` words, or all
    its words as one run if there are fewer. Documents are linked when their
    common shingles are at least ``percent`` of all theirs, checked on full
    sets, and ``component`` is the smallest id that links lead to. Texts
    without words are linked with nothing. Ids are whole numbers; rows without
    one are left out, and repeated rows give one result. Of several texts under
    one id, the one with the most shingles counts.
    """
    matches = least_matches(percent)
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("body")) \
        .where("id is not null")
    path = work_path(spark, "signatures")
    (_signatures(docs, words).groupBy("id").agg(F.max(F.struct("n", "same", "postings")).alias("of"))
     .select("id", "of.*").write.parquet(path))
    signed = spark.read.parquet(path)
    first = signed.where("n > 0").groupBy("same").agg(F.min("id").alias("node"))
    members = signed.select("id", "n", "same").join(first, "same", "left")
    nodes = signed.join(first.select(F.col("node").alias("id"), "same"), ["id", "same"])

    path = work_path(spark, "meetings")
    _meetings(nodes, matches).join(nodes.select("id", "n"), "id").write.parquet(path)
    meetings = spark.read.parquet(path)
    path = work_path(spark, "shingle-sets")
    fields = T.StructType([T.StructField("shingles", T.BinaryType()), T.StructField("made", T.BinaryType())])
    met = nodes.join(meetings.select("id").distinct(), "id", "left_semi").select("id", "same", "postings")

    def work(texts):
        sets = [shingle_set(t, words).tobytes() for t in texts]
        return [sets, [digest(s) for s in sets]]

    (extend(docs.join(met.hint("merge"), "id").dropDuplicates(["id", "body"]), "body", fields, lambda: work)
     .where("same = made").select("id", "postings", "shingles").write.parquet(path))
    sets = spark.read.parquet(path)

    blocks = meetings.groupBy("leader").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # A leader takes part in each block of its group.
    dealt = meetings.join(blocks, "leader").withColumn(
        "block", F.explode(F.when(F.col("id") == F.col("leader"), every).otherwise(F.array(own))))
    path = work_path(spark, "linked")
    _link(dealt.withColumn("part", F.lit(0)).join(sets, "id"), percent, False).write.parquet(path)
    linked = spark.read.parquet(path)

    apart = linked.where("apart").join(blocks.where("blocks > 1"), "leader").select("leader", "id", "blocks")
    links = linked.select(F.col("id").alias("a"), F.col("root").alias("b"))
    if not apart.isEmpty():
        links = links.union(_across(apart, dealt, sets, own, every, block_shingles, percent))
    groups = connected_components(links.where("a != b"))
    return (members.join(groups.withColumnRenamed("id", "node"), "node", "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "node", "id").alias("component")))


def _across(apart: DataFrame, dealt: DataFrame, sets: DataFrame, own, every, block_shingles: int,
            percent: int) -> DataFrame:
    """Links between documents of different blocks of one group.

    Only documents not linked to their leader can have links that matter. They
    visit all blocks, a bounded part of them at a time.
    """
    sized = apart.join(sets, "id").withColumn("size", F.octet_length("shingles") / 8)
    parts = sized.groupBy("leader").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("parts"))
    visitors = (sized.join(parts, "leader").withColumn("part", F.pmod(F.hash("id"), F.col("parts")))
                .withColumn("home", own).withColumn("block", F.explode(every)).where("block != home"))
    hosts = dealt.join(parts, "leader").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["leader", "block", "part", "id", "postings", "shingles"]
    both = (hosts.join(sets, "id").select(*columns, F.lit(False).alias("visits"))
            .unionByName(visitors.select(*columns, F.lit(True).alias("visits"))))
    return _link(both, percent, True).select(F.col("id").alias("a"), F.col("root").alias("b"))
