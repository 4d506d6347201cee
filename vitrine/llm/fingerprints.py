"""Groups of documents whose SimHash fingerprints nearly agree.

A fingerprint has 64 bits; a bit is set when more than half of the text's
shingles have it set in their hash. Documents are linked when their
fingerprints differ in few bits.

Candidates come from a ring of segments. If two fingerprints differ in at most
``distance`` bits, then somewhere on the ring starts a chain whose first,
first two, first three ... segments each stay within their share of the
allowed difference. The first segments of such a chain have a share below one
bit, so they are equal and serve as the key of an equi-join; the longer chains
then rule out most of what meets there, before whole fingerprints are compared.

Only distinct fingerprints take part, so copies cost nothing. Where very many
of them have equal segments, as those of one large family of edited copies do,
they aren't compared with each other: two fingerprints within an even distance
have a common value halfway, so everyone looks up the values around it. The
number of rows stays in proportion to the number of fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import extend, space_words
from vitrine.operators.components import connected_components
from vitrine.session import work_path

BITS = 64
# Fingerprints with equal segments that are still compared with each other.
MOST_IN_KEY = 256
_PART = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of a text's word shingles as a signed number; 0 without words."""
    found = space_words(text)
    if not found:
        return 0
    size = min(words, len(found))
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(ends), _PART):
        spans = zip(starts[at:at + _PART], ends[at:at + _PART])
        hashes = np.array([digest(line[a:b], 42) for a, b in spans], np.uint64).astype("<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def chain_budgets(distance: int, segments: int) -> list[int]:
    """Bits by which the first 1, 2, ... segments of a chain may differ."""
    return [distance * length // segments for length in range(1, segments + 1)]


def _segments(value: Column, segments: int) -> list[Column]:
    edges = [BITS * i // segments for i in range(segments + 1)]
    return [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]


def near_pairs(values: DataFrame, distance: int = 2, most_in_key: int = MOST_IN_KEY) -> DataFrame:
    """Links (a, b) that connect all ``value``s differing in at most ``distance`` bits.

    ``values`` holds distinct numbers. Each link is such a pair; a pair may be
    left out only if other links lead from one end to the other.
    """
    if distance not in (2, 4):
        raise ValueError("distance must be 2 or 4")
    spark = values.sparkSession
    segments = 2 * distance + 1
    budgets = chain_budgets(distance, segments)
    equal = budgets.count(0)
    parts = _segments(F.col("value"), segments)
    keys = [F.struct(F.lit(i).alias("at"), F.xxhash64(*[parts[(i + k) % segments] for k in range(equal)]).alias("key"))
            for i in range(segments)]
    path = work_path(spark, "chains")
    values.select("value", F.explode(F.array(*keys)).alias("start")).select("value", "start.*").write.parquet(path)
    chains = spark.read.parquet(path)
    common = chains.groupBy("at", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    meeting = chains.join(common.where(F.col("n") <= most_in_key).select("at", "key"), ["at", "key"])
    differs = F.col("a").bitwiseXOR(F.col("b"))
    bits = F.array(*[F.bit_count(s) for s in _segments(differs, segments)])
    within = F.bit_count(differs) <= distance
    for length in range(equal + 1, segments):
        chain = sum((F.get(bits, (F.col("at") + k) % segments) for k in range(length)), F.lit(0))
        within = (chain <= budgets[length - 1]) & within
    pairs = (meeting.withColumnRenamed("value", "a").join(meeting.withColumnRenamed("value", "b"), ["at", "key"])
             .where((F.col("a") < F.col("b")) & within).select("a", "b"))

    crowded = chains.join(common.where(F.col("n") > most_in_key).select("at", "key"), ["at", "key"])
    return pairs.union(_halfway(crowded.select("value").distinct(), distance // 2))


def _halfway(values: DataFrame, radius: int) -> DataFrame:
    """Links between values that have a common neighbour within ``radius`` bits."""
    flips = [sum(1 << b for b in some) for n in range(radius + 1) for some in combinations(range(BITS), n)]
    masks = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in flips])
    around = values.select("value", F.explode(masks).alias("flip")) \
        .select("value", F.col("value").bitwiseXOR(F.col("flip")).alias("middle"))
    # No middle has more neighbours than there are flips.
    first = F.min("value").over(Window.partitionBy("middle"))
    return around.select(first.alias("a"), F.col("value").alias("b")).where("a != b").distinct()


def fingerprint_groups(docs: DataFrame, words: int = 3, distance: int = 2, doc_id: str = "doc_id",
                       text: str = "text", most_in_key: int = MOST_IN_KEY) -> DataFrame:
    """Each document's fingerprint and group: (id, fingerprint, component).

    Words are separated by ASCII white space and compared with A-Z in lower
    case; a text with fewer than ``words`` is one shingle. Documents whose
    fingerprints differ in at most ``distance`` bits are linked, and
    ``component`` is the smallest id that links lead to. Null texts and texts
    without words have the fingerprint 0, which is linked like any other.
    Fingerprints are signed numbers. Ids are whole numbers; rows without one
    are left out, equal rows give one result, and an id with several texts
    gives one for each fingerprint.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("body")) \
        .where("id is not null")
    path = work_path(spark, "fingerprints")
    fields = T.StructType([T.StructField("fingerprint", T.LongType())])
    extend(docs, "body", fields, lambda: lambda texts: [[fingerprint(t, words) for t in texts]]) \
        .select("id", "fingerprint").write.parquet(path)
    prints = spark.read.parquet(path)
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    path = work_path(spark, "fingerprint-links")
    near_pairs(first.select(F.col("fingerprint").alias("value")), distance, most_in_key).write.parquet(path)
    groups = connected_components(spark.read.parquet(path)).withColumnRenamed("id", "fingerprint")
    grouped = first.join(groups, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    named = grouped.join(smallest, "component").select("fingerprint", F.col("smallest").alias("component"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component").distinct()
