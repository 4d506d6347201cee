"""Passages that documents have in common, exactly or nearly.

Passages that agree as asked have a run of words in common without any edit,
whose least length follows from the agreement. In every run of that length the
shingle with the smallest hash is a centre. Both texts hold the run, hence the
same centre, so no passage is missed for want of a common key.

A centre is keyed by the words around it, not by that one shingle: a line that a third of all documents hold is then no common key. Under
each key the smallest document id is the source, and every other document is
aligned with it from the shared words outwards, on whole texts. The source may
hold only part of a passage that others share. So where
three and more share keys, runs of the asked length are keys too, whose source
holds the whole run: every exact passage is found, whichever documents hold
parts of it.

Documents with a passage around a key hang together already if passages lead
from one to the other. Those that don't may still share an edited passage. Beyond
the edit both then hold the same shingle again, next to different words. Pairs with
such a shingle are compared too, so a line that many documents hold in different
surroundings makes no pairs. A passage
counts if it is long enough and its shingles agree as asked; an exact passage
between texts that agree only loosely is told apart from them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import extend, mix, shingle_hashes, space_words, word_hashes
from vitrine.operators.components import connected_components
from vitrine.session import work_path

SHINGLE, MARGIN = 5, 4
BLOCK_WORDS = 4_000_000
# How far the two texts may drift apart at one edit.
DRIFT = 12


def common_run(min_words: int, percent: int) -> int:
    """The fewest words in a row that two passages share if they agree as asked.

    Between k + 1 common runs are k edits. Each costs both texts the shingles
    across it, and those of the words that only one of them has.
    """
    least = min_words
    for edits in range(1, min_words if percent < 100 else 1):
        for own in range(edits, 2 * min_words):
            same = -(-percent * (2 * (SHINGLE - 1) * edits + own) // (100 - percent))
            # The text with fewer words of its own has at most half of them.
            total = max(same + (SHINGLE - 1) * (edits + 1), min_words - own // 2)
            least = min(least, -(-total // (edits + 1)))
    return least


def centres(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value, the first of equal ones, in each run of ``width`` values."""
    n = len(values) - width + 1
    if n < 1:
        return np.empty(0, np.intp)
    least, at = values[:n].copy(), np.arange(n)
    for k in range(1, width):
        less = values[k:n + k] < least
        least[less] = values[k:n + k][less]
        at[less] = np.flatnonzero(less) + k
    return at


def run_centres(words: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The word where the key of each run of ``run`` words starts, the text's shingles, and a key's words."""
    margin = min(MARGIN, (run - SHINGLE - 4) // 2)
    context = SHINGLE + 2 * margin
    if len(words) < run:
        return np.empty(0, np.intp), np.empty(0, np.uint64), context
    every = shingle_hashes(words, SHINGLE)
    # Only shingles with their context inside a run can stand for it.
    return centres(every[margin:len(every) - margin], run - context + 1), every, context


def keys(words: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a text's centres, at least one in every ``run`` words, and the word where each key's text starts."""
    at, every, context = run_centres(words, run)
    at = np.unique(at)
    around = np.zeros(len(at), np.uint64)
    for k in (*range(0, context - SHINGLE, SHINGLE), context - SHINGLE):
        around = mix(around + every[at + k])
    return around.view(np.int64), at


def whole_runs(words: np.ndarray, places: np.ndarray, run: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the runs of ``size`` words whose centres are all among the places, their starts and first centres."""
    first = run_centres(words, run)[0]
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.intp), np.empty(0, np.intp)
    others = np.append(0, np.cumsum(~np.isin(first, places)))
    at = np.flatnonzero(others[size - run + 1:] == others[:n])
    return shingle_hashes(words, size)[at].view(np.int64), at, first[at]


def surroundings(words: np.ndarray, at: np.ndarray, context: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles up to ``reach`` words from the far end of the ``context`` words at each place, without those inside them.

    Returns the index of the place, the shingle and the word next to it on the side of the place.
    """
    every = shingle_hashes(words, SHINGLE)
    offsets = np.arange(context - reach - SHINGLE, reach + 1)
    offsets = offsets[(offsets < 0) | (offsets > context - SHINGLE)]
    where = at[:, None] + offsets
    place, k = np.nonzero((where >= 0) & (where < len(every)))
    where = where[place, k]
    return place, every[where], words[np.where(offsets[k] < 0, where + SHINGLE, where - 1)]


def _stretch(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs in which two texts agree from their starts on, with small edits between.

    Each is its start in a, its start in b and its length; the first may be empty.
    """
    runs, i, j = [], 0, 0
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i:i + n] != b[j:j + n]) if n < 64 else _first_difference(a[i:], b[j:])
        run = int(differ[0]) if len(differ) else n
        runs.append((i, j, run))
        i, j = i + run, j + run
        step = _resume(a[i:i + DRIFT + SHINGLE], b[j:j + DRIFT + SHINGLE])
        if step is None:
            return runs
        i, j = i + step[0], j + step[1]


def _first_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    at, n, size = 0, min(len(a), len(b)), 64
    while at < n:
        found = np.flatnonzero(a[at:min(at + size, n)] != b[at:min(at + size, n)])
        if len(found):
            return found[:1] + at
        at, size = at + size, size * 4
    return np.empty(0, np.intp)


def _resume(a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """The nearest place after an edit where a whole shingle agrees again."""
    rows, columns = len(a) - SHINGLE + 1, len(b) - SHINGLE + 1
    if rows < 1 or columns < 1:
        return None
    same = a[:, None] == b
    whole = same[:rows, :columns].copy()
    for k in range(1, SHINGLE):
        whole &= same[k:k + rows, k:k + columns]
    i, j = np.nonzero(whole)
    if not len(i):
        return None
    nearest = (i + j).argmin()
    return int(i[nearest]), int(j[nearest])


def align(a: np.ndarray, b: np.ndarray, i: int, j: int) -> np.ndarray:
    """Runs in which the texts agree around words a[i] and b[j]: starts in a, starts in b and lengths."""
    right, left = _stretch(a[i:], b[j:]), _stretch(a[:i][::-1], b[:j][::-1])
    before, after = left[0][2], right[0][2]
    return np.array([*((i - x - n, j - y - n, n) for x, y, n in left[:0:-1]),
                     (i - before, j - before, before + after),
                     *((i + x, j + y, n) for x, y, n in right[1:])])


def agree(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two passages share at least ``percent`` of their shingles."""
    if len(a) == len(b) and (a == b).all():
        return True
    x, y = (shingle_hashes(w.astype(np.uint64), SHINGLE) for w in (a, b))
    own, others, all_ = map(_distinct, (x, y, np.concatenate([x, y])))
    return 100 * (own + others - all_) >= percent * all_


def _distinct(values: np.ndarray) -> int:
    values = np.sort(values)
    return min(len(values), 1) + int(np.count_nonzero(values[1:] != values[:-1]))


def _longest(runs: np.ndarray, percent: int) -> tuple[int, int]:
    """First and end of the longest series of runs whose shingles agree as asked, each counted at its place."""
    starts, ends = runs[:, :2], runs[:, :2] + runs[:, 2:]
    same = np.cumsum(np.maximum(runs[:, 2] - SHINGLE + 1, 0))
    # A series agrees as asked if its last run's value reaches its first run's.
    last = (100 + percent) * same - percent * (ends.sum(axis=1) - 2 * (SHINGLE - 1))
    first = (100 + percent) * np.append(0, same[:-1]) - percent * starts.sum(axis=1)
    furthest = np.maximum.accumulate(last[::-1])[::-1]
    to = np.searchsorted(-furthest, -first, side="right") - 1
    best = int((ends[to] - starts).min(axis=1).argmax())
    return best, int(to[best]) + 1


def passages(a: np.ndarray, b: np.ndarray, runs: np.ndarray, min_words: int,
             percent: int) -> list[tuple[int, int, int, int]]:
    """The long enough parts of two aligned texts that agree as asked: start and end in a, start and end in b.

    Where the whole doesn't agree, its longest part that does is taken, then
    those beside it. So every exact run of ``min_words`` is in one of them.
    """
    found, open_ = [], [(0, len(runs))]
    while open_:
        first, end = open_.pop()
        if first == end:
            continue
        (i, j, _), (k, m, n) = runs[first].tolist(), runs[end - 1].tolist()
        if min(k + n - i, m + n - j) < min_words:
            continue
        if agree(a[i:k + n], b[j:m + n], percent):
            found.append((i, k + n, j, m + n))
            continue
        x, y = (first + at for at in _longest(runs[first:end], percent))
        if (x, y) == (first, end):
            # Repeated shingles count once in the comparison, so it can be stricter.
            y = (first + end) // 2
        open_ += (first, x), (x, y), (y, end)
    return found


FOUND = "doc_id long, start long, end long, other_id long, other_start long, other_end long"


def _by_key(places: list[dict]) -> dict[tuple[int, int], list[int]]:
    """The places of each key and its number of words."""
    found: dict[tuple[int, int], list[int]] = {}
    for at, key, size in sorted((int(p["at"]), int(p["key"]), int(p["size"])) for p in places):
        found.setdefault((key, size), []).append(at)
    return found


def pair_passages(a: np.ndarray, b: np.ndarray, a_places: dict[tuple[int, int], list[int]],
                  b_places: dict[tuple[int, int], list[int]], min_words: int, percent: int) -> list[tuple[int, int, int, int]]:
    """Passages that two texts share around places of equal keys.

    A text may hold a passage several times: every place is aligned with those
    of the other text until passages cover all words of its key.
    """
    # Exact runs that were aligned, by how far they are shifted between the texts.
    done: dict[int, list[tuple[int, int]]] = {}
    found: set[tuple[int, int, int, int]] = set()
    a_covered, b_covered = np.zeros(len(a), bool), np.zeros(len(b), bool)

    def look(i: int, j: int) -> None:
        if any(start <= i < end for start, end in done.get(i - j, ())):
            return
        runs = align(a, b, i, j)
        for x, y, n in runs.tolist():
            done.setdefault(x - y, []).append((x, x + n))
        for span in passages(a, b, runs, min_words, percent):
            found.add(span)
            a_covered[span[0]:span[1]] = b_covered[span[2]:span[3]] = True

    for key, at in a_places.items():
        others, size = b_places.get(key, []), key[1]
        for i in at:
            for j in others:
                if a_covered[i:i + size].all():
                    break
                look(i, j)
        for j in others:
            for i in at:
                if b_covered[j:j + size].all():
                    break
                look(i, j)
    return sorted(found)


def may_agree(own: np.ndarray, others: np.ndarray, at: np.ndarray, min_words: int, percent: int) -> np.ndarray:
    """Whether a long enough passage at each place can agree with some part of another text, by the shingles of both.

    If it does, the other text holds at least ``percent`` of its shingles, each counted at its place.
    """
    if not len(own) or not len(others):
        return np.zeros(len(at), bool)
    ordered = np.sort(others)
    held = ordered[np.minimum(np.searchsorted(ordered, own), len(ordered) - 1)] == own
    # From one shingle to another this never falls if enough of those between are held.
    excess = np.append(0, np.cumsum(np.where(held, 100 - percent, -percent)))
    furthest = np.maximum.accumulate(excess[::-1])[::-1]
    ends = np.searchsorted(-furthest, -excess, side="right") - 1
    ends[ends - np.arange(len(ends)) < min_words - SHINGLE + 1] = 0
    return np.maximum.accumulate(ends)[at] > at


def _compare(rows: pd.DataFrame, min_words: int, percent: int) -> pd.DataFrame:
    """Align every document of a block with the source."""
    source = rows["source"].iloc[0]
    texts = {i: np.frombuffer(w, np.uint32) for i, w in zip(rows["id"], rows["words"])}
    places = dict(zip(rows["id"], rows["places"]))
    there = _by_key(places.pop(source))
    shingles, out = shingle_hashes(texts[source].astype(np.uint64), SHINGLE), []
    for doc, own in places.items():
        may = may_agree(shingle_hashes(texts[doc].astype(np.uint64), SHINGLE), shingles, np.array([p["at"] for p in own]),
                        min_words, percent)
        own = [p for p, x in zip(own, may.tolist()) if x]
        for a, b, c, d in pair_passages(texts[doc], texts[source], _by_key(own), there, min_words, percent):
            out += (doc, a, b, source, c, d), (source, c, d, doc, a, b)
    return pd.DataFrame(out, columns=[f.split()[0] for f in FOUND.split(", ")])


def _numbers(text: bytes | None) -> np.ndarray:
    """The words of a text as the numbers by which all steps compare them."""
    return word_hashes(space_words(text)).astype(np.uint32)


def _exploded(found: DataFrame) -> DataFrame:
    return found.select("id", F.explode(F.arrays_zip("keys", "at")).alias("w")) \
        .select("id", F.col("w.keys").alias("key"), F.col("w.at").alias("at"))


def _shared(places: DataFrame, known: Column | None = None) -> DataFrame:
    """Places whose key several documents have, with the smallest id of them as the source.

    Keys whose source is ``known`` are left out.
    """
    sources = (places.groupBy("key").agg(F.min("id").alias("source"), F.max("id").alias("last"),
                                         F.count("*").alias("places"), (F.lit(None) if known is None else known).alias("known"))
               .where("source != last and not source <=> known").drop("last", "known"))
    return places.join(sources, "key").select("source", "id", "key", "at", "places")


def shared_passages(docs: DataFrame, min_words: int = 50, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that two documents share.

    One row for each document and passage, with the word range (end exclusive)
    there and in the other document: doc_id, start, end, other_id, other_start,
    other_end. Of many documents with a passage, each is paired with one of them,
    not with all: two that share a passage are a pair, or other pairs lead from one
    to the other (see ``with_classes``). Words stand between ASCII white space
    and are compared with A-Z in lower case. Null, empty and short texts share
    nothing; rows without an id are left out, and repeated rows count once.
    """
    spark = docs.sparkSession
    run = common_run(min_words, percent)
    if run < SHINGLE + 4:
        raise ValueError("passages this short or different may have too few words in a row in common")
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("body")) \
        .where("id is not null")
    fields = T.StructType([T.StructField("keys", T.ArrayType(T.LongType())),
                           T.StructField("at", T.ArrayType(T.IntegerType()))])

    def index(texts):
        found = [keys(_numbers(t).astype(np.uint64), run) for t in texts]
        return [[k.tolist() for k, _ in found], [at.tolist() for _, at in found]]

    path = work_path(spark, "windows")
    extend(docs, "body", fields, lambda: index).select("id", "keys", "at").write.parquet(path)
    places = _shared(_exploded(spark.read.parquet(path)))
    shared_path = work_path(spark, "shared-places")
    places.write.parquet(shared_path)
    places = spark.read.parquet(shared_path)

    path = work_path(spark, "passage-words")
    fields = T.StructType([T.StructField("words", T.BinaryType())])
    extend(docs.join(places.select("id").distinct().hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "body", fields,
           lambda: lambda texts: [[_numbers(t).tobytes() for t in texts]]) \
        .drop("body").write.parquet(path)
    words = spark.read.parquet(path)

    def runs(batches):
        for batch in batches:
            for i, w, found in zip(*(batch.column(c).to_pylist() for c in ("id", "words", "found"))):
                source = {p["at"]: p["source"] for p in found}
                key, at, first = whole_runs(np.frombuffer(w, np.uint32).astype(np.uint64), np.array(list(source)), run,
                                            min_words)
                yield pa.RecordBatch.from_pydict({
                    "id": np.full(len(at), i, np.int64), "key": key, "at": at.astype(np.int32),
                    "known": np.array([source[x] for x in first.tolist()], np.int64)})

    # If only two documents have a key, they are compared under it anyway.
    path = work_path(spark, "whole-runs")
    (words.join(places.where("places > 2").groupBy("id").agg(F.collect_list(F.struct("at", "source")).alias("found")), "id")
     .select("id", "words", "found").mapInArrow(runs, "id long, key long, at int, known long").write.parquet(path))
    # So are a run's documents with its first centre's source, if that holds the whole run.
    context = run_centres(np.empty(0, np.uint64), run)[2]
    places = places.withColumn("size", F.lit(context)) \
        .unionByName(_shared(spark.read.parquet(path), F.min("known")).withColumn("size", F.lit(min_words))).drop("places")
    path = work_path(spark, "passages")
    _compared(places, words, min_words, percent, block_words).write.parquet(path)
    found = spark.read.parquet(path)
    if percent == 100:
        return found
    apart = _apart(spark.read.parquet(shared_path).where("places > 2"), found, words, run, min_words)
    return found.union(_compared(apart, words, min_words, percent, block_words)).distinct()


def _compared(places: DataFrame, words: DataFrame, min_words: int, percent: int, block_words: int) -> DataFrame:
    """Passages that documents share with the source of their places."""
    spark = places.sparkSession
    path = work_path(spark, "passage-pairs")
    (places.groupBy("source", "id").agg(F.collect_list(F.struct("key", "at", "size")).alias("places")).write.parquet(path))
    pairs = spark.read.parquet(path)
    sized = pairs.join(words.select("id", F.octet_length("words").alias("size")), "id")
    blocks = sized.groupBy("source").agg(F.ceil(F.sum("size") / (4 * block_words)).cast("int").alias("blocks"))
    block = F.when(F.col("id") == F.col("source"), F.sequence(F.lit(0), F.col("blocks") - 1)) \
        .otherwise(F.array(F.pmod(F.hash("id"), F.col("blocks"))))
    dealt = pairs.join(blocks, "source").withColumn("block", F.explode(block)).join(words, "id")
    return dealt.groupBy("source", "block").applyInPandas(lambda rows: _compare(rows, min_words, percent), FOUND)


def _joined(places: DataFrame, found: DataFrame) -> DataFrame:
    """``places`` with what their document is joined with there: its class, if a passage holds the place."""
    spans = classes(found).join(found.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "end")).alias("spans")), "id")
    inside = F.exists("spans", lambda s: (s["start"] <= F.col("at")) & (F.col("at") < s["end"]))
    # A place outside all passages of its document is joined with none; its hash is no document's id.
    joined = F.when(inside, F.col("class_id")).otherwise(F.xxhash64("id"))
    return places.join(spans, "id", "left").select(*places.columns, joined.alias("joined"))


def _apart(places: DataFrame, found: DataFrame, words: DataFrame, run: int, min_words: int) -> DataFrame:
    """Places of documents that may share an edited passage though no passages around them join the two.

    The smaller id of a pair is its source.
    """
    spark = places.sparkSession
    context = run_centres(np.empty(0, np.uint64), run)[2]
    path = work_path(spark, "passage-holders")
    _joined(places.select("key", "id", "at", "source"), found).write.parquet(path)
    places = spark.read.parquet(path)
    split = places.groupBy("key").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low != high")
    # Of a text that repeats itself, the first and the last of the overlapping places are enough.
    in_text = Window.partitionBy("key", "id").orderBy("at")
    ends = (F.coalesce(F.col("at") - F.lag("at").over(in_text) >= context, F.lit(True))
            | F.coalesce(F.lead("at").over(in_text) - F.col("at") >= context, F.lit(True)))
    path = work_path(spark, "open-places")
    (places.join(split.select("key"), "key").withColumn("ends", ends).where("ends and id != source")
     .select("key", "id", "at", "joined").write.parquet(path))
    places = spark.read.parquet(path)

    def beside(batches):
        for batch in batches:
            for i, w, held in zip(*(batch.column(c).to_pylist() for c in ("id", "words", "held"))):
                text = np.frombuffer(w, np.uint32).astype(np.uint64)
                for first in range(0, len(held), 2_000):
                    key, at, joined = (np.array([p[c] for p in held[first:first + 2_000]], np.int64)
                                       for c in ("key", "at", "joined"))
                    place, shingle, word = surroundings(text, at, context, min_words + DRIFT)
                    yield pa.RecordBatch.from_pydict({
                        "key": key[place], "shingle": shingle.view(np.int64), "word": word.view(np.int64),
                        "id": np.full(len(place), i, np.int64), "joined": joined[place]})

    near = (places.groupBy("id").agg(F.collect_list(F.struct("key", "at", "joined")).alias("held")).join(words, "id")
            .select("id", "words", "held").mapInArrow(beside, "key long, shingle long, word long, id long, joined long"))
    # Most shingles stand next to the same word everywhere, or in one document: they are left out before pairs are made.
    same = Window.partitionBy("key", "shingle")
    differ = [F.min(c).over(same) != F.max(c).over(same) for c in ("word", "joined")]
    path = work_path(spark, "surroundings")
    (near.select("*", (differ[0] & differ[1]).alias("differ")).where("differ").drop("differ").distinct().write.parquet(path))
    near = spark.read.parquet(path)
    others = near.select("key", "shingle", F.col("id").alias("source"), F.col("word").alias("other_word"), F.col("joined").alias("with"))
    path = work_path(spark, "open-pairs")
    (near.join(others, ["key", "shingle"]).where("source < id and joined != with and word != other_word")
     .select("key", "source", "id").distinct().write.parquet(path))
    pairs = spark.read.parquet(path)
    own = pairs.select("key", "source", F.col("source").alias("id")).distinct()
    return pairs.union(own).join(places.select("key", "id", "at"), ["key", "id"]) \
        .select("source", "id", "key", "at", F.lit(context).alias("size"))


def classes(found: DataFrame) -> DataFrame:
    """(id, class_id): the smallest document that passages lead to from each, directly or over others."""
    return connected_components(found.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b"))) \
        .withColumnRenamed("component", "class_id")


def with_classes(found: DataFrame) -> DataFrame:
    """``found`` with the ``class_id`` of each document."""
    spark = found.sparkSession
    path = work_path(spark, "passages")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    return found.join(classes(found).withColumnRenamed("id", "doc_id"), "doc_id").select(*found.columns, "class_id")
