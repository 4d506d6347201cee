"""Finding benchmark passages in documents.

A benchmark item is cut into windows of consecutive words, and all windows are
looked for at once with the Wu-Manber search over words. A table of shifts,
keyed by the last two words under the search position, tells how far the
position can jump when no window can end there. Where the shift is zero, the
windows ending in those two words are the candidates, and comparing their words
confirms an occurrence. Text that shares nothing with the benchmark is read in
jumps of nearly a window's length.

Benchmarks are small next to a corpus, but their size is still checked: items
are packed into tables of at most ``table_chars`` characters, and documents
stream through one search per table.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import LOWER_AZ, extend, spare_prefix

# ASCII digits, letters and everything outside ASCII make words.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).translate(LOWER_AZ)

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class WindowSearch:
    """Wu-Manber search for windows of one length."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        # By last words and first word: the item and where the window starts in its words.
        self.buckets: dict[tuple, list[tuple[int, list[bytes], int]]] = {}

    def add(self, item: int, words: list[bytes], at: int) -> None:
        for end in range(at + self.block, at + self.length + 1):
            block = tuple(words[end - self.block:end])
            self.shift[block] = min(self.shift.get(block, self.jump), at + self.length - end)
        self.buckets.setdefault((*block, words[at]), []).append((item, words, at))

    def find(self, words: list[bytes]) -> Iterable[tuple[int, int]]:
        """(item, start) of every occurrence."""
        size, length, jump, shift = self.block, self.length, self.jump, self.shift
        end, n = length, len(words)
        while end <= n:
            block = tuple(words[end - size:end])
            step = shift.get(block, jump)
            if step:
                end += step
                continue
            start = end - length
            candidates = self.buckets.get((*block, words[start]))
            if candidates:
                here = words[start:end]
                for item, source, at in candidates:
                    if source[at:at + length] == here:
                        yield item, start
            end += 1


def build_searches(items: list[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One search per window length; items shorter than a window are one window."""
    found: dict[int, WindowSearch] = {}
    same_word: dict[bytes, bytes] = {}
    for i, (_, text) in enumerate(items):
        words = [same_word.setdefault(w, w) for w in plain_words((text or "").encode())]
        seen = set()
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            once = tuple(words[at:at + length])
            if once not in seen:
                seen.add(once)
                found.setdefault(length, WindowSearch(length)).add(i, words, at)
    return list(found.values())


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def _tables(benchmark: DataFrame, item_id: str, text: str, table_chars: int):
    """The items in groups whose text is small enough to send to every task."""
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("i"), F.col(f"`{text}`").alias("t")).distinct()
    chars = items.agg(F.sum(F.length("t"))).first()[0] or 0
    n = math.ceil(2 * chars / table_chars) if chars > table_chars else 1
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == k).collect()]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                        text: str = "text", item_id: str = "item_id", item_text: str = "text",
                        table_chars: int = 4 << 20) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``hit_spans`` (word ranges covered by occurring windows,
    end exclusive, merged) and ``item_ids`` (the items they come from, as
    strings in order); input columns of these names are replaced. Null and
    empty texts have no words; items without words never match, and an item
    without an id is searched for but not listed. Every character in a table
    takes about 41 bytes in each Python worker.
    """
    spark = docs.sparkSession
    out = docs.drop("n_words", "hit_spans", "item_ids")
    mark = spare_prefix(docs)
    columns = [T.StructField(mark + "words", T.LongType()), T.StructField(mark + "spans", SPANS),
               T.StructField(mark + "items", T.ArrayType(T.StringType()))]
    spans, found = [], []
    for k, items in enumerate(_tables(benchmark, item_id, item_text, table_chars)):
        sent = spark.sparkContext.broadcast(items)

        def prepare(sent=sent):
            items = sent.value
            searches = build_searches(items, window)

            def work(texts):
                counts, hits, ids = [], [], []
                for t in texts:
                    words = plain_words(t)
                    by_length = [(s.length, s.find(words)) for s in searches]
                    got = defaultdict(set)
                    for length, matches in by_length:
                        for i, start in matches:
                            got[(start, start + length)].add(items[i][0])
                    counts.append(len(words))
                    hits.append([{"start": a, "end": b} for a, b in merge_spans(got)])
                    ids.append(sorted(set().union(*got.values()) - {None}))
                return counts, hits, ids
            return work

        out = extend(out, text, T.StructType([T.StructField(f"{c.name}{k}", c.dataType) for c in columns]),
                     prepare)
        spans.append(f"{mark}spans{k}")
        found.append(f"{mark}items{k}")
    keep = [f"`{c}`" for c in docs.columns if c.lower() not in ("n_words", "hit_spans", "item_ids")]
    return out.select(*keep, F.col(mark + "words0").alias("n_words"), _merged(spans).alias("hit_spans"),
                      F.array_sort(F.array_distinct(F.concat(*found))).alias("item_ids"))


def _merged(columns: list[str]) -> Column:
    """Spans of several searches as one sorted list without overlaps."""
    if len(columns) == 1:
        return F.col(columns[0])
    empty = F.array().cast(SPANS)

    def add(done, x):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (x["start"] <= last["end"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(F.concat(*columns)), empty, add)


def hit_words(spans: Column) -> Column:
    """How many words the spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(n_words: Column, n_hit: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies in benchmark passages."""
    return (n_hit > 0) & (n_hit * share >= n_words)
