"""Byte-pair encoding of whole texts, and decoding.

A BPE tokenizer treats words apart from each other, so a text is cut at white
space, each distinct word is encoded once and remembered, and a text's token
ids are its words' ids one after another. That is exact, and fast because most
words of a corpus are common.

Text without white space can't be cut like that, and one such run may be very
long. Its halves are encoded in parallel, as separate rows, and then joined.
The tokens next to a join may be wrong, so a window around it is encoded again
and grows until, on either side, its outer half gives exactly the tokens that
were there before. If that never happens, the window ends up as both halves.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import LOWER_AZ, extend, spare_prefix

# Words that a task remembers, and new words encoded at once.
CACHE_WORDS, WORDS_A_TEXT = 300_000, 500
ENCODED = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


def load_tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


class WordEncoder:
    """Encodes texts word by word and remembers the words."""

    def __init__(self, tokenizer, remembered: int = CACHE_WORDS):
        self.remembered = remembered
        setup = json.loads(tokenizer.to_str())
        if setup["decoder"]:
            raise ValueError("only tokenizers that decode to tokens between spaces can be decoded word by word")
        self.tokenizer = tokenizer
        self.lowers = "Lowercase" in str(setup["normalizer"])
        self.special = [t["content"].lower().encode() for t in setup["added_tokens"]]
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.shown = [b" " + (tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        self.known: dict[bytes, tuple[bytes, bytes]] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encode new words, many in one text, and tell them apart by their offsets."""
        groups = [words[k:k + WORDS_A_TEXT] for k in range(0, len(words), WORDS_A_TEXT)]
        encoded = self.tokenizer.encode_batch([b" ".join(g).decode() for g in groups], add_special_tokens=False)
        for group, e in zip(groups, encoded, strict=True):
            ends = np.cumsum([len(w.decode()) + 1 for w in group])
            cuts = [0, *np.searchsorted([a for a, _ in e.offsets], ends).tolist()]
            ids = e.ids
            packed = pack(ids)
            for word, a, b in zip(group, cuts, cuts[1:]):
                self.known[word] = (packed[4 * a:4 * b], b"".join([self.shown[i] for i in ids[a:b]]))

    def words(self, text: bytes | None) -> list[bytes]:
        if text and self.lowers:
            # Fewer distinct words; but special tokens count as written.
            lowered = text.translate(LOWER_AZ)
            if not any(t in lowered for t in self.special):
                text = lowered
        return text.split() if text else []

    def encode(self, texts: list[bytes | None]) -> tuple[list[bytes], list[bytes]]:
        """Packed token ids and decoded text of each text."""
        split = [self.words(t) for t in texts]
        if len(self.known) > self.remembered:
            # Common words came first, so the later half is the rarer one.
            self.known = dict(islice(self.known.items(), self.remembered // 2))
        self.learn(list(set().union(*split).difference(self.known)))
        ids, decoded = [], []
        for words in split:
            found = list(map(self.known.__getitem__, words))
            ids.append(b"".join([f[0] for f in found]))
            decoded.append(b"".join([f[1] for f in found])[1:])
        return ids, decoded


@dataclass
class Part:
    """A stretch of text with its token ids and where each token starts and ends."""

    text: str
    ids: list[int]
    spans: list[tuple[int, int]]


def encode_part(tokenizer, text: str) -> Part:
    e = tokenizer.encode(text, add_special_tokens=False)
    return Part(text, e.ids, e.offsets)


def join_parts(tokenizer, left: Part, right: Part, window: int = 64) -> Part:
    """The encoding of both texts together."""
    cut = len(left.text)
    text = left.text + right.text
    shifted = [(a + cut, b + cut) for a, b in right.spans]
    while True:
        # The window starts and ends where tokens do, on whole characters.
        i = max((k for k in range(_first_from(left.spans, cut - window) + 1)
                 if k == 0 or k < len(left.spans) and left.spans[k][0] >= left.spans[k - 1][1]), default=0)
        j = _first_from(right.spans, window)
        while 0 < j < len(right.spans) and right.spans[j][0] < right.spans[j - 1][1]:
            j += 1
        start = left.spans[i][0] if i else 0
        end = shifted[j - 1][1] if 0 < j < len(right.spans) else len(text)
        j = j if end < len(text) else len(right.spans)
        middle = encode_part(tokenizer, text[start:end])
        spans = [(a + start, b + start) for a, b in middle.spans]
        before = [(t, s) for t, s in zip(left.ids[i:], left.spans[i:]) if s[1] <= (start + cut) // 2]
        after = [(t, s) for t, s in zip(right.ids[:j], shifted[:j]) if s[0] >= (cut + end + 1) // 2]
        made = list(zip(middle.ids, spans))
        if ((start == 0 or before and made[:len(before)] == before)
                and (end == len(text) or after and made[-len(after):] == after)):
            return Part(text, left.ids[:i] + middle.ids + right.ids[j:], left.spans[:i] + spans + shifted[j:])
        window *= 2


def _first_from(spans: list[tuple[int, int]], at: int) -> int:
    """Index of the first token that starts at ``at`` or later."""
    lo, hi = 0, len(spans)
    while lo < hi:
        mid = (lo + hi) // 2
        lo, hi = (mid + 1, hi) if spans[mid][0] < at else (lo, mid)
    return lo


def join_all(tokenizer, parts: list[Part]) -> Part:
    """Neighbours are joined pair by pair until one part is left."""
    while len(parts) > 1:
        parts = [join_parts(tokenizer, *parts[k:k + 2]) if k + 1 < len(parts) else parts[k]
                 for k in range(0, len(parts), 2)]
    return parts[0]


def encode_texts(docs: DataFrame, definition: str, text: str = "text", unsplit_chars: int = 1 << 16,
                 remembered: int = CACHE_WORDS) -> DataFrame:
    """``docs`` with each text's token ids and the text decoded from them.

    ``definition`` is the tokenizer's JSON. Adds ``token_ids`` (little-endian
    unsigned 32-bit integers, no special tokens added) and ``decoded``; input
    columns of these names are replaced. Null and empty texts have no tokens.
    Texts with a run of more than ``unsplit_chars`` characters without white
    space are encoded in halves. A task remembers ``remembered`` words; fewer
    take less memory and more time.
    """
    spark = docs.sparkSession
    docs = docs.drop(*ENCODED.names)
    sent = spark.sparkContext.broadcast(definition)

    def prepare():
        return WordEncoder(load_tokenizer(sent.value), remembered).encode

    # Most texts are shorter than that as a whole and are not searched.
    body = F.col(f"`{text}`")
    long_run = F.when(F.length(body) > unsplit_chars,
                      F.exists(F.split(body, r"[ \t\n\x0B\f\r]+"), lambda w: F.length(w) > unsplit_chars))
    unsplit = F.coalesce(long_run, F.lit(False))
    return (extend(docs.where(~unsplit), text, _bytes(ENCODED), prepare)
            .withColumn("decoded", F.col("decoded").cast("string"))
            .unionByName(_encode_unsplit(docs.where(unsplit), sent, text, unsplit_chars)))


def _bytes(columns: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.BinaryType()) for f in columns])


def _encode_unsplit(docs: DataFrame, sent, text: str, size: int) -> DataFrame:
    """Pieces of ``size`` characters are encoded anywhere, then joined by text."""
    body = F.col(f"`{text}`")
    key = spare_prefix(docs) + "key"
    keyed = docs.withColumn(key, F.sha2(body, 256))
    starts = F.sequence(F.lit(0), F.floor((F.length(body) - 1) / size).cast("int"))
    pieces = (keyed.dropDuplicates([key]).select(F.col(key).alias("_key"), F.explode(starts).alias("no"), body.alias("piece"))
              .select("_key", "no", F.substring("piece", F.col("no") * size + 1, F.lit(size)).alias("piece"))
              .repartition(F.col("_key"), F.col("no")))

    def encode(batches):
        tokenizer = load_tokenizer(sent.value)
        for batch in batches:
            made = [encode_part(tokenizer, t) for t in batch["piece"]]
            yield batch.assign(ids=[pack(p.ids) for p in made],
                               spans=[np.asarray(p.spans, "<i4").tobytes() for p in made])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        tokenizer = load_tokenizer(sent.value)
        parts = [Part(r.piece, np.frombuffer(r.ids, "<u4").tolist(),
                      list(map(tuple, np.frombuffer(r.spans, "<i4").reshape(-1, 2).tolist())))
                 for r in rows.sort_values("no").itertuples()]
        ids = join_all(tokenizer, parts).ids
        return pd.DataFrame({"_key": [rows["_key"].iloc[0]], "token_ids": [pack(ids)],
                             "decoded": [tokenizer.decode(ids, skip_special_tokens=False)]})

    encoded = pieces.mapInPandas(encode, "_key string, no int, piece string, ids binary, spans binary")
    joined = encoded.groupBy("_key").applyInPandas(join, "_key string, token_ids binary, decoded string")
    return keyed.join(joined.withColumnRenamed("_key", key), key).drop(key)
