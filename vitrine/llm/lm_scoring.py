"""How likely a text is, by a small attention model and by word counts.

The model reads subword ids. One causal attention layer predicts the class of
the next id from the ids before it. Frequent ids have a class of their own; the
others share classes, in which ids are as likely as they are in the corpus. A
class has two digits, predicted one after the other, so a place costs twice
``DIGIT`` outputs and not its square. What follows each class alone is counted
over all training documents; the layer adds what earlier ids tell.

The layer is trained in numpy, on windows from every training document. In each
of ``TURNS`` turns all tasks start from the same weights, learn from their own
documents, and the weighted mean of their weights opens the next turn. A text
gives one window in ``TURNS`` at each turn, other ones each time. So after the
last turn the layer has learnt from every place of every text, and no task or
driver holds the corpus's windows.

Long texts are cut into overlapping windows: each id is scored in one window
only, with at least ``OVERLAP`` ids before it where there are any.

The likelihood of a word is that of its ids and of its ending where it does,
averaged with the word's share of the corpus. So texts that differ only in
where words end share the likelihood of their ids.

Word counts alone give a baseline. The most frequent words go to every task, up
to a fixed number and length, and settle most words of a text on the spot. Only
rare words are joined with their counts, so that join has no hot key. The
model's likelihoods take the counts from the same two places.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.bpe import load_tokenizer
from vitrine.llm.texts import chunks, extend, space_words
from vitrine.session import work_path

WIDTH, WINDOW, OVERLAP = 16, 32, 8
DIGIT = 32
CLASSES, OWN_CLASS = DIGIT * DIGIT, DIGIT * DIGIT - 32
# Windows scored at once, few enough for their numbers to stay in a core's cache.
BATCH = 64
# Windows in one step of training.
TRAINED = 96
# Rare words whose ids a task remembers, and new words encoded at once.
CACHE_WORDS, WORDS_A_TEXT = 200_000, 500
# Longer words are never sent to all tasks.
SENT_BYTES = 64
# Turns of training, which share out the windows of a text.
TURNS = 4
# A word's likelihood comes from its count by this share.
COUNTED = 0.3
END = b""


@dataclass(frozen=True)
class AttentionModel:
    """Weights of the layer, each id's class, its natural log share of that class, and how often it ends a word."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    shares: np.ndarray
    endings: np.ndarray

    def score_words(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of each word of adjoining texts, from the numbers of ids of texts and words."""
        log_p, last = self.score(ids, lengths), np.cumsum(sizes) - 1
        ends = np.zeros(len(ids), bool)
        ends[last] = True
        log_p += np.log(np.where(ends, self.endings[ids], 1 - self.endings[ids]))
        so_far = np.append(0, np.cumsum(log_p, dtype=float))
        return so_far[last + 1] - so_far[last + 1 - sizes]

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log probability of each id of texts that stand one after another, each with its end."""
        w, path = self.weights, self.classes[ids]
        # The layer's inputs are sums over class and place, so they are worked out once for each.
        mixed = np.concatenate([w["query"] / math.sqrt(WIDTH), w["key"], w["value"]], axis=1)
        inputs, places = w["embed"] @ mixed, w["place"] @ mixed
        inputs = np.concatenate([inputs, np.ones((CLASSES, 1), np.float32)], axis=1)
        places = np.concatenate([places, np.zeros((WINDOW, 1), np.float32)], axis=1)
        first, size, fresh = windows(lengths)
        end = self.classes[-1]
        before = np.concatenate([[end], path])
        found = np.empty(len(ids), np.float32)
        place = np.arange(WINDOW)
        for at in range(0, len(first), BATCH):
            some = slice(at, at + BATCH)
            spot = np.minimum(first[some, None] + place, len(ids) - 1)
            seen = before[spot]
            # A text starts after an end, whatever text stands before it.
            seen[:, 0] = np.where(fresh[some], end, seen[:, 0])
            x = inputs.take(seen, axis=0)
            x += places
            a = x[..., :WIDTH] @ x[..., WIDTH:2 * WIDTH].transpose(0, 2, 1)
            np.exp(_bounded(a), out=a)
            a *= _SEEN
            own = (place < size[some, None]) & ((place >= OVERLAP) | fresh[some, None])
            # The last value is 1 everywhere and sums up the attention.
            context = (a @ x[..., 2 * WIDTH:])[own]
            last = np.concatenate([np.full((len(seen), 1), end), seen[:, :-1]], axis=1)[own]
            now, spot = seen[own], spot[own]
            following = path[spot]
            high, low = following // DIGIT, following % DIGIT
            h = context[:, :WIDTH]
            h /= context[:, WIDTH:]
            h += w["now"].take(now, axis=0)
            h += w["last"].take(last, axis=0)
            np.tanh(h, out=h)
            high_logits = h @ w["high"]
            high_logits += w["high_pair"].take(now, axis=0)
            h *= w["gate"].take(high, axis=0)
            low_logits = h @ w["low"]
            low_logits += w["low_pair"].take(now * DIGIT + high, axis=0)
            found[spot] = _log_share(high_logits, high) + _log_share(low_logits, low)
        return found + self.shares[ids]


_SEEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows of adjoining texts start, how many ids they hold, and which begin a text."""
    step = WINDOW - OVERLAP
    many = np.maximum(1, -((OVERLAP - lengths) // step))
    text = np.repeat(np.arange(len(lengths)), many)
    no = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    return (np.cumsum(lengths) - lengths)[text] + no * step, np.minimum(WINDOW, lengths[text] - no * step), no == 0


_ONES = np.ones(DIGIT, np.float32)


def _bounded(logits: np.ndarray) -> np.ndarray:
    """The same array, within bounds whose powers neither overflow nor get so small that processors slow down."""
    np.minimum(logits, 60, out=logits)
    return np.maximum(logits, -60, out=logits)


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural log probability of the chosen digit; overwrites the logits."""
    _bounded(logits)
    picked = logits[np.arange(len(logits)), chosen]
    return picked - np.log(np.exp(logits, out=logits) @ _ONES)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(np.maximum(x - x.max(axis=-1, keepdims=True), -30))
    return x / x.sum(axis=-1, keepdims=True)


def _add_up(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that belong to each of ``size`` places."""
    order = np.argsort(at, kind="stable")
    places, starts = np.unique(at[order], return_index=True)
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[places] = np.add.reduceat(rows[order], starts)
    return out


def gradients(w: dict[str, np.ndarray], path: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log probability of windows of WINDOW + 2 classes, and its gradients."""
    last, seen, following = path[:, :-2], path[:, 1:-1], path[:, 2:].ravel()
    flat = lambda a: a.reshape(-1, a.shape[-1])
    x = w["embed"][seen] + w["place"]
    q, k, v = x @ w["query"] / math.sqrt(WIDTH), x @ w["key"], x @ w["value"]
    attention = _softmax(np.where(_SEEN > 0, q @ k.transpose(0, 2, 1), np.float32(-1e9)))
    h = flat(np.tanh(attention @ v + w["now"][seen] + w["last"][last]))
    high, low = np.divmod(following, DIGIT)
    now, all_rows = seen.ravel(), np.arange(len(h))
    gate = w["gate"][high]
    d_high = _softmax(h @ w["high"] + w["high_pair"][now])
    d_low = _softmax((h * gate) @ w["low"] + w["low_pair"][now * DIGIT + high])
    loss = -np.log(d_high[all_rows, high] * d_low[all_rows, low] + 1e-30).mean()
    d_high[all_rows, high] -= 1
    d_low[all_rows, low] -= 1
    d_high /= len(h)
    d_low /= len(h)
    d_gated = d_low @ w["low"].T
    dz = (d_high @ w["high"].T + d_gated * gate) * (1 - h * h)
    g = {"high": h.T @ d_high, "low": (h * gate).T @ d_low, "gate": _add_up(d_gated * h, high, DIGIT),
         "now": _add_up(dz, now, CLASSES), "last": _add_up(dz, last.ravel(), CLASSES)}
    dz = dz.reshape(x.shape)
    d_attention = dz @ v.transpose(0, 2, 1)
    d_scores = attention * (d_attention - (d_attention * attention).sum(axis=-1, keepdims=True))
    dq, dk, dv = d_scores @ k / math.sqrt(WIDTH), d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ dz
    g |= {n: flat(x).T @ flat(d) for n, d in (("query", dq), ("key", dk), ("value", dv))}
    dx = dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
    return loss, g | {"place": dx.sum(axis=0), "embed": _add_up(flat(dx), now, CLASSES)}


def after_each(pairs: np.ndarray) -> dict[str, np.ndarray]:
    """Log shares of the next class's digits after every class, from counts of neighbours."""
    alone = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * CLASSES)
    # The more kinds of classes have followed one, the likelier is yet another.
    kinds = (pairs > 0).sum(axis=1, keepdims=True) + 1
    given = (pairs + kinds * alone) / (pairs.sum(axis=1, keepdims=True) + kinds)
    given = given.reshape(CLASSES, DIGIT, DIGIT)
    high = given.sum(axis=2)
    return {"high_pair": np.log(high).astype(np.float32),
            "low_pair": np.log(given / high[:, :, None]).astype(np.float32).reshape(-1, DIGIT)}


def first_weights(pairs: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """The layer before any training, with what follows each class by its counts."""
    rng = np.random.default_rng(seed)
    shapes = {"embed": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "now": (CLASSES, WIDTH), "last": (CLASSES, WIDTH),
              "gate": (DIGIT, WIDTH)} | {n: (WIDTH, WIDTH) for n in ("query", "key", "value")}
    w = {n: (rng.normal(size=s) * 0.2).astype(np.float32) for n, s in shapes.items()}
    w["gate"] += 1
    # Until it has learnt anything, the layer adds nothing to the counts.
    return w | {n: np.zeros((WIDTH, DIGIT), np.float32) for n in ("high", "low")} | after_each(pairs)


def learnt(w: dict[str, np.ndarray]) -> list[str]:
    """Names of the weights that training changes."""
    return [n for n in w if n not in ("high_pair", "low_pair")]


class Learner:
    """Improves a copy of the weights by Adam, one batch of windows after another."""

    def __init__(self, w: dict[str, np.ndarray], rate: float):
        self.w, self.rate, self.steps, self.windows = {n: x.copy() for n, x in w.items()}, rate, 0, 0
        self.m, self.v = ({n: np.zeros_like(w[n]) for n in learnt(w)} for _ in range(2))

    def step(self, some: np.ndarray) -> None:
        self.steps, self.windows = self.steps + 1, self.windows + len(some)
        m, v, t = self.m, self.v, self.steps
        for n, g in gradients(self.w, some)[1].items():
            m[n] += 0.1 * (g - m[n])
            v[n] += 0.01 * (g * g - v[n])
            self.w[n] -= (self.rate * (m[n] / (1 - 0.9 ** t))
                          / (np.sqrt(v[n] / (1 - 0.99 ** t)) + 1e-7)).astype(np.float32)


def training_windows(path: np.ndarray, lengths: np.ndarray, turn: int) -> np.ndarray:
    """Windows of WINDOW + 2 classes from adjoining texts: one in TURNS of each text, and at least one.

    All turns together take every window. A short text's window goes on into the next text.
    """
    many = -(-lengths // WINDOW)
    start = (np.arange(len(lengths)) + turn) % np.minimum(many, TURNS)
    chosen = -((start - many) // TURNS)
    text = np.repeat(np.arange(len(lengths)), chosen)
    no = start[text] + TURNS * (np.arange(len(text)) - np.repeat(np.cumsum(chosen) - chosen, chosen))
    at = (np.cumsum(lengths) - lengths)[text] + no * WINDOW
    found = path.take(at[:, None] + np.arange(-2, WINDOW), mode="wrap")
    # Every text starts after an end, as in scoring.
    found[no == 0, :2] = path[-1]
    return found


class WordTable:
    """Numbers words as they come and holds their ids, one word after another.

    ``frequent`` words, from ``contents`` of another table, are never forgotten.
    """

    def __init__(self, definition: str, frequent: tuple | None = None):
        self.tokenizer = load_tokenizer(definition)
        # Words that the tokenizer leaves out and the end of a text have ids of their own.
        self.blank = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.end = self.blank + 1
        self.frequent = frequent or ([END], np.array([self.end]), np.array([0, 1]), np.zeros(1))
        self.forget()

    def forget(self) -> None:
        words, self.ids, self.starts, self.counted = self.frequent
        self.number = dict(zip(words, range(len(words))))

    def contents(self) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """The words, their ids, where each word's ids start, and the words' counts."""
        return list(self.number), self.ids, self.starts, self.counted

    def numbers(self, words: list[bytes]) -> np.ndarray:
        if len(self.number) > len(self.frequent[0]) + CACHE_WORDS:
            self.forget()
        new = list(set(words).difference(self.number))
        if new:
            ids, sizes = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.counted = np.concatenate([self.counted, np.zeros(len(new))])
        return np.fromiter(map(self.number.__getitem__, words), np.intp, len(words))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and how many each has; words are told apart by offsets in one text."""
        shown = [w.decode() for w in words]
        groups = [shown[k:k + WORDS_A_TEXT] for k in range(0, len(shown), WORDS_A_TEXT)]
        ids, sizes = [], []
        for group, e in zip(groups, self.tokenizer.encode_batch(list(map(" ".join, groups)), add_special_tokens=False)):
            ends = np.cumsum(np.fromiter(map(len, group), np.intp, len(group)) + 1)
            ids.append(np.array(e.ids, np.intp))
            sizes.append(np.diff(np.searchsorted(np.array([a for a, _ in e.offsets], np.intp), ends), prepend=0))
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        none = np.flatnonzero(sizes == 0)
        ids = np.insert(ids, np.cumsum(sizes)[none], self.blank)
        sizes[none] = 1
        return ids, sizes

    def spell(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words, and how many each word has."""
        first = self.starts[numbers]
        many = self.starts[numbers + 1] - first
        return self.ids[np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)], many


def text_words(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts, each text with its end, and how many each text has."""
    split = [[*space_words(t), END] for t in texts]
    return list(chain.from_iterable(split)), np.array([len(s) for s in split])


def _bodies(batches):
    """Texts of a batch, in slices that bound the memory of one call."""
    for batch in batches:
        for _, texts in chunks(batch, "body"):
            yield texts


def class_ids(counts: DataFrame, sent, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id's class, its natural log share of it and how often it ends a word, from ``counts(word, n)``."""
    def count(batches):
        table, n, ends = WordTable(sent.value), np.zeros(size), np.zeros(size)
        for batch in batches:
            ids, many = table.spell(table.numbers(batch.column("word").to_pylist()))
            times = batch.column("n").to_numpy()
            n += np.bincount(ids, np.repeat(times, many), size)
            ends += np.bincount(ids[np.cumsum(many) - 1], times, size)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"id": some, "n": n[some].astype(np.int64), "ends": ends[some].astype(np.int64)})

    n, ends = np.zeros(size), np.zeros(size)
    for r in (counts.mapInArrow(count, "id long, n long, ends long").groupBy("id")
              .agg(F.sum("n").alias("n"), F.sum("ends").alias("ends")).collect()):
        n[r["id"]], ends[r["id"]] = r["n"], r["ends"]
    # The end and the most frequent ids have their own class, the rest is dealt out by rank.
    order = np.argsort(-n, kind="stable")
    order = np.concatenate([[size - 1], order[order != size - 1]])
    rank = np.empty(size, np.intp)
    rank[order] = np.arange(size)
    shared = OWN_CLASS + (np.log2(np.maximum(rank - OWN_CLASS, 0) + 1) * 2).astype(np.intp)
    classes = np.where(rank < OWN_CLASS, rank, np.minimum(shared, CLASSES - 1))
    endings = (ends + 0.5) / (n + 1)
    # A left-out word and the end of a text are whole words.
    endings[-2:] = 1
    return classes, np.log((n + 0.5) / np.bincount(classes, n + 0.5, CLASSES)[classes]), endings


def fit_model(spelled: DataFrame, counts: DataFrame, definition: str, rate: float = 0.03) -> AttentionModel:
    """Count neighbours in all of ``spelled(ids)`` and train on windows of all its texts.

    ``counts(word, n)`` are the texts' words.
    """
    spark = spelled.sparkSession
    classes, shares, endings = class_ids(counts, spark.sparkContext.broadcast(definition), WordTable(definition).end + 1)
    dealt = spark.sparkContext.broadcast(classes)

    def count(batches):
        n = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, ids in chunks(batch, "ids"):
                path = dealt.value[_joined(ids, "<u4")]
                # Every text ends with an end, which also stands before the next one.
                n += np.bincount(np.append(path[-1:], path[:-1]) * CLASSES + path, minlength=len(n))
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"pair": some, "n": n[some]})

    pairs = np.zeros(CLASSES * CLASSES)
    found = (spelled.select("ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .toPandas())
    pairs[found["pair"].to_numpy(np.intp)] = found["n"]
    w = first_weights(pairs.reshape(CLASSES, CLASSES))
    for turn in range(TURNS):
        w |= train_turn(spelled, dealt, w, turn, rate * (1 - turn / TURNS))
    return AttentionModel(w, classes, shares, endings)


def train_turn(spelled: DataFrame, dealt, w: dict[str, np.ndarray], turn: int, rate: float) -> dict[str, np.ndarray]:
    """Mean of the weights that the tasks reach from ``w`` on their own texts, by their numbers of windows."""
    sent, names = spelled.sparkSession.sparkContext.broadcast(w), learnt(w)

    def learn(batches):
        learner, rng = Learner(sent.value, rate), np.random.default_rng(turn)
        for batch in batches:
            for _, ids in chunks(batch, "ids"):
                some = training_windows(dealt.value[_joined(ids, "<u4")], np.array([len(x) // 4 for x in ids]), turn)
                for part in np.array_split(rng.permutation(some), -(-len(some) // TRAINED)):
                    learner.step(part)
        if learner.windows:
            flat = np.concatenate([learner.w[n].ravel() for n in names]).astype(float) * learner.windows
            yield pa.RecordBatch.from_pydict({"n": [learner.windows], "weights": [flat.tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [rows["n"].sum()], "weights": [sum(map(np.frombuffer, rows["weights"])).tobytes()]})

    # Tasks are added up in groups, so that neither one task nor the driver gets the weights of all.
    groups = (spelled.select("ids").mapInArrow(learn, "n long, weights binary")
              .groupBy(F.pmod(F.spark_partition_id(), F.lit(32)).alias("part")).applyInPandas(add, "n long, weights binary")
              .toPandas())
    sent.unpersist()
    if groups.empty:
        return {}
    mean = sum(map(np.frombuffer, groups["weights"])) / groups["n"].sum()
    ends = np.cumsum([w[n].size for n in names])
    return {n: x.reshape(w[n].shape).astype(np.float32) for n, x in zip(names, np.split(mean, ends[:-1]))}


def _joined(parts: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all of ``docs(body)``; the empty word stands for the end of a text."""
    def count(batches):
        seen: Counter = Counter()
        for texts in _bodies(batches):
            seen.update(text_words(texts)[0])
            if len(seen) > 500_000:
                yield _counted(seen)
                seen = Counter()
        yield _counted(seen)

    return docs.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())},
                                      pa.schema({"word": pa.binary(), "n": pa.int64()}))


def word_shares(spelled: np.ndarray, counted: np.ndarray, total: int) -> np.ndarray:
    """Natural log probability of words from that of their ids and their counts, which are above 0."""
    return np.logaddexp(spelled + math.log(1 - COUNTED), np.log(counted * (COUNTED / max(1, total))))


def frequent_counts(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words of ``counts(word, n)``: at most ``most``, and all that are as frequent as the last.

    Only the number of words of each frequency is sorted, not the words.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    kept = sizes["n"][sizes["words"].cumsum() <= most]
    return counts.where(F.col("n") >= int(kept.min())) if len(kept) else counts.limit(0)


def spell_texts(docs: DataFrame, counts: DataFrame, definition: str, frequent_words: int) -> DataFrame:
    """The ids of all texts of ``docs(id, body, learns)``, stored so that each is spelled once.

    ``sizes`` and ``counted`` hold every word's number of ids and its count (0 if
    not frequent), ``rare`` the words that aren't frequent, and ``frequent`` the
    sum over the others of log10(count + 0.5).
    """
    spark = docs.sparkSession
    top = frequent_counts(counts.where(F.octet_length("word") <= SENT_BYTES), frequent_words).toPandas()
    frequent = WordTable(definition)
    numbers = frequent.numbers(list(map(bytes, top["word"])))
    frequent.counted[numbers] = top["n"]
    sent = spark.sparkContext.broadcast((definition, frequent.contents()))

    def prepare():
        table = WordTable(*sent.value)

        def some(texts):
            words, many = text_words(texts)
            numbers = table.numbers(words)
            ids, sizes = table.spell(numbers)
            counted, starts = table.counted[numbers], np.cumsum(many) - many
            rare = np.flatnonzero(counted == 0)
            cut = lambda a, ends: [a[i:j] for i, j in zip([0, *ends], ends)]
            word_ends = np.cumsum(many).tolist()
            packed = lambda a, kind, ends: [x.tobytes() for x in cut(a.astype(kind), ends)]
            return [many.tolist(), np.add.reduceat(np.where(counted > 0, np.log10(counted + 0.5), 0), starts).tolist(),
                    [[words[i] for i in x] for x in cut(rare, np.searchsorted(rare, word_ends).tolist())],
                    packed(ids, "<u4", np.cumsum(np.add.reduceat(sizes, starts)).tolist()),
                    packed(sizes, "<u4", word_ends), packed(counted, "<f4", word_ends)]

        def work(texts):
            # Fewer texts at once keep the lists of their words small.
            made = [some(texts[at:at + 200]) for at in range(0, len(texts), 200)]
            return [list(chain.from_iterable(column)) for column in zip(*made)]
        return work

    fields = T.StructType([
        T.StructField("n_tokens", T.LongType()), T.StructField("frequent", T.DoubleType()),
        T.StructField("rare", T.ArrayType(T.BinaryType())),
        *[T.StructField(n, T.BinaryType()) for n in ("ids", "sizes", "counted")]])
    path = work_path(spark, "spelled-texts")
    (extend(docs, "body", fields, prepare).drop("body").withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    return spark.read.parquet(path)


def score_texts(docs: DataFrame, learns: Column, definition: str, doc_id: str = "doc_id", text: str = "text",
                frequent_words: int = 200_000) -> DataFrame:
    """Each text's log10 probability by the model and by smoothed word counts.

    Learns from the rows where ``learns`` holds. Returns id, n_tokens (words and
    the end), n_known (those seen in training), train_tokens, base_score and
    score. Words stand between ASCII white space, with A-Z in lower case; null
    and empty texts are just an end. Rows with equal id are told apart.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("body"), learns.alias("learns"))
    path = work_path(spark, "word-counts")
    count_words(docs.where("learns").select("body")).write.parquet(path)
    counts = spark.read.parquet(path)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    spelled = spell_texts(docs, counts, definition, frequent_words)
    # Broadcasts hold plain data, since workers may lack the package.
    model = spark.sparkContext.broadcast(vars(fit_model(spelled.where("learns"), counts, definition)))

    def score(batches):
        lm = AttentionModel(**model.value)
        for batch in batches:
            for part, ids in chunks(batch, "ids"):
                sizes = part.column("sizes").to_pylist()
                many = np.array([len(x) // 4 for x in sizes])
                words = lm.score_words(_joined(ids, "<u4"), np.array([len(x) // 4 for x in ids]),
                                       _joined(sizes, "<u4").astype(np.intp))
                counted = _joined(part.column("counted").to_pylist(), "<f4")
                often, starts = counted > 0, np.cumsum(many) - many
                rare_ends = np.append(0, np.cumsum(np.add.reduceat(~often, starts, dtype=np.int32)))
                rare = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(words[~often], pa.float64()))
                words[often] = word_shares(words[often], counted[often], total)
                scores = np.add.reduceat(np.where(often, words, 0), starts)
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(scores, pa.float64()), rare],
                                                 names=[*kept, "often_score", "spelled"])

    kept = ["row", "id", "n_tokens", "frequent", "rare"]
    schema = T.StructType([*spelled.select(kept).schema.fields, T.StructField("often_score", T.DoubleType()),
                           T.StructField("spelled", T.ArrayType(T.DoubleType()))])
    path = work_path(spark, "scored-texts")
    (spelled.select(*kept, "ids", "sizes", "counted").mapInArrow(score, schema)
     .write.option("compression", "zstd").parquet(path))
    scored = spark.read.parquet(path)
    n = F.coalesce("n", F.lit(0))
    share = F.log(F.exp("spelled") * (1 - COUNTED) + n * (COUNTED / max(1, total)))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("w"))
            .select("row", F.col("w.rare").alias("word"), F.col("w.spelled").alias("spelled"))
            .join(counts.hint("merge"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(n + 0.5)).alias("rare_sum"), F.count_if(F.col("n").isNull()).alias("unknown"),
                                # Unseen words may be too unlikely for a number that isn't a logarithm.
                                F.sum(F.when(F.col("n").isNull(), F.col("spelled") + math.log(1 - COUNTED))
                                      .otherwise(share)).alias("rare_score")))
    whole = math.log10(total + 0.5 * (distinct + 1))
    return scored.drop("rare", "spelled").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * whole).alias("base_score"),
        ((F.col("often_score") + F.coalesce("rare_score", F.lit(0.0))) / math.log(10)).alias("score"))
