"""Running Python code over whole texts in Arrow batches.

``extend`` keeps every column of a DataFrame and adds columns computed from
its text, so no join is needed to bring results back to their rows. Texts
arrive as UTF-8 bytes, which Python splits, maps and hashes in C.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text handed to one call; a single longer text still comes whole.
CHUNK_BYTES = 4 << 20

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
LOWER_AZ = bytes.maketrans(_UPPER, _LOWER)


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of a batch with about CHUNK_BYTES of text each, and their texts."""
    if batch.num_rows == 0:
        return
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
    sizes = np.asarray(pc.binary_length(column).fill_null(0)) + 64
    # A slice ends where the running size enters the next multiple of CHUNK_BYTES.
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, append=np.inf)) + 1
    for start, end in zip([0, *ends.tolist()], ends.tolist()):
        yield batch.slice(start, end - start), column.slice(start, end - start).to_pylist()


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their task and would keep it while other stages run.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def spare_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` starts with, for names of helper columns."""
    mark = "_"
    while any(c.startswith(mark) for c in df.columns):
        mark += "_"
    return mark


def extend(df: DataFrame, text: str, columns: T.StructType,
           prepare: Callable[[], Callable[[list[bytes | None]], list]]) -> DataFrame:
    """``df`` with ``columns`` added; an existing column of such a name is replaced.

    ``prepare`` runs once per task and returns the function that turns a list
    of texts (None for null) into one list or Arrow array per new column.
    """
    new = {f.name.lower() for f in columns}
    if text.lower() in new:
        raise ValueError("the text column can't be replaced while it is read")
    df = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in new])
    schema = T.StructType([*df.schema.fields, *columns.fields])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        work, types = prepare(), [f.type for f in to_arrow_schema(columns)]
        for batch in batches:
            for part, texts in chunks(batch, text):
                made = [x if isinstance(x, pa.Array) else pa.array(x, t)
                        for x, t in zip(work(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made],
                                                 names=[*part.schema.names, *columns.names])
        work = batch = part = texts = made = None
        release_memory()

    return df.mapInArrow(run, schema)


def space_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between spaces, tabs and line ends."""
    return text.translate(LOWER_AZ).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words count as one run."""
    n = len(hashes)
    if n == 0:
        return hashes
    size = min(size, n)
    out = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        out *= _MIX
        out += hashes[i:n - size + 1 + i]
    return mix(out + np.uint64(size))
