"""Exactly-once micro-batch tables for Structured Streaming.

Each micro-batch is reduced by a transform and written to its own folder,
``<table>/batch=<id>``, replacing whatever an interrupted earlier attempt of
the same batch left there. Spark's checkpoint records which batch ids are
committed, so after a restart a batch is either replayed into the same
folder or skipped: no row is lost or written twice.

Readers merge the batch folders with a mergeable aggregate (``max`` of a
struct for upserts, ``sum`` for counts), which makes the stored table an
upsert-by-key table merged on read.

``compact`` folds everything stored so far into one base version,
``<table>.compacted/through=<last batch id>``; readers then take the newest
base plus only the batches after it, so reads stay proportional to the data,
not to the number of micro-batches. Older folders are left in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.sources.fs import list_names


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id}"


def write_batches(stream: DataFrame, table: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame],
                  available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a query that writes ``transform(batch)`` for every micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(batch_path(table, batch_id))

    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def compacted_path(table: str) -> str:
    return f"{table.rstrip('/')}.compacted"


def _ids(spark: SparkSession, path: str, key: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in list_names(spark, path) if n.startswith(key + "="))


def _finished(spark: SparkSession, table: str) -> list[int]:
    """Last batches of the bases that were written to their end."""
    base = compacted_path(table)
    return [i for i in _ids(spark, base, "through") if "_SUCCESS" in list_names(spark, f"{base}/through={i}")]


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """Stored rows still to merge: the newest compacted base, if any, plus
    every batch written after it."""
    done = _finished(spark, table)
    last = done[-1] if done else -1
    newer = spark.read.parquet(table).where(F.col("batch") > last).drop("batch")
    if not done:
        return newer
    return spark.read.parquet(f"{compacted_path(table)}/through={last}").unionByName(newer)


def compact(spark: SparkSession, table: str, fold: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold all stored rows into a new base version; returns the last batch id
    it covers. ``fold`` must return rows of the batch schema (it is the
    merge rule applied to partial rows)."""
    ids = _ids(spark, table, "batch")
    if not ids:
        return None
    if ids[-1] in _finished(spark, table):
        return ids[-1]
    fold(read_batches(spark, table)).write.mode("overwrite") \
        .parquet(f"{compacted_path(table)}/through={ids[-1]}")
    return ids[-1]
