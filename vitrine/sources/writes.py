"""Tables that several runs add to, one folder for each write.

A write is read once Spark has marked it as finished, so what an interrupted run
left behind is ignored, and nothing written before is ever changed. Rows may
belong to versions; of a version written several times, the last write counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.fs import list_names


def _writes(spark: SparkSession, table: str) -> list[int]:
    return sorted(int(n.removeprefix("write=")) for n in list_names(spark, table) if n.startswith("write="))


def add_write(df: DataFrame, table: str) -> None:
    """Store rows as the table's next write."""
    df.write.parquet(f"{table}/write={max(_writes(df.sparkSession, table), default=-1) + 1}")


def read_writes(spark: SparkSession, table: str) -> DataFrame | None:
    """All rows of finished writes with their ``write``, or None if there are none."""
    paths = [f"{table}/write={n}" for n in _writes(spark, table) if "_SUCCESS" in list_names(spark, f"{table}/write={n}")]
    return spark.read.option("basePath", table).parquet(*paths) if paths else None


def last_versions(rows: DataFrame, version: str = "version") -> DataFrame:
    """The rows of every version as last written. A version has few writes, and there are few versions."""
    last = rows.groupBy(version).agg(F.max("write").alias("write"))
    return rows.join(last, [version, "write"], "left_semi").drop("write")
