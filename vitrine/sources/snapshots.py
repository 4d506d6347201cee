"""Versioned listing snapshots, legacy CSV export and a table cache.

Snapshots are one Parquet table partitioned by ``snapshot_ts``. Writing a
day uses dynamic partition overwrite, so it replaces that day only and every
earlier version stays readable; the history is one multi-file scan with
partition pruning on ``snapshot_ts``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.fs import list_names, matching, rename

BACKUP = "get_laptops_urls"


def write_snapshot(df: DataFrame, path: str, ts_col: str = "snapshot_ts") -> None:
    """Store rows as the version(s) named by their ``ts_col``; others are kept."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(ts_col).parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored version, one row per product and version."""
    return spark.read.parquet(path)


def read_version(spark: SparkSession, path: str, ts) -> DataFrame:
    return read_history(spark, path).where(F.col("snapshot_ts") == F.lit(ts))


def backup_versions(spark: SparkSession, folder: str) -> set[int]:
    """The epoch seconds in the names of a folder's CSV backups."""
    found = (re.fullmatch(rf"{BACKUP}_([0-9]+)\.csv", n) for n in list_names(spark, folder))
    return {int(m[1]) for m in found if m}


def _write_csv(rows: DataFrame, folder: str) -> None:
    """One CSV file for each ``version``.

    The header is ',url,image_url,prix' (the id column has no name), null
    fields are empty, an empty text is written as "" so it reads back as
    '', and quoting happens only where needed. Rows are computed before the
    shuffle that brings those of one file together. Files get their names once
    all are written.
    """
    spark = rows.sparkSession
    staging = f"{folder.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    body = rows.select("version", F.col("product_id").alias("id"), "url", "image_url",
                       F.col("prix").cast("double").cast("string").alias("prix"), F.lit(1).alias("_o"))
    # The header is written as the first row with a null id, so the unnamed
    # column stays empty while empty texts in the data keep their quotes.
    header = body.select("version").distinct().select(
        "version", F.lit(None).cast("string"), F.lit("url"), F.lit("image_url"), F.lit("prix"), F.lit(0))
    (header.union(body).toDF(*body.columns).repartition("version").sortWithinPartitions("version", "_o").drop("_o")
     .write.partitionBy("version").option("header", False).option("nullValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(staging))
    for part in matching(spark, f"{staging}/version=*/part-*"):
        rename(spark, part, backup_path(folder, int(re.search(r"/version=([0-9]+)/", part)[1])))


def backup_path(folder: str, epoch_seconds: int) -> str:
    return f"{folder.rstrip('/')}/{BACKUP}_{epoch_seconds}.csv"


def export_listings_csv(listings: DataFrame, folder: str, epoch_seconds: int) -> str:
    """Write one crawl's listings as the legacy CSV backup and return its path."""
    _write_csv(listings.withColumn("version", F.lit(epoch_seconds).cast("long")), folder)
    return backup_path(folder, epoch_seconds)


def write_backups(listings: DataFrame, folder: str) -> None:
    """Write a CSV backup of every crawl that has none in ``folder`` yet."""
    version = F.unix_seconds("crawl_ts")
    known = list(backup_versions(listings.sparkSession, folder))
    new = listings.where(~version.isin(known)) if known else listings
    if not new.isEmpty():
        _write_csv(new.withColumn("version", version), folder)


# Marker that never occurs in a backup: with it as the null marker, an
# unquoted empty field reads as null while a quoted "" reads as ''.
_NO_TEXT = "\u0000"


def _csv_reader(spark: SparkSession):
    schema = "product_id string, url string, image_url string, prix double"
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("nullValue", _NO_TEXT))


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a legacy CSV backup back: the unnamed first column is the id."""
    return _csv_reader(spark).csv(path)


def read_csv_history(spark: SparkSession, folder: str, versions: list[int] | None = None) -> DataFrame:
    """Every legacy CSV backup of a folder, or those of ``versions``, in one scan.

    The version is the integer after the file name's last '_' (epoch
    seconds), read from each row's file metadata.
    """
    wanted = "[0-9]*" if versions is None else "{%s}" % ",".join(map(str, versions))
    rows = _csv_reader(spark).option("pathGlobFilter", f"{BACKUP}_{wanted}.csv").csv(folder)
    version = F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]+)\.csv$", 1).try_cast("long")
    return rows.select("*", version.alias("version"))


def cached_table(spark: SparkSession, store: str, name: str,
                 compute: Callable[[], DataFrame], overwrite: bool = False) -> DataFrame:
    """The latest stored version of ``name``, or compute, store and return it.

    Versions live under ``<store>/<name>/version=<n>``; ``overwrite`` stores a
    new version even when one exists. Earlier versions are kept, and a version
    whose write was interrupted is never read.
    """
    base = f"{store.rstrip('/')}/{name}"
    versions = sorted(int(d.split("=", 1)[1]) for d in list_names(spark, base)
                      if d.startswith("version="))
    finished = [v for v in versions if "_SUCCESS" in list_names(spark, f"{base}/version={v}")]
    if finished and not overwrite:
        return spark.read.parquet(f"{base}/version={finished[-1]}")
    nxt = (versions[-1] + 1) if versions else 1
    compute().write.parquet(f"{base}/version={nxt}")
    return spark.read.parquet(f"{base}/version={nxt}")
