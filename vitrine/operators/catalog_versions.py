"""A lasting catalog of product pages that reads each captured page once.

Reading pages is the dear part of building a catalog. What a page held is
therefore stored by capture, and the next run only reads captures that aren't
stored yet. Versions follow from the stored captures in order of time, so it
doesn't matter in which run or order captures arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import pages
from vitrine.sources.writes import add_write, read_writes


def read_new_pages(captures: DataFrame, store: str) -> DataFrame:
    """Read what ``store`` lacks of the product pages; return all it holds then.

    The result has url, capture_id, fetched_at and specs of every capture that
    returned a page.
    """
    spark = captures.sparkSession
    found = pages.usable(pages.of_kind(captures, "product"))
    known = read_writes(spark, store)
    if known is not None:
        found = found.join(known.select("capture_id"), "capture_id", "left_anti")
    if known is None or not found.select("capture_id").isEmpty():
        add_write(pages.page_specs(found), store)
    return read_writes(spark, store)


def catalog_versions(read: DataFrame) -> DataFrame:
    """Every version of each page's specifications, and when it held.

    A version is a run of captures with equal specifications, in order of
    fetched_at and capture_id; specifications that return form a new one. ``read``
    is what ``read_new_pages`` returns.
    """
    in_time = Window.partitionBy("url").orderBy("fetched_at", "capture_id")
    before = F.lag("specs").over(in_time)
    starts = F.when(before.isNull() | (before != F.col("specs")), 1).otherwise(0)
    counted = read.withColumn("starts", starts).withColumn("version", F.sum("starts").over(in_time).cast("int"))
    versions = counted.groupBy("url", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("n_captures"), F.first("specs").alias("specs"))
    following = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.withColumn("valid_to", following) \
        .select("url", "version", "valid_from", "valid_to", "n_captures", "specs")


def current_specs(read: DataFrame) -> DataFrame:
    """(url, specs): the specifications of each page's latest capture."""
    latest = F.max_by("specs", F.struct("fetched_at", "capture_id"))
    return read.groupBy("url").agg(latest.alias("specs"))
