"""Streaming ingestion of listing rows and the views derived from it.

Listing rows arrive by load time, in any batch sizes, late (crawl_ts days
before loaded_at) or repeated. Each micro-batch is reduced to its winning
row per (crawl_ts, product_id) *with the ordering fields kept*, so merging
batches with the same ``max`` gives exactly the batch ``build_listings``
over everything received, whatever the arrival order.

Price-drop alerts and first appearances are views over that snapshot table:
they are recomputed from the merged rows, so an alert that a late earlier row
invalidates disappears from the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.listings import LISTING_ORDER, latest_per_key, listing_candidates
from vitrine.streaming.sink import read_batches, write_batches

KEY = ["crawl_ts", "product_id"]
PAYLOAD = ["page_no", "pos", "loaded_at", "url", "image_url", "prix"]


def reduce_listings(rows: DataFrame) -> DataFrame:
    """Winning candidate per (crawl_ts, product_id), ordering fields kept."""
    return latest_per_key(listing_candidates(rows), KEY, LISTING_ORDER, PAYLOAD)


def ingest_listing_history(stream: DataFrame, table: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert streamed listing rows into the snapshot table at ``table``."""
    return write_batches(stream, table, checkpoint, reduce_listings, available_now)


def fold_listings(stored: DataFrame) -> DataFrame:
    """Merge stored partial rows into one per key, ordering fields kept."""
    return latest_per_key(stored, KEY, LISTING_ORDER, PAYLOAD)


def read_listing_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The merged snapshot table: one row per (crawl_ts, product_id)."""
    stored = read_batches(spark, table)
    return latest_per_key(stored, KEY, LISTING_ORDER, ["url", "image_url", "prix"])


def price_drop_alerts(listings: DataFrame) -> DataFrame:
    """Crawls where a product is priced below every earlier price it had.

    One row per product and crawl after deduplication, so each window
    partition is bounded by the product's number of crawls.
    """
    priced = listings.where(F.col("prix").isNotNull()).select("product_id", "crawl_ts", "prix")
    before = Window.partitionBy("product_id").orderBy("crawl_ts") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (priced.withColumn("prev_min", F.min("prix").over(before))
            .where(F.col("prix") < F.col("prev_min"))
            .select("product_id", "crawl_ts", "prix", "prev_min"))


def first_appearances(listings: DataFrame) -> DataFrame:
    """Per product: its first crawl with that crawl's link, image and price."""
    first = F.min(F.struct("crawl_ts", "url", "image_url", "prix"))
    return (listings.groupBy("product_id").agg(first.alias("_f"))
            .select("product_id", F.col("_f.crawl_ts").alias("first_seen"),
                    F.col("_f.url").alias("url"), F.col("_f.image_url").alias("image_url"),
                    F.col("_f.prix").alias("prix")))


def capture_failure_parts(captures: DataFrame) -> DataFrame:
    """Per micro-batch fetch counts per page kind and UTC clock hour."""
    failed = (F.col("status") != 200) | F.col("html").isNull()
    return (captures.groupBy("kind", F.window("fetched_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_total"), F.count(F.when(failed, F.lit(1))).alias("n_failed")))


def fold_capture_failures(parts: DataFrame) -> DataFrame:
    return parts.groupBy("kind", "window_start").agg(
        F.sum("n_total").cast("long").alias("n_total"),
        F.sum("n_failed").cast("long").alias("n_failed"))


def merge_capture_failures(parts: DataFrame) -> DataFrame:
    return parts.groupBy("kind", "window_start").agg(
        F.sum("n_total").cast("long").alias("n_total"),
        F.sum("n_failed").cast("long").alias("n_failed"))
