"""Streaming jobs over the stored tables, each returning its final result.

Each job reads its table as a file stream, runs the query until everything
available is processed (``availableNow``), and returns the merged result.
``store`` names the folder that keeps state and output between runs: a later
run goes on where the last one stopped and only reads new files. Without it, a
job starts afresh in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import work_path
from vitrine.sources.tables import Tables
from vitrine.streaming import listings as L
from vitrine.streaming import state
from vitrine.streaming.sink import read_batches, write_batches


def ingest_listing_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-crawl listing snapshots upserted from the listing row stream."""
    store = store or work_path(spark, "listing-snapshots")
    q = L.ingest_listing_history(Tables(spark, root).stream("listing_rows"),
                                 f"{store}/table", f"{store}/checkpoint")
    q.awaitTermination()
    return L.read_listing_snapshots(spark, f"{store}/table")


def stream_price_drops(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Crawls in which a product costs less than ever before."""
    return L.price_drop_alerts(ingest_listing_history(spark, root, store))


def stream_running_min_price(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every product's lowest price so far, kept in a state table."""
    store = store or work_path(spark, "lowest-prices")
    state.update_lowest_prices(Tables(spark, root).stream("listing_rows"), f"{store}/table", f"{store}/checkpoint") \
        .awaitTermination()
    return state.read_lowest_prices(spark, f"{store}/table")


def stream_new_products(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each product's first crawl."""
    return L.first_appearances(ingest_listing_history(spark, root, store))


def stream_crawl_counts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per crawl: on-time distinct products, late rows and all rows."""
    store = store or work_path(spark, "crawl-counts")
    for count, name in ((state.count_new_products, "products"), (state.count_rows, "rows")):
        count(Tables(spark, root).stream("listing_rows"), f"{store}/{name}", f"{store}/{name}-checkpoint").awaitTermination()
    return state.crawl_counts(read_batches(spark, f"{store}/products"), read_batches(spark, f"{store}/rows"))


def stream_capture_failures(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Hourly failed fetches per page kind from the capture stream."""
    base = store or work_path(spark, "capture-failures")
    stream = Tables(spark, root).stream("page_captures")
    write_batches(stream, f"{base}/table", f"{base}/checkpoint", L.capture_failure_parts).awaitTermination()
    return L.merge_capture_failures(read_batches(spark, f"{base}/table"))
