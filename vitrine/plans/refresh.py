"""Batch refresh jobs and stored-table jobs.

Each returns what it stored. ``store`` names the folder that lasts between runs:
a run finds there what earlier ones left. Without it, a job writes into a new
folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.time import utc_day, utc_day_start
from vitrine.operators import assets, pages
from vitrine.operators.listings import latest_per_key
from vitrine.plans.catalog import catalog
from vitrine.session import work_path
from vitrine.sources import snapshots
from vitrine.sources.fs import list_names
from vitrine.sources.tables import Tables

_PAGE_NO = r"page-([0-9]+)\.html$"


def listings_by_day(found: DataFrame) -> DataFrame:
    """Listings of every UTC day from its usable captures of listing pages.

    Each URL counts once a day (its latest capture); blocks reduce to one row
    per product as in the per-crawl listings (last page and position win).
    """
    dated = found.select("capture_id", F.col("url").alias("page_url"), "fetched_at", "html",
                         utc_day_start("fetched_at").alias("snapshot_ts"))
    latest = latest_per_key(dated, ["snapshot_ts", "page_url"], ["fetched_at", "capture_id"], ["capture_id"])
    chosen = dated.join(latest.select("capture_id"), "capture_id", "left_semi")
    blocks = pages.laptop_blocks(chosen, ["snapshot_ts", "page_url", "fetched_at"]).withColumn(
        "page_no", F.coalesce(F.regexp_extract("page_url", _PAGE_NO, 1).try_cast("int"), F.lit(1)))
    return latest_per_key(blocks.where("product_id is not null"), ["snapshot_ts", "product_id"],
                          ["page_no", "pos", "fetched_at", "prix"], ["url", "image_url", "prix"])


def daily_listings(captures: DataFrame) -> DataFrame:
    """Today's listings, today being the UTC date of the latest usable listing capture."""
    listing = pages.usable(pages.of_kind(captures, "listing"))
    day = listing.select(F.max(utc_day("fetched_at"))).scalar()
    return listings_by_day(listing.where(utc_day("fetched_at") == day))


def refresh_listings_into(captures: DataFrame, store: str) -> DataFrame:
    """Write today's snapshot as the version keyed by its day; return it.

    Without any listing there is nothing to write, and the result is empty.
    """
    spark = captures.sparkSession
    snap = daily_listings(captures)
    snapshots.write_snapshot(snap, store)
    fetched = pages.usable(pages.of_kind(captures, "listing")).select(F.max("fetched_at").alias("at"))
    day = fetched.select(utc_day_start("at")).first()[0]
    if not any(n.startswith("snapshot_ts=") for n in list_names(spark, store)):
        return snap
    return (snapshots.read_version(spark, store, day)
            .select("snapshot_ts", "product_id", "url", "image_url", "prix"))


def refresh_listings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily job: today's listings snapshot, stored as a new version."""
    return refresh_listings_into(Tables(spark, root).page_captures, store or work_path(spark, "snapshots"))


def refresh_catalog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Weekly job: current listings with minimum price and wide specs, after
    storing the images still missing from the asset store."""
    c = catalog(spark, root)
    base = store or work_path(spark, "assets")
    added = assets.sync_assets(c.current, c.tables.image_fetches, c.tables.asset_store,
                               f"{base}/added", work_path(spark, "staged-assets"))
    stored = added.select("product_id", F.lit(True).alias("image_stored_now"))
    return c.overlay.join(stored, "product_id", "left") \
        .withColumn("image_stored_now", F.coalesce("image_stored_now", F.lit(False)))


def sync_assets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Images appended for current products without a stored file."""
    c = catalog(spark, root)
    base = store or work_path(spark, "assets")
    return assets.sync_assets(c.current, c.tables.image_fetches, c.tables.asset_store,
                              f"{base}/added", work_path(spark, "staged-assets")) \
        .select("filename", "product_id", "stored_at", "n_bytes", "content")


def missing_assets(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return assets.missing_assets(c.current, c.tables.asset_store)


def export_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """Latest crawl's listings written as the legacy CSV backup, read back."""
    c = catalog(spark, root)
    now = c.listings.where(F.col("crawl_ts") == c.latest)
    epoch = now.select(F.max(F.unix_seconds("crawl_ts"))).first()[0]
    path = snapshots.export_listings_csv(now, work_path(spark, "csv"), epoch)
    return snapshots.read_listings_csv(spark, path)


def cached_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Current listings with minimum price through the table cache: the first
    call computes and stores a version, the second returns the stored one."""
    store = store or work_path(spark, "cache")
    c = catalog(spark, root)
    snapshots.cached_table(spark, store, "current_listings", lambda: c.current)
    return snapshots.cached_table(spark, store, "current_listings", lambda: c.current)
