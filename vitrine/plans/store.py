"""A lasting store of listings and product pages, brought up to date run by run.

    <store>/backups    CSV backups, one file a crawl, named by its time
    <store>/listings   one version for each backup and each captured day
    <store>/pages      what every captured product page held

A run imports the backups that have no version yet, then every day whose captures
have changed since its version was written, and reads only new product pages.
A run without new input writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.time import utc_day_start
from vitrine.operators import enrich, pages
from vitrine.operators.catalog_versions import catalog_versions as versions_of
from vitrine.operators.catalog_versions import current_specs, read_new_pages
from vitrine.plans.catalog import catalog
from vitrine.plans.refresh import listings_by_day
from vitrine.session import work_path
from vitrine.sources import snapshots
from vitrine.sources.tables import Tables
from vitrine.sources.writes import add_write, last_versions, read_writes

COLUMNS = ["version", "product_id", "url", "image_url", "prix", "captures"]


def import_backups(spark: SparkSession, backups: str, listings: str) -> None:
    """Add a version for every CSV backup that has none, dated by its file name."""
    known = read_writes(spark, listings)
    stored = set() if known is None else {r["version"] for r in known.select("version").distinct().collect()}
    new = snapshots.backup_versions(spark, backups) - stored
    if new:
        rows = snapshots.read_csv_history(spark, backups, sorted(new))
        add_write(rows.withColumn("captures", F.lit(None).cast("long")).select(*COLUMNS), listings)


def refresh_days(captures: DataFrame, listings: str) -> None:
    """Add or replace the version of every UTC day whose listing captures have changed.

    A version carries a checksum of the captures it was made from.
    """
    spark = captures.sparkSession
    found = pages.usable(pages.of_kind(captures, "listing"))
    day = F.unix_seconds(utc_day_start("fetched_at"))
    days = found.groupBy(day.alias("version")).agg(F.bit_xor(F.xxhash64("capture_id")).alias("captures"))
    known = read_writes(spark, listings)
    if known is not None:
        same = last_versions(known.select("version", "captures", "write").distinct())
        days = days.join(same, ["version", "captures"], "left_anti")
    changed = {r["version"]: r["captures"] for r in days.collect()}  # a row for each day
    if changed:
        made = F.create_map(*[F.lit(x) for pair in changed.items() for x in pair])
        snaps = listings_by_day(found.where(day.isin(list(changed)))).withColumn("version", F.unix_seconds("snapshot_ts"))
        add_write(snaps.withColumn("captures", made[F.col("version")]).select(*COLUMNS), listings)


def _named(name: str) -> Column:
    """The value of one specification."""
    return F.get(F.filter("specs", lambda s: s["name"] == name), F.lit(0))["value"]


def newest_catalog(listings: DataFrame, read: DataFrame, rating_pages: DataFrame) -> DataFrame:
    """Products of the newest captured day, with their price history, specifications and ratings."""
    newest = listings.where("captures is not null").select(F.max("version")).scalar()
    past = listings.where(F.col("version") <= newest).groupBy("product_id").agg(
        F.min(F.when(F.col("version") < newest, F.col("prix"))).alias("prix_min"), F.count(F.lit(1)).alias("n_versions"))
    rows = (listings.where(F.col("version") == newest).join(past, "product_id").join(current_specs(read), "url", "left")
            .withColumns({enrich.CPU_KEY: _named("processeur"), enrich.GPU_KEY: _named("puce_graphique_dédiée")}))
    ratings = enrich.all_page_ratings(rating_pages)
    rated = enrich.enrich_cpu(rows, enrich.build_cpu_dim(rows, rating_pages, ratings))
    rated = enrich.enrich_gpu(rated, enrich.build_gpu_dim(rows, rating_pages, ratings))
    return rated.select(F.timestamp_seconds("version").alias("snapshot_ts"), "product_id", "url", "image_url", "prix", "prix_min",
                        "n_versions", "specs", "cpu_benchmark", "gpu_benchmark")


def refresh_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring a store up to date and return its newest catalog.

    Crawls without a backup are backed up first. Without ``store``, a new one is
    made under the session's checkpoint folder.
    """
    store = store or work_path(spark, "store")
    tables = Tables(spark, root)
    backups, listings = f"{store}/backups", f"{store}/listings"
    snapshots.write_backups(catalog(spark, root).listings, backups)
    import_backups(spark, backups, listings)
    refresh_days(tables.page_captures, listings)
    read = read_new_pages(tables.page_captures, f"{store}/pages")
    stored = read_writes(spark, listings)
    if stored is None:
        stored = spark.createDataFrame([], "version long, product_id string, url string, image_url string, prix double, "
                                           "captures long, write int")
    return newest_catalog(last_versions(stored), read, tables.rating_pages)


def catalog_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Weekly job: every version of each product page's specifications, reading only new pages."""
    store = store or work_path(spark, "store")
    return versions_of(read_new_pages(Tables(spark, root).page_captures, f"{store}/pages"))
