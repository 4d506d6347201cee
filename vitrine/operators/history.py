"""Price history over the per-crawl listings.

All operators take the output of ``build_listings`` (one row per crawl and
product). The current crawl is found with a one-row scalar subquery, and
history is always aggregated per product *before* it is joined to the
current crawl, so a join never sees more than one history row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_crawl_ts(crawls: DataFrame):
    """Scalar subquery holding the greatest crawl_ts.

    Pass the rows *before* deduplication (laptop blocks) when you have them:
    they hold the same crawls and spare Spark the aggregate.
    """
    return crawls.select(F.max("crawl_ts")).scalar()


def current_listings(listings: DataFrame, latest=None) -> DataFrame:
    latest = latest_crawl_ts(listings) if latest is None else latest
    return listings.where(F.col("crawl_ts") == latest)


def min_price(listings: DataFrame, include_current: bool = False, latest=None) -> DataFrame:
    """Per product of the current crawl: its price and its historical minimum.

    By default only earlier crawls enter the minimum, so it can exceed the
    current price and is null for a product never priced before.
    """
    latest = latest_crawl_ts(listings) if latest is None else latest
    current = listings.where(F.col("crawl_ts") == latest).select("product_id", "prix")
    past = listings if include_current else listings.where(F.col("crawl_ts") < latest)
    lowest = past.groupBy("product_id").agg(F.min("prix").alias("prix_min"))
    return current.join(lowest, "product_id", "left").select("product_id", "prix", "prix_min")


def join_history(listings: DataFrame, latest=None) -> DataFrame:
    """Each current product with its price in every earlier crawl listing it."""
    latest = latest_crawl_ts(listings) if latest is None else latest
    current = listings.where(F.col("crawl_ts") == latest).select("product_id")
    past = listings.where(F.col("crawl_ts") < latest).select("product_id", "crawl_ts", "prix")
    return past.join(current, "product_id", "left_semi")


def snapshot_versions(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Every stored crawl with its version (epoch seconds) and sizes."""
    raw = rows.groupBy("crawl_ts").agg(F.count(F.lit(1)).alias("n_rows"))
    built = listings.groupBy("crawl_ts").agg(
        F.count(F.lit(1)).alias("n_products"), F.count("prix").alias("n_priced"))
    return (raw.join(built, "crawl_ts", "left")
            .select("crawl_ts",
                    F.unix_seconds("crawl_ts").alias("version"),
                    "n_rows",
                    F.coalesce("n_products", F.lit(0)).alias("n_products"),
                    F.coalesce("n_priced", F.lit(0)).alias("n_priced")))


def price_changes(listings: DataFrame) -> DataFrame:
    """Every change of price between consecutive priced crawls of a product.

    After deduplication a product has at most one row per crawl, so each
    window partition is bounded by the number of crawls, not by row volume.
    """
    priced = listings.where(F.col("prix").isNotNull()).select("product_id", "crawl_ts", "prix")
    w = Window.partitionBy("product_id").orderBy("crawl_ts")
    return (priced
            .withColumn("old_prix", F.lag("prix").over(w))
            .withColumn("prev_ts", F.lag("crawl_ts").over(w))
            .where(F.col("old_prix").isNotNull() & (F.col("old_prix") != F.col("prix")))
            .select("product_id", "crawl_ts", "prev_ts", "old_prix",
                    F.col("prix").alias("new_prix")))


def delisted_products(listings: DataFrame, crawls: DataFrame | None = None) -> DataFrame:
    """Products of the previous crawl that are missing from the latest one.

    ``crawls`` may be any frame holding the same crawl_ts values, such as the
    laptop blocks before deduplication.
    """
    crawls = (listings if crawls is None else crawls).select("crawl_ts")
    latest = crawls.select(F.max("crawl_ts")).scalar()
    previous = crawls.where(F.col("crawl_ts") < latest).select(F.max("crawl_ts")).scalar()
    now = listings.where(F.col("crawl_ts") == latest).select("product_id")
    return (listings.where(F.col("crawl_ts") == previous)
            .join(now, "product_id", "left_anti")
            .select("product_id", F.col("crawl_ts").alias("last_seen"),
                    F.col("prix").alias("last_prix")))


def product_lifespans(listings: DataFrame) -> DataFrame:
    """First and last crawl and crawl counts of each product."""
    return listings.groupBy("product_id").agg(
        F.min("crawl_ts").alias("first_seen"),
        F.max("crawl_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_crawls"),
        F.count("prix").alias("n_priced"),
    )


def crawl_price_stats(listings: DataFrame) -> DataFrame:
    """Per crawl: listed products, available products and their price range."""
    return listings.groupBy("crawl_ts").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("prix").alias("n_available"),
        F.min("prix").alias("min_prix"),
        F.max("prix").alias("max_prix"),
        F.avg("prix").alias("avg_prix"),
    )


def brand_price_summary(catalog: DataFrame, brand_col: str = "marque") -> DataFrame:
    """Per brand: listed products, available products and their price range."""
    return catalog.groupBy(brand_col).agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("prix").alias("n_available"),
        F.min("prix").alias("min_prix"),
        F.max("prix").alias("max_prix"),
        F.avg("prix").alias("avg_prix"),
    )
