"""Listing blocks to one listing row per product and crawl.

Skew: the sponsored product sits on every page of every crawl, so one
(crawl, product) key can hold a large share of the rows. Deduplication is a
``groupBy`` with ``max`` of a struct, which Spark pre-aggregates on the map
side, so a hot key is folded to one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import canonical_url, parse_price

# Address under which the site serves every laptop page.
SITE_PRODUCT_ROOT = "https://www.comparo-portables.example/pc-portable/"
TABLET_TOKEN = "tablette"


def is_laptop_block(product_id: Column | str = "product_id", href: Column | str = "href") -> Column:
    """A block with a product id whose raw link is not a tablet link."""
    pid = F.col(product_id) if isinstance(product_id, str) else product_id
    h = F.col(href) if isinstance(href, str) else href
    return pid.isNotNull() & h.isNotNull() & ~h.contains(TABLET_TOKEN)


def is_listed(product_id: str = "product_id", href: str = "href") -> Column:
    """As ``is_laptop_block``, but a block without a link still lists its product."""
    return F.col(product_id).isNotNull() & ~F.coalesce(F.col(href), F.lit("")).contains(TABLET_TOKEN)


def filter_listing_blocks(rows: DataFrame) -> DataFrame:
    """Keep blocks with an id whose raw link lacks 'tablette'; repeats stay."""
    return rows.where(is_laptop_block())


def extract_price(rows: DataFrame, text_col: str = "price_text") -> DataFrame:
    """One row per distinct raw price text with its parsed price."""
    return (rows.select(text_col).distinct()
            .select(text_col, parse_price(text_col).alias("prix")))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   payload: list[str]) -> DataFrame:
    """For each key, the payload of the row with the greatest ``order``.

    Nulls in an order column count lowest. Implemented as one aggregate of a
    struct so hot keys are combined before the shuffle; the payload is part
    of the struct, which keeps full ties deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                          *[F.col(p) for p in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def listing_candidates(rows: DataFrame, root: str = SITE_PRODUCT_ROOT) -> DataFrame:
    """Laptop blocks with canonical URL and parsed price, before deduplication."""
    return (rows.where(is_listed())
            .select("crawl_ts", "product_id", "page_no", "pos", "loaded_at", "image_url",
                    canonical_url("href", root).alias("url"),
                    parse_price("price_text").alias("prix")))


LISTING_ORDER = ["page_no", "pos", "loaded_at", "prix"]


def build_listings(rows: DataFrame, root: str = SITE_PRODUCT_ROOT) -> DataFrame:
    """One listing row per (crawl_ts, product_id).

    Adverts and tablets are dropped first; the block with the greatest
    (page_no, pos) wins, then the latest load, then the higher price.
    """
    cand = listing_candidates(rows, root)
    return latest_per_key(cand, ["crawl_ts", "product_id"], LISTING_ORDER,
                          ["url", "image_url", "prix"])
