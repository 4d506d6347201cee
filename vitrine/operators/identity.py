"""Groups of product ids that denote one product.

Ids are linked when they share a canonical link or a non-empty image link
in any crawl; groups are the connected components of those links. Products and
links are both nodes, so a link that very many products share adds one row per
product, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_components

# Sorts links behind all product ids, so that a group is named by a product.
_LAST = "\U0010ffff"


def identity_links(listings: DataFrame) -> DataFrame:
    """Distinct (product_id, link) pairs: canonical URLs and image links."""
    urls = listings.where(F.col("url").isNotNull()) \
        .select("product_id", F.concat(F.lit(_LAST + "u:"), "url").alias("link"))
    images = listings.where(F.col("image_url").isNotNull() & (F.col("image_url") != "")) \
        .select("product_id", F.concat(F.lit(_LAST + "i:"), "image_url").alias("link"))
    return urls.unionByName(images).distinct()


def connected_ids(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(product_id, label) with label the smallest id of its component."""
    groups = connected_components(links.select(F.col("product_id").alias("a"), F.col("link").alias("b")))
    return (ids.join(groups.withColumnRenamed("id", "product_id"), "product_id", "left")
            .select("product_id", F.coalesce("component", "product_id").alias("label")))


def product_identity_groups(listings: DataFrame) -> DataFrame:
    """Every product id with its group (smallest id in it) and group size."""
    ids = listings.select("product_id").distinct()
    labels = connected_ids(ids, identity_links(listings))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("product_id", F.col("label").alias("group_id"), "size")
