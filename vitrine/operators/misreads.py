"""Misread prices in the price history.

A price is judged by the product's other prices around it, before and after. A
lasting change of price soon becomes the usual one; a single price far off the
usual is a misread one, and no longer counts as the product's lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of its two middle ones."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def price_misreads(listings: DataFrame, neighbours: int = 7, factor: float = 2.0) -> DataFrame:
    """Every priced listing with its usual price, whether it is misread, and the lowest price before it.

    ``usual_prix`` is the median of the price and up to ``neighbours`` before and
    after it. A price below a ``factor``-th of it or above ``factor`` times it is
    misread. ``prix_min`` is the lowest price of earlier crawls that isn't.
    ``listings`` has one row per crawl and product, so a product's window holds no
    more rows than there are crawls.
    """
    by_time = Window.partitionBy("product_id").orderBy("crawl_ts")
    around = by_time.rowsBetween(-neighbours, neighbours)
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    usual = F.col("usual_prix")
    return (listings.where(F.col("prix").isNotNull()).select("product_id", "crawl_ts", "prix")
            .withColumn("usual_prix", median(F.collect_list("prix").over(around)))
            .withColumn("misread", (F.col("prix") * factor < usual) | (F.col("prix") > usual * factor))
            .withColumn("prix_min", F.min(F.when(~F.col("misread"), F.col("prix"))).over(before)))
