"""Scores and ranks of every past crawl, each crawl judged by its own products.

A crawl's means and deviations, its range of totals and its first rank are one
row per crawl each, which joins send to all tasks. Products are ranked by one
sort over all crawls, dealt out by ranges, so the ranking of a large crawl is
spread over many tasks too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import global_rank
from vitrine.operators.scoring import Rule, check_rules
from vitrine.session import work_path


def priced_history(listings: DataFrame) -> DataFrame:
    """Every priced listing with the product's lowest price in earlier crawls.

    A product has one row per crawl, so its window holds no more rows than
    there are crawls.
    """
    before = Window.partitionBy("product_id").orderBy("crawl_ts").rowsBetween(Window.unboundedPreceding, -1)
    return (listings.where(F.col("prix").isNotNull())
            .select("crawl_ts", "product_id", "url", "prix", F.min("prix").over(before).alias("prix_min")))


def _standard(column: str, i: int) -> Column:
    """(x - mean) / deviation of its crawl; null when undefined."""
    return F.when(F.col(f"_sd{i}") > 0, (F.col(column).cast("double") - F.col(f"_mean{i}")) / F.col(f"_sd{i}"))


def crawl_totals(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``rows`` with ``total``: the sum of all contributions, a missing one counting as 0."""
    check_rules(rules)
    scaled = {r.column: i for i, r in enumerate(rules) if r.scale}
    stats = [f(F.col(c).cast("double")).alias(f"{name}{i}")
             for c, i in scaled.items() for name, f in (("_mean", F.avg), ("_sd", F.stddev_samp))]
    known = rows.join(F.broadcast(rows.groupBy("crawl_ts").agg(*stats)), "crawl_ts")
    total = F.lit(0.0)
    for r in rules:
        x = _standard(r.column, scaled[r.column]) if r.scale else F.col(r.column)
        total = total + F.coalesce((F.lit(float(r.weight)) * r.base(x)).cast("double"), F.lit(0.0))
    return known.select(*rows.columns, total.alias("total"))


def rank_history(history: DataFrame, features: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Total, score and rank of every product in every crawl.

    ``history`` has one row per crawl and product with its link and prices, as
    ``priced_history`` gives it; ``features`` has one row per product with the
    other columns that ``rules`` read. Totals are ranked from the highest,
    rounded to six decimals; equal ones by product id. ``score`` runs from 0 for
    a crawl's lowest total to 1 for its highest, and is null where all are equal.
    """
    spark = history.sparkSession
    needed = [c for c in dict.fromkeys(r.column for r in rules) if c not in history.columns]
    path = work_path(spark, "crawl-features")
    history.join(features.select("product_id", *needed), "product_id", "left").write.parquet(path)
    path, rows = work_path(spark, "crawl-totals"), spark.read.parquet(path)
    crawl_totals(rows, rules).select("crawl_ts", "product_id", "prix", "prix_min", "total").write.parquet(path)
    totals = spark.read.parquet(path)
    ranked = global_rank(totals, [F.col("crawl_ts"), F.round("total", 6).desc(), F.col("product_id")], out="place")
    crawls = ranked.groupBy("crawl_ts").agg(F.min("place").alias("first"), F.min("total").alias("low"), F.max("total").alias("high"))
    return ranked.join(F.broadcast(crawls), "crawl_ts").select(
        "crawl_ts", "product_id", "prix", "prix_min", "total",
        F.when(F.col("high") > F.col("low"), (F.col("total") - F.col("low")) / (F.col("high") - F.col("low"))).alias("score"),
        (F.col("place") - F.col("first") + 1).alias("rank"))
