"""Ranking, result pages and score explanations.

``global_rank`` numbers rows in sort order without funnelling them into one
task: rows are range-partitioned on the sort key and sorted inside each
partition, ``monotonically_increasing_id`` then encodes (partition, position),
and a per-partition count (one row per partition, broadcast) turns positions
into global ranks. The placed rows are stored first, so that counts and ranks
speak of the same partitions. The sort key must be unique (ties broken by id).

A result page is a top-k: ``orderBy().offset(start).limit(n)`` plans as
``TakeOrderedAndProject``, and rows are numbered only after the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.scoring import contributions_array
from vitrine.session import work_path

_LOCAL_BITS = 33


def score_order(score: str = "score", key: str = "product_id") -> list[Column]:
    """Best first, missing scores last, ties by id (binary order)."""
    return [F.col(score).desc_nulls_last(), F.col(key).asc()]


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position of every row under ``order`` (which must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    placed = placed.select(
        "*",
        F.shiftrightunsigned("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"))
    path = work_path(spark, "placed")
    placed.write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))


def rank_products(scored: DataFrame, score: str = "score", key: str = "product_id") -> DataFrame:
    """Rank every scored product: best first, nulls last, ties by id."""
    return global_rank(scored.select(key, score), score_order(score, key))


def rank_page(scored: DataFrame, start: int = 0, n: int = 5, score: str = "score",
              key: str = "product_id", columns: Sequence[str] = ()) -> DataFrame:
    """Rows ranked start+1 .. start+n, with their rank and page number."""
    if start < 0:
        raise ValueError("start must not be negative")
    if n < 1:
        raise ValueError("page size must be at least 1")
    order = score_order(score, key)
    top = scored.select(key, score, *columns).orderBy(*order).offset(start).limit(n)
    return (top.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + start).cast("long"))
            .withColumn("page", F.lit(start // n + 1))
            .select(key, "rank", "page", score, *columns))


def _signed_items(rule_names: Sequence[str], prefix: str) -> tuple[Column, Column]:
    items = F.filter(contributions_array(rule_names, prefix), lambda x: x["value"] != 0)

    def by(desc: bool):
        def cmp(a, b):
            va, vb = (b["value"], a["value"]) if desc else (a["value"], b["value"])
            return (F.when(va < vb, -1).when(va > vb, 1)
                    .otherwise(F.when(a["idx"] < b["idx"], -1).when(a["idx"] > b["idx"], 1)
                               .otherwise(0)))
        return cmp

    pos = F.array_sort(F.filter(items, lambda x: x["value"] > 0), by(desc=True))
    neg = F.array_sort(F.filter(items, lambda x: x["value"] < 0), by(desc=False))
    return pos, neg


def explain_score(scored: DataFrame, rule_names: Sequence[str], prefix: str = "c_",
                  key: str = "product_id") -> DataFrame:
    """Non-zero contributions per product: positives from largest, negatives
    from most negative, equal values in rule order. Row-local, no shuffle."""
    pos, neg = _signed_items(rule_names, prefix)

    def tag(arr: Column, sign: str) -> Column:
        return F.transform(arr, lambda x, i: F.struct(
            F.lit(sign).alias("sign"), (i + 1).alias("ord"), x["rule"].alias("rule"),
            x["value"].alias("value")))

    return (scored.select(key, F.explode(F.concat(tag(pos, "pos"), tag(neg, "neg"))).alias("e"))
            .select(key, "e.sign", "e.ord", "e.rule", "e.value"))


def two_decimals(x: Column) -> Column:
    """Fixed two decimals, nearest with exact ties to even, no grouping."""
    return F.replace(F.format_number(x, 2), F.lit(","), F.lit(""))


def _line(items: Column, cap: int) -> Column:
    start = F.struct(F.lit("").alias("text"), F.lit(False).alias("done"))

    def step(acc, x):
        t = F.concat(acc["text"], F.substring(x["rule"], 1, 5), F.lit(": "), two_decimals(x["value"]))
        over = F.length(t) > cap
        return F.when(acc["done"], acc).otherwise(
            F.struct(F.when(over, t).otherwise(F.concat(t, F.lit(" / "))).alias("text"),
                     over.alias("done")))

    return F.aggregate(items, start, step)["text"]


def explain_text(scored: DataFrame, rule_names: Sequence[str], prefix: str = "c_",
                 key: str = "product_id", total: str = "total", cap: int = 100) -> DataFrame:
    """Total, positive and negative lines of a product's score breakdown."""
    pos, neg = _signed_items(rule_names, prefix)
    return scored.select(
        key,
        F.concat(F.lit("total: "), two_decimals(F.col(total))).alias("total_line"),
        _line(pos, cap).alias("pos_line"),
        _line(neg, cap).alias("neg_line"))
