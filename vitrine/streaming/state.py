"""Stream results kept as state that outlives a run.

``update_lowest_prices`` keeps one row for each product. A micro-batch reads the
rows of the products it names, merges its own crawls into them and stores these
rows alone, so the work of a run follows its new rows. A product's row holds the
winning listing of each crawl, because a late or repeated row may replace one.

``count_new_products`` counts each product of a crawl once. Spark keeps the ids
seen for a crawl as state, and forgets them when the watermark has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.operators.listings import LISTING_ORDER, is_listed, latest_per_key, listing_candidates
from vitrine.sources.fs import list_names
from vitrine.streaming.sink import batch_path, write_batches

ON_TIME = "72 hours"


def _stored(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The last stored row of each product, from batches before ``before``."""
    ids = [int(n.removeprefix("batch=")) for n in list_names(spark, table) if n.startswith("batch=")]
    paths = [batch_path(table, i) for i in ids if before is None or i < before]
    if not paths:
        return None
    rows = spark.read.option("basePath", table).parquet(*paths)
    return latest_per_key(rows, ["product_id"], ["batch"], ["min_prix", "min_ts", "n_crawls", "crawls"])


def merge_lowest_prices(rows: DataFrame, state: DataFrame | None) -> DataFrame:
    """New state rows of the products that listing ``rows`` name."""
    crawl = ["crawl_ts", *LISTING_ORDER]
    # A struct's maximum is taken map-side, so a product on every page is one row a task.
    fresh = latest_per_key(listing_candidates(rows), ["product_id", "crawl_ts"], LISTING_ORDER, LISTING_ORDER)
    both = fresh.select("product_id", *crawl)
    if state is not None:
        known = state.join(fresh.select("product_id").distinct(), "product_id", "left_semi")
        both = both.union(known.select("product_id", F.inline("crawls")).select("product_id", *crawl))
    best = latest_per_key(both, ["product_id", "crawl_ts"], LISTING_ORDER, LISTING_ORDER)
    lowest = F.min(F.when(F.col("prix").isNotNull(), F.struct("prix", "crawl_ts")))
    return best.groupBy("product_id").agg(
        lowest.alias("lowest"), F.count(F.lit(1)).alias("n_crawls"), F.collect_list(F.struct(*crawl)).alias("crawls")) \
        .select("product_id", F.col("lowest.prix").alias("min_prix"), F.col("lowest.crawl_ts").alias("min_ts"), "n_crawls", "crawls")


def update_lowest_prices(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Merge all new listing rows of ``stream`` into the state table at ``table``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        state = _stored(batch.sparkSession, table, before=batch_id)
        merge_lowest_prices(batch, state).write.mode("overwrite").parquet(batch_path(table, batch_id))

    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_lowest_prices(spark: SparkSession, table: str) -> DataFrame:
    """Every product's lowest price so far, when it was first reached, and its number of crawls."""
    return _stored(spark, table).drop("crawls")


def count_new_products(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Store, for every micro-batch, how many listed products of each crawl it is the first to name.

    Only rows loaded within ``ON_TIME`` of their crawl count. In order of loading,
    a crawl that the watermark has passed has no such rows any more.
    """
    on_time = stream.where((F.col("loaded_at") <= F.col("crawl_ts") + F.expr(f"interval {ON_TIME}")) & is_listed())
    new = on_time.select("crawl_ts", "product_id").withWatermark("crawl_ts", ON_TIME).dropDuplicates(["crawl_ts", "product_id"])
    return write_batches(new, table, checkpoint, lambda rows: rows.groupBy("crawl_ts").agg(F.count(F.lit(1)).alias("n_products")))


def count_rows(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Store, for every micro-batch, the rows of each crawl and how many were loaded late."""
    late = F.col("loaded_at") > F.col("crawl_ts") + F.expr(f"interval {ON_TIME}")
    return write_batches(stream, table, checkpoint, lambda rows: rows.groupBy("crawl_ts").agg(
        F.count_if(late).alias("n_late_rows"), F.count(F.lit(1)).alias("n_rows")))


def crawl_counts(products: DataFrame, rows: DataFrame) -> DataFrame:
    """Per crawl: on-time products, late rows and all rows, from what the two counts stored."""
    named = products.groupBy("crawl_ts").agg(F.sum("n_products").alias("n_products"))
    return (rows.groupBy("crawl_ts").agg(F.sum("n_late_rows").alias("n_late_rows"), F.sum("n_rows").alias("n_rows"))
            .join(named, "crawl_ts", "left")
            .select("crawl_ts", F.coalesce("n_products", F.lit(0)).alias("n_products"), "n_late_rows", "n_rows"))
