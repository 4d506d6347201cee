"""Product images: which are missing, and appending the captured ones.

Both steps are anti-joins on the file name against the stored assets, so a
rerun finds nothing left to store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.listings import latest_per_key
from vitrine.sources.fs import list_names


def missing_assets(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Current products with an image link but no stored '<id>.jpg'."""
    wanted = (current.where(F.col("image_url").isNotNull() & (F.col("image_url") != ""))
              .select("product_id", F.concat("product_id", F.lit(".jpg")).alias("filename"),
                      "image_url"))
    return wanted.join(stored.select("filename"), "filename", "left_anti") \
        .select("product_id", "filename", "image_url")


def image_payloads(fetches: DataFrame, wanted: DataFrame) -> DataFrame:
    """Latest good JPEG fetch of each of the ``wanted(image_url)`` links (ties: longer, then greater bytes).

    Time and length choose the fetch. Image bytes are moved only for chosen
    fetches, and compared only among those that are equal in both.
    """
    good = fetches.where((F.col("status") == 200) & (F.col("content_type") == "image/jpeg")
                         & F.col("content").isNotNull()).withColumn("_len", F.length("content"))
    chosen = (latest_per_key(good, ["image_url"], ["fetched_at", "_len"], ["fetched_at", "_len"])
              .join(wanted, "image_url", "left_semi").toDF("_url", "_at", "_size"))
    same = (F.col("image_url") == F.col("_url")) & F.col("fetched_at").eqNullSafe(F.col("_at")) & (F.col("_len") == F.col("_size"))
    return (good.join(chosen, same, "left_semi").groupBy("image_url", "fetched_at")
            .agg(F.max("content").alias("content")))


def new_assets(current: DataFrame, stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Rows to append to the asset store: one per missing product with a payload."""
    todo = missing_assets(current, stored)
    return (todo.join(image_payloads(fetches, todo.select("image_url")), "image_url")
            .select("filename", "product_id", F.col("fetched_at").alias("stored_at"),
                    F.length("content").cast("long").alias("n_bytes"), "content"))


def stored_assets(spark, base: DataFrame | None, added_path: str) -> DataFrame:
    """The asset store: an optional read-only base plus the appended layer."""
    cols = ["filename", "product_id", "stored_at", "n_bytes", "content"]
    layers = [base.select(*cols)] if base is not None else []
    if any(n.endswith(".parquet") for n in list_names(spark, added_path)):
        layers.append(spark.read.parquet(added_path).select(*cols))
    if not layers:
        return spark.createDataFrame([], "filename string, product_id string, stored_at timestamp, "
                                         "n_bytes long, content binary")
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out


def sync_assets(current: DataFrame, fetches: DataFrame, base: DataFrame | None,
                added_path: str, staging_path: str) -> DataFrame:
    """Append the missing images to the store's writable layer.

    New rows are first written to ``staging_path`` (a fresh folder), then
    appended to ``added_path``; the staged rows are returned. Running it
    again right after finds every file stored and appends nothing.
    """
    spark = current.sparkSession
    stored = stored_assets(spark, base, added_path)
    new_assets(current, stored, fetches).write.parquet(staging_path)
    added = spark.read.parquet(staging_path)
    added.write.mode("append").parquet(added_path)
    return added
