"""CPU and GPU rating dimensions and the joins that attach them.

Lookups run once per distinct name, never per product: names are reduced
with ``distinct`` first, looked up against the captured rating pages, and the
small dimension is joined back. The join is a plain equi-join on
``coalesce(name, '')``; Spark broadcasts the dimension when its measured size
is under the broadcast threshold (AQE re-plans at run time on the real size)
and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ratings import adjust_gpu, gpu_lookup_name, lookup_url
from vitrine.operators.listings import latest_per_key
from vitrine.sources.html import BOTH_RATINGS_FIELDS, both_centred_ratings, explode_html

# Addresses of the rating site's search pages; the name follows '='.
CPU_LOOKUP = "https://notes-materiel.example/cpu_lookup.php?cpu="
GPU_LOOKUP = "https://notes-materiel.example/gpu_lookup.php?gpu="

CPU_KEY = "processeur"
GPU_KEY = "puce_graphique_dediee"


def distinct_keys(catalog: DataFrame, cpu_col: str = CPU_KEY, gpu_col: str = GPU_KEY) -> DataFrame:
    """Distinct CPU and GPU lookup names with product counts; null as ''."""
    pairs = catalog.select(
        F.explode(F.array(
            F.struct(F.lit("cpu").alias("kind"), F.coalesce(cpu_col, F.lit("")).alias("name")),
            F.struct(F.lit("gpu").alias("kind"), F.coalesce(gpu_col, F.lit("")).alias("name")),
        )).alias("k"))
    return pairs.groupBy("k.kind", "k.name").agg(F.count(F.lit(1)).alias("n_products"))


def all_page_ratings(rating_pages: DataFrame) -> DataFrame:
    """Both candidate ratings of every captured lookup page, in one parse.

    ``first_rating`` is read from the first exactly centred cell (the CPU
    rule), ``last_rating`` from the last one (the GPU rule). Failed fetches
    and unreadable cells rate 0. CPU and GPU dimensions share this one
    Python pass.
    """
    ok = rating_pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    read = explode_html(ok, both_centred_ratings, BOTH_RATINGS_FIELDS, keep=["rating_id"])
    return (rating_pages.select("rating_id", "kind", "lookup_url", "fetched_at")
            .join(read, "rating_id", "left")
            .select("rating_id", "kind", "lookup_url", "fetched_at",
                    F.coalesce("first_rating", F.lit(0)).cast("long").alias("first_rating"),
                    F.coalesce("last_rating", F.lit(0)).cast("long").alias("last_rating")))


def page_ratings(rating_pages: DataFrame, kind: str, read: DataFrame | None = None) -> DataFrame:
    """Rating read from every captured lookup page of one kind.

    CPU pages use the first exactly centred cell, GPU pages the last one.
    ``read`` may pass an existing ``all_page_ratings`` result to share it.
    """
    rating = "first_rating" if kind == "cpu" else "last_rating"
    read = all_page_ratings(rating_pages) if read is None else read
    return (read.where(F.col("kind") == kind)
            .select("rating_id", "lookup_url", "fetched_at", F.col(rating).alias("rating")))


def latest_lookups(read: DataFrame) -> DataFrame:
    """Per lookup URL, its latest fetch with kind and both candidate ratings.

    Kind and ratings travel inside the aggregate, so the CPU and GPU
    dimensions both read this exact subtree and Spark runs it, and the page
    parsing under it, once.
    """
    return latest_per_key(read, ["lookup_url"], ["fetched_at", "rating_id"],
                          ["kind", "first_rating", "last_rating"])


def _dimension(names: DataFrame, url: Column, lookups: DataFrame, kind: str) -> DataFrame:
    rating = "first_rating" if kind == "cpu" else "last_rating"
    found = lookups.select("lookup_url", F.when(F.col("kind") == kind, F.col(rating)).alias("rating"))
    return names.withColumn("lookup_url", url).join(found, "lookup_url", "left") \
        .withColumn("rating", F.coalesce("rating", F.lit(0)))


def build_cpu_dim(catalog: DataFrame, rating_pages: DataFrame,
                  read: DataFrame | None = None) -> DataFrame:
    """One CPU rating per distinct raw name; missing or failed lookups rate 0."""
    names = catalog.select(F.coalesce(CPU_KEY, F.lit("")).alias(CPU_KEY)).distinct()
    lookups = latest_lookups(all_page_ratings(rating_pages) if read is None else read)
    return _dimension(names, lookup_url(CPU_KEY, CPU_LOOKUP), lookups, "cpu") \
        .select(CPU_KEY, F.col("rating").cast("long").alias("cpu_benchmark"))


def build_gpu_dim(catalog: DataFrame, rating_pages: DataFrame,
                  read: DataFrame | None = None) -> DataFrame:
    """One adjusted GPU rating per distinct raw name; the key stays raw."""
    names = catalog.select(F.coalesce(GPU_KEY, F.lit("")).alias(GPU_KEY)).distinct()
    lookups = latest_lookups(all_page_ratings(rating_pages) if read is None else read)
    url = lookup_url(gpu_lookup_name(GPU_KEY), GPU_LOOKUP)
    return _dimension(names, url, lookups, "gpu") \
        .select(GPU_KEY, adjust_gpu("rating", GPU_KEY).alias("gpu_benchmark"))


def attach_rating(catalog: DataFrame, dim: DataFrame, key: str, rating: str) -> DataFrame:
    """Left-join a rating on the raw name, null read as '' on both sides.

    Every catalog row appears once; the name keeps its raw value.
    """
    d = dim.select(F.col(key).alias("_k"), rating)
    return (catalog.withColumn("_k", F.coalesce(key, F.lit("")))
            .join(d, "_k", "left").drop("_k"))


def enrich_cpu(catalog: DataFrame, cpu_dim: DataFrame) -> DataFrame:
    return attach_rating(catalog, cpu_dim, CPU_KEY, "cpu_benchmark")


def enrich_gpu(catalog: DataFrame, gpu_dim: DataFrame) -> DataFrame:
    return attach_rating(catalog, gpu_dim, GPU_KEY, "gpu_benchmark")


def overlay_specs(listings: DataFrame, specs_wide: DataFrame) -> DataFrame:
    """Attach wide spec columns by product id; listing columns win a clash."""
    clash = [c for c in specs_wide.columns if c in listings.columns and c != "product_id"]
    return listings.join(specs_wide.drop(*clash), "product_id", "left")


def rated_names(keys: DataFrame, cpu_dim: DataFrame, gpu_dim: DataFrame) -> DataFrame:
    """(kind, name, benchmark, n_products) of every CPU and GPU name but the empty one.

    ``keys`` is what ``distinct_keys`` gives.
    """
    dims = cpu_dim.select(F.lit("cpu").alias("kind"), F.col(CPU_KEY).alias("name"), F.col("cpu_benchmark").alias("benchmark")) \
        .union(gpu_dim.select(F.lit("gpu"), GPU_KEY, "gpu_benchmark"))
    return keys.where("name != ''").join(dims, ["kind", "name"]).select("kind", "name", "benchmark", "n_products")
