"""Ratings of processors and graphics cards without a rating, from similar names.

Names are compared by their parts, all runs of three characters. Names as
similar as asked must share one of their rarest parts: only so many parts may be
missing from the other name. So only these meet in the join, and common parts such
as those of a maker's name never bring all its products together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import work_path

PART = 3


def name_parts(name: Column | str) -> Column:
    """Distinct runs of three characters of a name, whatever its case and spacing."""
    plain = F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))
    last = F.length(plain) - (PART - 1)
    return F.when(last > 0, F.array_distinct(F.transform(
        F.sequence(F.lit(1), last), lambda i: F.substring(plain, i, PART)))).otherwise(F.array().cast("array<string>"))


def estimate_ratings(names: DataFrame, least: float = 0.5) -> DataFrame:
    """Nearest rated names and their mean rating for every name without one.

    ``names`` holds kind, name, benchmark and n_products, each name of a kind once;
    a benchmark of 0 or null is no rating. Similarity is the number of parts two
    names share by the number of parts of both. ``nearest`` holds all rated names
    of the same kind with the greatest similarity, in binary order. It is null, like
    ``similarity`` and ``benchmark``, if that is below ``least``.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    path = work_path(names.sparkSession, "name-parts")
    names.withColumn("parts", name_parts("name")) \
        .withColumn("rated", F.coalesce(F.col("benchmark") > 0, F.lit(False))).write.parquet(path)
    split = names.sparkSession.read.parquet(path)
    posted = split.select("kind", "name", "rated", F.size("parts").alias("size"), F.explode("parts").alias("part"))
    fame = posted.groupBy("kind", "part").agg(F.count(F.lit(1)).alias("fame"), F.max("rated").alias("any"), F.min("rated").alias("all"))
    # A similar name lacks at most this many parts of the other, so one more must hold a common one.
    prefix = F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    rare = (posted.join(fame, ["kind", "part"]).groupBy("kind", "name", "rated", "size")
            .agg(F.sort_array(F.collect_list(F.struct("fame", "part", "any", "all"))).alias("order"))
            .select("kind", "name", "rated", F.explode(F.slice("order", F.lit(1), prefix.cast("int"))).alias("p"))
            # Parts of rated or unrated names alone bring no two together.
            .where("p.any and not p.all").select("kind", "name", "rated", "p.part"))
    pairs = (rare.where("not rated").select("kind", "part", "name")
             .join(rare.where("rated").select("kind", "part", F.col("name").alias("other")), ["kind", "part"])
             .select("kind", "name", "other").distinct())
    sides = split.select("kind", "name", "parts")
    others = split.select("kind", F.col("name").alias("other"), F.col("parts").alias("other_parts"), F.col("benchmark").alias("rating"))
    common = F.size(F.array_intersect("parts", "other_parts"))
    best = (pairs.join(sides, ["kind", "name"]).join(others, ["kind", "other"])
            .withColumn("similarity", common / (F.size("parts") + F.size("other_parts") - common))
            .where(F.col("similarity") >= least)
            .groupBy("kind", "name", "similarity")
            .agg(F.array_sort(F.collect_list("other")).alias("nearest"), F.avg("rating").alias("benchmark"))
            .groupBy("kind", "name").agg(F.max(F.struct("similarity", "nearest", "benchmark")).alias("best")))
    return (split.where("not rated").select("kind", "name", "n_products").join(best, ["kind", "name"], "left")
            .select("kind", "name", "best.nearest", "best.similarity", "best.benchmark", "n_products"))
