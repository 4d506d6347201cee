"""Connected components of a graph given as a table of links.

Every node points to a smaller node of its component, at first to itself. In a
round, each node learns the smallest node its neighbours point to and passes it
on to the node it points to itself, and then everybody skips one step ahead.
Chains halve that way, so the number of rounds grows with the logarithm of a
component's length, whatever its shape.

A node with very many links costs no task more than others: minima are taken
map-side first, and joins have one row per node on one side. Each round is
written to the shared work folder, which keeps lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links(a, b)``; the smallest id names a component.

    Links hold both ways; repeated links and links of a node to itself change
    nothing. Rows with a null end are ignored.
    """
    spark = links.sparkSession
    path = work_path(spark, "links")
    ends = links.select("a", "b").dropna()
    ends.union(ends.select("b", "a")).distinct().write.parquet(path)
    both = spark.read.parquet(path)
    points = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")) \
        .select("id", F.least("id", "to").alias("to"))
    path = work_path(spark, "components")
    points.write.parquet(path)
    points = spark.read.parquet(path)
    while True:
        near = (both.join(points.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("to").alias("near")))
        known = points.join(near, "id")
        told = (known.select("id", F.least("to", "near").alias("to"))
                .union(known.select(F.col("to").alias("id"), "near"))
                .groupBy("id").agg(F.min("to").alias("to")))
        ahead = told.select(F.col("id").alias("to"), F.col("to").alias("next"))
        path = work_path(spark, "components")
        (told.join(ahead, "to").select("id", F.least("to", "next").alias("to"))
         .join(points.withColumnRenamed("to", "was"), "id").write.parquet(path))
        points = spark.read.parquet(path)
        if points.where(F.col("to") != F.col("was")).isEmpty():
            return points.select("id", F.col("to").alias("component"))
        points = points.drop("was")
