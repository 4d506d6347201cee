"""Products that another one beats whatever the weights, and which one to buy instead.

A product beats another if none of its measures is worse and one is better. A
beaten product can never come first, so only the unbeaten ones are worth
weighing against each other.

Most products are beaten by a near neighbour, so every batch first drops what
its own rows beat; what is left of all batches is compared in blocks. Blocks
meet pairwise, so no task holds more than two of them. Within a block, rivals lie
in order of price in small groups, and a group whose best values don't reach a
product is skipped.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import work_path

# Ship these functions with the tasks, so Python workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWER_IS_BETTER = ("prix", "poids")
HIGHER_IS_BETTER = ("cpu_benchmark", "gpu_benchmark", "memoire_ram", "ssd_size")
GROUP = 128
_PART = 2048


def first_beating(rows: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """For each row the first rival that beats it, or -1; smaller values are better."""
    found = np.full(len(rows), -1)
    left = np.arange(len(rows))
    for at in range(0, len(rivals), GROUP):
        group = rivals[at:at + GROUP]
        reached = left[(group.min(axis=0) <= rows[left]).all(axis=1)]
        for start in range(0, len(reached), _PART):
            some = reached[start:start + _PART]
            values = rows[some, None]
            beats = (group <= values).all(axis=2) & (group < values).any(axis=2)
            found[some] = np.where(beats.any(axis=1), at + beats.argmax(axis=1), -1)
        left = left[found[left] < 0]
    return found


def _costs(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["costs"].to_numpy()).astype(float)


def _unbeaten(batches):
    for rows in batches:
        if len(rows):
            rows = rows.sort_values(["prix", "product_id"])
            costs = _costs(rows)
            yield rows[first_beating(costs, costs) < 0]


BETTER = "product_id string, better_prix double, better_id string"


def _cheapest(rows: pd.DataFrame, rivals: pd.DataFrame) -> pd.DataFrame:
    """The cheapest rival of one block that beats each row, for rows that have one."""
    if rows.empty or rivals.empty:
        return pd.DataFrame({c.split()[0]: [] for c in BETTER.split(", ")})
    rivals = rivals.sort_values(["prix", "product_id"])
    found = first_beating(_costs(rows), _costs(rivals))
    beaten = found >= 0
    better = rivals.iloc[found[beaten]]
    return pd.DataFrame({"product_id": rows["product_id"].to_numpy()[beaten],
                         "better_prix": better["prix"].to_numpy(), "better_id": better["product_id"].to_numpy()})


def cheapest_better(rows: DataFrame, rivals: DataFrame, block_rows: int) -> DataFrame:
    """(product_id, better_prix, better_id): the cheapest rival that beats each row that has one."""
    tall, wide = (max(1, math.ceil(df.count() / block_rows)) for df in (rows, rivals))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int):
        return (df.withColumn(own, F.pmod(F.xxhash64("product_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).groupBy("row_block", "rival_block"))

    found = (dealt(rows, "row_block", tall, "rival_block", wide)
             .cogroup(dealt(rivals, "rival_block", wide, "row_block", tall)).applyInPandas(_cheapest, BETTER))
    best = F.min(F.struct("better_prix", "better_id")).alias("best")
    return found.groupBy("product_id").agg(best).select("product_id", "best.*")


def better_buys(products: DataFrame, block_rows: int = 20_000) -> DataFrame:
    """Per product the cheapest unbeaten one that beats it, and what that saves.

    Price and weight count as better when lower, ratings, memory and disk when
    higher. Products that lack one of these measures neither appear nor compete,
    and products equal in all of them don't beat each other. ``better_id`` and
    ``saving`` are null for unbeaten products; of equally cheap better ones, the
    smallest id counts. ``products`` has one row per product.
    """
    spark = products.sparkSession
    measures = [*LOWER_IS_BETTER, *HIGHER_IS_BETTER]
    costs = F.array(*[F.col(c).cast("double") * (1 if c in LOWER_IS_BETTER else -1) for c in measures])
    path = work_path(spark, "measured-products")
    products.dropna(subset=measures).select("product_id", F.col("prix").cast("double").alias("prix"), costs.alias("costs")) \
        .write.parquet(path)
    measured = spark.read.parquet(path)
    path = work_path(spark, "unbeaten-in-batch")
    measured.mapInPandas(_unbeaten, measured.schema).write.parquet(path)
    # Read twice, because a table can't be grouped together with itself.
    rows, rivals = spark.read.parquet(path), spark.read.parquet(path)
    path = work_path(spark, "unbeaten")
    rows.join(cheapest_better(rows, rivals, block_rows), "product_id", "left_anti").write.parquet(path)
    better = cheapest_better(measured, spark.read.parquet(path), block_rows)
    return measured.join(better, "product_id", "left").select(
        "product_id", "prix", "better_id", (F.col("prix") - F.col("better_prix")).alias("saving"))
