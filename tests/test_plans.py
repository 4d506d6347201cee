"""Physical-plan checks for the properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import listings, ranking, specs
from vitrine.plans.catalog import catalog
from vitrine.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_combines_on_the_map_side(spark):
    t = Tables(spark, data_dir("sf0.001"))
    for df in (listings.build_listings(t.listing_rows), specs.build_catalog_from_specs(t.product_specs)):
        p = plan(df)
        assert "partial_max" in p, p


def test_scan_is_pruned_and_filtered(spark):
    df = listings.build_listings(Tables(spark, data_dir("sf0.001")).listing_rows)
    p = plan(df)
    assert "PushedFilters: [IsNotNull(product_id)" in p
    assert "fetched_at" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_cleaning_and_scoring_stay_in_the_jvm(spark):
    c = catalog(spark, data_dir("sf0.001"))
    # Planned without adaptive execution, Spark's exchange reuse shows that
    # both rating dimensions share one page-parsing subtree (the same
    # canonical plan is what adaptive execution reuses at run time).
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean = plan(c.clean)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BatchEvalPython" not in clean and "ArrowEvalPython" not in clean
    assert clean.count("MapInPandas") == 1 and "ReusedExchange" in clean, clean
    scored = plan(c.scored())
    assert "Python" not in scored and "MapInPandas" not in scored, scored


def test_global_rank_numbers_every_row_once(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("score"), "id", F.lit("x").alias("extra"))
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = ranking.global_rank(rows, [F.col("score"), F.col("id")], partitions=7)
        found = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(found) == (400_000, 1, 400_000)
