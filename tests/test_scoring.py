"""Scoring, explanations, histogram and paging on hand-written rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.operators import ranking

RULES = ("prix_min", "gpu_benchmark", "taille", "marque")


@pytest.fixture
def catalog(spark):
    rows = [("a", 550.0, 500.0, 0, 13.3, "Acer"),
            ("b", 1000.0, 1000.0, 2000, 15.6, "Dell"),
            ("c", 1600.0, 1500.0, 4000, 17.3, "MSI"),
            ("d", None, 100.0, 9000, 14.0, "Dell")]
    return spark.createDataFrame(rows, "product_id string, prix double, prix_min double, "
                                       "gpu_benchmark long, taille double, marque string")


def test_text_line_is_capped(spark):
    names = [f"rule{i:02d}" for i in range(30)]
    df = spark.createDataFrame([("p", *[1.0 + i / 100 for i in range(30)])],
                               ["product_id", *["c_" + n for n in names]]).withColumn("total", F.lit(1.0))
    line = ranking.explain_text(df, names).first().pos_line
    assert len(line) > 100 and not line.endswith(" / ") and len(line) < 120


def test_pages_tile_the_ranking(spark):
    rows = [(f"p{i:03d}", None if i % 7 == 0 else float(i % 13)) for i in range(53)]
    df = spark.createDataFrame(rows, "product_id string, score double")
    full = ranking.rank_products(df).orderBy("rank").collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [r.product_id for r in full] == [r[0] for r in expected]
    assert [r["rank"] for r in full] == list(range(1, 54))
    paged = []
    for start in range(0, 60, 5):
        page = ranking.rank_page(df, start=start, n=5).orderBy("rank").collect()
        assert all(r.page == start // 5 + 1 for r in page)
        paged += [r.product_id for r in page]
    assert paged == [r.product_id for r in full]
    with pytest.raises(ValueError):
        ranking.rank_page(df, start=-5)
