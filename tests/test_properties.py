"""Properties: parsing against a plain-Python rule, partition independence,
history monotonicity and score bounds."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import canonical
from tests.conftest import data_dir
from vitrine.functions.text import parse_price
from vitrine.operators import history, listings
from vitrine.plans.catalog import catalog
from vitrine.sources.tables import Tables

_PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def python_price(text):
    if text is None:
        return None
    t = text.strip("€").replace(" ", "").replace(",", ".")
    return float(t) if _PLAIN.fullmatch(t) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789 ,.€ aN-", max_size=12),
    st.builds(lambda a, b: f"{a:,}".replace(",", " ") + f",{b:02d}€", st.integers(0, 99999),
              st.integers(0, 99)),
), min_size=50, max_size=200))
def test_price_parsing_matches_plain_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_price("t")).collect()]
    assert got == [python_price(t) for t in texts]


def test_listings_do_not_depend_on_partitioning(spark):
    rows = Tables(spark, data_dir("sf0.01")).listing_rows
    a = listings.build_listings(rows)
    b = listings.build_listings(rows.repartition(7, "loaded_at").sortWithinPartitions(F.rand(3)))
    assert canonical(a.collect()) == canonical(b.collect())


def test_more_history_never_raises_minimum(spark):
    built = catalog(spark, data_dir("sf0.01")).listings
    full = {r.product_id: r.prix_min for r in history.min_price(built).collect()}
    cut = built.where(F.col("crawl_ts") >= F.lit("2025-06-01").cast("timestamp"))
    short = {r.product_id: r.prix_min for r in history.min_price(cut).collect()}
    assert full.keys() == short.keys()
    for k, v in full.items():
        if short[k] is not None:
            assert v is not None and v <= short[k]


def test_scores_are_bounded_and_sum_their_contributions(spark):
    c = catalog(spark, data_dir("sf0.01"))
    scored = c.scored()
    names = [n for n in scored.columns if n.startswith("c_")]
    for r in scored.collect():
        assert r.score is None or 0.0 <= r.score <= 1.0
        assert abs(sum((r[n] or 0.0) for n in names) - r.total) < 1e-9
