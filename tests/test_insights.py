"""Approximate counts, quantiles, identity groups and the price model."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import identity, price_model
from vitrine.plans import jobs
from vitrine.plans.catalog import catalog
from vitrine.sources.tables import Tables

FOLDER = "sf0.01"


def test_distinct_estimates_within_bounds(spark):
    root = data_dir(FOLDER)
    est = {r.crawl_ts: r.n_distinct for r in jobs.approx_distinct_products_daily(spark, root).collect()}
    exact = {r.crawl_ts: r.n for r in Tables(spark, root).listing_rows.groupBy("crawl_ts")
             .agg(F.count_distinct("product_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_rank_error(spark):
    root = data_dir(FOLDER)
    got = {r.crawl_ts: r for r in jobs.approx_price_quantiles(spark, root).collect()}
    values = {}
    for r in catalog(spark, root).listings.where(F.col("prix").isNotNull()).collect():
        values.setdefault(r.crawl_ts, []).append(r.prix)
    assert got.keys() == values.keys()
    for ts, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ts].n == n
        for q, v in ((0.5, got[ts].p50), (0.9, got[ts].p90)):
            exact = vals[max(0, math.ceil(q * n) - 1)]
            share = sum(x <= v for x in vals) / n
            assert v in vals and (abs(share - q) <= 0.01 or v == exact)


def test_top_labels_counts(spark):
    root = data_dir(FOLDER)
    top = jobs.approx_top_labels(spark, root).collect()
    names = jobs.normalize_columns(spark, root)
    specs = Tables(spark, root).product_specs.join(names, "label") \
        .where(F.col("name") != "").groupBy("name").count().collect()
    true = {r.name: r["count"] for r in specs}
    total = sum(true.values())
    assert len(top) == min(20, len(true))
    for r in top:
        assert abs(r.est - true[r.name]) <= 0.001 * total
    twentieth = sorted(true.values(), reverse=True)[min(20, len(true)) - 1]
    must = {k for k, v in true.items() if v > twentieth + 0.002 * total}
    assert must <= {r.name for r in top}


def test_identity_groups_match_union_find(spark):
    listings = catalog(spark, data_dir(FOLDER)).listings
    got = {r.product_id: (r.group_id, r.size) for r in identity.product_identity_groups(listings).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in listings.select("product_id", "url", "image_url").distinct().collect():
        find(r.product_id)
        for link in (("u", r.url), ("i", r.image_url)):
            if link[1]:
                if link in owner:
                    a, b = find(owner[link]), find(r.product_id)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
                else:
                    owner[link] = r.product_id
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    assert got == want


def test_identity_groups_follow_chains(spark):
    # Made-up listings: a-b share a link, b-c share an image, e-f share only
    # empty image links, which do not count.
    rows = [("a", "u1", "i1"), ("b", "u1", "i2"), ("c", "u3", "i2"), ("c", "u4", None),
            ("d", "u5", "i5"), ("e", "u6", ""), ("f", "u7", "")]
    df = spark.createDataFrame(rows, "product_id string, url string, image_url string")
    got = {r.product_id: (r.group_id, r.size) for r in identity.product_identity_groups(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1),
                   "e": ("e", 1), "f": ("f", 1)}


def test_price_model_finds_the_bargain(spark):
    # Made-up catalog: price is linear in two specs, one product sells at half price.
    rows = [(f"p{i:03d}", float(300 + 40 * (i % 9) + 2 * (i % 17) * 10), i % 9, (i % 17) * 10.0)
            for i in range(80)]
    rows[13] = (rows[13][0], rows[13][1] / 2, rows[13][2], rows[13][3])
    df = spark.createDataFrame(rows, "product_id string, prix double, coeurs int, memoire_ram double")
    model = price_model.fit_price_model(df, features=("coeurs", "memoire_ram"), reg=0.0)
    ranked = price_model.rank_by_discount(model, df, features=("coeurs", "memoire_ram")) \
        .orderBy(F.desc("discount")).first()
    assert ranked.product_id == "p013" and ranked.discount > 0.3
