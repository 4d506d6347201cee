"""The lasting store: repeated runs, late captures and interrupted writes."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import canonical
from tests.conftest import data_dir
from vitrine.operators import catalog_versions, pages
from vitrine.plans import refresh, store
from vitrine.plans.catalog import catalog
from vitrine.sources import writes


def files(folder: str) -> set[str]:
    return {os.path.join(d, n) for d, _, names in os.walk(folder) for n in names}


def root_with(spark, folder, captures):
    """The smallest tables with other page captures."""
    for name in ("listing_rows", "rating_pages"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    captures.write.parquet(f"{folder}/page_captures.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def captures(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/page_captures.parquet")


def test_late_captures_replace_their_day_and_nothing_else(spark, tmp_path, captures):
    # The first run misses a third of all captures, among them listing pages of each day.
    part = root_with(spark, f"{tmp_path}/part", captures.where("capture_id % 3 > 0"))
    folder = f"{tmp_path}/store"
    store.refresh_store(spark, part, folder).collect()
    broken = f"{folder}/listings/write=7"
    spark.read.parquet(f"{folder}/listings/write=0").withColumn("prix", F.lit(1.0)).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")  # as if the write had been interrupted
    whole = store.refresh_store(spark, data_dir("sf0.001"), folder).collect()
    assert canonical(whole) == canonical(store.refresh_store(spark, data_dir("sf0.001")).collect())

    before = files(folder)
    assert canonical(store.refresh_store(spark, data_dir("sf0.001"), folder).collect()) == canonical(whole)
    assert files(folder) == before

    c = catalog(spark, data_dir("sf0.001"))
    days = refresh.listings_by_day(pages.usable(pages.of_kind(captures, "listing")))
    seen = [*c.listings.select("crawl_ts", "product_id", "prix").collect(), *days.select("snapshot_ts", "product_id", "prix").collect()]
    newest = max(d[0] for d in days.select("snapshot_ts").collect())
    specs = {r["url"]: r["specs"] for r in pages.build_catalog(captures).collect()}
    assert {r["product_id"] for r in whole} == {p for ts, p, _ in seen if ts == newest}
    for r in whole:
        own = [(ts, x) for ts, p, x in seen if p == r["product_id"]]
        assert (r["snapshot_ts"], r["n_versions"], r["specs"]) == (newest, len(own), specs.get(r["url"]))
        assert r["prix_min"] == min((x for ts, x in own if ts < newest and x is not None), default=None)


def test_versions_do_not_depend_on_runs(spark, tmp_path, captures):
    for part in (captures.where("capture_id % 2 = 0"), captures):
        read = catalog_versions.read_new_pages(part, f"{tmp_path}/pages")
    once = catalog_versions.read_new_pages(captures, f"{tmp_path}/once")
    found = catalog_versions.catalog_versions(read).collect()
    assert canonical(found) == canonical(catalog_versions.catalog_versions(once).collect())
    before = files(str(tmp_path))
    catalog_versions.read_new_pages(captures, f"{tmp_path}/pages")
    assert files(str(tmp_path)) == before
    assert {r["url"]: r["specs"] for r in found if r["valid_to"] is None} == \
        {r["url"]: r["specs"] for r in pages.build_catalog(captures).collect()}


def test_versions_as_by_walking_through_captures(spark):
    rng = random.Random(4)
    day = lambda i: dt.datetime(2025, 1, 1) + dt.timedelta(days=i)
    # Made-up captures; some pages are stored twice at the same time.
    rows = [(f"u{i % 5}", i, day(rng.randrange(20)), [("poids", rng.choice("ab"))][:rng.randrange(3)]) for i in range(80)]
    want = []
    for url in sorted({r[0] for r in rows}):
        own, found = sorted((r[2], r[1], r[3]) for r in rows if r[0] == url), []
        for at, _, specs in own:
            if found and found[-1][2] == specs:
                found[-1][1] += 1
            else:
                found.append([at, 1, specs])
        ends = [f[0] for f in found[1:]] + [None]
        want += [(url, i, f[0], end, f[1], f[2]) for i, (f, end) in enumerate(zip(found, ends), 1)]
    read = spark.createDataFrame(rows, "url string, capture_id long, fetched_at timestamp, specs array<struct<name:string,value:string>>")
    found = catalog_versions.catalog_versions(read.repartition(3)).collect()
    assert sorted((*r[:5], [tuple(s) for s in r["specs"]]) for r in found) == sorted(want, key=lambda r: r[:2])


def test_no_captures_at_all(spark, tmp_path, captures):
    empty = root_with(spark, f"{tmp_path}/empty", captures.limit(0))
    assert store.refresh_store(spark, empty).count() == 0
    assert store.catalog_versions(spark, empty).count() == 0
    assert refresh.refresh_listings(spark, empty).count() == 0


def test_last_write_of_a_version_counts(spark, tmp_path):
    table = f"{tmp_path}/t"
    assert writes.read_writes(spark, table) is None
    for rows in ([(1, "a"), (1, "b"), (2, "c")], [(2, "d")]):
        writes.add_write(spark.createDataFrame(rows, "version long, x string"), table)
    assert sorted(map(tuple, writes.last_versions(writes.read_writes(spark, table)).collect())) == [(1, "a"), (1, "b"), (2, "d")]


def test_frontier_of_a_huge_last_page(spark):
    # A made-up page that names an absurd last page.
    page = '<a aria-label="Next" rel="2000000000">x</a>'
    row = (1, "https://s.example/rayon/", "listing", dt.datetime(2025, 1, 1), 200, page)
    rows = spark.createDataFrame([row], "capture_id long, url string, kind string, fetched_at timestamp, status int, html string")
    assert len({r["page_no"] for r in pages.page_frontier(rows).limit(25_000).collect()}) == 25_000
    assert sorted(r["page_no"] for r in pages.page_frontier(rows, cap=25_001).collect()) == list(range(1, 25_002))
