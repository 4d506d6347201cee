"""Snapshots, CSV backups, the table cache and the asset store on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vitrine.operators import assets
from vitrine.operators.cleaning import add_columns, fill_defaults
from vitrine.sources import snapshots


def _listings(spark, day, prices):
    rows = [(dt.datetime(2025, 1, day), f"p{i}", f"https://s.example/{i},x.html",
             None if i % 2 else "", p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "snapshot_ts timestamp, product_id string, url string, "
                                       "image_url string, prix double")


def test_snapshot_versions_replace_only_their_day(spark, scratch):
    store = f"{scratch}/snap"
    snapshots.write_snapshot(_listings(spark, 1, [1.0, 2.0]), store)
    snapshots.write_snapshot(_listings(spark, 2, [3.0]), store)
    snapshots.write_snapshot(_listings(spark, 2, [4.0, 5.0]), store)
    hist = snapshots.read_history(spark, store)
    per_day = {r.snapshot_ts.day: r["count"] for r in hist.groupBy("snapshot_ts").count().collect()}
    assert per_day == {1: 2, 2: 2}


def test_csv_backup_round_trip(spark, scratch):
    rows = _listings(spark, 1, [1299.9, None]).drop("snapshot_ts")
    path = snapshots.export_listings_csv(rows, f"{scratch}/csv", 1735689600)
    assert path.endswith("get_laptops_urls_1735689600.csv")
    with open(path, encoding="utf-8") as fh:
        assert fh.readline().strip() == ",url,image_url,prix"
    back = snapshots.read_listings_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    hist = snapshots.read_csv_history(spark, f"{scratch}/csv")
    assert {r.version for r in hist.collect()} == {1735689600}


def test_cached_table_reuses_then_versions(spark, scratch):
    calls = []

    def compute():
        calls.append(1)
        return spark.range(len(calls))

    first = snapshots.cached_table(spark, scratch, "t", compute)
    again = snapshots.cached_table(spark, scratch, "t", compute)
    forced = snapshots.cached_table(spark, scratch, "t", compute, overwrite=True)
    assert (first.count(), again.count(), forced.count(), len(calls)) == (1, 1, 2, 2)


def test_asset_sync_is_idempotent(spark, scratch):
    # Made-up listings, store and image fetches for the test.
    now = dt.datetime(2025, 1, 1)
    current = spark.createDataFrame([("p1", "i1"), ("p2", "i2"), ("p3", ""), ("p4", "i4")],
                                    "product_id string, image_url string")
    base = spark.createDataFrame([("p2.jpg", "p2", now, 3, bytearray(b"abc"))],
                                 "filename string, product_id string, stored_at timestamp, "
                                 "n_bytes long, content binary")
    fetches = spark.createDataFrame([
        ("i1", now, 200, "image/jpeg", bytearray(b"\xff\xd8one")),
        ("i1", now + dt.timedelta(days=1), 200, "image/jpeg", bytearray(b"\xff\xd8newer")),
        ("i4", now, 200, "text/html", bytearray(b"<html>")),
    ], "image_url string, fetched_at timestamp, status int, content_type string, content binary")
    first = assets.sync_assets(current, fetches, base, f"{scratch}/added", f"{scratch}/s1").collect()
    assert [(r.filename, r.n_bytes) for r in first] == [("p1.jpg", 7)]
    second = assets.sync_assets(current, fetches, base, f"{scratch}/added", f"{scratch}/s2").collect()
    assert second == []
    todo = assets.missing_assets(current, assets.stored_assets(spark, base, f"{scratch}/added"))
    assert [r.product_id for r in todo.collect()] == ["p4"]


def test_add_columns_and_defaults(spark):
    df = spark.createDataFrame([("a", None)], "x string, usb string")
    out = fill_defaults(add_columns(df, ["usb", "poids"]))
    assert out.columns == ["x", "usb", "poids"] and tuple(out.first()) == ("a", "", None)
    assert out.select(F.col("poids")).first()[0] is None


def test_export_job_round_trips_the_latest_crawl(spark):
    from tests.compare import canonical
    from tests.conftest import data_dir
    from vitrine.plans import refresh
    from vitrine.plans.catalog import catalog

    for folder in ("sf0.01", "odd"):
        root = data_dir(folder)
        back = refresh.export_snapshot_csv(spark, root)
        c = catalog(spark, root)
        now = c.listings.where(F.col("crawl_ts") == c.latest) \
            .select("product_id", "url", "image_url", "prix")
        assert canonical(back.collect()) == canonical(now.collect()), folder
