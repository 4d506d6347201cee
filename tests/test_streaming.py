"""Streaming ingestion: late, repeated and re-delivered rows, and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import canonical
from vitrine.operators.listings import build_listings
from vitrine.streaming import jobs, state
from vitrine.streaming import listings as L
from vitrine.streaming.sink import read_batches

SCHEMA = ("crawl_ts timestamp, page_url string, page_no int, pos int, product_id string, "
          "href string, image_url string, price_text string, fetched_at timestamp, loaded_at timestamp")


def _rows():
    # Made-up listing rows for the test: repeats, a re-delivery, a late row
    # that changes an earlier crawl, an advert and a tablet.
    d1, d2 = dt.datetime(2025, 1, 1, 3), dt.datetime(2025, 1, 2, 3)
    h = dt.timedelta(hours=1)
    r = [
        (d1, "u1", 1, 1, "p1", "/pc/a.html", "i1", "1 000,00€", d1, d1 + h),
        (d1, "u1", 1, 1, "p1", "/pc/a.html", "i1", "1 000,00€", d1, d1 + h),
        (d1, "u1", 1, 2, "p2", "/tablette/t.html", None, "99€", d1, d1 + h),
        (d1, "u1", 1, 3, None, None, None, None, d1, d1 + h),
        (d2, "u1", 1, 1, "p1", "/pc/a.html", "i1", "900,00€", d2, d2 + h),
        (d2, "u1", 1, 1, "p1", "/pc/a.html", "i1", "900,00€", d2, d2 + 2 * h),
        (d2, "u2", 2, 1, "p3", "/pc/c.html", "", None, d2, d2 + h),
        (d1, "u2", 2, 0, "p1", "/pc/a.html", "i1", "800,00€", d1, d2 + 100 * h),
    ]
    return r


def test_batches_and_restart_match_batch_job(spark, scratch):
    rows = _rows()
    feed = f"{scratch}/feed"
    for i, chunk in enumerate([rows[:3], rows[3:5], rows[5:7], rows[7:]]):
        spark.createDataFrame(chunk, SCHEMA).write.mode("overwrite").parquet(f"{feed}/part={i}")
        if i == 1:
            # Stop after the first two files, then resume from the checkpoint.
            stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{feed}/part=*")
            L.ingest_listing_history(stream, f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{feed}/part=*")
    L.ingest_listing_history(stream, f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    # Re-running with everything committed adds nothing.
    L.ingest_listing_history(stream, f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    got = L.read_listing_snapshots(spark, f"{scratch}/table")
    want = build_listings(spark.createDataFrame(rows, SCHEMA))
    cols = ["crawl_ts", "product_id", "url", "image_url", "prix"]
    assert canonical(got.select(cols).collect()) == canonical(want.select(cols).collect())
    p1 = got.where((F.col("product_id") == "p1") & (F.col("crawl_ts") == rows[0][0])).first()
    assert p1.prix == 800.0
    alerts = L.price_drop_alerts(got).collect()
    assert [(a.product_id, a.prix, a.prev_min) for a in alerts] == []
    firsts = {r.product_id: r for r in L.first_appearances(got).collect()}
    assert firsts["p1"].prix == 800.0 and firsts["p3"].image_url == ""


def test_compaction_keeps_results(spark, scratch):
    from vitrine.streaming.sink import compact

    rows = _rows()
    feed = f"{scratch}/feed"
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    for i, chunk in enumerate([rows[:4], rows[4:]]):
        spark.createDataFrame(chunk, SCHEMA).write.mode("overwrite").parquet(f"{feed}/part={i}")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{feed}/part=*")
        L.ingest_listing_history(stream, table, ck).awaitTermination()
        if i == 0:
            assert compact(spark, table, L.fold_listings) is not None
    got = L.read_listing_snapshots(spark, table)
    want = build_listings(spark.createDataFrame(rows, SCHEMA))
    cols = ["crawl_ts", "product_id", "url", "image_url", "prix"]
    assert canonical(got.select(cols).collect()) == canonical(want.select(cols).collect())
    compact(spark, table, L.fold_listings)
    again = L.read_listing_snapshots(spark, table)
    assert canonical(again.select(cols).collect()) == canonical(want.select(cols).collect())


def _feed(spark, folder, chunks):
    for i, chunk in chunks:
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(f"{folder}/part={i}")
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part=*")


def _lowest(spark, rows):
    """Lowest price, when it was reached and number of crawls of each product, from its listings."""
    found = {}
    for r in build_listings(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r.product_id, []).append((r.prix, r.crawl_ts))
    lowest = {p: min((x for x in xs if x[0] is not None), default=(None, None)) for p, xs in found.items()}
    return {(p, *lowest[p], len(xs)) for p, xs in found.items()}


def test_lowest_prices_outlive_a_run(spark, scratch):
    rows = _rows()
    # Made-up rows: after the restart only p3 is named, then p1 again by a late correction upwards.
    d1, d3 = rows[0][0], dt.datetime(2025, 1, 3, 3)
    new = [(d3, "u2", 2, 1, "p3", "/pc/c.html", "", "50,00€", d3, d3)]
    late = [(d1, "u9", 9, 1, "p1", "/pc/a.html", "i1", "2 000,00€", d1, d3)]
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    stored = lambda: state.read_lowest_prices(spark, table)
    state.update_lowest_prices(_feed(spark, f"{scratch}/feed", enumerate([rows[:4], rows[4:]])), table, checkpoint).awaitTermination()
    assert {tuple(r) for r in stored().collect()} == _lowest(spark, rows)
    for i, (chunk, named) in enumerate([(new, "p3"), (late, "p1")], 2):
        state.update_lowest_prices(_feed(spark, f"{scratch}/feed", [(i, chunk)]), table, checkpoint).awaitTermination()
        assert [r.product_id for r in spark.read.parquet(f"{table}/batch={i}").collect()] == [named]
    assert {tuple(r) for r in stored().collect()} == _lowest(spark, [*rows, *new, *late])


def test_crawl_counts_forget_old_crawls_and_count_late_rows(spark, scratch):
    day = lambda i: dt.datetime(2025, 1, 1, 3) + dt.timedelta(days=i)
    row = lambda i, p, loaded, href="/pc/a.html": (day(i), "u", 1, 1, p, href, None, None, day(i), loaded)
    # Made-up rows in order of loading, one file a day: each crawl lists three products, twice, a tablet and an advert.
    chunks = [[row(i, f"p{k % 3}", day(i)) for k in range(6)] + [row(i, "t", day(i), "/tablette/t.html"), row(i, None, day(i))]
              for i in range(12)]
    chunks[2].append(row(0, "p9", day(2)))  # two days late still counts
    chunks[9].append(row(1, "p8", day(9)))
    feed = _feed(spark, f"{scratch}/feed", enumerate(chunks))
    query = state.count_new_products(feed, f"{scratch}/products", f"{scratch}/products-checkpoint")
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 15
    state.count_rows(feed, f"{scratch}/rows", f"{scratch}/rows-checkpoint").awaitTermination()
    found = state.crawl_counts(read_batches(spark, f"{scratch}/products"), read_batches(spark, f"{scratch}/rows")).collect()
    assert sorted(map(tuple, found)) == [(day(i), 4 if i == 0 else 3, int(i == 1), 9 if i < 2 else 8) for i in range(12)]


def test_registered_stream_resumes(spark, scratch):
    rows, root = _rows(), f"{scratch}/tables"
    for i, chunk in enumerate([rows[:5], rows[5:]]):
        spark.createDataFrame(chunk, SCHEMA).write.mode("append").parquet(f"{root}/listing_rows.parquet")
        found = jobs.stream_running_min_price(spark, root, store=f"{scratch}/store")
        counts = jobs.stream_crawl_counts(spark, root, store=f"{scratch}/counts")
    assert {tuple(r) for r in found.collect()} == _lowest(spark, rows)
    d1, d2 = rows[0][0], rows[4][0]
    assert sorted(map(tuple, counts.collect())) == [(d1, 1, 1, 5), (d2, 2, 0, 3)]
