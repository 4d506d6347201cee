"""Rules that ordinary crawl data rarely exercises, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from vitrine.operators import assets, identity, listings, specs
from vitrine.operators.components import connected_components
from vitrine.sources import html, snapshots


def test_latest_capture_counts_without_chosen_names(spark):
    old, new = datetime(2025, 1, 1), datetime(2025, 2, 1)
    rows = spark.createDataFrame(
        [("lp1", old, 0, "Marque", "Dell"), ("lp1", new, 0, "Webcam", "oui"), ("lp2", new, 0, "Webcam", "non"),
         ("lp3", new, 0, "Marque", "Asus")],
        "product_id string, captured_at timestamp, pos int, label string, value string")
    found = {r["product_id"]: r["marque"] for r in specs.build_catalog_from_specs(rows).collect()}
    assert found == {"lp1": None, "lp2": None, "lp3": "Asus"}


def test_malformed_pages_keep_their_other_blocks():
    # Deliberately broken markup.
    page = ('<![x[ odd ]><a aria-label="Next" rel="' + "9" * 5000 + '"></a>'
            '<div id="results"><div class="panel"><div class="row"><img alt="Shop">'
            '<a class="price" href="http://[bad/x">1</a></div></div></div>')
    assert html.max_page(page) == [(None,)]
    assert html.first_offer(page, "https://site.example/p") == [("Shop", None)]
    assert html.integer("-007") == -7 and html.integer("0" * 5000 + "1") == 1 and html.integer("1.5") is None


def test_csv_backup_round_trip(spark, scratch):
    rows = [(" i1 ", 'a "quoted", text', "two\nlines", 1.5), ("i2", "", None, None), ("i3", ' "', "x,y ", 0.1)]
    df = spark.createDataFrame(rows, "product_id string, url string, image_url string, prix double")
    back = snapshots.read_listings_csv(spark, snapshots.export_listings_csv(df, scratch, 1)).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_listing_without_link_stays_listed(spark):
    day = datetime(2025, 1, 1)
    rows = spark.createDataFrame(
        [(day, 1, 1, "lp1", None, None, "5€", day), (day, 1, 2, "lp2", "/tablette/x", None, None, day)],
        "crawl_ts timestamp, page_no int, pos int, product_id string, href string, image_url string, "
        "price_text string, loaded_at timestamp")
    assert [(r["product_id"], r["url"], r["prix"]) for r in listings.build_listings(rows).collect()] == \
        [("lp1", None, 5.0)]
    assert listings.filter_listing_blocks(rows).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    found = connected_components(links).agg(F.count("id"), F.count_distinct("component")).first()
    assert tuple(found) == (301, 1)


def test_products_linked_by_a_chain_form_one_group(spark):
    rows = spark.createDataFrame([("lp1", "u1", "a"), ("lp2", "u1", "b"), ("lp3", "u2", "b"), ("lp4", None, "")],
                                 "product_id string, url string, image_url string")
    found = {r["product_id"]: (r["group_id"], r["size"]) for r in identity.product_identity_groups(rows).collect()}
    assert found == {"lp1": ("lp1", 3), "lp2": ("lp1", 3), "lp3": ("lp1", 3), "lp4": ("lp4", 1)}


def test_the_latest_image_of_each_missing_product_is_stored(spark):
    at = lambda day: None if day is None else datetime(2025, 1, day)
    current = spark.createDataFrame([("a", "u1"), ("b", "u1"), ("c", "u2"), ("d", "u3"), ("e", "u4"), ("f", None)],
                                    "product_id string, image_url string")
    stored = spark.createDataFrame([("d.jpg",)], "filename string")
    jpeg = "image/jpeg"
    fetches = spark.createDataFrame([
        ("u1", at(1), 200, jpeg, b"longer but old"), ("u1", at(2), 200, jpeg, b"ab"), ("u1", at(2), 200, jpeg, b"ac"),
        ("u1", at(2), 200, jpeg, b"ac"), ("u1", at(2), 200, jpeg, b"z"), ("u1", at(3), 200, "text/html", b"page"),
        ("u1", at(4), 500, None, None), ("u2", None, 200, jpeg, b"undated"), ("u3", at(1), 200, jpeg, b"stored before"),
    ], "image_url string, fetched_at timestamp, status int, content_type string, content binary")
    found = {tuple(r) for r in assets.new_assets(current, stored, fetches)
             .select("filename", "stored_at", "n_bytes", F.col("content").cast("string")).collect()}
    assert found == {("a.jpg", at(2), 2, "ac"), ("b.jpg", at(2), 2, "ac"), ("c.jpg", None, 7, "undated")}
