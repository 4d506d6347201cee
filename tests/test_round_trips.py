"""Exact round trips: pages rendered by Spark from the stored tables are
extracted back to the same rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import canonical
from tests.conftest import data_dir
from vitrine.operators import pages, specs
from vitrine.operators.listings import SITE_PRODUCT_ROOT
from vitrine.sources.tables import Tables


def _escape(c):
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        c = F.replace(c, F.lit(ch), F.lit(ent))
    return c


def _render_spec_pages(product_specs):
    """One product page per product from its latest capture's spec rows."""
    w = Window.partitionBy("product_id")
    latest = product_specs.withColumn("_m", F.max("captured_at").over(w)) \
        .where(F.col("captured_at") == F.col("_m")).dropDuplicates(["product_id", "pos"])
    th = F.when(F.col("label").isNull(), F.lit("<td colspan=\"2\">no label</td>")) \
        .otherwise(F.concat(F.lit('<th scope="row">'), _escape(F.col("label")), F.lit("</th>")))
    td = F.when(F.col("value").isNull(), F.lit("")) \
        .otherwise(F.concat(F.lit("<td>"), _escape(F.col("value")), F.lit("</td>")))
    rows = latest.select("product_id", "pos", F.concat(F.lit("<tr>"), th, td, F.lit("</tr>")).alias("tr"))
    body = rows.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "tr"))).alias("trs"))
    html = F.concat(F.lit('<html><body><div id="specs"><table><tr><th colspan="2">Section</th></tr>'),
                    F.concat_ws("", F.transform("trs", lambda x: x["tr"])),
                    F.lit("</table></div></body></html>"))
    return body.select(
        F.monotonically_increasing_id().alias("capture_id"),
        F.concat(F.lit(SITE_PRODUCT_ROOT), F.col("product_id"), F.lit(".html")).alias("url"),
        F.lit("product").alias("kind"), F.current_timestamp().alias("fetched_at"),
        F.lit(200).alias("status"), html.alias("html"))


def test_spec_pages_round_trip(spark):
    for folder in ("sf0.01", "odd"):
        stored = Tables(spark, data_dir(folder)).product_specs
        captures = _render_spec_pages(stored)
        got = pages.build_catalog(captures).select(
            F.regexp_extract("url", r"/([^/]+)\.html$", 1).alias("product_id"),
            F.explode("specs").alias("s")).select("product_id", "s.name", "s.value")
        want = specs.dedupe_last(stored).select("product_id", "name", "value")
        assert canonical(got.collect()) == canonical(want.collect()), folder


def _attr(c):
    return F.replace(_escape(c), F.lit('"'), F.lit("&quot;"))


def _render_listing_pages(rows):
    """The latest crawl's listing pages, one block per stored (page, position)."""
    crawl = rows.select(F.max("crawl_ts")).first()[0]
    w = Window.partitionBy("page_url", "pos").orderBy(F.desc("loaded_at"))
    one = rows.where(F.col("crawl_ts") == crawl).withColumn("_r", F.row_number().over(w)) \
        .where(F.col("_r") == 1)
    link = F.when(F.col("href").isNull(), F.lit("")).otherwise(
        F.concat(F.lit('<a class="white" href="'), _attr(F.col("href")), F.lit('">x</a>')))
    gallery = F.when(F.col("image_url").isNull(), F.lit("")).otherwise(
        F.concat(F.lit('<div class="gallery"><a href="'), _attr(F.col("image_url")), F.lit('"></a></div>')))
    button = F.when(F.col("price_text").isNull(), F.lit("")).otherwise(
        F.concat(F.lit('<a class="go">'), _escape(F.col("price_text")), F.lit("</a>")))
    opening = F.when(F.col("product_id").isNull(), F.lit('<div class="product">')).otherwise(
        F.concat(F.lit('<div class="product" id="'), _attr(F.col("product_id")), F.lit('">')))
    block = F.concat(opening, link, gallery, button, F.lit("<p>text</div>"))
    body = one.groupBy("page_url").agg(
        F.array_sort(F.collect_list(F.struct("pos", block.alias("b")))).alias("bs"))
    captures = body.select(
        F.monotonically_increasing_id().alias("capture_id"), F.col("page_url").alias("url"),
        F.lit("listing").alias("kind"), F.current_timestamp().alias("fetched_at"),
        F.lit(200).alias("status"),
        F.concat(F.lit("<html><body><main>"), F.concat_ws("", F.transform("bs", lambda x: x["b"])),
                 F.lit("</main></body></html>")).alias("html"))
    return one, captures


def test_listing_pages_round_trip(spark):
    from vitrine.functions.text import canonical_url, parse_price
    from vitrine.operators.listings import is_laptop_block

    for folder in ("sf0.01", "odd"):
        one, captures = _render_listing_pages(Tables(spark, data_dir(folder)).listing_rows)
        got = pages.extract_listings(captures).select("product_id", "url", "image_url", "price_text", "prix")
        want = one.where(is_laptop_block()).select(
            "product_id", canonical_url("href", SITE_PRODUCT_ROOT).alias("url"), "image_url",
            "price_text", parse_price("price_text").alias("prix"))
        assert canonical(got.collect()) == canonical(want.collect()), folder
