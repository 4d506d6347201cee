"""HTML extraction on hand-written pages with the site's page shapes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.operators import pages
from vitrine.sources import html as H

# Made-up pages for the test, in the shapes the site serves.
LISTING = """<script>var t='<div class="product" id="tpl"><p>';/* </p> */</script>
<div class="product featured" id="p1">
  <a class="white" href="/pc/x15.html">X15 &amp; dock</a>
  <div class="gallery"><a href="http://img.example.com/p1.jpg"></a></div>
  <a class="go">1 299,90€</a>
  <p class="teaser">unclosed text
</div>
<div class="product" id="p2"><a class="white" href="/pc/y13.html">Y13</a></div>
<div class="product" id="p3"><a class="white" href="/tablette/z10.html">Z10</a></div>
<div class="product">advert</div>
<a aria-label="Next" rel="2"></a><a aria-label="Next" rel="42 nofollow"></a>"""

PRODUCT = """<div id="specs"><table>
  <tr><th colspan="2">Section</th></tr>
  <tr><th scope="row">Poids</th><td>9 kg</td></tr>
  <tr><td colspan="2">no label</td></tr>
  <tr><th scope="row"> Poids </th><td><b>2.1</b>&nbsp;kg</td></tr>
  <tr><th scope="row">Webcam</th></tr>
</table></div>
<div id="results"><div class="panel"><div class="row">
  <img alt="X15"><a class="price" href="/go/1"><img alt="Shop"></a>
</div><div class="row"><img alt="Other"></div></div></div>"""

RATING = """<td style="text-align: center"><span>8000</span></td>
<td style="text-align:center"><span>1</span></td>
<td style="text-align: center"><span> 10001 </span></td>"""


def test_listing_blocks():
    blocks = H.listing_blocks(LISTING)
    assert [b[:2] for b in blocks] == [(0, "p1"), (1, "p2"), (2, "p3")]
    assert blocks[0][2:] == ("/pc/x15.html", "http://img.example.com/p1.jpg", "1 299,90€")
    assert blocks[1][3:] == (None, None)
    assert H.max_page(LISTING) == [(42,)]
    assert H.max_page("<a aria-label='Next'>x</a>") == [(None,)]


def test_spec_rows_offer_and_ratings():
    assert H.spec_rows(PRODUCT) == [(1, "Poids", "9 kg"), (3, " Poids ", "2.1 kg"), (4, "Webcam", None)]
    assert H.first_offer(PRODUCT, "https://s.example/pc/x.html") == [("Shop", "https://s.example/go/1")]
    assert H.offer_rows(PRODUCT) == [("Shop", True), ("Other", False)]
    assert H.first_centred_rating(RATING) == [(8000,)]
    assert H.last_centred_rating(RATING) == [(10001,)]
    assert H.first_centred_rating("<td style='text-align: center'><span>N/A</span></td>") == [(0,)]
    assert H.last_centred_rating("<p>none</p>") == [(0,)]


def test_extraction_jobs(spark):
    caps = spark.createDataFrame([
        (1, "https://s.example/rayon/a/", "listing", 200, LISTING),
        (2, "https://s.example/pc/x.html", "product", 200, PRODUCT),
        (3, "https://s.example/pc/y.html", "product", 500, None),
    ], "capture_id long, url string, kind string, status int, html string") \
        .withColumn("fetched_at", F.current_timestamp())
    got = pages.extract_listings(caps, "https://root.example/").orderBy("pos").collect()
    assert [(r.pos, r.product_id, r.url, r.prix) for r in got] == [
        (0, "p1", "https://root.example/x15.html", 1299.9),
        (1, "p2", "https://root.example/y13.html", None)]
    specs = sorted(pages.extract_specs(caps).collect(), key=lambda r: r.label)
    assert [(r.label, r.pos, r.value) for r in specs] == [("Poids", 3, "2.1 kg"), ("Webcam", 4, None)]
    retry = pages.retry_frontier(caps).collect()
    assert [(r.url, r.attempts, r.last_status, r.give_up) for r in retry] == [
        ("https://s.example/pc/y.html", 1, 500, False)]


def test_rows_of_many_pages_are_handed_on_in_small_batches(monkeypatch):
    monkeypatch.setattr(H, "BATCH_ROWS", 50)

    class Pages:
        """Gives back the function that a task would run."""

        schema = StructType().add("capture_id", "long").add("html", "string")

        def select(self, *_):
            return self

        def mapInPandas(self, run, schema):
            return run

    run = H.explode_html(Pages(), H.spec_rows, H.SPEC_ROW_FIELDS, ["capture_id"])
    n = 2 * H.BATCH_ROWS
    made = list(run([pd.DataFrame({"capture_id": range(n), "html": [PRODUCT] * n})]))
    assert [i for m in made for i in m["capture_id"]] == [i for i in range(n) for _ in range(3)]
    assert max(map(len, made)) <= H.BATCH_ROWS + 3
