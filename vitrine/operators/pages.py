"""Jobs over captured pages: resolution, extraction, frontier and retries.

Page bodies only enter Python inside ``explode_html``; choosing captures,
joining and counting are Spark aggregates. The latest usable capture of a
URL is picked without its body, which is fetched for the chosen one alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import canonical_url, clean_label, clean_value, label_name, parse_price
from vitrine.functions.time import utc_day
from vitrine.operators.listings import SITE_PRODUCT_ROOT, TABLET_TOKEN, latest_per_key
from vitrine.sources import html as H

_PAGE_SUFFIX = r"page-[0-9]+\.html$"
_FRONTIER_BLOCK = 10_000


def usable(captures: DataFrame) -> DataFrame:
    """Captures that returned a body."""
    return captures.where((F.col("status") == 200) & F.col("html").isNotNull())


def of_kind(captures: DataFrame, kind: str) -> DataFrame:
    return captures.where(F.col("kind") == kind)


def latest_usable(captures: DataFrame) -> DataFrame:
    """Per URL, its latest usable capture (ties: greater capture_id).

    The latest is found without page bodies; only its own body is fetched.
    """
    bodies = usable(captures).select("url", "capture_id", "fetched_at", "html")
    latest = latest_per_key(bodies, ["url"], ["fetched_at", "capture_id"], ["capture_id"])
    return bodies.join(latest, ["url", "capture_id"], "left_semi")


def resolve_pages(captures: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Each requested URL with its latest usable body, or null and ok=false."""
    urls = (captures if requests is None else requests).select("url").distinct()
    best = latest_usable(captures)
    return (urls.join(best, "url", "left")
            .select("url", F.col("capture_id").isNotNull().alias("ok"),
                    "capture_id", "fetched_at", "html"))


def extract_max_page(captures: DataFrame) -> DataFrame:
    """Last listing page number read from each usable listing capture."""
    pages = usable(of_kind(captures, "listing"))
    return H.explode_html(pages, H.max_page, H.MAX_PAGE_FIELDS, keep=["capture_id", "url"])


def page_frontier(captures: DataFrame, cap: int | None = None) -> DataFrame:
    """Listing URLs to fetch per section root: page 1 up to min(cap, last page)."""
    listing = of_kind(captures, "listing")
    roots = listing.select(F.col("url").alias("root")).distinct() \
        .where(~F.col("root").rlike(_PAGE_SUFFIX))
    latest_roots = latest_usable(listing.where(~F.col("url").rlike(_PAGE_SUFFIX)))
    last = H.explode_html(latest_roots, H.max_page, H.MAX_PAGE_FIELDS, keep=["url"]) \
        .select(F.col("url").alias("root"), "max_page")
    top = F.coalesce(F.col("max_page"), F.lit(1))
    if cap is not None:
        top = F.least(top, F.lit(cap))
    # A page may name a huge last page. All that one row explodes to is held in memory, so blocks
    # of numbers are made first and dealt out.
    blocks = F.when(top >= 1, F.sequence(F.lit(0), F.floor((top - 1) / _FRONTIER_BLOCK).cast("int"))) \
        .otherwise(F.array().cast("array<int>"))
    start = F.col("block") * _FRONTIER_BLOCK
    return (roots.join(last, "root", "left")
            .select("root", top.alias("top"), F.explode(blocks).alias("block")).repartition("root", "block")
            .select("root", F.explode(F.sequence(start + 1, start + F.least(F.col("top") - start, F.lit(_FRONTIER_BLOCK))))
                    .alias("page_no"))
            .select("root", "page_no",
                    F.when(F.col("page_no") == 1, F.col("root"))
                    .otherwise(F.concat("root", F.lit("page-"), F.col("page_no").cast("string"),
                                        F.lit(".html"))).alias("url")))


def laptop_blocks(pages: DataFrame, keep: list[str], root: str = SITE_PRODUCT_ROOT) -> DataFrame:
    """Laptop blocks of listing pages with canonical URL and parsed price.

    Blocks without a link, or with a tablet link, are dropped after their
    position is counted.
    """
    blocks = H.explode_html(pages, H.listing_blocks, H.LISTING_BLOCK_FIELDS, keep=keep)
    return (blocks.where(F.col("href").isNotNull() & ~F.col("href").contains(TABLET_TOKEN))
            .withColumn("url", canonical_url("href", root))
            .withColumn("prix", parse_price("price_text")))


def extract_listings(captures: DataFrame, root: str = SITE_PRODUCT_ROOT) -> DataFrame:
    """Every laptop block of every usable listing capture, before deduplication."""
    pages = usable(of_kind(captures, "listing"))
    return laptop_blocks(pages, ["capture_id"], root).select(
        "capture_id", "pos", "product_id", "url", "image_url", "price_text", "prix")


def spec_pairs(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Cleaned (label, pos, value) rows of each page, one per cleaned label.

    Empty labels are skipped; a repeated label keeps its later row.
    """
    rows = H.explode_html(pages, H.spec_rows, H.SPEC_ROW_FIELDS, keep=keep)
    cleaned = rows.select(*keep, "pos", clean_label("raw_label").alias("label"),
                          clean_value("raw_value").alias("value")).where(F.col("label") != "")
    return latest_per_key(cleaned, [*keep, "label"], ["pos"], ["pos", "value"])


def extract_specs(captures: DataFrame) -> DataFrame:
    """Cleaned label-value pairs of every usable product capture."""
    pages = usable(of_kind(captures, "product"))
    return spec_pairs(pages, ["capture_id", "url"]).select("capture_id", "url", "label", "pos", "value")


def page_specs(pages: DataFrame) -> DataFrame:
    """The spec pairs of each product page: url, capture_id, fetched_at, specs.

    Labels are normalised to names; when two labels share a name the later
    row wins. ``specs`` is sorted by name; a page without a table gives [].
    """
    pairs = spec_pairs(pages, ["capture_id"])
    named = pairs.select("capture_id", label_name("label").alias("name"), "pos", "value")
    per_name = latest_per_key(named, ["capture_id", "name"], ["pos"], ["value"])
    arrays = per_name.groupBy("capture_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "value"))).alias("specs"))
    empty = F.array().cast("array<struct<name:string,value:string>>")
    return (pages.select("url", "capture_id", "fetched_at").join(arrays, "capture_id", "left")
            .select("url", "capture_id", "fetched_at", F.coalesce("specs", empty).alias("specs")))


def build_catalog(captures: DataFrame) -> DataFrame:
    """Per product URL, the spec pairs of its latest usable capture."""
    return page_specs(latest_usable(of_kind(captures, "product"))) \
        .select("url", "fetched_at", "specs", F.size("specs").alias("n_specs"))


def extract_offer(captures: DataFrame) -> DataFrame:
    """Seller and absolute offer link of the first offer row of each product page."""
    pages = usable(of_kind(captures, "product"))
    return H.explode_html(pages, H.first_offer, H.OFFER_FIELDS, keep=["capture_id", "url"],
                          args=("url",))


def seller_offer_counts(captures: DataFrame) -> DataFrame:
    """Offers per seller over the latest usable capture of each product page."""
    latest = latest_usable(of_kind(captures, "product"))
    rows = H.explode_html(latest, H.offer_rows, H.OFFER_ROW_FIELDS, keep=["url"])
    return rows.groupBy("seller").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_distinct("url").alias("n_pages"),
        F.count(F.when(F.col("linked"), F.lit(1))).alias("n_linked"))


def retry_frontier(captures: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Product URLs never captured with specs, with attempts and a give-up flag."""
    product = of_kind(captures, "product")
    with_specs = spec_pairs(usable(product), ["capture_id"]).select("capture_id").distinct() \
        .withColumn("_has_specs", F.lit(True))
    tried = product.select("url", "capture_id", "fetched_at", "status") \
        .join(with_specs, "capture_id", "left")
    per_url = tried.groupBy("url").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.coalesce("_has_specs", F.lit(False))).alias("_ok"),
        F.max(F.struct("fetched_at", "capture_id", "status")).alias("_last"))
    return (per_url.where(~F.col("_ok"))
            .select("url", "attempts", F.col("_last.status").alias("last_status"),
                    (F.col("attempts") >= max_attempts).alias("give_up")))


def capture_health(captures: DataFrame) -> DataFrame:
    """Daily fetch quality per page kind."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    per_url = (captures.select("kind", utc_day("fetched_at").alias("day"), "url", ok.alias("ok"))
               .groupBy("kind", "day", "url")
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("ok"), F.lit(1))).alias("n_ok")))
    return (per_url.groupBy("kind", "day").agg(
        F.sum("n").alias("n_fetches"),
        F.sum("n_ok").alias("n_ok"),
        F.count(F.lit(1)).alias("n_urls"),
        F.count(F.when(F.col("n") > 1, F.lit(1))).alias("n_retried"))
        .withColumn("n_failed", F.col("n_fetches") - F.col("n_ok"))
        .select("kind", "day", "n_fetches", "n_ok", "n_failed", "n_urls", "n_retried"))
