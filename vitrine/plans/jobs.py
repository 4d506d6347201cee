"""Named jobs: each reads the crawl tables under ``root`` and returns a DataFrame.

Every function has the signature ``(spark, root) -> DataFrame`` and selects
exactly the columns it documents, so it can be scheduled or tested on its
own. Parameters beyond the folder keep their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.easing import ease
from vitrine.operators import (
    cleaning,
    dominance,
    enrich,
    estimates,
    filters,
    history,
    identity,
    listings,
    misreads,
    pages,
    price_model,
    profile_scoring,
    profiles,
    ranking,
    reports,
    scoring,
    specs,
)
from vitrine.operators import rank_history as past_ranks
from vitrine.plans.catalog import Catalog, catalog
from vitrine.sources.tables import Tables

# ----------------------------------------------------------------- specs


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every raw spec label with its cleaned label and normalised name."""
    return specs.normalize_columns(Tables(spark, root).product_specs)


def dedupe_last(spark: SparkSession, root: str) -> DataFrame:
    """Latest capture of each product in long form, one value per name."""
    return specs.dedupe_last(Tables(spark, root).product_specs)


def build_catalog_from_specs(spark: SparkSession, root: str) -> DataFrame:
    """Wide raw catalog with one text column per chosen spec name."""
    return catalog(spark, root).specs_wide


def spec_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Products carrying each normalised name in their latest capture."""
    return specs.spec_label_coverage(specs.dedupe_last(Tables(spark, root).product_specs))


def approx_top_labels(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent normalised names over all stored spec rows."""
    return specs.approx_top_labels(Tables(spark, root).product_specs)


# ----------------------------------------------------------------- typed features


def parse_price_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Typed public price, cores, frequencies, power, memory and horizontal resolution."""
    return cleaning.parse_price_cpu(catalog(spark, root).specs_wide)


def parse_storage(spark: SparkSession, root: str) -> DataFrame:
    """Hard disk size and speed, SSD size and hybrid-cache flag per product."""
    return cleaning.parse_storage(catalog(spark, root).specs_wide)


def parse_screen(spark: SparkSession, root: str) -> DataFrame:
    """Screen diagonal, panel size in mm, chassis dimensions and screen-to-body ratio."""
    return cleaning.parse_screen(catalog(spark, root).specs_wide)


def parse_weight_usb_date(spark: SparkSession, root: str) -> DataFrame:
    """Weight in kg, USB-C capability text and release date parts."""
    return cleaning.parse_weight_usb_date(catalog(spark, root).specs_wide)


def display_names(spark: SparkSession, root: str) -> DataFrame:
    """Short CPU and GPU display names per product."""
    return cleaning.display_names(catalog(spark, root).specs_wide)


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Current products with every typed feature and both ratings."""
    return catalog(spark, root).clean


# ----------------------------------------------------------------- ratings


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct CPU and GPU lookup names with product counts ('' for missing)."""
    return enrich.distinct_keys(catalog(spark, root).specs_wide)


def build_cpu_dim(spark: SparkSession, root: str) -> DataFrame:
    """One CPU rating per distinct raw CPU name of the catalog."""
    return catalog(spark, root).cpu_dim


def build_gpu_dim(spark: SparkSession, root: str) -> DataFrame:
    """One adjusted GPU rating per distinct raw GPU name of the catalog."""
    return catalog(spark, root).gpu_dim


def extract_cpu_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """CPU rating read from every captured CPU lookup page."""
    return enrich.page_ratings(Tables(spark, root).rating_pages, "cpu") \
        .select("rating_id", "lookup_url", "rating")


def extract_gpu_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Raw GPU rating read from every captured GPU lookup page."""
    return enrich.page_ratings(Tables(spark, root).rating_pages, "gpu") \
        .select("rating_id", "lookup_url", "rating")


def enrich_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Every current product with the CPU rating of its raw CPU name."""
    c = catalog(spark, root)
    return enrich.enrich_cpu(c.overlay, c.cpu_dim).select("product_id", "processeur", "cpu_benchmark")


def enrich_gpu(spark: SparkSession, root: str) -> DataFrame:
    """Every current product with the adjusted GPU rating of its raw GPU name."""
    c = catalog(spark, root)
    return enrich.enrich_gpu(c.overlay, c.gpu_dim) \
        .select("product_id", "puce_graphique_dediee", "gpu_benchmark")


def single_core_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """CPU rating per core of every current product."""
    return catalog(spark, root).clean.select("product_id", "cpu_benchmark", "coeurs",
                                             "single_core_benchmark")


def overlay_specs(spark: SparkSession, root: str) -> DataFrame:
    """Current listings with minimum price and the wide spec columns."""
    c = catalog(spark, root)
    return c.overlay.select("product_id", "url", "image_url", "prix", "prix_min",
                            *specs.CATALOG_COLUMNS)


def brand_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per raw brand: listed and available products and their price range."""
    return history.brand_price_summary(catalog(spark, root).overlay)


# ----------------------------------------------------------------- listings & history


def build_listings(spark: SparkSession, root: str) -> DataFrame:
    """One listing row per crawl and product: canonical URL, image, parsed price."""
    return catalog(spark, root).listings.select("crawl_ts", "product_id", "url", "image_url", "prix")


def filter_listing_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of laptop blocks (an id, a non-tablet link), repeats kept."""
    return listings.filter_listing_blocks(Tables(spark, root).listing_rows) \
        .select("crawl_ts", "page_no", "pos", "product_id", "href", "loaded_at")


def extract_price(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw price text with its parsed price."""
    return listings.extract_price(Tables(spark, root).listing_rows)


def min_price(spark: SparkSession, root: str) -> DataFrame:
    """Current products with their price and minimum over earlier crawls."""
    return catalog(spark, root).min_price()


def min_price_with_current(spark: SparkSession, root: str) -> DataFrame:
    """Current products with their minimum price over all crawls."""
    return catalog(spark, root).min_price(include_current=True)


def join_history(spark: SparkSession, root: str) -> DataFrame:
    """Current products with their price in every earlier crawl listing them."""
    c = catalog(spark, root)
    return history.join_history(c.listings, latest=c.latest)


def snapshot_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored crawl with its epoch-seconds version and sizes."""
    c = catalog(spark, root)
    return history.snapshot_versions(c.tables.listing_rows, c.listings)


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every price change between consecutive priced crawls of a product."""
    return history.price_changes(catalog(spark, root).listings)


def delisted_products(spark: SparkSession, root: str) -> DataFrame:
    """Products of the previous crawl missing from the latest one."""
    c = catalog(spark, root)
    return history.delisted_products(c.listings, crawls=c.laptop_blocks)


def product_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """First and last crawl and crawl counts of every product."""
    return history.product_lifespans(catalog(spark, root).listings)


def crawl_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: products, available products and price summary."""
    return history.crawl_price_stats(catalog(spark, root).listings)


def approx_distinct_products_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct product ids per crawl (mergeable HLL sketch)."""
    rows = Tables(spark, root).listing_rows
    return rows.groupBy("crawl_ts").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", 14)).cast("double").alias("n_distinct"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of listed prices per crawl."""
    priced = catalog(spark, root).listings.where(F.col("prix").isNotNull())
    q = F.percentile_approx("prix", [0.5, 0.9], 10000)
    return (priced.groupBy("crawl_ts").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("crawl_ts", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


# ----------------------------------------------------------------- pages


def resolve_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each captured URL with its latest usable page body, or ok=false."""
    return pages.resolve_pages(Tables(spark, root).page_captures)


def page_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Listing page URLs to fetch per section root."""
    return pages.page_frontier(Tables(spark, root).page_captures)


def extract_max_page(spark: SparkSession, root: str) -> DataFrame:
    """Last listing page number of every usable listing capture."""
    return pages.extract_max_page(Tables(spark, root).page_captures)


def extract_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every laptop block of every usable listing capture."""
    return pages.extract_listings(Tables(spark, root).page_captures)


def extract_specs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned spec label-value pairs of every usable product capture."""
    return pages.extract_specs(Tables(spark, root).page_captures)


def extract_offer(spark: SparkSession, root: str) -> DataFrame:
    """Seller and absolute offer link of each product capture's first offer."""
    return pages.extract_offer(Tables(spark, root).page_captures)


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per product URL, the sorted spec pairs of its latest usable capture."""
    return pages.build_catalog(Tables(spark, root).page_captures)


def retry_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Product URLs never captured with specs, with attempts and give-up flag."""
    return pages.retry_frontier(Tables(spark, root).page_captures)


def seller_offer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Offers, pages and linked offers per seller."""
    return pages.seller_offer_counts(Tables(spark, root).page_captures)


def capture_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily fetch counts, failures, URLs and retried URLs per page kind."""
    return pages.capture_health(Tables(spark, root).page_captures)


# ----------------------------------------------------------------- scoring


FOUR_RULES = ("prix_min", "gpu_benchmark", "taille", "marque")


def _four_rule_scored(c: Catalog) -> DataFrame:
    return scoring.score(c.available("prix_min"), scoring.four_rule_profile("prix_min"))


def zscore(spark: SparkSession, root: str) -> DataFrame:
    """Standard score of each available product's historical minimum price."""
    rows = catalog(spark, root).min_price().where(F.col("prix").isNotNull())
    return rows.select("product_id", "prix_min", scoring.zscore(rows, "prix_min").alias("z"))


def ease_values(spark: SparkSession, root: str) -> DataFrame:
    """The three easing variants of the price z-scores."""
    z = zscore(spark, root)
    return z.select("product_id", "z",
                    ease("z", "sqrt").alias("ease_sqrt"),
                    ease("z", "log").alias("ease_log"),
                    ease("z", "log", asymmetric=True).alias("ease_log_asym"))


def apply_rules(spark: SparkSession, root: str) -> DataFrame:
    """Contributions of the four-rule profile (price, GPU, screen, brand)."""
    rows = catalog(spark, root).available("prix_min")
    scored = scoring.apply_rules(rows, scoring.four_rule_profile("prix_min"), prefix="c_")
    return scored.select("product_id", *[F.col("c_" + n).alias(n) for n in FOUR_RULES])


def total_score(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the four-rule contributions, missing ones as 0."""
    return _four_rule_scored(catalog(spark, root)).select("product_id", "total")


def minmax_score(spark: SparkSession, root: str) -> DataFrame:
    """Four-rule totals rescaled to 0..1 over available products."""
    return _four_rule_scored(catalog(spark, root)).select("product_id", "total", "score")


def score_default(spark: SparkSession, root: str) -> DataFrame:
    """Every available product under the twenty-rule profile, scored 0..1."""
    rules = scoring.default_rules("prix_min")
    scored = catalog(spark, root).scored(rules)
    return scored.select("product_id", "prix", "prix_min",
                         *[F.col("c_" + r.key).alias(r.key + "_score") for r in rules],
                         "total", "score")


def rank_products(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every four-rule-scored product, nulls last, ties by id."""
    return ranking.rank_products(_four_rule_scored(catalog(spark, root)))


def rank_page(spark: SparkSession, root: str) -> DataFrame:
    """First page (five rows) of the four-rule ranking."""
    return ranking.rank_page(_four_rule_scored(catalog(spark, root)), start=0, n=5)


def explain_score(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero four-rule contributions per product, ordered by sign."""
    rows = catalog(spark, root).available("prix_min")
    scored = scoring.apply_rules(rows, scoring.four_rule_profile("prix_min"), prefix="c_")
    return ranking.explain_score(scored, FOUR_RULES)


def explain_text(spark: SparkSession, root: str) -> DataFrame:
    """Total, positive and negative explanation lines per product."""
    return ranking.explain_text(_four_rule_scored(catalog(spark, root)), FOUR_RULES)


def filter_available(spark: SparkSession, root: str) -> DataFrame:
    """Current products that have a current price."""
    return filters.filter_available(catalog(spark, root).min_price(), "prix_min")


def filter_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Scored products with CPU rating above 3000 and width at least 1920."""
    s = _four_rule_scored(catalog(spark, root))
    s = filters.filter_threshold(filters.filter_threshold(s, "cpu_benchmark", ">", 3000),
                                 "res_width", ">=", 1920)
    return s.select("product_id", "score", "cpu_benchmark", "res_width")


def filter_range(spark: SparkSession, root: str) -> DataFrame:
    """Scored products with a 13.3 to 15.6 inch screen."""
    s = filters.filter_range(_four_rule_scored(catalog(spark, root)), "taille", 13.3, 15.6)
    return s.select("product_id", "score", "taille")


def filter_contains(spark: SparkSession, root: str) -> DataFrame:
    """Scored products whose USB-C text mentions Thunderbolt."""
    s = filters.filter_contains(_four_rule_scored(catalog(spark, root)), "type_c", "Thunderbolt")
    return s.select("product_id", "score", "type_c")


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Scored products not made by MSI (missing brands kept)."""
    s = filters.filter_equals(_four_rule_scored(catalog(spark, root)), "marque", "MSI", negate=True)
    return s.select("product_id", "score", "marque")


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Available products per 100-euro price bin, with the total."""
    available = filters.filter_available(catalog(spark, root).min_price(), "prix_min")
    return reports.price_histogram(available)


def report_columns(spark: SparkSession, root: str) -> DataFrame:
    """Summary grid of the four-rule-scored products."""
    return reports.report_columns(_four_rule_scored(catalog(spark, root)))


def rank_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Full run: twenty-rule score, the default preference filters, first page."""
    s = catalog(spark, root).scored(scoring.default_rules("prix_min"))
    s = filters.filter_threshold(s, "cpu_benchmark", ">", 3000)
    s = filters.filter_range(s, "taille", 13.3, 15.6)
    s = filters.filter_threshold(s, "res_width", ">=", 1920)
    s = filters.filter_contains(s, "type_c", "Thunderbolt")
    return ranking.rank_page(s, start=0, n=5,
                             columns=("url", "marque", "reference", "prix", "prix_min", "total"))


def product_cards(spark: SparkSession, root: str) -> DataFrame:
    """Display cards of every product ranked under the twenty-rule profile."""
    s = catalog(spark, root).scored(scoring.default_rules("prix_min"))
    return reports.product_cards(ranking.global_rank(s, ranking.score_order()))


# ----------------------------------------------------------------- profiles, groups, model


def latest_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every profile, basis normalised, weights checked."""
    return profiles.latest_profiles(Tables(spark, root).profiles).select(
        "profile_id", "updated_at", "price_basis", "weights_ok", "min_cpu_benchmark",
        "min_res_width", "min_screen", "max_screen", "page_size")


def product_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of product ids sharing a link or an image."""
    return identity.product_identity_groups(catalog(spark, root).listings)


def fair_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Available products ranked by how far below their learned price they sell."""
    rows = catalog(spark, root).available("prix_min")
    model = price_model.fit_price_model(rows)
    scored = price_model.rank_by_discount(model, rows)
    return ranking.global_rank(scored, [F.col("discount").desc_nulls_last(), F.col("product_id")])


def profile_match_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per current profile, the available products passing its filters."""
    c = catalog(spark, root)
    latest = profiles.latest_profiles(c.tables.profiles)
    return profile_scoring.profile_match_counts(latest, c.available("prix_min"))


def best_value_page(spark: SparkSession, root: str) -> DataFrame:
    """First result page of the twenty-rule ranking of available products,
    before any preference filter: the five best-value products now."""
    s = catalog(spark, root).scored(scoring.default_rules("prix_min"))
    return ranking.rank_page(s, start=0, n=5,
                             columns=("url", "marque", "reference", "prix", "prix_min", "total"))


def score_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each current profile's first result page under its own basis, weights and filters."""
    c = catalog(spark, root)
    latest = profiles.latest_profiles(c.tables.profiles)
    return profile_scoring.score_profiles(latest, c.clean_stored)


def profile_page_changes(spark: SparkSession, root: str) -> DataFrame:
    """Laptops that entered or left each profile's first page since the previous crawl."""
    c = catalog(spark, root)
    latest = profiles.latest_profiles(c.tables.profiles)
    # The catalogs and ratings of both crawls are made from these.
    c.specs_wide = c.stored(c.specs_wide)
    now, before = c.clean_stored, c.clean_at(c.previous)
    newer, older = (c.stored(profile_scoring.score_profiles(latest, rows)) for rows in (now, before))
    return profile_scoring.page_changes(newer, older, now, before)


# ----------------------------------------------------------------- buying advice


def better_buys(spark: SparkSession, root: str) -> DataFrame:
    """For each available laptop, the cheapest one that beats it whatever the weights."""
    return dominance.better_buys(catalog(spark, root).available("prix"))


def explained_pages(spark: SparkSession, root: str) -> DataFrame:
    """All available laptops in result pages, with card and explanation."""
    rules = scoring.default_rules("prix_min")
    return reports.explained_pages(catalog(spark, root).scored(rules), [r.key for r in rules])


def rank_history(spark: SparkSession, root: str) -> DataFrame:
    """The twenty-rule ranking of every past crawl."""
    c = catalog(spark, root)
    return past_ranks.rank_history(past_ranks.priced_history(c.listings), c.features(), scoring.default_rules("prix_min"))


def price_misreads(spark: SparkSession, root: str) -> DataFrame:
    """Every listed price, whether it was misread, and the lowest price before it without misread ones."""
    return misreads.price_misreads(catalog(spark, root).listings)


def estimate_ratings(spark: SparkSession, root: str) -> DataFrame:
    """A rating for every CPU and GPU name without one, from the most similar rated names."""
    c = catalog(spark, root)
    return estimates.estimate_ratings(enrich.rated_names(enrich.distinct_keys(c.specs_wide), c.cpu_dim, c.gpu_dim))
