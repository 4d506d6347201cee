"""The ranking pipeline, composed from the operators.

Stages, each a lazy DataFrame over the stored crawl tables:

    listing_rows -> listings (one row per crawl and product)
                 -> current listings + historical minimum price
    product_specs -> wide raw catalog (one row per product)
    rating_pages  -> CPU / GPU dimensions (one row per distinct name)
    current listings (+) specs (+) ratings -> enriched raw catalog
                 -> cleaned catalog -> availability filter -> scores

Every join is keyed on product_id or a rating name, and every history side
is aggregated to one row per key before it is joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators import cleaning, enrich, filters, history, listings, scoring, specs
from vitrine.session import work_path
from vitrine.sources.tables import Tables


@dataclass
class Catalog:
    """Lazy stages of one ranking run over the tables of ``tables``."""

    tables: Tables

    @cached_property
    def laptop_blocks(self) -> DataFrame:
        return self.tables.listing_rows.where(listings.is_listed())

    @cached_property
    def listings(self) -> DataFrame:
        return listings.build_listings(self.tables.listing_rows)

    @cached_property
    def latest(self):
        return history.latest_crawl_ts(self.laptop_blocks)

    def min_price(self, include_current: bool = False) -> DataFrame:
        return history.min_price(self.listings, include_current, latest=self.latest)

    @cached_property
    def previous(self):
        """Scalar subquery holding the crawl before the latest; null if there is none."""
        return history.latest_crawl_ts(self.laptop_blocks.where(F.col("crawl_ts") < self.latest))

    def listed_at(self, crawl_ts) -> DataFrame:
        """Listings of one crawl with url, image_url, prix and prix_min as known then."""
        now = self.listings.where(F.col("crawl_ts") == crawl_ts) \
            .select("product_id", "url", "image_url", "prix")
        lowest = history.min_price(self.listings, latest=crawl_ts).select("product_id", "prix_min")
        return now.join(lowest, "product_id", "left")

    @cached_property
    def current(self) -> DataFrame:
        return self.listed_at(self.latest)

    @cached_property
    def specs_wide(self) -> DataFrame:
        return specs.build_catalog_from_specs(self.tables.product_specs)

    @cached_property
    def page_ratings(self) -> DataFrame:
        """Both ratings of every captured lookup page (one parse per page).

        Both dimensions aggregate this same frame per lookup URL before
        using it, so their plans share one subtree and Spark reuses its
        shuffle stage instead of parsing the pages twice.
        """
        return enrich.all_page_ratings(self.tables.rating_pages)

    @cached_property
    def cpu_dim(self) -> DataFrame:
        return enrich.build_cpu_dim(self.specs_wide, self.tables.rating_pages, self.page_ratings)

    @cached_property
    def gpu_dim(self) -> DataFrame:
        return enrich.build_gpu_dim(self.specs_wide, self.tables.rating_pages, self.page_ratings)

    @cached_property
    def overlay(self) -> DataFrame:
        return enrich.overlay_specs(self.current, self.specs_wide)

    def cleaned(self, overlay: DataFrame) -> DataFrame:
        """Typed features and both ratings of products with their wide specs."""
        rated = enrich.enrich_gpu(enrich.enrich_cpu(overlay, self.cpu_dim), self.gpu_dim)
        return cleaning.clean_catalog(rated)

    @cached_property
    def clean(self) -> DataFrame:
        return self.cleaned(self.overlay)

    @cached_property
    def clean_stored(self) -> DataFrame:
        """The cleaned catalog, written under the session's checkpoint folder.

        Scoring takes several whole-column statistics of it; reading them
        from a stored copy keeps HTML extraction and the joins out of those
        plans, and each pass reads only the columns it needs.
        """
        return self.stored(self.clean)

    def stored(self, rows: DataFrame) -> DataFrame:
        path = work_path(self.tables.spark, "catalog")
        rows.write.parquet(path)
        return self.tables.spark.read.parquet(path)

    def clean_at(self, crawl_ts) -> DataFrame:
        """The cleaned catalog with the listings and prices of one crawl."""
        return self.stored(self.cleaned(enrich.overlay_specs(self.listed_at(crawl_ts), self.specs_wide)))

    def features(self) -> DataFrame:
        """Typed features and ratings of every product ever listed, whatever its price."""
        ever = self.listings.select("product_id").distinct()
        return self.cleaned(enrich.overlay_specs(ever, self.specs_wide))

    def available(self, basis: str = "prix_min") -> DataFrame:
        return filters.filter_available(self.clean_stored, basis)

    def scored(self, rules: Sequence[scoring.Rule] | None = None,
               basis: str = "prix_min") -> DataFrame:
        """Available products with contributions (``c_<rule>``), total and score."""
        rules = scoring.default_rules(basis) if rules is None else rules
        return scoring.score(self.available(basis), rules)


def catalog(spark, root: str) -> Catalog:
    return Catalog(Tables(spark, root))
