"""Access to the crawl tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "listing_rows",
    "product_specs",
    "page_captures",
    "rating_pages",
    "asset_store",
    "image_fetches",
    "profiles",
)


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the crawl tables of one folder.

    Every read is a plain Parquet scan, so Catalyst prunes columns and pushes
    filters into it.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """The table read as a file stream (a single file or a folder of files)."""
        r = self.spark.readStream.schema(self.read(name).schema)
        if files_per_batch:
            r = r.option("maxFilesPerTrigger", files_per_batch)
        return r.parquet(self.path(name) + "*")

    @property
    def listing_rows(self) -> DataFrame:
        return self.read("listing_rows")

    @property
    def product_specs(self) -> DataFrame:
        return self.read("product_specs")

    @property
    def page_captures(self) -> DataFrame:
        return self.read("page_captures")

    @property
    def rating_pages(self) -> DataFrame:
        return self.read("rating_pages")

    @property
    def asset_store(self) -> DataFrame:
        return self.read("asset_store")

    @property
    def image_fetches(self) -> DataFrame:
        return self.read("image_fetches")

    @property
    def profiles(self) -> DataFrame:
        return self.read("profiles")
