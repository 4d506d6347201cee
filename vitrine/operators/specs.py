"""Specification pairs: label normalisation, latest capture, wide catalog.

The raw pairs are long (product, capture, row position, label, value). The
latest capture of each product and the last row of each name inside it are
chosen by two map-side-combined aggregates and no join:

1. per (product, name): ``max(struct(captured_at, pos, value))`` gives the
   latest capture holding that name and, inside it, its last row;
2. per product: the greatest captured_at over all its names tells which of
   those survivors belong to the product's latest capture.

A product with a huge number of rows is therefore folded before any shuffle.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import clean_label, clean_value, label_name

# Normalised spec names kept as columns of the wide catalog, in display order.
CATALOG_SPEC_NAMES = (
    "marque", "référence", "prix_public", "date", "processeur", "fréquence",
    "pdt_max", "mémoire_ram", "stockage", "taille", "résolution", "type_de_dalle",
    "anti-reflets", "puce_graphique_dédiée", "dimensions", "poids", "usb", "composition",
)

# Marker name carried through the first aggregate so that a capture holding
# only unusable labels still counts as the product's latest capture.
_ANY_ROW = "\u0000"


def column_name(name: str) -> str:
    """Spec name to a plain column name: accents removed, '-' as '_'."""
    plain = "".join(ch for ch in unicodedata.normalize("NFD", name)
                    if unicodedata.category(ch) != "Mn")
    return plain.replace("-", "_")


CATALOG_COLUMNS = tuple(column_name(n) for n in CATALOG_SPEC_NAMES)


def normalize_columns(specs: DataFrame, label_col: str = "label") -> DataFrame:
    """Every distinct raw label with its cleaned label and normalised name."""
    labels = specs.where(F.col(label_col).isNotNull()).select(label_col).distinct()
    clean = clean_label(label_col)
    return labels.select(F.col(label_col).alias("label"), clean.alias("clean_label"),
                         label_name(clean).alias("name"))


def named_pairs(specs: DataFrame) -> DataFrame:
    """Raw pairs with normalised names and cleaned values.

    Rows with a null or empty cleaned label become the marker name, so they
    still date their capture but never reach the output.
    """
    clean = clean_label("label")
    name = F.when(F.col("label").isNotNull() & (clean != ""), label_name(clean)) \
        .otherwise(F.lit(_ANY_ROW))
    return specs.select("product_id", "captured_at", "pos", name.alias("name"),
                        clean_value("value").alias("value"))


def _latest_per_name(specs: DataFrame) -> DataFrame:
    best = F.max(F.struct("captured_at", "pos", "value")).alias("_b")
    return (named_pairs(specs).groupBy("product_id", "name").agg(best)
            .select("product_id", "name", F.col("_b.captured_at").alias("captured_at"),
                    F.col("_b.pos").alias("pos"), F.col("_b.value").alias("value")))


def dedupe_last(specs: DataFrame) -> DataFrame:
    """Long form of each product's latest capture: one value per name.

    The window runs on pre-aggregated rows (one per product and name), so a
    partition is bounded by the number of distinct names of one product.
    """
    per_name = _latest_per_name(specs)
    w = Window.partitionBy("product_id")
    return (per_name.withColumn("_latest", F.max("captured_at").over(w))
            .where((F.col("captured_at") == F.col("_latest")) & (F.col("name") != _ANY_ROW))
            .select("product_id", "name", "pos", "value"))


def build_catalog_from_specs(specs: DataFrame,
                             names: tuple[str, ...] = CATALOG_SPEC_NAMES) -> DataFrame:
    """Wide raw catalog: one row per product, one text column per chosen name.

    After the first aggregate a product has one row per distinct name, so
    gathering its (name, value) pairs into a map is bounded by the page
    schema, not by the number of captures.
    """
    # Every name counts for the latest capture, also those that get no column.
    chosen = F.when(F.col("name").isin(*names), F.struct("name", "captured_at", "value"))
    wide = _latest_per_name(specs).groupBy("product_id").agg(
        F.max("captured_at").alias("_latest"), F.collect_list(chosen).alias("_kv"))
    current = F.filter("_kv", lambda x: x["captured_at"] == F.col("_latest"))
    pairs = F.map_from_entries(F.transform(current, lambda x: F.struct(x["name"], x["value"])))
    return wide.select("product_id", pairs.alias("_m")).select(
        "product_id", *[F.col("_m").getItem(n).alias(column_name(n)) for n in names])


def spec_label_coverage(long_specs: DataFrame) -> DataFrame:
    """How many products carry each name, and how many with a value.

    ``long_specs`` is ``dedupe_last`` output, unique per (product, name), so
    plain counts are product counts.
    """
    n_all = long_specs.select(F.count_distinct("product_id")).scalar()
    valued = F.col("value").isNotNull() & (F.col("value") != "")
    return (long_specs.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count(F.when(valued, F.lit(1))).alias("n_valued"))
        .withColumn("share", F.col("n_products") / n_all))


def approx_top_labels(specs: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent normalised names over all stored spec rows.

    Names come from page schemas and are few, so a map-side-combined count
    per name is exact and small; ``k`` only bounds the report.
    """
    clean = clean_label("label")
    rows = specs.where(F.col("label").isNotNull()).select(label_name(clean).alias("name")) \
        .where(F.col("name") != "")
    counts = rows.groupBy("name").agg(F.count(F.lit(1)).cast("double").alias("est"))
    return counts.orderBy(F.desc("est"), "name").limit(k)
