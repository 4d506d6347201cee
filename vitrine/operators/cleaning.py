"""Typed features of the raw catalog, as one projection.

Each ``parse_*`` function returns the typed columns of one family, computed
from the raw text columns of the wide catalog. ``clean_catalog`` applies them
all in a single ``select`` (one codegen stage, no shuffle), replacing the raw
text by typed values and filling missing text with ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import specs as S


def price_cpu_columns() -> dict[str, Column]:
    freq = S.parse_frequency("frequence")
    return {
        "prix_public": S.parse_public_price("prix_public"),
        "coeurs": freq["coeurs"],
        "min_freq": freq["min_freq"],
        "max_freq": freq["max_freq"],
        "pdt_max": S.leading_number("pdt_max"),
        "memoire_ram": S.leading_number("memoire_ram"),
        "res_width": S.leading_number("resolution"),
    }


def storage_columns() -> dict[str, Column]:
    return S.parse_storage("stockage")


def screen_columns() -> dict[str, Column]:
    taille = S.parse_screen_size("taille")
    geo = S.screen_geometry(taille)
    dims = S.parse_dimensions("dimensions")
    return {
        "taille": taille,
        **geo,
        **dims,
        "screen_to_body": S.screen_to_body(geo["screen_size_h"], geo["screen_size_v"],
                                           dims["width"], dims["depth"]),
    }


def weight_usb_date_columns() -> dict[str, Column]:
    return {
        "poids": S.parse_weight("poids"),
        "type_c": S.parse_type_c("usb"),
        **S.parse_date("date"),
    }


def display_name_columns() -> dict[str, Column]:
    return {
        "cpu_name": S.cpu_display_name("processeur"),
        "gpu_name": S.gpu_display_name("puce_graphique_dediee"),
    }


def parse_price_cpu(raw: DataFrame) -> DataFrame:
    return raw.select("product_id", *[c.alias(n) for n, c in price_cpu_columns().items()])


def parse_storage(raw: DataFrame) -> DataFrame:
    return raw.select("product_id", *[c.alias(n) for n, c in storage_columns().items()])


def parse_screen(raw: DataFrame) -> DataFrame:
    return raw.select("product_id", *[c.alias(n) for n, c in screen_columns().items()])


def parse_weight_usb_date(raw: DataFrame) -> DataFrame:
    return raw.select("product_id", *[c.alias(n) for n, c in weight_usb_date_columns().items()])


def display_names(raw: DataFrame) -> DataFrame:
    return raw.select("product_id", *[c.alias(n) for n, c in display_name_columns().items()])


# Text columns that read as '' when missing.
TEXT_DEFAULTS = ("stockage", "usb", "composition", "image_url")


def add_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add the absent columns as null text; existing columns stay as they are."""
    missing = [c for c in columns if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else df


def fill_defaults(df: DataFrame, columns: tuple[str, ...] = TEXT_DEFAULTS) -> DataFrame:
    """Missing text becomes '' in the given columns (those present)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in columns if c in df.columns})


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Every typed feature of an enriched raw catalog, in one projection.

    Expects the wide spec columns plus ``cpu_benchmark`` and
    ``gpu_benchmark``; other columns pass through. CPU and GPU names become
    their display names; ``stockage``, ``usb``, ``composition`` and
    ``image_url`` keep their text with '' for missing values.
    """
    typed: dict[str, Column] = {}
    typed.update(price_cpu_columns())
    typed.update(storage_columns())
    typed.update(screen_columns())
    typed.update(weight_usb_date_columns())
    names = display_name_columns()
    typed["processeur"] = names["cpu_name"]
    typed["puce_graphique_dediee"] = names["gpu_name"]
    typed["single_core_benchmark"] = S.single_core("cpu_benchmark", typed["coeurs"])
    for c in TEXT_DEFAULTS:
        if c in raw.columns:
            typed[c] = F.coalesce(F.col(c), F.lit(""))
    replaced = {"frequence", "dimensions", "date"}
    out = [F.col(c) for c in raw.columns if c not in typed and c not in replaced]
    return raw.select(*out, *[c.alias(n) for n, c in typed.items()])
