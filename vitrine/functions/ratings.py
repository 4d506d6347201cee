"""Lookup addresses and adjustments for third-party CPU and GPU ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import col_


def lookup_url(name: Column | str, template: str) -> Column:
    """Template followed by the name with each space as '+', nothing else escaped."""
    return F.concat(F.lit(template), F.replace(col_(name), F.lit(" "), F.lit("+")))


def gpu_lookup_name(name: Column | str) -> Column:
    """Name used to look a GPU up.

    Remove every 'GT ' and tab, then every ' (SLI)', then every single digit
    followed by ' Go de mémoire vive'. No trimming.
    """
    g = F.replace(col_(name), F.lit("GT "), F.lit(""))
    g = F.replace(g, F.lit("\t"), F.lit(""))
    g = F.replace(g, F.lit(" (SLI)"), F.lit(""))
    return F.regexp_replace(g, r"[0-9] Go de mémoire vive", "")


def adjust_gpu(rating: Column | str, name: Column | str) -> Column:
    """Raw GPU rating times 1.2 for SLI pairs, then times 0.9 for 10-series
    cards, truncated toward zero once at the end."""
    n = F.coalesce(col_(name), F.lit(""))
    r = col_(rating).cast("double")
    r = F.when(n.contains("(SLI)"), r * 1.2).otherwise(r)
    r = F.when(n.rlike("1050|1060|1070|1080"), r * 0.9).otherwise(r)
    return r.try_cast("long")
