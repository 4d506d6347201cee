"""Typed features parsed from free-text laptop specifications.

Each function maps raw text columns to typed columns with built-in
expressions only; malformed text gives null for that field and never fails
the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import (
    col_,
    loose_decimal,
    loose_integer,
    parse_price,
    plain_decimal,
    plain_integer,
    strip_ws,
    token,
)

# Width of a 16:9 screen per inch of diagonal, in millimetres.
SCREEN_WIDTH_PER_INCH_MM = 16 / math.sqrt(337) * 25.4
SCREEN_HEIGHT_RATIO = 9 / 16


def parse_public_price(prix_public: Column | str) -> Column:
    return parse_price(prix_public)


def parse_frequency(frequence: Column | str) -> dict[str, Column]:
    """'4 x 2.8 à 3.8 GHz' -> cores 4, min 2.8, max 3.8 (tokens 0, 2, 4)."""
    return {
        "coeurs": plain_integer(token(frequence, 0)),
        "min_freq": plain_decimal(token(frequence, 2)),
        "max_freq": plain_decimal(token(frequence, 4)),
    }


def leading_number(c: Column | str) -> Column:
    """Token 0 of a text as a decimal; units after it are ignored."""
    return plain_decimal(token(c, 0))


def single_core(cpu_benchmark: Column | str, coeurs: Column | str) -> Column:
    """CPU rating per core; null when either side is null or there are no cores."""
    cores = col_(coeurs)
    return F.try_divide(col_(cpu_benchmark).cast("double"),
                        F.when(cores != 0, cores).cast("double"))


_HDD = r'([0-9]+) GoHDD[0-9]\.[0-9]"([0-9]+) tr/min'
_SSD = r"([0-9]+) GoSSD"


def _first_group_int(text: Column, pattern: str, group: int) -> Column:
    hit = F.regexp_extract(text, pattern, group)
    return F.coalesce(F.when(hit != "", hit.try_cast("int")), F.lit(0))


def parse_storage(stockage: Column | str) -> dict[str, Column]:
    """Hard disk size and speed, SSD size and hybrid-cache flag.

    Only sizes written in 'Go' count, and only the first drive of each kind.
    """
    s = F.coalesce(col_(stockage), F.lit(""))
    return {
        "sshd": s.contains("cache SSD"),
        "hdd_size": _first_group_int(s, _HDD, 1),
        "hdd_speed": _first_group_int(s, _HDD, 2),
        "ssd_size": _first_group_int(s, _SSD, 1),
    }


def parse_screen_size(taille: Column | str) -> Column:
    """Number before the first inch mark followed by a space, else null."""
    t = col_(taille)
    return F.when(t.contains('" '), loose_decimal(F.substring_index(t, '" ', 1)))


def screen_geometry(taille: Column | str) -> dict[str, Column]:
    """Screen width and height in mm, assuming a 16:9 panel."""
    h = col_(taille) * F.lit(SCREEN_WIDTH_PER_INCH_MM)
    return {"screen_size_h": h, "screen_size_v": h * F.lit(SCREEN_HEIGHT_RATIO)}


def parse_dimensions(dimensions: Column | str) -> dict[str, Column]:
    """'380 x 260 x 17 - 18 mm' -> width 380, depth 260, height 18.

    The height takes the maximum of a '-' range; it is 0 when the text is null
    or has no third piece.
    """
    parts = F.split(col_(dimensions), "x")
    third = F.get(parts, 2)
    rng = F.transform(F.split(F.replace(third, F.lit(" mm"), F.lit("")), "-"),
                      lambda p: loose_decimal(p))
    height = F.when(F.exists(rng, lambda v: v.isNull()), F.lit(None).cast("double")) \
        .otherwise(F.array_max(rng))
    return {
        "width": loose_decimal(F.get(parts, 0)),
        "depth": loose_decimal(F.get(parts, 1)),
        "height": F.when(third.isNull(), F.lit(0.0)).otherwise(height),
    }


def screen_to_body(h: Column | str, v: Column | str,
                   width: Column | str, depth: Column | str) -> Column:
    """Share of the chassis footprint taken by the screen."""
    area = col_(width) * col_(depth)
    return F.try_divide(col_(h) * col_(v), F.when(area != 0, area))


def parse_weight(poids: Column | str) -> Column:
    """'2.1 kg' -> 2.1, '980 g' -> 0.98; a value of 100 or more is grams."""
    t = F.replace(F.replace(col_(poids), F.lit("kg"), F.lit("")), F.lit("g"), F.lit(""))
    w = loose_decimal(t)
    return F.when(w >= 100, w / 1000).otherwise(w)


def parse_type_c(usb: Column | str) -> Column:
    """Untrimmed text after the last 'Type-C', or '' when absent."""
    u = F.coalesce(col_(usb), F.lit(""))
    return F.when(u.contains("Type-C"), F.substring_index(u, "Type-C", -1)).otherwise(F.lit(""))


def parse_date(date: Column | str) -> dict[str, Column]:
    """'05/03/2017' -> day 5, month 3, year 2017, without validation."""
    parts = F.split(col_(date), "/")
    return {
        "day": loose_integer(F.get(parts, 0)),
        "month": loose_integer(F.get(parts, 1)),
        "year": loose_integer(F.get(parts, 2)),
    }


def cpu_display_name(processeur: Column | str) -> Column:
    """Remove every 'Intel Core'; the leading space stays."""
    return F.replace(col_(processeur), F.lit("Intel Core"), F.lit(""))


def gpu_display_name(gpu: Column | str) -> Column:
    """Remove every 'Nvidia', 'GeForce' and 'GTX', then strip."""
    g = col_(gpu)
    for word in ("Nvidia", "GeForce", "GTX"):
        g = F.replace(g, F.lit(word), F.lit(""))
    return strip_ws(g)
