"""Column rules on hand-written values, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions import specs as S
from vitrine.functions.easing import ease
from vitrine.functions.ratings import adjust_gpu, gpu_lookup_name, lookup_url
from vitrine.functions.text import canonical_url, clean_label, clean_value, label_name, parse_price


def one(spark, col, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("y")).first()["y"]


@pytest.mark.parametrize("text, expected", [
    ("1 299,90€", 1299.9), ("532,92 €", 532.92), ("€1 000€", 1000.0), ("1 299,90€", None),
    ("NaN", None), ("Infinity", None), ("12a", None), (None, None), ("", None), ("1e3", None),
])
def test_parse_price(spark, text, expected):
    assert one(spark, parse_price("x"), text) == expected


def test_labels_and_values(spark):
    assert one(spark, clean_label("x"), " Poids\n ") == "Poids"
    assert one(spark, label_name(clean_label("x")), "Mémoire RAM") == "mémoire_ram"
    assert one(spark, label_name(clean_label("x")), "Autonomie (constructeur)") == "autonomie_constructeur"
    assert one(spark, label_name(clean_label("x")), "Anti-reflets") == "anti-reflets"
    assert one(spark, clean_value("x"), "\n343 x 233 x 16 mm\t") == "343 x 233 x 16 mm"
    assert one(spark, clean_value("x"), None) is None


def test_canonical_url(spark):
    root = "https://site.example/pc/"
    assert one(spark, canonical_url("x", root), "/gamer/x15.html") == root + "x15.html"
    assert one(spark, canonical_url("x", root), "https://a.example/b/c/y.html") == root + "y.html"


def test_frequency_and_leading_numbers(spark):
    f = S.parse_frequency("x")
    assert one(spark, f["coeurs"], "4 x 2.8 à 3.8 GHz") == 4
    assert one(spark, f["min_freq"], "4 x 2.8 à 3.8 GHz") == 2.8
    assert one(spark, f["max_freq"], "4 x 2.8 à 3.8 GHz") == 3.8
    assert one(spark, f["max_freq"], "6 x 1.7 GHz") is None
    assert one(spark, S.leading_number("x"), "16 Go DDR4") == 16.0
    assert one(spark, S.leading_number("x"), "N/C") is None


@pytest.mark.parametrize("text, expected", [
    ('1000 GoHDD2.5"7200 tr/min 256 GoSSD', (False, 1000, 7200, 256)),
    ('500 GoHDD2.5"5400 tr/min + cache SSD', (True, 500, 5400, 0)),
    ("1 ToSSD", (False, 0, 0, 0)),
    ("512 Go SSD NVMe", (False, 0, 0, 0)),
    (None, (False, 0, 0, 0)),
])
def test_storage(spark, text, expected):
    cols = S.parse_storage("x")
    row = spark.createDataFrame([(text,)], "x string").select(
        *[cols[k].alias(k) for k in ("sshd", "hdd_size", "hdd_speed", "ssd_size")]).first()
    assert tuple(row) == expected


def test_screen_and_dimensions(spark):
    df = spark.createDataFrame([('15.6" (39.6 cm)', "380 x 260 x 17 - 18 mm"),
                                ("15.6", None), ('14" (35 cm)', "380x260x17mm")],
                               "taille string, dimensions string")
    t = S.parse_screen_size("taille")
    geo = S.screen_geometry(t)
    dims = S.parse_dimensions("dimensions")
    ratio = S.screen_to_body(geo["screen_size_h"], geo["screen_size_v"], dims["width"], dims["depth"])
    rows = df.select(t.alias("t"), geo["screen_size_h"].alias("h"), geo["screen_size_v"].alias("v"),
                     dims["width"].alias("w"), dims["depth"].alias("d"), dims["height"].alias("z"),
                     ratio.alias("r")).collect()
    a, b, c = rows
    assert a.t == 15.6 and round(a.h, 6) == 345.353091 and round(a.v, 6) == 194.261114
    assert (a.w, a.d, a.z) == (380.0, 260.0, 18.0) and round(a.r, 6) == 0.679035
    assert b.t is None and b.z == 0.0 and b.w is None
    assert c.t == 14.0 and (c.w, c.d) == (380.0, 260.0) and c.z is None


def test_weight_usb_date(spark):
    df = spark.createDataFrame([("2.1 kg", "2 x USB 3.0 1 x Type-C Gen 2 Thunderbolt", "05/03/2017"),
                                ("980 g", "2 x USB 3.0", "2021"),
                                ("1,45 kg", None, None)], "p string, u string, d string")
    date = S.parse_date("d")
    rows = df.select(S.parse_weight("p").alias("w"), S.parse_type_c("u").alias("c"),
                     date["day"].alias("dd"), date["month"].alias("mm"), date["year"].alias("yy")).collect()
    assert tuple(rows[0]) == (2.1, " Gen 2 Thunderbolt", 5, 3, 2017)
    assert tuple(rows[1]) == (0.98, "", 2021, None, None)
    assert tuple(rows[2]) == (None, "", None, None, None)


def test_display_names_and_gpu_rules(spark):
    assert one(spark, S.cpu_display_name("x"), "Intel Core i7-7700HQ") == " i7-7700HQ"
    assert one(spark, S.gpu_display_name("x"), "Nvidia GeForce GTX 1070 (SLI)") == "1070 (SLI)"
    assert one(spark, gpu_lookup_name("x"), "Nvidia GeForce GT 940M\t (SLI) 2 Go de mémoire vive") \
        == "Nvidia GeForce 940M "
    assert one(spark, lookup_url("x", "https://r.example/q?gpu="), "GTX 1070") == "https://r.example/q?gpu=GTX+1070"
    df = spark.createDataFrame([(10001, "GTX 1070 (SLI)"), (10001, "GTX 1070"), (10001, "(SLI)"),
                                (10001, "GTX 980")], "r long, n string")
    got = [r[0] for r in df.select(adjust_gpu("r", "n")).collect()]
    assert got == [10801, 9000, 12001, 10001]


def test_ease(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (0.0,), (None,)], "x double")
    rows = df.select(ease("x", "sqrt"), ease("x", "log"), ease("x", "log", True)).collect()
    assert [round(v, 6) for v in rows[0]] == [-1.0, -0.693147, -1.718282]
    assert [round(v, 6) for v in rows[1]] == [1.0, 0.693147, 0.693147]
    assert list(rows[2]) == [0.0, 0.0, 0.0]
    assert list(rows[3]) == [None, None, None]
    with pytest.raises(ValueError):
        ease("x", "cube")
