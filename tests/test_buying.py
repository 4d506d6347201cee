"""Buying advice: better laptops, past rankings, misread prices and estimated ratings."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import dominance, estimates, history, misreads, rank_history
from vitrine.plans import jobs

MEASURES = ["prix", "poids", "cpu_benchmark", "gpu_benchmark", "memoire_ram", "ssd_size"]


def beats(a: tuple, b: tuple) -> bool:
    signed = [(x, y) if i < 2 else (-x, -y) for i, (x, y) in enumerate(zip(a, b))]
    return all(x <= y for x, y in signed) and any(x < y for x, y in signed)


@pytest.mark.parametrize("block_rows", [20_000, 40])
def test_better_buys_as_by_comparing_all(spark, block_rows):
    rng = random.Random(1)
    rows = {f"p{i:03}": (rng.choice((500.0, 700.0, 900.0, 999.9)), rng.choice((1.2, 1.5)),
                         *(rng.choice((0, 4, 8)) for _ in range(4))) for i in range(150)}
    lacking = [("q1", None, 1.0, 9, 9, 9, 9), ("q2", 1.0, None, 9, 9, 9, 9)]
    products = spark.createDataFrame([*((k, *v) for k, v in rows.items()), *lacking],
                                     "product_id string, prix double, poids double, cpu_benchmark long, "
                                     "gpu_benchmark long, memoire_ram int, ssd_size int").repartition(3)
    unbeaten = [k for k, v in rows.items() if not any(beats(w, v) for w in rows.values())]
    want = []
    for k, v in rows.items():
        best = min(((rows[u][0], u) for u in unbeaten if beats(rows[u], v)), default=None)
        want.append((k, v[0], best and best[1], best and v[0] - best[0]))
    found = sorted(map(tuple, dominance.better_buys(products, block_rows).collect()))
    assert found == want and 0 < len(unbeaten) < len(rows)


def test_no_products_to_compare(spark):
    empty = spark.createDataFrame([], "product_id string, " + ", ".join(f"{m} double" for m in MEASURES))
    assert dominance.better_buys(empty).count() == 0


def test_newest_crawl_ranks_as_the_current_pages(spark):
    root = data_dir("sf0.01")
    pages = {r["product_id"]: r for r in jobs.explained_pages(spark, root).collect()}
    ranks = jobs.rank_history(spark, root)
    newest = ranks.where(F.col("crawl_ts") == ranks.select(F.max("crawl_ts")).scalar()).collect()
    assert {r["product_id"]: r["rank"] for r in newest} == {k: p["rank"] for k, p in pages.items()}
    for r in newest:
        page = pages[r["product_id"]]
        assert r["total"] == pytest.approx(page["total"]) and r["score"] == pytest.approx(page["score"])
    assert sorted(p["rank"] for p in pages.values()) == list(range(1, len(pages) + 1))
    assert all(p["page"] == (p["rank"] + 4) // 5 and p["card"].startswith("<article>") for p in pages.values())


def test_profile_pages_of_a_single_crawl_have_all_entered(spark, tmp_path):
    root = data_dir("sf0.001")
    for name in ("product_specs", "rating_pages", "profiles", "listing_rows"):
        rows = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "listing_rows":
            rows = rows.where(F.col("crawl_ts") == history.latest_crawl_ts(rows))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    pages = jobs.score_profiles(spark, str(tmp_path)).collect()
    changes = jobs.profile_page_changes(spark, str(tmp_path)).collect()
    assert pages and {(r["profile_id"], r["product_id"], r["rank"]) for r in pages} == \
        {(r["profile_id"], r["product_id"], r["rank"]) for r in changes}
    assert {(r["change"], r["old_prix"]) for r in changes} == {("entered", None)}


def test_profile_page_changes_lead_from_one_page_to_the_other(spark):
    root = data_dir("sf0.01")
    now = {(r["profile_id"], r["product_id"]) for r in jobs.score_profiles(spark, root).collect()}
    changes = jobs.profile_page_changes(spark, root).collect()
    entered, left = ({(r["profile_id"], r["product_id"]) for r in changes if r["change"] == c} for c in ("entered", "left"))
    assert entered <= now and not left & now and entered | left


def test_misread_prices(spark):
    # Made-up prices: one misread, a sale that lasts, and a single sale at half price.
    series = {"a": [900, 900, 90, 900, 850], "b": [1000] * 10 + [400] * 10, "c": [800, 800, 400, 800], "d": [500, None, 1001, None, 500]}
    rng = random.Random(2)
    series["e"] = [rng.choice((100, 300, 310, 900)) for _ in range(40)]
    day = lambda i: dt.datetime(2025, 1, 1) + dt.timedelta(days=i)
    rows = spark.createDataFrame([(p, day(i), None if x is None else float(x)) for p, xs in series.items() for i, x in enumerate(xs)],
                                 "product_id string, crawl_ts timestamp, prix double")
    found = misreads.price_misreads(rows).collect()
    got = {p: [(r["prix"], r["usual_prix"], r["misread"], r["prix_min"]) for r in sorted(found, key=lambda r: r["crawl_ts"]) if r["product_id"] == p]
           for p in series}
    for p, xs in series.items():
        xs, low, want = [float(x) for x in xs if x is not None], None, []
        for i, x in enumerate(xs):
            usual = statistics.median(xs[max(0, i - 7):i + 8])
            wrong = x < usual / 2 or x > 2 * usual
            want.append((x, usual, wrong, low))
            low = low if wrong else min(x, low or x)
        assert got[p] == want
    assert [m for _, _, m, _ in got["a"]] == [False, False, True, False, False] and got["a"][-1][3] == 900
    assert not any(m for _, _, m, _ in got["c"])


def test_estimates_as_by_comparing_all(spark):
    rng = random.Random(3)
    # Made-up processor names.
    name = lambda: f"{rng.choice(('Acme Core', 'ACME  core', 'Zeta'))} {rng.choice('ir')}{rng.randrange(3, 9)}-{rng.randrange(20)}{rng.choice(('', 'H', ' U'))}"
    names = {(rng.choice(("cpu", "gpu")), n): rng.choice((0, 0, 100, 2500, 9001)) for n in {name() for _ in range(150)}}
    names |= {("cpu", "ab"): 0, ("gpu", "nothing alike"): 0, ("cpu", " Zeta i3-1 "): 0}

    def parts(n: str) -> set[str]:
        n = " ".join(n.lower().split())
        return {n[i:i + 3] for i in range(len(n) - 2)}

    want = []
    for (kind, n), rating in names.items():
        if not rating:
            near = {}
            for (k, m), r in names.items():
                if r and k == kind and parts(n):
                    near.setdefault(len(parts(n) & parts(m)) / len(parts(n) | parts(m)), []).append((m, r))
            top = max(near, default=0)
            found = sorted(near[top]) if top >= 0.5 else None
            want.append((kind, n, found and [m for m, _ in found], found and top,
                         found and pytest.approx(statistics.mean(r for _, r in found)), 1))
    rows = spark.createDataFrame([(k, n, r, 1) for (k, n), r in names.items()], "kind string, name string, benchmark long, n_products long")
    found = sorted(map(tuple, estimates.estimate_ratings(rows).collect()), key=lambda r: r[:2])
    assert found == sorted(want, key=lambda r: r[:2]) and any(r[2] for r in found) and any(r[2] is None for r in found)
