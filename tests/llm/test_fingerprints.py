"""Fingerprint groups against comparing all documents, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest
import xxhash

from vitrine.llm import fingerprints, queries

SCHEMA = "doc_id long, text string, fingerprint string, `value` int"


def plain_fingerprint(text: str | None, words: int) -> int:
    found = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    runs = [b" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids: list[int], prints: list[int], distance: int) -> dict[int, int]:
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            for j, b in zip(ids, prints):
                if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def edited_texts(rng: random.Random) -> list[str | None]:
    plain = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice((1, 2, 40, 400)))) for _ in range(20)]
    texts = [*plain, None, "", " \t", "É é", plain[3].upper(), plain[3]]
    for base in plain[4:9]:
        for _ in range(12):
            copy = base.split()
            copy[rng.randrange(len(copy))] = "edit%d" % rng.randrange(99)
            texts.append(" ".join(copy))
    return texts + ["word " * 70_000]


@pytest.mark.parametrize("most_in_key", [256, 1])
def test_groups_as_by_comparing_all(spark, most_in_key):
    texts = edited_texts(random.Random(3))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts, 5)]
    docs = spark.createDataFrame([*rows, rows[2], (None, "no id", "x", 1)], SCHEMA)
    prints = [plain_fingerprint(t, 3) for _, t, *_ in rows]
    group = groups([r[0] for r in rows], prints, 2)
    assert len(set(group.values())) < len({*prints})
    found = fingerprints.fingerprint_groups(docs, 3, 2, most_in_key=most_in_key).collect()
    assert sorted((r["id"], r["fingerprint"] % (1 << 64), r["component"]) for r in found) == \
        [(r[0], p, group[r[0]]) for r, p in zip(rows, prints)]


@pytest.mark.parametrize("most_in_key", [256, 1])
def test_links_connect_all_near_values(spark, most_in_key):
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(rng.randrange(8)):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.choice((1, 2, 3))))
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for distance in (2, 4)[:1 if most_in_key == 1 else 2]:
        found = fingerprints.near_pairs(spark.createDataFrame([(v,) for v in signed], "value long"), distance, most_in_key)
        links = [(a % (1 << 64), b % (1 << 64)) for a, b in found.collect()]
        assert all((a ^ b).bit_count() <= distance for a, b in links)
        linked = {v: v for v in values}
        for _ in values:
            for a, b in links:
                linked[a] = linked[b] = min(linked[a], linked[b])
        assert linked == groups(list(values), list(values), distance)


def test_chains_start_with_equal_segments():
    assert fingerprints.chain_budgets(2, 5) == [0, 0, 1, 1, 2]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fingerprints.fingerprint_groups(empty).count() == 0
    with pytest.raises(ValueError):
        fingerprints.near_pairs(spark.range(1).withColumnRenamed("id", "value"), 3)


def test_query_columns(spark, tmp_path):
    spark.createDataFrame([(7, "a b c d"), (8, "A b c d"), (9, None)], "doc_id long, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.fingerprint_groups(spark, str(tmp_path)).orderBy("doc_id").collect()
    text = "%016x" % plain_fingerprint("a b c d", 3)
    assert [tuple(r) for r in found] == [(7, text, 7), (8, text, 7), (9, "0" * 16, 9)]
