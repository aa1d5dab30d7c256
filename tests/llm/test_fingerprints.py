"""SimHash groups against brute force, and order MinHash on moved and edited texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from validtime.llm.components import component_of
from validtime.llm.order_minhash import likeness, sketch_text, with_sketch
from validtime.llm.simhash import deduplicate, fingerprint, fingerprints, near_duplicate_groups

DOCS = "doc_id long, text string, bits string"


def brute_force_groups(ids: list[int], bits: np.ndarray, most: int) -> dict[int, int]:
    labels = np.array(ids)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= most
    while True:
        least = np.where(near, labels[None, :], labels.max() + 1).min(axis=1)
        if (least == labels).all():
            return dict(zip(ids, labels.tolist()))
        labels = least


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_groups_equal_brute_force(spark, most):
    random = np.random.default_rng(most)
    seeds = random.integers(0, 2**63, 12).astype(np.uint64)
    rows = np.repeat(seeds, 12)
    # Chains of copies that drift a bit or two at a time, so groups are wider than the distance.
    for i in range(1, len(rows)):
        if i % 12:
            rows[i] = rows[i - 1]
            for place in random.integers(0, 64, random.integers(0, 4)):
                rows[i] ^= np.uint64(1) << np.uint64(place)
    ids = random.permutation(len(rows)).tolist()
    prints = spark.createDataFrame(list(zip(ids, rows.view(np.int64).tolist())), "doc_id long, bits long")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(prints, most).collect()}
    assert found == brute_force_groups(ids, rows, most)


def test_fingerprint_matches_spark_hashes(spark):
    text = "The  cat\tsat on THE mat, É"
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]).decode() for i in range(len(words) - 2)]
    hashes = [r[0] & (2**64 - 1) for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == expected
    assert fingerprint(b" \n ") == 0
    assert fingerprint(b"One two") == fingerprint(b"one\ttwo")


def test_deduplicate_keeps_one_of_each_group_and_all_columns(spark):
    long = "w" + " w".join(map(str, range(5_000)))
    docs = spark.createDataFrame([(5, "same text here now", "a"), (3, "same text here now", "b"), (7, None, "c"),
                                  (8, "", "d"), (None, "same text here now", "e"), (9, long, "f")], DOCS)
    assert sorted(r["bits"] for r in deduplicate(docs).collect()) == ["b", "c", "e", "f"]
    assert deduplicate(docs).columns == docs.columns
    assert deduplicate(docs.limit(0)).count() == 0
    assert fingerprints(docs).count() == 6


def test_components_of_long_chains_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 49), (50, 49), (60, 60), (None, 3)]
    found = {r[0]: r[1] for r in component_of(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 50: 49}


def test_order_minhash_follows_the_order_of_a_text(spark):
    words = [f"w{i}" for i in range(400)]
    whole, moved = " ".join(words), " ".join(words[200:] + words[:200])
    reversed_blocks = " ".join(w for i in range(390, -1, -10) for w in words[i:i + 10])
    edited, other = " ".join(words[:390] + ["x"] * 10), " ".join(f"v{i}" for i in range(400))
    rows = [(whole, whole), (whole, edited), (whole, moved), (whole, reversed_blocks), (whole, other), (None, ""),
            ("", whole), ("a", "a"), ("漢字かな交じり文の長い例", "漢字かな交じり文の長い例です"), ("a a a a a", "a a a")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, text string, other string")
    df = with_sketch(with_sketch(df, F.col("text"), "one"), F.col("other"), "two")
    got = {r["i"]: r for r in df.select("i", likeness(F.col("one"), F.col("two")).alias("near"),
                                        sketch_text(F.col("one")).alias("print")).collect()}
    near = [got[i]["near"] for i in range(len(rows))]
    assert near[0] == near[5] == near[7] == 1
    assert near[4] == near[6] == 0
    assert near[1] > near[2] > near[3]
    assert near[8] > 0 and 0 < near[9] < 1
    assert got[5]["print"] == "" and len(got[0]["print"]) == 128
