"""The filter audit against SQL; MinHash groups and hard negatives against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from validtime.llm.filter_audit import FILTER_AUDIT_SQL, failure_counts, filter_audit
from validtime.llm.hard_negatives import MiningRule, mine_hard_negatives
from validtime.llm.minhash import least_matches, near_duplicates

LABELS = "doc_id long, quality int, toxic int, part string"


def made_up_texts(count: int, seed: int) -> list[str | None]:
    """Texts made up for these tests: long and short ones, repetitive, with capitals, symbols, copies and near copies."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["LOUD", "a#b", "Ä"]
    texts: list[str | None] = [None, "", " \n\t ", "one two", "one  TWO", "a a a a", "a a a a a", "x y z q", None]
    while len(texts) < count:
        old = draw.choice(texts)
        if old and draw.random() < 0.6:
            changed = old.split(" ")
            for _ in range(draw.randrange(3)):
                changed[draw.randrange(len(changed))] = draw.choice(words)
            texts.append(" ".join(changed))
        else:
            texts.append(draw.choice([" ", "\n"]).join(draw.choices(words, k=draw.choice([3, 30, 99, 100, 160]))))
    return texts


def test_audit_equals_sql(spark):
    texts = made_up_texts(150, 1)
    docs = [(i, text, ("en", "de", None)[i % 3], "x") for i, text in enumerate(texts)]
    labels = [(i, i % 2, i % 5 // 4, "p") for i in range(0, 200, 3)] + [(None, 1, 1, "p"), (1, None, None, "p")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame(labels, LABELS)
    got = filter_audit(docs, labels)
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    con.register("labels", labels.toArrow())
    expected = con.sql(f"SELECT {', '.join(got.columns)} FROM ({FILTER_AUDIT_SQL})").fetchall()
    assert len(expected) == 3 * 600
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert filter_audit(docs.limit(0), labels).count() == 0


def test_audit_of_repeated_and_missing_ids(spark):
    rows = [(1, "same"), (1, "same"), (2, "same"), (None, "same"), (None, "same"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(2, 1, 0, "p"), (2, 0, 1, "p"), (9, 1, 1, "p")], LABELS)
    found = {r["failed"]: (r["n"], r["good"], r["toxic"]) for r in failure_counts(docs, labels).collect()}
    # Too short are all: ids 1 and 3 and both rows without an id; ids 2 and 4 are copies too.
    assert found == {0b00001: (4, 0, 0), 0b10001: (2, 1, 1)}


def brute_force_components(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        size = min(4, len(words))
        sets[i] = {tuple(words[j:j + size]) for j in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            keep, drop = sorted((group[a], group[b]))
            group = {i: keep if g == drop else g for i, g in group.items()}
    return group


def test_minhash_groups_equal_brute_force(spark):
    texts = dict(enumerate(made_up_texts(300, 2)))
    # Close relatives of one text: many share buckets, and most pairs lie around the threshold.
    draw = random.Random(3)
    base = [f"b{i}" for i in range(120)]
    for i in range(300, 420):
        texts[i] = " ".join(w if draw.random() < 0.97 else f"c{draw.randrange(900)}" for w in base)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, node string")
    rows = near_duplicates(docs.repartition(7)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_force_components(texts, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_minhash_with_missing_and_repeated_ids(spark):
    long = " ".join(f"w{i % 70_000}" for i in range(200_000))
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (7, None), (8, " "), (9, long), (3, long + " x"),
            (20, "p q r s t"), (20, "k l m n o"), (21, "p q r s t"), (22, "k l m n o")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got}
    assert len(got) == len(rows)
    assert found == {(5, 2, 5, True), (None, 2, None, True), (7, 0, 7, True), (8, 0, 8, True), (9, 70_000, 3, False),
                     (3, 70_001, 3, True), (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bayesian_bounds_grow_with_the_evidence():
    for percent in (50, 80):
        bounds = least_matches(percent)
        assert [n for n, _ in bounds] == list(range(16, 129, 16))
        shares = [needed / n for n, needed in bounds]
        assert shares == sorted(shares) and shares[-1] < percent / 100


VECTORS = "vec_id long, embedding array<float>, label int, score string"


def brute_force_negatives(rows, rule: MiningRule, every: int):
    known = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            known[i] = (label, [int(np.floor(rule.scale * float(np.float32(x)))) for x in vector])
    found = []
    for anchor in (i for i in known if i % every == 0):
        label, own = known[anchor]
        ranked = sorted((-sum(x * y for x, y in zip(own, other)), i) for i, (_, other) in known.items())
        same = [(-s, i) for s, i in ranked if known[i][0] == label and i != anchor][:rule.positives]
        for score, positive in same:
            close = [(-s, i) for s, i in ranked if known[i][0] != label
                     and rule.least_percent * score <= -100 * s <= rule.most_percent * score][:rule.negatives]
            found += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(close, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_brute_force(spark, spread):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + spread * random_.normal(size=12)).astype(np.float32).tolist(), int(random_.integers(3)), "x")
            for i in range(900)]
    rows += [(i, [0.5] * 12, i % 3, "x") for i in range(900, 1000)]  # ties
    rows += [(1000, None, 1, "x"), (1010, [1.0, None], 1, "x"), (1020, [float("nan")] * 12, 1, "x"), (None, [1.0] * 12, 1, "x"),
             (1030, [float("inf")] * 12, 2, "x"), (1040, [1.0] * 12, None, "x"), (1050, [0.3, 0.1], 1, "x"), (1060, [], 0, "x"),
             (1070, [0.0] * 12, 2, "x"), (1080, [70_000.0, -3.0], 0, "x")]
    vectors = spark.createDataFrame(rows + rows[:3], VECTORS)
    rule = MiningRule(positives=4, negatives=6)
    got = mine_hard_negatives(vectors, F.col("id") % 10 == 0, rule=rule)
    assert sorted(map(tuple, got.collect())) == brute_force_negatives(rows, rule, 10)
    assert mine_hard_negatives(vectors.limit(0), F.col("id") % 10 == 0).count() == 0
