"""Stays, headcounts, versions at a time and shown texts, against plain loops over small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import functions as F

from validtime.functions.shown import plain_double
from validtime.operators.browse import search_all_columns
from validtime.operators.headcount import members_by_month
from validtime.operators.lookup import overlapping_versions, with_version_key
from validtime.operators.stays import uninterrupted_stays
from validtime.session import session_option
from warehouse_rows import plan_text

DAY = timedelta(days=1)
BEGIN = datetime(2020, 1, 1)
DIM = "SRG_KEY long, MEMBER string, PLACE string, START_DATE timestamp_ntz, END_DATE timestamp_ntz"


def test_stays_equal_a_plain_loop(spark):
    draw = random.Random(1)
    # One entity holds most rows, so it and some of its long runs cross the borders of the sorted ranges.
    rows, value = [], "a"
    for i in range(6_000):
        value = value if draw.random() < 0.999 else draw.choice("abc")
        rows.append((1, value, BEGIN + i // 3 * DAY, i))
    rows += [(draw.randrange(2, 40), draw.choice("ab"), BEGIN + draw.randrange(90) * DAY, i) for i in range(6_000, 8_000)]
    odd = [(None, "a", BEGIN, 1), (3, None, BEGIN, 2), (3, "a", None, 3)]
    expected = []
    for entity, own in groupby(sorted(rows, key=lambda r: (r[0], r[2], r[3])), key=lambda r: r[0]):
        for number, (value, run) in enumerate(groupby(own, key=lambda r: r[1]), 1):
            run = list(run)
            expected.append((entity, number, value, run[0][2], run[-1][2], len(run)))
    draw.shuffle(rows)
    seen = spark.createDataFrame(rows + odd, "who long, place string, seen timestamp_ntz, id long")
    # Otherwise so few rows would be joined into a single range.
    with session_option(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        found = uninterrupted_stays(seen.repartition(5), "who", "place", "seen", "id")
        assert sorted(map(tuple, found.collect())) == expected
    assert uninterrupted_stays(seen.limit(0), "who", "place", "seen", "id").count() == 0


def made_up_versions(count: int, seed: int):
    draw = random.Random(seed)
    rows = [(1, "m0", "p", None, None), (2, None, "p", BEGIN, BEGIN + 400 * DAY)]
    for key in range(3, count):
        start = BEGIN + draw.randrange(900) * DAY
        rows.append((key, f"m{draw.randrange(6)}", draw.choice(["p", "q", None]), start, start + draw.choice([0, 20, 31, 500]) * DAY))
    return rows


def test_version_keys_equal_a_plain_loop(spark):
    versions = made_up_versions(60, 2)
    facts = [(i, f"m{i % 7}" if i % 11 else None, BEGIN + (i * 7 % 1_500) * DAY) for i in range(400)]
    facts += [(400, "m1", None), (401, "m1", BEGIN), (401, "m1", BEGIN)]
    expected = [(i, member, at, max((v[0] for v in versions if v[1] == member and at and v[3] and v[3] <= at <= v[4]), default=None))
                for i, member, at in facts]
    fact = spark.createDataFrame(facts, "id long, who string, at timestamp_ntz")
    found = with_version_key(fact, spark.createDataFrame(versions, DIM), {"who": "MEMBER"}, "at", "VERSION")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    plan = plan_text(found)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_overlapping_versions_equal_a_plain_loop(spark):
    one, other = made_up_versions(40, 3), made_up_versions(50, 4)
    expected = [(a[0], b[0], max(a[3], b[3]), min(a[4], b[4])) for a in one for b in other
                if a[1] == b[1] and a[3] and b[3] and max(a[3], b[3]) <= min(a[4], b[4])]
    found = overlapping_versions(spark.createDataFrame(one, DIM), spark.createDataFrame(other, DIM), "MEMBER",
                                 {"SRG_KEY": "ONE"}, {"SRG_KEY": "OTHER"}, slice_days=50)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_headcount_equals_a_plain_loop(spark):
    versions = made_up_versions(80, 5)
    expected = {}
    for _, member, place, start, end in versions:
        while start and (start.year, start.month) <= (end.year, end.month):
            expected.setdefault((f"{start:%Y}", f"{start:%m}", place), set()).add(member)
            start = (start.replace(day=1) + 32 * DAY).replace(day=1)
    found = members_by_month(spark.createDataFrame(versions, DIM), "MEMBER", "PLACE", "PEOPLE")
    assert {tuple(r)[:3]: r["PEOPLE"] for r in found.collect()} == {k: len(v) for k, v in expected.items()}


def test_doubles_are_shown_without_exponent(spark):
    shown = {5.0: "5", -0.0: "0", 7.5: "7.5", 1e-7: "0.0000001", -2.5e-5: "-0.000025", 1.2345678e7: "12345678", 1e23: "1" + 23 * "0",
             0.1 + 0.2: "0.30000000000000004", 5e-324: "0." + 323 * "0" + "5", 8.41e21: "841" + 19 * "0", float("nan"): "NaN"}
    rows = spark.createDataFrame([(x,) for x in shown], "x double").select(plain_double(F.col("x"))).collect()
    assert [r[0] for r in rows] == list(shown.values())


def test_search_covers_every_type_and_takes_terms_literally(spark):
    rows = [(1, 1e7, datetime(2021, 3, 4, 5, 6, 7), "A_b", True), (2, 0.00001, datetime(2021, 3, 4, 5, 6, 7, 120_000), "É%", None),
            (3, None, None, None, None)]
    table = spark.createDataFrame(rows, "id int, `amount.net` double, at timestamp_ntz, text string, flag boolean")

    def found(text):
        return [r["id"] for r in search_all_columns(table, text).orderBy("id").collect()]

    assert found("10000000") == [1] and found("0.00001") == [2] and found("1E") == []
    assert found('"05:06:07.120000"') == [2] and found("2021-03 é%") == [2] and found("a_b TRUE") == [1]
    assert found("") == [1, 2, 3] and found('3 "') == []
