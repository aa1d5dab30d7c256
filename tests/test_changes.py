"""Change reports against counters, and profiles that grow without reading earlier extracts again."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from validtime.jobs import columns
from validtime.operators.changes import source_changes
from validtime.operators.growing_profile import profiles_by_extract, record_extracts
from validtime.operators.merge import anti_join

ROWS = "id long, price double, text string"


def test_changes_equal_two_counters(spark):
    draw = random.Random(1)
    sides = [[(draw.choice([None, *range(30)]), draw.choice([None, 1.5, -0.0]), draw.choice([None, "", "a", "A"])) for _ in range(120)]
             for _ in range(2)]
    sides[0] += [(99, 1.0, "many")] * 500
    stored, source = (Counter(side) for side in sides)
    held, sent = ({row[0] for row in side} for side in sides)
    expected = set()
    for row in stored | source:
        if stored[row] != source[row]:
            change = ("added" if row[0] not in held else "vanished" if row[0] not in sent
                      else "recounted" if stored[row] and source[row] else "edited")
            expected.add((*row, stored[row], source[row], change))
    old = spark.createDataFrame(sides[0], ROWS).select("text", "ID", "price", F.lit(1).alias("SRG_KEY"))
    new = spark.createDataFrame(sides[1], ROWS)
    found = source_changes(old, new, "id")
    assert found.columns == ["id", "price", "text", "STORED_COPIES", "SOURCE_COPIES", "CHANGE"]
    assert set(map(tuple, found.collect())) == expected
    # Rows without a stored copy are those that a reload appends.
    appended = Counter(map(tuple, anti_join(new, old, new.columns, ["ID", "price", "text"]).collect()))
    assert appended == Counter({row: n for row, n in source.items() if not stored[row]})
    assert source_changes(new, new, "id").count() == 0


def test_rows_are_told_apart_by_their_nulls_zeros_and_types(spark):
    rows = [(None, 1.0, "a"), (1, None, "a"), (1, 0.0, None), (1, float("nan"), "b")]
    stored = spark.createDataFrame([(1, -0.0, None), (1, float("nan"), "b"), (1, 1.0, "a")], ROWS)
    new = spark.createDataFrame(rows, ROWS)
    assert {tuple(r) for r in anti_join(new, stored, new.columns).collect()} == {(None, 1.0, "a"), (1, None, "a")}
    narrow = stored.withColumn("id", F.col("id").cast("int"))
    assert anti_join(new, narrow, new.columns).count() == 2
    assert anti_join(new, stored, new.columns, null_safe=False).count() == 3


def test_profiles_count_exactly_and_estimate_distinct_values(spark, small_dir):
    found = {tuple(r)[:2]: r for r in columns.column_profile_by_extract(spark, small_dir).collect()}
    con = duckdb.connect()
    con.sql(f"CREATE VIEW shipments AS SELECT * FROM '{small_dir}/shipments.parquet'")
    expected = con.sql(columns.SHIPMENT_PROFILES_SQL).fetchall()
    assert len(found) == len(expected)
    for extract, position, name, rows, nulls, length, distinct in expected:
        row = found[extract, position]
        assert tuple(row)[2:6] == (name, rows, nulls, length)
        assert abs(row["approx_distinct"] - distinct) <= 0.1 * distinct


def test_stored_extracts_are_not_summarised_again(spark, store):
    first = spark.createDataFrame([(datetime(2021, 1, 1), "a"), (datetime(2021, 1, 1), None)], "at timestamp_ntz, text string")
    second = spark.createDataFrame([(datetime(2021, 2, 1), "long")], first.schema)
    for delivery in (first, first.union(second), second):
        record_extracts(delivery, "at", store, "PROFILE")
    found = profiles_by_extract(store.read("PROFILE")).filter("column_name = 'text'").orderBy("extract").collect()
    assert [tuple(r)[3:] for r in found] == [(2, 1, 1, 1), (3, 1, 4, 2)]
