"""Dense surrogate keys: 1..n in row order, under any partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from validtime.operators.keys import assign_surrogate_keys, keyed_rows

SCHEMA = "a int, b string"


def nulls_first(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def expected(rows, start=1):
    return [(start + i, *r) for i, r in enumerate(sorted(rows, key=nulls_first))]


rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)),
                                   st.one_of(st.none(), st.sampled_from(["", "a", "B", "é", "ab"]))),
                         max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_keys_are_dense_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = sorted(tuple(r) for r in assign_surrogate_keys(df, start=5).collect())
    assert got == expected(rows, 5)


def test_hot_group_of_identical_rows_is_spread_over_ranges(spark):
    from pyspark.sql import functions as F
    from validtime.operators.keys import stage_sorted
    rows = [(1, "hot")] * 300 + [(i, "x") for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        staged, _, n = stage_sorted(df)
        assert n == 400
        hot = staged.filter(F.col("b") == "hot").select(F.shiftright("__vt_rid", 33).alias("r"))
        assert hot.distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = sorted(tuple(r) for r in assign_surrogate_keys(df).collect())
    assert got == expected(rows)


def test_keyed_rows_reports_the_count(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], SCHEMA)
    with keyed_rows(df, start=10) as (keyed, n):
        assert n == 3
        assert sorted(tuple(r) for r in keyed.collect()) == [(10, None, None), (11, 1, "a"), (12, 1, "a")]


def test_sort_directions(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a")], SCHEMA)
    keyed = assign_surrogate_keys(df, [F.col("b").desc_nulls_last(), "a"], key="pos")
    assert [tuple(r) for r in keyed.orderBy("pos").collect()] == [(1, 1, "b"), (2, 3, "a"), (3, 2, None)]
