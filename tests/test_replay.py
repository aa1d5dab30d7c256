"""Replaying extracts equals one full reload per extract, and resumes after a stop."""

from __future__ import annotations

from pyspark.sql import functions as F

from validtime.operators.mapping import ColumnSpec
from validtime.plans.loads import DATE_DIMENSION, load_date_dimension, load_dimension, load_fact
from validtime.plans.replay import replay_date_dimension, replay_dimension_extracts, replay_fact_extracts
from validtime.session import scratch_path
from validtime.sources.store import TableStore

from warehouse_rows import rows_of, ts

SCHEMA = "item string, dept string, sold_at timestamp_ntz, extracted_at timestamp_ntz"
E1, E2, E3 = ts("2024-02-01 02:00:00"), ts("2024-03-01 02:00:00"), ts("2024-04-01 02:00:00")
ROWS = [
    ("pen", "A", ts("2024-01-05 10:00:00"), E1), ("pen", "A", ts("2024-01-05 10:00:00"), E1),
    ("ink", None, ts("2024-01-20 08:00:00"), E1), ("cap", "B", None, E1),
    ("pen", "A", ts("2024-01-05 10:00:00"), E2), ("pen", "B", ts("2024-02-10 09:00:00"), E2),
    ("ink", None, ts("2023-12-31 23:59:59"), E3), ("cap", "B", ts("2024-03-03 03:00:00"), E3),
    ("cap", "B", ts("2024-03-03 03:00:00"), E3), ("pen", "A", ts("2024-03-30 12:00:00"), E2),
]
FACT = [ColumnSpec("item"), ColumnSpec("dept"), ColumnSpec("sold_at", None, "DATE")]
DIM = [ColumnSpec("item"), ColumnSpec("dept"), ColumnSpec("sold_at", "SEEN", "DATE")]


def new_store(spark):
    return TableStore(spark, scratch_path(spark, "test-replay"))


def by_key(t):
    return t[0]


def brute_force(spark, loader, table):
    """One full reload per extract over every row up to it."""
    src = spark.createDataFrame(ROWS, SCHEMA)
    store = new_store(spark)
    for e in (E1, E2, E3):
        loader(src.filter(F.col("extracted_at") <= F.lit(e)), store)
    return rows_of(store.read(table), by_key)


def test_fact_replay_equals_sequential_reloads(spark):
    expected = brute_force(spark, lambda df, s: load_fact(df, s, "F", FACT), "F")
    store = new_store(spark)
    assert replay_fact_extracts(spark.createDataFrame(ROWS, SCHEMA), store, "F", FACT, "extracted_at") == 3
    assert rows_of(store.read("F"), by_key) == expected
    dates = brute_force(spark, lambda df, s: load_fact(df, s, "F", FACT), DATE_DIMENSION)
    assert rows_of(store.read(DATE_DIMENSION), by_key) == dates


def test_dimension_replay_equals_sequential_reloads(spark):
    expected = brute_force(spark, lambda df, s: load_dimension(df, s, "D", DIM), "D")
    store = new_store(spark)
    replay_dimension_extracts(spark.createDataFrame(ROWS, SCHEMA), store, "D", DIM, "extracted_at")
    assert rows_of(store.read("D"), by_key) == expected


def test_date_dimension_replay_equals_sequential_reloads(spark):
    expected = brute_force(spark, lambda df, s: load_date_dimension(df, s, ["sold_at"]), DATE_DIMENSION)
    store = new_store(spark)
    replay_date_dimension(spark.createDataFrame(ROWS, SCHEMA), store, ["sold_at"], "extracted_at")
    assert rows_of(store.read(DATE_DIMENSION), by_key) == expected


def test_replay_resumes_after_a_stop(spark):
    src = spark.createDataFrame(ROWS, SCHEMA)
    whole = new_store(spark)
    replay_fact_extracts(src, whole, "F", FACT, "extracted_at")
    replay_dimension_extracts(src, whole, "D", DIM, "extracted_at")
    stopped = new_store(spark)
    first_two = src.filter(F.col("extracted_at") <= F.lit(E2))
    assert replay_fact_extracts(first_two, stopped, "F", FACT, "extracted_at") == 2
    assert replay_dimension_extracts(first_two, stopped, "D", DIM, "extracted_at") == 2
    assert replay_fact_extracts(src, stopped, "F", FACT, "extracted_at") == 1
    assert replay_dimension_extracts(src, stopped, "D", DIM, "extracted_at") == 1
    assert replay_fact_extracts(src, stopped, "F", FACT, "extracted_at") == 0
    for t in ("F", "D", DATE_DIMENSION):
        assert rows_of(stopped.read(t), by_key) == rows_of(whole.read(t), by_key)
