"""Loads that must not lose rows, shift times or write before they refuse a map."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from validtime.operators.browse import search_rows, search_terms
from validtime.operators.mapping import ColumnSpec
from validtime.operators.merge import anti_join
from validtime.plans.loads import load_dimension, load_fact
from validtime.plans.replay import batch_values, replay_fact_extracts
from validtime.session import scratch_path, session_option
from validtime.sources.csv import csv_text_columns
from validtime.sources.store import SchemaMismatch
from validtime.streaming.loads import date_dimension_batch_writer
from warehouse_rows import rows_of, ts

SCHEMA = "id long, seen_at timestamp_ntz, extracted_at timestamp_ntz"
ROWS = [(1, ts("2021-03-14 02:30:00"), ts("2021-04-01 02:00:00")),
        (2, ts("2021-04-02 10:00:00"), ts("2021-05-01 02:00:00")),
        (2, ts("2021-04-02 10:00:00"), ts("2021-05-01 02:00:00"))]
SPECS = [ColumnSpec("id"), ColumnSpec("seen_at")]


def test_replay_keeps_every_row_in_another_time_zone(spark, store):
    with session_option(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert replay_fact_extracts(spark.createDataFrame(ROWS, SCHEMA), store, "F", SPECS, "extracted_at") == 2
        assert store.read("F").count() == 3


def test_rows_without_an_extract_are_an_error(spark):
    with pytest.raises(ValueError):
        batch_values(spark.createDataFrame([(1, None, None)], SCHEMA), "extracted_at")


def test_two_streams_into_one_table_both_arrive(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for checkpoint, own in (("one", df.filter("id = 1")), ("two", df.filter("id = 2"))):
        write = date_dimension_batch_writer(store, ["seen_at"], checkpoint)
        write(own, 0)
        write(own, 0)
    assert store.read("DATE_DIMENSION").count() == 2


def test_a_stopped_append_leaves_nothing_visible(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    broken = df.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        store.append(broken.repartition(3), "F")
    assert not store.exists("F")
    load_fact(df, store, "F", SPECS)
    assert store.read("F").count() == 3


def test_maps_are_refused_before_any_write(spark, store):
    df = spark.createDataFrame(ROWS, SCHEMA)
    load_fact(df.limit(1), store, "F", SPECS)
    before = {table: rows_of(store.read(table)) for table in store.tables()}
    with pytest.raises(SchemaMismatch):
        load_fact(df, store, "F", SPECS[::-1])
    with pytest.raises(ValueError):
        load_dimension(df, store, "D", [ColumnSpec("id"), ColumnSpec("seen_at", None, "DATE"), ColumnSpec("extracted_at")])
    assert {table: rows_of(store.read(table)) for table in store.tables()} == before


def test_search_terms_are_literal(spark):
    assert search_terms("l'air d'eau \"two  words\" a\\b") == ["l'air", "d'eau", "two  words", "a\\b"]
    df = spark.createDataFrame([("L'air d'eau",), ("lair deau",), ("a\\b",)], "name string")
    assert [r[0] for r in search_rows(df, "l'air d'eau").collect()] == ["L'air d'eau"]
    assert [r[0] for r in search_rows(df, "a\\b").collect()] == ["a\\b"]


def test_exported_times_do_not_depend_on_the_zone(spark):
    df = spark.createDataFrame([(ts("2021-03-14 02:30:00"),), (ts("2021-03-14 02:30:00.120000"),)], "t timestamp_ntz")
    with session_option(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert [r[0] for r in csv_text_columns(df).collect()] == ["2021-03-14 02:30:00", "2021-03-14 02:30:00.120000"]


def test_a_hot_source_key_is_split(spark):
    source = spark.range(200_000).select(F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id")).alias("k"), "id")
    stored = spark.range(1, 4_000, 2).select(F.col("id").alias("k"))
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    old = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        joined = anti_join(source.repartition(8), stored, ["k"])
        assert len(joined.collect()) == 200_000 - 2_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
