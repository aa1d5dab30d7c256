"""Sizes that a source needs, and date dimensions that repeat days, on small made-up rows."""

from __future__ import annotations

import duckdb

from validtime.functions.dates import date_attribute_columns
from validtime.jobs import columns
from validtime.operators.fitting import needed_sizes
from validtime.operators.keys import assign_surrogate_keys
from validtime.operators.mapping import ColumnSpec
from validtime.plans.loads import DATE_DIMENSION, load_date_dimension, repair_date_dimension
from warehouse_rows import rows_of, ts


def test_needed_sizes(spark):
    rows = [("añb ", 9.995, 0.25, -123456, None, "12.5"), (None, -3.0, 0.0, 7, None, "x"), ("", None, 0.004, None, None, None)]
    df = spark.createDataFrame(rows + rows[:1], "t string, n double, small double, i long, nothing double, mixed string")
    specs = {("m", 1): ColumnSpec("t", "T", "VARCHAR2", "3"), ("m", 2): ColumnSpec("n", "N", "NUMBER", "3,2"),
             ("m", 3): ColumnSpec("small", "S", "NUMBER", "2,2"), ("m", 4): ColumnSpec("i", "I", "number", "6"),
             ("m", 5): ColumnSpec("nothing", "X", "NUMBER", "1"), ("m", 6): ColumnSpec("t"),
             ("o", 1): ColumnSpec("i", "I", "VARCHAR2", "7"), ("o", 2): ColumnSpec("n", "N", "NUMBER"),
             ("o", 3): ColumnSpec("mixed", "M", "NUMBER", "5,1")}
    found = {(r["map_name"], r["position"]): (r["needed_size"], r["fits"]) for r in needed_sizes(df, specs).collect()}
    assert found == {("m", 1): ("4", False), ("m", 2): ("4,2", False), ("m", 3): ("2,2", True), ("m", 4): ("6", True),
                     ("m", 5): (None, True), ("m", 6): (None, True), ("o", 1): ("7", True), ("o", 2): ("2", True),
                     ("o", 3): ("3,1", False)}
    assert {r["needed_size"] for r in needed_sizes(df.limit(0), specs).collect()} == {None}
    huge = spark.createDataFrame([(1.5e40,), (2.0,)], "n double")
    assert [tuple(r)[-2:] for r in needed_sizes(huge, {("m", 1): ColumnSpec("n", None, "NUMBER", "38")}).collect()] == [("41", False)]


def test_every_mapped_column_is_measured_once(spark, small_dir):
    found = columns.fit_column_maps(spark, small_dir).collect()
    maps = duckdb.sql(f"SELECT DISTINCT map_name, position, target_name, target_type, target_size FROM '{small_dir}/column_maps.parquet'")
    assert {tuple(r)[:5] for r in found} == set(maps.fetchall()) and len(found) == len(maps.fetchall())
    notes = duckdb.sql(f"SELECT max(length(note)) FROM '{small_dir}/shipments.parquet'").fetchall()[0][0]
    assert next(r for r in found if r["map_name"] == "shipment_notes" and "NOTE" in r["target_name"].upper())["needed_size"] == str(notes)


def test_a_repaired_date_dimension_holds_each_day_once(spark, store):
    times = [ts("2020-01-01"), None, ts("2020-01-01"), ts("2021-05-02"), ts("2020-01-03")]
    source = spark.createDataFrame([(t,) for t in times], "seen timestamp_ntz")
    repeated = assign_surrogate_keys(source).select("SRG_KEY", *date_attribute_columns("seen"))
    store.append(repeated.replace("7", "02", "DAY_OF_WEEK"), DATE_DIMENSION)
    before = rows_of(store.read(DATE_DIMENSION))
    old = repair_date_dimension(store)
    found = [tuple(r) for r in store.read(DATE_DIMENSION).select("SRG_KEY", "FULL_DATE_ARABIC", "DAY_OF_WEEK").orderBy("SRG_KEY").collect()]
    assert found == [(2, "01/01/2020", "4"), (4, "03/01/2020", "6"), (5, "02/05/2021", "1")]
    assert rows_of(spark.read.option("recursiveFileLookup", "true").parquet(old)) == before
    assert store.tables() == [DATE_DIMENSION]
    load_date_dimension(source, store, ["seen"])
    assert store.read(DATE_DIMENSION).count() == 3
