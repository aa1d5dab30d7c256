"""Fact loads and the shared date dimension."""

from __future__ import annotations

from decimal import Decimal

import pytest

from validtime.operators.mapping import ColumnSpec
from validtime.plans.loads import DATE_DIMENSION, load_fact
from validtime.sources.store import SchemaMismatch

from warehouse_rows import rows_of, ts

SCHEMA = "item string, amount double, sold_at timestamp_ntz"
BATCH_1 = [("pen", 2.5, ts("2024-02-29 09:00:00")), ("pen", 2.5, ts("2024-02-29 09:00:00")),
           ("ink", 10.0, ts("2024-02-29 17:30:00")), ("pad", None, ts("2024-05-05 00:00:00"))]
BATCH_2 = [("pen", 2.5, ts("2024-02-29 09:00:00")), ("cap", 1.0, ts("2024-09-01 08:00:00")),
           ("cap", 1.0, ts("2024-09-01 08:00:00")), ("cap", 1.0, ts("2024-09-01 20:00:00"))]
SPECS = [ColumnSpec("item", "ITEM"), ColumnSpec("amount", "AMOUNT", "NUMBER", "10,2"),
         ColumnSpec("sold_at", "SOLD", "DATE")]


def sales(spark, *batches):
    return spark.createDataFrame([r for b in batches for r in b], SCHEMA)


def key_order(t):
    return t[0]


def test_first_load_keeps_every_row_once(spark, store):
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    got = rows_of(store.read("FACT_SALES"), key_order)
    assert got == [(1, "ink", Decimal("10.00"), ts("2024-02-29 17:30:00")),
                   (2, "pad", None, ts("2024-05-05 00:00:00")),
                   (3, "pen", Decimal("2.50"), ts("2024-02-29 09:00:00")),
                   (4, "pen", Decimal("2.50"), ts("2024-02-29 09:00:00"))]


def test_reload_adds_new_rows_with_all_copies(spark, store):
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    load_fact(sales(spark, BATCH_1, BATCH_2), store, "FACT_SALES", SPECS)
    got = rows_of(store.read("FACT_SALES"), key_order)
    assert len(got) == 7
    assert [r[0] for r in got] == list(range(1, 8))
    assert [r[1] for r in got[4:]] == ["cap", "cap", "cap"]
    load_fact(sales(spark, BATCH_1, BATCH_2), store, "FACT_SALES", SPECS)
    assert store.read("FACT_SALES").count() == 7


def test_plain_equality_inserts_null_rows_again(spark, store):
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    load_fact(sales(spark, BATCH_1, BATCH_2), store, "FACT_SALES", SPECS, null_safe=False)
    assert store.read("FACT_SALES").count() == 8


def test_whole_number_rounding_groups_by_stored_value(spark, store):
    specs = [SPECS[0], ColumnSpec("amount", "AMOUNT", "NUMBER", "10"), SPECS[2]]
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", specs)
    assert {r["AMOUNT"] for r in store.read("FACT_SALES").collect()} == {Decimal(3), Decimal(10), None}
    load_fact(sales(spark, BATCH_1, BATCH_2), store, "FACT_SALES", specs)
    assert store.read("FACT_SALES").count() == 7


def test_date_dimension_follows_the_fact(spark, store):
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    load_fact(sales(spark, BATCH_1, BATCH_2), store, "FACT_SALES", SPECS)
    got = rows_of(store.read(DATE_DIMENSION), key_order)
    assert got == [(1, "29/02/2024", "THU", "02", "FEBRUARY ", "FEB", "2024", "5"),
                   (2, "05/05/2024", "SUN", "05", "MAY      ", "MAY", "2024", "1"),
                   (3, "01/09/2024", "SUN", "09", "SEPTEMBER", "SEP", "2024", "1")]


def test_values_that_do_not_fit_leave_the_store_unchanged(spark, store):
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    before = store.read(DATE_DIMENSION).count()
    tight = [ColumnSpec("item", "ITEM", "VARCHAR2", "2"), SPECS[1], SPECS[2]]
    with pytest.raises(Exception, match="ITEM"):
        load_fact(sales(spark, BATCH_2), store, "FACT_TIGHT", tight)
    assert not store.exists("FACT_TIGHT")
    assert store.read(DATE_DIMENSION).count() == before


def test_a_changed_map_is_refused_before_any_write(spark, store):
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    wider = [SPECS[0], ColumnSpec("amount", "AMOUNT", "NUMBER", "12,2"), SPECS[2]]
    with pytest.raises(SchemaMismatch):
        load_fact(sales(spark, BATCH_2), store, "FACT_SALES", wider)
    assert store.read("FACT_SALES").count() == 4
    assert store.read(DATE_DIMENSION).count() == 2


def test_facts_with_no_date_or_two_dates(spark, store):
    df = spark.createDataFrame([("a", ts("2024-01-01 10:00:00"), ts("2024-01-03 00:00:00")),
                                ("b", ts("2024-01-02 10:00:00"), None)],
                               "k string, d1 timestamp_ntz, d2 timestamp_ntz")
    load_fact(df.select("k"), store, "FACT_PLAIN")
    assert store.read("FACT_PLAIN").count() == 2
    assert not store.exists(DATE_DIMENSION)
    load_fact(df, store, "FACT_TWO")
    assert sorted(r[0] for r in store.read(DATE_DIMENSION).collect()) == [1, 2, 3]
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    assert store.read(DATE_DIMENSION).count() == 5


def test_an_empty_source_creates_an_empty_table(spark, store):
    load_fact(sales(spark, BATCH_1).limit(0), store, "FACT_EMPTY", SPECS)
    assert store.exists("FACT_EMPTY")
    assert store.read("FACT_EMPTY").columns == ["SRG_KEY", "ITEM", "AMOUNT", "SOLD"]
    assert store.read("FACT_EMPTY").count() == 0


def test_transform_forms_equal_the_store_loads(spark, store):
    from validtime.plans.loads import (
        load_date_dimension_incremental, load_date_dimension_initial, load_fact_incremental, load_fact_initial,
    )
    first = load_fact_initial(sales(spark, BATCH_1), SPECS)
    added = load_fact_incremental(sales(spark, BATCH_1, BATCH_2), first, SPECS)
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    load_fact(sales(spark, BATCH_1, BATCH_2), store, "FACT_SALES", SPECS)
    assert rows_of(first.unionByName(added), key_order) == rows_of(store.read("FACT_SALES"), key_order)
    days = load_date_dimension_initial(sales(spark, BATCH_1), ["sold_at"])
    more = load_date_dimension_incremental(sales(spark, BATCH_1, BATCH_2), days, ["sold_at"])
    assert rows_of(days.unionByName(more), key_order) == rows_of(store.read(DATE_DIMENSION), key_order)


def test_a_new_store_object_continues_the_keys(spark, store):
    from validtime.sources.store import TableStore
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    again = TableStore(spark, store.root)
    load_fact(sales(spark, BATCH_1, BATCH_2), again, "FACT_SALES", SPECS)
    assert [r[0] for r in rows_of(store.read("FACT_SALES"), key_order)] == list(range(1, 8))


def test_reload_by_shuffled_join_gives_the_same_rows(spark, store):
    from validtime.sources.store import TableStore
    from validtime.session import scratch_path
    load_fact(sales(spark, BATCH_1), store, "FACT_SALES", SPECS)
    load_fact(sales(spark, BATCH_1, BATCH_2), store, "FACT_SALES", SPECS)
    other = TableStore(spark, scratch_path(spark, "test-store"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1b")
    try:
        load_fact(sales(spark, BATCH_1), other, "FACT_SALES", SPECS)
        load_fact(sales(spark, BATCH_1, BATCH_2), other, "FACT_SALES", SPECS)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows_of(other.read("FACT_SALES"), key_order) == rows_of(store.read("FACT_SALES"), key_order)
