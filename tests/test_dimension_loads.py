"""Valid-time dimension loads: first load, reloads, versions and NULL matching."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from validtime.operators.mapping import ColumnSpec
from validtime.operators.merge import new_dimension_members
from validtime.operators.periods import latest_versions, valid_time_periods, versions_at
from validtime.plans.loads import load_dimension

from warehouse_rows import rows_of, ts

SCHEMA = "emp_id bigint, dept string, seen_at timestamp_ntz"
BATCH_1 = [(1, "SALES", ts("2020-01-01")), (1, "SALES", ts("2020-02-01")), (1, "OPS", ts("2020-03-01")),
           (1, "SALES", ts("2020-04-01")), (2, None, ts("2020-01-15")), (3, "OPS", None)]
BATCH_2 = [(1, "OPS", ts("2020-05-01")), (4, "HR", ts("2020-05-01"))]
SPECS = [ColumnSpec("emp_id"), ColumnSpec("dept"), ColumnSpec("seen_at", "SEEN", "DATE")]

LOAD_1 = [(1, 1, "OPS", ts("2020-03-01"), ts("2020-03-01")),
          (2, 1, "SALES", ts("2020-01-01"), ts("2020-04-01")),
          (3, 2, None, ts("2020-01-15"), ts("2020-01-15")),
          (4, 3, "OPS", None, None)]
LOAD_2 = LOAD_1 + [(5, 1, "OPS", ts("2020-03-01"), ts("2020-05-01")),
                   (6, 4, "HR", ts("2020-05-01"), ts("2020-05-01"))]


def by_key(t):
    return t[0]


def postings(spark, *batches):
    return spark.createDataFrame([r for b in batches for r in b], SCHEMA)


def test_first_load_and_reload(spark, store):
    load_dimension(postings(spark, BATCH_1), store, "dim_postings", SPECS)
    assert rows_of(store.read("DIM_POSTINGS"), by_key) == LOAD_1
    assert store.read("DIM_POSTINGS").columns == ["SRG_KEY", "emp_id", "dept", "START_DATE", "END_DATE"]
    load_dimension(postings(spark, BATCH_1, BATCH_2), store, "DIM_POSTINGS", SPECS)
    assert rows_of(store.read("DIM_POSTINGS"), by_key) == LOAD_2
    load_dimension(postings(spark, BATCH_1, BATCH_2), store, "DIM_POSTINGS", SPECS)
    assert rows_of(store.read("DIM_POSTINGS"), by_key) == LOAD_2


def test_plain_equality_appends_null_periods_again(spark, store):
    load_dimension(postings(spark, BATCH_1), store, "DIM_POSTINGS", SPECS)
    load_dimension(postings(spark, BATCH_1, BATCH_2), store, "DIM_POSTINGS", SPECS, null_safe=False)
    got = rows_of(store.read("DIM_POSTINGS"), by_key)
    assert len(got) == 8
    assert {r[1] for r in got[4:]} == {1, 2, 3, 4}


def test_new_members_of_the_second_load(spark, store):
    load_dimension(postings(spark, BATCH_1), store, "DIM_POSTINGS", SPECS)
    periods = valid_time_periods(postings(spark, BATCH_1, BATCH_2), ["emp_id", "dept"], "seen_at")
    new = new_dimension_members(periods, store.read("DIM_POSTINGS"), ["emp_id", "dept"])
    assert [r["emp_id"] for r in new.collect()] == [4]


def test_every_observation_lies_in_its_period(spark):
    df = postings(spark, BATCH_1, BATCH_2)
    periods = valid_time_periods(df, ["emp_id", "dept"], "seen_at")
    joined = df.join(periods, [df.emp_id.eqNullSafe(periods.emp_id), df.dept.eqNullSafe(periods.dept)])
    outside = joined.filter(F.col("seen_at").isNotNull() & ~F.col("seen_at").between(
        F.col("START_DATE"), F.col("END_DATE")))
    assert outside.count() == 0


def test_latest_versions(spark, store):
    load_dimension(postings(spark, BATCH_1), store, "DIM_POSTINGS", SPECS)
    load_dimension(postings(spark, BATCH_1, BATCH_2), store, "DIM_POSTINGS", SPECS)
    got = rows_of(latest_versions(store.read("DIM_POSTINGS"), ["emp_id", "dept"]), by_key)
    assert [r[0] for r in got] == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("specs", [
    [ColumnSpec("seen_at", None, "DATE"), ColumnSpec("emp_id"), ColumnSpec("dept")],
    [ColumnSpec("emp_id"), ColumnSpec("seen_at", None, "DATE"), ColumnSpec("dept")],
])
def test_the_date_may_be_anywhere(spark, store, specs):
    load_dimension(postings(spark, BATCH_1), store, "DIM_ANY", specs)
    assert store.read("DIM_ANY").columns == ["SRG_KEY", "emp_id", "dept", "START_DATE", "END_DATE"]
    assert store.read("DIM_ANY").count() == 4


@pytest.mark.parametrize("specs", [
    [ColumnSpec("emp_id"), ColumnSpec("dept")],
    [ColumnSpec("emp_id"), ColumnSpec("seen_at", None, "DATE"), ColumnSpec("seen_at", "AGAIN", "DATE")],
    [ColumnSpec("seen_at", None, "DATE")],
])
def test_bad_dimension_shapes_fail_before_any_write(spark, store, specs):
    with pytest.raises(ValueError):
        load_dimension(postings(spark, BATCH_1), store, "DIM_BAD", specs)
    assert not store.exists("DIM_BAD")


def test_transform_forms_equal_the_store_loads(spark, store):
    from validtime.plans.loads import load_dimension_incremental, load_dimension_initial
    first = load_dimension_initial(postings(spark, BATCH_1), SPECS)
    added = load_dimension_incremental(postings(spark, BATCH_1, BATCH_2), first, SPECS)
    assert rows_of(first.unionByName(added), by_key) == LOAD_2


def test_versions_at_takes_the_newest_of_overlapping_versions(spark):
    rows = [(1, 7, "A", ts("2020-01-01 00:00:00"), ts("2020-06-01 00:00:00")),
            (2, 7, "A", ts("2020-01-01 00:00:00"), ts("2020-09-01 00:00:00")),
            (3, 7, None, ts("2020-06-01 00:00:00"), ts("2020-06-01 00:00:00")),
            (4, 8, "A", None, None),
            (5, 9, "A", ts("2020-06-01 00:00:01"), ts("2021-01-01 00:00:00"))]
    dim = spark.createDataFrame(rows, "SRG_KEY long, ID int, DEPOT string, START_DATE timestamp_ntz, END_DATE timestamp_ntz")
    got = versions_at(dim, ["ID", "DEPOT"], "2020-06-01 00:00:00")
    assert got.columns == dim.columns
    assert sorted(r["SRG_KEY"] for r in got.collect()) == [2, 3]


def test_a_timestamp_column_counts_as_a_date(spark, store):
    rows = spark.createDataFrame([(1, ts("2021-01-01"), ts("2021-02-01"))], "id int, seen timestamp_ntz, left_at timestamp_ntz")
    seen = ColumnSpec("seen", None, "TIMESTAMP")
    with pytest.raises(ValueError, match="exactly one date"):
        load_dimension(rows, store, "DIM", [ColumnSpec("id"), seen, ColumnSpec("left_at", None, "DATE")])
    assert not store.exists("DIM")
    load_dimension(rows, store, "DIM", [ColumnSpec("id"), seen])
    assert store.read("DIM").columns == ["SRG_KEY", "id", "START_DATE", "END_DATE"]
