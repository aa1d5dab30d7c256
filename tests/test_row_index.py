"""Reloads that compare with a bucketed row index instead of the stored table."""

from __future__ import annotations

import pytest

from validtime.plans.loads import load_fact
from validtime.session import list_dirs, scratch_path, session_option
from validtime.sources.row_index import few_rows_not_kept, indexed_rows, kept_hashes, likely_among, rows_not_indexed
from validtime.sources.store import TableStore
from warehouse_rows import plan_text, rows_of, ts

ROWS = [(1, "A", 0.5, ts("2020-01-01")), (1, "A", 0.5, ts("2020-01-01")), (2, None, -0.0, None), (3, "", None, ts("2020-01-03"))]
SCHEMA = "id int, depot string, weight double, seen timestamp_ntz"


@pytest.fixture
def named(spark):
    spark.sql(f"CREATE DATABASE index_test LOCATION '{scratch_path(spark, 'catalog')}'")
    yield TableStore(spark, scratch_path(spark, "indexed-store"), "index_test")
    spark.sql("DROP DATABASE index_test CASCADE")


def test_indexed_reloads_add_the_same_rows(spark, store, named):
    new = [(1, "A", 0.5, ts("2020-01-02")), (4, "B", 1.0, None), (4, "B", 1.0, None), (None, None, None, None)]
    for rows in (ROWS, ROWS, ROWS + new, new[1:], new + [(5, "C", 0.0, None)] * 3, []):
        source = spark.createDataFrame(rows, SCHEMA)
        plain, indexed = load_fact(source, store, "FACT_SEEN"), load_fact(source, named, "FACT_SEEN")
        assert plain == indexed
    for table in ("FACT_SEEN", "DATE_DIMENSION"):
        assert rows_of(named.read(table)) == rows_of(store.read(table))


def test_the_index_is_not_shuffled(spark, named):
    source = spark.createDataFrame(ROWS, SCHEMA)
    load_fact(source, named, "FACT_SEEN")
    index = indexed_rows(named, "FACT_SEEN")
    assert index.count() == 3
    with session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        hashes = source.selectExpr("xxhash64(id) AS __vt_h1", "xxhash64(depot) AS __vt_h2").distinct()
        plan = plan_text(hashes.join(index, ["__vt_h1", "__vt_h2"], "left_anti")).split("\n\n")[0]
        # The only exchange gathers the source's own distinct hashes.
        assert plan.count("Exchange") == 1
        assert plan.index("Exchange") < plan.index("Scan parquet")
        with rows_not_indexed(source, index, source.columns) as new:
            assert new.count() == 0


def test_missing_parts_and_catalog_entries_are_made_again(spark, named):
    source = spark.createDataFrame(ROWS, SCHEMA)
    load_fact(source, named, "FACT_SEEN")
    indexed_rows(named, "FACT_SEEN")
    named.append(named.read("FACT_SEEN").selectExpr("SRG_KEY + 10 AS SRG_KEY", "id + 10 AS id", "depot", "weight", "seen"), "FACT_SEEN")
    spark.sql("DROP TABLE index_test.FACT_SEEN_ROW_INDEX")
    with session_option(spark, "spark.sql.shuffle.partitions", "3"):
        assert indexed_rows(named, "FACT_SEEN").count() == 6
    assert list_dirs(spark, named.index_path("FACT_SEEN")) == ["8"]
    assert load_fact(spark.createDataFrame([(11, *ROWS[0][1:])], SCHEMA), named, "FACT_SEEN").rows_added == 0


def test_a_replaced_table_gets_a_new_index(spark, named):
    source = spark.createDataFrame(ROWS, SCHEMA)
    load_fact(source, named, "FACT_SEEN")
    assert load_fact(source, named, "FACT_SEEN").rows_added == 0
    named.replace(named.read("FACT_SEEN").filter("id = 3"), "FACT_SEEN")
    assert load_fact(source, named, "FACT_SEEN").rows_added == 3


def test_few_rows_are_looked_up_without_reading_the_stored_ones(spark, store):
    new = [(1, "A", 0.5, ts("2020-01-02")), (4, "B", 1.0, None), (4, "B", 1.0, None), (None, None, None, None)]
    plain = TableStore(spark, scratch_path(spark, "compared-store"))
    for rows in (ROWS, ROWS + new, new[1:], new + [(5, "C", 0.0, None)] * 3, []):
        source = spark.createDataFrame(rows, SCHEMA)
        assert load_fact(source, store, "FACT_SEEN", few=True) == load_fact(source, plain, "FACT_SEEN")
    assert rows_of(store.read("FACT_SEEN")) == rows_of(plain.read("FACT_SEEN"))
    source, kept = spark.createDataFrame(ROWS, SCHEMA), kept_hashes(store, "FACT_SEEN")
    with session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_text(few_rows_not_kept(source, kept, source.columns)).split("\n\n")[0]
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert kept.inputFiles() and all("/_row_hashes/FACT_SEEN/" in file for file in kept.inputFiles())
    store.replace(store.read("FACT_SEEN").filter("id = 3"), "FACT_SEEN")
    assert load_fact(source, store, "FACT_SEEN", few=True).rows_added == 3


def test_many_new_rows_are_sifted_before_they_are_shuffled(spark, named):
    source = spark.range(20_000).selectExpr("id", "CAST(id % 7 AS STRING) AS depot")
    load_fact(source.filter("id >= 200"), named, "FACT_SEEN")
    index = indexed_rows(named, "FACT_SEEN")
    with session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with rows_not_indexed(source.union(source), index, source.columns) as new:
            plan = plan_text(new).split("\n\n")[0]
            assert sorted(r.id for r in new.collect()) == [i for i in range(200) for _ in range(2)]
    # Indented below the shuffled join: what goes into it has been sifted.
    assert 0 <= plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
    hashed = source.selectExpr("*", "xxhash64(id) AS h")
    likely = likely_among(hashed, hashed.filter("id < 200"), "h")
    assert likely.filter("id < 200").count() == 200 and likely.count() < 300
