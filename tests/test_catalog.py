"""Stores whose tables are listed in a catalog database."""

from __future__ import annotations

from validtime.operators.mapping import ColumnSpec
from validtime.plans.loads import load_dimension, load_fact
from validtime.session import scratch_path
from validtime.sources.store import TableStore
from warehouse_rows import rows_of, ts

ROWS = [(1, "A", ts("2020-01-01")), (1, "A", ts("2020-02-01")), (2, None, ts("2020-03-01"))]
SPECS = [ColumnSpec("id"), ColumnSpec("depot", "DEPOT", "VARCHAR2", "12"), ColumnSpec("seen_at", "SEEN", "DATE")]


def test_loads_and_reloads_can_be_queried_by_name(spark, store):
    spark.sql(f"CREATE DATABASE warehouse_test LOCATION '{scratch_path(spark, 'catalog')}'")
    named = TableStore(spark, scratch_path(spark, "named-store"), "warehouse_test")
    source = spark.createDataFrame(ROWS, "id int, depot string, seen_at timestamp_ntz")
    try:
        for part in (source.filter("seen_at < '2020-02-01'"), source):
            for target in (store, named):
                load_fact(part, target, "FACT_SEEN", SPECS)
                load_dimension(part, target, "DIM_DEPOT", SPECS)
            for table in ("FACT_SEEN", "DIM_DEPOT", "DATE_DIMENSION"):
                by_name = spark.table(f"warehouse_test.{table}")
                assert by_name.columns == store.read(table).columns
                assert rows_of(by_name) == rows_of(store.read(table))
    finally:
        spark.sql("DROP DATABASE warehouse_test CASCADE")
