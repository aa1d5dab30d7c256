"""Streaming loads: micro-batches give what batch loads give, across restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from validtime.jobs import streams
from validtime.operators.mapping import ColumnSpec
from validtime.plans.replay import replay_fact_extracts
from validtime.session import list_dirs, scratch_path
from validtime.sources.store import TableStore
from validtime.streaming.loads import fact_batch_writer, read_arriving_files, run_stream
from validtime.streaming.periods import current_periods, stream_periods

from warehouse_rows import rows_of, ts

SCHEMA = "emp_id bigint, depot string, seen_at timestamp_ntz, extracted_at timestamp_ntz"
E1, E2 = ts("2020-02-01 02:00:00"), ts("2020-03-01 02:00:00")
FIRST = [(1, "A", ts("2020-01-10 10:00:00"), E1), (1, "B", ts("2020-01-12 10:00:00"), E1),
         (2, None, None, E1), (1, "A", ts("2020-01-10 10:00:00"), E1)]
LATE = [(1, "A", ts("2016-05-01 00:00:00"), E2), (2, None, ts("2020-02-02 02:02:02"), E2),
        (3, "C", ts("2020-02-20 20:00:00"), E2)]


def arrive(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_periods_stream_keeps_late_rows_and_restarts(spark):
    folder = scratch_path(spark, "arrivals")
    checkpoint = scratch_path(spark, "stream-checkpoint")
    store = TableStore(spark, scratch_path(spark, "stream-store"))
    schema = spark.createDataFrame([], SCHEMA).schema
    arrive(spark, folder, FIRST, "a")
    stream_periods(read_arriving_files(spark, folder, schema), store, "P", ["emp_id", "depot"], "seen_at",
                   checkpoint).awaitTermination()
    arrive(spark, folder, LATE, "b")
    stream_periods(read_arriving_files(spark, folder, schema), store, "P", ["emp_id", "depot"], "seen_at",
                   checkpoint).awaitTermination()
    got = rows_of(current_periods(store.read("P"), ["emp_id", "depot"]))
    assert got == [(1, "A", ts("2016-05-01 00:00:00"), ts("2020-01-10 10:00:00")),
                   (1, "B", ts("2020-01-12 10:00:00"), ts("2020-01-12 10:00:00")),
                   (2, None, ts("2020-02-02 02:02:02"), ts("2020-02-02 02:02:02")),
                   (3, "C", ts("2020-02-20 20:00:00"), ts("2020-02-20 20:00:00"))]


def test_fact_stream_matches_the_replay_and_survives_a_failed_batch(spark):
    specs = [ColumnSpec("emp_id"), ColumnSpec("depot"), ColumnSpec("seen_at", None, "DATE")]
    folder = scratch_path(spark, "arrivals")
    checkpoint = scratch_path(spark, "stream-checkpoint")
    store = TableStore(spark, scratch_path(spark, "stream-store"))
    schema = spark.createDataFrame([], SCHEMA).schema
    arrive(spark, folder, FIRST, "a")
    run_stream(read_arriving_files(spark, folder, schema), fact_batch_writer(store, "F", specs, checkpoint),
               checkpoint).awaitTermination()
    arrive(spark, folder, LATE, "b")
    write = fact_batch_writer(store, "F", specs, checkpoint)

    def stop_inside_the_batch(batch, batch_id):
        from validtime.plans.loads import DATE_DIMENSION, load_date_dimension
        load_date_dimension(batch, store, ["seen_at"], DATE_DIMENSION)
        raise RuntimeError("stopped inside a micro-batch")

    query = run_stream(read_arriving_files(spark, folder, schema), stop_inside_the_batch, checkpoint)
    try:
        query.awaitTermination()
    except Exception:
        pass
    run_stream(read_arriving_files(spark, folder, schema), write, checkpoint).awaitTermination()
    expected_store = TableStore(spark, scratch_path(spark, "replay-store"))
    replay_fact_extracts(spark.createDataFrame(FIRST + LATE, SCHEMA), expected_store, "F", specs, "extracted_at")
    assert rows_of(store.read("F")) == rows_of(expected_store.read("F"))
    assert rows_of(store.read("DATE_DIMENSION")) == rows_of(expected_store.read("DATE_DIMENSION"))
    assert store.read("F").filter(F.col("emp_id") == 1).count() == 4


def test_micro_batches_compare_with_kept_hashes(spark, store):
    write = fact_batch_writer(store, "F", [ColumnSpec("emp_id"), ColumnSpec("depot")], "checkpoint")
    for i, rows in enumerate((FIRST, LATE, FIRST)):
        write(spark.createDataFrame(rows, SCHEMA), i)
    # Each stored append was hashed once, by the micro-batch after it; the last one added nothing.
    assert list_dirs(spark, store.hashes_path("F")) == store.appends("F")
    assert [tuple(r) for r in store.read("F").orderBy("SRG_KEY").collect()] == [
        (1, 1, "A"), (2, 1, "A"), (3, 1, "B"), (4, 2, None), (5, 3, "C")]


def test_a_large_extract_can_be_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(streams, "ROW_GROUP_BYTES", 16 << 10)
    rows = spark.range(20_000).selectExpr("id", "uuid() AS note", "TIMESTAMP_NTZ '2020-02-01 02:00:00' AS extracted_at")
    landing = scratch_path(spark, "landing")
    streams.stage_extract_files(rows, landing, "extracted_at", [E1])
    (file,) = spark.read.option("recursiveFileLookup", "true").parquet(landing).inputFiles()
    assert pq.ParquetFile(file.removeprefix("file://")).metadata.num_row_groups > 1
    assert spark.read.parquet(landing).select("id").distinct().count() == 20_000
