"""Streaming jobs over shipment extracts and staff sightings.

The shipments table is one file.  For a file stream, each monthly extract
(one ``extracted_at`` value) is written as its own file into a landing
folder, with the modification times of their extracts, so that the stream
takes them one by one, oldest first.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from validtime.jobs.common import EARLIER_EXTRACTS_BEFORE, column_map, map_source, new_store, read_table
from validtime.plans.loads import DATE_DIMENSION
from validtime.plans.replay import batch_literal, batch_values
from validtime.session import list_dirs, scratch_path, set_file_times
from validtime.streaming.loads import (
    date_dimension_batch_writer, fact_batch_writer, read_arriving_files, run_stream,
)
from validtime.streaming.periods import current_periods, stream_periods

PAIR = ["emp_id", "depot_code"]
#: Bytes of a row group in an extract's file: a task reads whole row groups, so large extracts need several.
ROW_GROUP_BYTES = 4 << 20


def stage_extract_files(source: DataFrame, landing: str, batch_column: str, values: list) -> None:
    """Write the rows of each of ``values`` as one file into ``landing``, oldest batch oldest."""
    part = F.substring(F.regexp_replace(F.col(batch_column).cast("string"), "[^0-9]", ""), 1, 14)
    rows = source.filter(F.col(batch_column).isin([batch_literal(source, batch_column, v) for v in values])).withColumn("extract", part)
    (rows.repartition("extract").write.option("parquet.block.size", ROW_GROUP_BYTES)
         .partitionBy("extract").parquet(landing))
    for name in list_dirs(rows.sparkSession, landing):
        when = datetime.strptime(name.removeprefix("extract="), "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
        set_file_times(rows.sparkSession, f"{landing}/{name}", int(when.timestamp() * 1000))


def _fact_stream(spark: SparkSession, data_dir: str, split_at: str | None):
    cmap = column_map(spark, data_dir, "shipment_fact")
    shipments = map_source(spark, data_dir, cmap)
    store = new_store(spark, "stream-fact")
    landing = scratch_path(spark, "landing-shipments")
    checkpoint = scratch_path(spark, "stream-fact-checkpoint")
    values = batch_values(shipments, "extracted_at")
    phases = [values]
    if split_at is not None:
        cut = datetime.fromisoformat(split_at)
        early = [v for v in values if v < cut]
        phases = [early, [v for v in values if v not in early]]
    for i, phase in enumerate(phases):
        stage_extract_files(shipments, f"{landing}/arrival-{i}", "extracted_at", phase)
        query = run_stream(read_arriving_files(spark, landing, shipments.schema),
                           fact_batch_writer(store, cmap.target_table, cmap.specs, checkpoint), checkpoint)
        query.awaitTermination()
    return store.read(cmap.target_table)


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment extracts arriving as files, appended to the fact one micro-batch per extract."""
    return _fact_stream(spark, data_dir, None)


def stream_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the earlier extracts, stop, let the rest arrive, restart from the checkpoint."""
    return _fact_stream(spark, data_dir, EARLIER_EXTRACTS_BEFORE)


def stream_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment extracts arriving as files; each micro-batch appends its unseen days."""
    cmap = column_map(spark, data_dir, "shipment_fact")
    shipments = map_source(spark, data_dir, cmap)
    store = new_store(spark, "stream-dates")
    landing = scratch_path(spark, "landing-shipment-days")
    stage_extract_files(shipments, landing, "extracted_at", batch_values(shipments, "extracted_at"))
    checkpoint = scratch_path(spark, "stream-dates-checkpoint")
    query = run_stream(read_arriving_files(spark, landing, shipments.schema),
                       date_dimension_batch_writer(store, ["shipped_at", "delivered_at"], checkpoint), checkpoint)
    query.awaitTermination()
    return store.read(DATE_DIMENSION)


def stream_dimension_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's depot period kept current as sightings stream in, late ones included."""
    path = f"{data_dir.rstrip('/')}/staff_observations.parquet"
    schema = read_table(spark, data_dir, "staff_observations").schema
    store = new_store(spark, "stream-periods")
    query = stream_periods(read_arriving_files(spark, path, schema, None), store, "STAFF_DEPOT_PERIODS",
                           PAIR, "seen_at", scratch_path(spark, "stream-periods-checkpoint"))
    query.awaitTermination()
    return current_periods(store.read("STAFF_DEPOT_PERIODS"), PAIR)


EMPLOYEE_DEPOT_PERIODS_SQL = """
SELECT emp_id, depot_code, min(seen_at) AS start_date, max(seen_at) AS end_date
FROM staff_observations GROUP BY emp_id, depot_code
"""
