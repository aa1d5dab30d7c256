"""Streaming loads with Structured Streaming.

Source files arrive in a folder; a file stream picks them up as they come.
Each micro-batch is loaded with the ordinary batch loads inside
``foreachBatch``, so a streamed fact gets exactly the rows and keys a reload
of that batch would give: rows equal to a stored row add nothing, the
batch's new rows are keyed after all earlier keys, and its unseen days are
appended to ``DATE_DIMENSION`` first.  No watermark is set, so late rows are
never dropped.

Exactly once: the stream's checkpoint makes a restarted query re-run the
micro-batch it had not committed, with the same batch id, and the store
records each applied batch by checkpoint and batch id, since every stream
counts from 0.  Re-running a batch that had been partly
applied adds only what is missing, because every load is an anti join
against what is stored.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from validtime.plans.loads import DATE_DIMENSION, load_date_dimension, load_fact
from validtime.session import glob_for
from validtime.sources.store import TableStore

BatchWriter = Callable[[DataFrame, int], None]
#: Micro-batches of up to this many rows are looked up in the fact; larger ones are compared with it by a shuffled join.
FEW_ROWS = 2_000_000


def read_arriving_files(spark: SparkSession, folder: str, schema: T.StructType,
                        files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the Parquet files that arrive in ``folder`` (or its sub-folders), oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(glob_for(spark, folder))


def batch_record(checkpoint: str, batch_id: int) -> str:
    """The name under which a stream's micro-batch is recorded as applied."""
    return f"stream-{sha1(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


def fact_batch_writer(store: TableStore, table: str, specs, checkpoint: str) -> BatchWriter:
    """The per-micro-batch load of a fact (and its days) into ``store``, for the stream at ``checkpoint``.

    A load reads its rows several times, so the micro-batch is kept until it is done.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        tag = batch_record(checkpoint, batch_id)
        if store.is_loaded(table, tag):
            return
        batch.persist()
        try:
            load_fact(batch, store, table, specs, few=batch.count() <= FEW_ROWS)
        finally:
            batch.unpersist()
        store.mark_loaded(table, tag)
    return write


def date_dimension_batch_writer(store: TableStore, date_columns: list[str], checkpoint: str,
                                table: str = DATE_DIMENSION) -> BatchWriter:
    """The per-micro-batch extension of the date dimension."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tag = batch_record(checkpoint, batch_id)
        if store.is_loaded(table, tag):
            return
        load_date_dimension(batch, store, date_columns, table)
        store.mark_loaded(table, tag)
    return write


def run_stream(stream: DataFrame, writer: BatchWriter, checkpoint: str,
               available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` into ``writer``; with ``available_now`` it stops once caught up."""
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
