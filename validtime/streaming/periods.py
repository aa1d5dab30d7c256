"""Streaming valid-time periods.

The stream is grouped by the dimension's attributes with ``min`` and
``max`` of the observation time, in update mode: Spark keeps one state row
per member in its checkpointed state store and, after each micro-batch,
emits the members whose period changed.  No watermark is set, so a sighting
years late still widens its period, and the result does not depend on how
rows are batched or ordered.  The emitted changes are appended to a store
table with their batch id; a member's current period is its latest change.
On large clusters, use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from validtime.sources.store import TableStore
from validtime.streaming.loads import batch_record, run_stream

BATCH = "batch_id"


def period_updates(stream: DataFrame, attributes: list[str], time_column: str,
                   start: str = "start_date", end: str = "end_date") -> DataFrame:
    """The streaming aggregate: per member, least and greatest non-NULL time so far."""
    return stream.groupBy(*attributes).agg(F.min(time_column).alias(start), F.max(time_column).alias(end))


def stream_periods(stream: DataFrame, store: TableStore, table: str, attributes: list[str], time_column: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` (changes per batch) current as observations arrive."""
    updates = period_updates(stream, attributes, time_column)

    def write(batch: DataFrame, batch_id: int) -> None:
        tag = batch_record(checkpoint, batch_id)
        if store.is_loaded(table, tag):
            return
        store.append(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")), table)
        store.mark_loaded(table, tag)

    return run_stream(updates, write, checkpoint, available_now, output_mode="update")


def current_periods(changes: DataFrame, attributes: list[str]) -> DataFrame:
    """Each member's latest emitted period (NULL attributes are one member)."""
    others = [c for c in changes.columns if c not in attributes and c != BATCH]
    latest = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in others])).alias("v")
    return changes.groupBy(*attributes).agg(latest).select(*attributes, *[F.col(f"v.{c}").alias(c) for c in others])
