"""Replay monthly extracts: one load per extract, in order, resumable after a stop.

Extract ``k`` of a source is every row whose batch column (``extracted_at``)
is at most the ``k``-th distinct batch value, and each extract is loaded as a
reload of everything so far.  Replaying 120 extracts as 120 full reloads
would anti-join the growing table 120 times.  Instead one pass plans what
every reload would add, and the extracts are then committed one by one:

* a fact reload at extract ``k`` adds the rows whose values first occur in
  batch ``k``, all copies of them from batch ``k`` (copies in later batches
  match a stored row); within ``k`` they are keyed in column order;
* a dimension reload at extract ``k`` adds a member's period over all rows so
  far when it differs from every stored version: the running least and
  greatest time per member, over batches in order, gives those periods;
* a date dimension reload at extract ``k`` adds the days first seen in
  batch ``k``, keyed in day order.

The plan is a few aggregations and anti joins over the pending rows: partial
aggregation shrinks hot keys before they move, and the per-member running
window holds one row per member and batch.  The planned rows are staged
under the shared checkpoint folder, then each extract is one append per
table (its new days before its fact rows) followed by a marker recording
it.  A rerun skips the extracts already recorded and plans the rest against
what is stored, so a stop at any point neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.functions.dates import date_attribute_columns
from validtime.operators.keys import KEY, TIEBREAK, first_free_key, keyed_rows, numbered_in_one_task, with_tiebreaker
from validtime.operators.mapping import convert_column, resolve_column
from validtime.operators.merge import anti_join, new_dates
from validtime.plans.loads import (
    DATE_DIMENSION, END, START, check_reload, dimension_schema, source_date_columns, split_dimension_specs,
)
from validtime.session import delete_own_path, scratch_path
from validtime.sources.store import TableStore

_BATCH = "__vt_batch"


def batch_values(source: DataFrame, batch_column: str) -> list:
    """The distinct batch values in ascending order (one per extract, so few).

    A row without a batch would belong to no extract, so it is an error.
    """
    values = [r[0] for r in source.select(batch_column).distinct().collect()]
    if None in values:
        raise ValueError(f"rows without a value in {batch_column} belong to no extract")
    return sorted(values)


def batch_literal(df: DataFrame, batch_column: str, value) -> Column:
    """A collected batch value as a literal of its column's type.

    A Python time would become a time of this process's zone; written as
    text, a time without a zone stays as it is.
    """
    kind = df.schema[batch_column].dataType
    return F.lit(str(value)).cast(kind) if isinstance(kind, T.TimestampNTZType) else F.lit(value)


def pending_batches(source: DataFrame, store: TableStore, table: str, batch_column: str) -> list:
    """Batches not yet recorded as loaded, in order; loading resumes at the first of them."""
    done = store.loaded_batches(table)
    values = batch_values(source, batch_column)
    for i, v in enumerate(values):
        if str(v) not in done:
            return values[i:]
    return []


def _stage(df: DataFrame) -> tuple[DataFrame, str]:
    path = scratch_path(df.sparkSession, "replay")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def _batch_counts(staged: DataFrame) -> dict:
    return {r[0]: r[1] for r in staged.groupBy(_BATCH).count().collect()}


def _planned_days(source: DataFrame, date_columns: list[str], batch_column: str,
                  store: TableStore, table: str) -> DataFrame:
    """New days keyed in order of (first batch, day), with their first batch."""
    days = source.select(F.explode(F.array(*[F.to_date(F.col(resolve_column(source, c)))
                                             for c in date_columns])).alias("day"),
                         F.col(batch_column).alias(_BATCH))
    first = days.where(F.col("day").isNotNull()).groupBy("day").agg(F.min(_BATCH).alias(_BATCH))
    existing = store.read_or_none(table)
    new = first if existing is None else new_dates(first, existing)
    keyed = numbered_in_one_task(new, [_BATCH, "day"], first_free_key(existing))
    return keyed.select(KEY, *date_attribute_columns(F.col("day")), _BATCH)


def _commit(store: TableStore, pending: list, parts: list[tuple[str, DataFrame, dict, bool]],
            log_table: str) -> None:
    """Append each batch's planned rows, table by table in the given order, then record the batch."""
    for i, value in enumerate(pending):
        for table, staged, counts, create in parts:
            if counts.get(value, 0) or (create and i == 0 and not store.exists(table)):
                store.append(staged.filter(F.col(_BATCH) == batch_literal(staged, _BATCH, value)).drop(_BATCH), table)
        store.mark_loaded(log_table, str(value))


def replay_fact_extracts(source: DataFrame, store: TableStore, table: str, specs, batch_column: str) -> int:
    """Backfill a fact extract by extract, with its date dimension; returns extracts loaded now."""
    table = table.upper()
    pending = pending_batches(source, store, table, batch_column)
    if not pending:
        return 0
    rows = with_tiebreaker(source.filter(F.col(batch_column) >= batch_literal(source, batch_column, pending[0])))
    cols = [s.target for s in specs]
    mapped = rows.select(*[convert_column(rows, s) for s in specs], F.col(batch_column).alias(_BATCH), TIEBREAK)
    stored = None
    if store.exists(table):
        stored = check_reload(store, table, mapped.drop(_BATCH, TIEBREAK).schema)
        mapped = anti_join(mapped, stored, cols)
    renamed = [f"__vt_f{i}" for i in range(len(cols))]
    first = mapped.groupBy(*cols).agg(F.min(_BATCH).alias("__vt_first")).toDF(*renamed, "__vt_first")
    cond = [mapped[c].eqNullSafe(first[r]) for c, r in zip(cols, renamed)] + [
        mapped[_BATCH] == first["__vt_first"]]
    added = mapped.join(first, cond, "left_semi")
    paths = []
    try:
        with keyed_rows(added, [_BATCH, *cols], first_free_key(stored)) as (keyed, _):
            fact, path = _stage(keyed.select(KEY, *cols, _BATCH))
            paths.append(path)
        dates = source_date_columns(source, specs)
        parts = []
        if dates:
            days, path = _stage(_planned_days(rows, dates, batch_column, store, DATE_DIMENSION))
            paths.append(path)
            parts.append((DATE_DIMENSION, days, _batch_counts(days), False))
        parts.append((table, fact, _batch_counts(fact), True))
        _commit(store, pending, parts, table)
    finally:
        for p in paths:
            delete_own_path(store.spark, p)
    return len(pending)


def replay_dimension_extracts(source: DataFrame, store: TableStore, table: str, specs, batch_column: str) -> int:
    """Rebuild a dimension's version history extract by extract; returns extracts loaded now."""
    table = table.upper()
    pending = pending_batches(source, store, table, batch_column)
    if not pending:
        return 0
    attr_specs, period = split_dimension_specs(source, specs)
    attrs = [a.target for a in attr_specs]
    rows = source.filter(F.col(batch_column) >= batch_literal(source, batch_column, pending[0]))
    mapped = rows.select(*[convert_column(rows, s) for s in attr_specs], convert_column(rows, period),
                         F.col(batch_column).alias(_BATCH))
    t = F.col(period.target)
    per_batch = mapped.groupBy(*attrs, _BATCH).agg(F.min(t).alias(START), F.max(t).alias(END))
    stored = None
    if store.exists(table):
        stored = check_reload(store, table, dimension_schema(per_batch.drop(_BATCH)))
        prior = stored.groupBy(*attrs).agg(F.min(START).alias(START), F.max(END).alias(END))
        per_batch = per_batch.unionByName(prior.withColumn(_BATCH, F.lit(None).cast(per_batch.schema[_BATCH].dataType)))
    so_far = Window.partitionBy(*attrs).orderBy(F.col(_BATCH).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = per_batch.select(*attrs, _BATCH, F.min(START).over(so_far).alias(START),
                               F.max(END).over(so_far).alias(END))
    versions = (running.where(F.col(_BATCH).isNotNull())
                .groupBy(*attrs, START, END).agg(F.min(_BATCH).alias(_BATCH)))
    if stored is not None:
        versions = anti_join(versions, stored, [*attrs, START, END])
    path = None
    try:
        with keyed_rows(versions, [_BATCH, *attrs, START, END], first_free_key(stored)) as (keyed, _):
            staged, path = _stage(keyed.select(KEY, *attrs, START, END, _BATCH))
        _commit(store, pending, [(table, staged, _batch_counts(staged), True)], table)
    finally:
        if path:
            delete_own_path(store.spark, path)
    return len(pending)


def replay_date_dimension(source: DataFrame, store: TableStore, date_columns: list[str], batch_column: str,
                          table: str = DATE_DIMENSION) -> int:
    """Build the date dimension extract by extract; returns extracts loaded now."""
    pending = pending_batches(source, store, table, batch_column)
    if not pending:
        return 0
    rows = source.filter(F.col(batch_column) >= batch_literal(source, batch_column, pending[0]))
    days, path = _stage(_planned_days(rows, date_columns, batch_column, store, table))
    try:
        _commit(store, pending, [(table, days, _batch_counts(days), True)], table)
    finally:
        delete_own_path(store.spark, path)
    return len(pending)
