"""Dense surrogate keys: ``SRG_KEY`` = 1..n in a defined row order.

A warehouse table's key counts from 1 and continues across loads, so a key
is exactly ``row_number()`` over the load's rows plus the stored maximum.  A
global ``row_number()`` window would move every row into one task, so rows
of any number are keyed in three distributed steps instead:

1. Sort the rows globally (``orderBy``: a sampled range shuffle, then a sort
   inside each range).  A per-row tiebreaker is part of the sort key, so even
   a group of identical rows holding a third of the data is spread over many
   ranges instead of landing in one task.
2. Tag each row with ``monotonically_increasing_id()`` (range index in the
   high bits, position in the range in the low 33 bits) and write the sorted
   rows to a staging table in the shared checkpoint folder.  Writing cuts the
   lineage: the range bounds were sampled, and re-running the sort after a
   lost executor must not move rows between ranges.  It also evaluates every
   column, so a failing conversion ends the load here, and counts the rows.
3. Count rows per range (a column-pruned scan of the staged ids), turn the
   counts into starting offsets, and add ``start + offset + position``.  The
   offsets table has one row per range, so it is bounded by the shuffle
   partition count and is broadcast.

The first key may be a column: ``first_free_key(stored)`` is a scalar
subquery over the stored table, evaluated inside the job that writes the
new rows, so continuing the keys costs no job of its own.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from validtime.session import delete_own_path, keep_observed_metrics, scratch_path

KEY = "SRG_KEY"
TIEBREAK = "__vt_tie"
#: In a staged, sorted table: the number of a row's range above its position in the range.
ROW_ID = "__vt_rid"
POSITION_BITS = 33
_PART = "__vt_range"
_OFFSET = "__vt_offset"


def ordering(columns) -> list[Column]:
    """Sort expressions: names sort ascending with NULLs first; Columns pass through."""
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns]


def with_tiebreaker(df: DataFrame) -> DataFrame:
    """Add a per-row id taken where rows are read, before any shuffle.

    On a file scan the id depends only on the files, so it is the same when a
    lost task is recomputed; it is carried through later joins as a column.
    """
    if TIEBREAK in df.columns:
        return df
    return df.withColumn(TIEBREAK, F.monotonically_increasing_id())


def first_free_key(stored: DataFrame | None, key: str = KEY) -> Column:
    """The key after the stored maximum (1 for an absent or empty table), as a scalar subquery."""
    if stored is None:
        return F.lit(1).cast("bigint")
    return F.coalesce(stored.select(F.max(key)).scalar(), F.lit(0)).cast("bigint") + F.lit(1)


def _start(start: int | Column) -> Column:
    return start if isinstance(start, Column) else F.lit(start).cast("bigint")


def numbered_in_one_task(df: DataFrame, order_by=None, start: int | Column = 1, key: str = KEY) -> DataFrame:
    """Key rows with one ``row_number()`` window: for calendar days, whose number is bounded."""
    data_cols = [c for c in df.columns if c != TIEBREAK]
    orders = ordering(order_by if order_by is not None else data_cols)
    tie = [F.col(TIEBREAK).asc()] if TIEBREAK in df.columns else []
    number = F.row_number().over(Window.orderBy(*orders, *tie))
    return df.select((number - F.lit(1) + _start(start)).cast("bigint").alias(key), *data_cols)


def stage_sorted(df: DataFrame, order_by=None) -> tuple[DataFrame, str, int]:
    """Globally sort ``df`` and write it with range/position ids; return the staged table, its path and row count."""
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c != TIEBREAK]
    orders = ordering(order_by if order_by is not None else data_cols)
    path = scratch_path(spark, "keys")
    seen = Observation()
    rows = (with_tiebreaker(df).orderBy(*orders, F.col(TIEBREAK).asc())
            .select(*data_cols, F.monotonically_increasing_id().alias(ROW_ID))
            .observe(seen, F.count(F.lit(1)).alias("rows")))
    with keep_observed_metrics(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), path, int(seen.get["rows"])


def range_and_position(staged: DataFrame) -> tuple[Column, Column]:
    """For each row of a staged, sorted table: the number of its range, and its position in it from 0."""
    return (F.shiftright(F.col(ROW_ID), POSITION_BITS),
            F.col(ROW_ID).bitwiseAND(F.lit((1 << POSITION_BITS) - 1)))


def keys_from_staged(staged: DataFrame, start: int | Column = 1, key: str = KEY) -> DataFrame:
    """Add dense keys to a staged, sorted table (see :func:`stage_sorted`)."""
    data_cols = [c for c in staged.columns if c != ROW_ID]
    part, position = range_and_position(staged)
    counts = staged.groupBy(part.alias(_PART)).count()
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET))
    return (staged.withColumn(_PART, part)
                  .join(F.broadcast(offsets), _PART)
                  .select((_start(start) + F.col(_OFFSET) + position).cast("bigint").alias(key),
                          *data_cols))


def assign_surrogate_keys(df: DataFrame, order_by=None, start: int | Column = 1, key: str = KEY) -> DataFrame:
    """Prepend a dense key ``start..start+n-1`` in ascending order of ``order_by``.

    ``order_by`` defaults to every column (ascending, NULLs first, strings by
    code point), so only identical rows tie, and those take consecutive keys.
    The result does not depend on how ``df`` is partitioned.  The sorted rows
    stay under the shared checkpoint folder, since the result reads them when
    it is used; loads, which write at once, use :func:`staged_rows`.
    """
    staged, _, _ = stage_sorted(df, order_by)
    return keys_from_staged(staged, start, key)


@contextmanager
def staged_rows(df: DataFrame, order_by=None):
    """Yield ``(staged rows, row count)`` for :func:`keys_from_staged`; the staging is dropped after the block."""
    staged, path, n = stage_sorted(df, order_by)
    try:
        yield staged, n
    finally:
        delete_own_path(df.sparkSession, path)


@contextmanager
def keyed_rows(df: DataFrame, order_by=None, start: int | Column = 1, key: str = KEY):
    """Yield ``(keyed rows, row count)``, to be written inside the block."""
    with staged_rows(df, order_by) as (staged, n):
        yield keys_from_staged(staged, start, key), n
