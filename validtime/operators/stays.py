"""Uninterrupted stays: runs of equal values in each entity's observations.

``valid_time_periods`` spans a value from first to last sighting, so a value
that returns covers what lay between.  A stay ends as soon as another value is
seen, and a return begins a new one: A, A, B, A gives three stays.

One entity may hold a large share of all observations, so they are never
gathered by entity:

1. All observations are sorted by entity and time into ranges of about equal
   size and stored (see ``keys``).  One entity may cover many ranges.
2. Runs are found inside each range.
3. A table with one row per range tells whether a range begins in the middle
   of a run that an earlier range began, and how many runs began before it.
   From that, every run gets its place among all runs, and the parts of a run
   that crosses a border get the same place and are put together.
4. A stay's number is its place counted from its entity's first stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from validtime.operators.keys import range_and_position, stage_sorted


def _runs_in_ranges(staged: DataFrame) -> DataFrame:
    """Runs inside each range: ``range, run`` (from 1), entity, value, bounds and number of observations."""
    place = range_and_position(staged)
    rows = staged.select("entity", "value", "time", place[0].alias("range"), place[1].alias("position"))
    along = Window.partitionBy("range").orderBy("position")
    value = F.struct("entity", "value")
    begins = F.when(F.lag(value).over(along) == value, 0).otherwise(1)
    return (rows.select("*", begins.alias("begins")).select("*", F.sum("begins").over(along).alias("run"))
                .groupBy("range", "run").agg(
                    F.first("entity").alias("entity"), F.first("value").alias("value"), F.min("time").alias("start"),
                    F.max("time").alias("end"), F.count(F.lit(1)).alias("sightings")))


def _range_starts(runs: DataFrame) -> DataFrame:
    """One row per range: ``continued`` is 1 if its first run began earlier, ``before`` counts the runs begun earlier."""
    ends = runs.groupBy("range").agg(
        F.min_by(F.struct("entity", "value"), "run").alias("first"),
        F.max_by(F.struct("entity", "value"), "run").alias("last"), F.max("run").alias("runs"))
    along = Window.orderBy("range")
    continued = F.when(F.lag("last").over(along) == F.col("first"), 1).otherwise(0)
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    return (ends.select("range", "runs", continued.alias("continued"))
                .select("range", "continued",
                        F.coalesce(F.sum(F.col("runs") - F.col("continued")).over(earlier), F.lit(0)).alias("before")))


def uninterrupted_stays(observations: DataFrame, entity: str, value: str, time: str, tie: str) -> DataFrame:
    """``(entity, stay_no, value, start_date, end_date, sightings)``: one row per longest run of one value.

    Observations are ordered by ``time``, ties by ``tie``; both bounds are
    inclusive.  Rows without an entity, a value or a time neither form nor
    interrupt a stay.  The result does not depend on how the rows are
    partitioned.  The sorted rows stay under the shared checkpoint folder.
    """
    known = observations.select(F.col(entity).alias("entity"), F.col(value).alias("value"), F.col(time).alias("time"),
                                F.col(tie).alias("tie")).dropna(subset=["entity", "value", "time"])
    staged, _, _ = stage_sorted(known, ["entity", "time", "tie"])
    runs = _runs_in_ranges(staged)
    # One row per range is at most the number of shuffle partitions, so it may be sent to every task.
    placed = runs.join(F.broadcast(_range_starts(runs)), "range").select(
        "*", (F.col("before") + F.col("run") - F.col("continued")).alias("place"))
    stays = placed.groupBy("place").agg(
        F.first("entity").alias("entity"), F.first("value").alias("value"), F.min("start").alias("start_date"),
        F.max("end").alias("end_date"), F.sum("sightings").alias("sightings"))
    # Grouped as one value, the first places are shuffled again for the join, which lets Spark split a hot entity.
    firsts = (placed.groupBy(F.struct("entity").alias("key")).agg(F.min("place").alias("first_place"))
                    .select("key.entity", "first_place"))
    return stays.join(firsts, "entity").select(
        F.col("entity").alias(entity), (F.col("place") - F.col("first_place") + 1).cast("bigint").alias("stay_no"),
        F.col("value").alias(value), "start_date", "end_date", "sightings")
