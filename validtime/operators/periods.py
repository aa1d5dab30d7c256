"""Valid-time periods: collapse point-in-time observations into periods.

One output row per distinct attribute combination (NULL is one value, values
compare exactly), with the least and greatest observation time, both
inclusive.  NULL times are ignored; a combination seen only with NULL times
gets NULL bounds.  A value that returns (A, B, A) gives one period for A that
covers B's: this is a first-to-last span, not gaps-and-islands.

This is a plain ``groupBy().agg(min, max)``: Spark aggregates partially on
each map task before the shuffle, so a hot attribute value (one employee
holding a tenth of all rows) shrinks to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from validtime.operators.mapping import resolve_column


def valid_time_periods(df: DataFrame, attributes: list[str], time_column: str,
                       start: str = "START_DATE", end: str = "END_DATE") -> DataFrame:
    """One period per distinct ``attributes`` combination, from first to last ``time_column``."""
    attrs = [resolve_column(df, a) for a in attributes]
    t = F.col(resolve_column(df, time_column))
    return df.groupBy(*attrs).agg(F.min(t).alias(start), F.max(t).alias(end))


def latest_versions(dimension: DataFrame, attributes: list[str], key: str = "SRG_KEY") -> DataFrame:
    """The row with the greatest key for each member of an append-only dimension.

    ``max`` over a struct led by the key keeps the aggregation partial (one
    row per member per task before the shuffle), unlike a window.
    """
    others = [c for c in dimension.columns if c not in attributes and c != key]
    best = F.max(F.struct(F.col(key), *[F.col(c) for c in others])).alias("v")
    return (dimension.groupBy(*attributes).agg(best)
            .select(F.col(f"v.{key}").alias(key), *attributes, *[F.col(f"v.{c}").alias(c) for c in others]))


def versions_at(dimension: DataFrame, attributes: list[str], point: str,
                start: str = "START_DATE", end: str = "END_DATE", key: str = "SRG_KEY") -> DataFrame:
    """Each member's version whose period contains ``point`` (a time as text), bounds included.

    Where versions overlap, the one with the greatest key is the newest.  A
    period without bounds contains no time, and a member without a version
    at ``point`` has no row.
    """
    at = F.lit(point).cast(dimension.schema[start].dataType)
    return latest_versions(dimension.where(at.between(F.col(start), F.col(end))), attributes, key)
