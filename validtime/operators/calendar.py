"""Days for the date dimension.

The date dimension holds one row per calendar day that occurs in a fact's
date columns; days without data are not filled in.  The distinct days are
found with a partial aggregation, so each task ships at most one row per day
it saw, and the day set is tiny next to the fact.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from validtime.functions.dates import date_attribute_columns
from validtime.operators.keys import KEY, numbered_in_one_task
from validtime.operators.mapping import resolve_column


def distinct_dates(df: DataFrame, date_columns: list[str], day: str = "day") -> DataFrame:
    """Distinct calendar days (time dropped) found in any of ``date_columns``; NULLs dropped."""
    cols = [F.to_date(F.col(resolve_column(df, c))) for c in date_columns]
    if not cols:
        return df.sparkSession.createDataFrame([], f"`{day}` date")
    days = df.select(F.explode(F.array(*cols)).alias(day))
    return days.where(F.col(day).isNotNull()).distinct()


def date_dimension_rows(days: DataFrame, start=1, day: str = "day", order_by=None) -> DataFrame:
    """Key distinct days ``start..`` in ascending day order and add the calendar attributes.

    The days are numbered in one task.  That is safe at any data size: a
    date dimension has at most one row per calendar day, a few thousand for
    a decade of data and under four million for every day Spark can hold.
    """
    keyed = numbered_in_one_task(days, order_by or [day], start)
    return keyed.select(KEY, *_attributes(day))


def repaired_date_dimension(stored: DataFrame, natural_key: str = "FULL_DATE_ARABIC") -> DataFrame:
    """One correct row per calendar day of a date dimension that holds days more than once.

    Each day keeps the least key of its rows, and its attributes are worked out
    anew from its text; rows without a day go.  The rows of a day shrink to one
    in each task before the shuffle, however often a day was stored.
    """
    days = (stored.filter(F.col(natural_key).isNotNull())
                  .groupBy(F.to_date(natural_key, "dd/MM/yyyy").alias("__vt_day")).agg(F.min(KEY).cast("bigint").alias(KEY)))
    return days.select(KEY, *_attributes("__vt_day"))


@lru_cache(maxsize=16)
def _attributes(day: str) -> list[Column]:
    """Columns name no DataFrame, so the loads of a stream's micro-batches share them."""
    return date_attribute_columns(day)
