"""How many members does a valid-time dimension hold per group and month?

An append-only dimension keeps old versions beside new ones, so the periods of
one member in one group overlap.  They are first joined into spans of months
that do not overlap; a member then counts once a month.  Spans are not expanded
into months before they are counted: each adds one member in its first month
and takes one away after its last.  The running total of these few changes per
group gives every month's number, so the work follows the number of versions
and not their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(time: Column) -> Column:
    """Months since the year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def spans_of_months(dimension: DataFrame, attributes: list[str], start: str = "START_DATE",
                    end: str = "END_DATE") -> DataFrame:
    """``attributes, first_month, last_month``: each combination's periods as spans that share no month.

    Periods without bounds are left out.  The versions of one combination,
    at most one for each load, are put in order by one task.
    """
    periods = dimension.filter(F.col(start) <= F.col(end)).select(
        *attributes, _month(F.col(start)).alias("first_month"), _month(F.col(end)).alias("last_month")).distinct()
    order = Window.partitionBy(*attributes).orderBy("first_month", "last_month")
    reached = F.max("last_month").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first_month") <= reached, 0).otherwise(1)
    return (periods.select("*", apart.alias("apart")).select("*", F.sum("apart").over(order).alias("span"))
                   .groupBy(*attributes, "span").agg(F.min("first_month").alias("first_month"),
                                                     F.max("last_month").alias("last_month")).drop("span"))


def members_by_month(dimension: DataFrame, member: str, group: str, count: str = "MEMBERS", start: str = "START_DATE",
                     end: str = "END_DATE") -> DataFrame:
    """``(YEAR, MONTH_NUM, group, count)``: distinct members with a version that touches the month.

    Months without a member have no row.  A NULL group is one group, and a NULL
    member is one member.
    """
    spans = spans_of_months(dimension, [member, group], start, end)
    changes = F.explode(F.array(F.struct(F.col("first_month").alias("month"), F.lit(1).alias("change")),
                                F.struct((F.col("last_month") + 1).alias("month"), F.lit(-1).alias("change"))))
    monthly = (spans.select(group, changes.alias("c")).groupBy(group, "c.month").agg(F.sum("c.change").alias("change")))
    order = Window.partitionBy(group).orderBy("month")
    totals = monthly.select(group, "month", F.sum("change").over(order).alias(count),
                            F.lead("month").over(order).alias("next_month")).filter(F.col(count) > 0)
    months = totals.select(group, count, F.explode(F.sequence("month", F.col("next_month") - 1)).alias("month"))
    return months.select(F.lpad(F.floor(F.col("month") / 12).cast("string"), 4, "0").alias("YEAR"),
                         F.lpad((F.col("month") % 12 + 1).cast("string"), 2, "0").alias("MONTH_NUM"), group, count)
