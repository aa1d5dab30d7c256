"""Relate facts to valid-time dimensions: which version was valid at a fact's time?

A fact row matches the versions of its member whose period, both ends
included, contains the row's time.  As a join condition that is a range, which
Spark could only plan as a comparison of all of a member's facts with all of
its versions.  So time is cut into slices of equal length:

1. Each version is listed under every slice that its period touches.
2. The versions of one member and slice are gathered into one short array,
   newest first.  Each pair of member and slice is then a single row.
3. The fact is joined with these rows on the member and the slice of its own
   time, a plain equi join that can neither lose nor repeat a fact row, and the
   first version in the array that contains the time is the newest one.

A member that holds a large share of all facts is spread over its slices.  An
array holds one member's versions within one slice only, whatever the number
of facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from validtime.functions.dates import full_date_arabic
from validtime.operators.keys import KEY
from validtime.operators.merge import join_keys, quoted

#: Days in a slice of time.
SLICE_DAYS = 32

_SLICE, _VERSIONS = "__vt_slice", "__vt_versions"


def _slice(time: Column, days: int) -> Column:
    return F.floor(F.unix_date(time.cast("date")) / F.lit(days))


def versions_by_slice(dimension: DataFrame, members: list[str], start: str = "START_DATE", end: str = "END_DATE",
                      key: str = KEY, slice_days: int = SLICE_DAYS) -> DataFrame:
    """One row per member and slice of time with the versions valid in it, newest first.

    Columns: the join keys of ``members``, the slice and an array of keys and
    bounds.  Versions without bounds are valid at no time.
    """
    keys = join_keys(dimension, members)
    bounded = dimension.filter(f"{quoted(start)} <= {quoted(end)}")
    touched = F.explode(F.sequence(_slice(F.col(start), slice_days), _slice(F.col(end), slice_days)))
    version = F.struct(F.col(key).alias("key"), F.col(start).alias("first"), F.col(end).alias("last"))
    listed = bounded.select(*[F.expr(value).alias(name) for name, value in keys.items()],
                            touched.alias(_SLICE), version.alias("version"))
    return (listed.groupBy(*keys, _SLICE)
                  .agg(F.sort_array(F.collect_list("version"), asc=False).alias(_VERSIONS)))


def with_version_key(fact: DataFrame, dimension: DataFrame, members: dict[str, str], time: str, name: str,
                     start: str = "START_DATE", end: str = "END_DATE", key: str = KEY,
                     slice_days: int = SLICE_DAYS) -> DataFrame:
    """Every fact row once, with the greatest key among its member's versions valid at ``time``.

    ``members`` maps the fact's columns to the dimension's columns that must be
    equal; NULL equals NULL.  The new column ``name`` is NULL where no version
    contains the time, and for rows without one.
    """
    keys = join_keys(fact, list(members))
    versions = versions_by_slice(dimension, list(members.values()), start, end, key, slice_days)
    placed = fact.select("*", *[F.expr(value).alias(k) for k, value in keys.items()],
                         _slice(F.col(time), slice_days).alias(_SLICE))
    valid = F.filter(_VERSIONS, lambda v: F.col(time).between(v["first"], v["last"]))
    return (placed.join(versions, [*keys, _SLICE], "left")
                  .select(*[F.col(quoted(c)) for c in fact.columns], F.get(valid, F.lit(0))["key"].alias(name)))


def overlapping_versions(one: DataFrame, other: DataFrame, member: str, columns: dict[str, str], other_columns: dict[str, str],
                         start: str = "START_DATE", end: str = "END_DATE", slice_days: int = 12 * SLICE_DAYS) -> DataFrame:
    """Pairs of versions of one ``member`` in two dimensions whose periods share an instant.

    Columns: those of ``one`` and ``other`` that are named, under their new
    names, and the common period.  Both versions are listed under every slice
    they touch, and a pair counts only in the slice where its common period
    begins, so each pair appears once and a hot member is spread over time.
    """

    def listed(dimension: DataFrame, side: str, kept: dict[str, str]) -> DataFrame:
        keys = join_keys(dimension, [member])
        bounded = dimension.filter(f"{quoted(start)} <= {quoted(end)}")
        return bounded.select(*[F.expr(value).alias(name) for name, value in keys.items()],
                              *[F.col(quoted(c)).alias(new) for c, new in kept.items()],
                              F.col(start).alias(f"{side}_start"), F.col(end).alias(f"{side}_end"),
                              F.explode(F.sequence(_slice(F.col(start), slice_days), _slice(F.col(end), slice_days))).alias(_SLICE))

    keys = join_keys(one, [member])
    pairs = listed(one, "__vt_one", columns).join(listed(other, "__vt_other", other_columns), [*keys, _SLICE])
    first, last = F.greatest("__vt_one_start", "__vt_other_start"), F.least("__vt_one_end", "__vt_other_end")
    return (pairs.filter((first <= last) & (_slice(first, slice_days) == F.col(_SLICE)))
                 .select(*columns.values(), *other_columns.values(), first.alias(start), last.alias(end)))


def with_date_keys(fact: DataFrame, dates: DataFrame, names: dict[str, str], key: str = KEY,
                   natural_key: str = "FULL_DATE_ARABIC") -> DataFrame:
    """Every fact row once, with the key of the day of each date column in ``names`` (date column to new column).

    The key is NULL where the date is.  ``dates`` must hold each day once, as
    loads leave it; see ``repaired_date_dimension`` for one that does not.
    """
    found = fact
    for column, name in names.items():
        days = dates.select(F.col(natural_key).alias("__vt_text"), F.col(key).alias(name))
        found = found.join(days, full_date_arabic(F.col(quoted(column))) == F.col("__vt_text"), "left").drop("__vt_text")
    return found
