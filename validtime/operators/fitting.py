"""The sizes that a source needs, so that a map whose values do not fit can be corrected in one go.

A load stops at the first value that is too long or too large.  Here one pass
over the source measures every mapped column of all its maps: each task keeps
one maximum a column, so nothing but those is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.operators.mapping import NUMBER_TYPES, TEXT_TYPES, ColumnSpec, parse_size, resolve_column, violation

MOST_DIGITS = 38


def _whole_digits(value: Column, dtype: T.DataType, scale: int) -> Column:
    """Digits before the decimal point once ``value`` is rounded to ``scale``; 0 if none is left but zero."""
    rounded = F.abs(value.try_cast(T.DecimalType(MOST_DIGITS, scale)))
    whole = F.floor(rounded).cast(T.DecimalType(MOST_DIGITS, 0))
    digits = F.when(whole == 0, 0).otherwise(F.length(whole.cast("string")))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.StringType)):
        # Larger numbers than a decimal holds are written with their exponent.
        power = F.regexp_extract(F.abs(value.try_cast("double")).cast("string"), r"E(\d+)$", 1)
        digits = F.coalesce(digits, power.try_cast("int") + 1)
    return digits


def _needed(df: DataFrame, spec: ColumnSpec) -> Column:
    """The size that takes every value of a spec's column, as a map states it."""
    source = resolve_column(df, spec.source)
    if spec.type_upper in TEXT_TYPES:
        return F.max(F.length(F.col(source).cast("string"))).cast("string")
    if spec.type_upper in NUMBER_TYPES:
        scale = (parse_size(spec.size) or (0, 0))[1]
        digits = F.greatest(F.max(_whole_digits(F.col(source), df.schema[source].dataType, scale)) + scale, F.lit(1))
        # greatest() passes over NULLs, but a column without values needs no size.
        size = F.concat(digits.cast("string"), F.lit(f",{scale}" if scale else ""))
        return F.when(F.count(source) > 0, size)
    return F.lit(None).cast("string")


def needed_sizes(df: DataFrame, specs: Mapping[tuple[str, int], ColumnSpec]) -> DataFrame:
    """For every column of the maps that read ``df``: the least size that takes all its values, and whether its own does.

    ``specs`` holds the columns by map name and position.  Only text and
    numbers with a target type have a needed size; it is NULL for all others
    and for columns without values.  ``fits`` is false where a load would fail.
    """
    found = []
    for (name, position), spec in specs.items():
        fails = violation(df, spec)
        found.append(F.struct(
            F.lit(name).alias("map_name"), F.lit(position).cast("int").alias("position"), F.lit(spec.target).alias("target_name"),
            F.lit(spec.type).cast("string").alias("target_type"), F.lit(spec.size).cast("string").alias("target_size"),
            _needed(df, spec).alias("needed_size"),
            (F.lit(True) if fails is None else F.count_if(fails.isNotNull()) == 0).alias("fits")))
    return df.agg(F.array(*found).alias("columns")).select(F.inline("columns"))
