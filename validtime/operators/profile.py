"""Profiles of a source's columns, to prefill a column map.

Each profile is one aggregation over the whole source (partial aggregates on
every task, one tiny final merge) followed by an unpivot into one row per
column, so the source is read once whatever its width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIME = (T.TimestampNTZType, T.TimestampType, T.DateType)


def _per_column(df: DataFrame, parts: dict[str, callable]) -> DataFrame:
    """Aggregate ``parts`` for every column, then unpivot to one row per column."""
    aggs = []
    for i, name in enumerate(df.columns):
        for label, fn in parts.items():
            aggs.append(fn(F.col(f"`{name}`"), df.schema[name].dataType).alias(f"{label}_{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                     *[F.col(f"{label}_{i}").alias(label) for label in parts])
            for i, name in enumerate(df.columns)]
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def _text_length(c, dtype):
    if isinstance(dtype, T.StringType):
        return F.max(F.char_length(c))
    return F.max(F.length(c.cast("string")))


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Position, SQL type, longest value as text, and a ``type(length)`` label per column.

    Lengths count characters for strings and digits plus sign for integers.
    Time columns are labelled with their bare type name.  ``columns`` limits
    the profile to some columns; positions stay those of the table.
    """
    if columns:
        keep = {c.lower() for c in columns}
        positions = {n: i + 1 for i, n in enumerate(df.columns)}
        chosen = profile_columns(df.select(*[c for c in df.columns if c.lower() in keep]))
        remap = F.create_map(*[x for n in df.columns if n.lower() in keep
                               for x in (F.lit(n), F.lit(positions[n]))])
        return chosen.withColumn("position", remap[F.col("column_name")].cast("int"))
    prof = _per_column(df, {"data_length": lambda c, t: _text_length(c, t).cast("int")})
    types = {name: df.schema[name].dataType for name in df.columns}
    type_name = F.create_map(*[x for n, t in types.items() for x in (F.lit(n), F.lit(t.simpleString()))])
    timed = [n for n, t in types.items() if isinstance(t, _TIME)]
    is_time = F.col("column_name").isin(timed) if timed else F.lit(False)
    label = F.when(is_time | F.col("data_length").isNull(), F.col("data_type")).otherwise(
        F.concat(F.col("data_type"), F.lit("("), F.col("data_length").cast("string"), F.lit(")")))
    return (prof.withColumn("data_type", type_name[F.col("column_name")])
                .select(F.col("position").cast("int"), "column_name", "data_type",
                        "data_length", label.alias("type_length")))


def approx_profile_columns(df: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Exact NULL and row counts and an approximate distinct count per column (HyperLogLog++)."""
    prof = _per_column(df, {
        "null_count": lambda c, t: F.count_if(c.isNull()).cast("bigint"),
        "approx_distinct": lambda c, t: F.approx_count_distinct(c, relative_error).cast("bigint"),
        "row_count": lambda c, t: F.count(F.lit(1)).cast("bigint"),
    })
    return prof.select(F.col("position").cast("int"), "column_name", "null_count",
                       "approx_distinct", "row_count")


def column_details(dictionary: DataFrame) -> DataFrame:
    """Declared type and size per source column with a ``TYPE(size)`` label (bare for DATE)."""
    label = F.when(F.col("data_type") == "DATE", F.col("data_type")).otherwise(
        F.concat(F.col("data_type"), F.lit("("), F.col("data_length").cast("string"), F.lit(")")))
    return (dictionary.select("table_name", "column_id",
                              F.col("column_name").alias("COLUMN_NAME"),
                              F.col("data_type").alias("DATA_TYPE"),
                              F.col("data_length").alias("DATA_LENGTH"),
                              label.alias("TYPE_LENGTH"))
            .orderBy("table_name", "column_id"))
