"""Column maps: choose, rename, retype and resize the columns of a source.

A column map is an ordered list of :class:`ColumnSpec`, one per chosen source
column, as a user fills in the load form: the source column, its new name,
an optional target type (``NUMBER``, ``VARCHAR2``, ``DATE``, ...) and an
optional free-text size such as ``"12"`` or ``"10,2"``.

Conversions follow the target database's rules, restated for Spark:

* ``NUMBER(p[,s])`` becomes ``decimal(p, s)``; extra decimals round half away
  from zero, and a value with too many integer digits fails the load.
* ``VARCHAR2(n)`` becomes a string; a value longer than ``n`` characters
  fails the load (it is never truncated).  ``''`` stays an empty string.
* ``DATE`` becomes ``timestamp_ntz`` (time of day and microseconds kept).
* No type and no size keeps the column exactly as it is.

Every check is an ordinary column expression (``raise_error`` inside
``when``), so validation runs inside whole-stage code generation in the same
pass that converts the rows.  The declared size of a text column is kept in
the column's metadata, so a stored table remembers ``VARCHAR2(12)`` even
though Parquet has no sized strings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIZE_KEY = "validtime.size"
DECLARED_KEY = "validtime.declared"

TEXT_TYPES = {"VARCHAR2", "VARCHAR", "NVARCHAR2", "CHAR", "NCHAR", "STRING", "TEXT"}
NUMBER_TYPES = {"NUMBER", "DECIMAL", "NUMERIC"}
DATE_TYPES = {"DATE", "TIMESTAMP"}
TIME_SPARK_TYPES = (T.TimestampNTZType, T.TimestampType, T.DateType)
INTEGRAL_SPARK_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass(frozen=True)
class ColumnSpec:
    """One chosen column of a map: source column, new name, type and size."""

    source: str
    name: str | None = None
    type: str | None = None
    size: str | None = None

    @property
    def target(self) -> str:
        return self.name or self.source

    @property
    def type_upper(self) -> str | None:
        return self.type.strip().upper() if self.type else None


@dataclass(frozen=True)
class ColumnMap:
    """A named map read from a map table: where it reads, where it writes."""

    name: str
    source_table: str
    target_table: str
    kind: str
    specs: tuple[ColumnSpec, ...]


def read_column_map(maps: DataFrame, map_name: str) -> ColumnMap:
    """Read one map from a table shaped like ``column_maps``.

    The map is configuration (one row per chosen column), so it is collected
    to the Spark driver; the data it applies to never is.
    """
    rows = (
        maps.filter(F.col("map_name") == map_name)
        .select("source_table", "target_table", "kind", "position", "source_column",
                "target_name", "target_type", "target_size")
        .dropDuplicates(["position"])
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"no column map named {map_name!r}")
    specs = tuple(
        ColumnSpec(r["source_column"], r["target_name"], r["target_type"], r["target_size"])
        for r in rows
    )
    first = rows[0]
    return ColumnMap(map_name, first["source_table"], first["target_table"].upper(),
                     first["kind"].lower(), specs)


def list_column_maps(maps: DataFrame) -> list[str]:
    """Names of all maps in a map table, in name order."""
    return [r[0] for r in maps.select("map_name").distinct().orderBy("map_name").collect()]


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` called ``name``, ignoring case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    return matches[0]


def parse_size(size: str | None) -> tuple[int, int] | None:
    """``"12"`` -> (12, 0); ``"10,2"`` -> (10, 2); blank -> None."""
    if size is None or not str(size).strip():
        return None
    parts = [p.strip() for p in str(size).split(",")]
    if len(parts) == 1:
        return int(parts[0]), 0
    if len(parts) == 2:
        return int(parts[0]), int(parts[1])
    raise ValueError(f"cannot read size {size!r}")


def _declared(spec: ColumnSpec) -> str:
    t = spec.type_upper or "SOURCE"
    return f"{t}({spec.size})" if spec.size and t not in DATE_TYPES else t


def _number_type(spec: ColumnSpec, dtype: T.DataType) -> T.DataType:
    size = parse_size(spec.size)
    if size is None:
        if isinstance(dtype, (T.DecimalType, *INTEGRAL_SPARK_TYPES)):
            return dtype
        return T.DoubleType()
    p, s = size
    if not 1 <= p <= 38 or not 0 <= s <= p:
        raise ValueError(f"unsupported NUMBER size {spec.size!r} for {spec.target}")
    return T.DecimalType(p, s)


def _fail(spec: ColumnSpec, what: str) -> Column:
    return F.raise_error(F.lit(
        f"value of source column {spec.source} does not fit target column "
        f"{spec.target} {_declared(spec)}: {what}"))


def target_type(spec: ColumnSpec, dtype: T.DataType) -> tuple[T.DataType, int | None]:
    """The Spark type a spec produces from a source type, and a text size limit."""
    t = spec.type_upper
    size = parse_size(spec.size)
    if t is None:
        if size is None or isinstance(dtype, TIME_SPARK_TYPES):
            return dtype, None
        if isinstance(dtype, T.StringType):
            return T.StringType(), size[0]
        return _number_type(spec, dtype), None
    if t in NUMBER_TYPES:
        return _number_type(spec, dtype), None
    if t in TEXT_TYPES:
        return T.StringType(), size[0] if size else None
    if t in DATE_TYPES:
        return T.TimestampNTZType(), None
    if t in {"FLOAT", "BINARY_DOUBLE", "DOUBLE"}:
        return T.DoubleType(), None
    if t in {"INT", "INTEGER", "BIGINT"}:
        return T.LongType(), None
    raise ValueError(f"unsupported target type {spec.type!r} for {spec.target}")


def convert_column(df: DataFrame, spec: ColumnSpec) -> Column:
    """The converted, checked and renamed column for one spec."""
    src = resolve_column(df, spec.source)
    return _converted(spec, src, df.schema[src].dataType)


@lru_cache(maxsize=1024)
def _converted(spec: ColumnSpec, src: str, dtype: T.DataType) -> Column:
    """Columns name no DataFrame, so the loads of a stream's micro-batches share them."""
    out_type, limit = target_type(spec, dtype)
    c = F.col(src)
    metadata: dict = {DECLARED_KEY: _declared(spec)}
    if isinstance(out_type, T.DecimalType) and out_type != dtype:
        v = c.try_cast(out_type)
        c = F.when(c.isNotNull() & v.isNull(), _fail(spec, "too large or not a number")).otherwise(v)
    elif isinstance(out_type, T.StringType):
        if not isinstance(dtype, T.StringType):
            c = c.cast("string")
        if spec.type_upper in {"CHAR", "NCHAR"} and limit:
            c = F.when(F.length(c) > limit, c).otherwise(F.rpad(c, limit, " "))
        if limit is not None:
            c = F.when(F.length(c) > limit, _fail(spec, "text too long")).otherwise(c)
            metadata[SIZE_KEY] = limit
    elif out_type != dtype:
        c = c.cast(out_type)
    return c.alias(spec.target, metadata=metadata)


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the chosen columns in the source's order; every row stays."""
    wanted = {resolve_column(df, c) for c in columns}
    return df.select(*[c for c in df.columns if c in wanted])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Give chosen columns new names (source names ignore case); others keep theirs."""
    resolved = {resolve_column(df, k): v for k, v in mapping.items()}
    return df.select(*[F.col(c).alias(resolved.get(c, c)) for c in df.columns])


def cast_columns(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """Convert each spec's column to its target type, failing on values that cannot convert."""
    return df.select(*[convert_column(df, s) for s in specs])


def resize_columns(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """Apply new sizes: round extra decimals, reject values that do not fit."""
    return cast_columns(df, specs)


def apply_column_mapping(df: DataFrame, specs: list[ColumnSpec] | tuple[ColumnSpec, ...]) -> DataFrame:
    """Choose, rename, retype and resize in one projection, in map order."""
    return df.select(*[convert_column(df, s) for s in specs])


def violation(df: DataFrame, spec: ColumnSpec) -> Column | None:
    """Why a value would not fit its target, NULL if it does; None for columns that take every value."""
    src = resolve_column(df, spec.source)
    dtype = df.schema[src].dataType
    out_type, limit = target_type(spec, dtype)
    c = F.col(src)
    if isinstance(out_type, T.DecimalType) and out_type != dtype:
        bad = c.isNotNull() & c.try_cast(out_type).isNull()
        reason = F.lit("too_large")
        if isinstance(dtype, T.StringType):
            reason = F.when(c.try_cast("double").isNull(), F.lit("not_a_number")).otherwise(reason)
        return F.when(bad, F.struct(F.lit(spec.source.lower()).alias("source_column"),
                                    reason.alias("reason")))
    if isinstance(out_type, T.StringType) and limit is not None:
        text = c if isinstance(dtype, T.StringType) else c.cast("string")
        return F.when(F.length(text) > limit,
                      F.struct(F.lit(spec.source.lower()).alias("source_column"),
                               F.lit("too_long").alias("reason")))
    return None


def mapping_violations(df: DataFrame, specs, id_columns: list[str]) -> DataFrame:
    """Every value that would not fit its target: one row per row and failing column.

    Runs as one pass over the source: each row builds an array of its
    failures, which is exploded; rows that fit produce nothing.
    """
    checks = [v for v in (violation(df, s) for s in specs) if v is not None]
    ids = [F.col(resolve_column(df, c)).alias(c) for c in id_columns]
    if not checks:
        schema = ", ".join([f"`{c}` {df.schema[resolve_column(df, c)].dataType.simpleString()}"
                            for c in id_columns] + ["source_column string", "reason string"])
        return df.sparkSession.createDataFrame([], schema)
    failures = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(*ids, F.explode(failures).alias("v"))
              .select(*id_columns, "v.source_column", "v.reason"))


def column_label(field: T.StructField) -> str:
    """SQL type name with size, e.g. ``string(12)``, ``decimal(10,0)``, ``timestamp_ntz``."""
    size = field.metadata.get(SIZE_KEY) if field.metadata else None
    base = field.dataType.simpleString()
    return f"{base}({size})" if size is not None and isinstance(field.dataType, T.StringType) else base


def mapped_schema(df: DataFrame, specs) -> T.StructType:
    """The schema a map produces from a source, without reading any data."""
    return apply_column_mapping(df, specs).schema
