"""Insert-only merges: which source rows a reload appends.

Every reload is an equi *left anti join* of the new rows against the stored
table, followed by an append.  It is deliberately not a set difference:
``EXCEPT`` would collapse repeated source rows, and ``EXCEPT ALL`` would keep
extra copies of stored rows.  Here all copies of a new row are kept and every
copy of a stored row is dropped.

Matching is NULL-safe by default (``<=>``), so a row holding a NULL matches
its stored copy; ``null_safe=False`` reproduces plain ``=`` matching, under
which such rows are appended again on every reload.  Both forms plan as hash
or sort-merge equi joins, never as nested loops.

Whole rows are compared by 128 bits of hash, so of the stored table only 16
bytes a row are shuffled, sorted and compared, however wide it is.  (Among a
trillion different rows, the chance that any two are taken for equal is below
one in a hundred trillion.)

The stored side is reduced to its distinct rows first: that is a partial
aggregation, so a stored row repeated a million times moves as one row per
task, and the build side of the join has no hot key.  The distinct hashes are
then shuffled once more for the join itself, because adaptive execution only
splits a hot key of the source when both sides of the join come straight from
a shuffle.  Spark chooses between a broadcast and a shuffled join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.functions.dates import full_date_arabic


def quoted(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _default(dtype: T.DataType) -> str:
    """The value a NULL is replaced by in a NULL-safe key (its NULL flag tells them apart)."""
    if isinstance(dtype, T.StringType):
        return "''"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return f"CAST('1970-01-01' AS {dtype.simpleString()})"
    if isinstance(dtype, T.BinaryType):
        return "X''"
    return f"CAST(0 AS {dtype.simpleString()})"


def join_keys(df: DataFrame, columns: list[str], null_safe: bool = True) -> dict[str, str]:
    """Join keys, name to SQL text: the columns, or keys equal exactly when the columns are NULL-safe equal.

    A NULL-safe key is the value or a default, and a NULL flag.  Being plain
    equalities, both plan as hash or sort-merge joins.  The keys are SQL text
    because a load per micro-batch builds them again and again: text takes
    one call to the JVM where Column objects take dozens.
    """
    keys = {}
    for i, c in enumerate(columns):
        value = quoted(c)
        if null_safe:
            dtype = df.schema[c].dataType
            if isinstance(dtype, (T.DoubleType, T.FloatType)):
                # Floating keys compare by their exact text, -0.0 folded into 0,
                # so the key needs no float normalization and keeps its partitioning.
                value = f"CASE WHEN {value} = 0 THEN '0' ELSE CAST({value} AS string) END"
                dtype = T.StringType()
            keys[f"__vt_n{i}"] = f"{quoted(c)} IS NULL"
            value = f"coalesce({value}, {_default(dtype)})"
        keys[f"__vt_v{i}"] = value
    return keys


def row_hashes(columns: list[str], null_safe: bool = True) -> dict[str, str]:
    """Two independent 64-bit hashes of a row, name to SQL text: the short form in which whole rows are compared.

    NULLs are told apart from values by flags.  Without ``null_safe`` a row
    that holds a NULL has no hash, so it equals nothing.
    """
    row = ", ".join(f"{quoted(c)} IS NULL, {quoted(c)}" for c in columns)
    complete = " AND ".join(f"{quoted(c)} IS NOT NULL" for c in columns)
    hashes = {"__vt_h1": f"xxhash64({row})", "__vt_h2": f"xxhash64('second', {row})"}
    return hashes if null_safe else {name: f"CASE WHEN {complete} THEN {value} END" for name, value in hashes.items()}


def anti_join(source: DataFrame, target: DataFrame, columns: list[str],
              target_columns: list[str] | None = None, null_safe: bool = True) -> DataFrame:
    """Source rows whose ``columns`` equal no target row's ``target_columns``."""
    target_columns = target_columns or columns
    if all(source.schema[c].dataType == target.schema[t].dataType for c, t in zip(columns, target_columns)):
        new, old = row_hashes(columns, null_safe), row_hashes(target_columns, null_safe)
    else:  # equal values of different types have different hashes
        new, old = join_keys(source, columns, null_safe), join_keys(target, target_columns, null_safe)
    keyed = source.selectExpr("*", *[f"{value} AS {name}" for name, value in new.items()])
    # Grouped as one value, the distinct rows are not yet placed as the join needs them.
    row = ", ".join(f"'{name}', {value}" for name, value in old.items())
    stored = target.selectExpr(f"named_struct({row}) AS __vt_row").distinct().select("__vt_row.*")
    return keyed.join(stored, list(new), "left_anti").drop(*new)


def new_fact_rows(source: DataFrame, target: DataFrame, null_safe: bool = True,
                  columns: list[str] | None = None) -> DataFrame:
    """Source rows equal to no stored row on all compared columns, all copies kept."""
    cols = columns or [c for c in source.columns if not c.startswith("__vt_")]
    return anti_join(source, target, cols, null_safe=null_safe)


def new_dates(days: DataFrame, date_dimension: DataFrame, day_column: str = "day",
              natural_key: str = "FULL_DATE_ARABIC") -> DataFrame:
    """Days whose ``dd/MM/yyyy`` text is not yet in the date dimension.

    Both sides hold one row per calendar day, so nothing is de-duplicated first.
    """
    keyed = days.withColumn("__vt_text", full_date_arabic(day_column))
    stored = date_dimension.select(F.col(natural_key).alias("__vt_text"))
    return keyed.join(stored, "__vt_text", "left_anti").drop("__vt_text")


def new_dimension_members(periods: DataFrame, target: DataFrame, attributes: list[str],
                          target_attributes: list[str] | None = None,
                          null_safe: bool = True) -> DataFrame:
    """Periods whose attributes the target does not hold at all, whatever their dates."""
    return anti_join(periods, target, attributes, target_attributes, null_safe)


def new_dimension_versions(periods: DataFrame, target: DataFrame, attributes: list[str],
                           start: str = "START_DATE", end: str = "END_DATE",
                           target_attributes: list[str] | None = None,
                           null_safe: bool = True) -> DataFrame:
    """Periods with no stored row equal on attributes and both dates (a grown period is new)."""
    target_attributes = target_attributes or attributes
    return anti_join(periods, target, [*attributes, start, end],
                     [*target_attributes, start, end], null_safe)


def changed_periods(old: DataFrame, new: DataFrame, attributes: list[str],
                    start: str = "START_DATE", end: str = "END_DATE") -> DataFrame:
    """Members present in both whose bounds differ, old and new bounds side by side."""
    o = old.select(*[F.col(a).alias(f"__vt_o_{a}") for a in attributes],
                   F.col(start).alias("old_start"), F.col(end).alias("old_end"))
    joined = new.join(o, reduce(lambda x, y: x & y,
                                [new[a].eqNullSafe(o[f"__vt_o_{a}"]) for a in attributes]), "inner")
    same = F.col(start).eqNullSafe(F.col("old_start")) & F.col(end).eqNullSafe(F.col("old_end"))
    return (joined.filter(~same)
            .select(*attributes, "old_start", "old_end",
                    F.col(start).alias("new_start"), F.col(end).alias("new_end")))
