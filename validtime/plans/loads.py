"""Warehouse loads: facts, valid-time dimensions and the shared date dimension.

Each load is a DataFrame plan that yields the rows to add, followed by one
append to the store:

* fact, first load: map -> stage sorted -> date days -> keys -> write;
* fact, reload: map -> anti join with the stored fact -> stage -> days -> keys -> append
  (in a store with a catalog database, the join reads the fact's row index in its place,
  and a load of few rows looks them up among the fact's row hashes);
* dimension, first load: map -> periods -> stage -> keys -> write;
* dimension, reload: map -> periods -> anti join on attributes and both
  dates -> stage -> keys -> append (a grown period is a new version; old
  versions stay, so versions may overlap);
* date dimension: distinct days -> anti join on the ``dd/MM/yyyy`` text ->
  keys in day order -> attributes -> append.

Mapping converts before grouping and matching, so a rounded value groups and
matches by its stored form.  The converted rows are validated while they are
staged under the shared checkpoint folder, before anything reaches the
store: a value that does not fit fails the load and the store is unchanged.
A fact's new days are appended to ``DATE_DIMENSION`` before the fact rows,
so no reader sees a fact day missing from the dimension; a load that stops
between the two writes can simply be run again.

A reload recomputes from the rows it is given.  Dimension periods in
particular must be recomputed from the whole source: given only the newest
rows, a reload would produce different, shorter periods.
"""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.operators.calendar import date_dimension_rows, distinct_dates, repaired_date_dimension
from validtime.operators.keys import (
    KEY, TIEBREAK, assign_surrogate_keys, first_free_key, keyed_rows, keys_from_staged, staged_rows, with_tiebreaker,
)
from validtime.operators.mapping import (
    DATE_TYPES, TIME_SPARK_TYPES, ColumnMap, ColumnSpec, apply_column_mapping, column_label,
    convert_column, resolve_column, target_type,
)
from validtime.operators.merge import anti_join, new_dates
from validtime.operators.periods import valid_time_periods
from validtime.sources.row_index import few_rows_not_kept, indexed_rows, kept_hashes, rows_not_indexed
from validtime.sources.store import SchemaMismatch, TableStore

DATE_DIMENSION = "DATE_DIMENSION"
START, END = "START_DATE", "END_DATE"


@dataclass(frozen=True)
class LoadResult:
    table: str
    mode: str
    rows_added: int


def identity_specs(df: DataFrame, columns: list[str] | None = None) -> list[ColumnSpec]:
    """A map that keeps the chosen columns (default: all) with their names and types."""
    return [ColumnSpec(c) for c in (columns or df.columns)]


def source_date_columns(source: DataFrame, specs) -> list[str]:
    """Chosen columns whose *source* type is a date or time: they feed the date dimension."""
    return [s.source for s in specs
            if isinstance(source.schema[resolve_column(source, s.source)].dataType, TIME_SPARK_TYPES)]


def split_dimension_specs(source: DataFrame, specs) -> tuple[list[ColumnSpec], ColumnSpec]:
    """The attribute specs and the one period spec (target type DATE) of a dimension map.

    The date column may be anywhere in the map.  A map with no date, several
    dates or no attribute is rejected before anything is written.
    """
    dates = [s for s in specs if s.type_upper in DATE_TYPES or s.type_upper is None and isinstance(
        target_type(s, source.schema[resolve_column(source, s.source)].dataType)[0], TIME_SPARK_TYPES)]
    attrs = [s for s in specs if s not in dates]
    if len(dates) != 1:
        raise ValueError(f"a dimension map needs exactly one date column, found {len(dates)}")
    if not attrs:
        raise ValueError("a dimension map needs at least one attribute column")
    return attrs, dates[0]


def drift(stored: T.StructType, requested: T.StructType, skip=(KEY,)) -> list[tuple[str, str | None, str | None]]:
    """Columns whose type differs between a stored and a requested schema, names ignoring case."""
    s = {f.name.upper(): column_label(f) for f in stored.fields if f.name.upper() not in skip}
    r = {f.name.upper(): column_label(f) for f in requested.fields if f.name.upper() not in skip}
    names = list(s) + [n for n in r if n not in s]
    return [(n, s.get(n), r.get(n)) for n in names if s.get(n) != r.get(n)]


def check_reload(store: TableStore, table: str, requested: T.StructType) -> DataFrame:
    """The stored table, after checking that the requested schema matches it (else nothing is written)."""
    stored = store.read(table)
    diff = drift(stored.schema, requested)
    if diff:
        raise SchemaMismatch(f"the map differs from stored table {table}: {diff}")
    held, wanted = ([f.name.upper() for f in schema if f.name.upper() != KEY] for schema in (stored.schema, requested))
    if held != wanted:
        raise SchemaMismatch(f"the map has the columns of stored table {table} in another order: {wanted}")
    return stored


def extend_date_dimension(store: TableStore, days: DataFrame, table: str = DATE_DIMENSION,
                          day: str = "day") -> None:
    """Append the days whose ``dd/MM/yyyy`` text the date dimension lacks; keys continue.

    One write job: the new days are found by an anti join, numbered in one
    task (a date dimension is bounded by the calendar) and keyed after the
    stored maximum, read by a scalar subquery in the same job.
    """
    existing = store.read_or_none(table)
    new = days if existing is None else new_dates(days, existing, day)
    store.append_keyed(date_dimension_rows(new.select(day), store.first_free_key(table), day), table)


def load_fact(source: DataFrame, store: TableStore, table: str, specs=None,
              null_safe: bool = True, few: bool = False) -> LoadResult:
    """First load of a fact when ``table`` is absent, otherwise a reload.

    First load: every source row, repeats included, keyed 1..n in ascending
    order of the mapped columns (NULLs first).  Reload: the mapped rows that
    equal no stored row (all copies of each), keyed from the stored maximum
    + 1; stored rows never change and a repeated reload adds nothing.

    The new rows are converted, sorted and staged once.  Staging evaluates
    every converted value, so one that does not fit fails the load before
    anything is stored.  The rows' days then go to ``DATE_DIMENSION``, and
    last the keyed rows to the fact.  (The days of rows that a reload finds
    stored came with those rows.)

    ``few`` says that the hashes of ``source`` fit into every task's memory.
    They are then looked up among the stored ones, and the stored rows are
    neither read nor shuffled; the rows added are the same.
    """
    table = table.upper()
    specs = list(specs or identity_specs(source))
    src = with_tiebreaker(source)
    cols = [s.target for s in specs]
    days = {f"__vt_day{i}": F.to_date(F.col(resolve_column(src, c)))
            for i, c in enumerate(source_date_columns(source, specs))}
    rows = src.select(*[convert_column(src, s) for s in specs], *[c.alias(name) for name, c in days.items()], TIEBREAK)
    mode, unseen = "first", nullcontext(rows)
    if store.exists(table):
        mode, stored = "reload", check_reload(store, table, rows.drop(*days, TIEBREAK).schema)
        if few and null_safe:
            unseen = nullcontext(few_rows_not_kept(rows, kept_hashes(store, table), cols))
        elif store.database and null_safe:
            unseen = rows_not_indexed(rows, indexed_rows(store, table), cols)
        else:
            unseen = nullcontext(anti_join(rows, stored, cols, null_safe=null_safe))
    with unseen as new, staged_rows(new, cols) as (staged, n):
        if mode == "first" or n:
            if days:
                extend_date_dimension(store, distinct_dates(staged, list(days)))
            store.append_keyed(keys_from_staged(staged.drop(*days), store.first_free_key(table)), table)
    return LoadResult(table, mode, n)


def dimension_periods(source: DataFrame, specs) -> tuple[DataFrame, list[str]]:
    """Mapped source collapsed into periods: attributes in map order, START_DATE, END_DATE."""
    attrs, period = split_dimension_specs(source, specs)
    mapped = apply_column_mapping(source, [*attrs, period])
    names = [a.target for a in attrs]
    return valid_time_periods(mapped, names, period.target, START, END), names


def dimension_schema(periods: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(KEY, T.LongType()), *periods.schema.fields])


def load_dimension(source: DataFrame, store: TableStore, table: str, specs,
                   null_safe: bool = True) -> LoadResult:
    """First load of a valid-time dimension when absent, otherwise a reload.

    First load: one period per attribute combination, keyed in attribute
    order.  Reload: periods recomputed over ``source`` (which must be the
    whole source) that equal no stored row on attributes and both dates,
    keyed from the stored maximum + 1 in order of attributes and dates.
    """
    table = table.upper()
    periods, attrs = dimension_periods(source, specs)
    stored = None
    if store.exists(table):
        stored = check_reload(store, table, dimension_schema(periods))
        rows = anti_join(periods, stored, [*attrs, START, END], null_safe=null_safe)
        order, mode = [*attrs, START, END], "reload"
    else:
        rows, order, mode = periods, attrs, "first"
    with keyed_rows(rows, order, store.first_free_key(table)) as (keyed, n):
        if mode == "first" or n:
            store.append_keyed(keyed, table)
    return LoadResult(table, mode, n)


def load_date_dimension(source: DataFrame, store: TableStore, date_columns: list[str],
                        table: str = DATE_DIMENSION) -> str:
    """Create or extend the date dimension from the days of ``date_columns``."""
    mode = "reload" if store.exists(table) else "first"
    extend_date_dimension(store, distinct_dates(source, date_columns), table)
    return mode


def repair_date_dimension(store: TableStore, table: str = DATE_DIMENSION) -> str:
    """Replace a stored date dimension that repeats days by one with a correct row per day.

    Only the stored table is read.  Returns the folder that keeps the old rows.
    """
    return store.replace(repaired_date_dimension(store.read(table)), table)


def load_table(source: DataFrame, store: TableStore, column_map: ColumnMap,
               null_safe: bool = True) -> LoadResult:
    """Entry point: probe the map's own target table, then run its first load or reload."""
    if column_map.kind == "fact":
        return load_fact(source, store, column_map.target_table, column_map.specs, null_safe)
    return load_dimension(source, store, column_map.target_table, column_map.specs, null_safe)


# Transform forms of the loads: each returns the keyed rows a load would
# append, without touching a store, so a caller can write them anywhere
# (a catalog table, JDBC) or inspect them.  ``target`` is the stored table.

def load_fact_initial(source: DataFrame, specs=None) -> DataFrame:
    """Every mapped source row, repeats kept, keyed 1..n in column order."""
    specs = list(specs or identity_specs(source))
    src = with_tiebreaker(source)
    mapped = src.select(*[convert_column(src, s) for s in specs], TIEBREAK)
    return assign_surrogate_keys(mapped, [s.target for s in specs])


def load_fact_incremental(source: DataFrame, target: DataFrame, specs=None, null_safe: bool = True) -> DataFrame:
    """Mapped source rows equal to no stored row, all copies, keyed after the stored maximum."""
    specs = list(specs or identity_specs(source))
    src = with_tiebreaker(source)
    mapped = src.select(*[convert_column(src, s) for s in specs], TIEBREAK)
    cols = [s.target for s in specs]
    return assign_surrogate_keys(anti_join(mapped, target, cols, null_safe=null_safe), cols,
                                 first_free_key(target))


def load_date_dimension_initial(source: DataFrame, date_columns: list[str]) -> DataFrame:
    """Date dimension rows for the days of ``date_columns``, keyed 1..n in day order."""
    return date_dimension_rows(distinct_dates(source, date_columns))


def load_date_dimension_incremental(source: DataFrame, target: DataFrame, date_columns: list[str]) -> DataFrame:
    """Rows for the days the stored date dimension lacks, keyed after its maximum."""
    return date_dimension_rows(new_dates(distinct_dates(source, date_columns), target), first_free_key(target))


def load_dimension_initial(source: DataFrame, specs) -> DataFrame:
    """One keyed period per attribute combination."""
    periods, attrs = dimension_periods(source, specs)
    return assign_surrogate_keys(periods, attrs)


def load_dimension_incremental(source: DataFrame, target: DataFrame, specs, null_safe: bool = True) -> DataFrame:
    """Recomputed periods equal to no stored version, keyed after the stored maximum.

    ``source`` must be the whole source: periods recomputed from only the
    newest rows would be shorter than the true ones.
    """
    periods, attrs = dimension_periods(source, specs)
    rows = anti_join(periods, target, [*attrs, START, END], null_safe=null_safe)
    return assign_surrogate_keys(rows, [*attrs, START, END], first_free_key(target))
