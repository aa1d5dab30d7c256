"""Search, sort and page a table, as a browse grid shows it.

* Search keeps rows in which every term occurs, ignoring case, in at least
  one string column; terms split on white space and a double-quoted phrase
  is one term.  It is a filter of built-in expressions, so it runs inside
  the scan's generated code.
* Sorting numbers the whole table with dense positions (see ``keys``).
* A page is a top-k: ``orderBy().offset().limit()`` plans as
  ``TakeOrderedAndProject``, so each task keeps only its best
  ``offset + size`` rows and the table is never fully sorted.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.functions.shown import shown_text
from validtime.operators.keys import assign_surrogate_keys
from validtime.operators.mapping import resolve_column
from validtime.operators.merge import quoted


def search_terms(text: str | None) -> list[str]:
    """Split search text into terms; a double-quoted phrase is one term."""
    parts = re.findall(r'"([^"]*)"|(\S+)', text or "")
    return [term.lower() for phrase, word in parts if (term := phrase or word)]


def search_condition(df: DataFrame, text: str | None, columns: list[str] | None = None) -> Column | None:
    """Every term occurs, ignoring case, in some string column; None when there is no term."""
    terms = search_terms(text)
    if not terms:
        return None
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return F.lit(False)
    lowered = [F.lower(F.col(c)) for c in cols]
    per_term = [reduce(lambda a, b: a | b, [F.coalesce(l.contains(t), F.lit(False)) for l in lowered])
                for t in terms]
    return reduce(lambda a, b: a & b, per_term)


def search_all_columns(df: DataFrame, text: str | None) -> DataFrame:
    """Rows in which every term occurs, ignoring case, in the shown text of some column of any type.

    Numbers are searched as plain decimals and times as ``yyyy-MM-dd
    HH:mm:ss`` (see ``shown_text``).  NULLs match nothing, and an empty search
    keeps every row.  Each column's text is made once for all terms.
    """
    terms = search_terms(text)
    if not terms:
        return df
    texts = F.array(*[F.lower(shown_text(F.col(quoted(f.name)), f.dataType)) for f in df.schema.fields])
    everywhere = F.transform(F.array(texts), lambda shown: F.forall(
        F.lit(terms), lambda term: F.exists(shown, lambda one: F.coalesce(one.contains(term), F.lit(False)))))
    return df.filter(F.get(everywhere, F.lit(0)))


def search_rows(df: DataFrame, text: str | None, columns: list[str] | None = None) -> DataFrame:
    """Rows matching every search term; an empty search keeps every row."""
    cond = search_condition(df, text, columns)
    return df if cond is None else df.filter(cond)


def sort_order(df: DataFrame, by=None) -> list[Column]:
    """Sort expressions: the chosen ``(column, ascending)`` pairs, then the rest ascending.

    Ascending puts NULLs first and descending puts them last.  Without a
    choice the table sorts by its first column ascending.
    """
    by = list(by or [(df.columns[0], True)])
    chosen, used = [], set()
    for item in by:
        name, asc = (item, True) if isinstance(item, str) else item
        name = resolve_column(df, name)
        used.add(name)
        chosen.append(F.col(name).asc_nulls_first() if asc else F.col(name).desc_nulls_last())
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in used]
    return chosen + rest


def sort_rows(df: DataFrame, by=None, position: str = "sort_position") -> DataFrame:
    """The whole table in sorted order, numbered 1..n."""
    return assign_surrogate_keys(df, sort_order(df, by), 1, position)


def page_rows(df: DataFrame, page: int = 0, size: int = 10, by=None, search: str | None = None,
              row_column: str = "row_in_page", count_column: str = "matching_rows") -> DataFrame:
    """One page of the searched, sorted table and the number of matching rows.

    The count is one aggregation job; the page is a top-k of ``(page + 1) *
    size`` rows, numbered by a window over at most ``size`` rows.
    """
    matches = search_rows(df, search)
    order = sort_order(df, by)
    total = matches.count()
    top = matches.orderBy(*order).offset(page * size).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(row_column),
                      *df.columns, F.lit(total).cast("bigint").alias(count_column))
