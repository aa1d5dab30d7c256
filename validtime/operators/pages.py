"""Pages of a table that is kept in sorted order, so that a deep page costs no more than the first.

Without an index, the rows of page 100,000 are only known once all rows before
them have been found.  Here the table is sorted and stored once, in ranges of
about equal size, with the number of rows in each range beside it.  From these
few numbers follows which range holds a page and at which position it begins,
and Parquet's statistics let the scan skip everything else.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from validtime.operators.browse import sort_order
from validtime.operators.keys import POSITION_BITS, ROW_ID, range_and_position, stage_sorted


@dataclass(frozen=True)
class SortedTable:
    """Stored rows in sorted order; ``ranges`` lists each range's number and its count of rows."""

    rows: DataFrame
    ranges: tuple[tuple[int, int], ...]

    @property
    def row_count(self) -> int:
        return sum(count for _, count in self.ranges)

    def spans(self, first: int, count: int) -> list[tuple[int, int]]:
        """Row ids, from and up to, that hold ``count`` rows from position ``first`` on."""
        spans, before = [], 0
        for number, size in self.ranges:
            begin, end = max(first - before, 0), min(first + count - before, size)
            if begin < end:
                spans.append(((number << POSITION_BITS) + begin, (number << POSITION_BITS) + end))
            before += size
        return spans

    def page(self, page: int = 0, size: int = 10, row_column: str = "row_in_page") -> DataFrame:
        """The rows of one page, numbered from 1; a page behind the last row is empty."""
        spans = self.spans(page * size, size)
        inside = [(F.col(ROW_ID) >= begin) & (F.col(ROW_ID) < end) for begin, end in spans]
        found = self.rows.filter(reduce(or_, inside, F.lit(False)))
        number = F.row_number().over(Window.orderBy(ROW_ID)).cast("int")
        return found.select(number.alias(row_column), *[c for c in self.rows.columns if c != ROW_ID])


def sorted_table(df: DataFrame, by=None) -> SortedTable:
    """Sort ``df`` once for any number of pages; ``by`` is as for ``sort_rows``.

    The sorted copy stays under the shared checkpoint folder.  The counts are
    one row for each range of the sort, whatever the size of the table.
    """
    staged, _, _ = stage_sorted(df, sort_order(df, by))
    number, _ = range_and_position(staged)
    counts = staged.groupBy(number.alias("range")).count().orderBy("range").collect()
    return SortedTable(staged, tuple((row["range"], row["count"]) for row in counts))
