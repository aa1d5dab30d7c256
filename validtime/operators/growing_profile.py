"""Column profiles that grow with a source's extracts.

Each extract is summarised once: row and NULL counts, the longest text and a
sketch of the distinct values for every column.  The summaries are stored, one
short row per extract and column, and can be merged.  So the profile after a
new extract comes from its own rows and the stored summaries alone, and earlier
extracts are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.operators.merge import anti_join, quoted
from validtime.sources.store import TableStore

#: Buckets of a distinct-value sketch as a power of two; 12 gives a standard error of about 1.6 percent.
SKETCH_BITS = 12


def _sketched(column: Column, dtype: T.DataType) -> Column:
    """A value in a form that sketches take, equal exactly when the values are."""
    if isinstance(dtype, (T.StringType, T.BinaryType, T.LongType)):
        return column
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return column.cast("bigint")
    return column.cast("string")


def summarise_extracts(rows: DataFrame, extract: str) -> DataFrame:
    """``(extract, position, column_name, row_count, null_count, max_length, distinct_values)`` of the extracts in ``rows``.

    ``distinct_values`` is a mergeable sketch; ``max_length`` is NULL for
    columns other than text.  One pass over the rows, aggregated on every task
    before anything moves.
    """
    summaries = []
    for i, field in enumerate(rows.schema.fields):
        value = F.col(quoted(field.name))
        length = F.max(F.length(value)) if isinstance(field.dataType, T.StringType) else F.max(F.lit(None).cast("int"))
        summaries.append(F.struct(
            F.lit(i + 1).cast("int").alias("position"), F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"), length.alias("max_length"),
            F.hll_sketch_agg(_sketched(value, field.dataType), F.lit(SKETCH_BITS)).alias("distinct_values")))
    return (rows.groupBy(F.col(quoted(extract)).alias("extract")).agg(F.array(*summaries).alias("all"))
                .select("extract", F.inline("all")))


def record_extracts(rows: DataFrame, extract: str, store: TableStore, table: str) -> None:
    """Store the summaries of the extracts in ``rows`` that ``table`` does not have yet; stored ones stay as they are."""
    stored = store.read_or_none(table)
    if stored is not None:
        rows = anti_join(rows, stored.select("extract"), [extract], ["extract"])
    store.append(summarise_extracts(rows, extract), table)


def profiles_by_extract(summaries: DataFrame) -> DataFrame:
    """The profile of all rows up to each extract: ``(extract, position, column_name, row_count, null_count, max_length, approx_distinct)``.

    The running merge of each column's summaries is ordered by extract, so
    it handles one short row per extract.
    """
    so_far = Window.partitionBy("position").orderBy("extract")
    merged = F.hll_union_agg("distinct_values").over(so_far)
    return summaries.select(
        "extract", "position", "column_name", F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("null_count").over(so_far).alias("null_count"), F.max("max_length").over(so_far).alias("max_length"),
        F.hll_sketch_estimate(merged).alias("approx_distinct"))
