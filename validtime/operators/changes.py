"""What changed between a stored fact and its source: added, edited, vanished and recounted rows.

Reloads only append, so they never say that a stored row was edited or has left
the source.  This report compares the two as bags: each distinct row with its
number of copies on either side.

Both sides are counted in one aggregation over their union, so a row with very
many copies shrinks to one on every task before it moves, and no join is needed
to put equal rows side by side.  A second small aggregation tells which ids
occur on which side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from validtime.operators.mapping import resolve_column
from validtime.operators.merge import join_keys, quoted


def source_changes(stored: DataFrame, source: DataFrame, id_column: str) -> DataFrame:
    """Distinct rows that ``stored`` and ``source`` hold in different numbers.

    Columns: those of ``source`` (``stored`` has the same, in any order, and may
    have more), ``STORED_COPIES``, ``SOURCE_COPIES`` and ``CHANGE``:

    * ``added``: no stored row has the row's id;
    * ``vanished``: no source row has it;
    * ``recounted``: both sides hold the row, in different numbers;
    * ``edited``: the id is on both sides, the row on one only.

    NULL equals NULL, in ids too; text is compared exactly.  Rows with no stored
    copy are those that a reload would append.
    """
    columns = [quoted(c) for c in source.columns]
    sides = (stored.select(*[F.col(quoted(resolve_column(stored, c))).alias(c) for c in source.columns],
                           F.lit(1).alias("__vt_stored"), F.lit(0).alias("__vt_source"))
             .unionByName(source.select("*", F.lit(0).alias("__vt_stored"), F.lit(1).alias("__vt_source"))))
    counts = sides.groupBy(*columns).agg(F.sum("__vt_stored").alias("STORED_COPIES"), F.sum("__vt_source").alias("SOURCE_COPIES"))
    keys = join_keys(source, [id_column])
    counts = counts.select("*", *[F.expr(value).alias(name) for name, value in keys.items()])
    # Grouped as one value, the ids are shuffled again for the join, which lets Spark split a hot id.
    ids = (sides.select(F.struct(*[F.expr(value).alias(name) for name, value in keys.items()]).alias("key"), "__vt_stored", "__vt_source")
                .groupBy("key").agg(F.max("__vt_stored").alias("__vt_stored"), F.max("__vt_source").alias("__vt_source"))
                .select("key.*", "__vt_stored", "__vt_source"))
    change = (F.when(F.col("__vt_stored") == 0, "added").when(F.col("__vt_source") == 0, "vanished")
               .when((F.col("STORED_COPIES") > 0) & (F.col("SOURCE_COPIES") > 0), "recounted").otherwise("edited"))
    return (counts.filter("STORED_COPIES <> SOURCE_COPIES").join(ids, list(keys))
                  .select(*columns, "STORED_COPIES", "SOURCE_COPIES", change.alias("CHANGE")))
