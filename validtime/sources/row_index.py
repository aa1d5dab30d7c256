"""Row indexes: the hashes of a stored table's rows, kept bucketed so that reloads don't shuffle them.

A reload has to know which source rows a table already holds.  Comparing with
the table itself reads and shuffles all of it on every reload.  The index
holds 16 bytes for each distinct row, bucketed by these bytes in the catalog:
a join with it reads the buckets where they lie and moves only the source's
hashes.

The index is derived data.  Every append of the table has one part of the same
name in the index, and :func:`indexed_rows` first adds the parts that are
missing.  So a stop between a load and its index loses nothing, and a table
loaded without an index gets one on its next reload.  Each stored row is
hashed and shuffled once in its life.

The number of buckets is the session's ``spark.sql.shuffle.partitions`` when
the index is created.  A session with more shuffle partitions than buckets
gets the same rows, but Spark may then shuffle the index after all.

A load of few rows, such as a stream's micro-batch, needs no buckets: its own
hashes are sent to the stored ones, which are read where they lie and never
shuffled.  For these loads the hashes are kept as plain files
(:func:`kept_hashes`), which takes no catalog and few files an append.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from validtime.operators.keys import KEY
from validtime.operators.merge import row_hashes
from validtime.session import delete_own_path, list_dirs, rename, scratch_path
from validtime.sources.store import TableStore


def _add_part(store: TableStore, table: str, append: str, folder: str, buckets: int) -> None:
    """Write the distinct row hashes of one append as a part of the index, all of it or nothing."""
    rows = store.read_append(table, append)
    hashes = row_hashes([c for c in rows.columns if c != KEY])
    # The distinct rows come out of their shuffle placed as the buckets are, so each bucket is one file.
    part = rows.selectExpr(*[f"{value} AS {name}" for name, value in hashes.items()]).distinct()
    name = uuid.uuid4().hex
    entry = f"`{store.database}`.`part_{name}`"
    # Only tables can be written in buckets.  The entry goes again; the files of a table with a path stay.
    part.write.bucketBy(buckets, *hashes).sortBy(*hashes).option("path", f"{folder}/_{name}").saveAsTable(entry, format="parquet")
    store.spark.sql(f"DROP TABLE {entry}")
    rename(store.spark, f"{folder}/_{name}", f"{folder}/{append}")


def indexed_rows(store: TableStore, table: str) -> DataFrame:
    """The hashes of all rows of ``table``, as :func:`row_hashes` names them, from its up-to-date index.

    The store needs a catalog database, because only catalog tables are read in buckets.
    """
    spark, root = store.spark, store.index_path(table)
    # The folder is named after the number of buckets, so that any session can list the index in its catalog.
    buckets = int(next(iter(list_dirs(spark, root)), spark.conf.get("spark.sql.shuffle.partitions")))
    folder, entry = f"{root}/{buckets}", f"`{store.database}`.`{table.upper()}_ROW_INDEX`"
    held = set(list_dirs(spark, folder))
    for append in store.appends(table):
        if append not in held:
            _add_part(store, table, append, folder, buckets)
    if spark.catalog.tableExists(entry):
        spark.catalog.refreshTable(entry)
    else:
        names = list(row_hashes([KEY]))
        spark.sql(f"CREATE TABLE {entry} ({', '.join(f'{name} BIGINT' for name in names)}) USING parquet "
                  f"OPTIONS (recursiveFileLookup 'true') CLUSTERED BY ({', '.join(names)}) INTO {buckets} BUCKETS "
                  f"LOCATION '{folder}'")
    return spark.table(entry)


def kept_hashes(store: TableStore, table: str) -> DataFrame:
    """The hashes of all rows of ``table``, as :func:`row_hashes` names them, from plain files.

    Appends that have no such files yet get them first, without a shuffle.
    """
    spark, folder = store.spark, store.hashes_path(table)
    hashes = row_hashes([c for c in store.read(table).columns if c != KEY])
    held = set(list_dirs(spark, folder))
    for append in store.appends(table):
        if append not in held:
            part = f"{folder}/_{uuid.uuid4().hex}"
            store.read_append(table, append).selectExpr(*[f"{value} AS {name}" for name, value in hashes.items()]).write.parquet(part)
            rename(spark, part, f"{folder}/{append}")
    schema = ", ".join(f"{name} BIGINT" for name in hashes)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def few_rows_not_kept(source: DataFrame, kept: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of a small ``source`` whose ``columns`` have no equal row in ``kept``, all copies, NULLs equal.

    One half of the source's hashes goes to every task that reads ``kept``.
    What it finds there is at most about as much as the source, and goes back to the source's rows.
    """
    hashes = row_hashes(columns)
    first = next(iter(hashes))  # one number finds nearly nothing else, and is quicker to look up than two
    own = source.selectExpr("*", *[f"{value} AS {name}" for name, value in hashes.items()])
    found = kept.join(F.broadcast(own.select(first).distinct()), first, "left_semi").distinct()
    return own.join(F.broadcast(found), list(hashes), "left_anti").drop(*hashes)


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key``, a hash, is in ``wanted``, and a few others that only look like it.

    Each wanted hash marks one of 134 million bits, which go to every task as at most 262,144 rows of eight words.
    So most other rows are dropped where they are read, before an exact join has to shuffle them.  With
    27 million wanted hashes a fifth of the others stay; with far more, all do, and nothing is lost.
    """
    block, word, bit = f"{key} & 262143", f"CAST(shiftright({key}, 18) & 7 AS INT)", f"CAST(shiftright({key}, 21) & 63 AS INT)"
    words = ", ".join(f"bit_or(IF({word} = {i}, shiftleft(1L, {bit}), 0L))" for i in range(8))
    marks = wanted.groupBy(F.expr(block).alias("__vt_block")).agg(F.expr(f"array({words})").alias("__vt_words"))
    return (rows.withColumn("__vt_block", F.expr(block)).join(F.broadcast(marks), "__vt_block")
                .filter(f"shiftright(__vt_words[{word}], {bit}) & 1 = 1").drop("__vt_block", "__vt_words"))


@contextmanager
def rows_not_indexed(source: DataFrame, index: DataFrame, columns: list[str]) -> Iterator[DataFrame]:
    """Yield the rows of ``source`` whose ``columns`` have no equal row in ``index``, all copies, NULLs equal.

    The source's distinct hashes meet the index first, so a row that fills a
    third of the source is one hash there.  The unknown hashes are written
    down; Spark then knows their size and, when they are few, sends them to
    the source rows instead of shuffling those.  When they are many, only the
    rows that are likely among them are shuffled.
    """
    spark, hashes = source.sparkSession, row_hashes(columns)
    own = [f"{value} AS {name}" for name, value in hashes.items()]
    unknown = source.selectExpr(*own).distinct().join(index, list(hashes), "left_anti")
    path = scratch_path(spark, "unknown-rows")
    try:
        unknown.write.parquet(path)
        new = spark.read.schema(unknown.schema).parquet(path)
        likely = likely_among(source.selectExpr("*", *own), new, next(iter(hashes)))
        # The new hashes are distinct, so this adds no copies; a semi join would be planned before the likely rows are found.
        yield likely.join(new, list(hashes)).drop(*hashes)
    finally:
        delete_own_path(spark, path)
