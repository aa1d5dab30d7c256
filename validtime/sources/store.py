"""Warehouse stores: a folder of Parquet tables, one sub-folder per table.

A store plays the role of the target schema.  Table names are upper case and
probed case-insensitively.  Loads only ever append to them: an append
first checks that the new rows have the stored table's column names and
types, and writes nothing when they differ.  Each append is one Spark write
job into a hidden folder, which is then renamed: readers see all of an append
or nothing of it, also after a stop.  (Object stores rename file by file and
don't give that promise; keep stores on a file system.)  The one exception to
appending is :meth:`TableStore.replace`, for repairs.

A store may name a catalog database.  Its tables can then be queried there by
name; the catalog points at the store's folders, so appends stay all or
nothing.  Facts of such a store also get a row index on their first reload.  Other sessions that already read a table see later appends after
``REFRESH TABLE``.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.operators.keys import KEY, first_free_key
from validtime.operators.mapping import column_label
from validtime.session import (
    keep_observed_metrics, list_dirs, list_names, path_exists, rename, write_marker,
)

META_DIR = "_meta"
INDEX_DIR = "_row_index"
HASHES_DIR = "_row_hashes"
_APPEND = "append-"


class SchemaMismatch(ValueError):
    """New rows do not have the stored table's columns and types."""


class TableStore:
    """A warehouse target: Parquet tables under one root folder, also listed in ``database`` if given."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        self._next_keys: dict[str, int] = {}
        self._schemas: dict[str, T.StructType] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table.upper()}"

    def exists(self, table: str) -> bool:
        """Whether the table has an append; tables are never dropped, so one once seen stays."""
        return table.upper() in self._schemas or bool(self.appends(table))

    def read(self, table: str) -> DataFrame:
        """The rows of all appends.  The schema is read from the files once and then remembered."""
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if table.upper() in self._schemas:
            return reader.schema(self._schemas[table.upper()]).parquet(self.path(table))
        found = reader.parquet(self.path(table))
        self._schemas[table.upper()] = found.schema
        return found

    def appends(self, table: str) -> list[str]:
        """The names of the appends that make up ``table``, oldest first."""
        return [name for name in list_dirs(self.spark, self.path(table)) if name.startswith(_APPEND)]

    def read_append(self, table: str, append: str) -> DataFrame:
        """The rows of one append."""
        return self.spark.read.schema(self.read(table).schema).parquet(f"{self.path(table)}/{append}")

    def index_path(self, table: str) -> str:
        """The folder of the table's row index (see :mod:`validtime.sources.row_index`)."""
        return f"{self.root}/{INDEX_DIR}/{table.upper()}"

    def hashes_path(self, table: str) -> str:
        """The folder of the table's row hashes (see :func:`validtime.sources.row_index.kept_hashes`)."""
        return f"{self.root}/{HASHES_DIR}/{table.upper()}"

    def read_or_none(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None

    def tables(self) -> list[str]:
        return [t for t in list_dirs(self.spark, self.root)
                if not t.startswith(("_", ".")) and self.exists(t)]

    def check_schema(self, df: DataFrame, table: str) -> None:
        """Raise :class:`SchemaMismatch` when ``df`` cannot be appended to ``table``."""
        if not self.exists(table):
            return
        schema = self._schemas.get(table.upper()) or self.read(table).schema
        stored = [(f.name.upper(), column_label(f)) for f in schema.fields]
        new = [(f.name.upper(), column_label(f)) for f in df.schema.fields]
        if stored != new:
            raise SchemaMismatch(f"rows for {table.upper()} have columns {new}, "
                                 f"but the stored table has {stored}")

    def append(self, df: DataFrame, table: str) -> None:
        """Create ``table`` on the first append, then only ever add rows."""
        self.check_schema(df, table)
        self._next_keys.pop(table.upper(), None)
        name = uuid.uuid4().hex
        df.write.parquet(f"{self.path(table)}/_{name}")
        rename(self.spark, f"{self.path(table)}/_{name}", f"{self.path(table)}/{_APPEND}{time.time_ns():020d}-{name}")
        if self.database:
            self._list_in_catalog(table)

    def replace(self, df: DataFrame, table: str) -> str:
        """Put ``df``, which may read the stored table, in its place; return the folder that keeps the old rows.

        The new rows are written in full before two renames swap the folders,
        so readers never see a mix.  After a stop between the two, the table is
        absent and both folders are still there.  Frames read before must be
        read again.
        """
        self.check_schema(df, table)
        stamp = f"{table.upper()}-{time.time_ns():020d}-{uuid.uuid4().hex}"
        new, old = f"{self.root}/_new-{stamp}", f"{self.root}/_old-{stamp}"
        df.write.parquet(f"{new}/{_APPEND}{stamp}")
        for kind, path in (("index", self.index_path(table)), ("hashes", self.hashes_path(table))):
            if path_exists(self.spark, path):  # it describes the old rows
                rename(self.spark, path, f"{self.root}/_old-{kind}-{stamp}")
        rename(self.spark, self.path(table), old)
        rename(self.spark, new, self.path(table))
        self._next_keys.pop(table.upper(), None)
        if self.database:
            self._list_in_catalog(table)
        return old

    def _list_in_catalog(self, table: str) -> None:
        """Create the catalog entry of a table, or make its new files known to this session."""
        name = f"`{self.database}`.`{table.upper()}`"
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.catalog.createTable(name, self.path(table), "parquet", self.read(table).schema,
                                           recursiveFileLookup="true")

    def first_free_key(self, table: str, key: str = KEY) -> Column:
        """The next key of ``table``: remembered from this store's own last append, else read.

        Reading is a scalar subquery over the stored keys, evaluated inside
        the job that writes the new rows.  Remembering assumes this store
        object is the table's only writer, as every load here does.
        """
        t = table.upper()
        if t in self._next_keys:
            return F.lit(self._next_keys[t]).cast("bigint")
        return first_free_key(self.read_or_none(t), key)

    def append_keyed(self, df: DataFrame, table: str, key: str = KEY) -> None:
        """Append keyed rows and remember the table's next key, observed during the write."""
        t = table.upper()
        seen = Observation()
        observed = df.observe(seen, F.max(key).alias("top"), F.count(F.lit(1)).alias("rows"))
        known = self._next_keys.pop(t, None)
        with keep_observed_metrics(self.spark):
            self.append(observed, t)
        try:
            metrics = seen.get
        except Exception:
            return
        if metrics.get("top") is not None:
            self._next_keys[t] = int(metrics["top"]) + 1
        elif metrics.get("rows") == 0 and known is not None:
            self._next_keys[t] = known

    def row_counts(self) -> DataFrame:
        """One row per table with its row count; counted by Spark, table by table."""
        parts = [self.read(t).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "row_count")
                 for t in self.tables()]
        if not parts:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # Load bookkeeping: which batches of which table are loaded, so a
    # replay or a stream can resume after a stop without repeating work.
    # Each loaded batch is one empty marker file named after the batch.
    def _log_path(self, table: str) -> str:
        return f"{self.root}/{META_DIR}/loaded/{table.upper()}"

    @staticmethod
    def _marker(batch: str) -> str:
        return quote(str(batch), safe="")

    def loaded_batches(self, table: str) -> set[str]:
        return {unquote(n) for n in list_names(self.spark, self._log_path(table))}

    def is_loaded(self, table: str, batch: str) -> bool:
        return path_exists(self.spark, f"{self._log_path(table)}/{self._marker(batch)}")

    def mark_loaded(self, table: str, batch: str) -> None:
        write_marker(self.spark, f"{self._log_path(table)}/{self._marker(batch)}")


def append_rows(df: DataFrame, store: TableStore, table: str) -> None:
    """Append ``df`` to ``table`` in ``store``, creating it when absent (schema checked first)."""
    store.append(df, table)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a Parquet source or warehouse table, in declared order."""
    return spark.read.parquet(path)
