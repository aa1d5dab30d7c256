"""Helpers shared by the named warehouse jobs.

A job reads the logistics extracts (and the TPC-H style tables) from a
folder of Parquet files, one file per table, and, when it loads a
warehouse, writes a new store under the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from validtime.operators.mapping import ColumnMap, read_column_map
from validtime.session import scratch_path
from validtime.sources.store import TableStore

# Scenario cut-offs.  The earlier loads of a reload scenario see the source as
# it stood before this extract time (logistics tables), order date (orders) or
# ship date (line items).
EARLIER_EXTRACTS_BEFORE = "2021-01-01 00:00:00"
EARLY_ORDERS_BEFORE = "2000-01-01 00:00:00"
EARLY_SHIPMENTS_BEFORE = "2001-01-01 00:00:00"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def column_map(spark: SparkSession, data_dir: str, name: str) -> ColumnMap:
    """A named map from the folder's ``column_maps`` table."""
    return read_column_map(read_table(spark, data_dir, "column_maps"), name)


def map_source(spark: SparkSession, data_dir: str, cmap: ColumnMap) -> DataFrame:
    """The source table a map reads."""
    return read_table(spark, data_dir, cmap.source_table)


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """An empty warehouse store under the shared checkpoint folder."""
    return TableStore(spark, scratch_path(spark, f"store-{purpose}"))


def new_catalog_store(spark: SparkSession) -> TableStore:
    """An empty store whose tables are listed in a new catalog database."""
    database = f"warehouse_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, 'database')}'")
    return TableStore(spark, scratch_path(spark, "store-catalog"), database)


def before(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` lies before ``cutoff`` (the source as it stood then)."""
    return df.filter(df[column] < cutoff)
