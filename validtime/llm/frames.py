"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from validtime.session import scratch_path

#: Rows that a task turns into Python objects at a time.
CHUNK_ROWS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never makes a later step run
    the earlier ones again, and it tells Spark the size of the table, which
    decides whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null gives an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def map_chunks(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """Apply ``function`` to small slices of ``df``'s rows, in Arrow form.

    A slice holds at most ``CHUNK_ROWS`` rows, so a task's Python memory is
    bounded by that many texts and not by the size of its partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                yield function(batch.slice(start, CHUNK_ROWS))

    return df.mapInArrow(run, schema)


def count_below(ordered: Column, value: Column, size: Column) -> Column:
    """How many of the ``size`` numbers of a sorted array lie below ``value`` (binary search)."""
    strides = F.slice(F.lit([1 << power for power in range(29, -1, -1)]),
                      F.lit(30) - F.floor(F.log2(size)).cast("int"), F.lit(30))
    return F.lit(1) + F.aggregate(
        strides, F.lit(-1),
        lambda at, stride: F.when(F.get(ordered, at + stride) < value, at + stride).otherwise(at))
