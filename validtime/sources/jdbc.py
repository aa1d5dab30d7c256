"""Relational sources and sinks over JDBC.

Extraction reads a whole table through Spark's JDBC reader.  Given a numeric
id column and its bounds, the read is split into ``num_partitions`` ranges
that executors fetch in parallel; Spark's range predicates are half-open, so
no row is lost or read twice at a border.  Times are read as timestamps
without zone.  Loading appends to a warehouse table, creating it with the
column types a map declares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.operators.mapping import SIZE_KEY


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, num_partitions: int | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
    """Read every row of ``table``; optionally in parallel ranges of ``partition_column``.

    When a partition column is given without bounds, its least and greatest
    values are read first with one small aggregate query.
    """
    options = {"url": url, "dbtable": table, "preferTimestampNTZ": "true", **(properties or {})}
    reader = spark.read.format("jdbc").options(**options)
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        bounds = (spark.read.format("jdbc").options(**{**options, "dbtable":
                  f"(SELECT MIN({partition_column}) AS LO, MAX({partition_column}) AS HI "
                  f"FROM {table}) B"}).load().first())
        lower_bound, upper_bound = bounds[0], bounds[1]
        if lower_bound is None:
            return reader.load()
    return (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", int(lower_bound))
                  .option("upperBound", int(upper_bound) + 1)
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
                  .load())


def jdbc_column_types(df: DataFrame, text_type: str = "VARCHAR") -> str:
    """``createTableColumnTypes`` for the sized columns of a mapped table."""
    decl = []
    for f in df.schema.fields:
        size = f.metadata.get(SIZE_KEY) if f.metadata else None
        if isinstance(f.dataType, T.StringType) and size is not None:
            decl.append(f"{f.name} {text_type}({size})")
        elif isinstance(f.dataType, T.DecimalType):
            decl.append(f"{f.name} DECIMAL({f.dataType.precision},{f.dataType.scale})")
    return ", ".join(decl)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to ``table``, creating it with the map's declared types when absent."""
    writer = df.write.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    types = jdbc_column_types(df)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.mode("append").save()

