"""CSV export in the warehouse's download format.

The format: UTF-8, a header line, CR LF line ends, commas, a field quoted
only when it holds a comma, a double quote, CR or LF, with inner quotes
doubled; NULL and empty text are both an empty field and text keeps its
leading and trailing spaces.  Times print as ``yyyy-MM-dd HH:mm:ss`` with
``.ffffff`` only when the fraction is not zero.

The export is a distributed write: every task writes its own file.  One
single file is produced only on request (``single_file=True``), since that
funnels the whole table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.functions.shown import shown_text

WRITE_OPTIONS = {
    "header": True,
    "lineSep": "\r\n",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Render time columns as text in the export format; other columns pass through."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            c = shown_text(c, f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV files under ``path``; the header is written even with no rows."""
    out = csv_text_columns(df)
    if single_file:
        out = out.coalesce(1)
    out.write.options(**WRITE_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Parse an export back: every field a string, NULL for an empty field."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema)
            .options(header=True, multiLine=True, quote='"', escape='"', nullValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                     encoding="UTF-8")
            .csv(path))
