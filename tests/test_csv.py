"""CSV export: the download format, byte for byte, and a parse-back round trip."""

from __future__ import annotations

import glob
import os

from validtime.session import scratch_path
from validtime.sources.csv import export_csv, read_csv_export

from warehouse_rows import ts


def written_bytes(path: str) -> bytes:
    files = sorted(glob.glob(os.path.join(path.removeprefix("file:"), "*.csv")))
    return b"".join(open(f, "rb").read() for f in files)


def test_format_byte_for_byte(spark):
    df = spark.createDataFrame([("MAY      ", 'q"x,y', None, "", ts("2024-01-02 03:04:05"))],
                               "a string, b string, c string, d string, e timestamp_ntz")
    path = scratch_path(spark, "csv")
    export_csv(df, path, single_file=True)
    assert written_bytes(path) == b'a,b,c,d,e\r\nMAY      ,"q""x,y",,,2024-01-02 03:04:05\r\n'


def test_fractions_of_a_second_only_when_present(spark):
    df = spark.createDataFrame([(ts("2024-01-02 03:04:05.250000"),)], "e timestamp_ntz")
    path = scratch_path(spark, "csv")
    export_csv(df, path, single_file=True)
    assert written_bytes(path) == b"e\r\n2024-01-02 03:04:05.250000\r\n"


def test_an_empty_table_writes_the_header(spark):
    df = spark.createDataFrame([], "a string, b int")
    path = scratch_path(spark, "csv")
    export_csv(df, path, single_file=True)
    assert written_bytes(path) == b"a,b\r\n"


def test_round_trip_keeps_text(spark):
    # Made-up delivery notes with commas, quotes, line breaks and spaces.
    notes = ["plain", "a, b", 'say "hi"', "two\r\nlines", "  padded  ", "Zürich", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(notes)], "id int, note string")
    path = scratch_path(spark, "csv")
    export_csv(df.repartition(3), path)
    back = {int(r["id"]): r["note"] for r in read_csv_export(spark, path, ["id", "note"]).collect()}
    assert back == dict(enumerate(notes))
