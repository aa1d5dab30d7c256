"""WARC archives of web pages, with an index of every capture in order.

Pages are written as WARC records.  Of pages with the same payload one is
stored whole, the others are revisit records that refer to it.  Reading an
archive back gives a run of index entries, sorted by url key and time.  The
runs are stored, dealt over ranges of the key, and each range merges its
slices of all runs with a loser tree, which gives the capture history of every
url in one global order.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from validtime.llm.frames import stage
from validtime.session import keep_observed_metrics, scratch_path

#: Payload bytes in an archive file, on average over all of them.
FILE_BYTES = 64 << 20
#: Captures in a range of the merged index, about; one task holds the entries of one range.
RANGE_CAPTURES = 100_000
_HEX_32, _BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_ID = "urn:page:"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write digests."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), _HEX_32, _BASE_32)


def _one_line(text: Column) -> Column:
    """Header values must not hold line breaks; they are written as in urls."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _utc(time: Column, kind: T.DataType) -> Column:
    """A time as archives write it, in UTC whatever the session's zone; times without a zone are taken as UTC."""
    if isinstance(kind, T.TimestampType):
        time = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(time).cast("decimal(18,6)"))
    text = F.substring_index(time.cast("timestamp_ntz").cast("string"), ".", 1)
    return F.concat(F.translate(text, " ", "T"), F.lit("Z"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``captured``, ``payload``) under ``path``.

    Of equal payloads of at least ``least_bytes`` bytes the one with the
    largest ``page_id`` is stored, the others refer to it; rows that share
    that id are all stored.  A null payload is empty, and a record without a
    time has no date.
    """
    spark = pages.sparkSession
    payload = F.coalesce("payload", F.lit(""))
    rows = pages.select("page_id", _one_line(F.col("url")).alias("url"), "captured", payload.alias("payload"),
                        F.octet_length(payload).cast("bigint").alias("bytes"))
    rows = rows.withColumn("digest", sha1_base32(F.encode("payload", "UTF-8")))
    # Only payloads that occur more than once; as a stored table its size is known, so a small one is broadcast.
    written = Observation()
    counted = rows.observe(written, F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))
    with keep_observed_metrics(spark):
        repeated = stage(counted.filter(F.col("bytes") >= least_bytes).groupBy(F.col("digest").alias("same"))
                                .agg(F.count(F.lit(1)).alias("times"), F.max("page_id").alias("stored"))
                                .filter("times > 1").select("same", "stored"), "repeated-payloads")
    rows = rows.join(repeated, (rows["digest"] == repeated["same"]) & (F.col("bytes") >= least_bytes), "left")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    name = F.concat(F.lit(f"<{_RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    length = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name,
        F.coalesce(F.concat(F.lit("\r\nWARC-Date: "), _utc(F.col("captured"), pages.schema["captured"].dataType)), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       f"\r\nWARC-Refers-To: <{_RECORD_ID}"), F.col("stored").cast("string"), F.lit(">")))
         .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"),
        F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")))
    records_per_file = max(1, FILE_BYTES * written.get["records"] // max(1, written.get["bytes"] or 0))
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
         .option("maxRecordsPerFile", records_per_file).text(path))


def url_key(url: str) -> str:
    """Sort key of a url: host labels from the right, then path and query."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def records(file: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records of an open archive: offset, headers in lower case, and content."""
    while line := file.readline():
        offset = file.tell() - len(line)
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins at byte {offset}")
        headers = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            headers[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        content = file.read(int(headers["content-length"]))
        if file.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {offset} is cut off")
        yield offset, headers, content


_ENTRY = ("url_key string, captured string, page_id bigint, payload_bytes bigint, payload_digest string, "
          "record_type string, refers_to bigint, file string, offset bigint")
_NAMES = [part.split()[0] for part in _ENTRY.split(", ")]
_KINDS = [pa.int64() if part.endswith("bigint") else pa.string() for part in _ENTRY.split(", ")]
_KEY = ["url_key", "captured", "page_id"]


def _number(record_id: str) -> int | None:
    digits = record_id.strip("<>").removeprefix(_RECORD_ID)
    return int(digits) if digits else None


def index_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read archives and give the index entries of each file, sorted by url key, time and page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(column for column in batch.columns)):
                entries = []
                with gzip.open(io.BytesIO(content.as_buffer())) as file:
                    for offset, headers, block in records(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        revisit = headers["warc-type"] == "revisit"
                        if not revisit and len(payload) != size:
                            raise ValueError(f"{name}: the payload at byte {offset} is not whole")
                        entries.append((url_key(headers["warc-target-uri"]), headers.get("warc-date"),
                                        _number(headers["warc-record-id"]), size,
                                        headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"],
                                        _number(headers["warc-refers-to"]) if revisit else None, name.as_py(), offset))
                entries.sort(key=_order)
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*entries), _KINDS)]
                                      if entries else [pa.array([], kind) for kind in _KINDS], names=_NAMES)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, _ENTRY)


def _order(entry: tuple) -> tuple:
    """Url key, time, then page, nulls first."""
    return entry[0], entry[1] is not None, entry[1] or "", entry[2] is not None, entry[2] or 0


def loser_tree_merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of tuples.

    Each inner node of the tree keeps the loser of the match played there, so
    after the winner is taken only the matches on its way up are played again.
    """
    count = len(runs)
    if not count:
        return
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]

    def beats(one: int, other: int) -> bool:
        if heads[one] is None or heads[other] is None:
            return heads[other] is None
        return (heads[one], one) < (heads[other], other)

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, other) if beats(one, other) else (other, one)
    winner = winners[1] if count > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(sources[winner], None)
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def sorted_runs(keys: list[tuple]) -> list[list[tuple]]:
    """Cut a list into the longest stretches that are sorted already, each key with its position."""
    runs: list[list[tuple]] = []
    for position, key in enumerate(keys):
        if not runs or key < runs[-1][-1][0]:
            runs.append([])
        runs[-1].append((key, position))
    return runs


def merge_runs(runs: DataFrame) -> DataFrame:
    """All entries of stored index runs in one order by url key, time and page, range after range.

    Ranges are cut by the whole key, so one url with very many captures is
    spread over several of them, and their number follows the number of captures.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [batch for batch in batches if batch.num_rows]
        if not slices:
            return
        table = pa.Table.from_batches(slices).combine_chunks()
        keys = [_order(key) for key in zip(*(table.column(name).to_pylist() for name in _KEY))]
        order = pa.array([position for _, position in loser_tree_merge(sorted_runs(keys))], pa.int64())
        yield from table.take(order).to_batches(max_chunksize=10_000)

    return runs.repartitionByRange(1 + runs.count() // RANGE_CAPTURES, *_KEY).mapInArrow(merge, _ENTRY)


def archive_and_index(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` under the shared checkpoint folder and give the merged index of the archives."""
    spark = pages.sparkSession
    path = scratch_path(spark, "archives")
    write_archives(pages, path, least_bytes)
    return merge_runs(stage(index_runs(spark, path), "index-runs"))
