"""Allow and block rules for hosts and paths, joined to urls by a sorted sweep.

A rule names a host and the start of a path, and covers the host's subdomains.
With the labels of hosts reversed (``com,example,``), a host and its subdomains
are all keys with the same start: an interval in sorted order, and intervals
of nested hosts are nested.  Urls and rules are sorted together and swept
once; a stack holds the rules of the hosts that the sweep is inside of.

The keys are cut into ranges at values of a bounded sample, and a rule goes to
every range that its interval touches.  A hash behind the host spreads the
urls of one host over several ranges, so no host is too large for a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from validtime.llm.frames import count_below

#: Sampled keys for each range.
SAMPLED = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com,example,www,``; an empty host has an empty key."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(",")))


class ActiveRules:
    """The stack of the sweep: for each host it is inside of, its rules by path."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move_to(self, key: str) -> None:
        """Leave the hosts that ``key`` is not part of."""
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, []))
        _, rules, sizes = self.stack[-1]
        # Of equal rules with different verdicts, block wins.
        if path not in rules or verdict == "block":
            rules[path] = (rule, verdict)
        if len(path) not in sizes:
            sizes.append(len(path))
            sizes.sort(reverse=True)

    def find(self, path: str) -> tuple[str, str] | None:
        """The longest rule that fits ``path``; the deeper host wins a tie."""
        best = None
        for _, rules, sizes in reversed(self.stack):
            fits = next((rules[path[:n]] for n in sizes if n <= len(path) and path[:n] in rules), None)
            if fits and (best is None or len(fits[0]) > len(best[0])):
                best = fits
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  The
    longest fitting rule decides; where none fits, ``rule`` is null and the
    verdict is ``default``.  A null url, or one without ``://``, has an empty
    host and path, which only a rule for the empty host fits.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col("page_id").cast("bigint"), host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"))
    spread = F.hex(F.xxhash64("page_id", "path"))
    urls = urls.withColumn("key", F.concat(reversed_host(F.col("host")), F.lit("\x01"), spread))
    own = rules.select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict").dropna()
    own = own.withColumn("key", reversed_host(F.translate("host", _UPPER, _LOWER)))

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(row[0] for row in urls.select("key").orderBy(F.xxhash64("key"), "key")
                                          .limit(ranges * SAMPLED).collect())
    cuts = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    cuts = F.lit([*cuts, "\U0010ffff"])  # the last one is never passed, so the list is never empty
    size = F.size(cuts)

    placed_urls = urls.select(count_below(cuts, F.col("key"), size).alias("range"), "key", F.lit(False).alias("is_rule"),
                              "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    last = count_below(cuts, F.concat("key", F.lit("\U0010fffe")), size)
    placed_rules = own.select(F.explode(F.sequence(count_below(cuts, F.col("key"), size), last)).alias("range"), "key",
                              F.lit(True).alias("is_rule"), F.lit(None).cast("bigint").alias("page_id"),
                              "host", "path", "verdict")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, current = ActiveRules(), None
        for batch in batches:
            found: list[tuple] = []
            for place, key, is_rule, page_id, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
                if place != current:
                    active, current = ActiveRules(), place
                active.move_to(key)
                if is_rule:
                    active.add(key, path, host + path, verdict)
                else:
                    found.append((page_id, host, path, *(active.find(path) or (None, default))))
            columns = zip(*found) if found else [[]] * 5
            kinds = [pa.int64(), *[pa.string()] * 4]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                  names=["page_id", "host", "path", "rule", "verdict"])

    return (placed_urls.unionByName(placed_rules).repartition("range").sortWithinPartitions("range", "key", F.desc("is_rule"))
                       .mapInArrow(sweep, "page_id bigint, host string, path string, rule string, verdict string"))
