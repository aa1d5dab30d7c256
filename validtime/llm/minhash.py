"""Near duplicates by MinHash, verified step by step with Bayesian bounds.

A text is the set of its distinct word shingles.  Two texts are linked when
their sets' Jaccard similarity reaches a threshold.  Links are found in four steps:

1. Equal sets are merged, so exact copies are never compared.
2. Sets that agree in a whole band of their MinHash signatures are
   candidates.  With 32 bands of 4 values, a pair with a similarity of 0.8
   is missed once in 20 million times.
3. The signatures of a candidate pair are compared batch by batch.  After each
   batch the posterior probability that the pair reaches the threshold is
   known from the number of equal values alone, and a pair for which it is
   below ``MISS_PROBABILITY`` is dropped.
4. The survivors' full sets are compared exactly.

A bucket may hold a large share of all texts, so its members are not paired
with each other.  First each is compared only with the bucket's smallest id.
In a group of near copies nearly all are joined this way, over the many
bands.  What is left are buckets whose members are still in different
components; there, members outside the bucket's largest component are
compared with those of all other components.  Pairs within one component can
add nothing, so no link between components is lost.  These comparisons run
inside tasks, over blocks of bounded size, and only links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from validtime.llm.components import component_of
from validtime.llm.frames import map_chunks, stage, utf8

BANDS = 32
BAND_VALUES = 4
#: Signature values compared between two looks at the posterior.
BATCH = 16
#: Candidates less likely than this to reach the threshold are dropped before the exact comparison.
MISS_PROBABILITY = 1e-7
HASH_SEED = 42
#: Shingles of one bucket that a task holds at a time, twice.
BLOCK_SHINGLES = 1_000_000

_SIGNATURE = BANDS * BAND_VALUES
_FACTORS = np.random.default_rng(HASH_SEED).integers(0, 1 << 63, _SIGNATURE, dtype=np.uint64) * 2 + 1
#: Shingles hashed at a time.
_BLOCK = 2048


def shingle_set(text: bytes, shingle_words: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of a UTF-8 text's distinct shingles.

    A-Z are lower-cased and words split at ASCII white space.  A text of fewer
    words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if len(words) < shingle_words:
        return np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else [], dtype=np.uint64)
    each = np.fromiter(map(xxh64_intdigest, words, repeat(HASH_SEED)), dtype=np.uint64, count=len(words))
    mixed = np.zeros(len(words) - shingle_words + 1, dtype=np.uint64)
    for place in range(shingle_words):
        mixed = (mixed ^ each[place:place + len(mixed)]) * _FACTORS[place]
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each of the random orders, as 32-bit numbers."""
    least = np.full(_SIGNATURE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        least = np.minimum(least, (shingles[start:start + _BLOCK, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype("<u4")


def shingle_sets(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, n_shingles, digest, signature)`` of every row; a null text counts as empty."""

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text, shingle_words) for text in utf8(batch.column(1))]
        return pa.record_batch(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())],
            names=["doc_id", "n_shingles", "digest", "signature"])

    return map_chunks(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), chunk,
                      "doc_id bigint, n_shingles bigint, digest binary, signature binary")


def _numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of signatures as a matrix, one row for each."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(-1, _SIGNATURE)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """The hash of each band of each signature."""
    values = signatures.astype(np.uint64).reshape(-1, BANDS, BAND_VALUES)
    keys = np.broadcast_to(_FACTORS[:BANDS], values.shape[:2]).copy()
    for place in range(BAND_VALUES):
        keys = (keys ^ values[:, :, place]) * _FACTORS[BANDS + place]
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _bands(nodes: DataFrame) -> DataFrame:
    """``(bucket, node, size)``: every set under the hash of each of its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(_band_keys(_numbers(batch.column(2))).ravel()),
                                   *(pa.array(np.repeat(batch.column(i).to_numpy(), BANDS)) for i in (0, 1))],
                                  names=["bucket", "node", "size"])

    return nodes.select("node", "size", "signature").mapInArrow(run, "bucket bigint, node bigint, size bigint")


@cache
def least_matches(percent: int, miss: float = MISS_PROBABILITY) -> tuple[tuple[int, int], ...]:
    """``(values compared, equal values needed to go on)`` after each batch.

    With *m* of *n* values equal and every similarity equally likely before,
    the chance that the similarity is at least *t* is that of at most *m*
    successes in *n* + 1 trials with probability *t*.
    """
    t, needed = percent / 100, []
    for n in range(BATCH, _SIGNATURE + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss and m < n:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        needed.append((n, m))
    return tuple(needed)


def _promising(one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Rows of two signature matrices that still have a chance to reach the similarity after the last batch."""
    left, equal, seen = np.arange(len(other)), np.zeros(len(other), dtype=np.int64), 0
    one = np.broadcast_to(one, other.shape)
    for upto, needed in least_matches(percent):
        equal = equal + (one[left, seen:upto] == other[left, seen:upto]).sum(axis=1)
        left, equal, seen = left[equal >= needed], equal[equal >= needed], upto
    return left


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``(a, b, one, other)``: stored pairs with the values of ``a`` and ``b``.

    Only rows of ``values`` (an id and a value) that some pair needs are shuffled.
    """
    ids = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ids")
    values = values.toDF("id", "value").join(ids, "id", "left_semi")
    return (pairs.join(values.toDF("a", "one"), "a").join(values.toDF("b", "other"), "b")
                 .select("a", "b", "one", "other"))


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures leave a chance that they reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = _promising(_numbers(batch.column(2)), _numbers(batch.column(3)), percent)
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).take(pa.array(left))

    return _with_both(pairs, nodes.select("node", "signature")).mapInArrow(run, "a bigint, b bigint")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")


def _verified(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        linked = []
        for texts in zip(utf8(batch.column(2)), utf8(batch.column(3))):
            one, other = (shingle_set(text, shingle_words) for text in texts)
            common = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(common > 0 and 100 * common >= percent * (len(one) + len(other) - common))
        return pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return map_chunks(_with_both(pairs, _texts(docs)), chunk, "a bigint, b bigint")


def _shared_buckets(bands: DataFrame) -> DataFrame:
    """``(bucket, node, size, least, least_size)`` of the buckets with several members; ``least`` is the smallest one."""
    # Keys grouped as one value are shuffled again for the join, which lets Spark split a hot bucket over tasks.
    several = (bands.groupBy(F.struct("bucket").alias("key"))
                    .agg(F.min(F.struct("node", "size")).alias("least"), F.max("node").alias("most"))
                    .filter("least.node < most")
                    .select("key.bucket", F.col("least.node").alias("least"), F.col("least.size").alias("least_size")))
    return bands.join(several, "bucket")


def _star_links(shared: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between each bucket's smallest member and its others."""
    # Sets of too different sizes cannot be similar enough.
    possible = shared.filter(f"node > least AND 100 * least(size, least_size) >= {percent} * greatest(size, least_size)")
    pairs = stage(possible.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct(), "candidates")
    return _verified(stage(_likely(pairs, nodes, percent), "likely"), docs, shingle_words, percent)


def _open_buckets(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that lie in several components, dealt into blocks of bounded size.

    Of two components one is not the bucket's largest, so comparing the members
    ``outside`` the largest with all others covers every pair of components.
    Buckets of two have been compared already.
    """
    members = (shared.join(components, "node", "left")
                     .select("bucket", "node", "size", F.coalesce("component", "node").alias("component")))
    parts = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    buckets = (parts.groupBy(F.struct("bucket").alias("key"))
                    .agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("parts"),
                         F.sum("n").alias("n"), F.sum("size").alias("total"))
                    .filter("parts > 1 AND n > 2")
                    .select("key.bucket", "top.component", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")))
    return (members.join(buckets.withColumnRenamed("component", "largest"), "bucket")
                   .select("bucket", "node", "component", (F.col("component") != F.col("largest")).alias("outside"),
                           F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"), "blocks"))


def _links_of_cell(cell: pa.Table, shingle_words: int, percent: int) -> pa.Table:
    """Links that join components of one bucket: outside members of block ``row`` against all of block ``column``.

    A pair that shares several bands is compared in the first one's bucket only.
    """
    signatures = _numbers(cell["signature"])
    keys = _band_keys(signatures)
    sets = [shingle_set((text or "").encode(), shingle_words) for text in cell["text"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    node, part, block = (cell[name].to_numpy() for name in ("node", "component", "block"))
    bucket, row, column = (cell[name][0].as_py() for name in ("bucket", "row", "column"))
    part, member, links = part.copy(), block == column, []
    for x in np.flatnonzero((block == row) & cell["outside"].to_numpy()):
        shared = keys == keys[x]
        here = keys[x][shared.argmax(axis=1)] == bucket
        fits = 100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])
        others = np.flatnonzero(member & (part != part[x]) & shared.any(axis=1) & here & fits)
        others = others[_promising(signatures[x], signatures[others], percent)]
        if not len(others):
            continue
        own = np.zeros(len(values), dtype=bool)
        own[places[starts[x]:starts[x] + sizes[x]]] = True
        common = np.add.reduceat(own[places], starts, dtype=np.int64)[others]
        for y in others[100 * common >= percent * (sizes[x] + sizes[others] - common)]:
            if part[y] != part[x]:
                links.append((node[x], node[y]))
                part[part == part[y]] = part[x]
    return pa.table({name: pa.array([link[i] for link in links], pa.int64()) for i, name in enumerate("ab")})


def _links_across(shared: DataFrame, components: DataFrame, nodes: DataFrame, docs: DataFrame,
                  shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between members of one bucket in different components, as far as they are needed."""
    members = stage(_open_buckets(shared, components), "open-buckets")
    ids = stage(members.select("node").distinct(), "ids")
    contents = nodes.select("node", "signature").join(ids, "node", "left_semi").join(
        _texts(docs).join(ids, "node", "left_semi"), "node")
    # A cell compares two blocks. Each member meets all outside ones, which also take their turn as ``row``.
    cells = F.expr("""array_distinct(concat(
        transform(sequence(0L, blocks - 1), other -> struct(other AS row, block AS column)),
        if(outside, transform(sequence(0L, blocks - 1), other -> struct(block AS row, other AS column)), array())))""")
    dealt = members.select("*", F.explode(cells).alias("cell")).select("*", "cell.*").drop("cell", "blocks")
    return (dealt.join(contents, "node").groupBy("bucket", "row", "column")
                 .applyInArrow(lambda cell: _links_of_cell(cell, shingle_words, percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their shingle sets' similarity is at least
    ``percent`` in a hundred.  ``component_id`` is the smallest doc_id reachable
    over links, the document itself included, and ``kept`` marks that one.  A
    text without words is linked with nothing.  Rows that repeat an id are one
    document, linked with whatever any of its texts is.  Rows without an id have
    no component and are kept.  Other columns are not read.
    """
    sets = stage(shingle_sets(docs, shingle_words), "shingle-sets")
    nodes = stage(sets.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.min("n_shingles").alias("size"), F.min("signature").alias("signature")), "nodes")
    shared = stage(_shared_buckets(_bands(nodes)), "buckets")

    found = stage(_star_links(shared, nodes, docs, shingle_words, percent), "links")

    # Texts under one id belong together.
    placed = sets.join(nodes.select("digest", "node"), "digest", "left").select("doc_id", "n_shingles", "node")
    same_id = (placed.groupBy("doc_id").agg(F.max("node").alias("a"), F.min("node").alias("b"))
                     .filter("doc_id IS NOT NULL AND a > b").select("a", "b"))
    groups = component_of(found.union(same_id))
    more = _links_across(shared, groups, nodes, docs, shingle_words, percent)
    groups = component_of(groups.toDF("a", "b").union(more))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return (placed.join(groups, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"))
                  .select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
