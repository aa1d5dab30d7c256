"""Near duplicates by SimHash, found around anchor points.

A text's fingerprint has 64 bits; bit *i* is set when it is set in more than
half of the hashes of the text's word shingles.  Two texts are linked when
their fingerprints differ in at most ``max_distance`` bits.

Links are found with a covering code.  The anchors are the 64-bit words whose
set-bit positions XOR to zero (an extended Hamming code): flipping one bit
leads from any word to an anchor, so the covering radius is 1.  Between two
fingerprints that differ in *t* bits lies a word at most ceil(t/2) bits from
both, and its anchor is at most 1 + ceil(t/2) bits from both.  So copying
every fingerprint to all anchors within that distance (33 for two bits) and
comparing only around each anchor finds every link.  No group can grow
without limit, whatever the data: only 2,081 different fingerprints lie
within two bits of an anchor, and equal fingerprints are merged beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from validtime.llm.components import component_of
from validtime.llm.frames import map_chunks, stage, utf8

HASH_SEED = 42
#: Hashes whose bits are counted at a time.
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    Repeated shingles count each time.  A text of fewer words is one shingle;
    a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, _BLOCK):
        block = hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > count).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed 64-bit number.

    A null text counts as empty.  Other columns of ``docs`` are not read.
    """

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], dtype=np.uint64)
        return pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    columns = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return map_chunks(columns, chunk, "doc_id bigint, bits bigint")


@cache
def _flips(radius: int) -> list[np.ndarray]:
    """For each XOR of set-bit positions, the bit flips that lead to an anchor within ``radius``."""
    masks: list[list[int]] = [[] for _ in range(64)]
    for size in range(radius + 1):
        for places in combinations(range(64), size):
            xor = mask = 0
            for place in places:
                xor ^= place
                mask |= 1 << place
            masks[xor].append(mask)
    return [np.array(m, dtype=np.uint64) for m in masks]


def _position_xor(words: np.ndarray) -> np.ndarray:
    """XOR of the positions of the set bits of each 64-bit word."""
    result = np.zeros(len(words), dtype=np.int64)
    for bit in range(6):
        chosen = np.uint64(sum(1 << place for place in range(64) if place >> bit & 1))
        result |= (np.bitwise_count(words & chosen).astype(np.int64) & 1) << bit
    return result


def around_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Copy each ``(node, bits)`` to the anchors near it: ``(anchor, node, bits)``."""
    radius = 1 + (max_distance + 1) // 2

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = _flips(radius)
        for batch in batches:
            node = batch.column(0).to_numpy()
            bits = batch.column(1).to_numpy().view(np.uint64)
            place = _position_xor(bits)
            for value in np.unique(place):
                own = place == value
                anchors = bits[own, None] ^ flips[value][None, :]
                times = anchors.shape[1]
                yield pa.record_batch(
                    [pa.array(anchors.ravel().view(np.int64)), pa.array(np.repeat(node[own], times)),
                     pa.array(np.repeat(bits[own], times).view(np.int64))],
                    names=["anchor", "node", "bits"])

    return nodes.select("node", "bits").mapInArrow(copies, "anchor bigint, node bigint, bits bigint")


def _links(node: np.ndarray, bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each member of a group to the first one it is connected to within the group."""
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_distance
    first = np.arange(len(bits))
    while True:
        least = np.where(near, first[None, :], len(bits)).min(axis=1)
        if (least == first).all():
            break
        first = least
    own = first != np.arange(len(bits))
    return node[own], node[first[own]]


def _compare(max_distance: int):
    """Compare the fingerprints around each anchor; rows come sorted by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, dtype=np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([old, new.to_numpy()]) for old, new in zip(kept, batch.columns)]
            last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            yield from groups(*(column[:last] for column in rows))
            kept = [column[last:] for column in rows]
        yield from groups(*kept)

    def groups(anchor: np.ndarray, node: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        edge = np.flatnonzero(np.diff(anchor)) + 1
        starts, ends = np.append(0, edge), np.append(edge, len(anchor))
        found = [_links(node[a:b], bits[a:b].view(np.uint64), max_distance)
                 for a, b in zip(starts, ends) if b - a > 1]
        if found:
            yield pa.record_batch([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])

    return run


def near_duplicate_groups(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``prints`` (``doc_id``, ``bits``).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` differing bits (0 to 4), the document itself included.
    Rows with a null doc_id keep their place; they get the component of their
    fingerprint, which is null when no document with an id is linked to it.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4 bits")
    nodes = stage(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprints")
    known = nodes.filter("node IS NOT NULL")
    copies = around_anchors(known, max_distance)
    links = (copies.repartition("anchor").sortWithinPartitions("anchor")
                   .mapInArrow(_compare(max_distance), "a bigint, b bigint"))
    groups = component_of(links)
    labels = (nodes.join(groups, "node", "left")
                   .select("bits", F.coalesce("component", "node").alias("component_id")))
    return prints.join(labels, "bits").select("doc_id", "bits", "component_id")


def deduplicate(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Documents without an id are kept, since they cannot be told apart.  Of
    rows that repeat the kept id, all stay.
    """
    prints = stage(fingerprints(docs, shingle_words).filter("doc_id IS NOT NULL"), "prints")
    groups = near_duplicate_groups(prints, max_distance)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "left_anti")
