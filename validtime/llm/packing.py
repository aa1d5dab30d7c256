"""Packing documents into training sequences of a fixed length.

Documents are turned into token ids, and documents longer than a sequence are
cut.  How the pieces are put together depends only on how many there are of
each length, so the whole plan is made from that histogram, which has one
count for each possible length however large the corpus is:

1. Enumerate patterns: a few length classes that together fill a sequence.
2. Find by non-negative least squares how often to repeat each pattern so that
   the histogram is used up, and round down.
3. Fill the patterns with actual lengths, the last place by best fit.
4. Pack what is left by best fit, longest first, into remaining gaps or new
   sequences.

The pieces are then numbered within their length in parallel, and each number
has its place in the plan.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from validtime.llm.frames import map_chunks, stage, utf8

CAPACITY = 2048
END_ID = 0
#: Length classes that a sequence is divided into for the patterns.
CLASSES = 32
PATTERN_PIECES = 4
#: Share of a sequence that a filled pattern may leave empty.
WASTE = 0.004
#: Groups that the pieces of one length are dealt over while they are numbered, at least, and pieces in one at most.
DEALT = 64
GROUP_PIECES = 1_000_000
#: White space in a row that the fast encoder cannot take; such texts are encoded by the slower library.
LONG_SPACE = 100_000

# How byte-level tokenizers split a text into words before merging bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file (JSON), loaded for fast encoding; it gives the same ids."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # Such files write bytes as printable characters: those that are printable as themselves,
    # the others as the characters from 256 on.
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): number
             for token, number in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, tokenizer_file: str) -> np.ndarray:
    """The ids of a whole text, without special tokens around it."""
    if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
        return np.array(_plain_tokenizer(tokenizer_file).encode(text, add_special_tokens=False).ids, dtype="<u4")
    return byte_level_encoding(tokenizer_file).encode_to_numpy(text, allowed_special="all").astype("<u4")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the pieces of every document.

    A document is its token ids and an end mark; null counts as empty.  Only
    longer documents are cut, so that all pieces but the first are full.
    """

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            ids = np.append(token_ids(text.decode("utf-8", "replace"), tokenizer_file), END_ID).astype("<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            rows += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.record_batch(columns or [pa.array([], kind) for kind in kinds],
                               names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_chunks(docs.select(F.col("doc_id").cast("bigint"), "text"), chunk,
                      "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def patterns(classes: int = CLASSES, most: int = PATTERN_PIECES) -> list[tuple[int, ...]]:
    """Falling length classes that add up to a full sequence."""

    def extend(chosen: tuple[int, ...], left: int):
        if not left:
            yield chosen
        elif len(chosen) < most:
            for size in range(min(left, chosen[-1] if chosen else classes), 0, -1):
                yield from extend((*chosen, size), left - size)

    return list(extend((), classes))


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, sweeps: int = 200) -> np.ndarray:
    """x >= 0 with matrix @ x close to target, by coordinate descent."""
    squares = (matrix ** 2).sum(axis=0)
    x = np.zeros(matrix.shape[1])
    left = target.astype(float)
    for _ in range(sweeps):
        moved = 0.0
        for i in range(len(x)):
            new = max(0.0, x[i] + matrix[:, i] @ left / squares[i])
            if new != x[i]:
                left -= matrix[:, i] * (new - x[i])
                moved, x[i] = max(moved, abs(new - x[i])), new
        if moved < 0.5:
            break
    return x


class Plan:
    """Sequences by kind: which lengths one holds, in order, and how many there are of it."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left = {length: count for length, count in counts.items() if count}
        self.lengths = sorted(self.left)
        self.gaps: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
        self.open: list[int] = []  # gaps that some sequence has, sorted
        self._fill_patterns()
        self._fill_rest()

    def _close(self, kind: tuple[int, ...], times: int) -> None:
        gap = self.capacity - sum(kind)
        if gap not in self.gaps:
            insort(self.open, gap)
        self.gaps[gap].append((kind, times))

    def _longest(self, most: int, least: int = 1) -> int:
        """The longest remaining length from ``least`` to ``most``, or 0."""
        place = bisect_left(self.lengths, most + 1) - 1
        return self.lengths[place] if place >= 0 and self.lengths[place] >= least else 0

    def _use(self, kind: tuple[int, ...], most: int) -> int:
        """Take the pieces of ``kind`` as often as they last, ``most`` times at most."""
        times = min(most, *(self.left[length] // kind.count(length) for length in kind))
        for length in kind:
            self.left[length] -= times
        for length in {length for length in kind if not self.left[length]}:
            self.lengths.remove(length)
        return times

    def _fill_patterns(self) -> None:
        width = self.capacity / CLASSES
        counts = np.zeros(CLASSES)
        for length, count in self.left.items():
            counts[int(np.ceil(length / width)) - 1] += count
        kinds = patterns()
        matrix = np.array([[kind.count(size) for kind in kinds] for size in range(1, CLASSES + 1)], dtype=float)
        repeats = np.floor(non_negative_least_squares(matrix, counts)).astype(int)
        for times, kind in sorted(zip(repeats.tolist(), kinds), key=lambda x: (len(x[1]), x[1])):
            while times > 0:
                chosen: list[int] = []
                for place, size in enumerate(kind):
                    # The last place takes whatever fits best, the others their own class.
                    last = place == len(kind) - 1 and place > 0
                    room = self.capacity - sum(chosen)
                    most = room if last else min(room, int(size * width))
                    length = self._longest(most, 1 if last else int((size - 1) * width) + 1)
                    if length and chosen.count(length) < self.left[length]:
                        chosen.append(length)
                # Pieces that no longer fit together closely are left for the best-fit step.
                if len(chosen) < len(kind) or self.capacity - sum(chosen) > self.capacity * WASTE:
                    break
                used = self._use(tuple(chosen), times)
                self._close(tuple(chosen), used)
                times -= used

    def _fill_rest(self) -> None:
        while self.lengths:
            length = self.lengths[-1]
            place = bisect_left(self.open, length)
            if place < len(self.open):
                gap = self.open[place]
                kind, times = self.gaps[gap].pop()
                if not self.gaps[gap]:
                    del self.gaps[gap], self.open[place]
                more = min(self.left[length], times)
                if times > more:
                    self._close(kind, times - more)
                self.left[length] -= more
                if not self.left[length]:
                    self.lengths.pop()
                self._close((*kind, length), more)
            else:
                many = min(self.capacity // length, self.left[length])
                self._close((length,) * many, self._use((length,) * many, self.left[length]))

    def places(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length the places for its pieces: first piece number, first sequence, and offset in it."""
        taken: dict[int, int] = defaultdict(int)
        rows: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        sequence = 0
        for _, kinds in sorted(self.gaps.items()):
            for kind, times in kinds:
                offset = 0
                for length in kind:
                    rows[length].append((taken[length], sequence, offset))
                    taken[length] += times
                    offset += length
                sequence += times
        return {length: tuple(np.array(column) for column in zip(*own)) for length, own in rows.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which must be stored (``doc_id``, ``piece``, ``length``, ...).

    The offsets of a sequence have no gaps.  Sequence ids count from 0.
    """
    counts = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    places = Plan(counts, capacity).places()
    groups = max(DEALT, ceil(max(counts.values(), default=0) / GROUP_PIECES))
    # Number the pieces of each length: within a group by a window, the groups by running sums.
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "__group").count()
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "__group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__first"))
    own = Window.partitionBy("length", "__group").orderBy("doc_id", "piece")
    numbered = (dealt.withColumn("__number", F.row_number().over(own)).join(firsts, ["length", "__group"])
                     .select(*pieces.columns, (F.col("__first") + F.col("__number") - 1).alias("__number")))
    names = pieces.columns
    at = names.index("length")

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, numbers = batch.column(at).to_numpy(), batch.column(batch.num_columns - 1).to_numpy()
        sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
        for length in np.unique(lengths):
            here = lengths == length
            first, start, place = places[int(length)]
            entry = np.searchsorted(first, numbers[here], side="right") - 1
            sequence[here] = start[entry] + numbers[here] - first[entry]
            offset[here] = place[entry]
        return pa.record_batch([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                               names=[*names, "sequence_id", "offset"])

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return map_chunks(numbered, chunk, schema)


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return pack(stage(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
