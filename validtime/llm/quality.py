"""Quality rules judged by an isolation forest over rule statistics.

Filters for web text use hand-set limits on simple statistics: word length,
symbols, repeated lines, repeated passages, and so on.  Here only two limits
are fixed (``FEWEST_WORDS``, ``MOST_REPEATED``).  The other statistics go to an
isolation forest: random splits isolate an unusual document after few steps,
a usual one after many.  The forest is grown on documents labelled good, and
the shortest path that still counts as good is calibrated on labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from validtime.llm.frames import map_chunks, utf8
from validtime.llm.labelled import labelled_sample

FEWEST_WORDS = 20
#: Percentage of words that may lie in repeated passages of ``WINDOW_WORDS`` words.
MOST_REPEATED = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(set(range(256)) - set(SYMBOLS))
_UPPER = bytes(range(65, 91))

#: Labelled rows that the forest is grown and calibrated on, at most.
TRAINING_ROWS = 20_000
TREES = 200
ROWS_PER_TREE = 256
#: How many bad documents one good document is worth when the limit is calibrated.
GOOD_IS_WORTH = 20


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text, the first time included."""
    if len(words) < window + 1:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    size = 1
    while True:
        values, runs, counts = np.unique(runs, return_inverse=True, return_counts=True)
        if len(values) == len(runs):
            return 0
        if size == window:
            break
        # Two overlapping or adjacent runs make one of up to twice the length.
        step = min(size, window - size)
        runs = runs[:-step] * len(values) + runs[step:]
        size += step
    twice = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[runs] > 1)
    np.add.at(twice, starts, 1)
    np.add.at(twice, starts + window, -1)
    return int((np.cumsum(twice[:-1]) > 0).sum())


def duplicate_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def characters(text: bytes) -> int:
    """Code points of a UTF-8 text."""
    return len(text.decode("utf-8", "replace"))


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts that are reported, and the ratios that the forest judges.

    Counts: words, characters in words, symbols, duplicate lines, repeated words.
    """
    words = text.split()
    n_words = len(words)
    joined = b"".join(words)
    word_chars = characters(joined)
    n_symbols = len(text.translate(None, _NOT_SYMBOLS))
    counts = [n_words, word_chars, n_symbols, duplicate_lines(text), repeated_words(words)]
    per_word, per_char = 1 / max(n_words, 1), 1 / max(word_chars, 1)
    upper = len(joined) - len(joined.translate(None, _UPPER))
    shouts = joined.count(b"!") + joined.count(b"?")
    ratios = [word_chars * per_word, n_symbols * per_word, upper * per_char, shouts * per_word]
    return counts, ratios


def base_failed(counts) -> bool:
    """Whether a text is too short or repeats too much of itself."""
    return counts[0] < FEWEST_WORDS or 100 * counts[4] > MOST_REPEATED * counts[0]


@dataclass
class IsolationForest:
    """Random split trees, stored as arrays: one row for each tree, a full binary tree in each."""

    feature: np.ndarray
    value: np.ndarray
    length: np.ndarray  # path length of a leaf, 0 at inner nodes
    depth: int
    shortest: float = 0.0  # mean path length below which a text is rejected

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean steps over all trees that isolate each row."""
        total = np.zeros(len(rows))
        places = np.arange(len(rows))
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                inner = length[node] == 0
                down = 2 * node + 1 + (rows[places, feature[node]] >= value[node])
                node = np.where(inner, down, node)
            total += length[node]
        return total / len(self.feature)


def _unsplit(count: int) -> float:
    """Expected further steps in a leaf that still holds ``count`` rows."""
    return 0.0 if count < 2 else 2 * (np.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count


def grow_forest(rows: np.ndarray, seed: int = 0) -> IsolationForest:
    """An isolation forest over ``rows``, one column for each statistic."""
    random = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(ROWS_PER_TREE)))
    nodes = 2 ** (depth + 1) - 1
    forest = IsolationForest(np.zeros((TREES, nodes), dtype=np.int64), np.zeros((TREES, nodes)),
                             np.zeros((TREES, nodes)), depth)
    for tree in range(TREES):
        chosen = random.choice(len(rows), min(ROWS_PER_TREE, len(rows)), replace=False)
        waiting = [(0, 0, rows[chosen])]
        while waiting:
            node, level, part = waiting.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            # Any statistic may split, and a little outside these rows too: a row beyond all of
            # them is then set apart at once, also where the training rows do not differ.
            feature = int(random.integers(part.shape[1]))
            spread = max(high[feature] - low[feature], 1e-3)
            value = random.uniform(low[feature] - 0.05 * spread, high[feature] + 0.05 * spread)
            if level == depth or len(part) == 1:
                forest.length[tree, node] = max(level + _unsplit(len(part)), 1e-9)
                continue
            forest.feature[tree, node], forest.value[tree, node] = feature, value
            right = part[:, feature] >= value
            for side, own in ((1, part[~right]), (2, part[right])):
                if len(own):
                    waiting.append((2 * node + side, level + 1, own))
                else:
                    forest.length[tree, 2 * node + side] = level + 1
    return forest


def calibrate(forest: IsolationForest, good: np.ndarray, bad: np.ndarray) -> None:
    """Set the shortest path that is still good, from the path lengths of labelled rows.

    The limit lies in the middle between two neighbouring lengths, where the
    share of bad rows below it less ``GOOD_IS_WORTH`` times the share of good
    rows below it is largest.
    """
    lengths = np.sort(np.concatenate([[0.0], good, bad]))
    limits = np.append(0.0, (lengths[1:] + lengths[:-1]) / 2)
    below = [np.searchsorted(np.sort(rows), limits) / max(len(rows), 1) for rows in (bad, good)]
    forest.shortest = float(limits[np.argmax(below[0] - GOOD_IS_WORTH * below[1])])


def fit_rules(docs: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """Grow and calibrate the forest on ``docs`` whose ``labels`` (``doc_id``, ``quality`` 0 or 1) are known.

    At most ``TRAINING_ROWS`` labelled documents are used, chosen by a hash of
    their id.  Without any good ones there is no forest.
    """

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [statistics(text) for text in utf8(batch.column(0))]
        usable = pa.array([not base_failed(counts) for counts, _ in found], pa.bool_())
        ratios = pa.array([ratios for _, ratios in found], pa.list_(pa.float64()))
        return pa.record_batch([batch.column(1), ratios], names=["label", "ratios"]).filter(usable)

    sample = labelled_sample(docs, labels, "quality", TRAINING_ROWS).select("text", "label")
    rows = map_chunks(sample, chunk, "label bigint, ratios array<double>").collect()
    good, bad = (np.array([r[1] for r in rows if r[0] == label]).reshape(-1, 4) for label in (1, 0))
    if not len(good):
        return None
    forest = grow_forest(good[np.lexsort(good.T)])
    calibrate(forest, forest.path_lengths(good), forest.path_lengths(bad))
    return forest


def _verdicts(texts: list[bytes], forest: IsolationForest | None) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
    """Counts of each text, whether it failed a fixed limit, and whether it is kept."""
    found = [statistics(text) for text in texts]
    failed = np.array([base_failed(counts) for counts, _ in found], dtype=bool)
    kept = ~failed
    if forest is not None and len(found):
        kept &= forest.path_lengths(np.array([ratios for _, ratios in found])) >= forest.shortest
    return [counts for counts, _ in found], failed, kept


def judge(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """The counts and the verdict of every document; one row for each row of ``docs``.

    Null counts as an empty text, which is too short to keep.  Without a
    forest only the fixed limits decide.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, failed, kept = _verdicts(utf8(batch.column(1)), forest)
        columns = [pa.array([row[i] for row in counts], pa.int64()) for i in range(len(names))]
        return pa.record_batch([batch.column(0), *columns, pa.array(failed), pa.array(kept)],
                               names=["doc_id", *names, "base_failed", "kept"])

    schema = "doc_id bigint, " + ", ".join(f"{n} bigint" for n in names) + ", base_failed boolean, kept boolean"
    return map_chunks(docs.select(F.col("doc_id").cast("bigint"), "text"), chunk, schema)


def keep_good(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    place = docs.columns.index("text")

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(_verdicts(utf8(batch.column(place)), forest)[2]))

    return map_chunks(docs, chunk, docs.schema)
