"""Hard negatives: close vectors of another label, for contrastive training.

For an anchor, its positives are the closest rows of its own label.  The hard
negatives of a positive are the closest rows of other labels whose score lies
within a band around shares of the positive's score: hard, but not so close
that they may be mislabelled.  Scores are inner products of whole numbers, so
they are exact and do not depend on the order of additions.

Both searches share one candidate list for each cluster of anchors.  With
*r* the widest angle between the cluster's centre and a member, and *c* the
angle between the centre and a candidate, no member's score with the
candidate can exceed its own length times ``|candidate| * cos(max(c - r, 0))``.
The candidates are sorted by that bound once, and every member walks the list
in blocks until the bound certifies that nothing further down can count.

On Spark, the candidates are dealt into slabs and the anchors into groups of
neighbouring clusters; one task walks one slab's list for one group at a time.
Each finds the best of its slab, and the best of all slabs are the result.
Tasks hold at most ``SLAB_ROWS`` candidates and about ``GROUP_ANCHORS`` anchors.
The centres come from a sample of anchors.  They decide only how soon a walk
ends, never what it finds.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from validtime.llm.frames import stage

SLAB_ROWS = 16_384
GROUP_ANCHORS = 2_048
#: Anchors that the centres are fitted on, at most, and anchors for each centre.
SAMPLE_ANCHORS = 4_096
ANCHORS_PER_CENTRE = 64
#: Candidates that a cluster's members look at between two checks of the bound.
_BLOCK = 512

_VECTORS = "id bigint, label bigint, vector array<bigint>"


@dataclass(frozen=True)
class MiningRule:
    """How many positives and negatives to find, and how close negatives may come, in percent of the positive's score."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """``(id, label, vector)``: rows with an id, a label and finite components, scaled to whole numbers.

    Of rows that repeat an id, the one with the smallest label and vector counts.
    """
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    whole = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    known = rows.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & whole)
    return (known.select(F.col(id_column).cast("bigint").alias("id"),
                         F.struct(F.col(label_column).cast("bigint").alias("label"), scaled.alias("vector")).alias("row"))
                 .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"))


def _matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros, longer ones cut at ``width``."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    if width is None:
        width = int(lengths.max(initial=0))
    values = column.flatten().to_numpy()
    if width and (lengths == width).all():
        return values.reshape(-1, width)
    filled = np.zeros((len(lengths), width), dtype=np.int64)
    inside = np.arange(width)[None, :] < lengths[:, None]
    starts = np.cumsum(lengths) - lengths
    filled[inside] = values[(starts[:, None] + np.arange(width)[None, :])[inside]]
    return filled


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products: by floating point where no sum can leave its 53 exact bits, else by whole numbers."""
    if _lengths(one).max(initial=0) * _lengths(other).max(initial=0) < 2**52:
        return (one.astype(np.float64) @ other.astype(np.float64).T).astype(np.int64)
    return one @ other.T


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; zero vectors stay."""
    return vectors / np.maximum(_lengths(vectors), 1e-300)[:, None]


def _fit_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters by direction (spherical k-means from evenly spaced rows)."""
    rows = _directions(vectors)
    centres = rows[np.linspace(0, len(rows) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where((np.bincount(nearest, minlength=count) > 0)[:, None], _directions(sums), centres)
    return centres


def _clustered(anchors: DataFrame, count: int) -> DataFrame:
    """``anchors`` with their ``cluster`` and the ``crew`` (a group of neighbouring clusters) that searches for them."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ANCHORS).select("vector").toArrow()["vector"]
    sample = _matrix(sample)
    centres = _fit_centres(sample, max(1, min(len(sample), count) // ANCHORS_PER_CENTRE)) if len(sample) else sample

    def nearest(batches):
        for batch in batches:
            rows = _directions(_matrix(pa.chunked_array([batch.column(2)]), centres.shape[1]))
            cluster = pa.array((rows @ centres.T).argmax(axis=1) if len(rows) else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, cluster], names=[*batch.schema.names, "cluster"])

    placed = stage(anchors.mapInArrow(nearest, _VECTORS + ", cluster bigint"), "anchors")
    # Anchors take places in the order of their clusters, and so many places in a row make a crew.
    before = Window.orderBy("cluster").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("cluster", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    crew = F.floor((F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))) / GROUP_ANCHORS)
    return placed.join(F.broadcast(starts), "cluster").select("id", "label", "vector", "cluster", crew.alias("crew"))


def _best(query: np.ndarray, score: np.ndarray, row: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of each query's ``most`` best hits: higher scores first, ties by smaller id."""
    order = np.lexsort((ids[row], -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return order[rank < most]


def _walk(vectors, labels, own_ids, clusters, low, high, same_label: bool, candidates, most: int):
    """The ``most`` best candidates of every query as ``(query, candidate row, score)``.

    Query *i* takes candidates of its own label but not itself, or only those
    of other labels, with scores from ``low[i]`` to ``high[i]``.
    """
    ids, their_labels, theirs = candidates
    lengths, directions = _lengths(theirs), _directions(theirs)
    own_lengths, own_directions = _lengths(vectors), _directions(vectors)
    found = []
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        centre = _directions(own_directions[members].sum(axis=0)[None, :])[0]
        radius = np.arccos(np.clip(own_directions[members] @ centre, -1, 1)).max()
        angle = np.arccos(np.clip(directions @ centre, -1, 1))
        # A little is added for the rounding of angles and lengths.
        bound = lengths * np.minimum(np.cos(np.maximum(angle - radius, 0)) + 1e-7, 1)
        listed = np.argsort(-bound, kind="stable")
        query, row, score = (np.empty(0, dtype=np.int64) for _ in range(3))
        needed = low[members].astype(np.float64)
        for start in range(0, len(listed), _BLOCK):
            reach = bound[listed[start]] * own_lengths[members]
            walking = members[reach + 1e-6 * np.abs(reach) + 1 >= needed]
            if not len(walking):
                break
            block = listed[start:start + _BLOCK]
            scores = _products(vectors[walking], theirs[block])
            fits = labels[walking, None] == their_labels[None, block]
            fits = fits & (own_ids[walking, None] != ids[None, block]) if same_label else ~fits
            fits &= (scores >= low[walking, None]) & (scores <= high[walking, None])
            at, column = np.nonzero(fits)
            query, row = np.append(query, walking[at]), np.append(row, block[column])
            score = np.append(score, scores[at, column])
            best = _best(query, score, row, ids, most)
            query, row, score = query[best], row[best], score[best]
            # Who has found enough needs only what is at least as good as its last find.
            full = np.bincount(query, minlength=len(vectors))[members] == most
            last = np.searchsorted(query, members, side="right") - 1
            needed[full] = np.maximum(needed[full], score[last[full]])
        found.append((query, row, score))
    return tuple(np.concatenate(column) for column in zip(*found))


def _search(queries: DataFrame, candidates: DataFrame, slabs: int, crews: int, same_label: bool, most: int) -> DataFrame:
    """``(id, positive, positive_score, other, score)``: each query's best candidates in every slab."""

    result = "id bigint, positive bigint, positive_score bigint, other bigint, score bigint"

    def run(asking: pa.Table, slab: pa.Table) -> pa.Table:
        if not len(asking) or not len(slab):
            return pa.table({field.split()[0]: pa.array([], pa.int64()) for field in result.split(", ")})
        theirs = _matrix(slab["vector"])
        vectors = _matrix(asking["vector"], theirs.shape[1])
        column = {name: asking[name].to_numpy() for name in asking.column_names if name != "vector"}
        ids = slab["id"].to_numpy()
        query, row, score = _walk(vectors, column["label"], column["id"], column["cluster"], column["low"], column["high"],
                                  same_label, (ids, slab["label"].to_numpy(), theirs), most)
        return pa.table({"id": column["id"][query], "positive": column["positive"][query],
                         "positive_score": column["positive_score"][query], "other": ids[row], "score": score})

    asking = queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab"))
    listed = candidates.select("*", F.pmod(F.xxhash64("id"), F.lit(slabs)).cast("int").alias("slab"),
                               F.explode(F.expr(f"sequence(0L, {crews - 1}L)")).alias("crew"))
    return (asking.groupBy("crew", "slab").cogroup(listed.groupBy("crew", "slab"))
                  .applyInArrow(run, result))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", rule: MiningRule = MiningRule()) -> DataFrame:
    """Each anchor's hard negatives: ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``is_anchor``, a condition on the column
    ``id``, holds; all rows are candidates.  Scores are inner products of the
    components times ``rule.scale``, rounded down.  Higher scores come first,
    ties by smaller id.  An anchor's positives are its first other rows of the
    same label; a positive's negatives are the first rows of other labels whose
    score lies within the rule's percentages of the positive's.

    Rows with a null id, label or vector, or with a null or infinite component
    or NaN, take no part.  Rows that repeat an id count once.  Vectors of
    different lengths are compared as if the shorter one ended in zeros.
    Other columns are not read.
    """
    vectors = stage(usable_vectors(rows, id_column, vector_column, label_column, rule.scale), "vectors")
    total, asking = vectors.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slabs, crews = max(spread, ceil(total / SLAB_ROWS)), ceil(asking / GROUP_ANCHORS) or 1
    anchors = _clustered(vectors.filter(is_anchor), asking)

    anything = {"positive": 0, "positive_score": 0, "low": -(1 << 62), "high": 1 << 62}
    first = _search(anchors.select("*", *(F.lit(value).cast("bigint").alias(name) for name, value in anything.items())),
                    vectors, slabs, crews, True, rule.positives)
    by_score = (F.col("score").desc(), "other")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(*by_score))
    positives = (first.select("id", "other", "score", rank.alias("rank")).filter(F.col("rank") <= rule.positives)
                      .select("id", F.col("other").alias("positive"), F.col("score").alias("positive_score")))

    # No score lies between two growing shares of a negative one.
    low, high = f"(positive_score * {rule.least_percent} + 99) div 100", f"positive_score * {rule.most_percent} div 100"
    wanted = (anchors.join(positives.filter("positive_score >= 0"), "id")
                     .select("*", F.expr(low).alias("low"), F.expr(high).alias("high")))
    second = _search(wanted, vectors, slabs, crews, False, rule.negatives)
    rank = F.row_number().over(Window.partitionBy("id", "positive").orderBy(*by_score))
    return (second.select("*", rank.alias("rank")).filter(F.col("rank") <= rule.negatives)
                  .select(F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                          F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
