"""Toxicity scores from a subsequence string kernel.

Insults are disguised by gaps and extra characters ("i.d.i.o.t", "idxiot") and
by endings that no word list has.  A subsequence kernel sees through this: two
words are alike when they share ordered letter pairs, near pairs counting more
than far ones.  Short passages of a few words are described by their likeness
to some landmark words only (Nystroem's method): a passage is as much like a
landmark as the closest of its words.  A support vector machine on these
likenesses tells toxic passages from clean ones.

Labels are known for documents, not for passages.  All passages of a clean
document are clean; of a toxic one, at least one is toxic.  So training goes
in rounds: the machine picks the worst passage of every labelled document,
and is fitted again on what it has picked.  A document scores as high as its
worst passages, so neither its length nor its topic matters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from validtime.llm.frames import CHUNK_ROWS, map_chunks, stage, utf8
from validtime.llm.labelled import labelled_sample

#: Labelled documents that the model learns from, at most.
TRAINING_ROWS = 20_000
#: Words that passages are compared with, at most; half of them may speak for toxic texts.
LANDMARKS = 128
#: Toxic texts for each landmark of either clean kind: few examples bear few weights.
TEXTS_PER_LANDMARK = 100
#: Forms with the strongest evidence, from which the toxic landmarks are chosen.
CANDIDATES = 2_000
#: Landmarks of toxic texts are less alike than this.
APART = 0.5
#: Words of a passage.
PASSAGE = 3
#: Times that the worst passages are picked and learnt from.
ROUNDS = 4

#: Shortest and longest beginning of a word that may become a landmark, in letters.
STEM_LETTERS = 4, 8
#: Share of texts with an insult that are labelled toxic.
SURE = 0.95

LETTERS = 32
REACH = 4
DECAY = 0.6
#: The kernel is this power of the common letter pairs.
POWER = 5
#: Longer words are judged in overlapping pieces of this many letters.
LONGEST = 24
#: Words whose likenesses a task remembers.
REMEMBERED = 200_000
#: Passages that are compared at a time.
BLOCK = 8_192

_LETTER = re.compile(r"[^\W\d_]")
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalpha() and chr(c) not in "/|")
_APART = bytes.maketrans(b"/|", b"  ")
# Three or more single characters in a row, as in "i d i o t".
_SPACED = re.compile(rb"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")


def tokens(text: bytes) -> list[bytes]:
    """The words of a text in order, without marks and digits; words spelt with spaces are joined."""
    text = text.lower().translate(_APART, _MARKS)
    return _SPACED.sub(lambda spelt: spelt[0].replace(b" ", b"").replace(b"\t", b""), text).split()


def letters(token: bytes) -> str:
    """The letters of a word, in lower case."""
    word = token.decode("utf-8", "replace").lower()
    return word if word.isalpha() else "".join(_LETTER.findall(word))


def stems(word: str) -> set[str]:
    """The word and its beginnings."""
    shortest, longest = STEM_LETTERS
    return {word, *(word[:size] for size in range(shortest, min(longest, len(word)) + 1))}


def pieces(word: str) -> list[str]:
    """The word itself, or overlapping pieces of a long one."""
    if len(word) <= LONGEST:
        return [word]
    return [word[i:i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def letter_pairs(words: list[str]) -> np.ndarray:
    """One row for each word: the weights of its ordered letter pairs up to ``REACH`` apart, scaled to length one.

    The start and end of a word count as letters.
    """
    gap = "\x01" * REACH
    text = gap.join(f"\x00{word}\x00" for word in words)
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    latin = (points >= 97) & (points <= 122)
    # Accented letters share five codes; letters of other scripts spread over all.
    other = np.where(points < 0x250, 27 + points % 5, 1 + points % (LETTERS - 1))
    codes = np.where(latin, points - 96, np.where(points < 2, -points, other))
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 + REACH for word in words])[:len(points)]
    size = LETTERS * LETTERS
    places, weights = [], []
    for step in range(1, REACH + 1):
        first, second = codes[:-step], codes[step:]
        here = np.flatnonzero((first >= 0) & (second >= 0))
        places.append(owner[here] * size + first[here] * LETTERS + second[here])
        weights.append(np.full(len(here), DECAY ** (step - 1)))
    rows = np.bincount(np.concatenate(places), np.concatenate(weights), minlength=len(words) * size)
    rows = rows.astype(np.float32).reshape(len(words), size)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def likeness(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel between ``words`` and landmark words, 0 to 1: a power of their common letter pairs."""
    result = np.empty((len(words), len(landmarks)), dtype=np.float32)
    for start in range(0, len(words), 512):
        result[start:start + 512] = letter_pairs(words[start:start + 512]) @ landmarks.T
    return result ** POWER


@dataclass
class ToxicityModel:
    """Landmark words and their weights; ``scale`` and ``shift`` turn scores into probabilities."""

    landmarks: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    scale: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))
    shift: float = 0.0

    def passage_scores(self, features: np.ndarray) -> np.ndarray:
        """Signed distance of passages from the separating plane."""
        return features @ self.weights + self.bias

    def probability(self, worst: np.ndarray) -> np.ndarray:
        """Probability that texts are toxic, from the scores of their two worst passages."""
        return 1 / (1 + np.exp(-np.clip(worst @ self.scale + self.shift, -30, 30)))


class Scorer:
    """Scores texts and remembers the words it has seen."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.places: dict[bytes, int] = {}
        # Row 0 is like no landmark; it fills up the last passage of a text.
        self.features = np.zeros((1, len(model.landmarks)), dtype=np.float32)
        self.used = 1

    def _learn(self, new: set[bytes]) -> None:
        """Compute and remember the likenesses of new words."""
        spelt: dict[str, list[bytes]] = {}
        for token in new:
            spelt.setdefault(letters(token), []).append(token)
        parts = [pieces(word) for word in spelt]
        rows = likeness([piece for own in parts for piece in own], self.model.landmarks)
        rows = np.maximum.reduceat(rows, np.cumsum([0, *map(len, parts[:-1])]))
        if self.used + len(rows) > len(self.features):
            more = np.zeros((max(self.used + len(rows), 2 * len(self.features)), rows.shape[1]), dtype=np.float32)
            more[:self.used] = self.features[:self.used]
            self.features = more
        self.features[self.used:self.used + len(rows)] = rows
        for place, same in enumerate(spelt.values(), self.used):
            self.places.update(dict.fromkeys(same, place))
        self.used += len(rows)

    def passages(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The places of the words of all passages, one row each, and the first passage of each text.

        A text without words has one empty passage.
        """
        found = [tokens(text) for text in texts]
        words = set().union(*found)
        new = words.difference(self.places)
        if self.used + len(new) > REMEMBERED and self.used > 1:
            self.places, self.used, new = {}, 1, words
        if new:
            self._learn(new)
        counts = np.array([max(1, -(-len(own) // PASSAGE)) for own in found])
        starts = np.cumsum(counts) - counts
        places = np.zeros(counts.sum() * PASSAGE, dtype=np.int64)
        for start, own in zip((starts * PASSAGE).tolist(), found):
            places[start:start + len(own)] = [self.places[token] for token in own]
        return places.reshape(-1, PASSAGE), starts

    def likenesses(self, passages: np.ndarray) -> np.ndarray:
        """The likeness of each passage to the landmarks: that of its closest word."""
        features = self.features[passages[:, 0]]
        for place in range(1, PASSAGE):
            np.maximum(features, self.features[passages[:, place]], out=features)
        return features

    def worst_passages(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the two worst passages of each text, between -2 and 2, and the likenesses of the worst.

        -2 also stands for a missing second passage.
        """
        passages, starts = self.passages(texts)
        scores = np.concatenate([self.model.passage_scores(self.likenesses(passages[i:i + BLOCK]))
                                 for i in range(0, len(passages), BLOCK)])
        worst = np.full((len(texts), 2), -2.0)
        picked = np.empty(len(texts), dtype=np.int64)
        for row, (start, end) in enumerate(zip(starts, [*starts[1:], len(scores)])):
            own = scores[start:end]
            picked[row] = start + own.argmax()
            worst[row, :min(2, len(own))] = np.partition(own, -2)[:-3:-1] if len(own) > 1 else own
        return np.clip(worst, -2.0, 2.0), self.likenesses(passages[picked])


def fit_plane(features: np.ndarray, labels: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps; both classes weigh the same.

    ``cost`` is the weight of a positive example.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    y = np.where(labels, 1.0, -1.0)
    weight = cost * np.where(labels, 1.0, labels.sum() / (~labels).sum())
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6

    def loss(plane: np.ndarray) -> float:
        return plane @ ridge @ plane + weight @ np.maximum(0, 1 - y * (x @ plane)) ** 2

    plane = np.zeros(x.shape[1])
    least = loss(plane)
    for _ in range(50):
        inside = y * (x @ plane) < 1
        own, w = x[inside], weight[inside]
        step = np.linalg.solve(ridge + own.T @ (own * w[:, None]), own.T @ (w * y[inside])) - plane
        while (now := loss(plane + step)) > least and np.abs(step).max() > 1e-9:
            step /= 2
        if now > least * (1 - 1e-6):
            break
        plane, least = plane + step, now
    return plane[:-1], float(plane[-1])


def fit_probability(model: ToxicityModel, worst: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Logistic regression from the scores of the worst passages to the documents' labels."""
    x = np.hstack([worst, np.ones((len(worst), 1))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 1e-2 * w
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(3), slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    model.scale, model.shift = np.maximum(w[:2], 0), float(w[2])
    return model


def count_forms(sample: DataFrame) -> DataFrame:
    """``(form, word, texts, toxic)``: in how many texts of each kind words and their beginnings stand."""

    def spell(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, texts, toxic = set(), Counter(), Counter()
        for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
            own = {word for token in set(tokens(text)) if len(word := letters(token)) > 1}
            forms = set().union(*map(stems, own))
            words |= own
            texts.update(forms)
            if label:
                toxic.update(forms)
        return pa.record_batch([pa.array(texts, pa.string()), pa.array([form in words for form in texts], pa.bool_()),
                                *(pa.array([count[form] for form in texts], pa.int64()) for count in (texts, toxic))],
                               names=["form", "word", "texts", "toxic"])

    return (map_chunks(sample.select("text", "label"), spell, "form string, word boolean, texts bigint, toxic bigint")
            .groupBy("form").agg(F.max("word").alias("word"), F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")))


def choose_landmarks(forms: DataFrame, total: int, toxic: int) -> tuple[list[str], list[float]]:
    """Landmark words, and for each the evidence (log odds) that it is an insult, or 0.

    Up to half of them are the strongest forms of toxic texts that are not too
    much alike.  Their evidence must outweigh the number of forms it was found
    among; failing that, the strongest form counts.  The others are usual words
    and any words of clean texts.
    """
    # Where nearly all texts are toxic, words still tell little more than the share does.
    share = min(toxic / total, SURE - 0.01)
    odds = (F.col("toxic") * F.lit(math.log(SURE / share))
            + (F.col("texts") - F.col("toxic")) * F.lit(math.log((1 - SURE) / (1 - share))))
    forms = forms.withColumn("odds", odds)
    ranked = (forms.filter("odds > 0").orderBy(F.desc("odds"), F.desc(F.length("form")), "form")
                   .limit(CANDIDATES).select("form", "odds").collect())
    if not ranked:
        return [], []
    chance = math.log(forms.count())
    ranked = [r for r in ranked if r[1] > chance] or ranked[:1]
    pairs = letter_pairs([r[0] for r in ranked])
    chosen: list[int] = []
    for i in range(len(ranked)):
        if len(chosen) < LANDMARKS // 2 and (not chosen or (pairs[chosen] @ pairs[i]).max() ** POWER < APART):
            chosen.append(i)
    clean = forms.filter("word AND odds <= 0")
    size = min(LANDMARKS // 4, toxic // TEXTS_PER_LANDMARK)
    usual = clean.orderBy(F.desc("texts"), "form").limit(size).select("form").collect()
    other = clean.orderBy(F.xxhash64("form"), "form").limit(size).select("form").collect()
    rest = list(dict.fromkeys(r[0] for r in [*usual, *other]))
    return [ranked[i][0] for i in chosen] + rest, [ranked[i][1] for i in chosen] + [0.0] * len(rest)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``TRAINING_ROWS`` labelled documents are used, chosen by a hash of
    their id.  Without labelled documents of both kinds, or without words that
    toxic ones hold more often, there is no model.
    """
    sample = stage(labelled_sample(docs, labels, "toxic", TRAINING_ROWS), "labelled")
    total, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return None
    marks, evidence = choose_landmarks(stage(count_forms(sample), "forms"), total, toxic)
    if not marks:
        return None
    landmarks = letter_pairs([mark[:LONGEST] for mark in marks])
    values, vectors = np.linalg.eigh(((landmarks @ landmarks.T) ** POWER).astype(float))
    kept = values > 1e-3 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    # At first the worst passage is the one most like the forms with the strongest evidence.
    model = ToxicityModel(landmarks, (np.array(evidence) / max(evidence)).astype(np.float32))
    clean = np.empty((0, len(marks)), dtype=np.float32)
    for _ in range(ROUNDS):
        _, features, bad = pick_worst(sample, model)
        clean = np.unique(np.concatenate([clean, features[~bad]]), axis=0)
        examples = np.concatenate([features[bad], clean]) @ root
        plane, model.bias = fit_plane(examples, np.arange(len(examples)) < bad.sum())
        model.weights = (root @ plane).astype(np.float32)
    worst, _, bad = pick_worst(sample, model)
    return fit_probability(model, worst, bad.astype(float))


def pick_worst(sample: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each labelled text: scores of its two worst passages, likenesses of the worst, and whether it is toxic."""

    @_per_task
    def pick(scorer: Scorer, batch: pa.RecordBatch) -> pa.RecordBatch:
        worst, features = scorer.worst_passages(utf8(batch.column(0)))
        return pa.record_batch([batch.column(1), pa.array([row.tobytes() for row in worst], pa.binary()),
                                pa.array([row.tobytes() for row in features], pa.binary())],
                               names=["label", "worst", "features"])

    rows = (sample.select("text", "label").mapInArrow(lambda batches: pick(batches, model),
                                                      "label bigint, worst binary, features binary").toArrow())
    worst = np.frombuffer(b"".join(rows["worst"].to_pylist())).reshape(-1, 2)
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), dtype=np.float32).reshape(len(worst), -1)
    return worst, features, rows["label"].to_numpy() == 1


def _per_task(function):
    """Run ``function(scorer, batch)`` on small slices, with one word memory for each task."""

    def run(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                yield function(scorer, batch.slice(start, CHUNK_ROWS))

    return run


def score_worst_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, worst, second)``: scores of the two worst passages of each text."""

    @_per_task
    def score(scorer: Scorer, batch: pa.RecordBatch) -> pa.RecordBatch:
        worst, _ = scorer.worst_passages(utf8(batch.column(1)))
        return pa.record_batch([batch.column(0), pa.array(worst[:, 0]), pa.array(worst[:, 1])],
                               names=["doc_id", "worst", "second"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
                .mapInArrow(lambda batches: score(batches, model), "doc_id bigint, worst double, second double"))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``(doc_id, score)``: the probability, 0 to 1, that each text is toxic.

    Every row of ``docs`` gives one row.  Null and empty texts have no words
    and score lowest.  Without a model every score is 0.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(0.0).alias("score"))
    (one, two), shift = model.scale.tolist(), model.shift
    power = F.col("worst") * F.lit(one) + F.col("second") * F.lit(two) + F.lit(shift)
    return score_worst_passages(docs, model).select("doc_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-power))).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    if model is None:
        return docs
    place = docs.columns.index("text")

    @_per_task
    def keep(scorer: Scorer, batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.probability(scorer.worst_passages(utf8(batch.column(place)))[0])
        return batch.filter(pa.array(scores < limit))

    return docs.mapInArrow(lambda batches: keep(batches, model), docs.schema)
