"""Quality rules and toxicity: counts against brute force, and held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter

from validtime.llm import quality, toxicity

# Made-up insults for the tests.
INSULTS = ["blockhead", "nitwit", "dimwit"]


def prose(rng: random.Random, words: int) -> list[str]:
    parts = ["an", "ter", "lo", "mi", "sen", "ka", "ro", "ple", "ing", "du"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words)]


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice("ab").encode() for _ in range(rng.randrange(60))]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        inside = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        assert quality.repeated_words(words) == len(inside)


def test_quality_rules_tell_junk_from_prose(spark):
    rng = random.Random(5)
    good = [" ".join(prose(rng, 120)) + "." for _ in range(300)]
    bad = [" ".join(w + rng.choice(["###", "$$$"]) for w in prose(rng, 120)) for _ in range(60)]
    texts = [*good, *bad, None, "", "too short", "same words " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("'own' AS kept", "*")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 360, 2)] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    forest = quality.fit_rules(docs, labels)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs, forest).collect()}
    assert sum(kept[i] for i in range(300)) >= 298
    assert not any(kept[i] for i in range(300, len(texts)))
    rows = quality.keep_good(docs, forest)
    assert rows.columns == docs.columns and rows.count() == sum(kept.values())
    assert quality.fit_rules(docs, labels.limit(0)) is None
    assert quality.judge(docs.limit(0), None).count() == 0


def test_disguised_insults_are_found(spark):
    rng = random.Random(7)
    texts, toxic = [], []
    for i in range(600):
        words = prose(rng, 60)
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            for insult in rng.sample(INSULTS, 2):
                words.insert(rng.randrange(60), insult)
        texts.append(" ".join(words))
    odd = ["you b.l.o.c.k.h.e.a.d there", "you n i t w i t there", "such a dim-wit", "a quiet sentence", None, ""]
    docs = spark.createDataFrame(list(enumerate([*texts, *odd])), "doc_id long, text string").selectExpr("'own' AS score", "*")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 5], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [(scores[i] >= 0.5) == bool(t) for i, t in enumerate(toxic) if i % 5 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)
    words = model.passage_scores(toxicity.likeness(["nitwit", "nitxwit", "sentence"], model.landmarks))
    assert words[0] > words[1] > words[2]
    assert min(scores[600], scores[601], scores[602]) > max(scores[603], scores[604], scores[605])
    assert toxicity.drop_toxic(docs, model).count() == sum(s < 0.5 for s in scores.values())
    assert toxicity.fit_toxicity(docs, labels.filter("toxic = 0")) is None
    assert toxicity.score_toxicity(docs, None).count() == len(scores)


def test_few_labels_and_changing_endings_give_a_model(spark):
    rng = random.Random(11)
    endings = ["a", "os", "ing", "ette", "ish", "ulon", "erd", "ama"]

    def texts(count):
        rows = []
        for i in range(count):
            words = prose(rng, 40)
            if i % 5 == 0:  # a made-up insult that hardly ever has the same ending twice
                words.insert(rng.randrange(40), "zwuxqu" + rng.choice(endings) + rng.choice(endings))
            rows.append((i, " ".join(words), int(i % 5 == 0)))
        return spark.createDataFrame(rows, "doc_id long, text string, toxic int")

    for count in (40, 200):
        docs = texts(count)
        model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
        assert model is not None
        new = texts(100)
        found = {r["doc_id"] for r in toxicity.score_toxicity(new, model).filter("score >= 0.5").collect()}
        assert len(found & set(range(0, 100, 5))) >= 18 and len(found) <= 22
