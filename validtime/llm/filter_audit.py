"""How the filters of a corpus interact, in every order they could run in.

Five filters judge each text on its own merits:

* ``A`` too short: under 100 words;
* ``B`` repetitive: fewer than 80 distinct words in 100;
* ``C`` shouting: over 10 capitals (A-Z) in 100 characters;
* ``D`` symbols: any of ``#$%&*|``;
* ``E`` copy: identical to the text of a document with a smaller id.

A document's failures are one bit each.  Copies come from an existential
self-join: a document is one if a row with the same text hash, the same text
and a smaller id exists.  Its id is then put beside the failures found in the
text itself, and one aggregation by id combines the bits.  However large the
corpus, at most 32 combinations a part remain, and every order of the filters
can be worked out from their counts.

Only texts whose hash occurs twice take part in the self-join, and the side
that is searched holds each distinct text once, with its smallest id.  So a
text with very many copies meets one row and not all the others.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
_COPY, _GOOD, _TOXIC = 16, 32, 64


def text_failures(text: Column, words: Column) -> Column:
    """Bits of the filters A to D that a text fails; ``words`` are its words."""
    failed = (F.size(words) < 100,
              100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
              100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
              text.rlike(r"[#$%&*|]"))
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def copies(docs: DataFrame) -> DataFrame:
    """Ids (``doc_id``) whose text some smaller id has too; a null text equals an empty one."""
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    # Keys grouped as one value are shuffled again for the join, which lets Spark split a hot text over tasks.
    repeated = (texts.groupBy(F.struct("hash").alias("key")).agg(F.count(F.lit(1)).alias("n"))
                     .filter("n > 1").select("key.hash"))
    texts = texts.join(repeated, "hash", "left_semi")
    first = (texts.groupBy(F.struct("hash", "text").alias("key")).agg(F.min("doc_id").alias("first"))
                  .select("key.hash", "key.text", "first"))
    same = (texts["hash"] == first["hash"]) & (texts["text"] == first["text"])
    return texts.join(first, same & (first["first"] < texts["doc_id"]), "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents by language and combination of failed filters.

    Rows that repeat an id are one document that fails whatever any of them
    fails; rows without an id are documents of their own and never copies.
    A document is good or toxic if any label of its id says so.
    """
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    text = F.coalesce("text", F.lit(""))
    judged = (docs.select("doc_id", own.alias("row"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
                  .select("*", F.array_remove(F.split("text", SPACE), "").alias("words"))
                  .select("doc_id", "row", "part", text_failures(F.col("text"), F.col("words")).alias("bits")))
    marks = F.when(F.col("quality") == 1, _GOOD).otherwise(0) + F.when(F.col("toxic") == 1, _TOXIC).otherwise(0)
    others = copies(docs).select("doc_id", F.lit(_COPY).alias("bits")).union(
        labels.filter("doc_id IS NOT NULL").select("doc_id", marks))
    rows = judged.unionByName(others, allowMissingColumns=True)
    documents = (rows.groupBy("doc_id", "row").agg(F.min("part").alias("part"), F.bit_or("bits").alias("bits"))
                     .filter("part IS NOT NULL"))
    return (documents.groupBy("part", F.col("bits").bitwiseAND(F.lit(_GOOD - 1)).alias("failed"))
                     .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("bits").bitwiseAND(F.lit(_GOOD)) > 0).alias("good"),
                          F.count_if(F.col("bits").bitwiseAND(F.lit(_TOXIC)) > 0).alias("toxic")))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, for each language.

    ``docs`` has ``doc_id``, ``text`` and ``lang`` (null: an empty part);
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  Other columns are
    not read.  An empty corpus has no parts and gives no rows.

    One row for each ``part``, ``filter_order`` and ``step``, with numbers of
    documents: ``kept`` after the step; ``removed`` by it; ``redundant``, which
    fail its filter but were gone before; ``unique_fails``, which fail no other
    filter; ``good_lost`` and ``toxic_lost`` among the removed; and ``shapley``,
    the filter's removals summed over all orders.
    """
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    own = sum((F.when(F.col("letter") == letter, bit).otherwise(0) for letter, bit in bits.items()), F.lit(0))
    earlier = sum((F.when(F.instr("filter_order", letter) < F.col("step"), bit).otherwise(0)
                   for letter, bit in bits.items()), F.lit(0))
    steps = (failure_counts(docs, labels).select("*", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .select("*", F.substring("filter_order", F.col("step"), F.lit(1)).alias("letter"))
             .select("*", own.alias("own"), earlier.alias("earlier")))
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    counts = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"))
    shares = counts.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return counts.join(shares, ["part", "letter"]).drop("letter")


#: The same audit as one SQL statement over the tables ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
words AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
failures AS (
  SELECT doc_id, part, {
    'A': len(words) < 100,
    'B': 100 * len(list_distinct(words)) < 80 * len(words),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS fails
  FROM words),
judged AS (
  SELECT f.part, f.fails, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
  FROM failures f LEFT JOIN labels l USING (doc_id)),
combinations AS (
  SELECT part, list_filter(['A', 'B', 'C', 'D', 'E'], lambda x: CASE x
           WHEN 'A' THEN fails.A WHEN 'B' THEN fails.B WHEN 'C' THEN fails.C WHEN 'D' THEN fails.D ELSE fails.E END) AS failed,
         count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
  FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (
  SELECT filter_order, CAST(step AS INTEGER) AS step, filter_order[step] AS own,
         string_split(filter_order[1:step - 1], '') AS earlier
  FROM orders, range(1, 6) r(step)),
counts AS (
  SELECT part, filter_order, step, own,
         sum(n) FILTER (NOT list_contains(failed, own) AND NOT list_has_any(failed, earlier)) AS kept,
         sum(n) FILTER (list_contains(failed, own) AND NOT list_has_any(failed, earlier)) AS removed,
         sum(n) FILTER (list_contains(failed, own) AND list_has_any(failed, earlier)) AS redundant,
         sum(n) FILTER (failed = [own]) AS unique_fails,
         sum(good) FILTER (list_contains(failed, own) AND NOT list_has_any(failed, earlier)) AS good_lost,
         sum(toxic) FILTER (list_contains(failed, own) AND NOT list_has_any(failed, earlier)) AS toxic_lost
  FROM combinations, steps GROUP BY ALL)
SELECT part, filter_order, step, CAST(coalesce(kept, 0) AS BIGINT) AS kept, CAST(coalesce(removed, 0) AS BIGINT) AS removed,
       CAST(coalesce(redundant, 0) AS BIGINT) AS redundant, CAST(coalesce(unique_fails, 0) AS BIGINT) AS unique_fails,
       CAST(coalesce(good_lost, 0) AS BIGINT) AS good_lost, CAST(coalesce(toxic_lost, 0) AS BIGINT) AS toxic_lost,
       CAST(coalesce(sum(removed) OVER (PARTITION BY part, own), 0) AS BIGINT) AS shapley
FROM counts
"""
