"""Mixing sources to target weights.

Every source gets a share of the mix.  A source's repetition rate is its
target over its size in words.  Each of its documents is taken floor(rate)
times, and once more with a probability equal to the rest, decided by a hash
of its id.  Reruns therefore take the same documents.

Such draws leave a source of few documents well off its target.  So every
source draws with ``DRAWS`` seeds in one pass over the sizes, and keeps the
seed whose sum comes closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from validtime.llm.frames import stage

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
MIX_SHARE = 1.5
#: Most times that a source may be repeated.
MOST_REPEATS = 2.0
#: Seeds that each source tries.
DRAWS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, mix_share: float = MIX_SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row for each source.

    Sources take their weights in the order of their names, null last.  No
    target exceeds ``most_repeats`` times its source; what that cuts off is
    shared again by weight.  The result is a common level: each source gets
    its weight times the level, or its limit if that is less.  With sources
    sorted by limit over weight, the level follows from running sums.  The
    windows hold one row for each source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.select("*", F.get(F.lit([float(w) for w in weights]), place).alias("weight"))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(most_repeats))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * F.lit(mix_share)
    level = (wanted - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    # The first source whose share stays within its limit sets the level; later rows give lower ones.
    fits = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(fits * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target"))


def _copies(seed: Column | int) -> Column:
    """How often a document is taken, by its source's rate and a hash of the seed and its id."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # 53 bits of the hash as a number from 0 to 1.
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, "doc_id"), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")


def _with_goals(docs: DataFrame, targets: DataFrame) -> DataFrame:
    goals = targets.withColumnRenamed("source", "__source")
    return docs.join(goals, docs["source"].eqNullSafe(goals["__source"])).drop("__source")


def with_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document."""
    return _with_goals(docs, targets).withColumn("copies", _copies(F.col("seed"))).drop("seed")


def _closest_seeds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` each source's ``seed`` whose draw comes closest to its target."""
    draws = [F.sum(F.col("size") * _copies(seed)).alias(f"draw_{seed}") for seed in range(DRAWS)]
    misses = F.array(*(F.struct(F.abs(F.col(f"draw_{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed"))
                       for seed in range(DRAWS)))
    return (_with_goals(sizes, targets).groupBy("source", "source_size", "target").agg(*draws)
            .select("source", "source_size", "target", F.array_min(misses)["seed"].alias("seed")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` of every row, stored so that words are counted once."""
    return stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def targets_of(sizes: DataFrame) -> DataFrame:
    """Targets and seeds of the sources of ``sizes``, written out so that Spark knows their size."""
    totals = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    return stage(_closest_seeds(sizes, stage(source_targets(totals), "source-targets")), "source-seeds")


def mix_report(docs: DataFrame) -> DataFrame:
    """For each document its size, its source's size and target, and the words that the mix takes of it.

    Every row gives one row; null texts have size 0, null is a source of its own.
    """
    sizes = document_sizes(docs)
    return with_copies(sizes, targets_of(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    columns = docs.columns
    keys = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("__row"), "doc_id", "source")
    rows = with_copies(keys, targets_of(document_sizes(docs)))
    return (rows.select("__row", F.explode(F.sequence(F.lit(0), F.col("copies"))).alias("__copy"))
                .filter("__copy > 0").select(*(F.col("__row").getField(c).alias(c) for c in columns)))
