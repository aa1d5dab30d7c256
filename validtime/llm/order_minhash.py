"""Order MinHash fingerprints: text likeness that follows edit distance.

Plain MinHash compares sets of k-mers and cannot see that passages moved.
Order MinHash picks, for each of ``SKETCHES`` random orders, the few smallest
k-mers of a text, keeps them in the order of the text, and hashes that tuple.
Repeated k-mers are told apart by their occurrence number (first, second, ...).
The share of equal tuples between two texts then falls with their edit
distance, moved passages included.

K-mers are runs of ``KMER_UNITS`` units.  A unit is a word, or one character
of a script that writes without spaces.

All random orders come from one hash: order *i* ranks the k-mers clockwise
from the *i*-th of ``SKETCHES`` evenly spaced points of the hash circle.  So a
text is hashed and sorted once and each tuple is a binary search.  Everything
is a DataFrame expression over one row: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from validtime.llm.frames import count_below

SKETCHES = 32
TUPLE_KMERS = 2
KMER_UNITS = 2

# Thai, kana and Chinese characters, written without spaces between words.
_UNSPACED = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
UNIT_PATTERN = rf"[{_UNSPACED}]|[^\x20\x09-\x0D{_UNSPACED}]{{1,32}}"
#: Texts whose words are longer than this on average are cut by ``UNIT_PATTERN`` too.
LONG_WORDS = 64

# A sorted number holds 38 bits of a hash above 26 bits of a position in the text.
_PLACE_BITS = 26
_PLACE = (1 << _PLACE_BITS) - 1
_HASH = (1 << 64 - _PLACE_BITS) - 1


def _hash_and_place(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("bigint"))


def with_sketch(df: DataFrame, text: Column, output: str) -> DataFrame:
    """Add the array column ``output``: the ``SKETCHES`` tuple hashes of ``text``.

    Null counts as empty.  An empty text has an empty sketch; one of fewer
    than ``KMER_UNITS`` units is a single k-mer.  Equal texts have equal
    sketches.  Positions are counted up to 67 million units and start again
    from zero beyond that, which can only swap the order within a tuple.
    """
    whole, words, units, kmers, ranked, both = (
        f"{output}__{part}" for part in ("text", "words", "units", "kmers", "ranked", "points"))
    kept = df.columns
    text = F.coalesce(text, F.lit(""))
    df = df.select("*", text.alias(whole), F.split(text, r"[\x20\x09-\x0D]+").alias(words))

    # The words; single characters where a script has no spaces.
    cut = F.col(whole).rlike(f"[{_UNSPACED}]") | (F.length(whole) > LONG_WORDS * F.size(words))
    df = df.select("*", F.when(cut, F.regexp_extract_all(whole, F.lit(UNIT_PATTERN), F.lit(0)))
                         .otherwise(F.array_remove(words, "")).alias(units))

    # Every k-mer as hash and position, sorted, so that equal k-mers stand together in text order.
    def kmer(i: Column) -> Column:
        return _hash_and_place(F.xxhash64(*(F.get(units, i + j) for j in range(KMER_UNITS))),
                               i.bitwiseAND(F.lit(_PLACE)))

    last = F.greatest(F.size(units) - F.lit(KMER_UNITS), F.lit(0))
    df = df.select("*", F.when(F.size(units) > 0, F.sort_array(F.transform(F.sequence(F.lit(0), last), kmer)))
                         .otherwise(F.array().cast("array<bigint>")).alias(kmers))

    # Later occurrences of a k-mer get hashes of their own.
    def numbered(x: Column, i: Column) -> Column:
        own = F.shiftright(x, _PLACE_BITS)
        first = count_below(F.col(kmers), x.bitwiseAND(F.lit(~_PLACE)), F.size(kmers))
        again = _hash_and_place(F.xxhash64(own, i - first), x.bitwiseAND(F.lit(_PLACE)))
        return F.when(F.shiftright(F.get(kmers, i - 1), _PLACE_BITS) == own, again).otherwise(x)

    df = df.select("*", F.sort_array(F.transform(kmers, numbered)).alias(ranked))

    # From each starting point, the next few k-mers in hash order, put in text order and hashed.
    # A point's rank among the k-mers is its rank in a list that holds both, less the points before it.
    points = [(i - SKETCHES // 2) * ((1 << 64) // SKETCHES) for i in range(SKETCHES)]
    df = df.select("*", F.sort_array(F.concat(ranked, F.lit(points))).alias(both))
    size = F.size(both) - F.lit(SKETCHES)
    ranks = F.transform(F.lit(points), lambda point, i: F.array_position(both, point).cast("int") - 1 - i)

    def tuple_hash(rank: Column) -> Column:
        def chosen(j: Column) -> Column:
            x = F.get(ranked, (rank + j) % size)
            place = F.shiftleft(x.bitwiseAND(F.lit(_PLACE)), 64 - _PLACE_BITS)
            return place.bitwiseOR(F.shiftrightunsigned(x, _PLACE_BITS))

        few = F.transform(F.sequence(F.lit(0), F.least(size, F.lit(TUPLE_KMERS)) - 1), chosen)
        in_order = F.transform(F.array_sort(few), lambda x: x.bitwiseAND(F.lit(_HASH)))
        return F.xxhash64(in_order).bitwiseAND(F.lit(0xFFFF)).cast("int")

    sketch = F.when(size > 0, F.transform(ranks, tuple_hash))
    return df.select(*(F.col(f"`{c}`") for c in kept),
                     F.coalesce(sketch, F.array().cast("array<int>")).alias(output))


def sketch_text(sketch: Column) -> Column:
    """A sketch as text: four hex digits for each tuple, nothing for an empty text."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of equal tuples of two sketches, 0 to 1; two empty texts are alike, an empty and a full one are not."""
    same = F.size(F.filter(F.zip_with(one, other, lambda x, y: x.eqNullSafe(y)), lambda equal: equal))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), F.lit(1.0)).otherwise(same / F.lit(float(SKETCHES)))
