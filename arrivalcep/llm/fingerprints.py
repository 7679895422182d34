"""Order MinHash fingerprints, with DataFrame functions only.

A fingerprint samples a text's word k-mers.  Repeated k-mers are numbered, so
that each occurrence counts.  A hash deals all k-mers into cells, and each cell
keeps its smallest ones in the order in which they stand in the text.  The hash
of such a tuple agrees between two texts only if they share its k-mers in the
same order, so agreement falls with the edit distance and not just with the
overlap of the k-mer sets.

One pass over a text fills all cells, where independent hash functions would
need a pass each.

Scripts without blanks, such as Chinese or Japanese, have k-mers of characters.

Odd input: null and empty texts have an empty fingerprint, alike to each other
only; texts with fewer words than a k-mer count as one k-mer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.llm.documents import let
from arrivalcep.operators.positions import with_order_ranges

KMER_WORDS = 5
#: 2**CELL_BITS tuples in a fingerprint.
CELL_BITS = 7
#: Letters of scripts that put no blanks between words; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Documents in a range of ids at least, and how many ranges there are at most.
RANGE_ROWS, MOST_RANGES = 100, 20_000
#: k-mers in a tuple.
TUPLE = 2


def _kmers(text: Column) -> Column:
    """A hash for each k-mer, in text order."""
    spaced = F.when(F.rlike(text, F.lit(UNSPACED)), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    words = F.filter(F.split(spaced, r"[ \t-\r]+"), lambda w: w != "")
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (KMER_WORDS - 1), F.lit(1))),
            lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, KMER_WORDS))),
        )
    ))


def _placed(value: Column, place: Column, count: Column) -> Column:
    """A hash whose lower bits, as many as ``count`` needs, hold a place."""
    room = _room(count)
    return value.bitwiseAND(-room).bitwiseOR(place.cast("long"))


def _room(count: Column) -> Column:
    return F.expr("1L") * F.pow(F.lit(2), F.length(F.bin(count))).cast("long")


def _numbered(kmers: Column) -> Column:
    """An ordering hash for each k-mer and the number of its occurrence, with its place in the lower bits."""
    count = F.size(kmers)

    def runs(ordered: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), count - 1),
            lambda j: (j == 0) | (F.get(ordered, j)["kmer"] != F.get(ordered, j - 1)["kmer"]),
        )
        return let(starts, lambda begin: F.flatten(F.transform(begin, lambda a, r: F.transform(
            F.slice(ordered, a + 1, F.coalesce(F.get(begin, r + 1), count) - a),
            lambda x, occurrence: _placed(F.xxhash64(x["kmer"], occurrence), x["place"], count),
        ))))

    repeated = F.sort_array(F.transform(kmers, lambda x, i: F.struct(x.alias("kmer"), i.alias("place"))))
    once = F.transform(kmers, lambda x, i: _placed(F.xxhash64(x, F.lit(0)), i, count))
    return F.when(F.size(F.array_distinct(kmers)) == count, once).otherwise(let(repeated, runs))


def fingerprint(text: Column) -> Column:
    """``array<bigint>``: a tuple's hash for each filled cell; its lower bits name the cell."""

    def cell(x: Column) -> Column:
        return F.shiftright(x, 64 - CELL_BITS)

    def tuples(kmers: Column, least: Column) -> Column:
        room = _room(F.size(kmers)) - 1

        def hashed(x: Column, j: Column) -> Column:
            mates = F.filter(F.slice(least, j + 1, TUPLE), lambda y: cell(y) == cell(x))
            in_order = F.transform(
                F.array_sort(F.transform(mates, lambda y: y.bitwiseAND(room))), lambda place: F.get(kmers, place.cast("int"))
            )
            name = cell(x).bitwiseAND((1 << CELL_BITS) - 1)
            return F.when((j == 0) | (cell(F.get(least, j - 1)) != cell(x)), F.xxhash64(in_order).bitwiseAND(-1 << CELL_BITS).bitwiseOR(name))

        return F.array_compact(F.transform(least, hashed))

    def cells(kmers: Column) -> Column:
        return let(F.sort_array(_numbered(kmers)), lambda ordered: let(
            F.filter(ordered, lambda x, j: (j < TUPLE) | (cell(F.get(ordered, j - TUPLE)) != cell(x))),
            lambda least: tuples(kmers, least),
        ))

    return let(_kmers(F.coalesce(text, F.lit(""))), lambda k: F.when(F.size(k) > 0, cells(k)).otherwise(F.array().cast("array<bigint>")))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal tuples among the cells that either fingerprint fills, 0 to 1."""

    def names(x: Column) -> Column:
        return F.transform(x, lambda v: v.bitwiseAND((1 << CELL_BITS) - 1))

    filled = F.size(F.array_union(names(one), names(other)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / filled)


def as_text(fingerprint_: Column) -> Column:
    return F.array_join(F.transform(fingerprint_, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def with_next(texts: DataFrame) -> DataFrame:
    """``id, text, print, next``: each text with its fingerprint, and both of the next smaller id.

    Behind the smallest id follows the largest.  Texts are shuffled once, into
    ranges of ids; from one range to the next only a single row is handed over.
    """
    size = max(RANGE_ROWS, texts.count() // MOST_RANGES)
    ranged = with_order_ranges(texts, [], "id", size).withColumnRenamed("_cb", "range").repartition("range")
    printed = lambda rows: rows.select("range", "id", "text", fingerprint(F.col("text")).alias("print"))
    heads = printed(ranged.groupBy("range").agg(F.max_by(F.struct("id", "text"), "id").alias("head")).select("range", "head.*"))
    falling = Window.orderBy(F.desc("range"))
    after = heads.select("range", F.coalesce(F.lead("range").over(falling), F.first("range").over(falling)).alias("next_range"))
    row = F.struct("id", "text", "print")
    behind = after.join(heads.select(F.col("range").alias("next_range"), row.alias("head")), "next_range").drop("next_range")
    within = F.lead(row).over(Window.partitionBy("range").orderBy(F.desc("id")))
    return printed(ranged).withColumn("within", within).join(behind, "range").select(
        "id", "text", "print", F.coalesce("within", "head").alias("next")
    )


def swapped_half(text: Column, following: Column) -> Column:
    """``text`` with its last half replaced by the beginning of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))
