"""Which tokens of two vocabularies cover the same stretches of a text.

Both vocabularies encode the text with a space before it.  Wherever a token of
each ends at the same byte, the text can be cut.  Cuts are found by divide and
conquer: in each interval of tokens the end nearest the middle that the other
vocabulary shares is located by bisection, and both halves are divided in
turn.  An interval without such an end is a leaf: its tokens form one group.
All intervals of one depth are searched together, over many texts at once.

Tokens of one group are linked.  How many documents link a pair of ids tells
which ids correspond between the vocabularies.

Odd input: null and empty texts, and texts that one vocabulary changes (it
normalises characters), have no tokens and no groups; rows without an id are
left out; of a repeated id one row counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcep.llm.documents import batch, in_parts, map_batches, texts_of
from arrivalcep.llm.vocabularies import WordEncoder, byte_level, pieces, shared_file
from arrivalcep.operators.small_join import MAX_BROADCAST_ROWS, join_small

#: Links of one group that are written out singly; larger groups are counted by distinct ids.
LISTED_LINKS = 1 << 16


def shared_cuts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in ``a`` of values that ``b`` has too; both ascend."""
    found, low, high = [np.zeros(0, np.int64)], np.zeros(1, np.int64), np.array([len(a)])
    low, high, step = low[high > 0], high[high > 0], np.zeros(int(len(a) > 0), np.int64)
    while len(low):
        # From the middle outwards: one to the left, one to the right, two to the left, ...
        middle, left, right = (low + high) // 2, (step + 1) // 2, step // 2
        at = np.where(step % 2 == 1, middle - left, middle + right)
        near = np.minimum(np.searchsorted(b, a[at]), len(b) - 1)
        hit = b[near] == a[at]
        found.append(at[hit])
        again = ~hit & (step + 1 < high - low)
        # What lies between the middle and the cut is known to be no cut.
        halves_low = np.concatenate([low[hit], (middle + right + 1)[hit]])
        halves_high = np.concatenate([(middle - left)[hit], high[hit]])
        open_ = halves_low < halves_high
        low = np.concatenate([low[again], halves_low[open_]])
        high = np.concatenate([high[again], halves_high[open_]])
        step = np.concatenate([step[again] + 1, np.zeros(int(open_.sum()), np.int64)])
    return np.sort(np.concatenate(found))


class Alignment:
    """Tokens and groups of some texts, one after the other.

    ``a`` and ``b`` are token ids, ``a_at`` and ``b_at`` where each text's begin;
    ``a_end`` and ``b_end`` where each group ends, ``group_at`` where each text's begin.
    """

    def __init__(self, texts: list[str], first: WordEncoder, second: WordEncoder):
        nothing, found = np.zeros(0, np.uint32), []
        for text in texts:
            pair = (first.encode_after_space(text), second.encode_after_space(text)) if text else (None, None)
            found.append(pair if pair[0] is not None and pair[1] is not None else (nothing, nothing))
        (self.a, self.a_at), (self.b, self.b_at) = (
            (np.concatenate([nothing, *own]).astype(np.int64), np.cumsum([0, *map(len, own)])) for own in (list(zip(*found, strict=True)) or [(), ()])
        )
        a_ends, b_ends = np.cumsum(first.sizes[self.a]), np.cumsum(second.sizes[self.b])
        last = shared_cuts(a_ends, b_ends)
        self.a_end, self.b_end = last + 1, np.searchsorted(b_ends, a_ends[last]) + 1
        self.group_at = np.searchsorted(self.a_end, self.a_at, "right")
        self.in_a, self.in_b = np.diff(self.a_end, prepend=0), np.diff(self.b_end, prepend=0)

    def digests(self, words: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; nothing for a text without tokens."""
        groups = np.arange(len(self.a_end))
        # A token stands behind those of earlier groups and, in its group, B's behind A's.
        parts = np.empty(len(self.a) + len(self.b), object)
        for ids, ends, place, table, last in (
            (self.a, self.a_end, np.arange(len(self.a)) + np.repeat(self.b_end - self.in_b, self.in_a), words[0], 1),
            (self.b, self.b_end, np.arange(len(self.b)) + np.repeat(self.a_end, self.in_b), words[1], 2),
        ):
            mark = np.zeros(len(ids), np.int64)
            mark[ends[groups] - 1] = last
            parts[place] = table[ids * 3 + mark]
        bounds = self.a_at + self.b_at
        texts = (b"".join(parts[s:e].tolist())[:-1] for s, e in zip(bounds[:-1], bounds[1:], strict=True))
        return [hashlib.sha256(t).hexdigest() if t else "" for t in texts]

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its distinct linked pairs, as ``a << 32 | b``, and how often each is linked."""
        size = self.in_a * self.in_b
        large = size > LISTED_LINKS
        with_b = np.repeat(np.where(large, 0, self.in_b), self.in_a)  # for each token of A, its partners
        begin = np.cumsum(with_b) - with_b
        partner = np.arange(with_b.sum()) + np.repeat(np.repeat(self.b_end - self.in_b, self.in_a) - begin, with_b)
        pairs = np.repeat(self.a << 32, with_b) | self.b[partner]
        bounds = np.concatenate([begin, [len(pairs)]])[self.a_at]
        for k in range(len(self.a_at) - 1):
            found, times = np.unique(pairs[bounds[k] : bounds[k + 1]], return_counts=True)
            for g in np.flatnonzero(large[self.group_at[k] : self.group_at[k + 1]]) + self.group_at[k]:
                ids_a, n_a = np.unique(self.a[self.a_end[g] - self.in_a[g] : self.a_end[g]], return_counts=True)
                ids_b, n_b = np.unique(self.b[self.b_end[g] - self.in_b[g] : self.b_end[g]], return_counts=True)
                both = np.concatenate([found, (ids_a[:, None] << 32 | ids_b).ravel()])
                counts = np.concatenate([times, np.outer(n_a, n_b).ravel()])
                found, where = np.unique(both, return_inverse=True)
                times = np.bincount(where, counts, len(found)).astype(np.int64)
            yield found, times


def _marked(encoder: WordEncoder, marks: str) -> np.ndarray:
    """Each id in decimals before each of the marks."""
    return np.array([f"{i}{m}".encode() for i in range(len(encoder.spelled)) for m in marks], object)


def _lists(arrays: list[np.ndarray], kind: type) -> pa.Array:
    flat = np.concatenate([np.zeros(0, kind), *arrays]).astype(kind)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(flat))


def _aligned(docs: DataFrame, byte_file: str, piece_file: str, schema: str, columns) -> DataFrame:
    spark = docs.sparkSession
    contents = shared_file(spark, byte_file), shared_file(spark, piece_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = byte_level(contents[0].value, plain_specials=True), pieces(contents[1].value)
        make = columns(*encoders)
        for b in batches:
            at = 0
            for part in in_parts(b["text"]):
                yield make(b["id"][at : at + len(part)], Alignment(part.to_pylist(), *encoders))
                at += len(part)

    return map_batches(texts_of(docs), align, schema)


def aligned_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``(id, groups)``: each text's groups in order, with the token ids of both vocabularies."""

    def columns(*_):
        def make(ids: pa.Array, found: Alignment) -> pa.RecordBatch:
            sides = [
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(own.astype(np.int32)))
                for own, ends in ((found.a, found.a_end), (found.b, found.b_end))
            ]
            groups = pa.StructArray.from_arrays(sides, ["a", "b"])
            return batch(id=ids, groups=pa.ListArray.from_arrays(pa.array(found.group_at, pa.int32()), groups))

        return make

    return _aligned(docs, byte_file, piece_file, "id long, groups array<struct<a: array<int>, b: array<int>>>", columns)


def linked_ids(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Each text's numbers of tokens and groups, a digest of its groups, and its linked pairs of ids.

    ``a`` and ``b`` hold each distinct pair once; ``times`` says how often it is linked.
    """

    def columns(first: WordEncoder, second: WordEncoder):
        words = _marked(first, ",|?"), _marked(second, ",?;")

        def make(ids: pa.Array, found: Alignment) -> pa.RecordBatch:
            pairs, times = list(zip(*found.links(), strict=True)) or ((), ())
            return batch(
                id=ids, n_a=np.diff(found.a_at), n_b=np.diff(found.b_at), n_groups=np.diff(found.group_at),
                groups_sha256=found.digests(words), a=_lists([p >> 32 for p in pairs], np.int32),
                b=_lists([p & 0xFFFFFFFF for p in pairs], np.int32), times=_lists(list(times), np.int64),
            )

        return make

    schema = "id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, times array<long>"
    return _aligned(docs, byte_file, piece_file, schema, columns)


def _pairs(linked: DataFrame) -> DataFrame:
    return linked.select("id", F.explode(F.arrays_zip("a", "b", "times")).alias("p")).select("id", "p.*")


def correspondences(linked: DataFrame) -> DataFrame:
    """``(a, b, n_docs, is_best)``: how many documents link a pair, and whether no partner of ``a`` has more."""
    counts = _pairs(linked).groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("is_best"))


def link_support(linked: DataFrame, known: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``(id, n_links, n_best, count_sum)``: how well the corpus supports each text's links.

    ``linked`` and ``known``, its correspondences, should be stored tables.
    """
    supported = join_small(_pairs(linked), known, ["a", "b"], ["id"], max_broadcast_rows)
    sums = supported.groupBy("id").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    return linked.select("id").join(sums, "id", "left").na.fill(0, ["n_links", "n_best", "count_sum"])
