"""Find benchmark items inside documents of any length.

A document contains an item when it holds ``percent`` of the item's distinct
word shingles.  Items are partitioned by size, and each keeps its smallest
shingle hashes, its MinHash values.  A partition keeps so many that a document
which contains an item must hold one of them: of n shingles, all but
``percent`` n, and one more.  So the search misses nothing, however long the
document.  Every hit is then verified with the item's whole shingle set.  Items
with fewer words than a shingle are looked up among shingles of their own length.

Documents are read where they are; only the items travel, in blocks of
bounded size, with one pass over the documents for each block.

Odd input: null and empty texts contain nothing; items without words are in no
document; items and documents that repeat an id count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcep.llm.documents import fresh_name, in_parts, texts_of, utf8_of
from arrivalcep.llm.shingles import shingle_hashes, shingle_sets, word_hashes
from arrivalcep.session import ship_package

#: Bytes of item texts that are sent to the tasks at once.
BLOCK_BYTES = 16 << 20
#: Size of the table that sorts out most shingles before the exact look-up.
TABLE_BITS = 20


class ItemIndex:
    """MinHash values of a block of items, by size partition, and their whole sets."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int):
        kept = [(i, s) for i, s in zip(ids, sets, strict=True) if len(s)]
        self.ids, self.sets, self.percent = [i for i, _ in kept], [s for _, s in kept], percent
        partitions: dict[int, list[int]] = {}
        for k, s in enumerate(self.sets):
            partitions.setdefault(len(s).bit_length(), []).append(k)
        values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for members in partitions.values():
            largest = max(len(self.sets[k]) for k in members)
            sketch = largest - -(-percent * largest // 100) + 1
            for k in members:
                values.append(self.sets[k][:sketch])
                owners.append(np.full(len(values[-1]), k))
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value, kind="stable")
        self.value, self.owner = value[order], owner[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self._slot(self.value)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """By text: ``(item id, shingles of the item, how many the text has)`` of each item that it contains."""
        maybe = np.flatnonzero(self.table[self._slot(hashes)])
        low = np.searchsorted(self.value, hashes[maybe], "left")
        count = np.searchsorted(self.value, hashes[maybe], "right") - low
        text = np.searchsorted(bounds, np.repeat(maybe, count), "right") - 1
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        found: dict[int, list[tuple[int, int, int]]] = {}
        held, own = -1, np.zeros(0, np.uint64)
        for t, k in np.unique(np.stack([text, self.owner[entry]], 1), axis=0).tolist():
            if t != held:
                held, own = t, np.unique(hashes[bounds[t] : bounds[t + 1]])
            item = self.sets[k]
            shared = int((own[np.minimum(np.searchsorted(own, item), len(own) - 1)] == item).sum())
            if 100 * shared >= self.percent * len(item):
                found.setdefault(t, []).append((self.ids[k], len(item), shared))
        return found


def item_matchers(benchmark: DataFrame, shingle_words: int, percent: int, id_col: str, text_col: str):
    """For each block of items, a function from a text column to the array of items that a text contains."""
    spark = benchmark.sparkSession
    ship_package(spark)
    items = texts_of(benchmark, id_col, text_col)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        words = np.diff(word_hashes(*utf8_of(table["text"]))[1]) if len(table) else np.zeros(0, np.int64)
        lengths, indexes = np.minimum(words, shingle_words), {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = table.take(np.flatnonzero(lengths == length))
            indexes[length] = ItemIndex(own["id"].to_pylist(), list(shingle_sets(own["text"], length)), percent)
        yield _matcher(spark.sparkContext.broadcast(indexes))


def _matcher(indexes):
    item = pa.struct([("item_id", pa.int64()), ("n_shingles", pa.int32()), ("n_shared", pa.int32())])

    @F.arrow_udf("array<struct<item_id: long, n_shingles: int, n_shared: int>>")
    def contained(texts: pa.Array) -> pa.Array:
        rows = []
        for part in in_parts(texts):
            words = word_hashes(*utf8_of(part))
            found = [index.search(*shingle_hashes(*words, length)) for length, index in indexes.value.items()]
            rows += [[dict(zip(item.names, m, strict=True)) for f in found for m in f.get(t, ())] for t in range(len(part))]
        return pa.array(rows, pa.list_(item))

    return contained


def contained_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``(id, item_id, n_shingles, n_shared)`` for each item that a document contains."""
    texts, out = texts_of(docs, id_col, text_col), None
    for contained in item_matchers(benchmark, shingle_words, percent, item_col, item_text_col):
        part = texts.select("id", contained(F.col("text")).alias("items")).select("id", F.inline("items"))
        out = part if out is None else out.unionByName(part)
    return out


def without_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    name = fresh_name(docs, "items")
    for contained in item_matchers(benchmark, shingle_words, percent, item_col, item_text_col):
        docs = docs.withColumn(name, contained(_text(text_col))).where(F.size(name) == 0).drop(name)
    return docs


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))
