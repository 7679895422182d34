"""Hard negatives: for an anchor and one of its positives, unlike rows that score nearly as high.

A score is the exact integer inner product of two vectors.  Anchors and
candidates meet in tiles, whose scores are one matrix product each, multiplied
by Strassen's recursion: seven half-sized products instead of eight, with zero
padding where a side is odd and exact 64-bit additions.

The best few of each tile are merged: first each anchor's positives, then, for
each positive, the negatives in its score window.  Both are short sorted lists,
so merging needs the best of each slice only.  Candidates are dealt into slices
of bounded size; a task holds one slice and lets all anchors pass by.

Odd input: rows without an id or label, without a vector, or with a null, NaN
or infinite component take no part; of a repeated id the row with the smallest
label and vector counts; short vectors are filled up with zeros; equal scores
are ordered by id; a product that 64 bits might not hold is an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.llm.documents import batch, map_batches

#: Candidates that a task holds, and anchors that meet them at once.
SLICE_ROWS, TILE_ROWS = 8192, 256
#: A tile side from which on Strassen's recursion ends.
LEAF = 32


def _halves(m: np.ndarray, rows: int, columns: int) -> list[np.ndarray]:
    """The four quarters of a matrix, padded with zeros to ``2 * rows`` by ``2 * columns``."""
    m = np.pad(m, ((0, 2 * rows - m.shape[0]), (0, 2 * columns - m.shape[1])))
    return [m[:rows, :columns], m[:rows, columns:], m[rows:, :columns], m[rows:, columns:]]


def strassen(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices whose entries are small enough (see ``scores``)."""
    if min(*x.shape, y.shape[1]) <= LEAF:
        # Up to 2**53 doubles are exact integers, and their product is the fast one.
        if x.size and y.size and float(np.abs(x).max()) * float(np.abs(y).max()) * x.shape[1] < 2.0**53:
            return (x.astype(np.float64) @ y.astype(np.float64)).astype(np.int64)
        return x @ y
    n, k, m = (-(-side // 2) for side in (*x.shape, y.shape[1]))
    a, b, c, d = _halves(x, n, k)
    e, f, g, h = _halves(y, k, m)
    p1, p2, p3, p4 = strassen(a, f - h), strassen(a + b, h), strassen(c + d, e), strassen(d, g - e)
    p5, p6, p7 = strassen(a + d, e + h), strassen(b - d, g + h), strassen(a - c, e + f)
    whole = np.block([[p5 + p4 - p2 + p6, p1 + p2], [p3 + p4, p1 + p5 - p3 - p7]])
    return whole[: x.shape[0], : y.shape[1]]


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each candidate."""
    largest = [int(max(m.max(), -m.min())) if m.size else 0 for m in (anchors, candidates)]
    # Each recursion step adds two quarters, so entries at most double with each halving.
    if largest[0] * largest[1] * (2 * max(anchors.shape[1], LEAF)) ** 2 >= 1 << 55:  # the windows multiply scores by percentages
        raise OverflowError("components are too large for exact 64-bit scores")
    return strassen(anchors, candidates.T)


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``(id, label, vector)`` of rows that take part, with integer components ``floor(scale * x)``."""
    x = F.col("x")
    numbers = F.col(vector_col).cast("array<double>")
    odd = F.exists(numbers, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~odd)
    whole = F.transform(numbers, lambda v: F.floor(v * float(scale)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector")).alias("x"))
    return rows.groupBy("id").agg(F.min("x").alias("x")).select("id", x["label"].alias("label"), x["vector"].alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, short ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


Best = Callable[[np.ndarray, np.ndarray, np.ndarray, dict], Iterator[tuple]]


def _meet(rows: DataFrame, anchors: DataFrame, width: int, best: Best, schema: str) -> DataFrame:
    """Let every anchor meet every row, slice by slice, and gather what ``best`` finds.

    ``best`` gets an anchor's scores with a slice, the slice's ids and labels, and the anchor.
    """
    slices = -(-rows.count() // SLICE_ROWS)
    extra = [c for c in anchors.columns if c not in rows.columns]
    types = dict(anchors.dtypes)
    held = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(max(slices, 1))).cast("int").alias("slice"), F.lit(0).alias("role"), "id", "label", "vector",
        *(F.lit(None).cast(types[c]).alias(c) for c in extra),
    )
    passing = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(max(slices, 1) - 1))).alias("slice"), F.lit(1).alias("role"), "id", "label", "vector", *extra)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, ids, labels, matrix = None, [], None, None, None
        for b in batches:
            part, role = b["slice"].to_numpy(), b["role"].to_numpy()
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(role) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(part)], strict=True):
                if start == end:
                    continue
                if part[start] != now:
                    now, parts, matrix = part[start], [], None
                own = b.slice(start, end - start)
                if role[start] == 0:
                    parts.append((own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"], width)))
                    continue
                if parts:
                    ids, labels, matrix = (np.concatenate(x) for x in zip(*parts, strict=True))
                    parts = []
                if matrix is None:
                    continue
                for at in range(0, len(own), TILE_ROWS):
                    tile = own.slice(at, TILE_ROWS)
                    product = scores(_matrix(tile["vector"], width), matrix)
                    anchors_here = tile.select(["id", "label", *extra]).to_pylist()
                    found = [row for row, anchor in zip(product, anchors_here, strict=True) for row in best(row, ids, labels, anchor)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    names = [c.split()[0] for c in schema.split(", ")]
    met = held.unionByName(passing).repartition("slice").sortWithinPartitions("slice", "role", "id")
    return map_batches(met, multiply, schema)


def _first(found: DataFrame, keys: list[str], score: str, by: str, n: int) -> DataFrame:
    """The ``n`` best rows of each key, numbered by ``rank``; ties go to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), by)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its best-scoring rows of the same label.  For
    each, the best rows of other labels follow whose score lies between the two
    percentages of the positive's.  ``is_anchor`` is a condition on ``id``.
    """
    rows = usable(vectors, id_col, vector_col, label_col, scale).checkpoint()
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    anchors, (low, high) = rows.where(is_anchor), window

    def best_alike(row: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
        alike = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        for k in alike[np.argsort(-row[alike], kind="stable")[:positives]]:
            yield anchor["id"], ids[k], row[k]

    def best_unlike(row: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> Iterator[tuple]:
        marks = [p["score"] for p in anchor["positives"]]
        unlike = np.flatnonzero((labels != anchor["label"]) & (100 * row >= low * min(marks)) & (100 * row <= high * max(marks)))
        unlike = unlike[np.argsort(-row[unlike], kind="stable")]
        falling = -100 * row[unlike]
        for p in anchor["positives"]:
            start = np.searchsorted(falling, -high * p["score"])
            for k in unlike[start : start + negatives]:
                if 100 * row[k] >= low * p["score"]:
                    yield anchor["id"], p["id"], p["score"], ids[k], row[k]

    alike = _first(_meet(rows, anchors, width, best_alike, "anchor long, id long, score long"), ["anchor"], "score", "id", positives)
    lists = alike.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    unlike = _meet(rows, anchors.join(lists, "id"), width, best_unlike, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = _first(unlike, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
