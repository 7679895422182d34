"""Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

This is what a suffix array of the whole corpus, sorted to that depth, would
show; but its suffixes would be many times the corpus in size.  So they are
sorted in buckets, and only where a cover sample leaves something open:

1. *Cover sample.*  In each string of ``length`` bytes, the place whose next
   ``KEY_BYTES`` bytes have the smallest hash is sampled.  Equal strings sample
   the same place, so the sample decides which strings can be equal at all.
   Each sampled place stands for the run of strings that chose it.
2. *Ranks of the sample.*  Places are sorted by their bytes, then by the bytes
   of their whole run.  Runs that are equal are settled together, however long
   the copied passage is; a place that occurs once is done.
3. *Open runs.*  What is left are runs that agree at the sampled place and
   differ around it, as at the ends of a copied passage or in a common phrase.
   They alone are sampled and ranked again by longer keys, which tell most of
   them apart, and at last by whole strings, each a suffix in its own bucket.

Odd input: null and empty texts have no bytes to remove; matches never cross
texts; repeated ids count once; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcep.llm.documents import batch, map_batches, texts_of, utf8_of
from arrivalcep.llm.shingles import mix, powers
from arrivalcep.session import ship_package

#: Bytes by which sampled places are told apart.
KEY_BYTES = 45
#: Places looked at in one step; it bounds memory, not the length of a text.
SLAB = 1 << 20
SAMPLE = "key long, run long, id long, start long, count int"


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


class Strings:
    """Hashes of any strings in a stretch of bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(SLAB * 2 if len(data) <= SLAB * 2 else 1 << len(data).bit_length())
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * up[: len(data)], out=self.total[1:])

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.total[start + size] - self.total[start]) * self.down[start])


def sampled_runs(
    data: np.ndarray, bounds: np.ndarray, length: int, key_bytes: int = KEY_BYTES
) -> Iterator[dict[str, np.ndarray]]:
    """The sampled places of a batch of texts, with the runs of strings that chose them."""
    wide = length - key_bytes + 1
    for low in range(0, len(data) - length + 1, SLAB):
        part = data[low : low + SLAB + length - 1]
        strings = Strings(part)
        begin = np.arange(len(part) - length + 1)
        places = np.arange(len(part) - key_bytes + 1)
        key = strings.hashes(places, key_bytes)
        room = np.uint64(2 * SLAB - 1)  # lower bits hold the place, so that the leftmost of equal keys wins
        least = (key & ~room) | places.astype(np.uint64)
        span = 1
        while span * 2 <= wide:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: len(begin)], least[wide - span :][: len(begin)])
        chosen = (least & room).astype(np.int64)
        text = np.searchsorted(bounds, begin + low, "right") - 1
        inside = bounds[text + 1] >= begin + low + length
        new = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(begin)))
        first, count = first[inside[first]], count[inside[first]]
        yield {
            "key": key[chosen[first]], "run": strings.hashes(first, count + (length - 1)), "text": text[first],
            "start": first + low - bounds[text[first]], "count": count,
        }


def _first_of(*columns: np.ndarray) -> np.ndarray:
    """Marks, in sorted rows, each that differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _first_with_key(parts: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Sample rows; of runs that are equal within a batch, only the first keeps its key."""
    if not parts:
        return
    x = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
    order = np.lexsort((x["start"], x["id"], x["run"], x["key"]))
    x = {k: v[order] for k, v in x.items()}
    again = ~_first_of(x["key"], x["run"])
    yield batch(
        key=pa.array(x["key"].view(np.int64), mask=again), run=x["run"].view(np.int64), id=x["id"], start=x["start"],
        count=x["count"].astype(np.int32),
    )


def _sample(length: int):
    """The sample of whole texts."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b["id"].to_numpy()
            yield from _first_with_key([p | {"id": ids[p["text"]]} for p in sampled_runs(*utf8_of(b["text"]), length)])

    return step


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the sorted sample: repeated runs, without a key, and runs that stay open, with it.

    The last run of a batch waits for the next batch, which may bring another
    run of its key.
    """
    names = ("key", "run", "id", "start", "count")
    held, held_open = None, False
    for b in batches:
        if not len(b):
            continue
        x = {k: b[k].to_numpy() for k in names}
        if held:
            x = {k: np.concatenate([held[k], x[k]]) for k in names}
        new = _first_of(x["key"], x["run"])
        if (~new).any():
            yield batch(key=pa.nulls(int((~new).sum()), pa.int64()), **{k: x[k][~new] for k in names[1:]})
        x = {k: v[new] for k, v in x.items()}
        same = np.zeros(len(x["key"]) + 1, bool)
        same[1:-1] = x["key"][1:] == x["key"][:-1]
        same[0] = held_open
        open_ = (same[:-1] | same[1:])[:-1]
        yield batch(**{k: x[k][:-1][open_] for k in names})
        held, held_open = {k: x[k][-1:] for k in names}, bool(same[-2])
    if held and held_open:
        yield batch(**held)


def _sample_of_runs(length: int, key_bytes: int):
    """The sample of open runs by longer keys; ``run`` then also tells the key that the run had."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, bounds = utf8_of(b["text"])
            runs, ids = b["runs"].flatten(), b["id"].to_numpy()
            key, start, count = (runs.field(k).to_numpy() for k in ("key", "start", "count"))
            text = np.repeat(np.arange(len(b)), b["runs"].value_lengths().to_numpy())
            size = count.astype(np.int64) + (length - 1)
            slab = np.cumsum(size) // SLAB
            for one in np.unique(slab):
                mine = slice(*np.searchsorted(slab, [one, one + 1]))
                edges = np.append(0, np.cumsum(size[mine]))
                places = np.arange(edges[-1]) + np.repeat(start[mine] + bounds[text[mine]] - edges[:-1], size[mine])
                parts = []
                for p in sampled_runs(data[places], edges, length, key_bytes):
                    of = p["text"] + mine.start
                    parts.append(p | {"run": p["run"] ^ key[of].view(np.uint64), "id": ids[text[of]], "start": start[of] + p["start"]})
                yield from _first_with_key(parts)

    return step


def _ranked(sample: DataFrame) -> DataFrame:
    """Repeated runs without a key, and open runs with theirs."""
    # Rows without a key are settled; their ids spread them over the tasks.
    dealt = sample.repartition(F.coalesce("key", "id")).sortWithinPartitions("key", "run", "id", "start")
    return map_batches(dealt, _with_settled(_rank), SAMPLE)


def remaining_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kept, spans)``: each document's remaining bytes, and the removed spans ``(start, end)`` of its UTF-8 text.

    A byte goes if a string of ``length`` bytes around it also starts earlier:
    in a document with a smaller id, or in the same one.
    """
    ship_package(docs.sparkSession)
    texts = texts_of(docs, id_col, text_col)
    ranked = _ranked(map_batches(texts, _sample(length), SAMPLE)).checkpoint()
    repeated = ranked.where("key is null")
    # Both rounds stay in one job with the last join, so that texts are shuffled once for all three.
    for longer in ((KEY_BYTES + length) // 2, length):
        open_runs = ranked.where("key is not null").groupBy("id").agg(F.collect_list(F.struct("key", "start", "count")).alias("runs"))
        ranked = _ranked(map_batches(texts.join(open_runs, "id"), _sample_of_runs(length, longer), SAMPLE))
        repeated = repeated.unionByName(ranked.where("key is null"))
    marks = repeated.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("marks"))

    @F.arrow_udf("struct<kept: binary, spans: array<struct<start: long, end: long>>>")
    def remove(text: pa.Array, marks: pa.Array) -> pa.Array:
        kind = pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        data, bounds = utf8_of(text)
        out = []
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            own, found = data[a:b], marks[k].values
            if found is None or not len(found):
                out.append({"kept": own.tobytes(), "spans": []})
                continue
            start = found.field("start").to_numpy()
            edge = np.zeros(len(own) + 1, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + found.field("count").to_numpy() + (length - 1), -1)
            gone = np.cumsum(edge[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
            out.append({"kept": own[~gone].tobytes(), "spans": [{"start": s, "end": e} for s, e in zip(turns[::2], turns[1::2], strict=True)]})
        return pa.array(out, kind)

    return texts.join(marks, "id", "left").select("id", remove("text", "marks").alias("out")).select("id", "out.*")


def _with_settled(rank):
    """Pass rows without a key on; give the others to ``rank``."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def with_key() -> Iterator[pa.RecordBatch]:
            for b in batches:
                settled = b["key"].is_null()
                passed.append(b.filter(settled))
                yield b.filter(b["key"].is_valid())

        passed: list[pa.RecordBatch] = []
        for out in rank(with_key()):
            yield from passed
            passed.clear()
            yield out
        yield from passed

    return step
