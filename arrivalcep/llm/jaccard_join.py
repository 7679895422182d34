"""Similarity join of whole texts: all pairs whose shingle sets have a high Jaccard index.

1. *Families.*  Sets are put into bands by size, and each set is cut into
   slices by the upper bits of its hashes.  Two sets that are similar enough
   differ in fewer hashes than one of them has slices, so they agree on a slice.
   The few sets with too few slices for that also show their smallest hashes,
   of which two such sets share one.  Texts that share a slice or a shown hash
   belong to one family; only they can be linked.
2. *Tiles.*  A family is compared as a whole while it is small.  A larger one
   is dealt into blocks by size band, and each tile holds two blocks of one
   band or of neighbouring bands, which are all that can be linked.
3. *Comparison.*  Within a tile, bit counts of hashed bitmaps bound each
   overlap from above; for pairs that pass, the sorted sets are intersected.
   Pairs that are already connected are skipped, so a group of copies yields
   as many links as it has members and not their square.

Equal sets are found by a 128-bit hash first, and one of each goes on.

Odd input: null and empty texts have no shingles and are linked with nothing;
an empty table gives an empty result; repeated ids count once; other columns
are never read.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.llm.components import connected_components
from arrivalcep.llm.documents import batch, map_batches, possibly_in, texts_of
from arrivalcep.llm.shingles import mix, shingle_sets

#: Sets below this size share single hashes instead of slices.
SMALL = 48
#: Slices beyond the computed number; they make up for uneven filling in small sets.
SPARE_SLICES = 8
#: Hashes that one block of a tile holds at most, on average.
BLOCK_HASHES = 2_000_000
#: Slices are shuffled in ``2**PART_BITS`` parts of the key space, which is the most tasks that can share that work.
PART_BITS = 12
#: Slices that a task packs together; more take more memory, and fewer bytes each.
KEYS_AT_ONCE = 1_000_000


@cache
def slicing(percent: int) -> tuple[float, int]:
    """How many slices a set needs for each hash, and how many hashes a slice needs to count.

    A set of size n differs from a similar one in (1-t)/t n hashes at most, so
    that many slices at most differ.  More slices than that should count, at
    both ends of a band; ``slice_keys`` sees to sets where fewer do.  The more
    hashes a slice needs, the fewer texts agree on one just because they share
    a common phrase.
    """
    differ = 1.03 * (100 - percent) / percent
    for least in (3, 2, 1):
        for load in np.arange(12, 0.2, -0.05):
            counting = [1 - math.exp(-x) * sum(x**k / math.factorial(k) for k in range(least)) for x in (load, load / 2)]
            if counting[0] / load > differ and counting[1] / (load / 2) > differ:
                return 1 / float(load), least
    raise ValueError(f"{percent} % is too little for a similarity join")


def band_of(size: int) -> int:
    """0 for small sets; band k > 0 starts at ``SMALL * 2**(k-1)``."""
    return (size // SMALL).bit_length()


def slice_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, in its band and in the next one if partners can be there.

    Two similar sets have a key in common.  Either one of them has more slices
    than hashes in which they can differ, or both show their smallest hashes.
    """
    size, (density, least) = len(hashes), slicing(percent)
    own, out = band_of(size), [np.zeros(0, np.uint64)]
    smallest = hashes[: size - -(-percent * size // 100) + 1]
    for band in range(own, band_of(size * 100 // percent) + 1) if size else ():
        if band == 0:
            out.append(mix(smallest + np.uint64(1)))
            continue
        slices = math.ceil(SMALL * 2**band * density) + SPARE_SLICES
        part = ((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        content = mix(np.add.reduceat(mix(hashes), first) + mix(part[first] + np.uint64(band << 32)))
        content = content[np.diff(np.append(first, size)) >= (min(least, 2) if band == 1 else least)]
        out.append(content)
        if percent * len(content) <= (100 - percent) * size:
            out.append(mix(smallest + np.uint64(band + 1)))
    return np.concatenate(out)


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A hashed bitmap of each set, about four bits for each of its hashes."""
    bits = 64 << max(0, math.ceil(math.log2(4 * np.mean([len(s) for s in sets]) / 64)))
    out = np.zeros((len(sets), bits), np.uint8)
    for row, hashes in zip(out, sets, strict=True):
        row[(hashes & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(out, axis=1).view(np.uint64)


def overlaps(one: np.ndarray, many: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of a sorted set with others."""
    others = np.concatenate(many)
    at = np.minimum(np.searchsorted(one, others), len(one) - 1)
    first = np.cumsum([0, *(len(s) for s in many[:-1])])
    return np.add.reduceat((one[at] == others).astype(np.int64), first)


def tile_links(ids: list[int], sets: list[np.ndarray], sides: list[int], percent: int) -> Iterable[tuple[int, int]]:
    """Links that connect all that is similar within a tile.

    Sides tell blocks apart: a tile of two blocks compares across them only.
    """
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    ids, sets, side = [ids[i] for i in order], [sets[i] for i in order], np.array([sides[i] for i in order])
    sizes = np.array([len(s) for s in sets])
    across = len(set(sides)) > 1
    group = np.arange(len(ids))
    maps = bitmaps(sets)
    for i in range(len(ids) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        rest = np.arange(i + 1, end)
        rest = rest[(group[rest] != group[i]) & ((side[rest] != side[i]) | (not across))]
        if not len(rest):
            continue
        # Each bit that only one map has stands for a hash that only that set has.
        only_i = np.bitwise_count(maps[i] & ~maps[rest]).sum(axis=1, dtype=np.int64)
        only_j = np.bitwise_count(maps[rest] & ~maps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - only_i, sizes[rest] - only_j)
        both = sizes[i] + sizes[rest]
        rest = rest[(100 + percent) * most >= percent * both]
        for some in np.array_split(rest, max(1, len(rest) * int(sizes[i]) // BLOCK_HASHES)):
            some = some[group[some] != group[i]]
            if not len(some):
                continue
            shared = overlaps(sets[i], [sets[j] for j in some])
            for j in some[(100 + percent) * shared >= percent * (sizes[i] + sizes[some])]:
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    yield ids[i], ids[j]


def _set_names(size: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names = [(len(s), int(s.sum()), int(mix(s).sum())) for s in shingle_sets(b["text"], size)]
            n, one, two = (np.array(x, t) for x, t in zip(zip(*names, strict=True), (np.int64, np.uint64, np.uint64), strict=True))
            yield batch(id=b["id"], n=n, one=one.view(np.int64), two=two.view(np.int64))

    return step


def packed_keys(key: np.ndarray, id_: np.ndarray) -> pa.RecordBatch:
    """Rows of ``(part, keys, ids)``: all keys of one part of the key space, side by side with their ids.

    A row for each key would take twice the bytes when it is shuffled.  In the
    order of ids, these take few bytes.
    """
    part = (key >> np.uint64(64 - PART_BITS)).astype(np.int32)
    order = np.lexsort((id_, part))
    part, key, id_ = part[order], key[order], id_[order]
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
    at = pa.array(np.append(first, len(part)), pa.int32())
    return batch(part=part[first], keys=pa.ListArray.from_arrays(at, key.view(np.int64)), ids=pa.ListArray.from_arrays(at, id_))


def _unrepeated(keys: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
    """Each key once, with the smallest id that has it.

    The other ids that have it share a key with that id, however many keys they have in common.
    """
    key, id_ = np.concatenate(keys), np.repeat(np.array(ids, np.int64), [len(k) for k in keys])
    order = np.lexsort((id_, key))
    key, id_ = key[order], id_[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
    least = id_[new][np.cumsum(new) - 1]
    linked = np.unique(np.stack([id_, least], 1)[~new & (id_ != least)], axis=0)
    shared = mix(mix(linked[:, 1].astype(np.uint64)) + np.uint64(1))
    return packed_keys(np.concatenate([key[new], shared, shared]), np.concatenate([id_[new], linked[:, 0], linked[:, 1]]))


def _slices(size: int, percent: int):
    """The slices of all texts, packed, for about ``KEYS_AT_ONCE`` keys at a time."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for b in batches:
            for id_, hashes in zip(b["id"].to_pylist(), shingle_sets(b["text"], size), strict=True):
                keys.append(slice_keys(hashes, percent))
                ids.append(id_)
                held += len(keys[-1])
                if held > KEYS_AT_ONCE:
                    yield _unrepeated(keys, ids)
                    keys, ids, held = [], [], 0
        if held:
            yield _unrepeated(keys, ids)

    return step


def _sets_by_tile(size: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, held = [], 0
            for id_, tiles, hashes in zip(b["id"].to_pylist(), b["tiles"].to_pylist(), shingle_sets(b["text"], size), strict=True):
                raw = hashes.tobytes()
                rows += [(t["tile"], t["side"], id_, raw) for t in tiles]
                held += len(raw) * len(tiles)
                if held > 1 << 24:
                    yield _tile_rows(rows)
                    rows, held = [], 0
            if rows:
                yield _tile_rows(rows)

    return step


def _tile_rows(rows: list[tuple[str, int, int, bytes]]) -> pa.RecordBatch:
    tile, side, id_, raw = zip(*rows, strict=True)
    return batch(tile=list(tile), side=pa.array(side, pa.int32()), id=list(id_), hashes=pa.array(raw, pa.binary()))


def _links(percent: int):
    """Read tiles one after the other from sorted rows and yield each one's links."""

    def rows(batches):
        for b in batches:
            yield from zip(*(b[c].to_pylist() for c in ("tile", "side", "id", "hashes")), strict=True)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        tile, held = None, []

        def compared():
            if len(held) > 1:
                sides, ids, sets = zip(*held, strict=True)
                found.extend(tile_links(list(ids), list(sets), list(sides), percent))

        for name, side, id_, raw in rows(batches):
            if name != tile:
                compared()
                tile, held = name, []
            held.append((side, id_, np.frombuffer(raw, np.uint64)))
            if len(found) > 10_000:
                yield batch(a=[a for a, _ in found], b=[b for _, b in found])
                found.clear()
        compared()
        yield batch(a=pa.array([a for a, _ in found], pa.int64()), b=pa.array([b for _, b in found], pa.int64()))

    return step


def _tiles(members: DataFrame) -> DataFrame:
    """``(id, tiles)``: the tiles in which each member ``(id, family, n)`` of a family is compared."""
    bands = members.withColumn("band", F.length(F.bin("n")))
    sizes = bands.groupBy("family", "band").agg(F.sum("n").alias("hashes"), F.count("*").alias("texts"))
    blocks = F.ceil(F.col("hashes") / F.lit(BLOCK_HASHES)).cast("int")
    # A family has few bands (one for each power of two), whatever its size.
    families = sizes.groupBy("family").agg(
        F.map_from_entries(F.collect_list(F.struct("band", blocks.alias("blocks")))).alias("blocks"),
        F.sum("hashes").alias("hashes"), F.sum("texts").alias("texts"),
    ).where("texts > 1")
    tile = "named_struct('tile', concat_ws('/', family, {}), 'side', {})"
    beside = "filter(sequence(0, coalesce(try_element_at(blocks, band {}), 0)), b -> b > 0)"
    return bands.join(families, "family").withColumn(
        "block", F.expr("cast(1 + pmod(xxhash64(id), blocks[band]) as int)")
    ).selectExpr(
        "id",
        f"""case when hashes <= {BLOCK_HASHES} then array({tile.format("0", "0")}) else concat(
            transform(sequence(1, blocks[band]), b -> {tile.format("band, least(b, block), band, greatest(b, block)", "block")}),
            transform({beside.format("+ 1")}, b -> {tile.format("band, block, band + 1, b", "-1")}),
            transform({beside.format("- 1")}, b -> {tile.format("band - 1, b, band, block", "-2")})) end as tiles""",
    )


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, n_shingles, component)`` of each document.

    Two documents are linked when 100 * intersection >= ``percent`` * union of
    their sets of ``shingle_words``-word shingles.  ``component`` is the
    smallest id that links reach from a document, its own id included.
    """
    texts = texts_of(docs, id_col, text_col)
    names = map_batches(texts, _set_names(shingle_words), "id long, n long, one long, two long").checkpoint()
    equal = names.where("n > 0").groupBy("n", "one", "two").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = names.join(equal.where("copies > 1").drop("copies"), ["n", "one", "two"]).where("id <> first")
    copies = copies.select(F.col("id").alias("a"), F.col("first").alias("b")).checkpoint()

    slices = map_batches(texts, _slices(shingle_words, percent), "part int, keys array<long>, ids array<long>")
    slices = slices.repartition("part").selectExpr("part", "inline(arrays_zip(keys, ids))").toDF("part", "key", "id")
    least = F.min("id").over(Window.partitionBy("part", "key"))
    families = connected_components(slices.select(F.col("id").alias("a"), least.alias("b")).where("a <> b"))
    members = (
        families.join(copies.select(F.col("a").alias("id")), "id", "left_anti")
        .join(names.select("id", "n"), "id").withColumnRenamed("component", "family")
    )
    tiles = _tiles(members).checkpoint()
    sets = map_batches(possibly_in(texts, tiles).join(tiles, "id"), _sets_by_tile(shingle_words), "tile string, side int, id long, hashes binary")
    links = map_batches(sets.repartition("tile").sortWithinPartitions("tile"), _links(percent), "a long, b long")
    components = connected_components(links.unionByName(copies))
    return names.join(components, "id", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )

