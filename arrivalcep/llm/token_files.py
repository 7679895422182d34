"""Token ids as flat binary files that training jobs map into memory.

A folder holds parts and a list of them.  A part is three files of plain
little-endian numbers: ``.ids`` with the token ids of its documents one after
the other, as unsigned integers of 2 or 4 bytes; ``.offsets`` with 64-bit
positions of each document's first id in the part, and the end of the last;
``.docs`` with the 64-bit document ids.  Documents ascend by id within a part
and from part to part.  Each part's base, the number of ids before it, is the
prefix sum of the parts' sizes, so a position in the whole corpus is the
part's base plus the document's offset.

Every attempt of a task writes files of its own, and the list names those of
the attempt that Spark kept; a lost executor leaves unnamed files at most.

Odd input: rows without an id are left out; of a repeated id one row counts; a
null or empty text has only the end id; an empty table gives a list without
parts.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcep.llm.documents import batch, map_batches, texts_of
from arrivalcep.llm.vocabularies import byte_level, shared_file

#: Ids that a reading task hands on at once, if no document has more.
SLAB = 1 << 20
#: As in ``vocabularies``; a task that encodes with one vocabulary has room for more words.
REMEMBERED = 6_000_000
PARTS = "part string, id_bytes int, first_id long, n_docs long, n_ids long, base long"


def _store(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder that Spark names."""
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _numbers(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the store is mounted, else read."""
    store, root = _store(folder)
    path = f"{root}/{name}"
    if isinstance(store, LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, put ``end_id`` behind it, and write all ids to a new ``folder``.

    Texts are shuffled once, into ranges of their ids; ids are written by the
    task that encodes them.
    """
    spark = docs.sparkSession
    content = shared_file(spark, tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level(content.value, remembered=REMEMBERED)
        kind = "<u2" if max(len(encoder.spelled) - 1, end_id) < 1 << 16 else "<u4"
        end, (store, root), name = np.array([end_id], kind).tobytes(), _store(folder), f"part-{uuid.uuid4().hex}"
        found, sizes = [], [np.zeros(1, np.int64)]
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}.ids") as out:
            for b in batches:
                ids = [encoder.encode(t.as_py()) for t in b["text"]]
                for x in ids:
                    out.write(x.astype(kind).tobytes() + end)
                sizes.append(np.array([len(x) + 1 for x in ids], np.int64))
                found.append(b["id"].to_numpy())
        if not found:
            return
        offsets, known = np.cumsum(np.concatenate(sizes)), np.concatenate(found)
        for ending, numbers in (("offsets", offsets), ("docs", known)):
            with store.open_output_stream(f"{root}/{name}.{ending}") as out:
                out.write(numbers.astype("<i8").tobytes())
        if len(known):
            yield batch(part=[name], id_bytes=pa.array([int(kind[2])], pa.int32()), first_id=[int(known[0])], n_docs=[len(known)], n_ids=[int(offsets[-1])])

    texts = texts_of(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id")
    map_batches(texts, write, PARTS.rsplit(",", 1)[0]).write.parquet(f"{folder}/written")
    parts, base = [], 0
    for p in sorted(spark.read.parquet(f"{folder}/written").collect(), key=lambda p: p.first_id):
        parts.append((*p, base))
        base += p.n_ids
    spark.createDataFrame(parts, PARTS).coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document of the files.

    ``start`` is its position in the whole corpus; ``ids`` are 4-byte
    little-endian unsigned integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in (row for b in batches for row in b.to_pylist()):
            ids = _numbers(folder, f"{p['part']}.ids", f"<u{p['id_bytes']}")
            docs, offsets = (_numbers(folder, f"{p['part']}.{ending}", "<i8") for ending in ("docs", "offsets"))
            at = 0
            while at < len(docs):
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLAB, "right")) - 1)
                own = offsets[at : end + 1]
                data = ids[own[0] : own[-1]].astype("<u4")
                places = pa.array((own - own[0]) * 4, pa.int64())
                values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - at, [None, places.buffers()[1], pa.py_buffer(data)])
                yield batch(doc_id=docs[at:end], start=own[:-1] + p["base"], n_tokens=np.diff(own), ids=values.cast(pa.binary()))
                at = end

    parts = spark.createDataFrame(spark.read.parquet(f"{folder}/parts").collect(), PARTS)
    return map_batches(parts, read, "doc_id long, start long, n_tokens long, ids binary")


@dataclass
class TokenStream:
    """The ids of a whole corpus as one long sequence, for a training process that reads windows of it."""

    folder: str
    parts: list
    n_ids: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStream:
        parts = sorted(spark.read.parquet(f"{folder}/parts").collect(), key=lambda p: p.base)
        return cls(folder, parts, sum(p.n_ids for p in parts))

    def window(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive), whichever parts hold them."""
        out, k = [np.zeros(0, np.uint32)], bisect_right([p.base for p in self.parts], start) - 1
        for p in self.parts[max(k, 0) :]:
            if p.base >= end:
                break
            ids = _numbers(self.folder, f"{p.part}.ids", f"<u{p.id_bytes}")
            out.append(ids[max(start - p.base, 0) : end - p.base].astype(np.uint32))
        return np.concatenate(out)
