"""What every text operator shares: reading documents, ids, and batches in tasks.

A document is a row with an id and a text.  Rows without an id are no
documents and are left out.  Rows that repeat an id count once, with the
smallest text of that id.  A null text is the empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcep.session import ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def one_row_per_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows with an id, once for each id; all columns stay.

    Ids are checked first, from their column alone, so that texts are only
    shuffled here when an id does repeat.
    """
    known = docs.where(F.col(id_col).isNotNull())
    ids = known.select(F.col(id_col).alias("id"))
    if ids.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        return known
    first = F.min_by(F.struct(*(F.col(c) for c in docs.columns)), F.coalesce(F.col(text_col), F.lit("")))
    return known.groupBy(F.col(id_col).alias("id")).agg(first.alias("first")).select("first.*")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text)`` of each document, under these names whatever ``docs`` calls them."""
    return one_row_per_id(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")), "id"
    )


def possibly_in(texts: DataFrame, wanted: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """Rows of ``texts`` whose id is in ``wanted``, and a few others, without moving any text.

    A join on ids shuffles all texts, even if few find a partner.  This leaves
    most of the others out first, by a broadcast bitmap of hashed ids: ``bits``
    bits at most, 8 MB, in pieces of 4 KB.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    pieces = wanted.groupBy(F.bitmap_bucket_number(place).alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bitmap")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.bit_get(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1
    found = texts.withColumn("_piece", F.bitmap_bucket_number(place)).join(F.broadcast(pieces), "_piece")
    return found.where(is_set).select(*texts.columns)


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str):
    """``mapInArrow`` with this package available in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def utf8_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins (with the end of the last)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def in_parts(column: pa.Array, size: int = 1 << 19) -> Iterator[pa.Array]:
    """A text column in stretches of about ``size`` bytes, so that work on them needs little memory."""
    bounds, at = utf8_of(column)[1], 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield column.slice(at, end - at)
        at = end


def batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` and its lambdas use it."""
    return F.transform(F.array(value), body)[0]
