"""Replay stored events as a stream, in order, a bounded number of rows per micro-batch.

A landing folder is written once per input: rows are numbered globally in
the replay order, cut into consecutive slices and written as one file per slice
(``part=<slice>``).  A micro-batch of up to ``ROWS_PER_FILE`` rows is one slice;
a larger one is several, so that many tasks write and read it.  Two orders are
offered:

* the stored file order, which keeps redeliveries where they arrived: by file
  path, then by row within the file, however Spark deals files into scan
  partitions.  Rows are numbered without moving them: a running sum over the
  files' row counts gives each file's offset;
* an order column such as arrival ``seq``, numbered with ``keyed_position``
  and no key, which spreads the work over many tasks.

The file stream source picks files oldest first, so each slice file gets a
modification time that rises with its slice number; reading with as many files per trigger
as a micro-batch has then delivers exactly its slices, in order.  A landing that is already complete is reused as it is, so a
restarted stream sees no new files and resumes from its checkpoint.

A feed that keeps growing has a landing log instead (``extend_landing``): each
call adds what is later than all that was landed before, as further slices, and
a stream of the log goes on from its checkpoint with these alone.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalcep.operators.positions import DEFAULT_ROWS_PER_BUCKET, keyed_position
from arrivalcep.session import data_files, make_folder, modification_time, move_file, path_exists, set_modification_time

READY_MARKER = "_ready"
SLICE = "part"
FILE_POSITION = "_file_pos"
#: Rows that one file of a landing holds at most.
ROWS_PER_FILE = 2_000_000
#: A slice of a landing log: its number and the last order in it.
LOGGED = re.compile(r"slice-(\d+)-to-(-?\d+)\.parquet$")


def files_per_batch(rows_per_batch: int) -> int:
    return -(-rows_per_batch // ROWS_PER_FILE)


def slice_of(position: Column, rows_per_batch: int) -> Column:
    """The slice of a 0-based position; each full micro-batch has ``files_per_batch`` of them."""
    files = files_per_batch(rows_per_batch)
    rows_per_file = -(-rows_per_batch // files)
    batch = F.floor(position / F.lit(rows_per_batch))
    return (batch * files + F.floor(F.pmod(position, F.lit(rows_per_batch)) / F.lit(rows_per_file))).cast("long")


def with_file_position(df: DataFrame) -> DataFrame:
    """Tag rows of a table read from files with their 0-based position in file order.

    Only the files' row counts move, one row per file.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = df.select(F.col("_metadata.file_path").alias("_file")).groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_file", F.coalesce(before, F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), on="_file", how="inner")
    return positioned.select(*df.columns, (F.col("_offset") + F.col("_row")).alias(FILE_POSITION))


def build_landing(
    spark: SparkSession,
    events: DataFrame,
    path: str,
    rows_per_batch: int,
    order: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> str:
    """Write ``events`` to a landing folder in ``order``; returns the folder to stream.

    With ``order=FILE_POSITION`` (see ``with_file_position``) every stored row
    is kept in file order.  Any other ``order`` column collapses rows equal in
    it to one, as copies of one event.
    """
    if rows_per_batch < 1:
        raise ValueError("rows_per_batch must be at least 1")
    marker = f"{path}/{READY_MARKER}"
    if path_exists(spark, marker):
        return spark.read.schema("build string, files long").json(marker).first()["build"]
    # Each build gets its own folder; one left incomplete by an earlier run stays untouched.
    build = f"{path}/build={uuid.uuid4().hex}"
    columns = [c for c in events.columns if c != FILE_POSITION]
    if order == FILE_POSITION:
        position = events.select(*columns, F.col(FILE_POSITION).alias("_p0"))
    else:
        numbered = keyed_position(events, [], order, rows_per_bucket=rows_per_bucket)
        position = numbered.select(*columns, (F.col("rn") - 1).alias("_p0"))
    sliced = position.select(*columns, slice_of(F.col("_p0"), rows_per_batch).alias(SLICE))
    sliced.repartition(SLICE).write.partitionBy(SLICE).parquet(build)

    # Rising modification times in slice order: the stream reads oldest first.
    files = data_files(spark, build)
    base = int(time.time() * 1000) - 1000 * (len(files) + 1)
    for f in files:
        part = int(f.split(f"/{SLICE}=")[1].split("/")[0])
        set_modification_time(spark, f, base + 1000 * part)
        if modification_time(spark, f) != base + 1000 * part:
            raise RuntimeError(f"{build} keeps no modification times, which carry the replay's order")
    spark.createDataFrame([(build, len(files))], "build string, files long").coalesce(1).write.json(marker)
    return build


def _landed(spark: SparkSession, log: str) -> list[tuple[int, int, str]]:
    """``(slice, its last order, file)`` of all slices of a landing log, in order."""
    if not path_exists(spark, log):
        return []
    names = ((f, LOGGED.search(f)) for f in data_files(spark, log))
    return sorted((int(m[1]), int(m[2]), f) for f, m in names if m)


def extend_landing(
    spark: SparkSession,
    events: DataFrame,
    path: str,
    rows_per_batch: int,
    order: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> str:
    """Add the ``events`` later than all landed ones to a landing log; returns the folder to stream.

    ``order`` is an integer; rows equal in it are copies of one event, and rows
    at or below the last landed one have been landed.  Slices are written
    elsewhere first and then moved in, in order, so a call that was cut short
    leaves whole slices, and the next call goes on behind them.
    """
    if rows_per_batch < 1:
        raise ValueError("rows_per_batch must be at least 1")
    log = f"{path}/log"
    before = _landed(spark, log)
    if before:
        events = events.where(F.col(order) > before[-1][1])
    first = before[-1][0] + 1 if before else 0
    staged = f"{path}/staged/{uuid.uuid4().hex}"
    numbered = keyed_position(events, [], order, rows_per_bucket=rows_per_bucket)
    sliced = numbered.select(*events.columns, (slice_of(F.col("rn") - 1, rows_per_batch) + first).alias(SLICE))
    sliced.repartition(SLICE).write.partitionBy(SLICE).parquet(staged)
    files = {int(f.split(f"/{SLICE}=")[1].split("/")[0]): f for f in data_files(spark, staged)}
    make_folder(spark, log)
    if not files:
        return log
    last = spark.read.parquet(staged).groupBy(SLICE).agg(F.max(order)).collect()
    stamp = int(time.time() * 1000) - 1000 * len(files)
    if before:
        stamp = max(stamp, modification_time(spark, before[-1][2]) + 1000)
    for k, top in sorted(map(tuple, last)):
        set_modification_time(spark, files[k], stamp + 1000 * (k - first))
        if modification_time(spark, files[k]) != stamp + 1000 * (k - first):
            raise RuntimeError(f"{staged} keeps no modification times, which carry the replay's order")
        move_file(spark, files[k], f"{log}/slice-{k:012d}-to-{top}.parquet")
    return log


def read_landing(spark: SparkSession, path: str, schema: str, rows_per_batch: int = ROWS_PER_FILE) -> DataFrame:
    """Stream a landing folder in the micro-batches it was written for; ``schema`` excludes the slice column."""
    return (
        spark.readStream.schema(f"{schema}, {SLICE} bigint")
        .option("maxFilesPerTrigger", files_per_batch(rows_per_batch))
        .parquet(path)
        .drop(SLICE)
    )
