"""A stored table of the latest price per symbol, maintained by merges.

Symbols are dealt into hash buckets, and a merge rewrites only the buckets that
its input has symbols of.  Each merge writes these to a folder of its own, then a
manifest with the folder of every bucket; the newest committed manifest is the
table.  A merge reads the newest manifest below the version it writes, keeps per
symbol the row with the higher ``seq`` and leaves the folders of other buckets as
they are.

Because a row is replaced only by a higher ``seq``, merging the same input twice
changes nothing and parts merged in any order give the same table.  A retried
merge writes the same version again, in new folders, with the same rows; nothing
is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcep.operators.windows import latest_per_key
from arrivalcep.session import committed, new_attempt

TABLE_SCHEMA = "symbol string, seq bigint, price double"
LEVEL = "version"

#: Buckets of a new table.  An existing one keeps the number it was made with.
BUCKETS = 64


def versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Committed versions under a folder: ``(version, folder)``, oldest first."""
    return committed(spark, root, LEVEL)


def next_version(spark: SparkSession, root: str) -> int:
    found = versions(spark, root)
    return found[-1][0] + 1 if found else 0


def _manifests(table: str) -> str:
    return f"{table}/manifests"


def bucket_folders(spark: SparkSession, table: str, below: int | None = None) -> list[str | None]:
    """The folder of each bucket (None: no rows yet) in the newest version, or the newest below ``below``."""
    found = [f for v, f in versions(spark, _manifests(table)) if below is None or v < below]
    if not found:
        return []
    rows = spark.read.schema("bucket int, folder string").parquet(found[-1]).collect()
    return [r.folder for r in sorted(rows, key=lambda r: r.bucket)]


def _read(spark: SparkSession, folders: list[str | None]) -> DataFrame:
    stored = [f for f in folders if f]
    if not stored:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(*stored)


def current(spark: SparkSession, table: str) -> DataFrame:
    """The table as its newest version has it."""
    return _read(spark, bucket_folders(spark, table))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")


def merge_latest(
    spark: SparkSession, table: str, prices: DataFrame, version: int | None = None, buckets: int = BUCKETS
) -> int:
    """Merge ``seq, symbol, price`` rows into the table; returns the version written.

    ``buckets`` counts for a new table only.  An input without rows gives a version equal to the one before.
    """
    if version is None:
        version = next_version(spark, _manifests(table))
    folders = bucket_folders(spark, table, below=version) or [None] * buckets
    bucket = _bucket(len(folders)).alias("bucket")
    incoming = latest_per_key(prices.select("seq", "symbol", "price")).persist()
    try:
        touched = [r.bucket for r in incoming.select(bucket).distinct().collect()]
        if touched:
            merged = latest_per_key(_read(spark, [folders[b] for b in touched]).unionByName(incoming))
            out = new_attempt(f"{table}/buckets", LEVEL, version)
            merged.select("symbol", "seq", "price", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(out)
            for b in touched:
                folders[b] = f"{out}/bucket={b}"
    finally:
        incoming.unpersist()
    manifest = spark.createDataFrame(list(enumerate(folders)), "bucket int, folder string")
    manifest.coalesce(1).write.parquet(new_attempt(_manifests(table), LEVEL, version))
    return version
