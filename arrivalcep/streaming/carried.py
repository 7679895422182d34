"""Continuous rules whose micro-batches run as batch plans over a carried table.

A micro-batch meets the last rows of every key from the batch before it, with
their positions.  Together they go through ``keyed_history``, so a key with
half of a batch is spread over many tasks, exactly as in a batch job, and rule
expressions see the same columns.  Then the batch leaves the last rows of each
key to the next one.

What a batch leaves and what it puts out are written to folders named by its
id.  A retried batch reads what the batch before it left, so it writes the same
rows again, and readers take one committed attempt of each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.operators.positions import DEFAULT_ROWS_PER_BUCKET, keyed_history
from arrivalcep.session import committed_attempt, new_attempt, read_committed

BATCH = "batch"


def continued_history(
    batch: DataFrame,
    carried: DataFrame | None,
    keys: Sequence[str],
    order: str,
    depth: int,
    carry: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    with_to_come: bool = False,
) -> DataFrame:
    """The history frame of ``batch`` and its ``carried`` rows; ``is_new`` tells them apart.

    Positions run on from earlier batches.  Rows at or below a key's last
    ``order`` are repeats and are left out.  ``to_come``, when asked for, is the
    number of rows of the key that follow.
    """
    keys = list(keys)
    rows, position, is_new = batch, F.col("rn"), F.lit(True)
    if carried is not None:
        known = carried.groupBy(*keys).agg(F.max(order).alias("_last"), (F.min("rn") - 1).alias("_before"))
        fresh = batch.join(known, keys, "left").where(F.col("_last").isNull() | (F.col(order) > F.col("_last")))
        rows = fresh.select(*batch.columns, F.coalesce("_before", F.lit(0)).alias("_before"), F.lit(None).cast("long").alias("_at"))
        rows = rows.unionByName(carried.select(*batch.columns, F.lit(0).cast("long").alias("_before"), F.col("rn").alias("_at")))
        position, is_new = F.coalesce("_at", F.col("rn") + F.col("_before")), F.col("_at").isNull()
    hist = keyed_history(rows, keys, order, depth, carry, rows_per_bucket, with_key_rows=with_to_come)
    found = {"rn": position, "is_new": is_new} | ({"to_come": F.col("key_rows") - F.col("rn")} if with_to_come else {})
    return hist.withColumns(found).drop("_at", "_before", "key_rows")


def last_rows(hist: DataFrame, keys: Sequence[str], columns: Sequence[str], n: int) -> DataFrame:
    """The last ``n`` rows of each key with their positions, for the next batch.

    A history with ``to_come`` is not sorted again for it.
    """
    if "to_come" not in hist.columns:
        latest = Window.partitionBy(*keys).orderBy(F.desc("rn"))
        hist = hist.select(*columns, "rn", (F.row_number().over(latest) - 1).alias("to_come"))
    return hist.where(F.col("to_come") < n).select(*columns, "rn")


#: Gets a micro-batch and what the one before it left (None at first).  Returns the batch's output and what it leaves.
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


#: Gets the output of a micro-batch as it was written, and the batch's id.
Consumer = Callable[[DataFrame, int], None]


def sized_by_batch(write: Consumer) -> Consumer:
    """``write`` with as many tasks and files as the rows of a micro-batch call for.

    Spark turns adaptive plans off in a stream, because state must keep its
    partitions.  Then each shuffle of each micro-batch has as many tasks as the
    session has for whole tables, most of them nearly empty.  What happens to a
    finished micro-batch has no such state.
    """
    settings = ("spark.sql.adaptive.enabled", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = {name: conf.get(name) for name in settings}
        for name in settings:
            conf.set(name, "true")
        try:
            write(batch, batch_id)
        finally:
            for name, value in before.items():
                conf.set(name, value)

    return run


def run_batches(
    events: DataFrame, base: str, step: Step, schema: str, partition_by: str | None = None, consumer: Consumer | None = None
) -> DataFrame:
    """Run ``step`` on a stream until all that is there is processed; return all output so far.

    ``schema`` describes the output.  A later call with the same ``base`` goes
    on where this one ended.  ``consumer`` is called after each micro-batch; a
    retried one comes again with the same id and rows, so what a consumer keeps
    under that id, it keeps once.

    Output and what is left are computed one after the other from the batch's
    source.  Keeping their common rows in between takes longer than reading and
    sorting them again.
    """
    spark = events.sparkSession
    kept, out = f"{base}/carried", f"{base}/out"

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = committed_attempt(spark, kept, BATCH, batch_id - 1) if batch_id else None
        if batch_id and earlier is None:
            raise RuntimeError(f"{kept} holds nothing of batch {batch_id - 1}, which batch {batch_id} continues")
        rows, left = step(batch, spark.read.parquet(earlier) if earlier else None)
        left.write.parquet(new_attempt(kept, BATCH, batch_id))
        written = new_attempt(out, BATCH, batch_id)
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(written)
        if consumer:
            consumer(spark.read.schema(rows.schema).parquet(written), batch_id)

    query = events.writeStream.foreachBatch(sized_by_batch(write)).option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
    query.start().awaitTermination()
    return read_committed(spark, out, BATCH, schema).drop(BATCH)


def run_rule(
    events: DataFrame,
    base: str,
    rule: Callable[[DataFrame], DataFrame],
    schema: str,
    keys: Sequence[str] = ("symbol",),
    order: str = "seq",
    depth: int = 3,
    carry: Sequence[str] = ("price",),
    partition_by: str | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    consumer: Consumer | None = None,
) -> DataFrame:
    """``run_batches`` with a ``rule`` that gets the history frame of each micro-batch's new rows."""

    def step(batch: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        hist = continued_history(batch, carried, keys, order, depth, carry, rows_per_bucket)
        ends = continued_history(batch, carried, keys, order, 0, (), rows_per_bucket, with_to_come=True)
        return rule(hist.where("is_new")), last_rows(ends, keys, batch.columns, max(depth, 1))

    return run_batches(events, base, step, schema, partition_by, consumer)
