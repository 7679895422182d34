"""The trigger (as-of) join as a continuous rule.

Each micro-batch runs the batch join, with the last rows of every side carried
over from the batches before it, so a key with most of a batch is spread over
many tasks.  What is carried is two rows per key and side, however long the
stream is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.operators.joins import trigger_join
from arrivalcep.operators.positions import DEFAULT_ROWS_PER_BUCKET
from arrivalcep.streaming.carried import run_batches

_ROLE = "_role"
_TRIGGER = ""


def run_trigger_join(
    events: DataFrame,
    base: str,
    split: Callable[[DataFrame], tuple[DataFrame, Mapping[str, DataFrame]]],
    keys: Sequence[str],
    schema: str,
    order: str = "seq",
    inclusive: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``trigger_join`` over a stream; returns all joined rows so far, as ``schema`` describes them.

    ``split`` takes the triggers and the named sides out of a batch of ``events``.
    Each of them must arrive in ascending ``order`` for a key: a row at or below
    the last one of an earlier batch is a repeat and changes nothing.  With
    ``inclusive`` a side row must not come in a later batch than a trigger of equal
    ``order``.  A strict trigger may tie with the last side row of an earlier
    batch; its partner is then the row before that, which is why two are carried.
    """
    keys = list(keys)

    def step(batch: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        triggers, sides = split(batch)
        known = {}
        if carried is not None:
            triggers = _unseen(triggers, carried.where(F.col(_ROLE) == _TRIGGER), keys, order)
            for name, side in sides.items():
                before = carried.where(F.col(_ROLE) == name)
                known[name] = _unseen(side, before, keys, order).unionByName(before.select(*keys, f"_{name}.*"))
        known = known or dict(sides)
        left = [_last_orders(side, keys, order, 2).select(
            *keys, order, F.lit(name).alias(_ROLE), F.struct(*[c for c in side.columns if c not in keys]).alias(f"_{name}")
        ) for name, side in known.items()]
        last_triggers = triggers.select(*keys, order)
        if carried is not None:
            last_triggers = last_triggers.unionByName(carried.where(F.col(_ROLE) == _TRIGGER).select(*keys, order))
        left.append(last_triggers.groupBy(*keys).agg(F.max(order).alias(order)).withColumn(_ROLE, F.lit(_TRIGGER)))
        joined = trigger_join(triggers, known, keys, order, inclusive, rows_per_bucket)
        return joined, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), left)

    return run_batches(events, base, step, schema)


def _unseen(rows: DataFrame, before: DataFrame, keys: list[str], order: str) -> DataFrame:
    last = before.groupBy(*keys).agg(F.max(order).alias("_last"))
    return rows.join(last, keys, "left").where(F.col("_last").isNull() | (F.col(order) > F.col("_last"))).select(*rows.columns)


def _last_orders(rows: DataFrame, keys: list[str], order: str, n: int) -> DataFrame:
    """Each key's rows with its ``n`` highest values of ``order``, copies left out."""
    falling = Window.partitionBy(*keys).orderBy(F.desc(order))
    last = rows.withColumn("_k", F.dense_rank().over(falling)).where(F.col("_k") <= n).drop("_k")
    return last.dropDuplicates([*keys, order])
