"""Followed-by sequence patterns over a key's arrival order.

A step ``a -> b(key = a.key)`` takes the next event of the same key and skips
other keys, with no time limit.  Every event starts a match (``every``), so
matches overlap; a match that never completes emits nothing.  On a history
frame (see ``keyed_history``) a match of ``m`` steps ending at row ``k`` is
row ``k`` with its ``m - 1`` predecessors: one projection, no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def followed_by(hist: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """Pair each event with the next event of its key: ``order, keys, value, next_order, next_value``."""
    return hist.where(F.col("rn") >= 2).select(
        F.col(f"back1.{order}").alias(order),
        *keys,
        F.col(f"back1.{value}").alias(value),
        F.col(order).alias(f"next_{order}"),
        F.col(value).alias(f"next_{value}"),
    )


def sequence_matches(
    hist: DataFrame,
    tags: Sequence[str] = ("a", "b", "c", "d"),
    keys: Sequence[str] = ("symbol",),
    order: str = "seq",
    value: str = "price",
) -> DataFrame:
    """All complete matches of ``len(tags)`` consecutive events per key.

    One row per match, keyed by the last step's ``order``; each step's value is
    a column named by its tag, and ``{first tag}_{order}`` is the first step's.
    """
    m = len(tags)
    if m < 1 or f"back{m - 1}" not in hist.columns and m > 1:
        raise ValueError(f"history frame needs depth >= {m - 1}")
    steps = [F.col(f"back{m - 1 - j}.{value}") if j < m - 1 else F.col(value) for j in range(m)]
    first_order = F.col(f"back{m - 1}.{order}") if m > 1 else F.col(order)
    return hist.where(F.col("rn") >= m).select(
        order,
        *keys,
        first_order.alias(f"{tags[0]}_{order}"),
        *[s.alias(t) for s, t in zip(steps, tags)],
    )
