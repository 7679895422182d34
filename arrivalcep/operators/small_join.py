"""Joining a large stream to a small table whose join key has few distinct values.

Topics and window sizes take a handful of values, so a shuffle join on them
would send every row of a topic to one task.  The small side is broadcast
only after its row count is checked against a bound; beyond the bound the
join is salted: the large side spreads each key over ``salts`` buckets by a
hash of its own columns and the small side is copied once per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of the small side that may be broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000
#: Buckets per key when the small side is too large to broadcast.
DEFAULT_SALTS = 64


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Inner equi-join of ``big`` with ``small`` on ``on``.

    ``spread_by`` names columns of ``big`` that vary within a key (such as
    ``seq``); they pick the salt bucket when the join is salted.
    """
    on = list(on)
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on=on, how="inner")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int")
    salted_big = big.withColumn("_salt", salt)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, on=on + ["_salt"], how="inner").drop("_salt")
