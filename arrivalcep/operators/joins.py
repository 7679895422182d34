"""Joins of keyed event streams.

``latest_join``
    Inner equi-join of two latest-per-key views: at most one row per key.

``trigger_join``
    The unidirectional (as-of) join: only a trigger row produces output.  It
    pairs with each side's latest row of the same key at that moment -- the
    side row with the greatest ``order`` not after the trigger -- and is
    dropped when a side has none.  Side rows are not retained beyond being
    latest.  With ``inclusive`` a side row caused by the same input event
    (equal ``order``) counts as already seen.

The as-of join avoids a range join plus ranking (quadratic per key) and does
not put a key into one task: triggers and sides are unioned, cut into
``(keys, order range)`` partitions like ``keyed_history``, and a running
``last(..., ignorenulls)`` finds the partner inside a range.  Triggers that
see no side row in their own range take it from a small per-range table of
"last side row", carried forward over earlier ranges of the key.

``next_match``
    The same in the other direction: each start row with the next row of every
    side, whatever lies between and however far away that is.  Several starts
    may share one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.operators.positions import DEFAULT_ROWS_PER_BUCKET, reading, with_order_ranges

_CB = "_cb"


def latest_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of two latest-per-key views (each at most one row per key)."""
    return left.join(right, on=list(keys), how="inner")


def trigger_join(
    triggers: DataFrame,
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    order: str = "seq",
    inclusive: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """As-of join of ``triggers`` with the latest row of each side.

    ``sides`` maps a name to a DataFrame holding ``keys``, ``order`` and payload
    columns.  The result has the distinct trigger rows plus one struct column
    per side name (its ``order`` and payload), inner-joined: a trigger with a
    missing side is dropped.  Rows equal in ``keys`` and ``order`` within one
    input are copies of one event.
    """
    return _nearest(triggers, sides, keys, order, inclusive, rows_per_bucket, ahead=False)


def next_match(
    starts: DataFrame,
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    order: str = "seq",
    inclusive: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Each of ``starts`` with the next row of every side: the one with the least later ``order``.

    With ``inclusive`` a side row of equal ``order`` counts as next.  Inputs and
    result are those of ``trigger_join``; a start with a missing side is dropped.
    """
    return _nearest(starts, sides, keys, order, inclusive, rows_per_bucket, ahead=True)


def _nearest(
    triggers: DataFrame, sides: Mapping[str, DataFrame], keys: Sequence[str], order: str, inclusive: bool,
    rows_per_bucket: int, ahead: bool,
) -> DataFrame:
    keys = list(keys)
    names = list(sides)
    trig_cols = triggers.columns
    part_cols = keys + [_CB]
    # At an equal order, sides sort before triggers when inclusive, after when strict.
    side_tag, trig_tag = (0, 1) if inclusive else (1, 0)

    trig_payload = [c for c in trig_cols if c not in keys]
    parts = [
        triggers.select(
            *keys,
            F.col(order).alias("_o"),
            F.lit(trig_tag).alias("_tag"),
            F.lit(None).cast("string").alias("_side"),
            F.struct(*[F.col(c) for c in trig_payload]).alias("_t"),
            *[F.lit(None).alias(f"_s_{n}") for n in names],
        )
    ]
    for n in names:
        s = sides[n]
        payload = [c for c in s.columns if c not in keys]
        parts.append(
            s.select(
                *keys,
                F.col(order).alias("_o"),
                F.lit(side_tag).alias("_tag"),
                F.lit(n).alias("_side"),
                F.lit(None).alias("_t"),
                *[
                    (F.struct(*[F.col(c) for c in payload]) if m == n else F.lit(None)).alias(f"_s_{m}")
                    for m in names
                ],
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=False)

    union = with_order_ranges(union, keys, "_o", rows_per_bucket)
    staged = union.repartition(*[F.col(c) for c in part_cols]).dropDuplicates(part_cols + ["_o", "_tag", "_side"])

    # Looking ahead, rows pass in falling order: what came last is then the next one.
    passing = F.desc if ahead else F.asc
    running = (
        Window.partitionBy(*part_cols)
        .orderBy(passing("_o"), "_tag")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = staged.select(
        *part_cols,
        "_o",
        "_tag",
        "_t",
        *[F.last(f"_s_{n}", ignorenulls=True).over(running).alias(f"_in_{n}") for n in names],
    ).where(F.col("_tag") == trig_tag)

    # Last row of each side per (keys, range) in passing, carried on to the ranges that pass after it.
    last_of = F.min_by if ahead else F.max_by
    last_rows = [last_of(F.col(f"_s_{n}"), F.when(F.col(f"_s_{n}").isNotNull(), F.col("_o"))).alias(f"_last_{n}") for n in names]
    per_range = staged.groupBy(*part_cols).agg(
        *last_rows, reading(F.count(F.lit(1)), ["_t"], F.col("_tag") < 0).alias("_rows")
    ).where("_rows > 0")
    earlier = Window.partitionBy(*keys).orderBy(passing(_CB)).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(
        *part_cols, *[F.last(f"_last_{n}", ignorenulls=True).over(earlier).alias(f"_pre_{n}") for n in names]
    ).repartition(*[F.col(c) for c in part_cols])

    joined = seen.join(carried, on=part_cols, how="left")
    partners = [F.coalesce(F.col(f"_in_{n}"), F.col(f"_pre_{n}")).alias(n) for n in names]
    out = joined.select(
        *[F.col(c) for c in keys], F.col("_o").alias(order), *[F.col(f"_t.{c}").alias(c) for c in trig_payload if c != order], *partners
    )
    for n in names:
        out = out.where(F.col(n).isNotNull())
    return out.select(*[c for c in trig_cols], *names)
