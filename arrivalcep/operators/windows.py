"""Count windows over keyed arrival positions.

Every function here takes a *history* frame, the output of
``keyed_history(df, keys, order, depth, carry=[value])``: distinct rows with
``rn`` and the structs ``back1 .. back{depth}`` of earlier rows.  A window of
``n`` rows ending at position ``k`` is then just columns of row ``k``, so each
window operator is a projection and filter of one pass -- no further shuffle,
and a hot key is already spread over many tasks.

Windows count rows, not time: ``F.window`` does not apply.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.functions.columns import array_left_sum, left_sum
from arrivalcep.operators.positions import RUNNING


def _need(hist: DataFrame, depth: int) -> None:
    if depth and f"back{depth}" not in hist.columns:
        raise ValueError(f"history frame needs depth >= {depth}")


def window_values(n: int, value: str = "price") -> list[Column]:
    """Values of the ``n`` positions ending at this row, oldest first (null before the key starts)."""
    return [F.col(f"back{i}.{value}") for i in range(n - 1, 0, -1)] + [F.col(value)]


def window_orders(n: int, order: str = "seq") -> list[Column]:
    return [F.col(f"back{i}.{order}") for i in range(n - 1, 0, -1)] + [F.col(order)]


def delayed(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """Remove stream of a sliding window of ``n``: row ``k`` evicts and emits row ``k - n``.

    Emits ``order`` of the evicting row, the keys and the evicted value.  The
    first ``n`` rows of a key emit nothing; nothing is flushed at the end.
    """
    _need(hist, n)
    return hist.where(F.col("rn") > n).select(order, *keys, F.col(f"back{n}.{value}").alias(value))


def tumbling_mean(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """After every ``n``-th row of a key, the mean of those ``n`` values, summed left to right."""
    _need(hist, n - 1)
    mean = left_sum(window_values(n, value)) / F.lit(float(n))
    return hist.where(F.col("rn") % n == 0).select(order, *keys, mean.alias(value))


def sliding_summary(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """For every row: count, oldest value, left-to-right sum and mean of the last ``n`` rows of its key."""
    _need(hist, n - 1)
    present = F.filter(F.array(*window_values(n, value)), lambda x: x.isNotNull())
    total = array_left_sum(present)
    rows = F.least(F.col("rn"), F.lit(n)).cast("long")
    return hist.select(
        order,
        *keys,
        rows.alias("rows"),
        F.element_at(present, 1).alias(f"first_{value}"),
        total.alias(f"sum_{value}"),
        (total / rows).alias(f"mean_{value}"),
    )


def window_contents(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """What a sliding window of ``n`` holds after all input: each key's last ``min(count, n)`` values."""
    _need(hist, n - 1)
    present = F.filter(F.array(*window_values(n, value)), lambda x: x.isNotNull())
    return hist.where(F.col("rn") == F.col("key_rows")).select(order, *keys, present.alias(f"{value}s"))


def tumbling_rows(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """Rows released by a tumbling window of ``n``, with their batch and release ``order``.

    Rows of an incomplete final batch are never released.
    """
    _need(hist, n - 1)
    members = F.arrays_zip(
        F.array(*window_orders(n, order)).alias("o"), F.array(*window_values(n, value)).alias("v")
    )
    released = hist.where(F.col("rn") % n == 0).select(
        *keys,
        (F.col("rn") / F.lit(n) - 1).cast("long").alias("batch"),
        F.col(order).alias(f"release_{order}"),
        F.explode(members).alias("m"),
    )
    return released.select(
        F.col("m.o").alias(order), *keys, F.col("m.v").alias(value), "batch", f"release_{order}"
    )


def chunks(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """Consecutive chunks of ``n`` rows per key as ordered lists, including a short final chunk.

    Needs ``key_rows`` on the history frame.  One row per chunk: ``order`` of
    its last row, the keys, ``rows`` and the ordered ``{value}s``.
    """
    _need(hist, n - 1)
    size = F.when(F.col("rn") % n == 0, F.lit(n)).otherwise(F.col("rn") % n)
    ends = hist.where((F.col("rn") % n == 0) | (F.col("rn") == F.col("key_rows")))
    values = F.slice(F.array(*window_values(n, value)), F.lit(n) - size + 1, size)
    return ends.select(order, *keys, size.cast("long").alias("rows"), values.alias(f"{value}s"))


def short_chunks(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """Each key's incomplete final chunk (fewer than ``n`` rows), flushed at end of input."""
    return chunks(hist, n, keys, order, value).where(F.col("rows") < n)


def chunk_stats(chunked: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """Count, ordered sum (a left fold from 0.0) and mean of each chunk."""
    total = array_left_sum(f"{value}s")
    return chunked.select(
        order, *keys, "rows", total.alias(f"sum_{value}"), (total / F.col("rows")).alias(f"mean_{value}")
    )


def window_endpoints(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """Oldest and newest value of every complete tumbling window of ``n``."""
    _need(hist, n - 1)
    first = F.col(f"back{n - 1}.{value}") if n > 1 else F.col(value)
    return hist.where(F.col("rn") % n == 0).select(
        order, *keys, first.alias(f"first_{value}"), F.col(value).alias(f"last_{value}")
    )


def recent_rows(df: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq") -> DataFrame:
    """The last ``n`` events of each key; copies (equal key and ``order``) count once.

    Each task cuts its own rows to those that can be among them before they are
    shuffled, so a hot key costs no more than others.
    """
    falling = Window.partitionBy(*keys).orderBy(F.desc(order))
    return df.withColumn("_k", F.dense_rank().over(falling)).where(F.col("_k") <= n).drop("_k").dropDuplicates([*keys, order])


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "seq", values: Sequence[str] = ("price",)) -> DataFrame:
    """The row with the highest ``order`` of each key (a new row replaces the previous one).

    A grouped ``max_by``: partial aggregation keeps one row per key per task
    before the shuffle, so a hot key costs nothing extra.
    """
    latest = F.max_by(F.struct(F.col(order), *[F.col(v) for v in values]), F.col(order))
    return df.groupBy(*keys).agg(latest.alias("_l")).select(
        *keys, F.col(f"_l.{order}").alias(order), *[F.col(f"_l.{v}").alias(v) for v in values]
    )


def complete_chunks(hist: DataFrame, n: int, keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price") -> DataFrame:
    """Complete chunks of ``n`` rows only; what a stream can release, having no end-of-input signal."""
    _need(hist, n - 1)
    return hist.where(F.col("rn") % n == 0).select(
        order, *keys, F.lit(n).cast("long").alias("rows"), F.array(*window_values(n, value)).alias(f"{value}s")
    )


def chunk_rule(
    chunked: DataFrame,
    keep: Callable[[Column], Column],
    emit: Callable[[Column], Sequence[Column]],
    keys: Sequence[str] = ("symbol",),
    order: str = "seq",
    value: str = "price",
) -> DataFrame:
    """A user rule over chunks: ``keep(values)`` filters, ``emit(values)`` maps.

    Both receive the chunk's ordered array column and return Column
    expressions, so the rule stays JVM-side; ``chunk_fold`` gives an ordered
    fold for use inside them.
    """
    values = F.col(f"{value}s")
    return chunked.where(keep(values)).select(order, *keys, *emit(values))


def chunk_fold(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Left fold over an ordered chunk: ``step(step(zero, x1), x2) ...``."""
    return F.aggregate(values, zero, step)


def window_sums(
    numbered: DataFrame, sizes: Sequence[int], keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price",
    opened: DataFrame | None = None, only: Column | None = None,
) -> DataFrame:
    """For each row and each window size: its tumbling window's ``first`` value, and ``sum`` from left to right so far.

    ``numbered`` holds rows with their position ``rn`` (see ``keyed_position``).
    ``opened`` holds rows of an earlier result, the last one of each key and
    size, whose windows go on here.  With ``only``, a condition on a row and its
    ``window_size``, other rows are left out; it should keep or drop whole windows'
    rows up to where their sums are wanted.

    A window is a group of its own, over which one sum runs.  So neither the
    plan nor a row grows with the window size, and a hot key is spread over as
    many tasks as it has windows.
    """
    if min(sizes, default=1) < 1:
        raise ValueError("a window holds at least one row")
    size = F.explode(F.array(*[F.lit(n) for n in sorted(set(sizes))]).cast("array<int>")).alias("window_size")
    each = numbered.select("*", size).where(F.lit(True) if only is None else only).select(order, *keys, value, "rn", "window_size").withColumns({"_x": F.col(value), "_first": F.col(value)})
    if opened is not None:
        # The last row so far stands for its whole window.
        each = each.unionByName(opened.select(order, *keys, value, "rn", "window_size", F.col("sum").alias("_x"), F.col("first").alias("_first")))
    group = F.floor((F.col("rn") - 1) / F.col("window_size"))
    window = Window.partitionBy(*keys, "window_size", "_window").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return each.withColumn("_window", group).select(
        order, *keys, value, "rn", "window_size", F.first("_first").over(window).alias("first"), F.sum("_x").over(window).alias("sum")
    )


#: Rows of a key that ``tumbling_means`` gathers at once, at most.
BLOCK_ROWS = 4096


def tumbling_means(
    numbered: DataFrame, sizes: Sequence[int], keys: Sequence[str] = ("symbol",), order: str = "seq", value: str = "price"
) -> DataFrame:
    """Every complete tumbling window of each of ``sizes``, however large they are.

    One row per window, that of its last event: ``order``, keys, ``value``,
    ``window_size``, ``first`` (its oldest value) and ``mean``.

    Sizes with a small common multiple share blocks of consecutive rows, in
    which all their windows end.  So a row is shuffled once for all of them and
    not once for each.  Only windows larger than a block are summed row by row.

    Positions of a key may begin behind 1, as in a later part of a stream; of sizes
    up to ``BLOCK_ROWS``, a window whose first rows are missing is then left out.
    """
    if min(sizes, default=1) < 1:
        raise ValueError("a window holds at least one row")
    blocks: list[tuple[int, list[int]]] = []
    large = sorted({n for n in sizes if n > BLOCK_ROWS})
    for n in sorted(set(sizes) - set(large), reverse=True):
        at = next((i for i, (rows, _) in enumerate(blocks) if math.lcm(rows, n) <= BLOCK_ROWS), None)
        if at is None:
            blocks.append((n, [n]))
        else:
            blocks[at] = (math.lcm(blocks[at][0], n), [*blocks[at][1], n])
    found = [_means_in_blocks(numbered, rows, members, keys, order, value) for rows, members in blocks]
    if large or not found:
        found.append(complete_windows(window_sums(numbered, large, keys, order, value)).drop("rn", "sum"))
    return reduce(DataFrame.unionByName, found)


def _means_in_blocks(numbered: DataFrame, rows: int, sizes: Sequence[int], keys: Sequence[str], order: str, value: str) -> DataFrame:
    """``tumbling_means`` of sizes that all divide ``rows``."""
    width = rows * (BLOCK_ROWS // rows)
    block = F.expr(f"(rn - 1) div {width}").alias("_block")
    event = F.struct("rn", F.col(order).alias("order"), F.col(value).alias("value"))
    gathered = numbered.groupBy(*keys, block).agg(F.array_sort(F.collect_list(event)).alias("_rows"))
    missing = ((F.col("_rows")[0]["rn"] - 1) % width).cast("int").alias("_missing")
    each = gathered.select(*keys, missing, F.col("_rows.order").alias("_orders"), F.col("_rows.value").alias("_values")).select(
        "*", F.explode(F.array(*[F.lit(n) for n in sizes]).cast("array<int>")).alias("window_size")
    )
    size = F.col("window_size")

    def window(i: Column) -> Column:
        # Summed from left to right; nulls count for nothing.
        start = i * size - F.col("_missing")
        total = F.aggregate(F.slice("_values", start + 1, size), F.lit(None).cast("double"), lambda a, x: F.coalesce(a + x, a, x))
        last = start + size - 1
        return F.struct(
            F.get("_orders", last).alias("order"), F.get("_values", last).alias("value"), F.get("_values", start).alias("first"),
            (total / size.cast("double")).alias("mean"),
        )

    begin = F.ceil(F.col("_missing") / size).cast("int")
    end = F.floor((F.col("_missing") + F.size("_values")) / size).cast("int")
    windows = F.transform(F.when(end > begin, F.sequence(begin, end - 1)), window)
    return each.select(*keys, "window_size", F.explode(windows).alias("_w")).select(
        F.col("_w.order").alias(order), *keys, F.col("_w.value").alias(value), "window_size", "_w.first", "_w.mean"
    )


def complete_windows(sums: DataFrame) -> DataFrame:
    """The rows of ``window_sums`` that complete a window, with its ``mean``."""
    return sums.where(F.col("rn") % F.col("window_size") == 0).withColumn("mean", F.col("sum") / F.col("window_size").cast("double"))


#: Consecutive rows of a key that one group of a large sliding window holds, at least.
SLIDING_ROWS = 1_000_000


def sliding_totals(
    numbered: DataFrame, n: int, totals: Mapping[str, tuple[str, str]], keys: Sequence[str] = ("symbol",), group_rows: int = SLIDING_ROWS
) -> DataFrame:
    """``numbered`` with aggregates of each row's sliding window: the last ``n`` rows of its key, itself included.

    ``numbered`` holds rows with their position ``rn``; ``totals`` maps a new
    column to a kind (``sum``, ``min`` or ``max``) and the column it is taken
    of, as for ``running``.  Nulls count for nothing.

    A key is cut into groups of consecutive rows, and the last ``n - 1`` rows of
    each are copied into the next one, so a hot key is spread over many tasks.
    A window is the end of one block of ``n`` rows and the beginning of the next.
    Running values from both sides of each block give these, so the work for a
    row doesn't grow with ``n``.
    """
    if n < 1:
        raise ValueError("a window holds at least one row")
    keys, size = list(keys), n * max(1, group_rows // n)
    at = F.col("rn") - 1
    own = F.expr(f"(rn - 1) div {size}")
    groups = F.when(at % size > size - n, F.array(own, own + 1)).otherwise(F.array(own))
    spread = numbered.withColumn("_group", F.explode(groups)).repartition(*keys, "_group").withColumn("_block", F.expr(f"(rn - 1) div {n}"))
    block = Window.partitionBy(*keys, "_group", "_block")
    so_far = block.orderBy("rn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_end = block.orderBy(F.desc("rn")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = spread.select(
        "*", *[RUNNING[kind][0](c).over(w).alias(f"_{side}_{name}") for name, (kind, c) in totals.items() for side, w in (("head", so_far), ("tail", to_end))]
    )
    group = Window.partitionBy(*keys, "_group").orderBy("rn")
    before = sides.select("*", *[F.lag(f"_tail_{name}", n - 1).over(group).alias(f"_before_{name}") for name in totals])
    values = []
    for name, (kind, _) in totals.items():
        # The last row of a block has its window in that block alone.
        head, tail = F.col(f"_head_{name}"), F.when(at % n != n - 1, F.col(f"_before_{name}"))
        values.append(F.coalesce(RUNNING[kind][1](head, tail), head, tail).alias(name))
    return before.where(F.col("_group") == own).select(*numbered.columns, *values)
