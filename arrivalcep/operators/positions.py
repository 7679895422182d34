"""Arrival positions per key, balanced even when one key holds most of the rows.

Every count window of the library is defined on a key's arrival position:
``rn`` is 1 for the first event of a key, 2 for the second, and so on, by
ascending ``order``.  A plain ``row_number().over(Window.partitionBy(key))``
puts each key into one task, so a key holding a third of a 100 TB feed would
be sorted by a single executor.  ``keyed_history`` avoids that:

1. The order of a key with more than about ``rows_per_bucket`` rows is cut into
   ranges (``_cb``) of about that many rows.  Their edges come from a sample of
   the key's own rows, so neither bursts nor a far-off value make a range
   large.  All other keys keep a single range.
2. Rows are hash-partitioned by ``(keys, _cb)``: a hot key spreads over many
   tasks, each holding at most one range of it.  Copies (equal key and order)
   are removed inside that partitioning, without another shuffle.
3. Inside a range, rows get a local number and their ``depth`` predecessors.
   For a key with a single range these are the answer: its rows are shuffled
   and sorted once.
4. For cut keys, a small table with one row per ``(keys, _cb)`` carries each
   range's row count and its last ``depth`` rows.  A running sum gives the range
   offsets and the tails of the preceding ranges fill in predecessors that live
   in an earlier range.  That table is joined back on ``(keys, _cb)``; both
   uses of the rows share one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Target rows of one key per order range.  A task sorts a range and then keeps
#: it once more for its windows.
DEFAULT_ROWS_PER_BUCKET = 2_000_000

#: Sampled rows per range: more make ranges more even.
SAMPLES_PER_BUCKET = 16

_CB = "_cb"


def _with_edges(df: DataFrame, keys: Sequence[str], order: str, rows_per_bucket: int) -> DataFrame:
    """``df`` with ``_edges`` and ``_steps`` of the row's key, null for a key that isn't cut."""
    if rows_per_bucket < 1:
        raise ValueError("rows_per_bucket must be at least 1")
    one_in = max(1, rows_per_bucket // SAMPLES_PER_BUCKET)
    per_edge = rows_per_bucket // one_in
    sample = df.where(F.pmod(F.xxhash64(order), F.lit(one_in)) == 0).groupBy(*keys).agg(
        F.array_sort(F.collect_set(order)).alias("_sample")
    )
    edges = sample.where(F.size("_sample") > per_edge).select(
        *keys, F.filter("_sample", lambda _, i: i % per_edge == per_edge - 1).alias("_edges")
    )
    steps = F.filter(F.array(*[F.lit(1 << k) for k in reversed(range(24))]), lambda step: step <= F.size("_edges"))
    # Without keys all rows share one list of edges, or none.
    return df.join(F.broadcast(edges.withColumn("_steps", steps)), list(keys) or F.lit(True), "left")


def _range_of(order: str) -> Column:
    """Binary search for the number of edges up to the row's order."""
    return F.aggregate(
        "_steps",
        F.lit(0),
        lambda low, step: F.when(F.try_element_at("_edges", low + step) <= F.col(order), low + step).otherwise(low),
    )


def with_order_ranges(df: DataFrame, keys: Sequence[str], order: str, rows_per_bucket: int) -> DataFrame:
    """``df`` with ``_cb``, the range of the key's ``order`` that a row lies in.

    Rows are sampled by a hash of ``order``, and each ``SAMPLES_PER_BUCKET``-th
    sampled value of a key is an edge.  The edges are broadcast: there is one
    for every ``rows_per_bucket`` rows, half a million for 10**12 rows.
    """
    # Non-nullable, so both uses of the shuffled input stay identical and Spark
    # reuses one exchange instead of shuffling the input twice.
    cut = F.coalesce(F.when(F.col("_edges").isNotNull(), _range_of(order)), F.lit(0)).cast("long")
    return _with_edges(df, keys, order, rows_per_bucket).select(*df.columns, cut.alias(_CB))


def reading(count: Column, columns: Sequence[str], never: Column) -> Column:
    """``count``, written so that it reads ``columns`` too; ``never`` is false on every row.

    An aggregate of a shuffled input that reads fewer columns than the rows'
    other use gets a shuffle of its own.  Reading the same ones, both share it.
    """
    if not columns:
        return count
    return count + F.coalesce(F.max(F.when(never, F.hash(*columns))), F.lit(0))


def without_copies(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row for each value of ``by``, in that order within a task.

    Sorted rows are compared with the one before them.  The windows that follow
    need them sorted anyway, and grouping sorted rows takes longer.
    """
    *groups, order = by
    sorted_rows = Window.partitionBy(*groups).orderBy(order)
    behind = {"_earlier": F.lag(order).over(sorted_rows), "_follows": F.lag(F.lit(True)).over(sorted_rows)}
    first = F.col("_follows").isNull() | ~F.col("_earlier").eqNullSafe(F.col(order))
    return df.withColumns(behind).where(first).select(*df.columns)


def keyed_history(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    depth: int = 0,
    carry: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    with_key_rows: bool = False,
) -> DataFrame:
    """Number each key's rows by ``order`` and attach their predecessors.

    Returns the distinct rows of ``df`` (rows equal in ``keys`` and ``order``
    are treated as copies of one event) with:

    * ``rn`` -- the 1-based arrival position within the key (bigint);
    * ``back1`` .. ``back{depth}`` -- struct of ``order`` and ``carry`` columns
      of the row ``i`` positions earlier, null before the key's first row;
    * ``key_rows`` -- the key's total row count, when ``with_key_rows``.

    ``keys`` and ``order`` must be non-null; ``order`` must be unique per event.
    """
    keys = list(keys)
    carry = list(carry)
    if depth < 0:
        raise ValueError("depth must be >= 0")
    if not keys:
        return _history_of_ranges(with_order_ranges(df, keys, order, rows_per_bucket), keys, order, depth, carry, with_key_rows)
    known = _with_edges(df, keys, order, rows_per_bucket)
    whole = known.where(F.col("_edges").isNull()).select(*df.columns)
    cut = known.where(F.col("_edges").isNotNull()).select(*df.columns, F.coalesce(_range_of(order), F.lit(0)).cast("long").alias(_CB))
    return _history_of_whole_keys(whole, keys, order, depth, carry, with_key_rows).unionByName(
        _history_of_ranges(cut, keys, order, depth, carry, with_key_rows)
    )


def _history_of_whole_keys(
    df: DataFrame, keys: list[str], order: str, depth: int, carry: list[str], with_key_rows: bool
) -> DataFrame:
    """``keyed_history`` of keys with a single range."""
    named = df.where(reduce(Column.__and__, [F.col(c).isNotNull() for c in keys]))
    rows = without_copies(named.repartition(*[F.col(c) for c in keys]), [*keys, order])
    in_key = Window.partitionBy(*keys).orderBy(order)
    event = F.struct(*[F.col(c) for c in [order] + carry])
    out = [F.row_number().over(in_key).cast("long").alias("rn")]
    out += [F.lag(event, i).over(in_key).alias(f"back{i}") for i in range(1, depth + 1)]
    if with_key_rows:
        whole = in_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        out.append(F.count(F.lit(1)).over(whole).alias("key_rows"))
    return rows.select(*df.columns, *out)


def _history_of_ranges(
    ranged: DataFrame, keys: list[str], order: str, depth: int, carry: list[str], with_key_rows: bool
) -> DataFrame:
    """``keyed_history`` of rows with their range ``_cb``."""
    part_cols = keys + [_CB]
    base_cols = [c for c in ranged.columns if c != _CB]
    staged = ranged.repartition(*[F.col(c) for c in part_cols])
    staged = without_copies(staged, part_cols + [order])

    in_range = Window.partitionBy(*part_cols).orderBy(order)
    event = F.struct(*[F.col(c) for c in [order] + carry])

    local = [F.row_number().over(in_range).alias("_lrn")]
    if depth:
        # The last `depth` rows of a range are those with no row `depth` ahead:
        # an offset frame, so the window never buffers a whole range.
        local.append(F.lead(F.col(order), depth).over(in_range).isNull().alias("_is_tail"))
    for i in range(1, depth + 1):
        local.append(F.lag(event, i).over(in_range).alias(f"_lag{i}"))
    numbered = staged.select("*", *local)

    # One row per (keys, range): its size and its last `depth` events.
    others = [c for c in base_cols if c not in (*keys, order) and not (depth and c in carry)]
    per_range = [reading(F.max("_lrn"), others, F.col("_lrn") < 0).cast("long").alias("_n")]
    if depth:
        tail = F.array_sort(
            F.collect_list(
                F.when(F.col("_is_tail"), F.struct(F.col("_lrn").alias("i"), event.alias("e")))
            )
        )
        per_range.append(F.transform(tail, lambda t: t["e"]).alias("_tail"))
    ranges = numbered.groupBy(*part_cols).agg(*per_range)

    by_key = Window.partitionBy(*keys).orderBy(_CB)
    range_cols = [
        *[F.col(c) for c in part_cols],
        F.coalesce(
            F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).cast("long").alias("_off"),
    ]
    if depth:
        # Each earlier range holds at least one row, so the `depth` ranges
        # before this one hold every predecessor a row of this range can need.
        range_cols.append(
            F.flatten(F.collect_list("_tail").over(by_key.rowsBetween(-depth, -1))).alias("_halo")
        )
    if with_key_rows:
        range_cols.append(F.sum("_n").over(Window.partitionBy(*keys)).cast("long").alias("key_rows"))
    offsets = ranges.select(*range_cols).repartition(*[F.col(c) for c in part_cols])

    joined = numbered.join(offsets, on=part_cols, how="inner")
    out = [F.col(c) for c in base_cols]
    out.append((F.col("_off") + F.col("_lrn")).cast("long").alias("rn"))
    for i in range(1, depth + 1):
        idx = F.size("_halo") - F.lit(i) + F.col("_lrn")
        from_halo = F.when(idx >= 1, F.try_element_at(F.col("_halo"), idx.cast("int")))
        out.append(F.when(F.col("_lrn") > i, F.col(f"_lag{i}")).otherwise(from_halo).alias(f"back{i}"))
    if with_key_rows:
        out.append(F.col("key_rows"))
    return joined.select(*out)


def keyed_position(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Distinct rows of ``df`` with ``rn``, the 1-based position within the key."""
    return keyed_history(df, keys, order, depth=0, rows_per_bucket=rows_per_bucket)


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Distinct rows of ``df`` with ``prior_{value}``: the greatest ``value`` among
    earlier rows (smaller ``order``) of the same key, null for a key's first row.

    Split like ``keyed_history``: a running max inside each order range, plus
    the max of all earlier ranges of the key from a small per-range table.
    """
    keys = list(keys)
    part_cols = keys + [_CB]
    staged = with_order_ranges(df, keys, order, rows_per_bucket)
    staged = staged.repartition(*[F.col(c) for c in part_cols]).dropDuplicates(part_cols + [order])
    before = Window.partitionBy(*part_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_in", F.max(value).over(before))
    per_range = staged.groupBy(*part_cols).agg(F.max(value).alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy(_CB).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(*part_cols, F.max("_m").over(earlier).alias("_pre")).repartition(
        *[F.col(c) for c in part_cols]
    )
    joined = local.join(carried, on=part_cols, how="inner")
    return joined.select(*df.columns, F.greatest("_in", "_pre").alias(f"prior_{value}"))


#: How a running aggregate is formed, and how two of its values combine.
RUNNING = {"sum": (F.sum, lambda a, b: a + b), "min": (F.min, F.least), "max": (F.max, F.greatest)}


def running(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, tuple[str, str]],
    order: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Distinct rows of ``df`` with running aggregates of their key, up to and including the row.

    ``totals`` maps a new column to a kind (``sum``, ``min`` or ``max``) and the
    column it runs over, whose nulls count for nothing.  Split like
    ``keyed_history``: each order range runs by itself, and a small table with
    one row per range carries in what all earlier ranges of the key amount to.
    """
    keys = list(keys)
    part_cols = keys + [_CB]
    staged = with_order_ranges(df, keys, order, rows_per_bucket)
    staged = staged.repartition(*[F.col(c) for c in part_cols]).dropDuplicates(part_cols + [order])
    so_far = Window.partitionBy(*part_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.select("*", *[RUNNING[kind][0](c).over(so_far).alias(f"_in_{name}") for name, (kind, c) in totals.items()])
    others = [c for c in df.columns if c not in (*keys, order, *(c for _, c in totals.values()))]
    per_range = staged.groupBy(*part_cols).agg(
        *[RUNNING[kind][0](c).alias(f"_all_{name}") for name, (kind, c) in totals.items()],
        reading(F.count(F.lit(1)), others, F.col(_CB) < 0).alias("_rows"),
    ).where("_rows > 0")
    earlier = Window.partitionBy(*keys).orderBy(_CB).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(
        *part_cols, *[RUNNING[kind][0](f"_all_{name}").over(earlier).alias(f"_pre_{name}") for name, (kind, _) in totals.items()]
    ).repartition(*[F.col(c) for c in part_cols])
    both = [(name, RUNNING[kind][1], F.col(f"_in_{name}"), F.col(f"_pre_{name}")) for name, (kind, _) in totals.items()]
    return local.join(carried, on=part_cols, how="inner").select(
        *df.columns, *[F.coalesce(combine(here, before), here, before).alias(name) for name, combine, here, before in both]
    )
