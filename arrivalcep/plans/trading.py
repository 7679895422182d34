"""The average-trend trading module and its three rule forms.

The module runs three rules over each symbol's prices (window size ``N``,
default 4, order size default 1000):

* ``Delayed``  -- at every position ``k >= N`` the price ``N - 1`` positions back
  (the remove stream of a sliding window of ``N - 1``);
* ``Averages`` -- at every ``k`` divisible by ``N`` the left-to-right mean of
  the last ``N`` prices (a tumbling window);
* ``Buy``      -- at those same positions, when the mean is strictly above the
  window's oldest price (any NaN compares false): a buy of ``order_size`` at
  the current price.

``Buy`` is written three ways.  The *join form* triggers on each average and
joins the latest price and latest delayed price; the *chunk form* cuts prices
into chunks of ``N`` and tests each complete chunk; both are tumbling and
give the same rows.  The *pattern form* is sliding: every price starts a
four-step match and buys when the sum beats four times the first price.

All forms are expressions over one history frame (see ``keyed_history``), so
each rule costs one shuffle however many outputs it publishes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalcep.functions.columns import array_left_sum, gt, left_sum
from arrivalcep.operators.positions import DEFAULT_ROWS_PER_BUCKET, keyed_history
from arrivalcep.operators.windows import complete_chunks, window_values

WINDOW_SIZE = 4
ORDER_SIZE = 1000
MODULE_TOPICS = ("Delayed", "Averages", "Buy")


def price_history(
    prices: DataFrame,
    depth: int = WINDOW_SIZE - 1,
    with_key_rows: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """History frame of ``seq, symbol, price`` events keyed by exact symbol."""
    return keyed_history(
        prices.select("seq", "symbol", "price"),
        ["symbol"],
        "seq",
        depth=depth,
        carry=["price"],
        rows_per_bucket=rows_per_bucket,
        with_key_rows=with_key_rows,
    )


def _check(window_size: int) -> None:
    if window_size < 2:
        raise ValueError("a trend rule needs window_size >= 2")


def window_mean(window_size: int) -> Column:
    return left_sum(window_values(window_size)) / F.lit(float(window_size))


def buy_condition(window_size: int) -> Column:
    """Tumbling position with a mean strictly above the window's oldest price."""
    oldest = F.col(f"back{window_size - 1}.price")
    return (F.col("rn") % window_size == 0) & gt(window_mean(window_size), oldest)


def trend_buys(hist: DataFrame, window_size: int = WINDOW_SIZE, order_size: int = ORDER_SIZE) -> DataFrame:
    """Join form of the trend rule, fused into one pass: ``seq, symbol, price, amount``."""
    _check(window_size)
    return hist.where(buy_condition(window_size)).select(
        "seq", "symbol", "price", F.lit(order_size).cast("long").alias("amount")
    )


def trend_buys_from_chunks(chunked: DataFrame, window_size: int = WINDOW_SIZE, order_size: int = ORDER_SIZE) -> DataFrame:
    """Chunk form: a complete chunk whose mean exceeds its first price buys at its last price."""
    _check(window_size)
    mean = array_left_sum("prices") / F.col("rows").cast("double")
    first = F.element_at("prices", 1)
    return chunked.where((F.col("rows") == window_size) & gt(mean, first)).select(
        "seq", "symbol", F.element_at("prices", -1).alias("price"), F.lit(order_size).cast("long").alias("amount")
    )


def trend_buys_chunked(
    prices: DataFrame,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Chunk form over prices; a short final chunk never buys, so only complete chunks are cut."""
    hist = price_history(prices, depth=window_size - 1, rows_per_bucket=rows_per_bucket)
    return trend_buys_from_chunks(complete_chunks(hist, window_size), window_size, order_size)


def pattern_condition(steps: int = 4) -> Column:
    """Sliding match of ``steps`` prices whose left-to-right sum beats ``steps`` times the first."""
    vals = window_values(steps)
    total = left_sum(vals)
    return (F.col("rn") >= steps) & gt(total, F.lit(float(steps)) * vals[0])


def trend_buys_pattern(hist: DataFrame, steps: int = 4, order_size: int = ORDER_SIZE) -> DataFrame:
    """Pattern form: every price starts a match of ``steps`` prices of its symbol."""
    return hist.where(pattern_condition(steps)).select(
        "seq", "symbol", "price", F.lit(order_size).cast("long").alias("amount")
    )


def module_outputs(
    hist: DataFrame,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
    named: Sequence[str] = MODULE_TOPICS,
    feed_topic: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Published rows of the module: ``topic, seq, symbol, price, amount``.

    Only rules listed in ``named`` publish; the others still feed ``Buy``.
    With ``feed_topic`` a debug rule also republishes every price event under
    that topic.  All topics come out of one ``explode``, so the history is
    read once.  ``keep`` names further columns of the causing event.
    """
    _check(window_size)
    unknown = set(named) - set(MODULE_TOPICS)
    if unknown:
        raise ValueError(f"the module has no rule named {sorted(unknown)}")
    n = window_size
    no_amount = F.lit(None).cast("long")
    candidates = {
        "Delayed": F.when(
            F.col("rn") >= n,
            F.struct(F.lit("Delayed").alias("topic"), F.col(f"back{n - 1}.price").alias("price"), no_amount.alias("amount")),
        ),
        "Averages": F.when(
            F.col("rn") % n == 0,
            F.struct(F.lit("Averages").alias("topic"), window_mean(n).alias("price"), no_amount.alias("amount")),
        ),
        "Buy": F.when(
            buy_condition(n),
            F.struct(F.lit("Buy").alias("topic"), F.col("price"), F.lit(order_size).cast("long").alias("amount")),
        ),
    }
    chosen = [candidates[t] for t in MODULE_TOPICS if t in named]
    if feed_topic is not None:
        chosen.insert(0, F.struct(F.lit(feed_topic).alias("topic"), F.col("price"), no_amount.alias("amount")))
    outs = F.filter(F.array(*chosen), lambda x: x.isNotNull())
    return hist.select("seq", "symbol", *keep, F.explode(outs).alias("o")).select(
        F.col("o.topic").alias("topic"), "seq", "symbol", F.col("o.price").alias("price"), F.col("o.amount").alias("amount"), *keep
    )


def envelope(outputs: DataFrame) -> DataFrame:
    """Wrap module outputs as ``topic, seq, payload struct<symbol, price, amount>``."""
    return outputs.select("topic", "seq", F.struct("symbol", "price", "amount").alias("payload"))
