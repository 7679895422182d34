"""The trend rule per stored strategy as a continuous rule, with windows of any size.

For each symbol and window size the state is one row: position, running sum and
first price of the open window.  It doesn't grow with the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalcep.functions.columns import gt
from arrivalcep.operators.positions import keyed_history
from arrivalcep.operators.windows import BLOCK_ROWS, complete_windows, tumbling_means, window_sums
from arrivalcep.plans.strategies import buys_of_strategies, window_sizes
from arrivalcep.streaming.carried import run_batches

BUY = ("seq", "symbol", "price", "window_size", "first", "mean")
SCHEMA = "strategy_id bigint, seq bigint, symbol string, price double, amount bigint"


def _latest(sums: DataFrame) -> DataFrame:
    """The last row of each symbol and window size."""
    latest = Window.partitionBy("symbol", "window_size").orderBy(F.desc("rn"))
    return sums.withColumn("_k", F.row_number().over(latest)).where("_k = 1").drop("_k")


def stream_strategy_buys(prices: DataFrame, strategies: DataFrame, base: str) -> DataFrame:
    """All buys so far of every valid strategy over a stream of ``seq, symbol, price``.

    Prices of a symbol must arrive in ascending ``seq`` across micro-batches.
    The strategies' window sizes stay those of the first run.
    """
    sizes = window_sizes(strategies)

    def step(batch: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        numbered = keyed_history(batch, ["symbol"], with_key_rows=True).withColumn("_before", F.lit(0))
        if carried is not None:
            before = carried.groupBy("symbol").agg(F.max("rn").alias("_known"))
            numbered = numbered.join(before, "symbol", "left").withColumn("_before", F.coalesce("_known", F.lit(0)))
        size, position = F.col("window_size"), F.col("rn") + F.col("_before")
        placed = numbered.select("seq", "symbol", "price", position.alias("rn"), "_before", (F.col("key_rows") - F.col("rn")).alias("_to_come"))
        # Windows that lie within the batch are formed at once; sums run only where one goes on from or into another batch.
        goes_on = F.floor((F.col("rn") - 1) / size) == F.floor((F.col("_before") - 1) / size)
        long = size > BLOCK_ROWS
        left = _latest(window_sums(placed, sizes, opened=carried, only=long | goes_on | (F.col("_to_come") < size)))
        means = tumbling_means(placed, [n for n in sizes if n <= BLOCK_ROWS]).select(*BUY)
        if carried is not None:
            seen = carried.select("symbol", "window_size", F.col("rn").alias("_seen"))
            sums = window_sums(placed, sizes, opened=carried, only=long | goes_on)
            # A carried row is there again; it was put out by its own batch.
            new = sums.join(seen, ["symbol", "window_size"], "left").where("_seen is null or rn > _seen")
            means = means.unionByName(complete_windows(new).select(*BUY))
        elif max(sizes, default=0) > BLOCK_ROWS:
            means = means.unionByName(complete_windows(window_sums(placed, sizes, only=long)).select(*BUY))
        buys = means.where(gt("mean", "first")).select("seq", "symbol", "price", "window_size")
        return buys_of_strategies(buys, strategies), left

    return run_batches(prices, base, step, SCHEMA)
