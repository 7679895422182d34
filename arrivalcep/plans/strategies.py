"""Running the trend rule once per stored strategy.

A strategy row fixes the window size, the order size and optionally one
symbol.  Strategies that cannot run (window below 2, missing or non-positive
order size) are reported with a reason instead of being run.  Buys are found
once for every distinct window size and joined to the strategies of that size
-- no product of rows and strategies is formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalcep.functions.columns import gt
from arrivalcep.operators.positions import DEFAULT_ROWS_PER_BUCKET, keyed_position
from arrivalcep.operators.small_join import join_small
from arrivalcep.operators.windows import latest_per_key, tumbling_means


def strategy_problems(strategies: DataFrame) -> DataFrame:
    """Strategies that cannot run, with ``reason``."""
    reason = (
        F.when(F.col("window_size").isNull() | (F.col("window_size") < 2), F.lit("window_size_below_2"))
        .when(F.col("order_size").isNull(), F.lit("order_size_missing"))
        .when(F.col("order_size") <= 0, F.lit("order_size_not_positive"))
    )
    return strategies.withColumn("reason", reason).where(F.col("reason").isNotNull())


def valid_strategies(strategies: DataFrame) -> DataFrame:
    return strategies.where(
        (F.col("window_size") >= 2) & F.col("order_size").isNotNull() & (F.col("order_size") > 0)
    )


def window_buys(prices: DataFrame, sizes: Sequence[int], keys: Sequence[str] = ("symbol",), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Where the trend rule buys, for each window size: ``seq``, keys, ``price`` and ``window_size``."""
    numbered = keyed_position(prices.select("seq", *keys, "price"), keys, rows_per_bucket=rows_per_bucket)
    means = tumbling_means(numbered, sizes, keys)
    return means.where(gt("mean", "first")).select("seq", *keys, "price", "window_size")


def window_sizes(strategies: DataFrame) -> list[int]:
    """The distinct window sizes of all valid strategies; a parameter table has few."""
    return sorted(r[0] for r in valid_strategies(strategies).select("window_size").distinct().collect())


def trend_buys_per_strategy(
    prices: DataFrame, strategies: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """``strategy_id, seq, symbol, price, amount`` for every valid strategy's buys."""
    buys = window_buys(prices, window_sizes(strategies), rows_per_bucket=rows_per_bucket)
    return buys_of_strategies(buys, strategies)


def buys_of_strategies(buys: DataFrame, strategies: DataFrame) -> DataFrame:
    """Each of ``buys`` (see ``window_buys``) for every valid strategy of its window size and symbol."""
    valid = valid_strategies(strategies).select("strategy_id", "window_size", "order_size", F.col("symbol").alias("only_symbol"))
    joined = join_small(buys, valid, ["window_size"], spread_by=["seq"]).where(
        F.col("only_symbol").isNull() | (F.col("only_symbol") == F.col("symbol"))
    )
    return joined.select("strategy_id", "seq", "symbol", "price", F.col("order_size").cast("long").alias("amount"))


def backtest(prices: DataFrame, strategies: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """What each valid strategy's buys cost, and what their shares are worth at the latest prices.

    Buys are added up per window size and symbol first, so strategies meet a
    few sums instead of single buys.
    """
    valid = valid_strategies(strategies)
    buys = window_buys(prices, window_sizes(strategies), rows_per_bucket=rows_per_bucket)
    sums = buys.groupBy("window_size", "symbol").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("paid"))
    latest = latest_per_key(prices.where(~F.isnan("price"))).select("symbol", F.col("price").alias("latest"))
    priced = sums.join(latest, "symbol").withColumnRenamed("symbol", "bought")
    wanted = valid.select("strategy_id", "name", "window_size", "symbol", F.col("order_size").cast("long").alias("size"))
    own = join_small(priced, wanted, ["window_size"], spread_by=["bought"]).where(
        F.col("symbol").isNull() | (F.col("symbol") == F.col("bought"))
    )
    figures = own.groupBy("strategy_id").agg(
        F.sum("n").alias("buys"), F.sum(F.col("n") * F.col("size")).alias("shares"),
        F.sum(F.col("size") * F.col("paid")).alias("cost"), F.sum(F.col("size") * F.col("n") * F.col("latest")).alias("market_value"),
    )
    return wanted.select("strategy_id", "name").join(figures, "strategy_id", "left").na.fill(0)


def tuned_windows(prices: DataFrame, split: int, sizes: Sequence[int], order_size: int = 1000, tolerance: float = 0.05) -> DataFrame:
    """The window size that earned most per symbol up to ``split``, and what it earns after it.

    Of sizes within ``tolerance`` of the best the smallest wins.  Prices must be numbers.
    """
    keys = ["symbol", "late"]
    halves = prices.select("seq", "symbol", "price", (F.col("seq") > split).alias("late"))
    buys = window_buys(halves, sizes, keys).groupBy(*keys, "window_size").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("paid"))
    last = latest_per_key(halves, keys).select(*keys, F.col("price").alias("last"))
    every = last.withColumn("window_size", F.explode(F.array(*[F.lit(n) for n in sizes])))
    figures = every.join(buys, [*keys, "window_size"], "left").select(
        *keys, "window_size", F.coalesce("n", F.lit(0)).alias("buys"), (F.coalesce("paid", F.lit(0.0)) * order_size).alias("cost"),
        (F.coalesce("n", F.lit(0)) * order_size * F.col("last")).alias("value"),
    )
    earned = F.struct((F.col("value") - F.col("cost")).alias("earned"), "window_size")
    tried = figures.where("not late").groupBy("symbol").agg(F.collect_list(earned).alias("tried"))
    best = F.array_max(F.transform("tried", lambda t: t["earned"]))
    near = F.filter("tried", lambda t: t["earned"] >= best - tolerance)
    chosen = tried.select("symbol", F.array_min(F.transform(near, lambda t: t["window_size"])).alias("window_size"))
    return figures.where("late").join(chosen, ["symbol", "window_size"]).select("symbol", "window_size", "buys", "cost", "value")
