"""The trading rules on small hand-built feeds: the six-price sample and edge cases."""

import math
import random

import pytest

from arrivalcep.operators import windows
from arrivalcep.plans import trading

SCHEMA = "seq bigint, symbol string, price double"
# Six prices for two symbols, from a published trading example; window 4 yields one buy of BP at 7.67.
SAMPLE = [(1, "BP", 7.61), (2, "RDSA", 2101.0), (3, "RDSA", 2209.0), (4, "BP", 7.66), (5, "BP", 7.64), (6, "BP", 7.67)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def one_symbol(prices, symbol="X"):
    return [(i + 1, symbol, float(p)) for i, p in enumerate(prices)]


def buys(df):
    return sorted((r.seq, r.price) for r in df.collect())


@pytest.mark.parametrize("rows_per_bucket", [1, 2, 4_000_000])
def test_sample_outputs(spark, rows_per_bucket):
    prices = frame(spark, SAMPLE)
    hist = trading.price_history(prices, with_key_rows=True, rows_per_bucket=rows_per_bucket)
    assert [tuple(r) for r in trading.trend_buys(hist).collect()] == [(6, "BP", 7.67, 1000)]
    assert [tuple(r) for r in windows.delayed(hist, 3).collect()] == [(6, "BP", 7.61)]
    (avg,) = windows.tumbling_mean(hist, 4).collect()
    assert (avg.seq, avg.symbol) == (6, "BP") and avg.price == (((7.61 + 7.66) + 7.64) + 7.67) / 4
    assert sorted(tuple(r) for r in windows.latest_per_key(prices).collect()) == [("BP", 6, 7.67), ("RDSA", 3, 2209.0)]
    chunks = {r.symbol: list(r.prices) for r in windows.chunks(hist, 4).collect()}
    assert chunks == {"BP": [7.61, 7.66, 7.64, 7.67], "RDSA": [2101.0, 2209.0]}
    assert buys(trading.trend_buys_chunked(prices, rows_per_bucket=rows_per_bucket)) == [(6, 7.67)]
    assert buys(trading.trend_buys_pattern(hist)) == [(6, 7.67)]


EDGE_CASES = {
    # Made-up price runs. name: (prices, window, join/chunk buys, pattern buys)
    "rising": (list(range(1, 10)), 4, [(4, 4.0), (8, 8.0)], [(k, float(k)) for k in range(4, 10)]),
    "spike": ([10, 30, 10, 2], 4, [(4, 2.0)], [(4, 2.0)]),
    "dip": ([20, 10, 10, 25], 4, [], []),
    "flat": ([5, 5, 5, 5], 4, [], []),
    "nan": ([1, math.nan, 1, 1], 4, [], []),
    "short": ([1, 2, 3], 4, [], []),
}


@pytest.mark.parametrize("name", sorted(EDGE_CASES))
def test_edge_cases(spark, name):
    prices, n, tumbling, sliding = EDGE_CASES[name]
    df = frame(spark, one_symbol(prices))
    hist = trading.price_history(df, rows_per_bucket=2)
    assert buys(trading.trend_buys(hist, window_size=n)) == tumbling
    assert buys(trading.trend_buys_chunked(df, window_size=n, rows_per_bucket=2)) == tumbling
    assert buys(trading.trend_buys_pattern(hist)) == sliding


def test_mean_and_sum_forms_differ_on_rounding(spark):
    # 0.1 three times: the mean exceeds the first price, the sum does not beat three times it.
    df = frame(spark, one_symbol([0.1, 0.1, 0.1]))
    hist = trading.price_history(df, depth=2)
    assert buys(trading.trend_buys(hist, window_size=3)) == [(3, 0.1)]
    assert buys(trading.trend_buys_pattern(hist, steps=3)) == []


def test_interleaved_and_shuffled_keys_do_not_matter(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    streams = {s: [rng.choice([1.0, 2.0, 3.0, 5.0, math.nan]) for _ in range(40)] for s in ("A", "B", "C")}
    cursors = {s: 0 for s in streams}
    while any(cursors[s] < len(v) for s, v in streams.items()):
        s = rng.choice([k for k in streams if cursors[k] < len(streams[k])])
        seq += rng.randint(1, 5)
        rows.append((seq, s, streams[s][cursors[s]]))
        cursors[s] += 1
    alone = {}
    for s in streams:
        only = [r for r in rows if r[1] == s]
        alone[s] = buys(trading.trend_buys(trading.price_history(frame(spark, only))))
    shuffled = rows + rows[:10]  # copies of earlier events
    rng.shuffle(shuffled)
    together = trading.trend_buys(trading.price_history(frame(spark, shuffled).repartition(5), rows_per_bucket=3))
    for s in streams:
        assert buys(together.where(f"symbol = '{s}'")) == alone[s]


def test_rules_reject_small_windows(spark):
    hist = trading.price_history(frame(spark, SAMPLE))
    with pytest.raises(ValueError):
        trading.trend_buys(hist, window_size=1)


def test_fused_trigger_join_equals_general_operator(spark, data_root):
    from arrivalcep.plans import jobs

    from conftest import rows_of

    path = f"{data_root}/sf0.001"
    assert rows_of(jobs.trigger_join_multi(spark, path)) == rows_of(jobs.trigger_join_composed(spark, path))


def test_user_chunk_rule_equals_chunk_form(spark):
    from pyspark.sql import functions as F

    df = frame(spark, SAMPLE + one_symbol([1, 2, 3, 4, 9, 1, 1, 1], symbol="Z"))
    chunked = windows.chunks(trading.price_history(df, with_key_rows=True), 4)
    def mean(xs):
        return windows.chunk_fold(xs, F.lit(0.0), lambda a, x: a + x) / F.size(xs)

    rule = windows.chunk_rule(
        chunked,
        keep=lambda xs: (F.size(xs) == 4) & (mean(xs) > F.element_at(xs, 1)),
        emit=lambda xs: [F.element_at(xs, -1).alias("price")],
    )
    assert sorted((r.seq, r.price) for r in rule.collect()) == buys(trading.trend_buys_chunked(df))


def test_late_ticks_by_symbol_counts(spark, data_root):
    from arrivalcep.plans import jobs

    path = f"{data_root}/sf0.001"
    late = jobs.late_ticks(spark, path)
    expected = {}
    for r in late.collect():
        n, m = expected.get(r.symbol, (0, 0))
        expected[r.symbol] = (n + 1, max(m, r.behind_us))
    got = {r.symbol: (r.late_ticks, r.max_behind_us) for r in jobs.late_ticks_by_symbol(spark, path).collect()}
    assert got == expected
