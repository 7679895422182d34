"""Running totals, next matches and large windows against brute force, down to one row per order range."""

import random

import pytest
from pyspark.sql import functions as F

from arrivalcep.operators import windows
from arrivalcep.operators.joins import next_match
from arrivalcep.operators.positions import keyed_history, keyed_position, running
from arrivalcep.operators.windows import tumbling_means
from arrivalcep.plans.activity import recovery, rising

from conftest import norm, rows_of
from test_plans import plan_text

RANGES = [1, 7, 100_000]


@pytest.fixture(scope="module")
def feed(spark):
    # Made up: one hot key with two thirds of the rows, copies, nulls and gaps.
    rng = random.Random(3)
    rows = [(rng.choice("hhhhab"), seq, rng.choice([None, 1, -4, 7, 20])) for seq in rng.sample(range(9000), 120)]
    return rows, spark.createDataFrame(rows + rows[:9], "k string, seq bigint, v bigint").cache()


@pytest.mark.parametrize("size", RANGES)
def test_running_totals(feed, size):
    rows, df = feed
    got = running(df, ["k"], {"total": ("sum", "v"), "low": ("min", "v"), "high": ("max", "v")}, rows_per_bucket=size)
    expected = []
    for k, seq, v in rows:
        seen = [w for k2, s, w in rows if k2 == k and s <= seq and w is not None]
        expected.append((k, seq, v, sum(seen), min(seen), max(seen)) if seen else (k, seq, v, None, None, None))
    assert rows_of(got) == sorted(expected, key=repr)


@pytest.mark.parametrize("size", RANGES)
@pytest.mark.parametrize("inclusive", [True, False])
def test_next_match_however_far_away(feed, size, inclusive):
    rows, df = feed
    targets = df.where("v = 7 or v = 20")
    got = next_match(df.select("k", "seq"), {"next": targets}, ["k"], inclusive=inclusive, rows_per_bucket=size)
    expected = []
    for k, seq, _ in rows:
        later = [(s, v) for k2, s, v in rows if k2 == k and v in (7, 20) and (s >= seq if inclusive else s > seq)]
        expected += [(k, seq, min(later))] if later else []
    assert rows_of(got) == sorted(expected, key=repr)


def test_windows_of_a_thousand_need_no_wider_plan_than_those_of_twenty(spark):
    rng = random.Random(4)
    rows = [("hot", k, rng.random()) for k in range(3100)] + [("cold", k, 1.0) for k in range(30)]
    prices = spark.createDataFrame(rows, "symbol string, seq bigint, price double")
    numbered = keyed_position(prices, ["symbol"], rows_per_bucket=400)
    expected = []
    for n in (20, 1000):
        for symbol in ("hot", "cold"):
            own = [p for s, _, p in rows if s == symbol]
            for end in range(n, len(own) + 1, n):
                total = 0.0
                for p in own[end - n : end]:
                    total += p
                expected.append((end - 1, symbol, own[end - 1], n, own[end - n], total / n))
    got = [tuple(r) for r in tumbling_means(numbered, [1000, 20, 20]).collect()]
    assert sorted(got) == sorted(expected)
    wide, narrow = (len(plan_text(tumbling_means(numbered, [n]))) for n in (1000, 20))
    assert wide <= narrow + 200


def test_rows_are_shuffled_once_for_windows_of_all_sizes(spark, monkeypatch):
    monkeypatch.setattr(windows, "BLOCK_ROWS", 16)
    rows = [("hot", k, 0.1 * (k * 7 % 11)) for k in range(101)] + [("cold", k, 1.0) for k in range(3)]
    numbered = keyed_position(spark.createDataFrame(rows, "symbol string, seq bigint, price double"), ["symbol"]).localCheckpoint()
    expected = []
    for n in (2, 3, 5, 8, 20):
        for symbol in ("hot", "cold"):
            own = [p for s, _, p in rows if s == symbol]
            expected += [(end - 1, symbol, own[end - 1], n, own[end - n], sum(own[end - n + 1 : end], own[end - n]) / n) for end in range(n, len(own) + 1, n)]
    assert rows_of(tumbling_means(numbered, [2, 3, 5, 8, 20])) == sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    plan = plan_text(tumbling_means(numbered, [2, 4, 8]))
    assert plan.index("Generate") < plan.index("Exchange")  # rows multiply only after the shuffle


@pytest.mark.parametrize("size", [2, 100_000])
def test_activity_rules_with_one_hot_user(spark, size):
    # Made up: ids repeat with other values, and several errors share a purchase.
    rng = random.Random(6)
    rows = sorted({(rng.randrange(60), rng.choice([1, 1, 1, 2]), rng.choice(["purchase", "error"]), float(rng.randrange(5))) for _ in range(110)}, key=lambda r: (r[0], r[2], r[3]))
    df = spark.createDataFrame(rows, "event_id bigint, user_id bigint, event_type string, value double")
    errors, purchases = df.where("event_type = 'error'"), df.where("event_type = 'purchase'")
    rises, recoveries = [], []
    for user in (1, 2):
        own = [r for r in rows if r[1] == user]
        bought = [r for r in own if r[2] == "purchase"]
        for end in range(4, len(bought) + 1, 4):
            mean = sum(r[3] for r in bought[end - 4 : end]) / 4
            rises += [(bought[end - 1][0], bought[end - 4][0], user, mean)] if mean > bought[end - 4][3] else []
        for k, r in enumerate(own):
            later = [p for p in own[k:] if p[2] == "purchase"]
            recoveries += [(later[0][0], r[0], user, later[0][3])] if r[2] == "error" and later else []
    assert rows_of(rising(purchases, size)) == sorted(rises, key=repr)
    assert rows_of(recovery(errors, purchases, size)) == sorted(recoveries, key=repr)


def test_order_may_be_a_struct(spark):
    df = spark.createDataFrame([("a", 2, 1), ("a", 1, 9), ("a", 2, 0)], "k string, x int, y int").select("k", F.struct("x", "y").alias("at"))
    hist = keyed_history(df, ["k"], "at", depth=1, rows_per_bucket=1)
    assert [(r.at.x, r.at.y, r.rn) for r in sorted(hist.collect(), key=lambda r: r.rn)] == [(1, 9, 1), (2, 0, 2), (2, 1, 3)]


def test_windows_of_a_later_part_start_with_their_first_row(spark):
    rows = [(k, "a", float(k), k) for k in range(6, 30)]
    numbered = spark.createDataFrame(rows, "seq bigint, symbol string, price double, rn bigint")
    got = {(r.window_size, r.seq, r.first) for r in tumbling_means(numbered, [4, 20]).collect()}
    assert got == {(4, k, k - 3.0) for k in range(12, 29, 4)}


def test_stored_strategies_over_a_stream_with_windows_longer_than_a_micro_batch(spark, tmp_path, monkeypatch):
    from arrivalcep.plans.strategies import trend_buys_per_strategy
    from arrivalcep.sources.replay import build_landing, read_landing
    from arrivalcep.streaming import strategies as streamed

    # Made-up prices and strategies.
    prices = spark.range(1, 301).selectExpr("id seq", "if(id % 3 = 0, 'b', 'a') symbol", "double(id * 7919 % 101) price")
    wanted = spark.createDataFrame([(n, n, 100, None) for n in (2, 3, 7, 50)], "strategy_id bigint, window_size int, order_size int, symbol string")
    expected = rows_of(trend_buys_per_strategy(prices, wanted))
    for block in (4096, 10):
        monkeypatch.setattr(streamed, "BLOCK_ROWS", block)
        landing = build_landing(spark, prices, f"{tmp_path}/{block}/landing", 70, "seq")
        stream = read_landing(spark, landing, "seq bigint, symbol string, price double", 70)
        assert rows_of(streamed.stream_strategy_buys(stream, wanted, f"{tmp_path}/{block}")) == expected
