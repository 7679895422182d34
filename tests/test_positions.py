"""Keyed positions and histories against brute-force versions, at any range size."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arrivalcep.operators.joins import trigger_join
from arrivalcep.operators.positions import keyed_history, prior_max, without_copies

from test_plans import plan_text

SCHEMA = "k string, seq bigint, v double"

# Made-up keyed events: few keys (one of them hot), small order values so copies and ties occur.
events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 60), st.sampled_from([1.0, 2.5, -3.0, math.nan])),
    max_size=60,
)


def brute_history(rows, depth):
    firsts = {}
    for k, seq, v in rows:
        firsts.setdefault((k, seq), v)
    by_key = {}
    for (k, seq), v in sorted(firsts.items(), key=lambda x: (x[0][0], x[0][1])):
        by_key.setdefault(k, []).append((seq, v))
    out = {}
    for k, evs in by_key.items():
        for i, (seq, v) in enumerate(evs):
            backs = tuple(evs[i - j][0] if i - j >= 0 else None for j in range(1, depth + 1))
            out[(k, seq)] = (i + 1, backs, len(evs))
    return out


def dedupe_on_key(rows):
    # Copies of one event are identical: keep the first value seen per (key, seq).
    seen = {}
    for k, seq, v in rows:
        seen.setdefault((k, seq), v)
    return [(k, seq, v) for (k, seq), v in seen.items()] + [(k, seq, seen[(k, seq)]) for k, seq, _ in rows[:5]]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, rows_per_bucket=st.sampled_from([1, 2, 5, 1000]))
def test_history_matches_brute_force(spark, rows, rows_per_bucket):
    rows = dedupe_on_key(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    hist = keyed_history(df, ["k"], "seq", depth=3, carry=["v"], rows_per_bucket=rows_per_bucket, with_key_rows=True)
    got = {}
    for r in hist.collect():
        backs = tuple(None if r[f"back{i}"] is None else r[f"back{i}"]["seq"] for i in range(1, 4))
        got[(r.k, r.seq)] = (r.rn, backs, r.key_rows)
    assert got == brute_history(rows, 3)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events, rows_per_bucket=st.sampled_from([1, 3, 1000]))
def test_prior_max_matches_brute_force(spark, rows, rows_per_bucket):
    rows = [r for r in dedupe_on_key(rows) if not math.isnan(r[2])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.k, r.seq): r.prior_v for r in prior_max(df, ["k"], "v", rows_per_bucket=rows_per_bucket).collect()}
    firsts = {}
    for k, seq, v in rows:
        firsts.setdefault((k, seq), v)
    expected = {}
    for (k, seq), v in firsts.items():
        earlier = [w for (k2, s2), w in firsts.items() if k2 == k and s2 < seq]
        expected[(k, seq)] = max(earlier) if earlier else None
    assert got == expected


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    triggers=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40)), max_size=20),
    sides=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.floats(0, 9)), max_size=25),
    inclusive=st.booleans(),
    rows_per_bucket=st.sampled_from([1, 4, 1000]),
)
def test_trigger_join_matches_brute_force(spark, triggers, sides, inclusive, rows_per_bucket):
    side_first = {}
    for k, seq, v in sides:
        side_first.setdefault((k, seq), v)
    tdf = spark.createDataFrame(sorted(set(triggers)), "k string, seq bigint")
    sdf = spark.createDataFrame([(k, s, v) for (k, s), v in side_first.items()], "k string, seq bigint, v double")
    joined = trigger_join(tdf, {"side": sdf}, ["k"], inclusive=inclusive, rows_per_bucket=rows_per_bucket)
    got = {(r.k, r.seq): (r.side.seq, r.side.v) for r in joined.collect()}
    expected = {}
    for k, seq in set(triggers):
        ok = [(s, v) for (k2, s), v in side_first.items() if k2 == k and (s <= seq if inclusive else s < seq)]
        if ok:
            expected[(k, seq)] = max(ok)
    assert got == expected


def test_copies_are_removed_without_a_table_of_all_rows(spark):
    events = spark.createDataFrame([(1, "BP", 7.6), (1, "BP", 7.6), (2, "BP", 7.7)], "seq bigint, symbol string, price double")
    staged = without_copies(events, ["symbol", "seq"])
    assert sorted(map(tuple, staged.collect())) == [(1, "BP", 7.6), (2, "BP", 7.7)]
    assert "HashAggregate" not in plan_text(staged)


def test_rows_of_keys_with_one_range_are_sorted_once(spark):
    events = spark.range(300).selectExpr("concat('k', id % 7) k", "id seq", "double(id) v")
    hist = keyed_history(events, ["k"], depth=2, carry=["v"])
    assert hist.count() == len(hist.collect()) == 300
    final = plan_text(hist).split("Initial Plan")[0]
    assert len(re.findall(r"\bSort \(", final)) == 1
