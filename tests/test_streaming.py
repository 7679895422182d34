"""Continuous jobs end equal to their batch forms, however the input is cut, and across a rerun."""

import pytest
from pyspark.sql import functions as F

from arrivalcep.plans import jobs
from arrivalcep.streaming import jobs as stream_jobs
from arrivalcep.streaming.carried import run_rule

from conftest import rows_of

PAIRS = [
    ("stream_trend_buys", "trend_buys_join"),
    ("stream_trend_buys_chunked", "trend_buys_chunked"),
    ("stream_trend_buys_pattern", "trend_buys_pattern"),
    ("stream_delayed", "delayed_stream"),
    ("stream_batch_averages", "batch_averages"),
    ("stream_sequence_matches", "sequence_matches"),
    ("stream_trigger_join", "trigger_join_multi"),
    ("stream_latest_per_key", "latest_per_key"),
    ("stream_latest_price_upsert", "latest_per_key"),
    ("stream_bus_deliveries", "module_bus_deliveries"),
    ("stream_order_messages", "order_messages"),
    ("stream_trend_buys_per_strategy", "trend_buys_per_strategy"),
]


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("stream_name,batch_name", PAIRS)
def test_stream_equals_batch(spark, small, stream_name, batch_name):
    run = getattr(stream_jobs, stream_name)
    first = rows_of(run(spark, small, rows_per_batch=1700))
    assert first == rows_of(getattr(jobs, batch_name)(spark, small))
    # Running again resumes from the checkpoint: nothing lost, nothing doubled.
    assert rows_of(run(spark, small, rows_per_batch=1700)) == first


def test_replay_bounds_and_order(spark, small):
    out = stream_jobs.stream_replay(spark, small, rows_per_batch=900)
    per_batch = out.groupBy("batch").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    batches = sorted(per_batch.collect(), key=lambda r: r.batch)
    assert max(r.n for r in batches) <= 900
    assert all(a.hi < b.lo for a, b in zip(batches, batches[1:]))
    assert rows_of(out.select("seq", "symbol", "price")) == rows_of(jobs.typed_tick_source(spark, small))


def test_multi_type_split(spark, small):
    got = stream_jobs.stream_multi_type_split(spark, small, rows_per_batch=400)
    admitted = jobs.multi_type_feed(spark, small).select("seq", "event_type", F.lit(True).alias("accepted"))
    refused = jobs.rejected_events(spark, small).select("seq", "event_type", F.lit(False).alias("accepted"))
    assert rows_of(got) == rows_of(admitted.unionByName(refused))


def test_cut_at_every_position(spark, tmp_path):
    # The published example's prices, continued with made-up ones: interleaved symbols, a NaN, copies, a late copy and short keys.
    rows = [
        (1, "BP", 7.61), (2, "RDSA", 2101.0), (3, "RDSA", 2209.0), (4, "BP", 7.66), (5, "BP", 7.64),
        (6, "BP", 7.67), (7, "X", 1.0), (7, "X", 1.0), (8, "RDSA", 2300.0), (9, "X", float("nan")),
        (10, "RDSA", 2400.0), (11, "X", 3.0), (12, "BP", 7.9), (4, "BP", 7.66), (13, "X", 4.0),
        (14, "X", 5.0), (15, "Y", None), (16, None, 2.0), (17, "BP", 8.0), (18, "BP", 8.1),
    ]
    folder = str(tmp_path / "tables")
    spark.createDataFrame(
        [(s, k, p, None, None, None) for s, k, p in rows],
        "seq bigint, symbol string, price double, venue string, sent_at timestamp_ntz, cond string",
    ).coalesce(1).write.parquet(f"{folder}/ticks.parquet")
    for name, batch_name in [("stream_delayed", "delayed_stream"), ("stream_trend_buys_pattern", "trend_buys_pattern"),
                             ("stream_trigger_join", "trigger_join_multi")]:
        expected = rows_of(getattr(jobs, batch_name)(spark, folder))
        for cut in (1, 3):
            got = rows_of(getattr(stream_jobs, name)(spark, folder, rows_per_batch=cut))
            assert got == expected, (name, cut)


def test_text_of_a_retried_batch_is_published_once(spark, tmp_path):
    from arrivalcep.session import publish

    for attempt in ("first", "second"):
        spark.range(3).selectExpr("'line ' || id").coalesce(1).write.text(f"{tmp_path}/unpublished/{attempt}")
        publish(spark, f"{tmp_path}/unpublished/{attempt}", f"{tmp_path}/text/batch=0")
    assert spark.read.text(f"{tmp_path}/text").count() == 3


def test_topic_sink_counts_match_batch(spark, small):
    got = rows_of(stream_jobs.stream_topic_sink_files(spark, small, rows_per_batch=2500))
    assert got == rows_of(jobs.topic_sink_files(spark, small))


@pytest.mark.parametrize("cut", [700, 100_000])
def test_streaming_as_of_join(spark, small, cut):
    got = rows_of(stream_jobs.stream_caller_buys_vs_market(spark, small, rows_per_batch=cut))
    assert got == rows_of(jobs.caller_buys_vs_market(spark, small))


@pytest.mark.parametrize("inclusive", [True, False])
def test_stream_trigger_join_with_ties_matches_batch(spark, tmp_path, inclusive):
    import random

    from arrivalcep.operators.joins import trigger_join
    from arrivalcep.sources.replay import FILE_POSITION, build_landing, read_landing, with_file_position
    from arrivalcep.streaming.joins import run_trigger_join

    # A made-up feed in arrival order: triggers and side rows, some sharing a seq (caused by one event).
    rng = random.Random(11)
    rows = []
    for seq in range(1, 160):
        key = rng.choice(["a", "b", "c"])
        roles = rng.choice([["t"], ["s"], ["s"], ["s", "t"]])
        rows += [(key, seq, role, float(rng.randint(1, 9))) for role in roles]
    cut = 17
    assert any(a[1] == b[1] for a, b in zip(rows[cut - 1 :: cut], rows[cut::cut])), "no batch edge cuts a tie"
    spark.createDataFrame(rows, "k string, seq bigint, role string, v double").coalesce(1).write.parquet(str(tmp_path / "feed"))
    feed = spark.read.parquet(str(tmp_path / "feed"))
    landing = build_landing(spark, with_file_position(feed), str(tmp_path / "landing"), cut, FILE_POSITION)
    stream = read_landing(spark, landing, "k string, seq bigint, role string, v double")
    got = run_trigger_join(
        stream, str(tmp_path),
        lambda b: (b.where("role = 't'").select("k", "seq", "v"), {"side": b.where("role = 's'").select("k", "seq", "v")}),
        ["k"], "k string, seq bigint, v double, side struct<seq: bigint, v: double>", inclusive=inclusive, rows_per_bucket=5,
    )
    batch = trigger_join(
        feed.where("role = 't'").select("k", "seq", "v"),
        {"side": feed.where("role = 's'").select("k", "seq", "v")},
        ["k"],
        inclusive=inclusive,
    )
    assert rows_of(got) == rows_of(batch)


def test_file_order_jobs_keep_all_rows_of_unequal_files_and_of_added_ones(spark, data_root, tmp_path):
    import pyarrow.parquet as pq

    from arrivalcep.plans import jobs

    ticks = pq.read_table(f"{data_root}/sf0.001/ticks.parquet")
    (tmp_path / "ticks.parquet").mkdir()
    spark.read.parquet(f"{data_root}/sf0.001/bus_events.parquet").write.parquet(str(tmp_path / "bus_events.parquet"))
    cuts = [0, 400, 3900, 5000, ticks.num_rows]  # the largest files are neither first nor last
    for k in range(4):
        pq.write_table(ticks.slice(cuts[k], cuts[k + 1] - cuts[k]), tmp_path / "ticks.parquet" / f"part-{k}.parquet")
        if k > 1:
            got = rows_of(stream_jobs.stream_delayed(spark, str(tmp_path), rows_per_batch=1000))
            assert got == rows_of(jobs.delayed_stream(spark, str(tmp_path)))


def test_type_split_is_the_same_at_any_batch_size(spark, data_root):
    small = f"{data_root}/sf0.001"
    whole = rows_of(stream_jobs.stream_multi_type_split(spark, small))
    assert len(whole) == spark.read.parquet(f"{small}/bus_events.parquet").select("seq").distinct().count()
    assert rows_of(stream_jobs.stream_multi_type_split(spark, small, rows_per_batch=150)) == whole


def test_a_small_batch_leaves_few_files(spark, tmp_path):
    schema, setting = "seq bigint, symbol string, price double", "spark.sql.shuffle.partitions"
    spark.range(200).selectExpr("id seq", "concat('S', id % 40) symbol", "double(id) price").coalesce(1).write.parquet(f"{tmp_path}/in")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "50")
    try:
        out = run_rule(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/job", lambda hist: hist.select("seq", "symbol", "price"), schema)
        assert out.count() == 200
    finally:
        spark.conf.set(setting, before)
    assert len(list(tmp_path.glob("job/*/**/*.parquet"))) <= 4


def test_a_large_micro_batch_is_read_from_several_files(spark, tmp_path, monkeypatch):
    from arrivalcep.sources import replay

    monkeypatch.setattr(replay, "ROWS_PER_FILE", 100)
    spark.range(1030).selectExpr("id * 2 as seq", "'a' as symbol", "cast(id as double) as price").write.parquet(f"{tmp_path}/ticks.parquet")
    got = [(r.batch, r.seq) for r in stream_jobs.stream_replay(spark, str(tmp_path), rows_per_batch=250).collect()]
    assert sorted(got) == [(i // 250, i * 2) for i in range(1030)]

    events = spark.read.parquet(f"{tmp_path}/ticks.parquet")
    landing = spark.read.parquet(replay.build_landing(spark, events, f"{tmp_path}/landing", 250, "seq"))
    rows = [r["count"] for r in landing.groupBy(replay.SLICE).count().orderBy(replay.SLICE).collect()]
    assert rows == [84, 84, 82] * 4 + [30]


def test_rows_get_their_place_in_file_order_without_a_shuffle(spark, tmp_path):
    from arrivalcep.sources.replay import FILE_POSITION, with_file_position

    from test_plans import plan_text

    spark.range(90).repartition(3).write.parquet(f"{tmp_path}/in")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        placed = with_file_position(spark.read.parquet(f"{tmp_path}/in"))
        assert "SortMergeJoin" not in plan_text(placed)
        assert sorted(r[FILE_POSITION] for r in placed.collect()) == list(range(90))
    finally:
        spark.conf.set(setting, before)
