"""Feeds that keep growing: later runs see added rows only, and carry open windows on."""

import re

import pytest
from pyspark.sql import functions as F

from arrivalcep.plans import jobs
from arrivalcep.session import committed, data_files
from arrivalcep.sources.replay import extend_landing
from arrivalcep.sources.typed import price_rows
from arrivalcep.streaming import jobs as stream_jobs
from arrivalcep.streaming.carried import continued_history, last_rows, run_rule

from conftest import rows_of
from test_plans import plan_text


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_second_run_goes_on_from_the_first(spark, small):
    got = stream_jobs.stream_growing_feed(spark, small, rows_per_batch=2000)
    assert rows_of(got.drop("run")) == rows_of(jobs.trader_module_outputs(spark, small))
    low, high = spark.read.parquet(f"{small}/ticks.parquet").agg(F.min("seq"), F.max("seq")).first()
    assert got.where((F.col("run") == 1) != (F.col("seq") <= (low + high) // 2)).isEmpty()
    assert rows_of(stream_jobs.stream_growing_feed(spark, small, rows_per_batch=2000)) == rows_of(got)


def test_continuous_statement_bus_ends_like_the_batch_job(spark, small):
    got = stream_jobs.stream_statement_bus_deliveries(spark, small, rows_per_batch=5000)
    assert rows_of(got) == rows_of(jobs.statement_bus_deliveries(spark, small))


def test_only_added_rows_are_landed_and_a_cut_call_is_continued(spark, tmp_path):
    def landed():
        files = sorted(data_files(spark, f"{tmp_path}/log"))
        return [[r.seq for r in spark.read.parquet(f).orderBy("seq").collect()] for f in files], files

    events = spark.range(0, 50, 2).withColumnRenamed("id", "seq").withColumn("v", F.lit("x"))
    extend_landing(spark, events.where("seq < 14").unionByName(events.where("seq < 6")), str(tmp_path), 3)
    first, files = landed()
    assert first == [[0, 2, 4], [6, 8, 10], [12]]
    extend_landing(spark, events, str(tmp_path), 10)
    both, _ = landed()
    assert both == [*first, list(range(14, 34, 2)), list(range(34, 50, 2))]
    extend_landing(spark, events, str(tmp_path), 10)
    assert landed()[0] == both


def test_stream_stopped_midway_goes_on_without_loss_or_repeats(spark, small, tmp_path):
    from arrivalcep.plans import trading
    from arrivalcep.sources.replay import read_landing

    prices = price_rows(spark.read.parquet(f"{small}/ticks.parquet"))
    log = extend_landing(spark, prices, f"{tmp_path}/landing", 1500)
    schema = "seq bigint, symbol string, price double, amount bigint"
    done = []

    def fails_once(hist):
        done.append(1)
        if len(done) == 3:
            raise RuntimeError("stopped for the test")
        return trading.trend_buys(hist)

    stream = read_landing(spark, log, stream_jobs.TICK_SCHEMA)
    with pytest.raises(Exception, match="stopped for the test"):
        run_rule(stream, str(tmp_path), fails_once, schema)
    assert len(committed(spark, f"{tmp_path}/out", "batch")) == 2
    assert rows_of(run_rule(stream, str(tmp_path), fails_once, schema)) == rows_of(jobs.trend_buys_join(spark, small))


def test_hot_key_of_a_batch_is_split_and_repeats_are_left_out(spark):
    rows = [("hot", k, float(k)) for k in range(40)] + [("cold", 7, 1.0)]
    events = spark.createDataFrame(rows, "symbol string, seq bigint, price double")
    cuts, carried, seen = [events.where("seq < 11"), events.where("seq > 5 and seq < 30"), events], None, []
    for batch in cuts:
        hist = continued_history(batch, carried, ["symbol"], "seq", 2, ["price"], rows_per_bucket=3)
        seen += [(r.symbol, r.seq, r.rn, r.back2 and r.back2.seq) for r in hist.where("is_new").collect()]
        carried = last_rows(hist, ["symbol"], events.columns, 2).checkpoint()
    expected = [("hot", k, k + 1, k - 2 if k > 1 else None) for k in range(40)] + [("cold", 7, 1, None)]
    assert sorted(seen, key=repr) == sorted(expected, key=repr)


def test_last_rows_come_from_a_history_that_is_sorted_once(spark):
    events = spark.range(300).selectExpr("concat('k', id % 7) symbol", "id seq", "double(id) price")
    hist = continued_history(events.unionByName(events), None, ["symbol"], "seq", 0, [], with_to_come=True)
    last = last_rows(hist, ["symbol"], events.columns, 2)
    assert sorted((r.seq, r.rn) for r in last.collect()) == [(k, k // 7 + 1) for k in range(286, 300)]
    assert len(re.findall(r"\bSort \(", plan_text(last).split("Initial Plan")[0])) == 1
