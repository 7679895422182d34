"""Continuous jobs: the rules as Structured Streaming queries over replayed ticks.

Each job replays the stored table through a landing folder (see
``arrivalcep.sources.replay``), runs its rule on the stream until all
available input is processed (``availableNow``) and returns what its sink
holds.  Sinks are append-only and checkpointed: each attempt of a micro-batch
is written to its own folder under the batch id, and readers take one committed
attempt per batch, so a retried batch adds nothing and deletes nothing.
Running a job again on the same input resumes from its checkpoint and leaves
the output unchanged.

The job and checkpoint folders live under the session's shared checkpoint
folder, one per job and input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcep.functions.columns import order_line
from arrivalcep.operators import routing, windows
from arrivalcep.operators.patterns import sequence_matches
from arrivalcep.plans import latest_table, trading
from arrivalcep.plans.orders import middle_seq
from arrivalcep.session import file_versions, job_dir, new_attempt, publish, read_committed
from arrivalcep.sources import bus as bus_src
from arrivalcep.sources.replay import FILE_POSITION, build_landing, extend_landing, read_landing, with_file_position
from arrivalcep.sources.tables import read_table
from arrivalcep.sources.typed import price_rows
from arrivalcep.streaming.carried import run_rule, sized_by_batch
from arrivalcep.streaming.joins import run_trigger_join
from arrivalcep.streaming.strategies import stream_strategy_buys

#: Rows per micro-batch when replaying stored tables.  Planning and committing a
#: micro-batch takes seconds whatever its size, so it should hold work for many tasks.
ROWS_PER_BATCH = 16_000_000

TICK_SCHEMA = "seq bigint, symbol string, price double"
FEED_SCHEMA = "seq bigint, event_type string, symbol string, price double, amount bigint"
BUS_SCHEMA = FEED_SCHEMA


def _batch_sink(df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    (
        df.writeStream.foreachBatch(sized_by_batch(write))
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _base(spark: SparkSession, job: str, data_dir: str, rows_per_batch: int) -> str:
    """Job folder per input and micro-batch size: a different cut is a different replay.

    The tables' files count as part of the input, so a table that has grown or
    was rewritten is replayed anew, with all its rows.
    """
    files = [v for name in ("ticks", "bus_events") for v in file_versions(spark, f"{data_dir.rstrip('/')}/{name}.parquet")]
    return job_dir(spark, job, f"{data_dir}?rows_per_batch={rows_per_batch}&files={'|'.join(files)}")


def tick_stream(spark: SparkSession, data_dir: str, job: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """The stored ticks as a stream in file order (redeliveries arrive where they were stored)."""
    base = _base(spark, job, data_dir, rows_per_batch)
    ticks = with_file_position(read_table(spark, data_dir, "ticks")).select("seq", "symbol", "price", FILE_POSITION)
    landing = build_landing(spark, ticks, f"{base}/landing", rows_per_batch, FILE_POSITION)
    return read_landing(spark, landing, TICK_SCHEMA, rows_per_batch)


def price_stream(spark: SparkSession, data_dir: str, job: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Those rows of ``tick_stream`` that can enter the rules."""
    ticks = tick_stream(spark, data_dir, job, rows_per_batch)
    return ticks.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())


def _rule_job(job: str, rule: Callable[[DataFrame], DataFrame], schema: str = f"{TICK_SCHEMA}, amount bigint"):
    def run(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
        prices = price_stream(spark, data_dir, job, rows_per_batch)
        return run_rule(prices, _base(spark, job, data_dir, rows_per_batch), rule, schema)

    run.__name__ = job
    return run


stream_trend_buys = _rule_job("stream_trend_buys", trading.trend_buys)
stream_trend_buys_chunked = _rule_job(
    "stream_trend_buys_chunked", lambda h: trading.trend_buys_from_chunks(windows.complete_chunks(h, 4))
)
stream_trend_buys_pattern = _rule_job("stream_trend_buys_pattern", trading.trend_buys_pattern)
stream_delayed = _rule_job("stream_delayed", lambda h: windows.delayed(h, 3), TICK_SCHEMA)
stream_batch_averages = _rule_job("stream_batch_averages", lambda h: windows.tumbling_mean(h, 4), TICK_SCHEMA)
stream_sequence_matches = _rule_job(
    "stream_sequence_matches", sequence_matches, "seq bigint, symbol string, a_seq bigint, a double, b double, c double, d double"
)
stream_trigger_join = _rule_job(
    "stream_trigger_join",
    lambda h: h.where(F.col("rn") % 4 == 0).select(
        "seq",
        "symbol",
        trading.window_mean(4).alias("avg_price"),
        F.col("price"),
        F.col("back3.price").alias("delayed_price"),
    ),
    "seq bigint, symbol string, avg_price double, price double, delayed_price double",
)
stream_trend_buys.__doc__ = "Continuous trend-buy rule, join form: each buy appended once."
stream_trend_buys_chunked.__doc__ = "Continuous chunk form: complete chunks of 4 only (a stream has no end)."
stream_trend_buys_pattern.__doc__ = "Continuous pattern form: four-step matches spanning micro-batches."
stream_delayed.__doc__ = "Continuous delay by three positions per symbol."
stream_batch_averages.__doc__ = "Continuous tumbling mean after every fourth tick of a symbol."
stream_sequence_matches.__doc__ = "Continuous four-step followed-by matches, each emitted once."
stream_trigger_join.__doc__ = (
    "Continuous trigger join: each four-tick average with the symbol's latest and delayed price, "
    "read from the same history."
)


def stream_replay(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Valid ticks replayed in ascending ``seq``, at most ``rows_per_batch`` per micro-batch.

    Returns ``batch`` (micro-batch id), ``seq``, ``symbol``, ``price``.
    """
    job = "stream_replay"
    base = _base(spark, job, data_dir, rows_per_batch)
    prices = (
        read_table(spark, data_dir, "ticks")
        .where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
        .select("seq", "symbol", "price")
    )
    landing = build_landing(spark, prices, f"{base}/landing", rows_per_batch, "seq")
    out = f"{base}/out"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_attempt(out, "batch", batch_id))

    _batch_sink(read_landing(spark, landing, TICK_SCHEMA, rows_per_batch), f"{base}/checkpoint", write)
    return read_committed(spark, out, "batch", TICK_SCHEMA).select("batch", "seq", "symbol", "price")


MODULE_SCHEMA = "topic string, seq bigint, symbol string, price double, amount bigint"


def run_module_on_grown_feed(
    spark: SparkSession, prices: DataFrame, base: str, run: int, rows_per_batch: int = ROWS_PER_BATCH
) -> DataFrame:
    """Run the trading module on those of ``prices`` that no earlier run has seen.

    Returns the outputs of all runs, each with the ``run`` that its causing event came in.
    """
    log = extend_landing(spark, prices.select("seq", "symbol", "price", F.lit(run).alias("run")), f"{base}/landing", rows_per_batch)
    return run_rule(
        read_landing(spark, log, f"{TICK_SCHEMA}, run int", rows_per_batch), base,
        lambda hist: trading.module_outputs(hist, keep=["run"]), f"{MODULE_SCHEMA}, run int",
    )


def stream_growing_feed(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """The trading module on stored history first, then on the ticks that were added after that run."""
    base = job_dir(spark, "stream_growing_feed", f"{data_dir}?rows_per_batch={rows_per_batch}")
    ticks = read_table(spark, data_dir, "ticks")
    prices = price_rows(ticks)
    run_module_on_grown_feed(spark, prices.where(F.col("seq") <= middle_seq(ticks)), base, 1, rows_per_batch)
    return run_module_on_grown_feed(spark, prices, base, 2, rows_per_batch)


def _stream_bus(spark: SparkSession, data_dir: str, job: str, rows_per_batch: int, feed_topic: str | None) -> DataFrame:
    base = job_dir(spark, job, f"{data_dir}?rows_per_batch={rows_per_batch}")
    ticks = read_table(spark, data_dir, "ticks").select("seq", F.lit("Price").alias("event_type"), "symbol", "price")
    bus = read_table(spark, data_dir, "bus_events").select("seq", "event_type", "symbol", "price")
    log = extend_landing(spark, ticks.unionByName(bus), f"{base}/landing", rows_per_batch)
    feed = read_landing(spark, log, "seq bigint, event_type string, symbol string, price double", rows_per_batch)
    feed = feed.where(bus_src.is_declared())
    prices = feed.where((F.col("event_type") == "Price") & F.col("symbol").isNotNull() & F.col("price").isNotNull())
    subscriptions = read_table(spark, data_dir, "subscriptions")
    delivered = run_rule(
        prices.select("seq", "symbol", "price"), base,
        lambda hist: routing.fan_out(trading.module_outputs(hist, feed_topic=feed_topic), subscriptions),
        f"{MODULE_SCHEMA}, subscriber string", partition_by="subscriber",
    )
    return delivered.select("subscriber", "topic", "seq", "symbol", "price", "amount")


def stream_bus_deliveries(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Continuous event-bus job: admit the merged feed, run the module, deliver per subscriber.

    A later run goes on with the events added since.
    """
    return _stream_bus(spark, data_dir, "stream_bus_deliveries", rows_per_batch, None)


def stream_statement_bus_deliveries(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """The same job with the debug rule ``Feed``, which republishes every price event."""
    return _stream_bus(spark, data_dir, "stream_statement_bus_deliveries", rows_per_batch, "Feed")


def stream_trend_buys_per_strategy(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Continuous trend-buy rule, once per valid stored strategy; a later run goes on with the ticks added since."""
    base = job_dir(spark, "stream_trend_buys_per_strategy", f"{data_dir}?rows_per_batch={rows_per_batch}")
    log = extend_landing(spark, price_rows(read_table(spark, data_dir, "ticks")), f"{base}/landing", rows_per_batch)
    buys = stream_strategy_buys(read_landing(spark, log, TICK_SCHEMA, rows_per_batch), read_table(spark, data_dir, "strategies"), base)
    return buys.select("strategy_id", "seq", "symbol", "price", "amount")


def stream_order_messages(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Continuous buyer text sink: one line per trend buy, written as text per micro-batch.

    A batch's lines get their final place once, so the text has no line twice even when a batch is retried.
    """
    job = "stream_order_messages"
    base = _base(spark, job, data_dir, rows_per_batch)

    def write_text(written: DataFrame, batch_id: int) -> None:
        attempt = new_attempt(f"{base}/unpublished", "batch", batch_id)
        written.select("line").write.text(attempt)
        publish(spark, attempt, f"{base}/text/batch={batch_id}")

    return run_rule(
        price_stream(spark, data_dir, job, rows_per_batch), base,
        lambda hist: trading.trend_buys(hist).select("seq", order_line("amount", "symbol", "price").alias("line")),
        "seq bigint, line string", consumer=write_text,
    )


def stream_latest_per_key(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Latest price per symbol kept by a streaming aggregation and upserted into a stored table."""
    job = "stream_latest_per_key"
    base = _base(spark, job, data_dir, rows_per_batch)
    table = f"{base}/latest_price"
    latest = windows.latest_per_key(price_stream(spark, data_dir, job, rows_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_table.merge_latest(spark, table, batch, version=batch_id)

    _batch_sink(latest, f"{base}/checkpoint", write, mode="update")
    return latest_table.current(spark, table)


def stream_latest_price_upsert(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Each micro-batch of ticks merged into the stored latest-price table (no stream state)."""
    job = "stream_latest_price_upsert"
    base = _base(spark, job, data_dir, rows_per_batch)
    table = f"{base}/latest_price"

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_table.merge_latest(spark, table, batch, version=batch_id)

    _batch_sink(price_stream(spark, data_dir, job, rows_per_batch), f"{base}/checkpoint", write)
    return latest_table.current(spark, table)


def stream_multi_type_split(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Continuous admission of the bus feed into one output per declared type plus rejects.

    Returns one row per distinct ``seq``: ``seq, event_type, accepted``.
    """
    job = "stream_multi_type_split"
    base = _base(spark, job, data_dir, rows_per_batch)
    bus = read_table(spark, data_dir, "bus_events").select("seq", "event_type", "symbol", "price", "amount")
    # In arrival order copies of one event collapse, so each event comes once and needs no state.
    landing = build_landing(spark, bus, f"{base}/landing", rows_per_batch, "seq")
    tagged = read_landing(spark, landing, BUS_SCHEMA, rows_per_batch).withColumn("accepted", bus_src.is_declared())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, table in bus_src.split_by_type(batch.where(F.col("accepted"))).items():
                table.write.parquet(new_attempt(f"{base}/types/{name}", "batch", batch_id))
            batch.where(~F.col("accepted")).select("seq", "event_type").write.parquet(
                new_attempt(f"{base}/rejected", "batch", batch_id)
            )
            batch.select("seq", "event_type", "accepted").write.parquet(
                new_attempt(f"{base}/result", "batch", batch_id)
            )
        finally:
            batch.unpersist()

    _batch_sink(tagged, f"{base}/checkpoint", write)
    return read_committed(spark, f"{base}/result", "batch", "seq bigint, event_type string, accepted boolean").select(
        "seq", "event_type", "accepted"
    )


def stream_topic_sink_files(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Continuous module: each micro-batch's rows go to their topic's own output.

    Returns rows written per topic.
    """
    job = "stream_topic_sink_files"
    written = run_rule(
        price_stream(spark, data_dir, job, rows_per_batch), _base(spark, job, data_dir, rows_per_batch),
        trading.module_outputs, MODULE_SCHEMA, partition_by="topic",
    )
    return written.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))


def stream_caller_buys_vs_market(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Continuous as-of join: each caller Buy order with the latest tick price before it.

    Ticks and bus events are replayed as one feed in arrival order, tagged by source.
    """
    job = "stream_caller_buys_vs_market"
    ticks = read_table(spark, data_dir, "ticks").select(
        "seq", F.lit("Price").alias("event_type"), "symbol", "price",
        F.lit(None).cast("long").alias("amount"), F.lit("ticks").alias("source"),
    )
    bus = read_table(spark, data_dir, "bus_events").select(
        "seq", "event_type", "symbol", "price", "amount", F.lit("bus_events").alias("source")
    )
    base = _base(spark, job, data_dir, rows_per_batch)
    landing = build_landing(spark, ticks.unionByName(bus), f"{base}/landing", rows_per_batch, "seq")
    feed = read_landing(spark, landing, f"{FEED_SCHEMA}, source string", rows_per_batch).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull()
    )

    def orders_and_market(batch: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
        orders = batch.where((F.col("source") == "bus_events") & (F.col("event_type") == "Buy"))
        market = batch.where(F.col("source") == "ticks")
        return orders.select("symbol", "seq", "price", "amount"), {"market": market.select("symbol", "seq", "price")}

    joined = run_trigger_join(
        feed, base, orders_and_market, ["symbol"],
        "symbol string, seq bigint, price double, amount bigint, market struct<seq: bigint, price: double>", inclusive=False,
    )
    return joined.select(
        "seq", "symbol", "price", "amount", F.col("market.seq").alias("market_seq"), F.col("market.price").alias("market_price")
    )
