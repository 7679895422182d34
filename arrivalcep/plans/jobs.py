"""Batch jobs over the stored market tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``ticks``, ``bus_events``, ``subscriptions``, ``strategies``)
and returns its result as a DataFrame.  Jobs that must leave something behind
(quarantine tables, per-topic or per-subscriber outputs, text sinks) write it
under the session's shared checkpoint folder and return what they wrote.

Shared definitions:

* *prices* -- ``seq, symbol, price`` of ticks with a symbol and a price;
  copies (equal ``seq``) count once, symbols match exactly.
* *bus price events* -- prices plus caller events typed exactly ``Price``.
* position ``k`` -- a price's 1-based arrival position within its symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcep.functions.columns import array_left_sum, gt, order_line, java_double_text
from arrivalcep.operators import joins, patterns, routing, windows
from arrivalcep.operators import positions
from arrivalcep.plans import latest_table, strategies as strategy_plans, trading
from arrivalcep.session import job_dir, new_attempt, run_dir
from arrivalcep.sources import bus as bus_src
from arrivalcep.sources.tables import read_table
from arrivalcep.sources.typed import price_rows, split_valid_prices, validate_prices

#: Topics the statement bus publishes: the debug feed and the module's rules.
STATEMENT_BUS_TOPICS = ("Feed", "Delayed", "Averages", "Buy")
#: Listeners of the actor deployment: rule name -> listener.
ACTOR_LISTENERS = {"Buy": "buyer", "Delayed": "debugger"}
DEBUGGER = "debugger"

PAYLOAD = "struct<symbol:string,price:double,amount:bigint>"


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def _bus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bus_events")


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_rows(_ticks(spark, data_dir))


def _bus_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    admitted = _bus(spark, data_dir).where(bus_src.is_declared())
    return bus_src.price_events(_ticks(spark, data_dir), admitted)


def _history(spark: SparkSession, data_dir: str, depth: int = 3, with_key_rows: bool = False) -> DataFrame:
    return trading.price_history(_prices(spark, data_dir), depth=depth, with_key_rows=with_key_rows)


# --- sources and admission -------------------------------------------------


def typed_tick_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted price events, one per ``seq``; rejects go to a quarantine table.

    One pass: the distinct events are written once, split by outcome into
    ``outcome=accepted`` and ``outcome=quarantine`` (the latter with its reason).
    """
    out = f"{run_dir(spark, 'typed_tick_source', data_dir)}/events"
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    events = validate_prices(_ticks(spark, data_dir))
    events.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out)
    stored = spark.read.schema("seq bigint, symbol string, price double, outcome string").parquet(out)
    return stored.where("outcome = 'accepted'").drop("outcome")


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick rows that cannot enter the rules, with ``reason``."""
    return split_valid_prices(_ticks(spark, data_dir))[1].select("seq", "symbol", "price", "reason")


def multi_type_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus events of the declared types Price, Buy and Sell, one per seq, fields as stored."""
    return bus_src.admit(_bus(spark, data_dir))[0]


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus events of undeclared types (including wrong case and null), which the bus refuses."""
    return bus_src.admit(_bus(spark, data_dir))[1]


def merged_bus_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks and admitted caller events as one feed, each tagged with its type and source table."""
    return bus_src.merged_feed(_ticks(spark, data_dir), _bus(spark, data_dir))


def split_feed_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one table per declared type with its own fields; report rows written."""
    out = run_dir(spark, "split_feed_by_type", data_dir)
    bus = _bus(spark, data_dir)
    counts = []
    for name in bus_src.DECLARED_TYPES:
        typed = bus_src.caller_events(bus, name)
        table = bus_src.split_by_type(typed)[name]
        table.write.parquet(f"{out}/{name}")
        counts.append(
            spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("event_type"), "rows"
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.where(F.col("rows") > 0)


def tick_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price events delivered more than once: seq, symbol and the number of copies."""
    return (
        _ticks(spark, data_dir)
        .groupBy("seq")
        .agg(F.first("symbol").alias("symbol"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _microseconds(interval: Column) -> Column:
    # timestampdiff would count in the session's time zone, with its clock changes.
    parts = (("DAY", 86_400_000_000), ("HOUR", 3_600_000_000), ("MINUTE", 60_000_000), ("SECOND", 1_000_000))
    return sum((F.extract(F.lit(name), interval) * micros for name, micros in parts), F.lit(0)).cast("long")


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks sent earlier than a tick of the same symbol that arrived before them."""
    ticks = _ticks(spark, data_dir).where(F.col("symbol").isNotNull() & F.col("sent_at").isNotNull())
    ranked = positions.prior_max(ticks.select("seq", "symbol", "sent_at"), ["symbol"], "sent_at")
    late = ranked.where(F.col("sent_at") < F.col("prior_sent_at"))
    return late.select(
        "seq", "symbol", "sent_at", _microseconds(F.col("prior_sent_at") - F.col("sent_at")).alias("behind_us")
    )


# --- positions and count windows -------------------------------------------


def keyed_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's prices numbered by arrival: the position every count window is built on."""
    return positions.keyed_position(_prices(spark, data_dir), ["symbol"]).select("seq", "symbol", "price", "rn")


def sliding_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every tick, count, oldest value, left-to-right sum and mean of its symbol's last three prices."""
    return windows.sliding_summary(_history(spark, data_dir, depth=2), 3)


def sliding_window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last three prices each symbol's sliding window holds after all input."""
    return windows.window_contents(_history(spark, data_dir, depth=2, with_key_rows=True), 3)


def delayed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's prices delayed by three positions (the remove stream of a window of three)."""
    return windows.delayed(_history(spark, data_dir), 3)


def tumbling_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices released in complete groups of four per symbol, with batch number and release seq."""
    return windows.tumbling_rows(_history(spark, data_dir), 4)


def count_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's prices cut into ordered chunks of four, including a short final chunk."""
    return windows.chunks(_history(spark, data_dir, with_key_rows=True), 4)


def short_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's incomplete final chunk, which the chunk form flushes at end of input."""
    return windows.short_chunks(_history(spark, data_dir, with_key_rows=True), 4)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest price of each symbol."""
    return windows.latest_per_key(_prices(spark, data_dir))


def window_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest and newest price of every complete tumbling window of four."""
    return windows.window_endpoints(_history(spark, data_dir), 4)


def batch_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every fourth price of a symbol, the left-to-right mean of those four prices."""
    return windows.tumbling_mean(_history(spark, data_dir), 4)


def chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk of four: size, left-to-right sum from 0.0 and mean."""
    return windows.chunk_stats(windows.chunks(_history(spark, data_dir, with_key_rows=True), 4))


# --- joins and patterns -----------------------------------------------------


def latest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price joined with the latest delayed price of each symbol.

    Both are among the symbol's last four prices, so only these are shuffled, and
    the join is a lookup among them.  ``joins.latest_join`` joins any two such views.
    """
    recent = windows.recent_rows(_prices(spark, data_dir), 4)
    last_four = recent.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("seq", "price"))).alias("last"))
    return last_four.where(F.size("last") == 4).select(
        "symbol", F.col("last")[3]["seq"].alias("seq"), F.col("last")[3]["price"].alias("price"), F.col("last")[0]["price"].alias("delayed_price")
    )


def trigger_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each four-price average paired with its symbol's latest price at that moment.

    Averages and prices come from the same keyed history, so the as-of lookup
    is a column of the trigger's own row: the latest price at (and including)
    the average's causing event is that event.  ``trigger_join_composed``
    runs the general as-of operator over the separate streams and gives the
    same rows at three times the shuffles.
    """
    hist = _history(spark, data_dir)
    return hist.where(F.col("rn") % 4 == 0).select(
        "seq", "symbol", trading.window_mean(4).alias("avg_price"), "price"
    )


def trigger_join_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each four-price average with its symbol's latest price and latest delayed price.

    Fused like ``trigger_join``: the delayed row caused by the same event holds
    the price three positions back.
    """
    hist = _history(spark, data_dir)
    return hist.where(F.col("rn") % 4 == 0).select(
        "seq", "symbol", trading.window_mean(4).alias("avg_price"), "price", F.col("back3.price").alias("delayed_price")
    )


def trigger_join_composed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way trigger join written with the general as-of operator over separate streams."""
    prices = _prices(spark, data_dir)
    hist = trading.price_history(prices)
    averages = windows.tumbling_mean(hist, 4).withColumnRenamed("price", "avg_price")
    delayed = windows.delayed(hist, 3)
    joined = joins.trigger_join(
        averages, {"latest": prices.select("seq", "symbol", "price"), "delayed": delayed}, ["symbol"]
    )
    return joined.select(
        "seq", "symbol", "avg_price", F.col("latest.price").alias("price"), F.col("delayed.price").alias("delayed_price")
    )


def caller_buys_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller Buy order with the latest tick price of its symbol before it arrived."""
    orders = (
        _bus(spark, data_dir)
        .where((F.col("event_type") == "Buy") & F.col("symbol").isNotNull() & F.col("price").isNotNull())
        .select("seq", "symbol", "price", "amount")
    )
    market = _prices(spark, data_dir)
    joined = joins.trigger_join(orders, {"market": market}, ["symbol"], inclusive=False)
    return joined.select(
        "seq", "symbol", "price", "amount", F.col("market.seq").alias("market_seq"), F.col("market.price").alias("market_price")
    )


def followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick paired with the next tick of its symbol (other symbols skipped, no time limit)."""
    return patterns.followed_by(_history(spark, data_dir, depth=1))


def sequence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overlapping four-step match per symbol, steps tagged a, b, c, d."""
    return patterns.sequence_matches(_history(spark, data_dir))


# --- the trading rules ------------------------------------------------------


def trend_buys_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend rule, join form: buy 1000 when a window of four's mean beats its oldest price."""
    return trading.trend_buys(_history(spark, data_dir))


def trend_buys_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend rule, chunk form: complete chunks of four whose mean beats the first price."""
    return trading.trend_buys_chunked(_prices(spark, data_dir))


def trend_buys_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend rule, pattern form: every price starts a four-step match; buy when the sum beats four times the first."""
    return trading.trend_buys_pattern(_history(spark, data_dir))


def trader_module_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published row of the module's named rules Delayed, Averages and Buy."""
    return trading.module_outputs(_history(spark, data_dir))


def rule_set_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The module deployed with only Buy named: Delayed and Averages feed it but publish nothing."""
    return trading.module_outputs(_history(spark, data_dir), named=("Buy",)).select(
        "topic", "seq", "symbol", "price", "amount"
    )


def topic_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module outputs wrapped as topic, causing seq and payload struct."""
    return trading.envelope(trading.module_outputs(_history(spark, data_dir)))


def feed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Price event on the bus republished under ``Feed``, unvalidated."""
    admitted = _bus(spark, data_dir).where(bus_src.is_declared())
    events = bus_src.price_events(_ticks(spark, data_dir), admitted, valid_only=False).dropDuplicates(["seq"])
    return routing.with_topic(events.select("seq", "symbol", "price"), "Feed")


def topic_sink_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each published topic to its own output; report rows per topic.

    Each run is a version of the output; readers take the newest committed one.
    """
    table = f"{job_dir(spark, 'topic_sink_files', data_dir)}/topics"
    out = new_attempt(table, latest_table.LEVEL, latest_table.next_version(spark, table))
    routing.write_partitioned(trading.module_outputs(_history(spark, data_dir)), out, "topic")
    written = spark.read.schema("seq bigint, symbol string, price double, amount bigint, topic string").parquet(out)
    return written.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))


def _deliver(spark: SparkSession, deliveries: DataFrame, job: str, data_dir: str, schema: str) -> DataFrame:
    """Write deliveries to one output per subscriber and return what was written."""
    out = f"{run_dir(spark, job, data_dir)}/subscribers"
    routing.write_partitioned(deliveries, out, "subscriber")
    return spark.read.schema(schema).parquet(out)


def topic_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module outputs delivered to every exact-topic subscriber, written one folder per subscriber."""
    outputs = trading.envelope(trading.module_outputs(_history(spark, data_dir)))
    deliveries = routing.fan_out(outputs, read_table(spark, data_dir, "subscriptions"))
    written = _deliver(spark, deliveries, "topic_fanout", data_dir, f"topic string, seq bigint, payload {PAYLOAD}, subscriber string")
    return written.select("subscriber", "topic", "seq", "payload")


def _bus_module_outputs(spark: SparkSession, data_dir: str, feed: bool) -> DataFrame:
    hist = trading.price_history(_bus_prices(spark, data_dir))
    return trading.module_outputs(hist, feed_topic="Feed" if feed else None)


def module_bus_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-bus job: module over all Price events of the bus, delivered per exact-topic subscriber."""
    deliveries = routing.fan_out(_bus_module_outputs(spark, data_dir, feed=False), read_table(spark, data_dir, "subscriptions"))
    written = _deliver(
        spark, deliveries, "module_bus_deliveries", data_dir,
        "topic string, seq bigint, symbol string, price double, amount bigint, subscriber string",
    )
    return written.select("subscriber", "topic", "seq", "symbol", "price", "amount")


def statement_bus_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-bus job with a debug rule republishing every Price event as Feed, delivered per subscriber."""
    deliveries = routing.fan_out(_bus_module_outputs(spark, data_dir, feed=True), read_table(spark, data_dir, "subscriptions"))
    written = _deliver(
        spark, deliveries, "statement_bus_deliveries", data_dir,
        "topic string, seq bigint, symbol string, price double, amount bigint, subscriber string",
    )
    return written.select("subscriber", "topic", "seq", "symbol", "price", "amount")


def subscriber_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per subscriber and topic of the event-bus job, counted without materialising them."""
    return routing.delivery_counts(
        _bus_module_outputs(spark, data_dir, feed=False), read_table(spark, data_dir, "subscriptions")
    )


def dead_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions whose topic no rule publishes, so they can never receive anything."""
    return routing.dead_subscriptions(read_table(spark, data_dir, "subscriptions"), STATEMENT_BUS_TOPICS)


def actor_module_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The module deployed with listeners for Buy and Delayed only."""
    outputs = trading.module_outputs(_history(spark, data_dir), named=tuple(ACTOR_LISTENERS))
    listener = F.create_map(*[F.lit(x) for kv in ACTOR_LISTENERS.items() for x in kv])[F.col("topic")]
    return outputs.select(listener.alias("listener"), "topic", "seq", "symbol", "price", "amount")


def _write_lines(spark: SparkSession, lines: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Write the ``line`` of each row as text; return the rows as they were written."""
    out = run_dir(spark, job, data_dir)
    lines.write.parquet(f"{out}/rows")
    written = spark.read.schema(lines.schema).parquet(f"{out}/rows")
    written.select("line").write.text(f"{out}/lines")
    return written


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buyer's text sink: one line per trend buy, written as text."""
    buys = trading.trend_buys(_history(spark, data_dir))
    lines = buys.select("seq", order_line("amount", "symbol", "price").alias("line"))
    return _write_lines(spark, lines, "order_messages", data_dir)


def debug_line(topic: str = "topic") -> "F.Column":
    """``Got a <topic>: ...`` -- the debugger's rendering of one event."""
    price = java_double_text(F.col("price"))
    body = F.when(
        F.col(topic) == "Feed", F.concat(F.lit("Price("), F.col("symbol"), F.lit(","), price, F.lit(")"))
    ).otherwise(F.concat(F.lit("{symbol="), F.col("symbol"), F.lit(", price="), price, F.lit("}")))
    return F.concat(F.lit("Got a "), F.col(topic), F.lit(": "), body)


def debugger_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The debugger's text sink on the statement bus: one line per event it receives."""
    outputs = _bus_module_outputs(spark, data_dir, feed=True)
    subs = read_table(spark, data_dir, "subscriptions").where(F.col("subscriber") == DEBUGGER)
    received = routing.fan_out(outputs, subs)
    lines = received.select("topic", "seq", debug_line().alias("line"))
    return _write_lines(spark, lines, "debugger_messages", data_dir)


def derived_buy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Buy stream a later rule reads: rule buys merged with caller buys."""
    rule = trading.trend_buys(trading.price_history(_bus_prices(spark, data_dir))).withColumn("producer", F.lit("rule"))
    callers = bus_src.caller_events(_bus(spark, data_dir), "Buy").select(
        "seq", "symbol", "price", "amount", F.lit("caller").alias("producer")
    )
    return rule.unionByName(callers)


def trend_buys_per_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend rule, join form, once per valid stored strategy; invalid ones are written to a report."""
    strategies = read_table(spark, data_dir, "strategies")
    out = run_dir(spark, "trend_buys_per_strategy", data_dir)
    strategy_plans.strategy_problems(strategies).write.parquet(f"{out}/invalid_strategies")
    return strategy_plans.trend_buys_per_strategy(_prices(spark, data_dir), strategies)


def invalid_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored strategies that cannot run, with the reason, instead of running them."""
    return strategy_plans.strategy_problems(read_table(spark, data_dir, "strategies")).select(
        "strategy_id", "name", "window_size", "order_size", "symbol", "reason"
    )


def buy_notional_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trend buys, shares and notional value."""
    buys = trading.trend_buys(_history(spark, data_dir))
    return buys.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("buys"),
        F.sum("amount").cast("long").alias("shares"),
        F.sum(F.col("price") * F.col("amount")).alias("notional"),
    )


def trend_form_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: buys of the join, chunk and pattern forms, and join buys the pattern shares."""
    hist = _history(spark, data_dir)
    # The chunk form's own arithmetic: a fold from 0.0 over the complete chunk.
    chunk = F.array(*windows.window_values(4))
    chunk_buy = (F.col("rn") % 4 == 0) & gt(array_left_sum(chunk) / F.lit(4.0), F.element_at(chunk, 1))
    flags = hist.select(
        "symbol",
        trading.buy_condition(4).alias("j"),
        chunk_buy.alias("c"),
        trading.pattern_condition(4).alias("p"),
    )
    return flags.groupBy("symbol").agg(
        F.count_if(F.col("j")).alias("join_buys"),
        F.count_if(F.col("c")).alias("chunked_buys"),
        F.count_if(F.col("p")).alias("pattern_buys"),
        F.count_if(F.col("j") & F.col("p")).alias("shared"),
    )


def symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: events, arrival range, NaN prices and complete windows of four."""
    events = _prices(spark, data_dir).dropDuplicates(["symbol", "seq"])
    return events.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count_if(F.isnan("price")).alias("nan_prices"),
        (F.count(F.lit(1)) / 4).cast("long").alias("windows"),
    )


def latest_price_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ticks into the stored latest-price table, then merge them again.

    The second merge is a rerun and must leave the table unchanged.
    """
    table = f"{job_dir(spark, 'latest_price_table_upsert', data_dir)}/latest_price"
    prices = _prices(spark, data_dir)
    latest_table.merge_latest(spark, table, prices)
    latest_table.merge_latest(spark, table, prices)
    return latest_table.current(spark, table)


# --- data quality of the feeds ------------------------------------------------

#: A price at least this many times the previous one (or at most its inverse) is a spike.
SPIKE_RATIO = 10.0


def normalized_symbol(col: str = "symbol") -> "F.Column":
    """Upper-case code with no-break spaces and outer spaces removed."""
    return F.upper(F.trim(F.regexp_replace(F.col(col), "\u00a0", " ")))


def symbol_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument codes sent in more than one spelling (case, spaces, no-break spaces).

    The rules key on symbols exactly as sent, so each variant is its own key;
    this report shows which keys a data team may want to merge upstream.
    """
    events = _prices(spark, data_dir).dropDuplicates(["seq"])
    per_variant = events.groupBy(normalized_symbol().alias("code"), "symbol").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_variant.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sort_array(F.collect_list("symbol")).alias("spellings"),
            F.sum("n").alias("events"),
        )
        .where(F.col("variants") > 1)
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices at least ``SPIKE_RATIO`` times, or at most a ``SPIKE_RATIO``-th of, the symbol's previous price."""
    hist = _history(spark, data_dir, depth=1)
    prev = F.col("back1.price")
    positive = (F.col("price") > 0) & (prev > 0) & ~F.isnan("price") & ~F.isnan(prev)
    spike = (F.col("price") >= prev * SPIKE_RATIO) | (F.col("price") * SPIKE_RATIO <= prev)
    return hist.where(positive & spike).select(
        "seq", "symbol", "price", prev.alias("prev_price"), (F.col("price") / prev).alias("ratio")
    )


def late_ticks_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: late ticks, the largest lag and approximate median and 99th-percentile lag."""
    late = late_ticks(spark, data_dir)
    return late.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("late_ticks"),
        F.max("behind_us").alias("max_behind_us"),
        F.percentile_approx("behind_us", 0.5).alias("p50_behind_us"),
        F.percentile_approx("behind_us", 0.99).alias("p99_behind_us"),
    )
