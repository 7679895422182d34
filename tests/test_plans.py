"""Plan shapes: what the rules cost in shuffles, and what they never do."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from arrivalcep.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_RULES = ["trend_buys_join", "trend_buys_pattern", "batch_averages", "delayed_stream",
               "trader_module_outputs", "sequence_matches", "trigger_join_multi", "count_chunks"]


@pytest.mark.parametrize("name", BATCH_RULES)
def test_rules_shuffle_the_input_once_and_stay_in_the_jvm(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    # The input rows are hash-partitioned by (symbol, range) once; the second
    # use of that exchange is reused at run time.
    input_exchanges = set(re.findall(r"hashpartitioning\(symbol#\d+, _cb#\d+L, \d+\), REPARTITION_BY_COL", text))
    assert 1 <= len(input_exchanges) <= 3
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(price)]" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.trend_buys_join(spark, f"{data_root}/sf0.001"))
    for schema in re.findall(r"ReadSchema: (struct<[^>]*>)", text):
        assert schema == "struct<seq:bigint,symbol:string,price:double>"


def test_latest_per_key_is_a_partial_aggregate(spark, data_root):
    text = plan_text(jobs.latest_per_key(spark, f"{data_root}/sf0.001"))
    assert "partial_max_by" in text and "Window" not in text


def test_latest_join_shuffles_the_last_prices_only(spark, data_root):
    from arrivalcep.operators import joins, windows
    from arrivalcep.plans import trading

    from conftest import rows_of

    folder = f"{data_root}/sf0.001"
    got = jobs.latest_join(spark, folder)
    text = plan_text(got)
    assert text.count("Scan parquet") == 2  # once in the tree and once in the details
    tree = text[: text.index("(1) Scan")]
    assert tree.rindex("WindowGroupLimit") > tree.rindex("Exchange"), "no cut before the shuffle"
    prices = jobs.typed_tick_source(spark, folder).select("seq", "symbol", "price")
    delayed = windows.latest_per_key(windows.delayed(trading.price_history(prices), 3))
    views = joins.latest_join(windows.latest_per_key(prices), delayed.select("symbol", F.col("price").alias("delayed_price")), ["symbol"])
    assert rows_of(got) == rows_of(views.select(*got.columns))
