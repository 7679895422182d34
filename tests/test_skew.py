"""One key holding half of all rows: results stay exact and no task gets the whole key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from arrivalcep.operators.positions import keyed_history, keyed_position, with_order_ranges
from arrivalcep.sources.tables import read_table
from arrivalcep.sources.typed import price_rows

from conftest import rows_of


def skewed_prices(spark, data_root):
    # The stored ticks with every other row moved onto one made-up hot symbol.
    prices = price_rows(read_table(spark, f"{data_root}/sf0.01", "ticks")).dropDuplicates(["seq"])
    hot = F.when(F.col("seq") % 200 < 100, F.lit("HOT")).otherwise(F.col("symbol"))
    return prices.select("seq", hot.alias("symbol"), "price")


def test_hot_key_is_split_into_bounded_groups(spark, data_root):
    prices = skewed_prices(spark, data_root)
    total = prices.count()
    hot_rows = prices.where("symbol = 'HOT'").count()
    assert hot_rows > total // 3
    per_group = with_order_ranges(prices, ["symbol"], "seq", 2000).groupBy("symbol", "_cb").count()
    assert per_group.agg(F.max("count")).first()[0] <= 2 * 2000


def test_hot_key_history_equals_plain_window(spark, data_root):
    prices = skewed_prices(spark, data_root)
    hist = keyed_history(prices, ["symbol"], "seq", depth=3, carry=["price"], rows_per_bucket=2000)
    got = hist.select("seq", "symbol", "rn", F.col("back3.seq").alias("s3"))
    w = Window.partitionBy("symbol").orderBy("seq")
    plain = prices.select("seq", "symbol", F.row_number().over(w).cast("long").alias("rn"), F.lag("seq", 3).over(w).alias("s3"))
    assert rows_of(got) == rows_of(plain)


def test_a_far_off_position_leaves_ranges_small(spark):
    rows = spark.range(20_000).selectExpr("if(id % 4 = 0, concat('k', id % 1000), 'hot') symbol", "id seq")
    rows = rows.union(spark.sql("select 'hot', 1L << 60"))
    cut = with_order_ranges(rows, ["symbol"], "seq", 500).groupBy("symbol", "_cb").count().collect()
    assert max(r["count"] for r in cut) < 2_000
    assert {r._cb for r in cut if r.symbol != "hot"} == {0}
    numbered = keyed_position(rows, ["symbol"], rows_per_bucket=500).where("symbol = 'hot'")
    assert [r.rn for r in numbered.orderBy("seq").collect()] == list(range(1, 15_002))
