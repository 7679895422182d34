"""Stored-table laws and file-order numbering."""

import pandas as pd
from pyspark.sql import functions as F

from arrivalcep.plans import latest_table
from arrivalcep.sources.replay import FILE_POSITION, with_file_position
from arrivalcep.sources.tables import read_table
from arrivalcep.sources.typed import price_rows

from conftest import rows_of


def test_merge_order_and_reruns_do_not_matter(spark, data_root, tmp_path):
    prices = price_rows(read_table(spark, f"{data_root}/sf0.001", "ticks"))
    early, late = prices.where(F.col("seq") % 3 == 0), prices.where(F.col("seq") % 3 != 0)
    forward, backward = str(tmp_path / "forward"), str(tmp_path / "backward")
    for part in (early, late, early):
        latest_table.merge_latest(spark, forward, part)
    for part in (late, early, late):
        latest_table.merge_latest(spark, backward, part)
    expected = rows_of(
        prices.groupBy("symbol").agg(F.max_by(F.struct("seq", "price"), "seq").alias("l")).select("symbol", "l.seq", "l.price")
    )
    assert rows_of(latest_table.current(spark, forward)) == expected
    assert rows_of(latest_table.current(spark, backward)) == expected


def test_merge_of_one_symbol_rewrites_one_bucket(spark, tmp_path):
    # Made-up prices.
    table, schema = str(tmp_path), "seq bigint, symbol string, price double"
    latest_table.merge_latest(spark, table, spark.createDataFrame([(k, f"S{k}", 1.0) for k in range(40)], schema), buckets=8)
    before = latest_table.bucket_folders(spark, table)
    latest_table.merge_latest(spark, table, spark.createDataFrame([(50, "S3", 2.0), (2, "S3", 9.0)], schema))
    after = latest_table.bucket_folders(spark, table)
    assert len(before) == 8 and sum(a != b for a, b in zip(before, after)) == 1
    latest_table.merge_latest(spark, table, spark.createDataFrame([], schema))
    assert latest_table.bucket_folders(spark, table) == after
    expected = [(f"S{k}", k, 1.0) if k != 3 else ("S3", 50, 2.0) for k in range(40)]
    assert rows_of(latest_table.current(spark, table)) == sorted(expected, key=repr)


def test_file_position_follows_stored_order_across_scan_partitions(spark, data_root):
    path = f"{data_root}/sf0.01/ticks.parquet"
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = spark.read.parquet(path)
        assert df.rdd.getNumPartitions() > 4
        got = with_file_position(df).select("seq", FILE_POSITION).toPandas().sort_values(FILE_POSITION)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    stored = pd.read_parquet(path, columns=["seq"])
    assert list(got[FILE_POSITION]) == list(range(len(stored)))
    assert list(got["seq"]) == list(stored["seq"])


def test_late_ticks_do_not_depend_on_the_time_zone(spark, tmp_path):
    from datetime import datetime

    from arrivalcep.plans import jobs

    # Made-up ticks on both sides of a clock change in New York.
    rows = [(1, "A", 1.0, datetime(2026, 3, 8, 3, 1)), (2, "A", 1.0, datetime(2026, 3, 8, 1, 59))]
    spark.createDataFrame(rows, "seq bigint, symbol string, price double, sent_at timestamp_ntz").write.parquet(str(tmp_path / "ticks.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for each in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", each)
            assert [r.behind_us for r in jobs.late_ticks(spark, str(tmp_path)).collect()] == [62 * 60 * 1_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_typed_source_without_accepted_ticks_and_topic_sink_reruns(spark, data_root, tmp_path):
    from arrivalcep.plans import jobs

    none = "seq bigint, symbol string, price double"
    spark.createDataFrame([(1, None, 1.0)], none).write.parquet(str(tmp_path / "ticks.parquet"))
    assert jobs.typed_tick_source(spark, str(tmp_path)).count() == 0
    first = rows_of(jobs.topic_sink_files(spark, f"{data_root}/sf0.001"))
    assert rows_of(jobs.topic_sink_files(spark, f"{data_root}/sf0.001")) == first
