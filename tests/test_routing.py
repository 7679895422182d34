"""Topic routing on the sample feed: module bus, statement bus, actor listeners."""

import pytest
from arrivalcep.sources.typed import SchemaMismatch, conform, PRICE

FEED = "seq bigint, event_type string, symbol string, price double, amount bigint"
# The six sample prices, then a caller Buy and a caller Sell, then an undeclared type.
SAMPLE_FEED = [
    (1, "Price", "BP", 7.61, None),
    (2, "Price", "RDSA", 2101.0, None),
    (3, "Price", "RDSA", 2209.0, None),
    (4, "Price", "BP", 7.66, None),
    (5, "Price", "BP", 7.64, None),
    (6, "Price", "BP", 7.67, None),
    (7, "Buy", "IBM", 182.79, 100),
    (8, "Sell", "NBG", 4.71, 1000),
    (9, "Quote", "NBG", 4.70, None),
    (10, "buy", "NBG", 4.70, 5),
    (11, None, None, None, None),
]
SUBS = "subscriber string, topic string"


def count_by(df):
    return sorted((r.subscriber, r.topic, r["count"]) for r in df.groupBy("subscriber", "topic").count().collect())


def test_schema_mismatch_is_refused(spark):
    bad = spark.createDataFrame([(1, "BP", "7.61")], "seq bigint, symbol string, price string")
    with pytest.raises(SchemaMismatch):
        conform(bad, PRICE)
