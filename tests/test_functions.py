"""Scalar helpers: JVM-style double text and the order line."""

import pytest

from arrivalcep.functions.columns import jvm_double_repr, order_line


@pytest.mark.parametrize(
    "value,text",
    [
        (7.67, "7.67"),
        (2101.0, "2101.0"),
        (0.0001, "1.0E-4"),
        (0.001, "0.001"),
        (1e7, "1.0E7"),
        (12345678.9, "1.23456789E7"),
        (9999999.5, "9999999.5"),
        (0.1 + 0.2, "0.30000000000000004"),
        (-3.25, "-3.25"),
        (0.0, "0.0"),
        (float("nan"), "NaN"),
    ],
)
def test_jvm_double_repr(value, text):
    assert jvm_double_repr(value) == text


def test_order_line(spark):
    df = spark.createDataFrame([(1000, "BP", 7.67), (5, "x y", 1e-4)], "amount bigint, symbol string, price double")
    lines = [r.line for r in df.select(order_line("amount", "symbol", "price").alias("line")).collect()]
    assert lines == ["Buyer got a new order: 1000 BP @ $7.67", "Buyer got a new order: 5 x y @ $1.0E-4"]
