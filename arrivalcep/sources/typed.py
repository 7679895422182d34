"""Typed event sources: bind a stream name to a declared schema.

An event type is a name plus a fixed schema.  Input whose column types differ
from the declaration is refused with ``SchemaMismatch`` when the DataFrame is
built, never silently cast.  Rows that cannot enter the rules (a missing key
or value) are split off with a reason, so nothing disappears unaccounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, DoubleType, StructField, StructType

PRICE = StructType(
    [StructField("seq", LongType()), StructField("symbol", StringType()), StructField("price", DoubleType())]
)
BUY = StructType(PRICE.fields + [StructField("amount", LongType())])
SELL = BUY
#: Declared input types and their fields, as the bus admits them.
DECLARED_TYPES: dict[str, StructType] = {"Price": PRICE, "Buy": BUY, "Sell": SELL}


class SchemaMismatch(ValueError):
    """The input does not carry the declared columns with the declared types."""


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, refusing input whose types differ."""
    have: dict[str, DataType] = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def price_rows(ticks: DataFrame) -> DataFrame:
    """Price events of the tick table that can enter the rules.

    Keeps ``seq, symbol, price`` of rows with a symbol and a price; NaN, zero
    and outliers pass unchanged, symbols are kept exactly as sent.  Copies of
    one event (equal ``seq``) are left in: the keyed operators remove them
    inside their own shuffle, which saves a separate one here.
    """
    prices = conform(ticks, PRICE)
    return prices.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())


def validate_prices(ticks: DataFrame) -> DataFrame:
    """Distinct price events (one per ``seq``) with ``reason``: null when the
    event can enter the rules, ``null_symbol`` or ``null_price`` otherwise."""
    events = conform(ticks, PRICE).dropDuplicates(["seq"])
    reason = (
        F.when(F.col("symbol").isNull(), F.lit("null_symbol"))
        .when(F.col("price").isNull(), F.lit("null_price"))
    )
    return events.withColumn("reason", reason)


def split_valid_prices(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ticks into (accepted, rejected) price events, one row per ``seq``.

    Rejected rows carry ``reason``: ``null_symbol`` when the symbol is missing,
    else ``null_price``.
    """
    # Copies of an event are alike, so each side is filtered before its copies are removed.
    missing = F.col("symbol").isNull() | F.col("price").isNull()
    accepted = validate_prices(ticks.where(~missing)).drop("reason")
    rejected = validate_prices(ticks.where(missing))
    return accepted, rejected
