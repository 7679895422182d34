"""Column expressions shared by the rules.

All of them are JVM-side expressions except ``java_double_text``, a small
vectorised helper used only on the (few) order rows that are printed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def left_sum(values: Sequence[Column | str]) -> Column:
    """``((v1 + v2) + v3) + ...`` in double precision, added left to right."""
    cols = [col_of(v).cast("double") for v in values]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def array_left_sum(arr: Column | str) -> Column:
    """Fold ``0.0 + x1 + x2 + ...`` over an ordered array of doubles."""
    return F.aggregate(col_of(arr), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def any_nan(values: Sequence[Column | str]) -> Column:
    cond = F.lit(False)
    for v in values:
        cond = cond | F.isnan(col_of(v))
    return cond


def gt(a: Column | str, b: Column | str) -> Column:
    """Strict ``a > b`` where any NaN compares false (Spark sorts NaN above all numbers)."""
    a, b = col_of(a), col_of(b)
    return (a > b) & ~F.isnan(a) & ~F.isnan(b)


def jvm_double_repr(x: float) -> str:
    """One double as the JVM prints it, using the shortest round-trip digits.

    ``7.67``, ``2101.0``; below 1e-3 or from 1e7 up the scientific form
    ``1.0E-4``, ``1.2345E7``.
    """
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    sign = "-" if str(x).startswith("-") else ""
    ax = abs(x)
    if ax == 0.0:
        return sign + "0.0"
    text = repr(ax)  # shortest digits that read back as the same double
    if "e" in text:
        mant, e = text.split("e")
        digits, exp10 = mant.replace(".", ""), int(e)
    else:
        ip, fp = text.split(".")
        if ip != "0":
            digits, exp10 = ip + fp, len(ip) - 1
        else:
            lead = len(fp) - len(fp.lstrip("0"))
            digits, exp10 = fp[lead:], -lead - 1
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= ax < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1 :] or "0"
        else:
            whole, frac = "0", "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp10}"


def _render_doubles(values: pd.Series) -> pd.Series:
    return values.map(jvm_double_repr)


def java_double_text(col: Column | str) -> Column:
    """Vectorised ``jvm_double_repr`` as a pandas UDF (Arrow hands nulls over as NaN).

    Built per call: a UDF records the Python files shipped to workers when
    its column is first built, so a fresh one sees the current session's.
    """
    return F.pandas_udf(_render_doubles, StringType())(col_of(col))


def order_line(amount: Column | str, symbol: Column | str, price: Column | str) -> Column:
    """The buyer's message: ``Buyer got a new order: <amount> <symbol> @ $<price>``."""
    return F.concat(
        F.lit("Buyer got a new order: "),
        col_of(amount).cast("long").cast("string"),
        F.lit(" "),
        col_of(symbol),
        F.lit(" @ $"),
        java_double_text(col_of(price)),
    )
