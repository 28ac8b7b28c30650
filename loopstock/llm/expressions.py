"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space and the ASCII controls from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), F.lit(0))


def words(text: Column) -> Column:
    """Maximal runs of characters other than white space; null gives no words."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def text_key(text: str = "text") -> Column:
    """Tells rows apart that share an id but not a text (a null text counts as a value of its own)."""
    return F.coalesce(F.xxhash64(F.col(text), F.col(text).isNull()), F.lit(0))


def same_row(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Null-safe equality of the named columns."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition
