"""Reading numbers and price ranges out of report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Trim white space of any kind (spaces, tabs, new lines) at both ends."""
    return F.regexp_replace(c, _WS, "")


DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
MAX_DOUBLE = 1.7976931348623157e308


def finite(c: Column) -> Column:
    """A double, with NaN and infinities turned into NULL (NaN sorts above
    every number, so the range test rejects it)."""
    return F.when(c.between(-MAX_DOUBLE, MAX_DOUBLE), c)


def to_number(c: Column) -> Column:
    """Text to a finite double; blank, non-numeric, NaN and infinite give NULL.
    Only plain decimal text counts, with an exponent if any: type suffixes and
    hexadecimal digits, which a cast accepts, do not. White space around is ignored."""
    return finite(F.when(c.rlike(DECIMAL), c.try_cast("double")))


def range_low_text(c: Column) -> Column:
    """Text before the first '-', or the whole text when there is none."""
    return F.when(F.instr(c, "-") > 0, F.substring_index(c, "-", 1)).otherwise(c)


def range_high_text(c: Column) -> Column:
    """Text after the first '-', or the whole text when there is none."""
    return F.when(F.instr(c, "-") > 0,
                  F.substring(c, F.instr(c, "-") + 1, F.lit(1 << 30))).otherwise(c)


def price_range(c: Column) -> tuple[Column, Column]:
    """Low and high numbers of a price text ``a-b``; a single number is both."""
    return to_number(range_low_text(c)), to_number(range_high_text(c))


def before_last_dash(c: Column) -> Column:
    """Text before the last '-', or the whole text when there is none."""
    return F.when(F.instr(c, "-") > 0, F.regexp_extract(c, r"^(.*)-", 1)).otherwise(c)
