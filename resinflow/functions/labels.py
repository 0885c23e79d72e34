"""Describing spot price series from their workbook labels.

A label looks like ``LLDPE Film East China domestic Daily (Low):CNY/t``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote type keywords, checked in this order (case-sensitive); a label that
# names none of them but contains 'China' is a domestic quote.
QUOTE_TYPES = ["domestic", "import", "CFR"]
CHINA_QUOTE_TYPE = ("China", "domestic")


def unit(label: Column) -> Column:
    """Text after the first ':' up to the next ':', untrimmed ('' if none)."""
    return F.split_part(label, F.lit(":"), F.lit(2))


def price_type(label: Column) -> Column:
    """Text inside the last pair of parentheses ('' if none)."""
    return F.regexp_extract(label, r"^.*\(([^()]*)\)", 1)


def quote_type(label: Column) -> Column:
    expr = None
    for word in QUOTE_TYPES:
        cond = F.instr(label, word) > 0
        expr = F.when(cond, F.lit(word)) if expr is None else expr.when(cond, F.lit(word))
    word, value = CHINA_QUOTE_TYPE
    return expr.when(F.instr(label, word) > 0, F.lit(value)).otherwise(F.lit(""))


def frequency(label: Column) -> Column:
    return F.when(F.instr(label, "Daily") > 0, F.lit("Daily")).otherwise(F.lit("Weekly"))
