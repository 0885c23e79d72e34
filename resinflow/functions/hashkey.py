"""Business hashkeys stored beside every keyed table.

A hashkey is the lower-case hex MD5 of the UTF-8 text of the key written as a
tuple literal, e.g. ``('LLDPE Film', '20260310')``: strings in single quotes
with backslash and single quote escaped, numbers bare, NULL as ``None``, and a
one-element tuple with a trailing comma. Dates are written ``yyyyMMdd``,
quoted by default or bare when ``bare_dates`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(c: Column) -> Column:
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def _render(df: DataFrame, name: str, bare_dates: bool) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyyMMdd")
        text = text if bare_dates else _quoted(text)
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        text = c.cast("string")
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        text = c.cast("string")
    else:
        text = _quoted(c.cast("string"))
    return F.coalesce(text, F.lit("None"))


def hashkey(df: DataFrame, columns: list[str], bare_dates: bool = False) -> Column:
    parts = [_render(df, n, bare_dates) for n in columns]
    body = F.concat_ws(", ", *parts)
    if len(parts) == 1:
        body = F.concat(body, F.lit(","))
    return F.md5(F.concat(F.lit("("), body, F.lit(")")))


def with_hashkey(df: DataFrame, columns: list[str], bare_dates: bool = False) -> DataFrame:
    return df.withColumn("hashkey", hashkey(df, columns, bare_dates))
