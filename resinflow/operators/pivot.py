"""Long-to-wide pivots of daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resinflow.operators.versions import raise_if


def pivot_series(df: DataFrame, index: str, code: str, value: str, codes: list[str],
                 what: str = "series") -> DataFrame:
    """One row per ``index`` value, one column per code in ``codes``.

    Built as conditional aggregation so the map side pre-aggregates before the
    shuffle on the index. A code repeated on one index value fails the job.
    Absent cells are NULL.
    """
    aggs, counts = [], []
    for c in codes:
        hit = F.col(code) == F.lit(c)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(c))
        counts.append(F.count(F.when(hit, F.lit(1))).alias(f"_n_{c}"))
    wide = df.where(F.col(code).isin(codes)).groupBy(index).agg(*aggs, *counts)
    dup = F.greatest(*[F.col(f"_n_{c}") for c in codes]) > 1 if len(codes) > 1 \
        else F.col(f"_n_{codes[0]}") > 1
    wide = raise_if(wide, dup, f"repeated {index} and code in {what}")
    return wide.drop(*[f"_n_{c}" for c in codes])


def unpivot_values(df: DataFrame, ids: list[str], columns: list[str], name: str,
                   value: str) -> DataFrame:
    """Wide to long over ``columns``, keeping NULL values (filter explicitly)."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(ids, columns, name, value)
