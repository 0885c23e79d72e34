"""Expanding date intervals into days and calendar months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOSS_RATE = "0.003"  # share of annual capacity lost per day of outage


def expand_days(df: DataFrame, start: str, end: str, out: str = "dt") -> DataFrame:
    """One row per day of the inclusive range; reversed or open ranges emit none."""
    days = F.when(F.col(start) <= F.col(end), F.sequence(F.col(start), F.col(end)))
    return df.withColumn(out, F.explode(days))


def expand_months(df: DataFrame, start: str, end: str, out: str = "loss_month") -> DataFrame:
    """One row per calendar month that the inclusive range touches, named by
    its first day, with ``days``: the range's days inside that month."""
    months = F.when(
        F.col(start) <= F.col(end),
        F.sequence(F.trunc(F.col(start), "MM"), F.trunc(F.col(end), "MM"), F.expr("interval 1 month")),
    )
    out_df = df.withColumn(out, F.explode(months))
    days = F.datediff(F.least(F.col(end), F.last_day(F.col(out))),
                      F.greatest(F.col(start), F.col(out))) + 1
    return out_df.withColumn("days", days.cast("int"))


def month_loss(capacity: Column, days: Column) -> Column:
    """Output lost in a month: ``round(capacity * 0.003 * days, 4)`` computed in
    decimal with half-up rounding, returned as a double. A capacity of 1e18 or
    more is no real one and gives NULL."""
    exact = capacity.try_cast("decimal(24,6)") * F.lit(LOSS_RATE).cast("decimal(6,4)") \
        * days.cast("decimal(4,0)")
    return F.round(exact, 4).cast("double")
