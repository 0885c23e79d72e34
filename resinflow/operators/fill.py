"""Forward fill and calendar filling of daily series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def forward_fill(df: DataFrame, keys: list[str], order: list[str | Column],
                 columns: list[str]) -> DataFrame:
    """Replace NULLs of ``columns`` by the last earlier non-NULL value within
    each key. Leading NULLs stay. Empty strings are values and are carried.

    With no keys the window covers one series; callers only do that for series
    bounded by the calendar (one row per day).
    """
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns})


def workdays(calendar: DataFrame) -> DataFrame:
    return calendar.where(F.col("is_workday") == 1).select("dt")


def _spans(obs: DataFrame, keys: list[str], columns: list[str], last_day: Column,
           first_day: Column | None = None) -> DataFrame:
    """Each observation with its ``columns`` forward filled among the key's
    observations and ``_days``: the days it stands for, from its own day to
    the day before the key's next observation (or ``last_day``). With
    ``first_day``, a key's first observation also covers the days from
    ``first_day`` before it, flagged by ``_lead_in``."""
    order = Window.partitionBy(*keys).orderBy("dt")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    obs = obs.withColumns({c: F.last(F.col(c), ignorenulls=True).over(upto) for c in columns})
    until = F.coalesce(F.date_sub(F.lead("dt").over(order), 1), last_day)
    begin = F.col("dt")
    if first_day is not None:
        begin = F.when(F.lag("dt").over(order).isNull(), F.least(first_day, F.col("dt"))).otherwise(begin)
    return obs.withColumn("_days", F.sequence(begin, F.greatest(F.col("dt"), until)))


def _expand(spans: DataFrame, columns: list[str]) -> DataFrame:
    """One row per day of each span; days before the observation (a lead-in)
    get NULL ``columns``. Adds ``_observed``."""
    rest = [c for c in spans.columns if c not in ("dt", "_days")]
    out = spans.select(*rest, F.col("dt").alias("_obs_dt"), F.explode("_days").alias("dt"))
    lead_in = F.col("dt") < F.col("_obs_dt")
    out = out.withColumns({c: F.when(lead_in, F.lit(None)).otherwise(F.col(c)) for c in columns})
    return out.withColumn("_observed", F.col("dt") == F.col("_obs_dt")).drop("_obs_dt")


def fill_workdays(obs: DataFrame, calendar: DataFrame, keys: list[str],
                  columns: list[str]) -> DataFrame:
    """Fill series over every workday between the first and last observed day.

    ``obs`` holds at most one row per key and day. Observations on non-workdays
    are dropped first. The day bounds are shared by all keys (one scalar
    subquery). Each observation is expanded, after the one window shuffle on
    the key, to the days until the key's next observation (a key's first one
    also to the days from the shared first day, with NULL values); the
    calendar (one row per day) keeps workdays.
    No spine of keys times days is built, joined or shuffled.
    """
    days = workdays(calendar)
    obs = obs.join(days, "dt", "left_semi")
    if keys:
        bounds = obs.agg(F.struct(F.min("dt").alias("lo"), F.max("dt").alias("hi"))).scalar()
        spans = _spans(obs, keys, columns, bounds.getField("hi"), bounds.getField("lo"))
    else:
        # one series: its last observation is the last day
        spans = _spans(obs, keys, columns, F.col("dt"))
    full = _expand(spans, columns).drop("_observed").join(days, "dt", "left_semi")
    return full.select(*keys, "dt", *[c for c in full.columns if c not in keys and c != "dt"])


def fill_daily(obs: DataFrame, keys: list[str], as_of: Column, columns: list[str],
               marker_col: str, observed_mark: str, filled_mark: str) -> DataFrame:
    """Carry each key's last observation to every day from its own first
    observed day to ``as_of``. Observations after ``as_of`` are dropped. Rows
    added by the fill get ``filled_mark`` in ``marker_col``, observed rows
    ``observed_mark``. NULLs in ``columns`` take the key's last earlier value.

    Output grows as keys times days. Only the observations are shuffled (one
    window partitioned by key); each is then expanded in place to the days
    until the key's next observation, so the filled rows are generated after
    the shuffle and no join back to the observations runs.
    """
    obs = obs.where(F.col("dt") <= as_of)
    filled = _expand(_spans(obs, keys, columns, as_of), columns)
    filled = filled.withColumn(
        marker_col, F.when(F.col("_observed"), F.lit(observed_mark)).otherwise(F.lit(filled_mark))
    ).drop("_observed")
    return filled.select(*keys, "dt", *[c for c in filled.columns if c not in keys and c != "dt"])
