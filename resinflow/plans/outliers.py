"""Prices far off their series' recent level, such as a misplaced decimal point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.plans import spot
from resinflow.plans.market import market_series

RECENT = 30  # earlier prices that make up the recent level
LEAST = 10  # with fewer earlier prices nothing is flagged
SPREADS, SHARE = 5, 0.2  # an outlier is off by more than so many spreads and by more than this share of the level
VOLUME_CODES = ["S0031869", "M0086441", "M0096604"]  # market codes that count contracts


def median(values: Column) -> Column:
    """The median of an array of doubles; of an even number the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda place: F.try_element_at(ordered, place.cast("int"))
    return (at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2


def flag_outliers(prices: DataFrame, series: list[str]) -> DataFrame:
    """Add ``recent_median``, ``recent_spread`` and ``outlier`` to ``price`` by
    ``dt`` within each series, from earlier prices alone. A series has one
    price a day, so a window over it is bounded by the calendar."""
    before = Window.partitionBy(*series).orderBy("dt").rowsBetween(-RECENT, -1)
    out = prices.withColumn("_recent", F.collect_list("price").over(before))
    enough = F.size("_recent") >= LEAST
    out = out.withColumn("recent_median", F.when(enough, median(F.col("_recent"))))
    off = F.transform("_recent", lambda price: F.abs(price - F.col("recent_median")))
    out = out.withColumn("recent_spread", F.when(enough, median(off))).drop("_recent")
    distance = F.abs(F.col("price") - F.col("recent_median"))
    far = (distance > SPREADS * F.col("recent_spread")) & (distance > SHARE * F.abs("recent_median"))
    return out.withColumn("outlier", F.when(far, 1).otherwise(0))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every market and spot price beside its series' recent level, with a flag where it is far off."""
    market = market_series(spark, tables_dir).where(~F.col("wind_code").isin(VOLUME_CODES)) \
        .select(F.lit("market").alias("source"), F.col("wind_code").alias("series"), "dt", F.col("securities_price").alias("price"))
    quotes = spot.spot_price_load(spark, tables_dir).select(
        F.lit("spot").alias("source"), F.col("icis_column_name").alias("series"), "dt", F.col("icis_price").alias("price"))
    prices = market.unionByName(quotes).where(F.col("price").isNotNull())
    return flag_outliers(prices, ["source", "series"]).select(
        "source", "series", "dt", "price", "recent_median", "recent_spread", "outlier")
