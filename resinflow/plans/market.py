"""Market data feed: the wide daily panel, the exchange rate, the futures
contract roll and the spreads between contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.operators.fill import forward_fill
from resinflow.operators.pivot import pivot_series
from resinflow.session import scratch_path
from resinflow.sources.tables import read_table

FX_CODE = "M0067855"  # USD/CNY exchange rate
# Market codes that feed the margin formulas, in panel column order.
PANEL_CODES = ["M0066351", "S5443799", "S5122021", "S5400550", "S5431502", "S5431505", "S0203118",
               "S0031869", "S5431475", "S5431478", "M0086441", "M0096604", "S0266365", "S0266431",
               "M0000185", "S5443282", "S0266499", "S0164028", "S5111905", "M0067855"]
# Codes whose quoted days define the spread table's days.
SPREAD_CODES = ["M0066351", "S0031869", "M0086441", "M0096604", "S0266365", "S0266431", "S0266499",
                "S0164028", "S5111905"]
SPREAD_START = "2012-01-01"
# January, May and September polyethylene futures contracts.
JAN, MAY, SEP = "S0266365", "S0266431", "S0266499"
# VAT factor: 1.17 before 2018-01-01, 1.13 from then on.
VAT_SCHEDULE = [("2018-01-01", 1.17)]
VAT_LATEST = 1.13


def market_series(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "market_series").select("dt", "wind_code", "securities_price")
    if start is not None:
        df = df.where(F.col("dt") >= F.lit(start).cast("date"))
    return df


def vat_rate(dt: Column) -> Column:
    expr = None
    for until, rate in VAT_SCHEDULE:
        cond = dt < F.lit(until).cast("date")
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    return expr.otherwise(F.lit(VAT_LATEST))


def fx_seed(spark: SparkSession, tables_dir: str, before: str) -> Column:
    """The last non-null exchange rate quoted before ``before``, as a scalar
    subquery (NULL when there is none)."""
    fx = read_table(spark, tables_dir, "market_series") \
        .where((F.col("wind_code") == FX_CODE) & F.col("securities_price").isNotNull()
               & (F.col("dt") < F.lit(before).cast("date")))
    return fx.agg(F.max_by("securities_price", "dt")).scalar()


def market_panel(spark: SparkSession, tables_dir: str, start: str | None = None,
                 seed_fx: bool = False) -> DataFrame:
    """One row per day on which any panel code is quoted (from ``start``), one
    column per code, the exchange rate carried forward over the panel's days
    and the VAT factor. With ``seed_fx`` the exchange rate's leading gap is
    filled from the last quote before ``start``.

    The fill runs over one row per market day, which the calendar bounds.
    """
    wide = pivot_series(market_series(spark, tables_dir, start), "dt", "wind_code", "securities_price",
                        PANEL_CODES, "market series")
    wide = forward_fill(wide, [], ["dt"], [FX_CODE])
    if seed_fx and start is not None:
        wide = wide.withColumn(FX_CODE, F.coalesce(F.col(FX_CODE), fx_seed(spark, tables_dir, start)))
    return wide.withColumn("vat_rates", vat_rate(F.col("dt"))).select("dt", *PANEL_CODES, "vat_rates")


def market_panel_build(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """Wide daily panel of the margin-input market codes."""
    return market_panel(spark, tables_dir, start)


def exchange_rate_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD/CNY rate on every market day, carried forward from the last quote."""
    ms = read_table(spark, tables_dir, "market_series")
    days = ms.select("dt").distinct()
    fx = ms.where(F.col("wind_code") == FX_CODE).groupBy("dt") \
        .agg(F.max("securities_price").alias("_quote"))
    panel = days.join(fx, "dt", "left").withColumn("fx_rate", F.col("_quote"))
    panel = forward_fill(panel, [], ["dt"], ["fx_rate"])
    return panel.where(F.col("fx_rate").isNotNull()).select(
        "dt", "fx_rate", F.when(F.col("_quote").isNull(), 1).otherwise(0).alias("filled"))


def roll_prices(dt: Column, a: Column, b: Column, c: Column) -> tuple[Column, Column, Column]:
    """Near, middle and far contract prices by the fixed roll calendar.

    With ``t = 100 * month + day`` and strict bounds: between 15 January and
    15 May the May contract is near, then September, then January; between 15
    May and 17 September September is near, then January, then May; on other
    days (15 May included) January, May, September.
    """
    t = F.month(dt) * 100 + F.dayofmonth(dt)
    spring = (t > 115) & (t < 515)
    summer = (t > 515) & (t < 917)
    near = F.when(spring, b).when(summer, c).otherwise(a)
    middle = F.when(spring, c).when(summer, a).otherwise(b)
    far = F.when(spring, a).when(summer, b).otherwise(c)
    return near, middle, far


def contract_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near, middle and far futures prices for each day a contract is quoted."""
    wide = pivot_series(market_series(spark, tables_dir), "dt", "wind_code", "securities_price",
                        [JAN, MAY, SEP], "futures contracts")
    near, middle, far = roll_prices(F.col("dt"), F.col(JAN), F.col(MAY), F.col(SEP))
    return wide.select("dt", near.alias("near_price"), middle.alias("middle_price"), far.alias("far_price"))


def continuous_futures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near contract's price as one series without jumps on roll days.

    When the near contract changes, the gap is the new contract's price less
    the old one's on the last earlier day with both. All prices before a roll
    are moved by its gap, so the latest prices stay as quoted. The windows run
    over one row per day with a futures price, which the calendar bounds.
    """
    near_code = roll_prices(F.col("dt"), F.lit(JAN), F.lit(MAY), F.lit(SEP))[0]
    wide = pivot_series(market_series(spark, tables_dir), "dt", "wind_code", "securities_price",
                        [JAN, MAY, SEP], "futures contracts")
    near = roll_prices(F.col("dt"), F.col(JAN), F.col(MAY), F.col(SEP))[0]
    earlier = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    pairs = {(new, old): F.last(F.col(new) - F.col(old), ignorenulls=True).over(earlier)
             for new in (JAN, MAY, SEP) for old in (JAN, MAY, SEP) if new != old}
    days = wide.select("dt", near_code.alias("near_code"), near.alias("near_price"), F.create_map(
        *[part for (new, old), gap in pairs.items() for part in (F.lit(new + old), gap)]).alias("_gaps"))
    days = days.where(F.col("near_price").isNotNull()).withColumn("_old", F.lag("near_code").over(Window.orderBy("dt")))
    days = days.withColumn("roll_gap", F.when(F.col("_old") != F.col("near_code"), F.coalesce(
        F.try_element_at("_gaps", F.concat("near_code", "_old")), F.lit(0.0))))
    later = Window.orderBy("dt").rowsBetween(1, Window.unboundedFollowing)
    adjustment = F.coalesce(F.sum("roll_gap").over(later), F.lit(0.0))
    return days.withColumn("adjustment", adjustment).select(
        "dt", "near_code", "near_price", "roll_gap", "adjustment",
        (F.col("near_price") + F.col("adjustment")).alias("adjusted_price"))


def rolling_spreads(dt: Column) -> tuple[Column, Column]:
    """Near less middle and middle less far contract price, from a panel with the three contracts."""
    near, middle, far = roll_prices(dt, F.col(JAN), F.col(MAY), F.col(SEP))
    return near - middle, middle - far


def futures_spreads(spark: SparkSession, tables_dir: str, start: str = SPREAD_START) -> DataFrame:
    """Spreads between the January, May and September contracts and between
    the rolling near, middle and far contracts."""
    wide = pivot_series(market_series(spark, tables_dir, start), "dt", "wind_code", "securities_price",
                        SPREAD_CODES, "spread series")
    a, b, c = F.col(JAN), F.col(MAY), F.col(SEP)
    near_middle, middle_far = rolling_spreads(F.col("dt"))
    return wide.select("dt", JAN, MAY, SEP,
                       (c - a).alias("monthbias91"), (a - b).alias("monthbias15"), (b - c).alias("monthbias59"),
                       near_middle.alias("monthbiasrecentmiddle"), middle_far.alias("monthbiasmiddlefar"))


def replace_spread_table(spark: SparkSession, tables_dir: str, target_path: str | None = None) -> DataFrame:
    """Recompute all spreads, replace the stored spread table (a new one by default) and return it."""
    target_path = target_path or scratch_path(spark, "spreads")
    spreads = futures_spreads(spark, tables_dir)
    spreads.write.mode("overwrite").parquet(target_path)
    return spark.read.schema(spreads.schema).parquet(target_path)
