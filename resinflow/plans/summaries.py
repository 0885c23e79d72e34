"""Summaries for market reports, built from the results of the other jobs: the
daily PE report, the output of each grade, the expected monthly output and the
margins beside their usual level of the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.operators.fill import forward_fill
from resinflow.operators.intervals import LOSS_RATE, expand_months, month_loss
from resinflow.plans import maintenance, margins, market, plants, reports
from resinflow.sources import articles as A
from resinflow.sources.tables import read_table

# Market codes of the main PE futures contract.
CLOSE, VOLUME, OPEN_INTEREST, WARRANTS = "M0066351", "S0031869", "M0086441", "M0096604"
EAST_PE_FILM = "domestic_east_pe_lldpe_film_daily_low"


def inventory_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dt`` and ``stock`` for each day with a producer inventory level: the
    level, its day and the change from the last earlier level. There is at
    most one row per calendar day, so one window task orders them all."""
    levels = reports.producer_inventory(spark, tables_dir).where(F.col("oil_repertory").isNotNull())
    change = F.col("oil_repertory") - F.lag("oil_repertory").over(Window.orderBy("dt"))
    return levels.select("dt", F.struct("oil_repertory", F.col("dt").alias("repertory_dt"),
                                        change.alias("repertory_change")).alias("stock"))


def pe_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day with a PE futures price: futures trading, contract
    spreads, spot price and its basis, two margins and the producer inventory
    last known on that day. Prices missing on a day stay NULL."""
    panel = market.market_panel(spark, tables_dir).join(margins.spot_panel(spark, tables_dir), "dt", "left")
    panel = margins.apply_formulas(panel, ["oil_pe_profit", "import_pe_profit"])
    days = panel.join(inventory_levels(spark, tables_dir), "dt", "full_outer")
    days = forward_fill(days, [], ["dt"], ["stock"]).where(F.col(CLOSE).isNotNull())
    has_spreads = F.col("dt") >= F.lit(market.SPREAD_START).cast("date")
    near_middle, middle_far = market.rolling_spreads(F.col("dt"))
    return days.select(
        "dt", F.col(CLOSE).alias("futures_close"), F.col(VOLUME).alias("volume"),
        F.col(OPEN_INTEREST).alias("open_interest"), F.col(WARRANTS).alias("warrants"),
        F.when(has_spreads, near_middle).alias("near_middle_spread"),
        F.when(has_spreads, middle_far).alias("middle_far_spread"),
        F.col(EAST_PE_FILM).alias("spot_price"), (F.col(EAST_PE_FILM) - F.col(CLOSE)).alias("pe_price_bias"),
        *[F.when(F.abs(name) < margins.RESULT_GUARD, F.col(name)).alias(name)
          for name in ("oil_pe_profit", "import_pe_profit")],
        "stock.*")


def output_by_grade(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Estimated daily output of every PE and PP grade, from the registered
    capacity of the lines that run it, up to ``as_of`` (default: the latest
    status report's day), with the grade's share of its polymer's output."""
    day = as_of or plants.last_report_day(spark, tables_dir)
    grade = ["dt", "po_type", "prod_brand"]
    columns = [*grade, "prod_factory", "daily_prod_capacity"]
    lines = plants.pe_plant_status(spark, tables_dir, day).select(columns) \
        .unionByName(plants.pp_plant_status(spark, tables_dir, day).select(columns))
    by_plant = lines.where(F.col("prod_brand") != "").groupBy(*grade, "prod_factory").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.coalesce("daily_prod_capacity", F.lit(0.0))).alias("daily_output"))
    grades = by_plant.groupBy(*grade).agg(
        F.sum("n_lines").alias("n_lines"), F.count("prod_factory").alias("n_plants"),
        F.sum("daily_output").alias("daily_output"))
    total = F.sum("daily_output").over(Window.partitionBy("dt", "po_type"))
    return grades.withColumn("output_share", F.try_divide("daily_output", total))


def newest_report(articles: DataFrame) -> DataFrame:
    """The last published article that has rows."""
    return articles.where(F.size("data_list") > 0) \
        .orderBy(F.col("published").desc_nulls_last(), F.col("article_seq").desc()).limit(1)


def supply_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected output of each polymer in every month that the newest
    maintenance report's plans touch: registered capacity less planned losses."""
    pe = maintenance.pe_plans(newest_report(A.read_reports(spark, tables_dir, "PE", A.PE_MAINTENANCE)))
    pp = maintenance.split_capacity(maintenance.pp_plans(newest_report(maintenance.pp_reports(spark, tables_dir)),
                                                         nearest_year=True))
    columns = ["prod_factory", "maintenance_start_dt", "maintenance_end_dt", "annual_prod_capacity"]
    plans = pe.select(F.lit("PE").alias("po_type"), *columns).unionByName(
        pp.select(F.lit("PP").alias("po_type"), *columns))
    months = expand_months(maintenance.usable(plans), "maintenance_start_dt", "maintenance_end_dt")
    losses = months.groupBy("po_type", "loss_month").agg(
        F.countDistinct("prod_factory").alias("n_plants"),
        F.sum(month_loss(F.col("annual_prod_capacity"), F.col("days"))).alias("loss_capacity"))
    registered = read_table(spark, tables_dir, "plant_lines") \
        .dropDuplicates(["po_type", "prod_factory", "prod_line_id"]) \
        .groupBy("po_type").agg(F.sum("annual_prod_capacity").alias("registered"))
    full = F.coalesce("registered", F.lit(0.0)) * F.lit(float(LOSS_RATE)) * F.dayofmonth(F.last_day("loss_month"))
    return losses.join(registered, "po_type", "left").withColumn("full_capacity", full).select(
        "po_type", "loss_month", "n_plants", "loss_capacity", "full_capacity",
        (F.col("full_capacity") - F.col("loss_capacity")).alias("expected_output"))


EARLIER_YEARS = 5


def seasonal_ranges(results: DataFrame) -> DataFrame:
    """Monthly averages of daily ``po_profit`` per ``po_code``, beside the same
    calendar month's averages in the ``EARLIER_YEARS`` years before. Years
    without that month are left out, not replaced by older ones."""
    months = results.groupBy("po_code", F.trunc("dt", "MM").alias("month")).agg(
        F.count("po_profit").alias("n_days"), F.avg("po_profit").alias("avg_profit"),
        F.min("po_profit").alias("min_profit"), F.max("po_profit").alias("max_profit"))
    before = Window.partitionBy("po_code", F.month("month")).orderBy(F.year("month")).rangeBetween(-EARLIER_YEARS, -1)
    return months.withColumns({
        "prior_years": F.count("*").over(before).cast("int"), "prior_avg": F.avg("avg_profit").over(before),
        "prior_low": F.min("avg_profit").over(before), "prior_high": F.max("avg_profit").over(before)}) \
        .withColumn("deviation", F.col("avg_profit") - F.col("prior_avg"))


def margin_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly average of every margin and price bias with the range of the same month in earlier years."""
    return seasonal_ranges(margins.margins(spark, tables_dir, list(margins.FORMULAS)))
