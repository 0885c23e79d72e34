"""Stops of plant lines: how long they last, what they cost and whether they were announced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.plans import maintenance, plants

LINE = ["po_type", "prod_factory", "prod_line_id"]


def stops(status: DataFrame) -> DataFrame:
    """The longest unbroken runs of days without a grade, from one row per line and day without gaps."""
    days = Window.partitionBy(*LINE).orderBy("dt")
    status = status.withColumns({"_before": F.lag("prod_brand").over(days), "_after": F.lead("prod_brand").over(days)})
    starts = (F.col("prod_brand") == "") & F.coalesce(F.col("_before") != "", F.lit(True))
    runs = status.withColumn("_run", F.sum(starts.cast("int")).over(days)).where(F.col("prod_brand") == "")
    return runs.groupBy(*LINE, "_run").agg(
        F.min("dt").alias("start_dt"), F.max("dt").alias("end_dt"), F.count("*").cast("int").alias("n_days"),
        F.min_by("_before", "dt").alias("brand_before"), F.max_by("_after", "dt").alias("brand_after"),
        F.max("daily_prod_capacity").alias("_daily")).drop("_run")


def announced_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each planned maintenance interval of a plant with the day it was first published."""
    losses = {"PE": maintenance.pe_maintenance_losses, "PP": maintenance.pp_maintenance_losses}
    found = []
    for polymer, job in losses.items():
        rows = job(spark, tables_dir).withColumnRenamed("prod_factory", "raw_name") \
            .groupBy("po_type", "raw_name", "maintenance_start_dt", "maintenance_end_dt").agg(F.min("dt").alias("published"))
        found.append(plants.canonicalise(rows, plants.aliases(spark, tables_dir, polymer)))
    return found[0].unionByName(found[1])


def with_announcements(found: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``announced`` to each stop: 1 if a plan of its plant, published by its first day, shares a day with it.

    The plans are searched by an ``exists`` subquery, so the stops are computed once and none is repeated.
    """
    def stop(name: str) -> Column:
        return F.col(f"stop.{name}").outer()

    matching = plans.where((F.col("po_type") == stop("po_type")) & (F.col("prod_factory") == stop("prod_factory"))
                           & (F.col("published") <= stop("start_dt")) & (F.col("maintenance_start_dt") <= stop("end_dt"))
                           & (F.col("maintenance_end_dt") >= stop("start_dt")))
    return found.alias("stop").select("*", matching.exists().cast("int").alias("announced"))


def plant_outages(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Every stop of a plant line up to ``as_of`` (default: the latest status
    report's day). It was announced if a plan of the same plant, published by
    its first day, shares a day with it. Plans name no lines that reports use."""
    day = F.lit(as_of).cast("date") if as_of else plants.last_report_day(spark, tables_dir)
    columns = [*LINE, "dt", "prod_brand", "daily_prod_capacity"]
    found = stops(plants.pe_plant_status(spark, tables_dir, day).select(columns)
                  .unionByName(plants.pp_plant_status(spark, tables_dir, day).select(columns)))
    return with_announcements(found, announced_plans(spark, tables_dir)).select(
        *LINE, "start_dt", "end_dt", "n_days", (F.col("end_dt") == day).cast("int").alias("ongoing"),
        "brand_before", "brand_after", (F.col("n_days") * F.col("_daily")).alias("lost_output"), "announced")
