"""Keeping the stored daily plant status up to date at the cost of a day's work.

Per polymer two tables are kept, both partitioned by month: ``observed``, what
the newest report says about each plant line and day, with that report's
version, and ``daily``, the same carried to every day. An update reads only new
articles, merges them into the days they name, and fills again from the first
day that changed for each plant, starting from the row stored for the day
before. Only months with changed rows are written. A report that arrives late
changes older days and the filled days after them, or nothing where a newer
report is stored. The tables end up as if all articles had been loaded at once;
changed capacities reach a line with its next report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.operators.upsert import MONTH_PARTITION, batch_months, read_keyed, read_months, replace_months
from resinflow.plans import articles, plants
from resinflow.session import scratch_path

LINE = ["prod_factory", "prod_line_id"]
SHOWN = ["prod_brand", "prod_standard", "prod_remark"]  # a change in another column is stored but not reported
CHANGES = "po_type string, prod_factory string, prod_line_id string, dt date, change string, " \
    "prod_brand string, prod_standard string, prod_remark string"
GONE = "gone"  # marks rows that a newer report took back; they keep their month's files in place


def read_daily(spark: SparkSession, table_dir: str, polymer: str) -> DataFrame | None:
    """The stored daily status of one polymer, or None when nothing is stored yet."""
    stored = read_keyed(spark, f"{table_dir}/{polymer}/daily")
    return None if stored is None else stored.where(~F.col(GONE)).drop(GONE)


def _staged(rows: DataFrame, name: str) -> DataFrame:
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def merge_observations(spark: SparkSession, incoming: DataFrame, folder: str) -> DataFrame:
    """Merge new observations into the stored ones and return, for each plant
    with new or changed ones, the first such day (``first_day``). The greater
    version of a plant and day replaces all of its lines."""
    incoming = _staged(incoming, "observed")
    rows = incoming.withColumn("_new", F.lit(True))
    stored = read_months(spark, folder, batch_months(incoming))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_new", F.lit(False)))
    order = Window.partitionBy("prod_factory", "dt").orderBy(*[F.col(c).desc() for c in [*plants.VERSION, "_new"]])
    merged = _staged(rows.withColumn("_rank", F.rank().over(order)).where("_rank = 1").drop("_rank"), "merged")
    replace_months(spark, merged.drop("_new"), folder, [*LINE, "dt"])
    return _staged(merged.where("_new").groupBy("prod_factory").agg(F.min("dt").alias("first_day")), "touched")


def refill(spark: SparkSession, tables_dir: str, table_dir: str, polymer: str, touched: DataFrame, as_of: str) -> DataFrame:
    """Bring the ``daily`` table in line with ``observed`` up to ``as_of`` and
    return the changed rows, with ``change`` insert, update or delete."""
    observed_dir, daily_dir = f"{table_dir}/{polymer}/observed", f"{table_dir}/{polymer}/daily"
    daily = read_daily(spark, table_dir, polymer)
    last_month = None if daily is None else spark.read.parquet(daily_dir).agg(F.max(MONTH_PARTITION)).first()[0]
    end = None if last_month is None else daily.where(F.col("dt") >= F.lit(last_month)).agg(F.max("dt")).first()[0]
    seen = F.lit(end).cast("date")
    first = touched.agg(F.min("first_day")).first()[0]
    first = min(day for day in (first, end) if day is not None) if first or end else None

    # The first day to fill again: a touched plant's first changed day, for others the day after the last stored one.
    begin = F.coalesce(F.least("first_day", F.date_add(seen, 1)), F.lit("0001-01-01").cast("date"))
    obs = read_keyed(spark, observed_dir)
    if obs is None:  # no article named a plant yet
        return spark.createDataFrame([], CHANGES)
    if first is not None:
        obs = obs.where(F.col("dt") >= F.lit(first))
    obs = obs.join(touched, "prod_factory", "left").withColumn("begin", begin).where("dt >= begin")
    columns = [*LINE, "dt", *plants.CARRIED[polymer]]
    points = plants.with_capacity(spark, tables_dir, polymer, obs).select(*columns, "begin")
    if end is not None:
        recent = daily.where(F.col("dt") >= F.date_sub(F.lit(first), 1)).join(touched, "prod_factory", "left").withColumn("begin", begin)
        points = points.unionByName(recent.where("dt = date_sub(begin, 1)").select(*columns, "begin"))
    day = F.lit(as_of).cast("date")
    begins = points.groupBy("prod_factory").agg(F.min("begin").alias("begin"))
    new = plants.filled_status(points, polymer, day).join(begins, "prod_factory").where("dt >= begin").drop("begin")
    old = new.limit(0) if end is None else recent.where("dt >= begin").select(*new.columns)

    key = [*LINE, "dt"]
    same_key = [F.col(f"n.{c}") == F.col(f"o.{c}") for c in key]
    pairs = new.withColumn("_is", F.lit(1)).alias("n").join(old.withColumn("_is", F.lit(1)).alias("o"), same_key, "full_outer")
    change = F.when(F.col("o._is").isNull(), "insert").when(F.col("n._is").isNull(), "delete").otherwise("update")
    differs = ~F.struct(*[F.col(f"n.{c}") for c in new.columns]).eqNullSafe(F.struct(*[F.col(f"o.{c}") for c in new.columns]))
    shown = ~F.struct(*[F.col(f"n.{c}") for c in SHOWN]).eqNullSafe(F.struct(*[F.col(f"o.{c}") for c in SHOWN]))
    changes = _staged(pairs.where(differs).select(
        *[F.when(F.col("n._is").isNull(), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in new.columns],
        change.alias("change"), ((change != "update") | shown).alias("_shown")), "changes")
    apply_changes(spark, changes.drop("_shown"), daily_dir)
    return changes.where("_shown").select([column.split()[0] for column in CHANGES.split(", ")])


def apply_changes(spark: SparkSession, changes: DataFrame, daily_dir: str) -> None:
    """Write changed rows into the months they belong to; deleted rows are marked."""
    months = batch_months(changes)
    if not months:
        return
    rows = changes.withColumn(GONE, F.col("change") == "delete").drop("change")
    stored = read_months(spark, daily_dir, months)
    if stored is not None:
        rows = rows.unionByName(stored.join(changes.select(*LINE, "dt"), [*LINE, "dt"], "left_anti"))
    replace_months(spark, rows, daily_dir, [*LINE, "dt"])


def load_articles(spark: SparkSession, tables_dir: str, table_dir: str, polymer: str, new: DataFrame, as_of: str) -> DataFrame:
    """Load one polymer's status articles ``new`` and return the changed rows of the daily status."""
    incoming = plants.observations(spark, tables_dir, polymer, new)
    touched = merge_observations(spark, incoming, f"{table_dir}/{polymer}/observed")
    return refill(spark, tables_dir, table_dir, polymer, touched, as_of)


def plant_status_update(spark: SparkSession, tables_dir: str, table_dir: str | None = None, n: int = 3) -> DataFrame:
    """Load each polymer's last ``n`` status articles by collection order into
    the stored daily status, and return the changed rows.

    A table that does not exist yet is first built from all other articles.
    Lines are filled to the latest publication day of the articles loaded so
    far, so a new day's report lengthens every line. Loading the same articles
    again changes nothing.
    """
    table_dir = table_dir or scratch_path(spark, "plant-status")
    recent = articles.recent_status_articles(spark, tables_dir, n).select("polymer", "doc_id").collect()
    found = {polymer: plants.status_articles(spark, tables_dir, polymer) for polymer in ("PE", "PP")}
    is_new = {polymer: F.col("doc_id").isin([r.doc_id for r in recent if r.polymer == polymer]) for polymer in found}
    changes = []
    for polymer, arts in found.items():
        if read_daily(spark, table_dir, polymer) is None:
            load_articles(spark, tables_dir, table_dir, polymer, arts.where(~is_new[polymer]),
                          _last_day([found[p].where(~is_new[p]) for p in found]))
        changes.append(load_articles(spark, tables_dir, table_dir, polymer, arts.where(is_new[polymer]), _last_day(list(found.values()))))
    return changes[0].unionByName(changes[1])


def _last_day(reports: list[DataFrame]) -> str | None:
    return reports[0].select("report_day").unionByName(reports[1].select("report_day")).agg(F.max("report_day").cast("string")).first()[0]
