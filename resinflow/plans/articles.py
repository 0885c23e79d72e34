"""Article-level jobs: landing the collections as one typed table, choosing
the newest version of each report day, report coverage and the windows of
recent articles that daily jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from resinflow.functions.dates import is_date_header, strip_brackets
from resinflow.functions.numbers import strip_ws
from resinflow.session import scratch_path
from resinflow.sources import articles as A
from resinflow.sources.exports import read_export
from resinflow.sources.tables import read_table

LANDED_COLUMNS = ["polymer", "doc_id", "article_seq", "report_type", "link", "title",
                  "published", "report_day", "n_rows", "valid"]


def typed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both collections as one typed article table, with the rows kept."""
    arts = A.read_all_reports(spark, tables_dir)
    return arts.withColumns({
        "n_rows": F.coalesce(F.size("data_list"), F.lit(0)).cast("int"),
        "valid": F.col("published").isNotNull().cast("int"),
    })


# Partition column of landed articles: 'articles' for documents with a
# publication time, 'quarantine' for the rest.
LANDING = "landing"


def land_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write every article once, partitioned by landing kind, polymer and
    report type: documents with a publication time under
    ``landing=articles/``, the rest under the quarantine
    ``landing=quarantine/``. Returns the landing folder.

    One write reads the collections (and their nested rows) once; a filtered
    write per kind would scan and parse them twice.
    """
    out_dir = out_dir or scratch_path(spark, "articles")
    typed = typed_articles(spark, tables_dir).withColumn(
        LANDING, F.when(F.col("valid") == 1, F.lit("articles")).otherwise(F.lit("quarantine")))
    parts = [LANDING, "polymer", "report_type"]
    typed.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(out_dir)
    return out_dir


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Landed valid and quarantined articles. Partition values stay text, even where all look like numbers."""
    found = spark.read.parquet(out_dir).schema
    text = {LANDING, "polymer", "report_type"}
    return spark.read.schema(StructType([StructField(f.name, StringType()) if f.name in text else f for f in found])) \
        .parquet(out_dir)


def article_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land both collections and return the landed article index (valid and
    quarantined documents)."""
    out_dir = land_articles(spark, tables_dir, out_dir)
    return read_landed(spark, out_dir).select(*LANDED_COLUMNS)


EXPORT_COLUMNS = [*LANDED_COLUMNS, "n_cells", "corrupt"]


def land_exports(spark: SparkSession, exports: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Land the crawler's JSON-lines exports (polymer to path) and return the
    landed index, one row per line.

    One write reads the exports once: whole documents go to the article table
    ``landing=articles/`` with their rows, broken lines as given to
    ``landing=quarantine/``. Broken lines never fail the job.
    """
    out_dir = out_dir or scratch_path(spark, "exports")
    lines = None
    for polymer, path in exports.items():
        found = read_export(spark, path, polymer)
        lines = found if lines is None else lines.unionByName(found)
    whole = F.col("corrupt") == 0
    cells = F.aggregate("data_list", F.lit(0).cast("bigint"), lambda n, row: n + F.coalesce(F.size(row), F.lit(0)))
    rows = lines.withColumns({
        "n_rows": F.when(whole, F.coalesce(F.size("data_list"), F.lit(0))),
        "n_cells": F.when(whole, F.coalesce(cells, F.lit(0).cast("bigint"))),
        "valid": F.when(whole, F.col("published").isNotNull().cast("int")),
        "line": F.when(~whole, F.col("line")),
        LANDING: F.when(whole, F.lit("articles")).otherwise(F.lit("quarantine"))})
    rows.write.partitionBy(LANDING, "polymer").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir).select(*EXPORT_COLUMNS)


def latest_report_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report type and day, the article(s) with the newest publication time."""
    arts = A.read_all_reports(spark, tables_dir).where(F.col("published").isNotNull())
    keys = ["polymer", "report_type", "report_day"]
    # one row per report day (combined before its shuffle); joined back on the
    # key and the newest time, so a day with very many versions is a skewed
    # join partition that adaptive execution splits
    newest = arts.groupBy(*keys).agg(F.max("published").alias("published"),
                                     F.count(F.lit(1)).alias("n_versions"))
    return arts.join(newest, keys + ["published"], "inner") \
        .select(*keys, "doc_id", "article_seq", "published", "n_versions")


def report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report type: span of report days, article counts and the workdays
    inside the span without any article."""
    arts = A.read_all_reports(spark, tables_dir).where(F.col("published").isNotNull())
    keys = ["polymer", "report_type"]
    stats = arts.groupBy(*keys).agg(
        F.min("report_day").alias("first_day"), F.max("report_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_articles"), F.countDistinct("report_day").alias("n_days"),
        F.count(F.when(F.coalesce(F.size("data_list"), F.lit(0)) == 0, 1)).alias("n_empty"))
    days = read_table(spark, tables_dir, "work_calendar").where("is_workday = 1").select("dt")
    span = stats.select(*keys, F.explode(F.sequence("first_day", "last_day")).alias("dt")) \
        .join(days, "dt", "left_semi")
    reported = arts.select(*keys, F.col("report_day").alias("dt")).distinct()
    missing = span.join(reported, keys + ["dt"], "left_anti").groupBy(*keys) \
        .agg(F.count(F.lit(1)).alias("missing_workdays"))
    return stats.join(missing, keys, "left").select(
        *keys, "first_day", "last_day", "n_articles", "n_days", "n_empty",
        F.coalesce("missing_workdays", F.lit(0)).cast("bigint").alias("missing_workdays"))


DATE_HEADER = "<date>"  # stands for all headers that name a day


def layout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report type's headers, since when and until when they occur, and
    whether that differs from the report type's own span. Cells are counted
    per article before articles meet, in one pass over the collections."""
    arts = A.read_all_reports(spark, tables_dir).where(F.col("published").isNotNull() & (F.size("data_list") > 0))
    layout = ["polymer", "report_type"]
    cells = arts.select(*layout, "doc_id", "report_day", F.explode_outer(F.flatten(F.transform(
        F.array_compact("data_list"), F.map_entries))).alias("cell"))
    name, text = F.col("cell.key"), F.col("cell.value")
    dated = is_date_header(name) | F.try_to_date(name, "yyyy-MM-dd").isNotNull() | F.try_to_date(name, "yyyy/M/d").isNotNull()
    blank = text.isNull() | (strip_ws(text) == "")
    headers = cells.groupBy(*layout, "doc_id", "report_day", F.when(dated, F.lit(DATE_HEADER)).otherwise(name).alias("header")) \
        .agg(F.count("*").alias("n_cells"), F.sum(blank.cast("bigint")).alias("n_blank"))
    found = headers.groupBy(*layout, "header").agg(
        F.count("*").alias("n_articles"), F.sum("n_cells").alias("n_cells"), F.sum("n_blank").alias("n_blank"),
        F.min("report_day").alias("first_day"), F.max("report_day").alias("last_day"))
    whole = Window.partitionBy(*layout)  # a few headers each; a row without header stands for articles that have none
    new, gone = F.col("first_day") > F.min("first_day").over(whole), F.col("last_day") < F.max("last_day").over(whole)
    change = F.when(new & gone, "passing").when(new, "new").when(gone, "gone").otherwise("steady")
    return found.withColumn("change", change).where(F.col("header").isNotNull())


def recent_status_articles(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The last ``n`` plant status articles of each collection by collection order."""
    pe = A.read_reports(spark, tables_dir, "PE", A.PE_STATUS)
    pp = A.read_reports(spark, tables_dir, "PP", A.PP_STATUS)
    arts = pe.unionByName(pp)
    w = Window.partitionBy("polymer").orderBy(F.col("article_seq").desc())
    return arts.select("polymer", "doc_id", "article_seq", F.row_number().over(w).alias("rank")) \
        .where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


MAINTENANCE_WINDOW = {"PE": 10, "PP": 20}  # newest maintenance reports read per collection


def newest_maintenance_articles(spark: SparkSession, tables_dir: str,
                                counts: dict[str, int] | None = None) -> DataFrame:
    """The newest maintenance reports per collection by upload time."""
    counts = counts or MAINTENANCE_WINDOW
    frames = []
    for polymer, rtype in (("PE", A.PE_MAINTENANCE), ("PP", A.PP_MAINTENANCE)):
        arts = A.read_reports(spark, tables_dir, polymer, rtype)
        ts = F.try_to_timestamp(strip_brackets(F.col("upload_time")), F.lit("yyyy-MM-dd HH:mm:ss")) \
            .cast("timestamp_ntz")
        frames.append(arts.withColumn("published", ts).where(F.col("published").isNotNull())
                      .withColumn("_limit", F.lit(counts[polymer])))
    arts = frames[0].unionByName(frames[1])
    w = Window.partitionBy("polymer").orderBy(F.col("published").desc(), F.col("article_seq").desc())
    # the literal bound lets Spark keep only that many rows per collection in
    # each task before the shuffle; the per-collection bound applies after
    return arts.withColumn("rank", F.row_number().over(w).cast("int")) \
        .where((F.col("rank") <= max(counts.values())) & (F.col("rank") <= F.col("_limit"))) \
        .select("polymer", "doc_id", "published", "rank")
