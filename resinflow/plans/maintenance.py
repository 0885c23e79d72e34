"""Planned plant maintenance: parsing plan dates and capacities, expanding
outages into days and calendar months, and the monthly output lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.functions.dates import make_date_or_null, nearest_date, parse_plan_date
from resinflow.functions.hashkey import with_hashkey
from resinflow.functions.numbers import strip_ws, to_number
from resinflow.operators.intervals import LOSS_RATE, expand_days, expand_months, month_loss
from resinflow.sources import articles as A

CAPACITY_UNIT = "万吨"
PP_PLAN_TABLE = "表2"  # title marker of the future-plan sub-table in PP reports
MONTH_DAY = r"(\d{1,2})月(\d{1,2})日"


def pe_plan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan rows of every PE maintenance report."""
    return pe_plans(A.read_reports(spark, tables_dir, "PE", A.PE_MAINTENANCE))


def pe_plans(articles: DataFrame) -> DataFrame:
    """Plan rows of PE maintenance ``articles`` (total rows excluded) with parsed
    dates and capacity. Vague dates and non-numeric capacities are NULL."""
    el = A.elements(articles).withColumn("prod_factory", A.cell("生产企业"))
    el = el.where(F.col("prod_factory").isNull() | (F.col("prod_factory") != A.TOTAL_ROW))
    return el.select(
        "doc_id", "row_pos", "article_seq", F.col("report_day").alias("dt"), "prod_factory",
        A.cell("装置").alias("prod_line_name"),
        parse_plan_date(A.cell("开始日期")).alias("maintenance_start_dt"),
        parse_plan_date(A.cell("结束日期")).alias("maintenance_end_dt"),
        to_number(A.cell("装置能力")).alias("annual_prod_capacity"),
        to_number(A.cell("产量损失预计")).alias("yield_loss_capacity"),
        A.cell("备注").alias("maintenance_remark"),
        F.col("link").alias("url_link"), "title")


def usable(df: DataFrame) -> DataFrame:
    """Plans with both dates, a capacity, and an end not before the start."""
    return df.where(F.col("maintenance_start_dt").isNotNull() & F.col("maintenance_end_dt").isNotNull()
                    & F.col("annual_prod_capacity").isNotNull()
                    & (F.col("maintenance_start_dt") <= F.col("maintenance_end_dt")))


def monthly_loss_proration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each PE maintenance interval split into calendar months with the output
    lost in each month."""
    plans = usable(pe_plan_rows(spark, tables_dir))
    months = expand_months(plans, "maintenance_start_dt", "maintenance_end_dt")
    return months.select("doc_id", "row_pos", "loss_month", "maintenance_start_dt", "maintenance_end_dt",
                         "annual_prod_capacity", "days",
                         month_loss(F.col("annual_prod_capacity"), F.col("days")).alias("month_loss_capacity"))


def maintenance_daily_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each PE maintenance plan expanded to its days with the daily lost output."""
    plans = usable(pe_plan_rows(spark, tables_dir))
    days = expand_days(plans, "maintenance_start_dt", "maintenance_end_dt")
    return days.select("doc_id", "row_pos", "dt", "prod_factory",
                       (F.col("annual_prod_capacity") * F.lit(float(LOSS_RATE))).alias("daily_loss"))


def newest_reports(articles: DataFrame, n: int | None) -> DataFrame:
    """The last ``n`` published articles (default all), the later in collection order first where times are equal."""
    return articles if n is None else articles.where(F.col("published").isNotNull()) \
        .orderBy(F.col("published").desc(), F.col("article_seq").desc()).limit(n)


def _latest_day(spark: SparkSession, tables_dir: str, polymer: str, rtype: str):
    """The latest report day of a maintenance report type, as a scalar subquery."""
    return A.read_reports(spark, tables_dir, polymer, rtype).agg(F.max("report_day")).scalar()


def maintenance_latest_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PE maintenance plans flagged 1 when they come from the latest report date."""
    rows = pe_plan_rows(spark, tables_dir)
    latest = _latest_day(spark, tables_dir, "PE", A.PE_MAINTENANCE)
    return rows.select("doc_id", "row_pos", "dt", "prod_factory",
                       F.when(F.col("dt") == latest, 1).otherwise(0).alias("dt_future_type"))


def pe_maintenance_losses(spark: SparkSession, tables_dir: str, reports: int | None = None) -> DataFrame:
    """Monthly output loss of every planned PE maintenance, with plans from the
    latest report date flagged in ``dt_future_type``. ``reports`` keeps the
    newest reports alone (default all), so superseded plans are left out."""
    plans = usable(pe_plans(newest_reports(A.read_reports(spark, tables_dir, "PE", A.PE_MAINTENANCE), reports)))
    latest = _latest_day(spark, tables_dir, "PE", A.PE_MAINTENANCE)
    months = expand_months(plans, "maintenance_start_dt", "maintenance_end_dt")
    out = months.select(
        "dt", "loss_month", "prod_factory", F.lit("PE").alias("po_type"), "prod_line_name",
        "maintenance_start_dt", "maintenance_end_dt", "annual_prod_capacity",
        month_loss(F.col("annual_prod_capacity"), F.col("days")).alias("month_loss_capacity"),
        F.when(F.col("dt") == latest, 1).otherwise(0).alias("dt_future_type"),
        F.lit(CAPACITY_UNIT).alias("prod_unit"), "url_link", "title",
        (F.datediff("maintenance_end_dt", "maintenance_start_dt") + 1).alias("maintenance_days"),
        "yield_loss_capacity", "maintenance_remark", "doc_id", "row_pos")
    return with_hashkey(out, ["dt", "loss_month", "prod_factory", "po_type", "prod_line_name",
                              "maintenance_start_dt"])


def pp_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.read_reports(spark, tables_dir, "PP", A.PP_MAINTENANCE)


def pp_table_rows(articles: DataFrame) -> DataFrame:
    """Every row of every sub-table of PP maintenance ``articles``, with the
    sub-table's 1-based ``table_pos`` and the row's 1-based ``row_pos``."""
    tables = A.elements(articles).withColumnRenamed("row_pos", "table_pos")
    rows = tables.select("*", F.posexplode(F.from_json(A.cell("tb_data"), "array<map<string,string>>"))
                         .alias("row_pos", "tb_row"))
    rows = rows.withColumn("row_pos", (F.col("row_pos") + 1).cast("int")) \
        .withColumn("tb_title", A.cell("tb_title"))
    # the sub-table's own name: the title text after its 表N marker and one more character
    marker = F.instr(F.col("tb_title"), PP_PLAN_TABLE)
    return rows.withColumn("table_title", F.when(
        marker > 0, strip_ws(F.substring(F.col("tb_title"), marker + len(PP_PLAN_TABLE) + 1, F.lit(1 << 30)))))


def _tb(name: str, default: str | None = None):
    v = F.try_element_at(F.col("tb_row"), F.lit(name))
    return F.coalesce(v, F.lit(default)) if default is not None else v


def split_capacity(df: DataFrame) -> DataFrame:
    raw = _tb("停车产能", "")
    numbers = F.regexp_extract_all(raw, F.lit(r"\d+(\.\d+)?"), 0)
    return df.withColumns({
        "raw": raw,
        "prod_line_name": F.regexp_replace(raw, "[^一-龥]", ""),
        "annual_prod_capacity": F.try_element_at(numbers, F.lit(-1)).try_cast("double"),
    })


def line_capacity_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PP maintenance capacity text split into line name and capacity."""
    rows = split_capacity(pp_table_rows(pp_reports(spark, tables_dir)))
    return rows.select("doc_id", "table_pos", "row_pos", "raw", "prod_line_name", "annual_prod_capacity")


def pp_plans(articles: DataFrame, nearest_year: bool = False) -> DataFrame:
    """PP future plans (sub-table 表2, total rows dropped) with start and end
    dates: the first M月d日 of each, in the report's upload year (with
    ``nearest_year``, the start in the year that puts it nearest the upload
    day), the end moved a year on when its month is before the start's."""
    rows = pp_table_rows(articles)
    rows = rows.where(F.instr(F.col("tb_title"), PP_PLAN_TABLE) > 0)
    rows = rows.withColumn("prod_factory", _tb("企业名称"))
    rows = rows.where(F.col("prod_factory").isNull() | (F.col("prod_factory") != A.TOTAL_ROW))
    year = F.year("published")
    stop, start_text = _tb("停车时间"), _tb("开车时间/检修天数")
    sm, sd = F.regexp_extract(stop, MONTH_DAY, 1), F.regexp_extract(stop, MONTH_DAY, 2)
    em, ed = F.regexp_extract(start_text, MONTH_DAY, 1), F.regexp_extract(start_text, MONTH_DAY, 2)
    start = F.when(sm != "", nearest_date(F.col("report_day"), sm, sd) if nearest_year
                   else make_date_or_null(year, sm, sd))
    year = F.coalesce(F.year(start), year)
    end_year = F.when(em.cast("int") < F.month(start), year + 1).otherwise(year)
    end = F.when(em != "", make_date_or_null(end_year, em, ed))
    rows = rows.withColumns({"maintenance_start_dt": start, "maintenance_end_dt": end})
    return rows.withColumn("maintenance_days", F.when(
        F.col("maintenance_start_dt").isNotNull() & F.col("maintenance_end_dt").isNotNull(),
        F.datediff("maintenance_end_dt", "maintenance_start_dt") + 1).cast("int"))


def maintenance_date_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and length of every PP future maintenance plan."""
    return pp_plans(pp_reports(spark, tables_dir)).select(
        "doc_id", "table_pos", "row_pos", "prod_factory", "maintenance_start_dt", "maintenance_end_dt",
        "maintenance_days")


def pp_maintenance_losses(spark: SparkSession, tables_dir: str, reports: int | None = None) -> DataFrame:
    """Monthly output loss of every PP future maintenance plan, with plans of
    the latest report date flagged in ``dt_future_type``. ``reports`` keeps the
    newest reports alone (default all)."""
    plans = usable(split_capacity(pp_plans(newest_reports(pp_reports(spark, tables_dir), reports))))
    latest = _latest_day(spark, tables_dir, "PP", A.PP_MAINTENANCE)
    months = expand_months(plans, "maintenance_start_dt", "maintenance_end_dt")
    out = months.select(
        F.col("report_day").alias("dt"), "loss_month", "prod_factory", F.lit("PP").alias("po_type"),
        "prod_line_name", "maintenance_start_dt", "maintenance_end_dt", "annual_prod_capacity",
        month_loss(F.col("annual_prod_capacity"), F.col("days")).alias("month_loss_capacity"),
        F.when(F.col("report_day") == latest, 1).otherwise(0).alias("dt_future_type"),
        F.lit(CAPACITY_UNIT).alias("prod_unit"), F.col("link").alias("url_link"), "title",
        "maintenance_days", _tb("停车原因").alias("maintenance_remark"), "table_title",
        "doc_id", "table_pos", "row_pos")
    return with_hashkey(out, ["dt", "loss_month", "prod_factory", "po_type", "prod_line_name",
                              "maintenance_start_dt", "annual_prod_capacity"])
