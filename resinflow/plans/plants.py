"""Plant status jobs: what each plant line produces each day.

Status reports list every plant line with free-text notes under one or two
date headers. The jobs extract the grade in production, resolve the header
dates, canonicalise plant names, number each plant's lines in page order,
keep the newest report per plant and day, and fill each line to the run date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.functions.dates import is_date_header, resolve_header_date
from resinflow.functions.grades import add_grade, note_text
from resinflow.functions.hashkey import with_hashkey
from resinflow.functions.numbers import strip_ws, to_number
from resinflow.operators.fill import fill_daily
from resinflow.operators.versions import newest_per_key
from resinflow.sources import articles as A
from resinflow.sources.tables import read_table

DEFAULT_AS_OF = "2026-12-31"  # last day of the supported calendar
NAME_HEADER = {"PE": "厂家名称", "PP": "石化名称"}
STATUS_TYPE = {"PE": A.PE_STATUS, "PP": A.PP_STATUS}
PE_NOTE_HEADER = "装置动态"  # note-only PE layout
USE_HEADER = "用途"
CAPACITY_HEADER = "产能"
PP_LAYOUT_CUTOFF = "2021-03-08"  # PP status reports before this day use an older layout
FILLED_REMARK = "爬虫补前值"  # remark of rows carried forward by the daily fill
CAPACITY_UNIT = "万吨/年"
DAYS_PER_YEAR = 330  # production days per year behind the daily capacity


def status_elements(spark: SparkSession, tables_dir: str, polymer: str,
                    blocked_links: Sequence[str] = ()) -> DataFrame:
    """Elements of one collection's status reports with ``raw_name``."""
    arts = A.read_reports(spark, tables_dir, polymer, STATUS_TYPE[polymer], blocked_links)
    return A.elements(arts).withColumn("raw_name", A.cell(NAME_HEADER[polymer]))


def named_rows(el: DataFrame) -> DataFrame:
    """Drop total rows and rows without a plant name."""
    return el.where(F.col("raw_name").isNotNull() & (strip_ws(F.col("raw_name")) != "")
                    & (F.col("raw_name") != A.TOTAL_ROW))


def aliases(spark: SparkSession, tables_dir: str, polymer: str) -> DataFrame:
    """Alias table of one polymer, one row per alias name."""
    return read_table(spark, tables_dir, "plant_aliases").where(F.col("po_type") == polymer) \
        .select(F.col("alias_name").alias("raw_name"), F.col("prod_factory").alias("_canon")) \
        .dropDuplicates(["raw_name"])


def canonicalise(el: DataFrame, alias_df: DataFrame) -> DataFrame:
    """Add ``prod_factory``: the alias table's plant for ``raw_name``, else the name."""
    return el.join(alias_df, "raw_name", "left") \
        .withColumn("prod_factory", F.coalesce(F.col("_canon"), F.col("raw_name"))).drop("_canon")


def number_lines(df: DataFrame) -> DataFrame:
    """Label each plant's rows in an article ``line_1``, ``line_2``, ... in page order."""
    w = Window.partitionBy("doc_id", "prod_factory").orderBy("row_pos")
    return df.withColumn("prod_line_id", F.concat(F.lit("line_"), F.row_number().over(w).cast("string")))


def note_cells(el: DataFrame, polymer: str) -> DataFrame:
    """One row per note cell: date headers and, for PE, the note-only header."""
    def pred(h: Column) -> Column:
        p = is_date_header(h)
        return p | (h == F.lit(PE_NOTE_HEADER)) if polymer == "PE" else p
    return A.header_entries(el, pred)


def grade_extraction(spark: SparkSession, tables_dir: str, polymer: str) -> DataFrame:
    el = status_elements(spark, tables_dir, polymer)
    notes = note_cells(el, polymer)
    note = F.coalesce(note_text(F.col("value")), F.lit("")) if polymer == "PE" else F.col("value")
    rows = notes.select("doc_id", "row_pos", "header", note.alias("note"))
    return add_grade(rows, polymer, "note", "grade")


def pe_grade_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade in production named by each PE status note cell."""
    return grade_extraction(spark, tables_dir, "PE")


def pp_grade_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade in production named by each PP status note cell."""
    return grade_extraction(spark, tables_dir, "PP")


def header_date_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status report's date headers resolved to calendar dates."""
    frames = []
    for polymer in ("PE", "PP"):
        el = status_elements(spark, tables_dir, polymer)
        hdr = A.header_entries(el, is_date_header)
        frames.append(hdr.select(F.lit(polymer).alias("polymer"), "doc_id", "header",
                                 F.col("report_day").alias("published")).distinct())
    heads = frames[0].unionByName(frames[1])
    return heads.withColumn("dt", resolve_header_date(F.col("header"), F.col("published")))


def own_day_note(polymer: str) -> Column:
    """The note of an element under the header naming the report's own day
    (or, for PE, the note-only header), NULL when it has none. Picked with a
    higher-order filter over the element's cells, so no explode or join runs."""
    report_day = F.col("report_day")

    def own(e: Column) -> Column:
        h = e.getField("key")
        dated = is_date_header(h) & (resolve_header_date(h, report_day) == report_day)
        return dated | (h == F.lit(PE_NOTE_HEADER)) if polymer == "PE" else dated

    first = F.try_element_at(F.filter(F.map_entries(F.col("cells")), own), F.lit(1))
    return first.getField("value")


def own_day_notes(el: DataFrame, polymer: str) -> DataFrame:
    """Add the own-day ``note`` and its ``grade`` to each element; elements
    lacking one get ''."""
    el = add_grade(el.withColumn("note", own_day_note(polymer)), polymer, "note", "grade")
    return el.withColumns({"note": F.coalesce("note", F.lit("")), "grade": F.coalesce("grade", F.lit(""))})


# PE uses that mean the line is not producing; they become a blank use.
PE_IDLE_USES = ["0", "停车", "开车中", "检修"]
PP_STOP = "停车"


def normalise_use(polymer: str, use: Column, grade: Column) -> tuple[Column, Column]:
    """PE: an idle use becomes ''. PP: a use containing 停车 becomes 停车 and
    the grade ''."""
    if polymer == "PE":
        return F.when(use.isin(PE_IDLE_USES), F.lit("")).otherwise(use), grade
    stopped = F.instr(use, PP_STOP) > 0
    return F.when(stopped, F.lit(PP_STOP)).otherwise(use), F.when(stopped, F.lit("")).otherwise(grade)


def status_use_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised use and grade of every status row of both collections."""
    frames = []
    for polymer in ("PE", "PP"):
        el = status_elements(spark, tables_dir, polymer)
        el = el.where(F.col("raw_name").isNull() | (F.col("raw_name") != A.TOTAL_ROW))
        rows = own_day_notes(el, polymer)
        use, grade = normalise_use(polymer, A.cell(USE_HEADER, ""), F.col("grade"))
        frames.append(rows.select(F.lit(polymer).alias("polymer"), "doc_id", "row_pos",
                                  use.alias("prod_standard"), grade.alias("prod_brand")))
    return frames[0].unionByName(frames[1])


def capacity_columns(text: Column) -> tuple[Column, Column]:
    """Annual capacity in a report cell (-1 when blank or not a number) and
    the daily capacity derived from it."""
    annual = F.coalesce(to_number(text), F.lit(-1.0))
    daily = F.when(annual > 0, annual / DAYS_PER_YEAR).otherwise(annual)
    return annual, daily


def reported_line_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual and daily capacity of each reported status line."""
    frames = []
    for polymer in ("PE", "PP"):
        el = status_elements(spark, tables_dir, polymer)
        el = el.where(F.col("raw_name").isNull() | (F.col("raw_name") != A.TOTAL_ROW))
        annual, daily = capacity_columns(A.cell(CAPACITY_HEADER))
        frames.append(el.select(F.lit(polymer).alias("polymer"), "doc_id", "row_pos",
                                annual.alias("annual_prod_capacity"), daily.alias("daily_prod_capacity")))
    return frames[0].unionByName(frames[1])


def plant_name_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical plant name of every plant name seen in status reports."""
    frames = []
    for polymer in ("PE", "PP"):
        el = named_rows(status_elements(spark, tables_dir, polymer))
        names = el.groupBy("raw_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.min("report_day").alias("first_day"),
                                           F.max("report_day").alias("last_day"))
        names = canonicalise(names, aliases(spark, tables_dir, polymer))
        frames.append(names.select(F.lit(polymer).alias("po_type"), "raw_name", "prod_factory",
                                   "n_rows", "first_day", "last_day"))
    return frames[0].unionByName(frames[1])


def numbered_lines(spark: SparkSession, tables_dir: str, polymer: str) -> DataFrame:
    """Named status rows with canonical plant and per-article line id."""
    el = named_rows(status_elements(spark, tables_dir, polymer))
    return number_lines(canonicalise(el, aliases(spark, tables_dir, polymer)))


def registry(spark: SparkSession, tables_dir: str, polymer: str) -> DataFrame:
    return read_table(spark, tables_dir, "plant_lines").where(F.col("po_type") == polymer) \
        .dropDuplicates(["po_type", "prod_factory", "prod_line_id"])


def unregistered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported plant lines missing from the line registry."""
    frames = []
    for polymer in ("PE", "PP"):
        lines = numbered_lines(spark, tables_dir, polymer)
        reg = registry(spark, tables_dir, polymer).select("prod_factory", "prod_line_id")
        missing = lines.join(reg, ["prod_factory", "prod_line_id"], "left_anti")
        frames.append(missing.groupBy("prod_factory", "prod_line_id").agg(
            F.countDistinct("report_day").alias("n_days"), F.max("report_day").alias("last_day"))
            .select(F.lit(polymer).alias("po_type"), "prod_factory", "prod_line_id", "n_days", "last_day"))
    return frames[0].unionByName(frames[1])


def plant_daily_fill(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each PP plant line's last reported note and use carried to every day up
    to ``as_of``; filled days are marked."""
    lines = numbered_lines(spark, tables_dir, "PP")
    first_date = F.filter(F.map_keys(F.col("cells")), is_date_header)
    note = F.try_element_at(F.col("cells"), F.try_element_at(first_date, F.lit(1)))
    obs = lines.select("prod_factory", "prod_line_id", F.col("report_day").alias("dt"),
                       "published", "article_seq",
                       F.coalesce(note, F.lit("")).alias("prod_brand"),
                       A.cell(USE_HEADER, "").alias("prod_standard")).where(F.col("dt").isNotNull())
    obs = newest_per_key(obs, ["prod_factory", "prod_line_id", "dt"],
                         [F.col("published").desc(), F.col("article_seq").desc()])
    filled = fill_daily(obs.select("prod_factory", "prod_line_id", "dt", "prod_brand", "prod_standard"),
                        ["prod_factory", "prod_line_id"], F.lit(as_of).cast("date"),
                        ["prod_brand", "prod_standard"], "remark", "", FILLED_REMARK)
    return filled.select("prod_factory", "prod_line_id", "dt", "prod_brand", "prod_standard", "remark")


def pp_status_last_dates(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """PP status rows from the last ``n`` distinct publication dates after the
    layout cut-off."""
    arts = A.read_reports(spark, tables_dir, "PP", A.PP_STATUS) \
        .where(F.col("report_day") > F.lit(PP_LAYOUT_CUTOFF).cast("date"))
    days = arts.select("report_day").distinct()
    # one row per calendar day at most, so a global order is small
    last = days.withColumn("_r", F.dense_rank().over(Window.orderBy(F.col("report_day").desc()))) \
        .where(F.col("_r") <= n).select("report_day")
    kept = arts.join(F.broadcast(last), "report_day", "left_semi")
    el = A.elements(kept).withColumn("prod_factory", A.cell(NAME_HEADER["PP"], ""))
    return el.where(F.col("prod_factory") != A.TOTAL_ROW) \
        .select("doc_id", "row_pos", F.col("report_day").alias("dt"), "prod_factory")


def product_lookup(spark: SparkSession, tables_dir: str, polymer: str = "PE") -> tuple[DataFrame, DataFrame]:
    """Unambiguous grade-to-product and use-to-product maps."""
    gp = read_table(spark, tables_dir, "grade_products").where(F.col("po_type") == polymer)
    by_grade = gp.where(strip_ws(F.col("prod_brand")) != "").groupBy(F.col("prod_brand").alias("grade")) \
        .agg(F.countDistinct("prod_name").alias("_n"), F.min("prod_name").alias("grade_product")) \
        .where("_n = 1").drop("_n")
    by_use = gp.where(strip_ws(F.col("prod_brand")) == "").groupBy(F.col("prod_standard").alias("use")) \
        .agg(F.countDistinct("prod_name").alias("_n"), F.min("prod_name").alias("use_product")) \
        .where("_n = 1").drop("_n")
    return by_grade, by_use


def with_product(df: DataFrame, by_grade: DataFrame, by_use: DataFrame, grade: str, use: str) -> DataFrame:
    """Product of each row from its grade, else its use, else ''. Blank grades never match."""
    out = df.join(by_grade.withColumnRenamed("grade", "_g"),
                  (F.col(grade) == F.col("_g")) & (strip_ws(F.col(grade)) != ""), "left")
    out = out.join(by_use.withColumnRenamed("use", "_u"), F.col(use) == F.col("_u"), "left")
    return out.withColumn("prod_name", F.coalesce("grade_product", "use_product", F.lit(""))) \
        .drop("_g", "_u", "grade_product", "use_product")


def grade_product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product name of each PE status row from its grade, falling back to its use."""
    el = status_elements(spark, tables_dir, "PE").withColumn("value", own_day_note("PE"))
    rows = add_grade(el.where(F.col("value").isNotNull())
                     .select("doc_id", "row_pos", "value", A.cell(USE_HEADER, "").alias("use")),
                     "PE", "value", "grade").select("doc_id", "row_pos", "grade", "use")
    by_grade, by_use = product_lookup(spark, tables_dir, "PE")
    return with_product(rows, by_grade, by_use, "grade", "use") \
        .select("doc_id", "row_pos", "grade", "use", "prod_name")


# Columns of a status row besides plant, line and day, carried to later days by the fill.
CARRIED = {
    "PE": ["prod_brand", "prod_standard", "prod_name", "url_link", "prod_area", "prod_line_name",
           "annual_prod_capacity", "daily_prod_capacity"],
    "PP": ["prod_brand", "prod_standard", "url_link", "sinopec_prod_factory", "annual_prod_capacity",
           "daily_prod_capacity"],
}
REPORTED = {"PE": {"prod_area": "地区", "prod_line_name": "品种"}, "PP": {"sinopec_prod_factory": "所属公司"}}


def with_reported_days(articles: DataFrame) -> DataFrame:
    """Add ``days``: each day a status article reports on, with the headers of
    its notes. A report without date headers has its notes for its own day
    under the note-only header. Impossible dates are left out. Headers are
    resolved once per article, not once per row of its table."""
    headers = F.filter(F.array_distinct(F.flatten(F.transform("data_list", F.map_keys))), is_date_header)
    named = F.transform(headers, lambda h: F.struct(resolve_header_date(h, F.col("report_day")).alias("dt"),
                                                    h.alias("header")))
    own_day = F.array(F.struct(F.col("report_day").alias("dt"), F.lit(PE_NOTE_HEADER).alias("header")))
    out = articles.withColumn("_named", F.when(F.size(headers) > 0, named).otherwise(own_day))
    by_day = F.expr("transform(array_distinct(filter(_named, n -> n.dt is not null).dt), "
                    "day -> struct(day as dt, filter(_named, n -> n.dt = day).header as headers))")
    return out.withColumn("days", by_day).drop("_named")


def status_articles(spark: SparkSession, tables_dir: str, polymer: str, blocked_links: Sequence[str] = ()) -> DataFrame:
    """One collection's status reports with a readable publication time."""
    return A.read_reports(spark, tables_dir, polymer, STATUS_TYPE[polymer], blocked_links) \
        .where(F.col("published").isNotNull())


VERSION = ["published", "article_seq", "doc_id"]  # of two reports on the same plant and day, the greater wins


def observations(spark: SparkSession, tables_dir: str, polymer: str, articles: DataFrame) -> DataFrame:
    """What status ``articles`` say about each line on each day they name: one
    row per plant, line and day from the newest report, with the ``CARRIED``
    columns but the capacities, and the report's ``VERSION``.

    Rows meet by plant and day, which one shuffle brings together to choose
    the report and to number the plant's lines in page order.
    """
    el = A.elements(with_reported_days(articles)).withColumn("raw_name", A.cell(NAME_HEADER[polymer]))
    el = named_rows(el).select("raw_name", *VERSION, "row_pos", F.col("link").alias("url_link"),
                               A.cell(USE_HEADER, "").alias("use"),
                               *[A.cell(header).alias(name) for name, header in REPORTED[polymer].items()],
                               F.expr("inline(transform(days, d -> struct(d.dt as dt, try_element_at(array_compact("
                                      "transform(d.headers, h -> try_element_at(cells, h))), -1) as note)))"))
    el = canonicalise(el, aliases(spark, tables_dir, polymer))
    order = Window.partitionBy("prod_factory", "dt").orderBy(*[F.col(c).desc() for c in VERSION], "row_pos")
    el = el.withColumns({"_line": F.row_number().over(order), "_newest": F.first("doc_id").over(order)})
    el = el.where(F.col("doc_id").eqNullSafe(F.col("_newest"))) \
        .withColumn("prod_line_id", F.concat(F.lit("line_"), F.col("_line").cast("string")))
    el = add_grade(el, polymer, "note", "grade")
    use, grade = normalise_use(polymer, F.col("use"), F.coalesce("grade", F.lit("")))
    obs = el.withColumns({"prod_standard": use, "prod_brand": grade})
    if polymer == "PE":
        obs = with_product(obs, *product_lookup(spark, tables_dir, "PE"), "prod_brand", "prod_standard")
    return obs.select("prod_factory", "prod_line_id", "dt", *CARRIED[polymer][:-2], *VERSION)


def with_capacity(spark: SparkSession, tables_dir: str, polymer: str, obs: DataFrame) -> DataFrame:
    """Add each line's registered capacities. PE lines missing from the
    registry are dropped, PP lines have NULL capacity then."""
    reg = registry(spark, tables_dir, polymer).select("prod_factory", "prod_line_id", "annual_prod_capacity",
                                                      "daily_prod_capacity")
    return obs.join(reg, ["prod_factory", "prod_line_id"], "inner" if polymer == "PE" else "left")


def filled_status(obs: DataFrame, polymer: str, as_of: Column) -> DataFrame:
    """Observations carried to every day up to ``as_of``, as stored in the daily status table."""
    carried = CARRIED[polymer]
    filled = fill_daily(obs.select("prod_factory", "prod_line_id", "dt", *carried), ["prod_factory", "prod_line_id"],
                        as_of, carried, "prod_remark", "", FILLED_REMARK)
    out = filled.select(F.lit(polymer).alias("po_type"), "prod_factory", "prod_line_id", "dt", *carried,
                        "prod_remark", F.lit(CAPACITY_UNIT).alias("prod_unit"))
    return with_hashkey(out, ["dt", "prod_line_id", "prod_factory", "po_type", "prod_remark"])


def _run_day(as_of: str | Column | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def last_report_day(spark: SparkSession, tables_dir: str) -> Column:
    """The latest publication day of a status report of either polymer, as a scalar subquery."""
    days = [A.read_reports(spark, tables_dir, polymer, STATUS_TYPE[polymer]).select("report_day")
            for polymer in ("PE", "PP")]
    return days[0].unionByName(days[1]).agg(F.max("report_day")).scalar()


def _plant_status(spark: SparkSession, tables_dir: str, polymer: str, as_of: str | Column | None,
                  blocked_links: Sequence[str]) -> DataFrame:
    articles = status_articles(spark, tables_dir, polymer, blocked_links)
    obs = with_capacity(spark, tables_dir, polymer, observations(spark, tables_dir, polymer, articles))
    return filled_status(obs, polymer, _run_day(as_of))


def pe_plant_status(spark: SparkSession, tables_dir: str, as_of: str | Column | None = None,
                    blocked_links: Sequence[str] = ()) -> DataFrame:
    """Daily grade in production of every registered PE plant line, filled to
    ``as_of`` (default: today). Every day that a report names counts, the day
    before its own included."""
    return _plant_status(spark, tables_dir, "PE", as_of, blocked_links)


def pp_plant_status(spark: SparkSession, tables_dir: str, as_of: str | Column | None = None,
                    blocked_links: Sequence[str] = ()) -> DataFrame:
    """Daily grade in production of every reported PP plant line, filled to ``as_of`` (default: today).
    Lines missing from the registry are kept with NULL capacity."""
    return _plant_status(spark, tables_dir, "PP", as_of, blocked_links)


def grade_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened log of PE grade notes per plant, use and header date.

    An empty date cell is replaced by the row's change note (the note-only
    header) and then carries no header date. Blank notes are dropped and
    repeated entries kept once.
    """
    el = named_rows(status_elements(spark, tables_dir, "PE"))
    el = canonicalise(el, aliases(spark, tables_dir, "PE"))
    cells = A.header_entries(el, is_date_header)
    empty = F.col("value").isNull() | (strip_ws(F.col("value")) == "")
    change_note = A.cell(PE_NOTE_HEADER, "")
    rows = cells.select(
        "prod_factory", A.cell(USE_HEADER, "").alias("prod_standard"), "header",
        F.when(empty, F.lit(None).cast("date"))
        .otherwise(resolve_header_date(F.col("header"), F.col("report_day"))).alias("dt"),
        F.when(empty, change_note).otherwise(F.col("value")).alias("note"),
        F.year("report_day").alias("report_year"))
    rows = add_grade(rows.where(strip_ws(F.col("note")) != ""), "PE", "note", "prod_brand")
    return rows.distinct()
