"""Continuous load of PP plant status reports.

A republished report replaces the stored rows of every plant it covers for
its day, but only when it is newer (publication time, then collection order)
than the version stored; late, older versions are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.functions.dates import is_date_header
from resinflow.operators.upsert import batch_months, computed_once, read_keyed, read_months, replace_months
from resinflow.operators.versions import newest_group_rows
from resinflow.plans.plants import USE_HEADER, canonicalise, named_rows, number_lines
from resinflow.sources import articles as A
from resinflow.streaming.runner import MAX_FILES, file_stream, run_available

STATUS_KEY = ["prod_factory", "dt"]
VERSION = ["published", "article_seq"]
STATUS_COLUMNS = ["prod_factory", "prod_line_id", "dt", "note", "prod_standard"]


def status_rows(articles: DataFrame, alias_df: DataFrame) -> DataFrame:
    """Lines of the newest PP status article per plant and day, with the note
    under the date header and the use ('' when absent)."""
    arts = A.with_published(articles.where(F.col("report_type") == A.PP_STATUS))
    el = A.elements(arts).withColumn("raw_name", A.cell("石化名称"))
    el = canonicalise(named_rows(el), alias_df).withColumn("dt", F.col("report_day")) \
        .where(F.col("dt").isNotNull())
    el = number_lines(newest_group_rows(el, STATUS_KEY, VERSION))
    date_header = F.try_element_at(F.filter(F.map_keys("cells"), is_date_header), F.lit(1))
    return el.select("prod_factory", "prod_line_id", "dt", *VERSION,
                     F.coalesce(F.try_element_at("cells", date_header), F.lit("")).alias("note"),
                     A.cell(USE_HEADER, "").alias("prod_standard"))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, alias_df: DataFrame,
                table_dir: str) -> None:
    with computed_once(status_rows(batch, alias_df), "status-batch") as incoming:
        months = batch_months(incoming)
        if not months:
            return
        stored = read_months(spark, table_dir, months)
        # a replayed batch brings rows already stored; keep each once
        rows = incoming if stored is None else stored.unionByName(incoming).distinct()
        replace_months(spark, newest_group_rows(rows, STATUS_KEY, VERSION), table_dir, [*STATUS_KEY, "prod_line_id"])


def load_status_stream(spark: SparkSession, source_dir: str, alias_df: DataFrame, table_dir: str,
                       checkpoint: str, max_files: int = MAX_FILES) -> None:
    stream = file_stream(spark, source_dir, max_files)
    run_available(stream, lambda df, bid: merge_batch(spark, df, bid, alias_df, table_dir), checkpoint)


def read_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_keyed(spark, table_dir).select(*STATUS_COLUMNS)
