"""Crawled report articles of the PE and PP collections.

An article holds the rows of one web table in ``data_list``, an array of
``map<string,string>`` whose keys are the table headers in page order.
``report_type`` selects the layout. ``article_seq`` is collection order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resinflow.functions.dates import published_time
from resinflow.sources.tables import read_table

ARTICLE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("article_seq", T.LongType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("upload_time", T.StringType()),
    T.StructField("pub_time", T.StringType()),
    T.StructField("data_list", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])

COLLECTIONS = {"PE": "pe_reports", "PP": "pp_reports"}

# Report types (layouts) of the two collections.
PE_STATUS = "国内PE装置动态汇总"
PP_STATUS = "PP装置动态汇总"
PE_FILM_CLOSE = "塑膜收盘价格表"
PP_FILM_CLOSE = "塑膜收盘价格表"
PE_FARM_FILM = "农膜日评"
PE_SHARES = "国内石化PE生产比例汇总"
PP_SHARES = "国内石化PP生产比例汇总"
PE_AUCTION = "PE竞拍结果"
PE_INVENTORY = "石化库存"
PE_MAINTENANCE = "PE国内企业装置检修"
PP_MAINTENANCE = "国内PP装置检修"
PP_FEEDSTOCK = "聚丙烯粉料及上游丙烯价格一览"

TOTAL_ROW = "总计"  # summary rows of status and maintenance tables


def read_reports(spark: SparkSession, tables_dir: str, polymer: str,
                 report_type: str | None = None, blocked_links: Sequence[str] = ()) -> DataFrame:
    """One collection's articles, optionally of one report type, with
    ``published`` (local timestamp) and ``report_day`` added. Articles whose
    link is in ``blocked_links`` (known bad pages) are removed first, before
    any newest-version choice or fill."""
    df = read_table(spark, tables_dir, COLLECTIONS[polymer])
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in ARTICLE_SCHEMA.fields])
    if report_type is not None:
        df = df.where(F.col("report_type") == report_type)
    if blocked_links:
        df = df.where(~F.col("link").isin(list(blocked_links)))
    return with_published(df).withColumn("polymer", F.lit(polymer))


def with_published(df: DataFrame) -> DataFrame:
    pub = published_time(F.col("upload_time"), F.col("pub_time"))
    return df.withColumn("published", pub).withColumn("report_day", F.to_date(pub))


def read_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reports(spark, tables_dir, "PE").unionByName(read_reports(spark, tables_dir, "PP"))


def elements(articles: DataFrame) -> DataFrame:
    """One row per ``data_list`` element with its 1-based ``row_pos``; articles
    with an empty list emit nothing."""
    return articles.select(
        *[c for c in articles.columns if c != "data_list"],
        F.posexplode("data_list").alias("row_pos", "cells"),
    ).withColumn("row_pos", (F.col("row_pos") + 1).cast("int"))


def cell(name: str, default: str | None = None) -> Column:
    """Value of header ``name`` in the element's cells, ``default`` if absent."""
    v = F.try_element_at(F.col("cells"), F.lit(name))
    return F.coalesce(v, F.lit(default)) if default is not None else v


def first_entry(cells: Column | None = None) -> tuple[Column, Column]:
    """First key and first value of a map, where date-keyed layouts keep the date."""
    cells = F.col("cells") if cells is None else cells
    entry = F.try_element_at(F.map_entries(cells), F.lit(1))
    return entry.getField("key"), entry.getField("value")


def header_entries(df: DataFrame, pred) -> DataFrame:
    """One row per cell of each element whose header satisfies ``pred`` (a
    function of the header column), with ``header``, ``value`` and the cell's
    1-based ``col_pos`` among the kept cells."""
    arr = F.filter(F.map_entries(F.col("cells")), lambda e: pred(e.getField("key")))
    return df.select("*", F.posexplode(arr).alias("col_pos", "e")).select(
        *df.columns, (F.col("col_pos") + 1).alias("col_pos"),
        F.col("e.key").alias("header"), F.col("e.value").alias("value"))
