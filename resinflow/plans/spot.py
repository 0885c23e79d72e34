"""Spot prices from saved price workbooks.

A workbook is stored one sheet row per table row: rows 1-11 are a preamble,
row 12 the header (column B is ``Date``, C onward series labels), then daily
rows, then an 11-row footer. Books overlap in time; the most recently saved
book wins for a label and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.functions import labels as L
from resinflow.functions.dates import workbook_date
from resinflow.functions.hashkey import with_hashkey
from resinflow.functions.numbers import to_number
from resinflow.operators.upsert import upsert
from resinflow.operators.versions import newest_per_key
from resinflow.sources.tables import read_table

HEADER_ROW = 12
FOOTER_ROWS = 11
DATE_COLUMN = "B"
IGNORED_COLUMN = "A"
SPOT_GUARD = 8.1e10  # larger magnitudes are placeholders, not prices


def workbook_cells(books: DataFrame, last_n: int | None = None) -> DataFrame:
    """One row per numeric data cell: ``book_id, saved_at, row_pos, letter,
    label, dt, value``. Each book's last row, which places the footer, and its
    header labels are joined to its rows before these are split into cells."""
    header = F.collect_list(F.when(F.col("row_pos") == HEADER_ROW, F.col("cells")))
    layout = books.groupBy("book_id").agg(F.max("row_pos").alias("_last"),
                                          F.try_element_at(header, F.lit(1)).alias("_labels"))
    rows = books.join(layout, "book_id")
    data_end = F.col("_last") - FOOTER_ROWS
    is_data = (F.col("row_pos") > HEADER_ROW) & (F.col("row_pos") <= data_end)
    if last_n is not None:
        is_data = is_data & (F.col("row_pos") > data_end - last_n)
    priced = F.map_filter("cells", lambda k, v: ~k.isin(IGNORED_COLUMN, DATE_COLUMN))
    cells = F.transform(F.map_entries(priced), lambda e: F.struct(
        e.getField("key").alias("letter"), F.try_element_at(F.col("_labels"), e.getField("key")).alias("label"),
        e.getField("value").alias("text")))
    data = rows.where(is_data).select(
        "book_id", "saved_at", "row_pos",
        workbook_date(F.try_element_at("cells", F.lit(DATE_COLUMN))).alias("dt"),
        F.inline(cells))
    return data.withColumn("value", to_number(F.col("text"))).drop("text") \
        .where(F.col("dt").isNotNull() & F.col("label").isNotNull() & F.col("value").isNotNull())


def spot_quotes(books: DataFrame, last_n: int | None = None) -> DataFrame:
    """One price per label and day: the most recently saved book wins (then
    the greatest book id)."""
    cells = workbook_cells(books, last_n)
    win = newest_per_key(cells, ["label", "dt"], [F.col("saved_at").desc(), F.col("book_id").desc(),
                                                  F.col("row_pos").desc(), F.col("letter")])
    return win.select(F.col("label").alias("icis_column_name"), "dt", F.col("value").alias("icis_price"))


def describe(quotes: DataFrame, names: DataFrame) -> DataFrame:
    """Add names (a dimension, broadcast after a size check), unit, price, quote type and frequency."""
    lbl = F.col("icis_column_name")
    names = names.select("icis_column_name", "mapping_eng_column_name", "mapping_chn_column_name")
    return quotes.join(names, "icis_column_name", "left").select(
        "icis_column_name", "dt", "icis_price",
        F.coalesce("mapping_eng_column_name", F.lit("")).alias("mapping_eng_column_name"),
        F.coalesce("mapping_chn_column_name", F.lit("")).alias("mapping_chn_column_name"),
        L.unit(lbl).alias("prod_unit"), L.price_type(lbl).alias("price_type"),
        L.quote_type(lbl).alias("quote_type"), L.frequency(lbl).alias("original_frequency"))


def spot_price_load(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Long daily spot price per labelled quote, enriched with names and
    descriptors. ``n`` keeps each book's last ``n`` data rows (default all)."""
    books = read_table(spark, tables_dir, "spot_workbooks")
    return describe(spot_quotes(books, n), read_table(spark, tables_dir, "series_names"))


SPOT_KEY = ["icis_column_name", "dt"]


def keyed_hashkeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business hashkey of every spot price row."""
    rows = spot_price_load(spark, tables_dir).select(*SPOT_KEY)
    return with_hashkey(rows, SPOT_KEY)


def spot_margin_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spot price per mapped series code, with the magnitude guard."""
    rows = spot_price_load(spark, tables_dir).where(F.col("mapping_eng_column_name") != "")
    rows = newest_per_key(rows.withColumnRenamed("mapping_eng_column_name", "icis_code"),
                          ["dt", "icis_code"], [F.col("icis_column_name")])
    return rows.select("dt", "icis_code",
                       F.when(F.abs("icis_price") <= SPOT_GUARD, F.col("icis_price")).alias("icis_price"))


def merge_spot_prices(target: DataFrame, source: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Upsert a batch of spot prices into the keyed spot price table."""
    return upsert(target, source, SPOT_KEY, run_ts=run_ts, reject_null_keys=True)


def spot_price_merge(spark: SparkSession, tables_dir: str, cut: str = "2023-01-01 00:00",
                     out_dir: str | None = None) -> DataFrame:
    """Books saved before ``cut`` form the stored table; later books are a new
    batch, landed and upserted into it. The merged table is written to a new
    location and returned with ``from_source`` marking keys the batch supplied."""
    from resinflow.session import scratch_path
    out_dir = out_dir or scratch_path(spark, "spot-merge")
    books = read_table(spark, tables_dir, "spot_workbooks")
    names = read_table(spark, tables_dir, "series_names")
    cut_ts = F.to_timestamp(F.lit(cut))
    target = with_hashkey(describe(spot_quotes(books.where(F.col("saved_at") < cut_ts)), names), SPOT_KEY)
    source = with_hashkey(describe(spot_quotes(books.where(F.col("saved_at") >= cut_ts)), names), SPOT_KEY)
    target.withColumn("update_time", F.lit(None).cast("timestamp_ntz")) \
        .write.mode("overwrite").parquet(f"{out_dir}/stored")
    stored = spark.read.parquet(f"{out_dir}/stored")
    # the batch is landed once, so the merge and the source-key marker read
    # it instead of parsing the workbooks twice
    source.write.mode("overwrite").parquet(f"{out_dir}/batch")
    batch = spark.read.parquet(f"{out_dir}/batch")
    merged = merge_spot_prices(stored, batch)
    merged.write.mode("overwrite").parquet(f"{out_dir}/merged")
    result = spark.read.parquet(f"{out_dir}/merged")
    keys = batch.select(*SPOT_KEY).withColumn("from_source", F.lit(1))
    return result.join(keys, SPOT_KEY, "left").select(
        *SPOT_KEY, "icis_price", F.coalesce("from_source", F.lit(0)).alias("from_source"))
