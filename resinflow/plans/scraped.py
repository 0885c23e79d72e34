"""Scraped spot quotes: cleaning, de-duplication, daily summaries and the
scraped price panel of the margin job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.functions.numbers import range_high_text, range_low_text, strip_ws, to_number
from resinflow.operators.versions import raise_if
from resinflow.session import scratch_path
from resinflow.sources.tables import read_table

ABOUT = "约"  # "about", a prefix some quotes carry
SCRAPED_COLUMNS = ["dt", "po_code", "prod_name", "prod_market", "prod_specifications", "prod_factory",
                   "prod_area", "prod_price", "plat_source_remark", "crawl_time"]


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Add ``low_price``, ``high_price`` and ``valid`` to scraped quotes.

    The price text is trimmed and a leading 约 removed; ``a-b`` splits at the
    first dash and a single number is both ends. A quote is valid when both
    ends are numbers and low <= high; otherwise both are NULL. Each step is
    its own projection so every text function runs once per row.
    """
    q = quotes.withColumn("_pt", strip_ws(F.regexp_replace(strip_ws(F.col("prod_price")), "^" + ABOUT, "")))
    q = q.withColumns({"_lo": to_number(range_low_text(F.col("_pt"))),
                       "_hi": to_number(range_high_text(F.col("_pt")))})
    q = q.withColumn("_ok", F.coalesce((F.col("_lo") <= F.col("_hi")), F.lit(False)))
    return q.withColumns({
        "low_price": F.when(F.col("_ok"), F.col("_lo")), "high_price": F.when(F.col("_ok"), F.col("_hi")),
        "valid": F.col("_ok").cast("int")}).drop("_pt", "_lo", "_hi", "_ok")


FACTORY_DAY = ["dt", "prod_name", "prod_factory"]
# The other columns, crawl time (the last) first: it seldom leaves texts to compare.
DETAILS = [name for name in reversed(SCRAPED_COLUMNS) if name not in FACTORY_DAY]


def distinct_clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct scraped quote with numeric low and high prices, and
    ``valid_so_far``: how many quotes of its factory, product and day are valid
    up to this one. The first valid one has 1.

    Nearly all quotes differ, so hashing them to find repeats would hold the
    whole input of a task, before the shuffle and again after it. Quotes are
    sorted instead, where repeats share the rank of the first.
    """
    quotes = read_table(spark, tables_dir, "scraped_prices").select(*SCRAPED_COLUMNS)
    order = Window.partitionBy(*FACTORY_DAY).orderBy(*DETAILS)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quotes = clean_quotes(quotes.repartition(*FACTORY_DAY)).withColumns({
        "valid_so_far": F.sum("valid").over(so_far), "_row": F.row_number().over(order), "_rank": F.rank().over(order)})
    return quotes.where("_row = _rank").drop("_row", "_rank")


LANDED_COLUMNS = SCRAPED_COLUMNS + ["low_price", "high_price", "valid"]
# Partition column of landed quotes: 'quotes' for valid rows, 'quarantine'
# for rows whose price could not be read.
LANDING = "landing"


def landing_kind() -> Column:
    return F.when(F.col("valid") == 1, F.lit("quotes")).otherwise(F.lit("quarantine"))


SHARE_ROWS = 2_000_000  # a month with more rows is split between tasks


def month_rows(quotes: DataFrame) -> DataFrame:
    """The number of ``rows`` in each ``month`` of ``quotes``."""
    return quotes.groupBy(F.trunc("dt", "MM").alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def deal_by_month(quotes: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Send equal quotes, and as far as it goes whole months, to the same task.

    Adds ``month`` and ``share``, the part of a large month that a row's hash
    puts it in. Rows can then be de-duplicated (by all columns, these two
    included) and written by month without being shuffled again. ``rows``
    holds the size of every month if it is known already.
    """
    rows = month_rows(quotes) if rows is None else rows
    shares = rows.select(F.col("month").alias("_month"), (F.col("rows") / SHARE_ROWS).cast("int").alias("_more"))
    return quotes.withColumn("month", F.trunc("dt", "MM")) \
        .join(F.broadcast(shares), F.col("month").eqNullSafe(F.col("_month"))) \
        .withColumn("share", F.pmod(F.xxhash64(*SCRAPED_COLUMNS), F.col("_more") + 1)) \
        .drop("_month", "_more").repartition("month", "share")


def land_scraped_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Land every distinct quote in one write, partitioned by landing kind and
    month: valid quotes under ``landing=quotes/``, unreadable prices under the
    quarantine ``landing=quarantine/``. Returns the landing folder.

    One write (instead of a filtered write per kind) cleans each row once:
    a filter on the validity flag would be pushed below the de-duplication
    with the whole cleaning expression inlined into it. Quotes are shuffled
    once, by month, for the de-duplication and the write together; a month has
    about one file, or several if it is large.
    """
    out_dir = out_dir or scratch_path(spark, "scraped")
    quotes = read_table(spark, tables_dir, "scraped_prices").select(*SCRAPED_COLUMNS)
    write_landed(deal_by_month(quotes).distinct(), out_dir, "overwrite")
    return out_dir


def write_landed(quotes: DataFrame, out_dir: str, mode: str) -> None:
    """Clean distinct quotes dealt by month and write them by landing kind and month."""
    clean_quotes(quotes).withColumn(LANDING, landing_kind()).select(*LANDED_COLUMNS, LANDING, "month") \
        .write.mode(mode).partitionBy(LANDING, "month").parquet(out_dir)


def read_landed_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Landed valid and quarantined quotes in the landing job's columns."""
    return spark.read.parquet(out_dir).select(*LANDED_COLUMNS)


def scraped_price_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every distinct scraped quote (valid ones by month, the rest to a
    quarantine) and return the landed rows."""
    return read_landed_quotes(spark, land_scraped_prices(spark, tables_dir, out_dir))


def scraped_price_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and product: lowest and highest valid price, quoting factories
    and quotes. Aggregated partially before the shuffle on (dt, prod_name).

    A factory counts at its first valid quote. Invalid quotes carry NULL
    prices, which the aggregates skip; counting only valid rows (instead of
    filtering first) keeps the price cleaning from being inlined into a
    pushed-down filter.
    """
    quotes = distinct_clean_quotes(spark, tables_dir)
    first_valid = (F.col("valid") == 1) & (F.col("valid_so_far") == 1)
    summary = quotes.groupBy("dt", "prod_name").agg(
        F.min("low_price").alias("min_low"), F.max("high_price").alias("max_high"),
        F.count(F.when(first_valid, F.col("prod_factory"))).alias("n_factories"), F.sum("valid").alias("n_quotes"))
    return summary.where(F.col("n_quotes") > 0)


def scraped_margin_inputs(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """One numeric price per day and margin-input code. Two different price
    texts for one day and code fail the job."""
    q = read_table(spark, tables_dir, "scraped_prices").where(F.col("po_code").isNotNull())
    if start is not None:
        q = q.where(F.col("dt") >= F.lit(start).cast("date"))
    q = q.select("dt", "po_code", "prod_price").distinct()
    per_key = q.groupBy("dt", "po_code").agg(F.count(F.lit(1)).alias("_n"),
                                             F.first("prod_price").alias("prod_price"))
    per_key = raise_if(per_key, F.col("_n") > 1, "two scraped prices for one day and code")
    return per_key.select("dt", "po_code", to_number(F.col("prod_price")).alias("price"))
