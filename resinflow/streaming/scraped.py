"""Continuous landing of scraped quotes as crawl files arrive.

Every micro-batch is cleaned like the batch landing job, de-duplicated within
itself and against quotes already landed (read only for the batch's months),
then appended in the batch landing's layout: valid quotes under
``landing=quotes/``, invalid ones under the quarantine ``landing=quarantine/``,
both by month. Replaying a batch appends nothing twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.plans.scraped import SCRAPED_COLUMNS, deal_by_month, month_rows, read_landed_quotes, write_landed
from resinflow.streaming.runner import MAX_FILES, file_stream, run_available


def landed_in(spark: SparkSession, out_dir: str, months: list[date | None]) -> DataFrame | None:
    """The landed quotes of the given months (only their partitions are read),
    None standing for quotes without a day, or None when nothing is landed yet."""
    try:
        landed = spark.read.parquet(out_dir)
    except AnalysisException:
        return None
    wanted = F.col("month").isin([m for m in months if m is not None])
    return landed.where(wanted | F.col("month").isNull() if None in months else wanted)


def land_batch(spark: SparkSession, batch: DataFrame, out_dir: str) -> None:
    """Append the quotes of ``batch`` that are not landed yet, each once.

    They meet the landed ones in one shuffle by month, which also serves the write.
    The batch is read twice: to count the rows of its months, and to land it. The counts
    (one row per calendar month at most) are kept until then; landed quotes are counted
    by their partitions alone.
    """
    batch_rows = month_rows(batch).coalesce(1).cache()
    rows, quotes = batch_rows, batch.select(*SCRAPED_COLUMNS, F.lit(0).alias("landed"))
    seen = landed_in(spark, out_dir, [r.month for r in batch_rows.collect()])
    if seen is not None:
        seen_rows = seen.groupBy(F.col("month").cast("date").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
        rows = rows.unionByName(seen_rows).groupBy("month").agg(F.sum("rows").alias("rows"))
        quotes = quotes.unionByName(seen.select(*SCRAPED_COLUMNS, F.lit(1).alias("landed")))
    new = deal_by_month(quotes, rows).groupBy(*SCRAPED_COLUMNS, "month", "share").agg(F.max("landed").alias("landed")) \
        .where("landed = 0")
    write_landed(new, out_dir, "append")
    batch_rows.unpersist()


def land_scraped_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        max_files: int = MAX_FILES) -> None:
    """Land every crawl file now in ``source_dir`` that earlier runs have not."""
    stream = file_stream(spark, source_dir, max_files)
    run_available(stream, lambda df, batch_id: land_batch(spark, df, out_dir), checkpoint)


__all__ = ["land_batch", "land_scraped_stream", "read_landed_quotes"]

