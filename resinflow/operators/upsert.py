"""Keyed upserts: matched keys are updated, new keys inserted, nothing deleted.

``upsert`` computes the merge as a DataFrame; ``upsert_table`` applies it to a
month-partitioned Parquet table, rewriting only the months a batch touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.operators.versions import newest_per_key
from resinflow.session import scratch_path


def upsert(target: DataFrame, source: DataFrame, key: list[str], update: list[str] | None = None,
           run_ts: Column | None = None, source_order: list[Column] | None = None,
           insert_only: list[str] | None = None, reject_null_keys: bool = False) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    * a NULL in a key column matches NULL, unless ``reject_null_keys`` drops
      source rows that hold one;
    * one source row is kept per key (first by ``source_order``);
    * matched keys take every column in ``update`` from the source, even NULL
      (default: all non-key columns); other columns keep the target's value;
    * unmatched source keys are inserted; target keys absent from the source
      are kept unchanged;
    * ``update_time`` is set to ``run_ts`` on inserted and changed rows and
      kept otherwise; ``insert_only`` columns (e.g. ``create_time``) keep the
      target's value on a match.

    Re-running with the same source and ``run_ts`` gives the same table.
    """
    cols = [c for c in target.columns if c not in ("update_time",)]
    non_key = [c for c in cols if c not in key]
    update = non_key if update is None else update
    insert_only = insert_only or []
    run_ts = run_ts if run_ts is not None else F.current_timestamp().cast("timestamp_ntz")
    src = newest_per_key(source.select(*cols), key, source_order or [F.lit(1)], drop_null_keys=reject_null_keys)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = src.withColumn("_in_src", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in key]
    joined = t.join(s, cond, "full_outer")
    matched = F.col("s._in_src").isNotNull() & F.col("t._in_target").isNotNull()
    out = []
    changed = F.lit(False)
    for c in cols:
        if c in key:
            out.append(F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}")).alias(c))
        elif c in update and c not in insert_only:
            out.append(F.when(F.col("s._in_src").isNotNull(), F.col(f"s.{c}"))
                       .otherwise(F.col(f"t.{c}")).alias(c))
            changed = changed | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
        else:
            out.append(F.when(matched | F.col("s._in_src").isNull(), F.col(f"t.{c}"))
                       .otherwise(F.col(f"s.{c}")).alias(c))
    new_row = F.col("s._in_src").isNotNull() & ~matched
    upd = F.when(new_row | (matched & changed), run_ts)
    if "update_time" in target.columns:
        upd = upd.otherwise(F.col("t.update_time"))
    return joined.select(*out, upd.alias("update_time"))


MONTH_PARTITION = "dt_month"  # partition column of keyed tables: first day of the row's month


def read_keyed(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """A keyed table's rows (without its partition column), or None when the
    table does not exist yet."""
    try:
        return spark.read.parquet(table_dir).drop(MONTH_PARTITION)
    except AnalysisException:
        return None


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created (never a caller's path)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


@contextmanager
def computed_once(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """``rows`` written under the shared checkpoint folder and read from there, so that several steps can use them.
    The written copy is removed at the end."""
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, name)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        _remove_own_folder(spark, path)


def batch_months(rows: DataFrame, date_column: str = "dt") -> list:
    """The distinct months of a batch's rows (at most one per calendar
    month, so collecting them is bounded by the calendar, not the data)."""
    month = F.trunc(F.col(date_column), "MM")
    return [r[0] for r in rows.select(month.alias("m")).where("m IS NOT NULL").distinct().collect()]


def read_months(spark: SparkSession, table_dir: str, months: list) -> DataFrame | None:
    """The stored rows of the given months and those without a date (only
    their partitions are read), or None when the table does not exist yet."""
    if read_keyed(spark, table_dir) is None:
        return None
    return spark.read.parquet(table_dir).where(F.col(MONTH_PARTITION).isin(months) | F.col(MONTH_PARTITION).isNull()).drop(MONTH_PARTITION)


def replace_months(spark: SparkSession, merged: DataFrame, table_dir: str, key: list[str], date_column: str = "dt") -> None:
    """Write ``merged`` over the months it holds, leaving other months alone.

    Every file covers its own range of the table's ``key`` and is sorted by it,
    the date last, so that reading one series skips most of the table. Files
    follow the ranges, so a large month is split across tasks.

    ``merged`` is staged under the shared checkpoint folder first, so the
    write never overwrites files the same plan reads; a failure before the
    final write leaves the table as it was.
    """
    order = [MONTH_PARTITION, *(c for c in key if c != date_column), date_column]
    with computed_once(merged.withColumn(MONTH_PARTITION, F.trunc(F.col(date_column), "MM")), "merge-staging") as rows:
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_PARTITION).parquet(table_dir)


def upsert_table(spark: SparkSession, rows: DataFrame, key: list[str], table_dir: str,
                 update: list[str] | None = None, run_ts: Column | None = None,
                 insert_only: list[str] | None = None, date_column: str = "dt") -> DataFrame:
    """Upsert ``rows`` into the keyed Parquet table at ``table_dir`` and
    return the table.

    The table is partitioned by the month of ``date_column`` (a key column).
    Only the months the batch touches are read (partition pruning on the
    batch's months), merged and rewritten with dynamic partition overwrite;
    other months are not touched, so a daily batch costs its own months, not
    the table's history. Re-running a batch with the same ``run_ts`` gives the
    same table. The returned DataFrame lists the table's files as of this
    write; read the table again after a later upsert.

    The batch is computed once: it is staged under the shared checkpoint
    folder, and its months and rows are read from there.
    """
    with computed_once(rows, "batch") as rows:
        stored = read_months(spark, table_dir, batch_months(rows, date_column))
        if stored is None:
            stored = rows.withColumn("update_time", F.lit(None).cast("timestamp_ntz")).limit(0)
        merged = upsert(stored, rows, key, update, run_ts, insert_only=insert_only)
        replace_months(spark, merged, table_dir, key, date_column)
    stored = read_keyed(spark, table_dir)
    return spark.createDataFrame([], merged.schema) if stored is None else stored  # an empty batch makes no table
