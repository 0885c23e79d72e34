"""Choosing the newest version of keyed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: list[str], order: list[Column],
                   drop_null_keys: bool = False) -> DataFrame:
    """Keep, per key, the one row that sorts first by ``order`` (give
    descending columns for "newest").

    NULL key values form their own group unless ``drop_null_keys``. The window
    is partitioned by the keys; Spark plans a partial ``WindowGroupLimit``
    before the shuffle, so each map task sends at most one row per key and a
    hot key costs no more than any other.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df
    if drop_null_keys:
        out = out.dropna(subset=keys)
    return out.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def newest_group_rows(df: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """Keep every row of the newest version per key, where a version is the
    tuple ``version`` (compared descending, NULL lowest). Used when one article
    supplies many rows for a key and the whole newest article must win.

    The newest version per key is an aggregation (combined before its
    shuffle), and the rows are kept by a semi join on key and version, so a
    key whose newest version holds very many rows is a skewed join partition
    that adaptive execution splits, not one window task. NULL keys and
    versions match themselves.
    """
    newest = df.groupBy(*keys).agg(F.max(F.struct(*version)).alias("_v")).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        *[F.col("_v").getField(v).alias(f"_version{j}") for j, v in enumerate(version)])
    rows = df.alias("_rows")
    same = [F.col(f"_rows.{k}").eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)] \
        + [F.col(f"_rows.{v}").eqNullSafe(F.col(f"_version{j}")) for j, v in enumerate(version)]
    return rows.join(newest, same, "left_semi")


def raise_if(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Fail the job at run time when ``condition`` holds on any row.

    The check sits in a filter so the optimizer cannot prune it away.
    """
    return df.where(F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)))
