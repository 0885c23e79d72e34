"""The whole daily run: every job computed from the current input and stored in its table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from resinflow.operators.upsert import upsert_table
from resinflow.plans import loads, margins, market
from resinflow.session import scratch_path

JOBS = ["spot_price_load", "operating_rate_load", "pe_plant_status", "stretch_film_prices", "farm_film_prices",
        "pe_production_shares", "auction_results", "pp_plant_status", "pp_production_shares", "film_closing_prices",
        "feedstock_prices", "supply_chain_margins", "futures_spreads"]


def store_job(spark: SparkSession, tables_dir: str, name: str, target: str) -> dict:
    """Compute job ``name``, store its rows in the table at ``target`` and
    return their number and span of days, counted while they are computed.

    Rows are complete before the target is touched, so a job that fails leaves
    its table as it was. Keyed tables are upserted; the spread table is replaced.
    """
    seen = Observation()
    counts = [F.count("*").alias("n_rows"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")]
    if name == "futures_spreads":
        rows, staged = market.futures_spreads(spark, tables_dir), scratch_path(spark, name)
        rows.observe(seen, *counts).write.parquet(staged)
        spark.read.schema(rows.schema).parquet(staged).write.mode("overwrite").parquet(target)
    elif name == "supply_chain_margins":
        upsert_table(spark, margins.supply_chain_margins(spark, tables_dir).observe(seen, *counts), margins.MARGIN_KEY, target)
    else:
        spec = loads.KEYED[name]
        upsert_table(spark, loads.keyed_rows(spark, tables_dir, name).observe(seen, *counts),
                     spec.merge_key or spec.hash_columns, target, insert_only=spec.insert_only)
    return seen.get


def market_data_refresh(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run all ``JOBS`` in order, each into its table under ``target_dir``, and
    report what each gave. A failed job is logged and the others go on."""
    target_dir = target_dir or scratch_path(spark, "market-tables")
    report = []
    for position, name in enumerate(JOBS, 1):
        try:
            found = store_job(spark, tables_dir, name, f"{target_dir}/{name}")
            report.append((position, name, 0, found["n_rows"], found["first_dt"], found["last_dt"]))
        except Exception:  # whatever stops one job must not stop the run
            logging.getLogger(__name__).exception("job %s failed; its table stays as it was", name)
            report.append((position, name, 1, None, None, None))
    return spark.createDataFrame(report, "position int, job string, failed int, n_rows long, first_dt date, last_dt date")
