"""Keyed loads: each job's rows get their business hashkey and are upserted
into the job's keyed table, updating matched keys and inserting new ones.

``KEYED`` lists, per job, the business key (in hashkey order) and how a
repeat load treats the stored row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.functions.hashkey import with_hashkey
from resinflow.operators.upsert import upsert_table
from resinflow.plans import maintenance, plants, rates, reports, spot
from resinflow.session import scratch_path


@dataclass(frozen=True)
class Keyed:
    job: Callable[[SparkSession, str], DataFrame]
    hash_columns: list[str]
    merge_key: list[str] | None = None  # defaults to the hash columns
    constants: dict[str, str] = field(default_factory=dict)  # key columns the job's rows lack
    insert_only: list[str] = field(default_factory=list)
    bare_dates: bool = False


KEYED = {
    "spot_price_load": Keyed(spot.spot_price_load, ["icis_column_name", "dt"]),
    "operating_rate_load": Keyed(rates.operating_rate_load, ["dt", "po_type", "prod_name", "prod_standard"]),
    "stretch_film_prices": Keyed(reports.stretch_film_prices,
                                 ["dt", "prod_name", "prod_standard", "prod_unit"]),
    "farm_film_prices": Keyed(reports.farm_film_prices, ["dt", "prod_name", "prod_province"]),
    "pe_production_shares": Keyed(reports.pe_production_shares,
                                  ["dt", "type_name", "prod_standard", "parent_category"],
                                  constants={"type_name": "国内石化PE生产比例汇总"}),
    "pp_production_shares": Keyed(reports.pp_production_shares,
                                  ["dt", "type_name", "parent_category", "prod_standard"],
                                  constants={"type_name": "国内石化PP生产比例汇总"}),
    "auction_results": Keyed(reports.auction_results,
                             ["dt", "type_name", "prod_brand", "delivery_place", "transaction_price", "url_link",
                              "pending_order_amount", "trading_amount", "turnover_rate"]),
    "film_closing_prices": Keyed(reports.film_closing_prices, ["dt", "prod_name", "prod_thicknesses", "prod_unit"]),
    "feedstock_prices": Keyed(reports.feedstock_prices, ["dt", "prod_name", "prod_area", "prod_unit"]),
    "producer_inventory": Keyed(reports.producer_inventory, ["url_link", "type_name", "dt"],
                                merge_key=["dt", "type_name"], constants={"type_name": "石化库存"},
                                insert_only=["create_time"]),
    "pe_plant_status": Keyed(plants.pe_plant_status, ["dt", "prod_line_id", "prod_factory", "po_type", "prod_remark"],
                             merge_key=["dt", "prod_line_id", "prod_factory", "po_type"]),
    "pp_plant_status": Keyed(plants.pp_plant_status, ["dt", "prod_line_id", "prod_factory", "po_type", "prod_remark"],
                             merge_key=["dt", "prod_line_id", "prod_factory", "po_type"]),
    "pe_maintenance_losses": Keyed(maintenance.pe_maintenance_losses,
                                   ["dt", "loss_month", "prod_factory", "po_type", "prod_line_name",
                                    "maintenance_start_dt"]),
    "pp_maintenance_losses": Keyed(maintenance.pp_maintenance_losses,
                                   ["dt", "loss_month", "prod_factory", "po_type", "prod_line_name",
                                    "maintenance_start_dt", "annual_prod_capacity"]),
}


def keyed_rows(spark: SparkSession, tables_dir: str, name: str, run_ts: Column | None = None,
               **parameters: object) -> DataFrame:
    """A job's rows with its key constants, audit time and hashkey.
    ``parameters`` are the job's own, such as ``as_of``, the run date of the
    jobs that fill to one (default: today)."""
    spec = KEYED[name]
    rows = spec.job(spark, tables_dir, **parameters).drop("hashkey")
    rows = rows.withColumns({k: F.lit(v) for k, v in spec.constants.items()})
    if spec.insert_only:
        ts = run_ts if run_ts is not None else F.current_timestamp().cast("timestamp_ntz")
        rows = rows.withColumns({c: ts for c in spec.insert_only})
    return with_hashkey(rows, spec.hash_columns, spec.bare_dates)


def load(spark: SparkSession, tables_dir: str, name: str, table_dir: str,
         run_ts: Column | None = None, **parameters: object) -> DataFrame:
    """Upsert job ``name``'s rows into its keyed table at ``table_dir``."""
    spec = KEYED[name]
    rows = keyed_rows(spark, tables_dir, name, run_ts, **parameters)
    return upsert_table(spark, rows, spec.merge_key or spec.hash_columns, table_dir, run_ts=run_ts,
                        insert_only=spec.insert_only)


def _loading(name: str) -> Callable[..., DataFrame]:
    """The job ``name`` as one step that also loads its keyed table (a new one by default) and returns the job's columns.
    Further arguments are the job's own parameters."""
    def run(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
            run_ts: Column | None = None, **parameters: object) -> DataFrame:
        columns = KEYED[name].job(spark, tables_dir).columns
        return load(spark, tables_dir, name, table_dir or scratch_path(spark, name), run_ts, **parameters).select(*columns)

    run.__name__ = name
    return run


spot_price_load = _loading("spot_price_load")
operating_rate_load = _loading("operating_rate_load")
stretch_film_prices = _loading("stretch_film_prices")
farm_film_prices = _loading("farm_film_prices")
pe_production_shares = _loading("pe_production_shares")
pp_production_shares = _loading("pp_production_shares")
auction_results = _loading("auction_results")
film_closing_prices = _loading("film_closing_prices")
feedstock_prices = _loading("feedstock_prices")
producer_inventory = _loading("producer_inventory")
