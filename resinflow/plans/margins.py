"""Polyolefin supply-chain margins and price biases.

Three panels are aligned on the market's days: the market feed (with the
exchange rate carried forward and the VAT factor), spot prices from the
workbooks and scraped prices. Each margin is a named arithmetic formula over
panel columns. Results are stored long as ``(po_code, dt, po_profit)``
together with their inputs; missing inputs remove only the results that use
them, and magnitudes of 9e8 or more are dropped as placeholders.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.functions.hashkey import with_hashkey
from resinflow.operators.pivot import pivot_series, unpivot_values
from resinflow.operators.upsert import upsert_table
from resinflow.plans.market import PANEL_CODES, market_panel
from resinflow.plans.scraped import scraped_margin_inputs
from resinflow.plans.spot import spot_margin_inputs
from resinflow.session import scratch_path
from resinflow.sources.tables import read_table

RESULT_GUARD = 9e8
# Spot series codes (from the workbooks) used by the formulas.
SPOT_CODES = ["domestic_north_pe_lldpe_film_daily_low", "domestic_east_pe_lldpe_film_daily_low",
              "import_east_pe_lldpe_film_daily_low", "cfr_pe_lldpe_film_daily_low",
              "domestic_north_pe_ldpe_film_daily_low", "domestic_east_pp_yarn_daily_low"]
# Scraped price codes used by the formulas.
SCRAPED_CODES = ["pe_zsgy_bd_gybtmyjzl", "pe_zsdy_ly_whhbskl", "pe_stretch_film", "mulch_film",
                 "double_membrane_film", "pp_propene_jz_price", "pp_zs_ly_btmyzyjpcl", "pp_powder_jz_price",
                 "bopp_light_membrane", "adhesive_jumbo_roll"]

# Short names used in the formulas below.
NAMES = {
    "FX": "M0067855", "VAT": "vat_rates",
    "NPE": "domestic_north_pe_lldpe_film_daily_low", "EPE": "domestic_east_pe_lldpe_film_daily_low",
    "IPE": "import_east_pe_lldpe_film_daily_low", "CPE": "cfr_pe_lldpe_film_daily_low",
    "NLD": "domestic_north_pe_ldpe_film_daily_low", "EPP": "domestic_east_pp_yarn_daily_low",
}

# Margin formulas (Spark SQL over panel columns); try_divide gives NULL on a
# zero divisor.
FORMULAS = {
    "oil_pe_profit": "NPE - (((S5111905 + 4) * 7.3 * FX * VAT + 685) * 1.3 + 560)",
    "mto_pe_profit": "EPE - 2.9 * S5443799 - 1250",
    "ethylene_pe_profit": "FX * (S5431475 - S5400550 - 150)",
    "import_pe_profit": "IPE - (FX * CPE * VAT * 1.065 + 150)",
    "export_pe_profit": "S5431478 - try_divide(try_divide(EPE, FX), VAT) - 30",
    "pe_price_bias": "EPE - M0066351",
    "oil_pp_profit": "EPP - (((S5111905 + 4) * 7.35 * FX * VAT + 585) * 1.35 + 500)",
    "mto_pp_profit": "EPP - 2.9 * S5443799 - 1250",
    "pdh_pp_profit": "EPP - ((1.2 * S5122021 + 200) * VAT * FX * 1.01 + 800)",
    "import_pp_profit": "EPP - (S5431502 * FX * VAT * 1.065 + 150)",
    "export_pp_profit": "S5431505 - try_divide(try_divide(EPP, FX), VAT) - 30",
    "pp_price_bias": "EPP - S0203118",
    "lldpe_zsgy_bd_bias": "NPE - pe_zsgy_bd_gybtmyjzl",
    "lldpe_zsdy_ly_bias": "NPE - pe_zsdy_ly_whhbskl",
    "pe_stretch_film_profit": "pe_stretch_film - NPE - 1600",
    "mulch_film_profit": "try_divide(mulch_film, 0.915) - NPE - 1000",
    "double_membrane_film_profit": "try_divide(double_membrane_film, 0.915) - 0.6 * NPE - 0.4 * NLD - 1500",
    "propylene_pp_profit": "EPP - pp_propene_jz_price - 800",
    "pp_yarn_recycled_materials_bias": "EPP - pp_zs_ly_btmyzyjpcl",
    "pp_yarn_powder_bias": "EPP - pp_powder_jz_price",
    "bopp_pp_profit": "bopp_light_membrane - EPP - 1400",
    "adhesive_jumbo_roll_profit": "adhesive_jumbo_roll - (bopp_light_membrane + S5443282) / 2 - 600",
}

METHANOL = ["mto_pe_profit", "mto_pp_profit"]
OIL_CRACKING = ["oil_pe_profit", "oil_pp_profit"]
FILM_PROCESSING = ["pe_stretch_film_profit", "mulch_film_profit", "double_membrane_film_profit",
                   "bopp_pp_profit", "adhesive_jumbo_roll_profit"]
IMPORT_EXPORT = ["import_pe_profit", "export_pe_profit", "import_pp_profit", "export_pp_profit"]


def spot_panel(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """One row per day with a spot price, one column per code that the formulas use."""
    spot = spot_margin_inputs(spark, tables_dir)
    if start is not None:
        spot = spot.where(F.col("dt") >= F.lit(start).cast("date"))
    return pivot_series(spot, "dt", "icis_code", "icis_price", SPOT_CODES, "spot prices")


def margin_panel(spark: SparkSession, tables_dir: str, start: str | None = None,
                 seed_fx: bool = False) -> DataFrame:
    """Market, spot and scraped panels aligned on the market's days."""
    market = market_panel(spark, tables_dir, start, seed_fx)
    scraped = scraped_margin_inputs(spark, tables_dir, start)
    scraped_wide = pivot_series(scraped, "dt", "po_code", "price", SCRAPED_CODES, "scraped prices")
    return market.join(spot_panel(spark, tables_dir, start), "dt", "left").join(scraped_wide, "dt", "left")


def formula_column(sql: str) -> Column:
    """A formula with its short names expanded to panel columns."""
    for short, col in NAMES.items():
        sql = re.sub(rf"\b{short}\b", f"`{col}`", sql)
    return F.expr(sql)


def apply_formulas(panel: DataFrame, names: list[str]) -> DataFrame:
    return panel.withColumns({n: formula_column(FORMULAS[n]) for n in names})


def to_long(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Store results long, keeping rows with a value below the guard."""
    long = unpivot_values(panel, ["dt"], columns, "po_code", "po_profit")
    return long.where(F.col("po_profit").isNotNull() & (F.abs("po_profit") < RESULT_GUARD)) \
        .select("po_code", "dt", "po_profit")


def margins(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    return to_long(apply_formulas(margin_panel(spark, tables_dir), names), names)


def methanol_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily methanol-to-olefin margins for PE and PP."""
    return margins(spark, tables_dir, METHANOL)


def oil_cracking_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily oil-based PE and PP production margins."""
    return margins(spark, tables_dir, OIL_CRACKING)


def film_processing_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily film processing margins over resin prices."""
    return margins(spark, tables_dir, FILM_PROCESSING)


def import_export_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily import and export arbitrage margins for PE and PP."""
    return margins(spark, tables_dir, IMPORT_EXPORT)


STORED_INPUTS = PANEL_CODES + ["vat_rates"] + SPOT_CODES + SCRAPED_CODES
MARGIN_KEY = ["po_code", "dt"]


def supply_chain_margins(spark: SparkSession, tables_dir: str, start: str | None = None,
                         seed_fx: bool = False) -> DataFrame:
    """All margins and price biases stored long with their inputs, keyed by
    a hashkey of code and day (day written bare as yyyyMMdd)."""
    panel = apply_formulas(margin_panel(spark, tables_dir, start, seed_fx), list(FORMULAS))
    long = to_long(panel, STORED_INPUTS + list(FORMULAS))
    return with_hashkey(long, MARGIN_KEY, bare_dates=True)


def _store(spark: SparkSession, rows: DataFrame, target_path: str | None, run_ts: Column | None) -> DataFrame:
    """Upsert ``rows`` into the keyed margin table at ``target_path``."""
    return upsert_table(spark, rows, MARGIN_KEY, target_path or scratch_path(spark, "margins"), run_ts=run_ts)


def margin_backfill(spark: SparkSession, tables_dir: str, target_path: str | None = None,
                    run_ts: Column | None = None) -> DataFrame:
    """Recompute all margins over the whole history and upsert them."""
    return _store(spark, supply_chain_margins(spark, tables_dir), target_path, run_ts)


LOOKBACK_DAYS = 30


def default_run_date(spark: SparkSession, tables_dir: str) -> str:
    """The day after the newest day any margin-input code is quoted: the run
    date of a daily refresh over this feed. Today if there is no quote."""
    last = read_table(spark, tables_dir, "market_series").where(F.col("wind_code").isin(PANEL_CODES)) \
        .agg(F.max("dt")).first()[0]
    return str(last + _dt.timedelta(days=1) if last else _dt.date.today())


def margin_refresh_lookback(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                            days: int = LOOKBACK_DAYS, target_path: str | None = None,
                            run_ts: Column | None = None) -> DataFrame:
    """Recompute margins for the ``days`` days before the run date, with the
    exchange rate seeded from the last earlier quote, and upsert them."""
    as_of = as_of or default_run_date(spark, tables_dir)
    start = str(_dt.date.fromisoformat(as_of) - _dt.timedelta(days=days))
    rows = supply_chain_margins(spark, tables_dir, start=start, seed_fx=True)
    return _store(spark, rows.where(F.col("dt") < F.lit(as_of).cast("date")), target_path, run_ts)
