"""Margin jobs checked against a plain pandas recomputation of the same
business rules, and the keyed loads against round trips."""

import datetime as dt
import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from resinflow.plans import margins
from resinflow.plans.market import PANEL_CODES
from resinflow.plans.scraped import scraped_margin_inputs
from resinflow.plans.spot import spot_margin_inputs

# The margin formulas written out once more, independently of the library's
# SQL text, over a pandas panel ``p``.
FX, VAT = "M0067855", "vat_rates"
NPE, EPE = "domestic_north_pe_lldpe_film_daily_low", "domestic_east_pe_lldpe_film_daily_low"
IPE, CPE = "import_east_pe_lldpe_film_daily_low", "cfr_pe_lldpe_film_daily_low"
NLD, EPP = "domestic_north_pe_ldpe_film_daily_low", "domestic_east_pp_yarn_daily_low"
BRUTE = {
    "oil_pe_profit": lambda p: p[NPE] - (((p.S5111905 + 4) * 7.3 * p[FX] * p[VAT] + 685) * 1.3 + 560),
    "mto_pe_profit": lambda p: p[EPE] - 2.9 * p.S5443799 - 1250,
    "ethylene_pe_profit": lambda p: p[FX] * (p.S5431475 - p.S5400550 - 150),
    "import_pe_profit": lambda p: p[IPE] - (p[FX] * p[CPE] * p[VAT] * 1.065 + 150),
    "export_pe_profit": lambda p: p.S5431478 - (p[EPE] / p[FX]) / p[VAT] - 30,
    "pe_price_bias": lambda p: p[EPE] - p.M0066351,
    "oil_pp_profit": lambda p: p[EPP] - (((p.S5111905 + 4) * 7.35 * p[FX] * p[VAT] + 585) * 1.35 + 500),
    "mto_pp_profit": lambda p: p[EPP] - 2.9 * p.S5443799 - 1250,
    "pdh_pp_profit": lambda p: p[EPP] - ((1.2 * p.S5122021 + 200) * p[VAT] * p[FX] * 1.01 + 800),
    "import_pp_profit": lambda p: p[EPP] - (p.S5431502 * p[FX] * p[VAT] * 1.065 + 150),
    "export_pp_profit": lambda p: p.S5431505 - (p[EPP] / p[FX]) / p[VAT] - 30,
    "pp_price_bias": lambda p: p[EPP] - p.S0203118,
    "lldpe_zsgy_bd_bias": lambda p: p[NPE] - p.pe_zsgy_bd_gybtmyjzl,
    "lldpe_zsdy_ly_bias": lambda p: p[NPE] - p.pe_zsdy_ly_whhbskl,
    "pe_stretch_film_profit": lambda p: p.pe_stretch_film - p[NPE] - 1600,
    "mulch_film_profit": lambda p: p.mulch_film / 0.915 - p[NPE] - 1000,
    "double_membrane_film_profit": lambda p: p.double_membrane_film / 0.915 - 0.6 * p[NPE] - 0.4 * p[NLD] - 1500,
    "propylene_pp_profit": lambda p: p[EPP] - p.pp_propene_jz_price - 800,
    "pp_yarn_recycled_materials_bias": lambda p: p[EPP] - p.pp_zs_ly_btmyzyjpcl,
    "pp_yarn_powder_bias": lambda p: p[EPP] - p.pp_powder_jz_price,
    "bopp_pp_profit": lambda p: p.bopp_light_membrane - p[EPP] - 1400,
    "adhesive_jumbo_roll_profit": lambda p: p.adhesive_jumbo_roll - (p.bopp_light_membrane + p.S5443282) / 2 - 600,
}


def _wide(df: pd.DataFrame, code: str, value: str, codes: list[str]) -> pd.DataFrame:
    df = df[df[code].isin(codes)].drop_duplicates(["dt", code])
    wide = df.pivot(index="dt", columns=code, values=value)
    return wide.reindex(columns=codes)


def brute_margins(spark, tables_dir: str) -> pd.DataFrame:
    ms = pd.read_parquet(os.path.join(tables_dir, "market_series.parquet"),
                         columns=["dt", "wind_code", "securities_price"])
    ms["dt"] = pd.to_datetime(ms["dt"]).dt.date
    panel = _wide(ms, "wind_code", "securities_price", PANEL_CODES).sort_index()
    panel[FX] = panel[FX].ffill()
    panel[VAT] = [1.17 if d < dt.date(2018, 1, 1) else 1.13 for d in panel.index]
    spot = spot_margin_inputs(spark, tables_dir).toPandas()
    scraped = scraped_margin_inputs(spark, tables_dir).toPandas()
    panel = panel.join(_wide(spot, "icis_code", "icis_price", margins.SPOT_CODES), how="left")
    panel = panel.join(_wide(scraped, "po_code", "price", margins.SCRAPED_CODES), how="left")
    panel = panel.astype("float64")
    with np.errstate(divide="ignore", invalid="ignore"):
        for name, rule in BRUTE.items():
            panel[name] = rule(panel)
    panel = panel.replace([np.inf, -np.inf], np.nan)
    long = panel.reset_index().melt(id_vars="dt", var_name="po_code", value_name="po_profit")
    long = long[long.po_profit.notna() & (long.po_profit.abs() < 9e8)]
    return long[["po_code", "dt", "po_profit"]]


def as_set(rows) -> set:
    return {(c, d, round(float(v), 4)) for c, d, v in rows}


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def full(spark, sf):
    return margins.supply_chain_margins(spark, sf).cache()


def test_margins_match_a_pandas_recomputation(spark, sf, full):
    want = brute_margins(spark, sf)
    got = full.select("po_code", "dt", "po_profit").collect()
    assert len(got) == len(want)
    assert as_set(got) == as_set(want.itertuples(index=False))
    assert set(want.po_code) >= set(margins.FORMULAS)


def test_margin_hashkey_is_md5_of_code_and_bare_day(full):
    row = full.orderBy("po_code", "dt").first()
    text = f"('{row.po_code}', {row.dt:%Y%m%d})"
    assert row.hashkey == hashlib.md5(text.encode("utf-8")).hexdigest()


def test_lookback_equals_full_history_inside_its_window(spark, sf, full):
    as_of = margins.default_run_date(spark, sf)
    start = dt.date.fromisoformat(as_of) - dt.timedelta(days=margins.LOOKBACK_DAYS)
    recent = margins.margin_refresh_lookback(spark, sf, as_of)
    window = full.where((F.col("dt") >= F.lit(start)) & (F.col("dt") < F.lit(as_of).cast("date")))
    cols = ["po_code", "dt", "po_profit", "hashkey"]
    assert recent.count() > 0
    assert as_set(r[:3] for r in recent.select(*cols).collect()) == \
        as_set(r[:3] for r in window.select(*cols).collect())


def test_backfill_round_trip_keeps_rows_and_update_times(spark, sf, full, tmp_path):
    table = str(tmp_path / "margins")
    first_ts = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    first = margins.margin_backfill(spark, sf, table, run_ts=first_ts)
    assert first.count() == full.count()
    assert first.select("hashkey").distinct().count() == full.count()
    again = margins.margin_backfill(spark, sf, table, run_ts=F.lit("2026-02-01 00:00:00").cast("timestamp_ntz"))
    times = {r.update_time for r in again.select("update_time").distinct().collect()}
    assert times == {dt.datetime(2026, 1, 1)}
    assert as_set(again.select("po_code", "dt", "po_profit").collect()) == \
        as_set(full.select("po_code", "dt", "po_profit").collect())


def test_lookback_over_a_feed_without_quotes_is_empty(spark, sf001, tmp_path):
    for table in os.listdir(sf001):
        if table != "market_series.parquet":
            os.symlink(os.path.join(sf001, table), tmp_path / table)
    spark.read.parquet(os.path.join(sf001, "market_series.parquet")).limit(0).write.parquet(str(tmp_path / "market_series.parquet"))
    assert margins.margin_refresh_lookback(spark, str(tmp_path)).count() == 0
