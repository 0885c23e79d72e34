"""Market summaries against hand-written rows and a pandas recomputation."""

import datetime as dt
import os

import pytest

from resinflow.plans import plants, reports, summaries
from resinflow.sources import articles as A

DAY = dt.date


@pytest.fixture
def write(spark, tmp_path):
    """Writes made-up rows as one table of a new folder; ``write.folder`` is that folder."""
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(str(tmp_path), f"{name}.parquet"))
    put.folder = str(tmp_path)
    return put


def article(seq, kind, upload, rows):
    return (f"a{seq}", seq, kind, f"link{seq}", "title", upload, None, rows)


def pe_plan(plant, start, end, capacity):
    return {"生产企业": plant, "开始日期": start, "结束日期": end, "装置能力": capacity}


def test_supply_outlook_reads_the_newest_report_with_rows(spark, write):
    write("pe_reports", [
        article(1, A.PE_MAINTENANCE, "2026-11-01 09:00", [pe_plan("old", "2026/11/1", "2026/11/30", "99")]),
        article(2, A.PE_MAINTENANCE, "2026-12-01 09:00", [
            pe_plan("a", "2026/12/30", "2027/1/2", "10"), pe_plan("b", "2027/1/1", "2027/1/1", "20"),
            pe_plan("b", "2027/1/5", "2027/1/5", "20"), pe_plan("b", "待定", "2027/1/9", "20"),
            pe_plan("总计", "2027/1/1", "2027/1/9", "50")]),
        article(3, A.PE_MAINTENANCE, "2026-12-02 09:00", []),
    ], A.ARTICLE_SCHEMA)
    # a plan for early January in a report of late December lies in the next year
    tables = ('[{"企业名称": "c", "停车产能": "一线30", "停车时间": "1月2日", "开车时间/检修天数": "1月3日"},'
              ' {"企业名称": "d", "停车产能": "二线10", "停车时间": "12月31日", "开车时间/检修天数": "1月1日"}]')
    write("pp_reports", [article(1, A.PP_MAINTENANCE, "2026-12-28 09:00",
                                 [{"tb_title": "表2：未来计划", "tb_data": tables}])], A.ARTICLE_SCHEMA)
    write("plant_lines", [("a", "line_1", "PE", 100.0), ("b", "line_1", "PE", None)],
          "prod_factory string, prod_line_id string, po_type string, annual_prod_capacity double")
    got = {(r.po_type, r.loss_month): (r.n_plants, round(r.loss_capacity, 4), round(r.full_capacity, 4),
                                       round(r.expected_output, 4))
           for r in summaries.supply_outlook(spark, write.folder).collect()}
    assert got == {
        ("PE", DAY(2026, 12, 1)): (1, 0.06, 9.3, 9.24),
        ("PE", DAY(2027, 1, 1)): (2, 0.18, 9.3, 9.12),
        ("PP", DAY(2026, 12, 1)): (1, 0.03, 0.0, -0.03),
        ("PP", DAY(2027, 1, 1)): (2, 0.21, 0.0, -0.21),
    }


def test_daily_report_uses_only_inventory_known_by_then(spark, sf001):
    rows = summaries.pe_daily_report(spark, sf001).collect()
    levels = sorted((r.dt, r.oil_repertory) for r in reports.producer_inventory(spark, sf001).collect()
                    if r.oil_repertory is not None)
    assert len({r.dt for r in rows}) == len(rows) > 0
    for r in rows:
        assert r.futures_close is not None
        known = [x for x in levels if x[0] <= r.dt]
        assert (r.repertory_dt, r.oil_repertory) == (known[-1] if known else (None, None))
        assert r.repertory_change == (known[-1][1] - known[-2][1] if len(known) > 1 else None)


def test_inventory_is_carried_and_later_levels_are_not_seen(spark, write):
    prices = [(DAY(2024, 3, d), "M0066351", 8000.0 + d) for d in (1, 5, 8)]
    write("market_series", prices + [(DAY(2024, 3, 6), "S0031869", 1.0)],
          "dt date, wind_code string, securities_price double")
    write("spot_workbooks", [], "book_id string, saved_at timestamp, row_pos int, cells map<string,string>")
    write("series_names", [], "icis_column_name string, mapping_eng_column_name string, mapping_chn_column_name string")
    write("pe_reports", [article(i, A.PE_INVENTORY, f"2024-03-{d:02d} 09:00", [{f"2024/3/{d}": level}])
                         for i, (d, level) in enumerate([(2, "70"), (5, "66"), (7, "--"), (9, "50")])],
          A.ARTICLE_SCHEMA)
    got = [(r.dt.day, r.futures_close, r.oil_repertory, r.repertory_dt and r.repertory_dt.day, r.repertory_change)
           for r in summaries.pe_daily_report(spark, write.folder).orderBy("dt").collect()]
    assert got == [(1, 8001.0, None, None, None), (5, 8005.0, 66.0, 5, -4.0), (8, 8008.0, 66.0, 5, -4.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_output_by_grade_adds_up_the_running_lines(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = summaries.output_by_grade(spark, tables).toPandas()
    day = str(got["dt"].max())
    columns = ["dt", "po_type", "prod_brand", "prod_factory", "daily_prod_capacity"]
    lines = plants.pe_plant_status(spark, tables, day).select(columns) \
        .union(plants.pp_plant_status(spark, tables, day).select(columns)).toPandas()
    lines = lines[lines["prod_brand"] != ""].fillna({"daily_prod_capacity": 0.0})
    want = lines.groupby(["dt", "po_type", "prod_brand"]).agg(
        n_lines=("prod_factory", "size"), n_plants=("prod_factory", "nunique"),
        daily_output=("daily_prod_capacity", "sum"))
    got = got.set_index(["dt", "po_type", "prod_brand"]).sort_index()
    assert (got[["n_lines", "n_plants"]] == want[["n_lines", "n_plants"]]).all().all()
    assert (got["daily_output"] - want["daily_output"]).abs().max() < 1e-6
    shares = got["output_share"].dropna().groupby(["dt", "po_type"]).sum()
    assert ((shares - 1).abs() < 1e-9).all()
