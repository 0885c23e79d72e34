"""Price outliers, the continuous futures price, plant line stops and JSON exports on hand-written rows."""

import datetime as dt
import json

from resinflow.plans import articles, market, outages, outliers
from resinflow.sources import articles as A

DAY = dt.date


def days(first, n):
    return [first + dt.timedelta(days=k) for k in range(n)]


def test_misplaced_decimal_points_are_flagged_and_steady_series_are_not(spark):
    rows = [("up", day, 100.0 + k % 7) for k, day in enumerate(days(DAY(2026, 1, 1), 60))]
    rows += [("flat", day, 50.0) for day in days(DAY(2026, 1, 1), 60)]
    wrong = {("up", DAY(2026, 2, 1)): 1030.0, ("up", DAY(2026, 2, 10)): 10.2, ("flat", DAY(2026, 1, 20)): 500.0,
             ("flat", DAY(2026, 1, 3)): 500.0}  # the last one is too early to tell
    rows = [(series, day, wrong.get((series, day), price)) for series, day, price in rows]
    found = outliers.flag_outliers(spark.createDataFrame(rows, "series string, dt date, price double"), ["series"]).collect()
    assert {(r.series, r.dt) for r in found if r.outlier} == set(wrong) - {("flat", DAY(2026, 1, 3))}
    early = [r for r in found if r.dt < DAY(2026, 1, 11)]
    assert len(early) == 20 and all(r.recent_median is None and r.outlier == 0 for r in early)


def test_continuous_price_has_no_jump_on_roll_days(spark, tmp_path):
    # Each contract keeps its distance to the others, so only rolls change the near price.
    level = {market.JAN: 7000.0, market.MAY: 7300.0, market.SEP: 6900.0}
    rows = [(day, code, price + k) for k, day in enumerate(days(DAY(2026, 1, 10), 300)) for code, price in level.items()
            if not (code == market.SEP and DAY(2026, 5, 10) < day < DAY(2026, 5, 16))]  # the last common day lies further back
    spark.createDataFrame(rows, "dt date, wind_code string, securities_price double").write.parquet(f"{tmp_path}/market_series.parquet")
    found = market.continuous_futures(spark, str(tmp_path)).orderBy("dt").collect()
    steps = {round(b.adjusted_price - a.adjusted_price, 6) for a, b in zip(found, found[1:])}
    assert steps == {1.0} and found[-1].adjusted_price == found[-1].near_price
    assert [(r.dt, r.roll_gap) for r in found if r.roll_gap is not None] == [
        (DAY(2026, 1, 16), 300.0), (DAY(2026, 5, 15), -300.0), (DAY(2026, 5, 16), -100.0), (DAY(2026, 9, 17), 100.0)]


def test_stops_are_unbroken_runs_without_a_grade(spark):
    grades = ["", "", "A", "", "B", "", ""]
    rows = [("PE", "a", "line_1", day, grade, 2.0) for day, grade in zip(days(DAY(2026, 1, 1), 7), grades)]
    rows += [("PE", "a", "line_2", DAY(2026, 1, 1), "A", 2.0), ("PP", "a", "line_1", DAY(2026, 1, 1), "", None)]
    status = spark.createDataFrame(rows, "po_type string, prod_factory string, prod_line_id string, dt date, prod_brand string, daily_prod_capacity double")
    found = outages.stops(status).orderBy("po_type", "start_dt").collect()
    assert [(r.po_type, r.start_dt.day, r.end_dt.day, r.n_days, r.brand_before, r.brand_after) for r in found] == [
        ("PE", 1, 2, 2, None, "A"), ("PE", 4, 4, 1, "A", "B"), ("PE", 6, 7, 2, "B", None), ("PP", 1, 1, 1, None, None)]


def test_stops_are_announced_by_earlier_plans_of_their_plant(spark):
    first, last, later = DAY(2026, 1, 10), DAY(2026, 1, 12), DAY(2026, 2, 1)
    stops = spark.createDataFrame([(polymer, plant, line, first, last) for polymer, plant, line in [
        ("PE", "a", "line_1"), ("PE", "a", "line_2"), ("PP", "a", "line_1"), ("PE", "b", "line_1"), ("PE", "c", "line_1"), ("PE", None, "line_1")]],
        "po_type string, prod_factory string, prod_line_id string, start_dt date, end_dt date")
    plans = spark.createDataFrame([
        ("PE", "a", first, last, later), ("PE", "a", DAY(2025, 12, 1), DAY(2026, 1, 1), first),  # two plans match
        ("PE", "b", last, first, later),  # published too late
        ("PE", "c", first, DAY(2026, 1, 1), DAY(2026, 1, 9)),  # over before the stop
        ("PE", None, first, first, last), ("PP", "b", None, first, last)],
        "po_type string, prod_factory string, published date, maintenance_start_dt date, maintenance_end_dt date")
    found = outages.with_announcements(stops, plans).collect()
    assert len(found) == 6 and {(r.po_type, r.prod_factory, r.prod_line_id) for r in found if r.announced} == {
        ("PE", "a", "line_1"), ("PE", "a", "line_2")}


def test_outages_compute_the_daily_status_once(spark, sf001, capsys):
    outages.plant_outages(spark, sf001).explain()
    assert capsys.readouterr().out.count("[lag(prod_brand") == 1


def test_broken_export_lines_are_set_aside(spark, tmp_path):
    doc = {"doc_id": "d1", "article_seq": 7, "report_type": "t", "link": "l", "title": 'a "b"\t\n', "upload_time": "[2026-01-02 03:04]",
           "pub_time": None, "data_list": [{"z": "1", "a": None, "{\"k\"}": "x\ny"}, {}]}
    lines = [json.dumps(doc, ensure_ascii=False), json.dumps(doc)[:90], "", "no json", json.dumps({**doc, "article_seq": "seven"}),
             json.dumps({"doc_id": "d2", "other": 1})]
    (tmp_path / "export.jsonl").write_text("\n".join(lines), encoding="utf-8")
    found = articles.land_exports(spark, {"PE": str(tmp_path / "export.jsonl")}, str(tmp_path / "landed")).collect()
    whole = {r.doc_id: r for r in found if not r.corrupt}
    assert (whole["d1"].title, whole["d1"].n_rows, whole["d1"].n_cells, whole["d1"].valid) == (doc["title"], 2, 3, 1)
    assert whole["d1"].published == dt.datetime(2026, 1, 2, 3, 4) and (whole["d2"].valid, whole["d2"].n_cells) == (0, 0)
    broken = [r for r in found if r.corrupt]
    assert len(broken) == 3 and all(value is None for r in broken for name, value in r.asDict().items() if name not in ("polymer", "corrupt"))
    stored = spark.read.parquet(str(tmp_path / "landed"))
    assert {r.line for r in stored.where("landing = 'quarantine'").collect()} == {lines[1], lines[3], lines[4]}
    headers = stored.where("doc_id = 'd1'").selectExpr("map_keys(data_list[0])").first()[0]
    assert headers == ["z", "a", '{"k"}'] and set(A.ARTICLE_SCHEMA.names) <= set(stored.columns)
