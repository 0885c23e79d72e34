"""Plant status, grade log and maintenance jobs checked against plain Python
recomputations over the same report rows."""

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from resinflow.functions.grades import add_grade
from resinflow.plans import maintenance, plants
from resinflow.sources import articles as A

AS_OF = dt.date(2026, 12, 31)
FILLED = "爬虫补前值"  # remark of carried-forward rows
TOTAL = "总计"  # summary rows of report tables
CARRIED = {
    "PE": ["prod_brand", "prod_standard", "prod_name", "url_link", "prod_area", "prod_line_name",
           "annual_prod_capacity", "daily_prod_capacity"],
    "PP": ["prod_brand", "prod_standard", "url_link", "sinopec_prod_factory", "annual_prod_capacity",
           "daily_prod_capacity"],
}
JOBS = {"PE": plants.pe_plant_status, "PP": plants.pp_plant_status}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module", params=["PE", "PP"])
def status(request, spark, sf):
    polymer = request.param
    return polymer, JOBS[polymer](spark, sf, as_of=str(AS_OF)).toPandas()


def test_one_row_per_line_and_day(status):
    _, out = status
    assert len(out) > 0
    assert not out.duplicated(["prod_factory", "prod_line_id", "dt"]).any()
    assert out.hashkey.is_unique


def test_fill_matches_a_daily_reindex_of_the_observed_rows(status):
    polymer, out = status
    cols = CARRIED[polymer]
    observed = out[out.prod_remark == ""]
    want = []
    for (plant, line), g in observed.groupby(["prod_factory", "prod_line_id"]):
        days = pd.date_range(g.dt.min(), AS_OF, freq="D").date
        full = g.set_index("dt")[cols].reindex(days)
        seen = full.index.isin(g.dt)
        full = full.ffill()
        for day, is_seen, values in zip(days, seen, full.itertuples(index=False)):
            want.append((plant, line, day, "" if is_seen else FILLED, *values))
    got = out[["prod_factory", "prod_line_id", "dt", "prod_remark", *cols]]
    norm = lambda rows: sorted((tuple(None if pd.isna(v) else v for v in r) for r in rows), key=repr)
    assert norm(got.itertuples(index=False)) == norm(want)


def test_observed_rows_come_from_the_newest_report_that_names_the_day(spark, sf, status):
    polymer, out = status
    el = plants.status_elements(spark, sf, polymer).where(F.col("published").isNotNull()) \
        .select("doc_id", "report_day", "published", "article_seq", "link", "raw_name").toPandas()
    el = el[el.raw_name.notna() & (el.raw_name.str.strip() != "") & (el.raw_name != TOTAL)]
    heads = plants.header_date_resolution(spark, sf).where(F.col("polymer") == polymer).toPandas()
    named = heads[heads.dt.notna()].groupby("doc_id").dt.unique()
    el["dt"] = [named.get(doc, [] if doc in set(heads.doc_id) else [day]) for doc, day in zip(el.doc_id, el.report_day)]
    el = el.explode("dt")
    alias = pd.read_parquet(os.path.join(sf, "plant_aliases.parquet"))
    alias = dict(alias[alias.po_type == polymer][["alias_name", "prod_factory"]].itertuples(index=False))
    el["plant"] = el.raw_name.map(lambda n: alias.get(n, n))
    newest = el.sort_values(["published", "article_seq"]).groupby(["dt", "plant"]).link.last()
    observed = out[out.prod_remark == ""]
    assert len(observed) > 0
    for r in observed.itertuples(index=False):
        assert r.url_link == newest[(r.dt, r.prod_factory)]
    lines = pd.read_parquet(os.path.join(sf, "plant_lines.parquet"))
    registered = set(lines[lines.po_type == polymer].prod_factory)
    days = {(day, plant) for day, plant in newest.index if day <= AS_OF and (polymer == "PP" or plant in registered)}
    assert days >= set(observed[["dt", "prod_factory"]].itertuples(index=False, name=None))
    assert len(days) == len(observed[["dt", "prod_factory"]].drop_duplicates())


def test_pe_lines_are_registered_and_pp_capacity_comes_from_the_registry(sf, status):
    polymer, out = status
    reg = pd.read_parquet(os.path.join(sf, "plant_lines.parquet"))
    reg = reg[reg.po_type == polymer].drop_duplicates(["prod_factory", "prod_line_id"])
    cap = {(f, l): c for f, l, c in reg[["prod_factory", "prod_line_id", "annual_prod_capacity"]]
           .itertuples(index=False)}
    for r in out.itertuples(index=False):
        key = (r.prod_factory, r.prod_line_id)
        if polymer == "PE":
            assert key in cap
        got = None if pd.isna(r.annual_prod_capacity) else r.annual_prod_capacity
        want = cap.get(key)
        assert got == (None if want is None or pd.isna(want) else want)


def _months(start: dt.date, end: dt.date) -> dict:
    days = defaultdict(int)
    d = start
    while d <= end:
        days[d.replace(day=1)] += 1
        d += dt.timedelta(days=1)
    return days


def _loss(capacity: float, days: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    exact = Decimal(repr(capacity)) * Decimal("0.003") * days
    return float(exact.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def _brute_losses(plans: pd.DataFrame, keys: list[str]) -> set:
    want = set()
    for p in plans.itertuples(index=False):
        if p.maintenance_start_dt is None or p.maintenance_end_dt is None or pd.isna(p.annual_prod_capacity):
            continue
        for month, n in _months(p.maintenance_start_dt, p.maintenance_end_dt).items():
            want.add((*[getattr(p, k) for k in keys], month, _loss(p.annual_prod_capacity, n)))
    return want


def test_pe_losses_match_a_day_by_day_count(spark, sf):
    plans = maintenance.pe_plan_rows(spark, sf).toPandas()
    out = maintenance.pe_maintenance_losses(spark, sf).toPandas()
    got = {(r.doc_id, r.row_pos, r.loss_month, r.month_loss_capacity) for r in out.itertuples(index=False)}
    assert len(out) > 0 and len(got) == len(out)
    assert got == _brute_losses(plans, ["doc_id", "row_pos"])
    latest = plans.dt.max()
    assert ((out.dt == latest).astype(int) == out.dt_future_type).all()
    per_plan = out.groupby(["doc_id", "row_pos"]).maintenance_days.first()
    for (doc, row), n in per_plan.items():
        p = plans[(plans.doc_id == doc) & (plans.row_pos == row)].iloc[0]
        assert n == (p.maintenance_end_dt - p.maintenance_start_dt).days + 1


def test_pp_losses_match_a_day_by_day_count(spark, sf):
    parsed = maintenance.maintenance_date_parsing(spark, sf).toPandas()
    split = maintenance.line_capacity_split(spark, sf).toPandas()
    plans = parsed.merge(split, on=["doc_id", "table_pos", "row_pos"])
    out = maintenance.pp_maintenance_losses(spark, sf).toPandas()
    got = {(r.doc_id, r.table_pos, r.row_pos, r.loss_month, r.month_loss_capacity)
           for r in out.itertuples(index=False)}
    assert len(out) > 0 and len(got) == len(out)
    plans = plans[plans.maintenance_start_dt.notna() & plans.maintenance_end_dt.notna()]
    plans = plans[plans.maintenance_start_dt <= plans.maintenance_end_dt]
    assert got == _brute_losses(plans, ["doc_id", "table_pos", "row_pos"])
    latest = A.read_reports(spark, sf, "PP", A.PP_MAINTENANCE).agg(F.max("report_day")).first()[0]
    assert ((out.dt == latest).astype(int) == out.dt_future_type).all()


def test_grade_log_matches_a_flattening_of_the_date_cells(spark, sf):
    el = plants.named_rows(plants.status_elements(spark, sf, "PE"))
    el = plants.canonicalise(el, plants.aliases(spark, sf, "PE")) \
        .select("doc_id", "report_day", "prod_factory", "cells").toPandas()
    heads = plants.header_date_resolution(spark, sf).where("polymer = 'PE'").toPandas()
    head_dt = {(d, h): day for d, h, day in heads[["doc_id", "header", "dt"]].itertuples(index=False)}
    rows = set()
    for r in el.itertuples(index=False):
        cells = dict(r.cells)
        for header, value in cells.items():
            if (r.doc_id, header) not in head_dt:
                continue
            empty = value is None or value.strip() == ""
            note = cells.get("装置动态", "") if empty else value
            if note is None or note.strip() == "":
                continue
            day = None if empty else head_dt[(r.doc_id, header)]
            rows.add((r.prod_factory, cells.get("用途", ""), header, day, note, r.report_day.year))
    cols = ["prod_factory", "prod_standard", "header", "dt", "note", "report_year"]
    brute = spark.createDataFrame(sorted(rows, key=repr), "prod_factory string, prod_standard string, "
                                  "header string, dt date, note string, report_year int")
    want = {tuple(r) for r in add_grade(brute, "PE", "note", "prod_brand").collect()}
    out = plants.grade_change_log(spark, sf).select(*cols, "prod_brand")
    got = out.collect()
    assert len(got) == len(want) > 0
    assert {tuple(r) for r in got} == want
