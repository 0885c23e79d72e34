"""Plant status by days named in reports, and its incremental update, on made-up reports."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from resinflow.plans import plants, status_updates
from resinflow.sources import articles as A

DAY = dt.date
PLANTS = ["a", "b", "c"]


@pytest.fixture
def tables(spark, tmp_path):
    """Writes status reports beside small dimension tables and returns their folder."""
    def put(pe, pp):
        folder = str(tmp_path / "tables")
        write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
        write("pe_reports", pe, A.ARTICLE_SCHEMA)
        write("pp_reports", pp, A.ARTICLE_SCHEMA)
        write("plant_lines", [("a", "line_1", "PE", 33.0, 0.1), ("a", "line_2", "PE", 66.0, 0.2), ("b", "line_1", "PE", None, None),
                              ("c", "line_2", "PE", 1.0, 0.1), ("a", "line_1", "PP", 3.0, 0.1)],
              "prod_factory string, prod_line_id string, po_type string, annual_prod_capacity double, daily_prod_capacity double")
        write("plant_aliases", [("A plant", "a", "PE")], "alias_name string, prod_factory string, po_type string")
        write("grade_products", [("PE", "X1", "", "film"), ("PE", "", "pipe", "tube")],
              "po_type string, prod_brand string, prod_standard string, prod_name string")
        return folder
    return put


def pe(seq, upload, rows):
    return (f"e{seq}", seq, A.PE_STATUS, f"link{seq}", "title", upload, None, rows)


def test_every_day_named_by_a_report_counts(spark, tables):
    folder = tables([
        pe(1, "[2026-01-01 09:00]", [{"厂家名称": "A plant", "用途": "film", "12月31日": "产X0", "1月1日": "产X1"},
                                     {"厂家名称": "a", "用途": "pipe", "2026年1月1日": "停车", "2月30日": "产Z9"}]),
        pe(2, "[2026-01-02 09:00]", [{"厂家名称": "a", "品种": "HD", "装置动态": "产X2"}]),
        pe(3, "[2025-12-31 09:00]", [{"厂家名称": "a", "12月31日": "产OLD"}]),
    ], [])
    rows = plants.pe_plant_status(spark, folder, as_of="2026-01-03").orderBy("prod_line_id", "dt").collect()
    filled = plants.FILLED_REMARK
    assert [(r.prod_line_id, r.dt, r.prod_brand, r.prod_name, r.prod_remark) for r in rows] == [
        ("line_1", DAY(2025, 12, 31), "X0", "", ""), ("line_1", DAY(2026, 1, 1), "X1", "film", ""),
        ("line_1", DAY(2026, 1, 2), "X2", "", ""), ("line_1", DAY(2026, 1, 3), "X2", "", filled),
        ("line_2", DAY(2025, 12, 31), "", "tube", ""), ("line_2", DAY(2026, 1, 1), "", "tube", ""),
        ("line_2", DAY(2026, 1, 2), "", "tube", filled), ("line_2", DAY(2026, 1, 3), "", "tube", filled)]


def random_reports(seed: int, polymer: str, n: int) -> list[tuple]:
    """Reports published in another order than collected, some of them restating a day with other lines."""
    rng, out = random.Random(seed), []
    for seq in range(n):
        day = DAY(2026, 1, 20) + dt.timedelta(days=rng.choice([seq * 2, rng.randrange(24)]))
        names = rng.sample(PLANTS, rng.randrange(1, 4))
        heads = [f"{d.month}月{d.day}日" for d in (day - dt.timedelta(days=1), day)][-rng.randrange(1, 3):]
        rows = [{plants.NAME_HEADER[polymer]: name, **({"地区": f"p{seq}"} if rng.random() < 0.5 else {}), "用途": rng.choice(["film", "pipe"]),
                 **{head: f"产{rng.choice('XY')}{rng.randrange(3)}" for head in heads}} for name in names for _ in range(rng.randrange(1, 3))]
        out.append((f"{polymer}{seq}", seq, plants.STATUS_TYPE[polymer], f"l{seq}", "t", f"{day} {rng.randrange(10, 20)}:00", None, rows))
    return out


def changes_between(old: list, new: list) -> set:
    key = lambda r: (r.po_type, r.prod_factory, r.prod_line_id, r.dt)
    shown = lambda r: (r.prod_brand, r.prod_standard, r.prod_remark)
    old, new = {key(r): shown(r) for r in old}, {key(r): shown(r) for r in new}
    return {(*k, "insert" if k not in old else "update" if k in new else "delete", *new.get(k, old.get(k)))
            for k in old.keys() | new.keys() if old.get(k) != new.get(k)}


def test_updates_give_the_table_of_a_full_run(spark, tables, tmp_path):
    reports = random_reports(5, "PE", 14)
    folder, store = tables(reports, random_reports(6, "PP", 5)), str(tmp_path / "store")
    arts = plants.status_articles(spark, folder, "PE")
    before = []
    for first, end, as_of in ((0, 8, "2026-02-10"), (8, 11, "2026-02-14"), (11, 14, "2026-02-20"), (11, 14, "2026-02-20")):
        new = arts.where((F.col("article_seq") >= first) & (F.col("article_seq") < end))
        changes = status_updates.load_articles(spark, folder, store, "PE", new, as_of).collect()
        obs = plants.observations(spark, folder, "PE", arts.where(F.col("article_seq") < end))
        want = plants.filled_status(plants.with_capacity(spark, folder, "PE", obs), "PE", F.lit(as_of).cast("date"))
        rows, stored = want.collect(), status_updates.read_daily(spark, store, "PE").select(want.columns).collect()
        assert sorted(map(repr, stored)) == sorted(map(repr, rows))
        assert {tuple(c) for c in changes} == changes_between(before, rows) and len(changes) == len(changes_between(before, rows))
        before = rows
    assert not changes


def test_update_builds_a_missing_table_first(spark, tables, tmp_path):
    folder, store = tables(random_reports(7, "PE", 6), []), str(tmp_path / "store")
    changes = status_updates.plant_status_update(spark, folder, store, n=2)
    assert 0 < changes.count() < status_updates.read_daily(spark, store, "PE").count()
    full = plants.pe_plant_status(spark, folder, as_of=plants.last_report_day(spark, folder))
    assert status_updates.read_daily(spark, store, "PE").select(full.columns).exceptAll(full).count() == 0
    assert status_updates.plant_status_update(spark, folder, store, n=2).count() == 0
