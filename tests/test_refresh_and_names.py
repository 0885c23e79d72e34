"""The whole refresh run, seasonal margin ranges, plant name suggestions and job parameters, on made-up rows and small tables."""

import datetime as dt
import os
import random

from resinflow.plans import loads, maintenance, refresh, suggestions, summaries

DAY = dt.date


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_names_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    names, candidates = ({"".join(rng.choices("aabbbccdefg石化厂 🙂", k=rng.randrange(1, 8))) for _ in range(n)} for n in (120, 150))
    rows = lambda texts, column: spark.createDataFrame([("PE", text) for text in texts], f"po_type string, {column} string")
    found = suggestions.similar_names(rows(names, "raw_name"), rows(candidates, "candidate")).collect()
    want = set()
    for name in names:
        pairs = sorted((distance / max(len(name), len(c)), c.encode(), c, distance) for c in candidates for distance in [edit_distance(name, c)])
        want |= {(name, rank, c, distance) for rank, (off, _, c, distance) in enumerate(pairs[:3], 1) if off < 1}
    assert {(r.raw_name, r.rank, r.candidate, r.distance) for r in found} == want and len(found) == len(want)


def test_months_are_compared_with_five_earlier_years(spark):
    rows = [("a", DAY(year, 3, day), float(year - 2000 + day)) for year in (2015, 2019, 2021, 2022, 2026) for day in (1, 3)]
    rows += [("a", DAY(2026, 4, 1), 1.0), ("b", DAY(2025, 3, 1), 9.0)]
    found = {(r.po_code, r.month): r for r in summaries.seasonal_ranges(
        spark.createDataFrame(rows, "po_code string, dt date, po_profit double")).collect()}
    march = found["a", DAY(2026, 3, 1)]
    assert (march.n_days, march.avg_profit, march.min_profit, march.max_profit) == (2, 28.0, 27.0, 29.0)
    assert (march.prior_years, march.prior_avg, march.prior_low, march.prior_high, march.deviation) == (2, 23.5, 23.0, 24.0, 4.5)
    assert found["a", DAY(2019, 3, 1)].prior_years == 1
    assert (found["a", DAY(2026, 4, 1)].prior_years, found["a", DAY(2026, 4, 1)].deviation) == (0, None)


def test_refresh_goes_on_after_a_failed_job(spark, sf001, tmp_path, monkeypatch):
    target = str(tmp_path / "tables")
    monkeypatch.setattr(refresh, "JOBS", ["operating_rate_load", "film_closing_prices", "futures_spreads"])
    first = refresh.market_data_refresh(spark, sf001, target).collect()
    assert [r.failed for r in first] == [0, 0, 0] and all(r.n_rows == spark.read.parquet(f"{target}/{r.job}").count() for r in first)

    def stop(*_):
        raise ValueError("made up for the test")
    monkeypatch.setitem(loads.KEYED, "film_closing_prices", loads.Keyed(stop, ["dt"]))
    again = refresh.market_data_refresh(spark, sf001, target).collect()
    assert [tuple(r) for r in again] == [tuple(first[0]), (2, "film_closing_prices", 1, None, None, None), tuple(first[2])]
    assert all(spark.read.parquet(f"{target}/{r.job}").count() == r.n_rows for r in first)


def test_loads_take_the_parameters_of_their_jobs(spark, sf001):
    some, everything = loads.spot_price_load(spark, sf001, n=2), loads.spot_price_load(spark, sf001)
    books = spark.read.parquet(os.path.join(sf001, "spot_workbooks.parquet")).select("book_id").distinct().count()
    assert 0 < some.select("dt").distinct().count() <= 2 * books and some.count() < everything.count()


def test_losses_of_the_newest_reports_alone(spark, sf001):
    every = maintenance.pe_maintenance_losses(spark, sf001)
    newest = maintenance.pe_maintenance_losses(spark, sf001, reports=1)
    assert newest.select("doc_id").distinct().count() <= 1 and every.select("doc_id").distinct().count() > 1
    assert newest.exceptAll(every).count() == 0 and newest.where("dt_future_type = 0").count() == 0
