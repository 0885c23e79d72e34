"""Operators: newest versions, fills, intervals, pivots and upserts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from resinflow.operators.fill import fill_daily, fill_workdays, forward_fill
from resinflow.operators.intervals import expand_days, expand_months, month_loss
from resinflow.operators.pivot import pivot_series
from resinflow.operators.upsert import upsert, upsert_table
from resinflow.operators.versions import newest_group_rows, newest_per_key

D = dt.date


def test_newest_per_key_and_group_rows(spark):
    rows = [("a", 1, 10, "x"), ("a", 2, 11, "y"), ("a", 2, 11, "z"), ("b", 1, 5, "w"), (None, 1, 1, "n")]
    df = spark.createDataFrame(rows, "k string, v int, seq int, val string")
    one = newest_per_key(df, ["k"], [F.col("v").desc(), F.col("val")]).orderBy("k").collect()
    assert [(r.k, r.val) for r in one] == [(None, "n"), ("a", "y"), ("b", "w")]
    assert newest_per_key(df, ["k"], [F.col("v").desc()], drop_null_keys=True).count() == 2
    ties = newest_group_rows(df, ["k"], ["v", "seq"]).where("k = 'a'").count()
    assert ties == 2


def test_newest_group_rows_equals_rank_over_nulls_ties_and_repeats(spark):
    from pyspark.sql import Window
    rows = [("a", 1, 1, "x"), ("a", 2, 1, "y"), ("a", 2, 1, "z"), ("a", 2, 1, "z"), ("a", 2, None, "q"),
            (None, 1, 1, "n1"), (None, 1, 1, "n2"), (None, 0, 3, "n3"), ("b", None, None, "b1"),
            ("b", None, None, "b2"), ("c", None, 4, "c1"), ("c", 1, None, "c2")]
    df = spark.createDataFrame(rows, "k string, p int, s int, v string")
    got = sorted(map(tuple, newest_group_rows(df, ["k"], ["p", "s"]).collect()), key=repr)
    w = Window.partitionBy("k").orderBy(F.col("p").desc(), F.col("s").desc())
    brute = df.withColumn("r", F.rank().over(w)).where("r = 1").drop("r")
    assert got == sorted(map(tuple, brute.collect()), key=repr)
    assert ("a", 2, 1, "z") in got and got.count(("a", 2, 1, "z")) == 2


def test_forward_fill_keeps_empty_strings_and_leading_nulls(spark):
    rows = [("a", D(2026, 1, 1), None), ("a", D(2026, 1, 2), "x"), ("a", D(2026, 1, 3), ""),
            ("a", D(2026, 1, 4), None)]
    df = spark.createDataFrame(rows, "k string, dt date, g string")
    got = [r.g for r in forward_fill(df, ["k"], ["dt"], ["g"]).orderBy("dt").collect()]
    assert got == [None, "x", "", ""]


def test_fill_daily_marks_filled_days_and_drops_future(spark):
    rows = [("p", "line_1", D(2026, 1, 1), "x"), ("p", "line_1", D(2026, 1, 3), ""),
            ("p", "line_1", D(2026, 1, 9), "late")]
    df = spark.createDataFrame(rows, "f string, l string, dt date, g string")
    out = fill_daily(df, ["f", "l"], F.lit("2026-01-05").cast("date"), ["g"], "remark", "", "filled")
    got = [(r.dt.day, r.g, r.remark) for r in out.orderBy("dt").collect()]
    assert got == [(1, "x", ""), (2, "x", "filled"), (3, "", ""), (4, "", "filled"), (5, "", "filled")]


def test_fill_workdays_drops_weekend_observations(spark):
    cal = spark.createDataFrame([(D(2026, 1, d), 0 if d in (3, 4) else 1) for d in range(1, 8)],
                                "dt date, is_workday int")
    obs = spark.createDataFrame([(D(2026, 1, 2), 5.0), (D(2026, 1, 3), 9.0), (D(2026, 1, 6), None),
                                 (D(2026, 1, 7), 7.0)], "dt date, p double")
    got = [(r.dt.day, r.p) for r in fill_workdays(obs, cal, [], ["p"]).orderBy("dt").collect()]
    assert got == [(2, 5.0), (5, 5.0), (6, 5.0), (7, 7.0)]


def test_months_across_leap_february_and_year_end(spark):
    df = spark.createDataFrame([(D(2024, 2, 20), D(2024, 3, 5)), (D(2026, 12, 30), D(2027, 1, 2)),
                                (D(2026, 5, 9), D(2026, 5, 1))], "s date, e date")
    got = [(r.loss_month, r.days) for r in expand_months(df, "s", "e").orderBy("loss_month").collect()]
    assert got == [(D(2024, 2, 1), 10), (D(2024, 3, 1), 5), (D(2026, 12, 1), 2), (D(2027, 1, 1), 2)]
    assert expand_days(df, "s", "e").count() == 15 + 4


def test_month_loss_rounds_half_up_in_decimal(spark):
    df = spark.createDataFrame([(0.15, 1), (45.0, 23), (7.5, 31)], "c double, d int")
    got = [r.x for r in df.select(month_loss(F.col("c"), F.col("d")).alias("x")).collect()]
    assert got == [0.0005, 3.105, 0.6975]


def test_pivot_rejects_repeated_day_and_code(spark):
    df = spark.createDataFrame([(D(2026, 1, 1), "A", 1.0), (D(2026, 1, 1), "A", 2.0)],
                               "dt date, code string, v double")
    with pytest.raises(Exception, match="repeated"):
        pivot_series(df, "dt", "code", "v", ["A", "B"]).collect()
    ok = pivot_series(df.limit(1), "dt", "code", "v", ["A", "B"]).first()
    assert ok.A == 1.0 and ok.B is None


def test_upsert_updates_inserts_rejects_null_keys_and_is_idempotent(spark):
    ts0 = dt.datetime(2026, 1, 1)
    target = spark.createDataFrame([("a", D(2026, 1, 1), 1.0, ts0), ("b", D(2026, 1, 1), 2.0, ts0)],
                                   "k string, dt date, p double, update_time timestamp_ntz")
    source = spark.createDataFrame([("b", D(2026, 1, 1), None), ("c", D(2026, 1, 1), 3.0),
                                    (None, D(2026, 1, 1), 9.0)], "k string, dt date, p double")
    run = F.lit("2026-02-01 00:00:00").cast("timestamp_ntz")
    once = upsert(target, source, ["k", "dt"], run_ts=run, reject_null_keys=True)
    rows = {r.k: (r.p, r.update_time) for r in once.collect()}
    assert rows == {"a": (1.0, ts0), "b": (None, dt.datetime(2026, 2, 1)), "c": (3.0, dt.datetime(2026, 2, 1))}
    twice = upsert(once, source, ["k", "dt"], run_ts=run, reject_null_keys=True)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    later = upsert(once, source, ["k", "dt"], run_ts=F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"),
                   reject_null_keys=True)
    assert {r.k: r.update_time for r in later.collect()}["b"] == dt.datetime(2026, 2, 1)


def test_upsert_table_rewrites_only_the_months_a_batch_touches(spark, tmp_path):
    import glob
    table = str(tmp_path / "keyed")
    schema = "k string, dt date, p double"
    first = spark.createDataFrame([("a", D(2026, 1, 5), 1.0), ("a", D(2026, 2, 5), 2.0)], schema)
    run1 = F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
    upsert_table(spark, first, ["k", "dt"], table, run_ts=run1)
    january = sorted(glob.glob(f"{table}/dt_month=2026-01-01/*.parquet"))
    february = sorted(glob.glob(f"{table}/dt_month=2026-02-01/*.parquet"))
    assert january and february
    batch = spark.createDataFrame([("a", D(2026, 2, 5), 3.0), ("b", D(2026, 2, 6), 4.0)], schema)
    run2 = F.lit("2026-04-01 00:00:00").cast("timestamp_ntz")
    out = upsert_table(spark, batch, ["k", "dt"], table, run_ts=run2)
    rows = {(r.k, r.dt.month): (r.p, r.update_time.month) for r in out.collect()}
    assert rows == {("a", 1): (1.0, 3), ("a", 2): (3.0, 4), ("b", 2): (4.0, 4)}
    assert sorted(glob.glob(f"{table}/dt_month=2026-01-01/*.parquet")) == january
    assert sorted(glob.glob(f"{table}/dt_month=2026-02-01/*.parquet")) != february
    before = sorted(map(tuple, out.collect()), key=repr)
    again = upsert_table(spark, batch, ["k", "dt"], table, run_ts=run2)
    assert sorted(map(tuple, again.collect()), key=repr) == before


def test_upsert_matches_null_key_parts(spark):
    target = spark.createDataFrame([("a", None, 1.0, None)], "k string, place string, p double, update_time timestamp_ntz")
    source = spark.createDataFrame([("a", None, 2.0), ("b", None, 3.0)], "k string, place string, p double")
    merged = upsert(target, source, ["k", "place"])
    assert sorted((r.k, r.place, r.p) for r in merged.collect()) == [("a", None, 2.0), ("b", None, 3.0)]


def test_reading_one_series_skips_most_of_a_keyed_table(spark, tmp_path):
    rows = spark.range(20000).selectExpr("concat('series ', id % 1000) as k", "date '2026-01-01' + int(id / 1000) as dt", "id as v")
    spark.conf.set("parquet.page.row.count.limit", "200")
    try:
        out = upsert_table(spark, rows, ["dt", "k"], str(tmp_path / "keyed"))
    finally:
        spark.conf.unset("parquet.page.row.count.limit")
    one = out.where("k = 'series 77'")
    assert len(one.collect()) == 20
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert 20 <= scan.metrics().apply("numOutputRows").value() <= 400
