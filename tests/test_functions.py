"""Column functions: grades, dates, numbers, labels and hashkeys."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from resinflow.functions import labels as L
from resinflow.functions.dates import parse_plan_date, published_time, resolve_header_date, workbook_date
from resinflow.functions.grades import add_grade
from resinflow.functions.hashkey import with_hashkey
from resinflow.functions.numbers import price_range, to_number

# Status notes below are made up for the tests.
PE_CASES = [
    ("LD6918W", "LD6918W"),
    ("12月1日-12月10日停车", ""),
    ("周六转产J1270H，计划今日转产J1270H", "J1270H"),
    ("转产HD5743H", "HD5743H"),
    ("停车", ""),
    ("0", ""),
    ("计划检修，计划检修10天", ""),
    ("起大修，计划检修至5月", ""),
    ("3日起停车检修", ""),
    ("装置运行，产DFDA-7042", "DFDA-7042"),
    ("转产７０４２", ""),
    ('["转产7042", "稳定"]', ""),
    ("检修后转产2426H", "2426H"),
]
PP_CASES = [
    ("装置产S58", "S58"),
    ("二期因造粒机故障，产粉料", ""),
    ("产粉料", "粉料"),
    ("停车检修，计划15天", ""),
    ("今日转产T30S,稳定", "T30S"),
    ("HP111-B", "HP111-B"),
    ("5日停车", ""),
    ("检修", ""),
]


@pytest.mark.parametrize("polymer,cases", [("PE", PE_CASES), ("PP", PP_CASES)])
def test_grade_rules(spark, polymer, cases):
    df = spark.createDataFrame(cases, "note string, want string")
    got = add_grade(df, polymer, "note", "grade").collect()
    assert [(r.note, r.grade) for r in got] == [(r.note, r.want) for r in got]


def test_null_note_gives_null_grade(spark):
    df = spark.createDataFrame([(None,)], "note string")
    assert add_grade(df, "PE", "note", "g").first().g is None


def test_header_dates(spark):
    rows = [
        ("12月30日", dt.date(2027, 1, 2), dt.date(2026, 12, 30)),
        ("1月2日", dt.date(2026, 12, 30), dt.date(2027, 1, 2)),
        ("3月9日", dt.date(2026, 3, 10), dt.date(2026, 3, 9)),
        ("2月30日", dt.date(2026, 3, 1), None),
        ("2月29日", dt.date(2025, 3, 1), dt.date(2024, 2, 29)),
        ("2021年1月29日", dt.date(2026, 3, 1), dt.date(2021, 1, 29)),
        ("装置动态", dt.date(2026, 3, 1), dt.date(2026, 3, 1)),
    ]
    df = spark.createDataFrame(rows, "h string, pub date, want date")
    got = df.select("want", resolve_header_date(F.col("h"), F.col("pub")).alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_plan_dates(spark):
    rows = [("2027/1/9", dt.date(2027, 1, 9)), ("20270109", dt.date(2027, 1, 9)),
            ("2027年1月9日", dt.date(2027, 1, 9)), ("27年1月9日", dt.date(2027, 1, 9)),
            ("待定", None), ("6月中旬", None), ("2027年4月左右", None), (None, None)]
    df = spark.createDataFrame(rows, "s string, want date")
    assert all(r.got == r.want for r in df.select("want", parse_plan_date(F.col("s")).alias("got")).collect())


def test_workbook_dates(spark):
    rows = [("43430", dt.date(2018, 11, 26)), ("10/2/2017", dt.date(2017, 10, 2)),
            ("2017-11-22", dt.date(2017, 11, 22)), ("Notes", None), ("", None)]
    df = spark.createDataFrame(rows, "s string, want date")
    assert all(r.got == r.want for r in df.select("want", workbook_date(F.col("s")).alias("got")).collect())


def test_published_time(spark):
    rows = [("[2026-03-10 09:30]", None, dt.datetime(2026, 3, 10, 9, 30)),
            ("2026-12-28 07:57:01", None, dt.datetime(2026, 12, 28, 7, 57, 1)),
            (None, "2026-03-10", dt.datetime(2026, 3, 10)),
            ("yesterday", "2026-03-10", None)]
    df = spark.createDataFrame(rows, "u string, p string, want timestamp_ntz")
    got = df.select("want", published_time(F.col("u"), F.col("p")).alias("got")).collect()
    assert all(r.got == r.want for r in got), got


def test_numbers_and_ranges(spark):
    rows = [("8520", 8520.0, 8520.0), (" 8500-8600 ", 8500.0, 8600.0), ("--", None, None),
            ("", None, None), (None, None, None), ("NaN", None, None), ("Infinity", None, None)]
    df = spark.createDataFrame(rows, "s string, lo double, hi double")
    lo, hi = price_range(F.col("s"))
    got = df.select("lo", "hi", lo.alias("glo"), hi.alias("ghi"), to_number(F.col("s")).alias("n")).collect()
    assert all(r.glo == r.lo and r.ghi == r.hi for r in got), got


def test_labels(spark):
    label = "PP (Yarn) CFR China (High):USD/t"
    df = spark.createDataFrame([(label,), ("HDPE Injection South China domestic (Low):CNY/t",),
                                ("Naphtha Asia Weekly",)], "l string")
    got = df.select(L.unit(F.col("l")).alias("u"), L.price_type(F.col("l")).alias("p"),
                    L.quote_type(F.col("l")).alias("q"), L.frequency(F.col("l")).alias("f")).collect()
    assert tuple(got[0]) == ("USD/t", "High", "CFR", "Weekly")
    assert tuple(got[1]) == ("CNY/t", "Low", "domestic", "Weekly")
    assert tuple(got[2]) == ("", "", "", "Weekly")


def _md5(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_hashkey_tuple_text(spark):
    df = spark.createDataFrame([("LLDPE Film", dt.date(2026, 3, 10), 3), ("it's a\\b", dt.date(2026, 1, 2), None)],
                               "label string, dt date, n int")
    got = with_hashkey(df, ["label", "dt"]).collect()
    assert got[0].hashkey == _md5("('LLDPE Film', '20260310')")
    assert got[1].hashkey == _md5("('it\\'s a\\\\b', '20260102')")
    bare = with_hashkey(df, ["label", "dt", "n"], bare_dates=True).collect()
    assert bare[0].hashkey == _md5("('LLDPE Film', 20260310, 3)")
    assert bare[1].hashkey == _md5("('it\\'s a\\\\b', 20260102, None)")
    single = with_hashkey(df, ["label"]).first()
    assert single.hashkey == _md5("('LLDPE Film',)")


def test_numbers_are_plain_decimal_text(spark):
    from resinflow.functions.numbers import to_number
    texts = ["8500d", "7042D", "10f", "0x1p3", "1e3", " 8500 ", "-1.5", ".5", "", "--", "Infinity"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None, None, None, 1000.0, 8500.0, -1.5, 0.5, None, None, None]


def test_oversized_capacity_gives_no_loss(spark):
    from resinflow.operators.intervals import month_loss
    rows = spark.createDataFrame([(1e20, 31), (40.0, 10)], "c double, d int").select(month_loss(F.col("c"), F.col("d")))
    assert [r[0] for r in rows.collect()] == [None, 1.2]
