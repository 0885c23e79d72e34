"""Stream loads: restart from the checkpoint, late older versions, replays.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from resinflow.plans.scraped import clean_quotes
from resinflow.streaming import scraped, status

TS = dt.datetime
RATE_SCHEMA = ("response_id bigint, code string, fetched_at timestamp, entity array<struct<id bigint, "
               "date string, categoryName string, materialName string, productName string, operatingRate string>>")


def _entity(i, day, rate, product="包装膜"):
    return (i, day, "PE", "LLDPE", product, rate)


def _folder(name):
    return tempfile.mkdtemp(prefix=f"resinflow-{name}-")


def _files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.startswith("part-")}


SCRAPED_SCHEMA = ("dt date, po_code string, prod_name string, prod_market string, prod_specifications string, "
                  "prod_factory string, prod_area string, prod_price string, plat_source_remark string, "
                  "crawl_time timestamp")


def _quote(day, price, factory="厂A", code=None):
    return (dt.date(2026, 3, day), code, "地膜", "华东", " ", factory, "华东", price, "来源A", TS(2026, 3, day, 9))


def test_scraped_stream_lands_each_distinct_row_once(spark):
    root = _folder("scraped")
    first = [_quote(1, "8500-8600"), _quote(1, "8500-8600"), _quote(2, "--")]
    second = [_quote(1, "8500-8600"), _quote(3, "约 8700 "), _quote(4, None), _quote(4, "9000-8000")]
    for wave in (first, second):
        spark.createDataFrame(wave, SCRAPED_SCHEMA).write.mode("append").parquet(f"{root}/source")
        scraped.land_scraped_stream(spark, f"{root}/source", f"{root}/landed", f"{root}/cp")
    # a restart with no new files lands nothing
    scraped.land_scraped_stream(spark, f"{root}/source", f"{root}/landed", f"{root}/cp")
    landed = scraped.read_landed_quotes(spark, f"{root}/landed")
    want = clean_quotes(spark.createDataFrame(first + second, SCRAPED_SCHEMA).distinct())
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert landed.where("valid = 1").count() == 2
    assert os.path.isdir(f"{root}/landed/landing=quarantine")


def test_scraped_stream_lands_a_repeated_quote_without_a_day_once(spark):
    root = _folder("scraped-null")
    undated = (None, *_quote(1, "8500")[1:])
    for wave in ([undated, _quote(2, "8600")], [undated, _quote(3, "--")]):
        spark.createDataFrame(wave, SCRAPED_SCHEMA).write.mode("append").parquet(f"{root}/source")
        scraped.land_scraped_stream(spark, f"{root}/source", f"{root}/landed", f"{root}/cp")
    assert scraped.read_landed_quotes(spark, f"{root}/landed").groupBy("dt").count().where("count = 1").count() == 3


def test_scraped_stream_lands_undated_quotes_alone_and_again(spark):
    root = _folder("scraped-undated")
    undated = (None, *_quote(1, "8500")[1:])
    for wave in ([undated], [undated, _quote(2, "8600")], [undated, undated]):
        spark.createDataFrame(wave, SCRAPED_SCHEMA).write.mode("append").parquet(f"{root}/source")
        scraped.land_scraped_stream(spark, f"{root}/source", f"{root}/landed", f"{root}/cp")
    days = [r.dt for r in scraped.read_landed_quotes(spark, f"{root}/landed").collect()]
    assert sorted(days, key=str) == [dt.date(2026, 3, 2), None]


def test_scraped_stream_reads_only_the_landed_months_of_its_batch(spark):
    root = _folder("scraped-months")
    march, may = _quote(1, "8500"), (dt.date(2026, 5, 1), *_quote(1, "8600")[1:])
    scraped.land_batch(spark, spark.createDataFrame([march, may], SCRAPED_SCHEMA), f"{root}/landed")
    # damaged for the test: whoever reads this file of May fails
    with open(f"{root}/landed/landing=quotes/month=2026-05-01/part-damaged.parquet", "wb") as f:
        f.write(b"not a table")
    scraped.land_batch(spark, spark.createDataFrame([march, _quote(2, "8700")], SCRAPED_SCHEMA), f"{root}/landed")
    landed = spark.read.parquet(f"{root}/landed/landing=quotes/month=2026-03-01")
    assert sorted(r.low_price for r in landed.collect()) == [8500.0, 8700.0]


ARTICLE_SCHEMA = ("doc_id string, article_seq bigint, report_type string, link string, title string, "
                  "upload_time string, pub_time string, data_list array<map<string,string>>")


def _status(doc, seq, day, rows):
    return (doc, seq, "PP装置动态汇总", f"https://example.invalid/{doc}", "t", None, day, rows)


def test_status_stream_newer_version_wins_per_plant_and_day(spark):
    root = _folder("status")
    aliases = spark.createDataFrame([("旧名", "新厂")], "raw_name string, _canon string")
    v1 = _status("d1", 1, "2026-03-10", [{"石化名称": "旧名", "用途": "拉丝", "3月10日": "T30S"},
                                         {"石化名称": "新厂", "用途": "注塑", "3月10日": "K8003"}])
    v2 = _status("d2", 2, "2026-03-10", [{"石化名称": "新厂", "用途": "拉丝", "3月10日": "停车"}])
    other = _status("d3", 3, "2026-03-11", [{"石化名称": "总计", "3月11日": ""},
                                            {"石化名称": "乙厂", "3月11日": "S1003"}])
    for wave in ([v2], [v1, other]):
        spark.createDataFrame(wave, ARTICLE_SCHEMA).write.mode("append").parquet(f"{root}/source")
        status.load_status_stream(spark, f"{root}/source", aliases, f"{root}/table", f"{root}/cp")
    got = sorted((r.prod_factory, r.prod_line_id, r.dt.day, r.note, r.prod_standard)
                 for r in status.read_status(spark, f"{root}/table").collect())
    assert got == [("乙厂", "line_1", 11, "S1003", ""), ("新厂", "line_1", 10, "停车", "拉丝")]
