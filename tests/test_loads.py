"""Keyed loads: a repeated load with the same run time changes nothing."""

import pytest
from pyspark.sql import functions as F

from resinflow.plans import loads
from resinflow.session import scratch_path


@pytest.mark.parametrize("name", sorted(loads.KEYED))
def test_repeat_load_is_idempotent(spark, sf001, name):
    table = scratch_path(spark, f"load-{name}")
    run = F.lit("2027-01-01 00:00:00").cast("timestamp_ntz")
    first = loads.load(spark, sf001, name, table, run_ts=run)
    n = first.count()
    second = loads.load(spark, sf001, name, table, run_ts=run)
    assert second.count() == n
    spec = loads.KEYED[name]
    key = spec.merge_key or spec.hash_columns
    assert second.groupBy(*key).count().where("count > 1").count() == 0
    assert second.where(F.col("hashkey").isNull()).count() == 0
    rows = loads.keyed_rows(spark, sf001, name, run)  # the table holds every key of the job's rows
    assert rows.select(*key).distinct().exceptAll(second.select(*key)).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_scraped_landing_writes_months_and_quarantine(spark, sf001, data_root, which):
    import os
    from resinflow.plans import scraped
    tables = sf001 if which == "sf" else os.path.join(data_root, "odd")
    out = scratch_path(spark, "scraped-landing")
    landed = scraped.scraped_price_landing(spark, tables, out)
    quotes = spark.read.parquet(f"{out}/landing=quotes")
    assert "month" in quotes.columns
    assert quotes.where("valid <> 1 OR trunc(dt, 'MM') <> month").count() == 0
    assert spark.read.parquet(f"{out}/landing=quarantine").where("valid <> 0 OR low_price IS NOT NULL").count() == 0
    # landed rows are exactly the distinct input rows, each once
    raw = spark.read.parquet(os.path.join(tables, "scraped_prices.parquet")).select(*scraped.SCRAPED_COLUMNS)
    assert landed.count() == raw.distinct().count()
    assert landed.select(*scraped.SCRAPED_COLUMNS).exceptAll(raw.distinct()).count() == 0


@pytest.mark.parametrize("share_rows", [2_000_000, 50])
def test_quotes_are_shuffled_once_to_be_landed(spark, monkeypatch, share_rows):
    import datetime as dt
    from resinflow.plans import scraped
    monkeypatch.setattr(scraped, "SHARE_ROWS", share_rows)
    day = [None, *(dt.date(2026, 1 + k % 3, 1 + k % 28) for k in range(84))]
    rows = [(d, None, "地膜", "华东", str(k % 2), "厂A", None, "8500", "来源A", None) for k in range(4) for d in day]  # made-up quotes
    types = {"dt": "date", "crawl_time": "timestamp"}
    folder = scratch_path(spark, "quotes")
    spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in scraped.SCRAPED_COLUMNS)) \
        .write.parquet(f"{folder}/scraped_prices.parquet")
    landed = scraped.scraped_price_landing(spark, folder, f"{folder}/landed").select(*scraped.SCRAPED_COLUMNS)
    assert sorted(map(tuple, landed.collect()), key=repr) == sorted(set(rows), key=repr)
    quotes = spark.read.parquet(f"{folder}/scraped_prices.parquet")
    plan = scraped.deal_by_month(quotes).distinct()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one of them only counts the months' rows


def test_daily_summary_counts_each_quote_and_factory_once(spark):
    import datetime as dt
    from resinflow.plans import scraped
    day, noon = dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 12)

    def quote(price, factory="厂A", market="华东", date=day, name="地膜", at=noon):  # made-up quotes
        return (date, None, name, market, " ", factory, None, price, "来源A", at)

    rows = [quote("8500-8600"), quote("8500-8600"), quote("8500-8600", market=None), quote("--"), quote("8400", at=None), quote("8400", at=None),
            quote("9000-8000", "厂B"), quote(None, "厂B"), quote("8700", "厂C"), quote("8800", None), quote("8800", None),
            quote("8100", date=None), quote("8100", date=None), quote("8200", name=None), quote("--", name="无价")]
    types = {"dt": "date", "crawl_time": "timestamp"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in scraped.SCRAPED_COLUMNS)
    folder = scratch_path(spark, "summary")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/scraped_prices.parquet")
    summary = scraped.scraped_price_daily_summary(spark, folder)
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("- Sort [") == 1  # single quotes are shuffled and sorted once
    assert sorted(map(tuple, summary.collect()), key=repr) == sorted([
        (day, "地膜", 8400.0, 8800.0, 2, 5), (None, "地膜", 8100.0, 8100.0, 1, 1), (day, None, 8200.0, 8200.0, 1, 1)], key=repr)
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none/scraped_prices.parquet")
    assert scraped.scraped_price_daily_summary(spark, f"{folder}/none").isEmpty()


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_article_landing_splits_valid_and_quarantine_in_one_layout(spark, sf001, data_root, which):
    import os
    from resinflow.plans import articles
    tables = sf001 if which == "sf" else os.path.join(data_root, "odd")
    out = scratch_path(spark, "article-landing")
    landed = articles.article_landing(spark, tables, out)
    good = spark.read.parquet(f"{out}/landing=articles")
    assert {"polymer", "report_type"} <= set(good.columns)
    assert good.where("valid <> 1 OR published IS NULL").count() == 0
    if os.path.isdir(f"{out}/landing=quarantine"):
        bad = spark.read.parquet(f"{out}/landing=quarantine")
        assert bad.where("valid <> 0 OR published IS NOT NULL").count() == 0
    n_in = sum(spark.read.parquet(os.path.join(tables, f"{t}.parquet")).count() for t in ("pe_reports", "pp_reports"))
    assert landed.count() == n_in
    # nested rows keep their map key order and position
    src = spark.read.parquet(os.path.join(tables, "pe_reports.parquet")) \
        .select("doc_id", F.transform("data_list", lambda m: F.map_keys(m)).alias("keys"))
    kept = spark.read.parquet(out).where("polymer = 'PE'") \
        .select("doc_id", F.transform("data_list", lambda m: F.map_keys(m)).alias("keys"))
    assert src.exceptAll(kept).count() == 0
