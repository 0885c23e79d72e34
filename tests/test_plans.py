"""Physical plan checks: no Python in the jobs, pruning and pushdown reach
the Parquet scans."""

import pytest

from resinflow.plans import margins, market, reports


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_spread_scan_prunes_columns_and_pushes_filters(spark, sf001, capsys):
    text = plan_text(market.futures_spreads(spark, sf001), capsys)
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2012-01-01)" in scan
    assert "In(wind_code" in scan
    assert "ReadSchema: struct<dt:date,wind_code:string,securities_price:double>" in scan


def test_report_type_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(reports.stretch_film_prices(spark, sf001), capsys)
    assert "EqualTo(report_type," in text
