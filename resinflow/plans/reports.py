"""Daily tables from the crawled market reports: film prices, production
shares, auction lots, feedstock prices and producer inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resinflow.functions.dates import parse_iso_date, parse_slash_date, parse_slash_or_iso_date
from resinflow.functions.numbers import price_range, range_low_text, strip_ws, to_number, before_last_dash
from resinflow.operators.fill import fill_workdays
from resinflow.operators.versions import newest_per_key, raise_if
from resinflow.sources import articles as A
from resinflow.sources.tables import read_table

PRICE_UNIT = "元/吨"


def newest_first() -> list:
    """Order that puts the newest article first: publication time, then collection order."""
    return [F.col("published").desc(), F.col("article_seq").desc()]
SHARES_CUTOFF = "2020-08-20"  # share reports before this day use an older layout


def stretch_film_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PE stretch film (25μ) closing price on every workday between the
    first and last reported day, carrying the last price over gaps."""
    arts = A.read_reports(spark, tables_dir, "PE", A.PE_FILM_CLOSE)
    el = A.elements(arts)
    key, value = A.first_entry()
    obs = el.select("published", "article_seq", "row_pos",
                    parse_iso_date(key).alias("dt"),
                    to_number(F.try_element_at(F.from_json(value, "map<string,string>"),
                                               F.lit("25μ"))).alias("prod_price"))
    obs = obs.where(F.col("dt").isNotNull())
    obs = newest_per_key(obs, ["dt"], newest_first() + [F.col("row_pos")]).select("dt", "prod_price")
    cal = read_table(spark, tables_dir, "work_calendar")
    filled = fill_workdays(obs, cal, [], ["prod_price"])
    return filled.select("dt", F.lit("PE缠绕膜").alias("prod_name"), F.lit("25μ").alias("prod_standard"),
                         F.lit(PRICE_UNIT).alias("prod_unit"), "prod_price")


def farm_film_prices(spark: SparkSession, tables_dir: str, blocked_links: Sequence[str] = ()) -> DataFrame:
    """Daily low and high price per agricultural film product on every workday
    of the reported span, each product carried from its last quote."""
    arts = A.read_reports(spark, tables_dir, "PE", A.PE_FARM_FILM, blocked_links)
    el = A.elements(arts)
    key, value = A.first_entry()
    quotes = el.select("published", "article_seq", "row_pos", parse_iso_date(key).alias("dt"),
                       F.explode(F.from_json(value, "map<string,string>")).alias("prod_name", "price"))
    low, high = price_range(F.col("price"))
    obs = quotes.where(F.col("dt").isNotNull()).select(
        "published", "article_seq", "row_pos", "dt", "prod_name",
        low.alias("prod_low_price"), high.alias("prod_high_price"))
    obs = newest_per_key(obs, ["prod_name", "dt"], newest_first() + [F.col("row_pos")]) \
        .select("dt", "prod_name", "prod_low_price", "prod_high_price")
    cal = read_table(spark, tables_dir, "work_calendar")
    filled = fill_workdays(obs, cal, ["prod_name"], ["prod_low_price", "prod_high_price"])
    return filled.select("dt", "prod_name", F.lit("山东").alias("prod_province"),
                         "prod_low_price", "prod_high_price")


# Parent category of each PE use in the production share reports.
PE_SHARE_PARENTS = {
    "高压": "高压", "涂覆": "高压",
    "80级管材": "低压管材", "100级管材": "低压管材", "地暖级管材": "低压管材",
    "大中空": "低压中空", "小中空": "低压中空",
    "低熔注塑": "低压注塑", "高熔注塑": "低压注塑",
    "低压薄膜": "低压薄膜", "低压拉丝": "低压拉丝", "线性": "线性", "其他": "其他", "检修": "检修",
}

# Parent category of each PP use; 均聚注塑, 共聚注塑, 纤维 and 管材 are also
# grouped headers whose cell is a JSON object of child uses.
PP_SHARE_PARENTS = {
    "拉丝": "拉丝",
    "薄壁注塑": "均聚注塑", "普通均聚注塑": "均聚注塑",
    "低熔注塑": "共聚注塑", "中熔注塑": "共聚注塑", "高熔注塑": "共聚注塑",
    "低熔纤维": "纤维", "高熔纤维": "纤维",
    "BOPP": "BOPP", "CPP": "CPP",
    "PPR管材": "管材", "PPB管材": "管材",
    "透明料": "透明料", "其他": "其他", "停车": "检修",
}
PP_SHARE_GROUPS = ["均聚注塑", "共聚注塑", "纤维", "管材"]


def _with_parent(df: DataFrame, mapping: dict[str, str], what: str) -> DataFrame:
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    df = df.withColumn("parent_category", F.try_element_at(lookup, F.col("prod_standard")))
    return raise_if(df, F.col("parent_category").isNull(), f"unknown use in {what}")


def pe_production_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PE production share per use and day from the newest report of each day."""
    arts = A.read_reports(spark, tables_dir, "PE", A.PE_SHARES) \
        .where(F.col("report_day") > F.lit(SHARES_CUTOFF).cast("date"))
    el = A.elements(arts).withColumn("dt", parse_slash_date(A.cell("日期"))).where(F.col("dt").isNotNull())
    cells = A.header_entries(el, lambda h: h != F.lit("日期"))
    obs = cells.select("published", "article_seq", "row_pos", "col_pos", "dt",
                       F.col("header").alias("prod_standard"),
                       strip_ws(F.col("value")).alias("prod_percent"))
    obs = newest_per_key(obs, ["dt", "prod_standard"],
                         newest_first() + [F.col("row_pos"), F.col("col_pos")])
    obs = _with_parent(obs, PE_SHARE_PARENTS, "PE production shares")
    return obs.select("dt", "prod_standard", "parent_category", "prod_percent",
                      F.lit("爬虫").alias("remark"))


def pp_production_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PP production share per use and day from the newest report of each day,
    flattening grouped headers into their child uses."""
    arts = A.read_reports(spark, tables_dir, "PP", A.PP_SHARES) \
        .where(F.col("report_day") > F.lit(SHARES_CUTOFF).cast("date"))
    el = A.elements(arts).withColumn("dt", parse_slash_date(A.cell("日期"))).where(F.col("dt").isNotNull())
    cells = A.header_entries(el, lambda h: h != F.lit("日期"))
    is_group = F.col("header").isin(PP_SHARE_GROUPS)
    pairs = F.when(is_group, F.map_entries(F.from_json(F.col("value"), "map<string,string>"))) \
        .otherwise(F.array(F.struct(F.col("header").alias("key"), F.col("value").alias("value"))))
    flat = cells.select("published", "article_seq", "row_pos", "col_pos", "dt",
                        F.posexplode(pairs).alias("sub_pos", "kv"))
    obs = flat.select("published", "article_seq", "row_pos", "col_pos", "sub_pos", "dt",
                      F.col("kv.key").alias("prod_standard"), F.col("kv.value").alias("prod_percent"))
    obs = newest_per_key(obs, ["dt", "prod_standard"],
                         newest_first() + [F.col("row_pos"), F.col("col_pos"), F.col("sub_pos")])
    obs = _with_parent(obs, PP_SHARE_PARENTS, "PP production shares")
    return obs.select("dt", "prod_standard", "parent_category", "prod_percent")


# Auction product families: linear is LLDPE, low pressure HDPE, high pressure LDPE.
AUCTION_FAMILIES = {"线性": "LLDPE", "低压": "HDPE", "高压": "LDPE"}
UNSOLD = "流拍"


def auction_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed PE auction lots per day with a numeric deal price."""
    arts = A.read_reports(spark, tables_dir, "PE", A.PE_AUCTION).where(F.col("published").isNotNull())
    el = A.elements(arts)
    fam = F.create_map(*[F.lit(x) for kv in AUCTION_FAMILIES.items() for x in kv])
    price_text = A.cell("成交价")
    lots = el.select(
        F.col("report_day").alias("dt"),
        A.cell("产品类型").alias("type_name"),
        F.try_element_at(fam, A.cell("产品类型")).alias("prod_name"),
        A.cell("产品牌号").alias("prod_brand"),
        A.cell("交货地").alias("delivery_place"),
        price_text.alias("transaction_price"),
        A.cell("成交率").alias("turnover_rate"),
        A.cell("挂单量（吨）").alias("pending_order_amount"),
        A.cell("成交量（吨）").alias("trading_amount"),
        F.col("link").alias("url_link"),
        F.when(strip_ws(price_text) == UNSOLD, F.lit(None).cast("double"))
        .otherwise(to_number(before_last_dash(price_text))).alias("prod_price"),
    )
    return lots.distinct()


FILM_RECODE = {"BOPP厚光膜": "BOPP光膜"}


def film_closing_prices(spark: SparkSession, tables_dir: str, blocked_links: Sequence[str] = ()) -> DataFrame:
    """PP film closing prices per day, product and thickness."""
    arts = A.read_reports(spark, tables_dir, "PP", A.PP_FILM_CLOSE, blocked_links)
    el = A.elements(arts)
    recode = F.create_map(*[F.lit(x) for kv in FILM_RECODE.items() for x in kv])
    name = A.cell("产品")
    rows = el.select("published", "article_seq", "row_pos",
                     parse_iso_date(A.cell("日期")).alias("dt"),
                     F.coalesce(F.try_element_at(recode, name), name).alias("prod_name"),
                     A.cell("规格").alias("prod_thicknesses"),
                     to_number(A.cell("价格")).alias("prod_price")).where(F.col("dt").isNotNull())
    rows = newest_per_key(rows, ["dt", "prod_name", "prod_thicknesses"],
                          newest_first() + [F.col("row_pos").desc()])
    return rows.select("dt", "prod_name", "prod_thicknesses", F.lit(PRICE_UNIT).alias("prod_unit"),
                       "prod_price")


def feedstock_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PP powder and propylene prices per province (low end of each range)."""
    arts = A.read_reports(spark, tables_dir, "PP", A.PP_FEEDSTOCK)
    el = A.elements(arts).withColumn("prod_area", A.cell("地区"))
    cells = A.header_entries(el, lambda h: h != F.lit("地区"))
    rows = cells.select("article_seq", "row_pos", F.col("report_day").alias("dt"),
                        F.col("header").alias("prod_name"), "prod_area",
                        to_number(range_low_text(F.col("value"))).alias("prod_price"),
                        F.col("link").alias("url_link")).where(F.col("dt").isNotNull())
    rows = newest_per_key(rows, ["dt", "prod_name", "prod_area"],
                          [F.col("url_link").desc(), F.col("row_pos").desc(), F.col("article_seq").desc()])
    return rows.select("dt", "prod_name", "prod_area", F.lit(PRICE_UNIT).alias("prod_unit"),
                       "prod_price", "url_link")


def producer_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily producer inventory level, keeping the newest report per day."""
    arts = A.read_reports(spark, tables_dir, "PE", A.PE_INVENTORY)
    el = A.elements(arts)
    key, value = A.first_entry()
    rows = el.select("published", "article_seq", "row_pos", parse_slash_or_iso_date(key).alias("dt"),
                     to_number(value).alias("oil_repertory"), F.col("link").alias("url_link"), "title") \
        .where(F.col("dt").isNotNull())
    rows = newest_per_key(rows, ["dt"], newest_first() + [F.col("row_pos")])
    return rows.select("dt", "oil_repertory", "url_link", "title")
