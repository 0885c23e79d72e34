"""Each job with reference SQL returns exactly what the SQL returns at sf0.01."""

import pytest

from resinflow.plans import articles, loads, maintenance, margins, market, outliers, plants, scraped, spot
from resinflow.plans import sql as reference
from tests.compare import assert_same

JOBS = {
    "article_landing": articles.article_landing,
    "auction_results": loads.auction_results,
    "continuous_futures": market.continuous_futures,
    "contract_roll": market.contract_roll,
    "exchange_rate_fill": market.exchange_rate_fill,
    "farm_film_prices": loads.farm_film_prices,
    "feedstock_prices": loads.feedstock_prices,
    "film_closing_prices": loads.film_closing_prices,
    "futures_spreads": market.replace_spread_table,
    "layout_drift": articles.layout_drift,
    "latest_report_versions": articles.latest_report_versions,
    "line_capacity_split": maintenance.line_capacity_split,
    "maintenance_latest_flag": maintenance.maintenance_latest_flag,
    "market_panel_build": market.market_panel_build,
    "newest_maintenance_articles": articles.newest_maintenance_articles,
    "operating_rate_load": loads.operating_rate_load,
    "pe_production_shares": loads.pe_production_shares,
    "plant_name_canonical": plants.plant_name_canonical,
    "price_outliers": outliers.price_outliers,
    "producer_inventory": loads.producer_inventory,
    "recent_status_articles": articles.recent_status_articles,
    "report_coverage": articles.report_coverage,
    "reported_line_capacity": plants.reported_line_capacity,
    "scraped_margin_inputs": scraped.scraped_margin_inputs,
    "scraped_price_daily_summary": scraped.scraped_price_daily_summary,
    "scraped_price_landing": scraped.scraped_price_landing,
    "stretch_film_prices": loads.stretch_film_prices,
    "spot_price_load": loads.spot_price_load,
    "keyed_hashkeys": spot.keyed_hashkeys,
    "spot_margin_inputs": spot.spot_margin_inputs,
    "methanol_margins": margins.methanol_margins,
    "oil_cracking_margins": margins.oil_cracking_margins,
    "import_export_margins": margins.import_export_margins,
    "film_processing_margins": margins.film_processing_margins,
    "pe_grade_extraction": plants.pe_grade_extraction,
    "pp_grade_extraction": plants.pp_grade_extraction,
    "header_date_resolution": plants.header_date_resolution,
    "monthly_loss_proration": maintenance.monthly_loss_proration,
    "maintenance_daily_offline": maintenance.maintenance_daily_offline,
    "maintenance_date_parsing": maintenance.maintenance_date_parsing,
    "unregistered_lines": plants.unregistered_lines,
    "plant_daily_fill": plants.plant_daily_fill,
    "pp_status_last_dates": plants.pp_status_last_dates,
    "pp_production_shares": loads.pp_production_shares,
    "spot_price_merge": spot.spot_price_merge,
    "status_use_normalization": plants.status_use_normalization,
    "grade_product_lookup": plants.grade_product_lookup,
}


def test_every_sql_file_has_a_job():
    assert set(reference.names()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    if name not in reference.names():
        pytest.skip("no reference SQL")
    assert_same(JOBS[name](spark, sf001), sf001, reference.text(name))
