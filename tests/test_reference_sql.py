"""Each job agrees with its DuckDB reference statement on the stored tables."""

from __future__ import annotations

import os

import pytest

from fundlens.plans import crawl, curation, fundamentals, publish, setups
from fundlens.plans.reference_sql import BY_QUERY
from tests.compare import assert_same

JOBS = {
    "clean_locale_columns": fundamentals.clean_locale_columns,
    "clean_locale_columns_scaled": fundamentals.clean_locale_columns_scaled,
    "coerce_columns": fundamentals.coerce_columns,
    "coerce_columns_nullable": fundamentals.coerce_columns_nullable,
    "range_screen": fundamentals.range_screen,
    "decision_matrix": fundamentals.decision_matrix,
    "normalize_criteria": fundamentals.normalize_criteria,
    "gaussian_factors": fundamentals.gaussian_factors,
    "criterion_weights": fundamentals.criterion_weights,
    "weighted_score": fundamentals.weighted_score,
    "attach_scores": fundamentals.attach_scores,
    "top_k": fundamentals.top_k,
    "ordinal_rank": fundamentals.ordinal_rank,
    "screen_fundamentals": fundamentals.screen_fundamentals,
    "gaussian_ahp_rank": fundamentals.gaussian_ahp_rank,
    "gaussian_ahp_rank_normalized": fundamentals.gaussian_ahp_rank_normalized,
    "category_ranking": fundamentals.category_ranking,
    "screen_backfill": publish.screen_backfill,
    "dated_result_sink": publish.dated_result_sink,
    "top10_membership": fundamentals.top10_membership,
    "screen_funnel": fundamentals.screen_funnel,
    "snapshots_typed_upsert": curation.snapshots_typed_table,
    "price_history_scan": setups.price_history_scan,
    "strip_exchange_suffix": setups.strip_exchange_suffix,
    "shortlist_history": setups.shortlist_history,
    "align_calendar": setups.align_calendar,
    "sma": setups.sma,
    "ewma": setups.ewma,
    "log_return": setups.log_return,
    "rolling_volatility": setups.rolling_volatility,
    "latest_bar": setups.latest_bar,
    "larry_williams": setups.larry_williams,
    "larry_williams_sma": setups.larry_williams_sma,
    "ma_crossover": setups.ma_crossover,
    "ma_crossover_sma": setups.ma_crossover_sma,
    "annual_volatility": setups.annual_volatility,
    "setup_report": setups.setup_report,
    "setup_report_full_history": setups.setup_report_full_history,
    "signal_history": setups.signal_history,
    "shortlist_signals": setups.shortlist_signals,
    "signal_forward_returns": setups.signal_forward_returns,
    "signal_hit_rates": setups.signal_hit_rates,
    "bars_curate": curation.bars_curate,
    "universe_scan": crawl.universe_scan,
    "universe_pages": crawl.universe_pages,
    "crawl_health": crawl.crawl_health,
    "rank_changes": fundamentals.rank_changes,
    "shortlist_turnover": fundamentals.shortlist_turnover,
    "ranking_spells": fundamentals.ranking_spells,
    "shortlist_fund_returns": setups.shortlist_fund_returns,
    "shortlist_returns": setups.shortlist_returns,
    "bars_quality": setups.bars_quality,
    "ewma_full_history": setups.ewma_full_history,
    "panel_to_bars": setups.panel_to_bars,
    "panel_setup_report": setups.panel_setup_report,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    assert_same(JOBS[name](spark, tables), tables, BY_QUERY[name])
