"""Physical-plan checks: the properties the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from fundlens.plans import crawl, fundamentals, setups

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = {
    "screen_fundamentals": fundamentals.screen_fundamentals,
    "category_ranking": fundamentals.category_ranking,
    "gaussian_ahp_rank_normalized": fundamentals.gaussian_ahp_rank_normalized,
    "ordinal_rank": fundamentals.ordinal_rank,
    "coerce_columns": fundamentals.coerce_columns,
    "setup_report": setups.setup_report,
    "signal_history": setups.signal_history,
    "ewma_full_history": setups.ewma_full_history,
    "bars_quality": setups.bars_quality,
    "universe_pages": crawl.universe_pages,
    "crawl_health": crawl.crawl_health,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_outside_page_extraction(spark, sf_small, name):
    text = plan(JVM_ONLY[name](spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in text], name


def test_extraction_runs_in_arrow_batches(spark, sf_small):
    assert "MapInPandas" in plan(crawl.extract_indicators(spark, sf_small))


def test_run_date_reaches_the_scan(spark, sf_small):
    text = plan(fundamentals.screen_fundamentals(spark, sf_small))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,2024-12-27)]" in text


def test_trailing_year_reaches_the_scan(spark, sf_small):
    text = plan(setups.price_history_scan(spark, sf_small))
    assert "GreaterThan(trade_date,2023-12-31)" in text and "LessThanOrEqual(trade_date,2024-12-31)" in text


def test_global_top_ten_is_taken_per_task(spark, sf_small):
    assert "TakeOrderedAndProject" in plan(fundamentals.screen_fundamentals(spark, sf_small))


def test_per_group_limit_runs_before_the_shuffle(spark, sf_small):
    assert "WindowGroupLimit" in plan(fundamentals.category_ranking(spark, sf_small))


def test_page_selection_does_not_parse(spark, sf_small):
    assert "MapInPandas" not in plan(crawl.universe_pages(spark, sf_small))
