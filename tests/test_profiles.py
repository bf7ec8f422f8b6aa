"""The daily flow under other settings equals separate runs, and refuses unknown indicators."""

from __future__ import annotations

import os

import pytest

from fundlens.plans import crawl, setups
from fundlens.runtime import new_work_dir
from fundlens.settings import CRAWL_RUN_DATE, PROFILES, Profile
from tests.compare import rows


def same(one, two):
    assert rows(one.toPandas(), one.columns) == rows(two.toPandas(), two.columns)


def test_profiles_equal_separate_runs(spark, sf_small):
    root = new_work_dir(spark, "profiles_test")
    found = crawl.daily_shortlist_profiles(spark, sf_small, out_root=root).cache()
    same(found.where("profile = 'shipped'").drop("profile"), crawl.daily_shortlist_signals(spark, sf_small))
    income = found.where("profile = 'income'").drop("profile")
    same(income, crawl.daily_shortlist_signals(spark, sf_small, profile=PROFILES["income"]))
    assert 0 < income.count() <= 20 and income.where("dividend_yield < 8 or avg_daily_liquidity < 50000").isEmpty()

    accepted = crawl.daily_snapshot(spark, sf_small, CRAWL_RUN_DATE, new_work_dir(spark, "profiles_test")).count()
    everyone = found.where("profile = 'open'")
    assert everyone.count() == accepted == everyone.agg({"rank": "max"}).first()[0]
    report = setups.setup_report(spark, sf_small, CRAWL_RUN_DATE, PROFILES["open"].larry_williams, PROFILES["open"].crossover)
    columns = ("symbol", "larry_williams", "ma_crossover", "annual_volatility")
    ranked = everyone.join(report.select("symbol"), "symbol", "left_semi").select(*columns)
    same(ranked.distinct(), report.join(everyone.select("symbol"), "symbol", "left_semi").select(*columns))
    for name in PROFILES:
        assert os.path.isdir(f"{root.removeprefix('file:')}/profile={name}/run_date=2024-12-31")


def test_unknown_indicators():
    with pytest.raises(ValueError, match="unknown indicators: yield"):
        Profile(bounds={"yield": (1, None)})
    with pytest.raises(ValueError, match="height, yield"):
        Profile(criteria={"yield": 1, "price": 1}, bounds={"height": (None, 0)})
    assert Profile(bounds={"anything": (None, None)}).limit == 10
