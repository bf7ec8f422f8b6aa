"""The parts of a score add up to it, and hand-worked movements of a ranking."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens.plans import fundamentals
from fundlens.settings import CRITERIA


def test_contributions_sum_to_the_score(spark, sf_small):
    parts = fundamentals.ranking_explained(spark, sf_small).toPandas()
    scores = fundamentals.backfill_rankings(spark, sf_small).toPandas().set_index(["run_date", "rank"])
    by_fund = parts.groupby(["run_date", "rank"])
    assert len(by_fund) == len(scores) > 0
    assert (by_fund["criterion"].agg(set) == set(CRITERIA)).all() and (by_fund.size() == len(CRITERIA)).all()
    assert by_fund["contribution"].sum().to_dict() == pytest.approx(scores["score"].to_dict(), rel=1e-9)
    assert (parts.groupby(["run_date", "criterion"])["weight"].nunique() <= 1).all()
    defined = parts.dropna(subset="weight").groupby(["run_date", "rank"])["weight"].sum()
    assert defined.to_numpy() == pytest.approx(1.0)


def test_rank_changes_by_hand(spark, monkeypatch):
    first, second, third = (dt.date(2024, 5, day) for day in (3, 10, 17))
    ranked = spark.createDataFrame(
        [(first, "fiis", "A", 1), (first, "fiis", "B", 2), (second, "fiis", "B", 1), (second, "fiis", "C", 2)],
        "run_date date, category string, symbol string, rank bigint",
    )
    exports = spark.createDataFrame([(first,), (second,), (third,)], "run_date date")
    monkeypatch.setattr(fundamentals, "backfill_rankings", lambda *_: ranked)
    monkeypatch.setattr(fundamentals, "read_fund_snapshots", lambda *_: exports)
    got = fundamentals.rank_changes(spark, "").withColumn("day", F.dayofmonth("run_date"))
    assert {(r.day, r.symbol, r.rank_now, r.rank_before, r.change) for r in got.collect()} == {
        (10, "A", None, 1, "left"),
        (10, "B", 1, 2, "stayed"),
        (10, "C", 2, None, "entered"),
        (17, "B", None, 1, "left"),
        (17, "C", None, 2, "left"),
    }
