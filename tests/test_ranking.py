"""Range screen and Gaussian AHP ranking on small hand-checked inputs."""

from __future__ import annotations

import pytest

from fundlens.operators import ranking
from fundlens.operators.screening import range_screen
from fundlens.settings import SCREEN_BOUNDS

TWO = {"price": -1, "dividend_yield": 1}


@pytest.fixture()
def three(spark):
    return spark.createDataFrame(
        [("A", "x", 10.0, 12.0), ("B", "x", 20.0, 18.0), ("C", "x", 30.0, 15.0)],
        "symbol string, category string, price double, dividend_yield double",
    )


def _by_symbol(df):
    return {r["symbol"]: r for r in df.collect()}


def test_default_scores_use_raw_values(three):
    got = _by_symbol(ranking.gaussian_ahp_rank(three, TWO, limit=None))
    assert got["A"]["score"] == pytest.approx(10.571429, rel=1e-6)
    assert got["B"]["score"] == pytest.approx(19.428571, rel=1e-6)
    assert got["C"]["score"] == pytest.approx(25.714286, rel=1e-6)
    assert [got[s]["rank"] for s in "ABC"] == [3, 2, 1]


def test_normalised_scores_reverse_the_order(three):
    got = _by_symbol(ranking.gaussian_ahp_rank(three, TWO, limit=None, normalize=True))
    assert got["A"]["score"] == pytest.approx(0.913164, rel=1e-5)
    assert got["B"]["score"] == pytest.approx(0.630255, rel=1e-5)
    assert got["C"]["score"] == pytest.approx(0.463588, rel=1e-5)
    assert [got[s]["rank"] for s in "ABC"] == [1, 2, 3]


def test_weights_sum_to_one_and_keep_sign(three):
    factors = ranking.gaussian_factors(three, tuple(TWO))
    weights = ranking.criterion_weights(factors, tuple(TWO)).first()
    assert weights["price"] == pytest.approx(0.714286, rel=1e-5)
    assert weights["price"] + weights["dividend_yield"] == pytest.approx(1.0)


def test_single_row_scores_zero(spark):
    one = spark.createDataFrame([("A", "x", 10.0, 12.0)], "symbol string, category string, price double, dividend_yield double")
    row = ranking.gaussian_ahp_rank(one, TWO).first()
    assert row["score"] == 0.0 and row["rank"] == 1


def test_all_zero_criterion_scores_zero(spark):
    df = spark.createDataFrame(
        [("A", "x", 0.0, 12.0), ("B", "x", 0.0, 18.0)], "symbol string, category string, price double, dividend_yield double"
    )
    assert {r["score"] for r in ranking.gaussian_ahp_rank(df, TWO).collect()} == {0.0}


def test_ties_break_by_symbol_then_category(spark):
    df = spark.createDataFrame(
        [("B", "y", 1.0, 1.0), ("A", "y", 1.0, 1.0), ("A", "x", 1.0, 1.0)],
        "symbol string, category string, price double, dividend_yield double",
    )
    got = ranking.gaussian_ahp_rank(df, TWO).orderBy("rank").collect()
    assert [(r["symbol"], r["category"]) for r in got] == [("A", "x"), ("A", "y"), ("B", "y")]


def test_empty_input_gives_empty_ranking(spark):
    df = spark.createDataFrame([], "symbol string, category string, price double, dividend_yield double")
    assert ranking.gaussian_ahp_rank(df, TWO).count() == 0


def test_negative_limit_is_rejected(three):
    with pytest.raises(ValueError):
        ranking.gaussian_ahp_rank(three, TWO, limit=-1)


def test_global_numbering_is_one_to_n(spark):
    df = spark.range(0, 5000).selectExpr("cast(id as string) as symbol", "'c' as category", "cast(id % 97 as double) as score")
    ranked = ranking.ordinal_rank(df.repartition(7), limit=None)
    ranks = sorted(r["rank"] for r in ranked.collect())
    assert ranks == list(range(1, 5001))
    first = ranked.where("rank = 1").first()
    assert first["score"] == 96.0


def test_screen_boundaries(spark):
    cols = "case string, dividend_yield double, avg_daily_liquidity long, price_to_book double, holders long"
    rows = [
        ("lower", 12.0, 200000, 0.0, 10000),
        ("upper", 20.0, 900000, 0.85, 50000),
        ("yield_high", 20.01, 900000, 0.8, 50000),
        ("liquidity_low", 15.0, 199999, 0.8, 50000),
        ("zero_is_bound", 15.0, 900000, -0.01, 50000),
        ("few_holders", 15.0, 900000, 0.8, 9999),
        ("null_fails", None, 900000, 0.8, 50000),
    ]
    kept = {r["case"] for r in range_screen(spark.createDataFrame(rows, cols), SCREEN_BOUNDS).collect()}
    assert kept == {"lower", "upper"}


def test_tighter_bounds_never_add_rows(spark, sf_small):
    from fundlens.plans.fundamentals import typed_snapshots

    typed = typed_snapshots(spark, sf_small)
    loose = range_screen(typed, SCREEN_BOUNDS).count()
    tight = dict(SCREEN_BOUNDS, dividend_yield=(13, 19))
    assert range_screen(typed, tight).count() <= loose
