"""Averages, setups and volatility on short hand-checked series (short 2, long 3, trend 4)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fundlens.operators import signals as S
from fundlens.operators.averages import with_ewma

LW = {"exponential": True, "short_period": 2, "filter_ma": 4}
CO = {"exponential": True, "short_period": 2, "long_period": 3}

# closes, ewma2, ewma3, sma4, larry williams, crossover, report vol, full vol
CASES = {
    "dip": ([12, 11, 10, 9, 14], 12.495868, 11.935484, 11.0, True, True, 614.2229, 426.9735),
    "rise": ([10, 11, 12, 13, 14], 13.520661, 13.161290, 12.5, False, False, 6.6617, 14.5043),
    "below_trend": ([20, 18, 16, 9, 13], 12.512397, 12.903226, 14.0, False, False, 1058.6147, 611.2858),
    "flat_jump": ([10, 10, 10, 10, 14], 12.677686, 12.064516, 11.0, False, False, 377.6891, 267.0666),
    "short": ([10, 9, 14], 12.538462, 12.0, None, False, True, None, 614.2229),
}


@pytest.fixture(scope="module")
def bars(spark):
    rows = []
    start = dt.date(2024, 1, 1)
    for sym, (closes, *_) in CASES.items():
        for i, c in enumerate(closes):
            rows.append((sym, start + dt.timedelta(days=i), float(c), float(c), float(c), float(c), 100))
    return spark.createDataFrame(
        rows, "symbol string, trade_date date, open double, high double, low double, close double, volume long"
    )


def test_last_row_averages(bars):
    averaged = S.with_averages(bars, LW, CO)
    last = {
        r["symbol"]: r
        for r in averaged.select("*", S.is_last_row().alias("_last")).where("_last").collect()
    }
    for sym, (_, e2, e3, s4, *_rest) in CASES.items():
        assert last[sym]["ema_2"] == pytest.approx(e2, abs=5e-7), sym
        assert last[sym]["ema_3"] == pytest.approx(e3, abs=5e-7), sym
        if s4 is None:
            assert last[sym]["sma_4"] is None
        else:
            assert last[sym]["sma_4"] == pytest.approx(s4), sym


@pytest.mark.parametrize("full", [False, True])
def test_setup_report(bars, full):
    got = {r["symbol"]: r for r in S.setup_report(bars, LW, CO, full_history=full).collect()}
    for sym, (_, _, _, _, lw, co, report_vol, full_vol) in CASES.items():
        assert got[sym]["larry_williams"] is lw, sym
        assert got[sym]["ma_crossover"] is co, sym
        want = full_vol if full else report_vol
        if want is None:
            assert got[sym]["annual_volatility"] is None, sym
        else:
            assert got[sym]["annual_volatility"] == pytest.approx(want, abs=5e-5), sym


def test_ewma_with_gap_repeats_previous_value(spark):
    df = spark.createDataFrame(
        [("s", dt.date(2024, 1, d + 1), c) for d, c in enumerate([10.0, None, 20.0, 30.0])],
        "symbol string, trade_date date, close double",
    )
    got = [r["ema_3"] for r in with_ewma(df, [3]).orderBy("trade_date").collect()]
    assert got == pytest.approx([10.0, 10.0, 18.0, 25.384615], rel=1e-6)


def test_ewma_matches_pandas_on_long_history(spark):
    """Blocked sums stay exact far beyond where plain running sums overflow."""
    rng = np.random.default_rng(7)
    n = 6000
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
    closes[rng.choice(n, 300, replace=False)] = np.nan
    days = pd.date_range("2000-01-01", periods=n, freq="D").date
    pdf = pd.DataFrame({"symbol": "s", "trade_date": days, "close": closes})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "symbol string, trade_date date, close double")
    got = with_ewma(df, [2, 9, 21, 200]).orderBy("trade_date").toPandas()
    for span in (2, 9, 21, 200):
        want = pdf["close"].ewm(span=span, adjust=True, ignore_na=False).mean()
        np.testing.assert_allclose(got[f"ema_{span}"].astype(float), want, rtol=1e-12)


def test_flat_prices_never_signal(spark):
    rows = [(f"s{k}", dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 + k, 10.0 + k, 10.0 + k, 10.0 + k, 1)
            for k in range(5) for i in range(120)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, close double, volume long")
    daily = S.with_daily_signals(S.with_averages(df))
    assert daily.where("larry_williams or ma_crossover").count() == 0
