"""Differential and invariance properties of the per-symbol and ranking operators."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.operators import bars as B
from fundlens.operators import ranking
from fundlens.operators.averages import log_return_expr, with_ewma, with_sma
from fundlens.operators.cleaning import coerce_columns
from fundlens.operators.screening import range_screen
from fundlens.plans.crawl import complete_records
from fundlens.plans.crawl import universe_scan
from fundlens.settings import CRITERIA, SCREEN_BOUNDS
from fundlens.sources.tables import read_fund_snapshots, read_price_bars

# Random closes: positive prices with gaps (None) at random places.
closes = st.lists(
    st.one_of(st.none(), st.floats(min_value=0.5, max_value=500.0, allow_nan=False)),
    min_size=1,
    max_size=40,
)


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=st.lists(closes, min_size=1, max_size=3))
def test_averages_and_returns_match_pandas(spark, series):
    rows = [
        (f"S{k}", i, v) for k, values in enumerate(series) for i, v in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "symbol string, trade_date int, close double")
    out = with_ewma(with_sma(df, [3, 5]), [4]).select(
        "*", log_return_expr().alias("log_return")
    )
    got = {(r.symbol, r.trade_date): r for r in out.collect()}
    for k, values in enumerate(series):
        s = pd.Series([np.nan if v is None else v for v in values], dtype="float64")
        want = {
            "sma_3": s.rolling(3).mean(),
            "sma_5": s.rolling(5).mean(),
            "ema_4": s.ewm(span=4, adjust=True).mean(),
            "log_return": np.log(s / s.shift()),
        }
        for i in range(len(values)):
            r = got[(f"S{k}", i)]
            for name, col in want.items():
                assert _same(getattr(r, name), float(col.iloc[i])), (k, i, name, getattr(r, name), col.iloc[i])


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repartitioning_bars_changes_nothing(spark, sf_small):
    bars = read_price_bars(spark, sf_small)
    as_of = bars.agg(F.max("trade_date")).first()[0]
    plain = B.aligned_window(bars, as_of)
    shuffled = B.aligned_window(bars.repartition(13, "bar_id"), as_of)
    base = _sorted_rows(with_ewma(plain.select("symbol", "trade_date", "close"), [9]))
    other = _sorted_rows(with_ewma(shuffled.select("symbol", "trade_date", "close"), [9]))
    assert len(base) == len(other) and len(base) > 0
    for x, y in zip(base, other):
        assert x[:3] == y[:3] and _same(x[3], y[3])


def test_repartitioning_exports_changes_nothing(spark, sf_small):
    raw = read_fund_snapshots(spark, sf_small)

    def ranked(df):
        screened = range_screen(coerce_columns(df), SCREEN_BOUNDS)
        return ranking.gaussian_ahp_rank(screened, CRITERIA, None, group_by=("run_date", "snapshot_id"))

    a = _sorted_rows(ranked(raw).select("run_date", "snapshot_id", "symbol", "category", "rank"))
    b = _sorted_rows(ranked(raw.repartition(11)).select("run_date", "snapshot_id", "symbol", "category", "rank"))
    assert a == b and len(a) > 0


def test_accepted_plus_rejected_is_the_universe(spark, sf_small):
    records = complete_records(spark, sf_small)
    universe = universe_scan(spark, sf_small).distinct()
    assert records.count() == universe.count()
    assert records.select("category", "symbol").distinct().count() == universe.count()
    assert set(r.status for r in records.select("status").distinct().collect()) <= {"accepted", "rejected"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shortlist_report_equals_full_report_restricted(spark, data_dir, folder):
    from fundlens.plans import setups

    tables = os.path.join(data_dir, folder)
    funds = read_fund_snapshots(spark, tables).select("symbol").distinct()
    full = _sorted_rows(setups.setup_report(spark, tables).join(funds, "symbol", "left_semi"))
    part = _sorted_rows(setups.shortlist_report(spark, tables, funds))
    assert len(part) == len(full) and len(full) > 0
    for x, y in zip(full, part):
        assert x[:3] == y[:3] and _same(x[3], y[3]), (x, y)
