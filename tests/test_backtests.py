"""Backtests and change histories against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fundlens.operators import signals as S
from fundlens.operators.spells import day_spells, value_spells
from fundlens.plans import backtests, crawl, fundamentals, setups
from fundlens.plans.curation import curate_bars
from fundlens.settings import INDICATORS
from fundlens.sources.tables import read_price_bars

BARS = "bar_id long, symbol string, trade_date date, open double, high double, low double, close double, volume long, ingested_at timestamp_ntz"
AS_OF = dt.date(2024, 4, 30)


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


@pytest.fixture(scope="module")
def late_feed(spark, tmp_path_factory):
    """Made-up bars: one symbol is always on time, the others are corrected, late, empty or repeated."""
    rng, rows = np.random.default_rng(7), []

    def deliver(symbol, day, price, hours):
        at = dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=hours)
        rows.append((len(rows), symbol, day, price, price, price, price, 5, at))

    for symbol in ("AAAA11.SA", "BBBB11.SA", "CCCC11"):
        price = 10.0
        for i in range(90):
            day = AS_OF - dt.timedelta(89 - i)
            price *= math.exp(rng.normal() / 40)
            if symbol == "AAAA11.SA" or rng.random() < 0.8:
                deliver(symbol, day, price, 26)
            if symbol != "AAAA11.SA" and rng.random() < 0.4:
                wrong = [price * math.exp(rng.normal() / 10), None, float("nan"), price][rng.integers(4)]
                deliver(symbol, day, wrong, int(rng.choice([47, 48, 49, 100, 400])))
    folder = str(tmp_path_factory.mktemp("late"))
    spark.createDataFrame(rows, BARS).write.parquet(f"{folder}/price_bars.parquet")
    return folder, rows


def signals(closes: list[float | None]) -> tuple[bool, bool]:
    """Both setups on the last of some closes."""

    def above(a, b):
        return bool(a - b > 1e-12 * max(abs(a), abs(b)))

    x = pd.Series(closes, dtype=float)
    e9, e21 = (x.ewm(span=n, adjust=True).mean() for n in (9, 21))
    if len(x) < 2:
        return False, False
    trend = x.rolling(50).mean().iloc[-1]
    lw = above(x.iloc[-1], trend) and above(e9.iloc[-2], x.iloc[-2]) and above(x.iloc[-1], e9.iloc[-1])
    return lw, above(e21.iloc[-2], e9.iloc[-2]) and above(e9.iloc[-1], e21.iloc[-1])


def test_signals_on_the_prices_of_each_day(spark, late_feed):
    folder, rows = late_feed
    calendar = sorted({r[2] for r in rows})

    def closes(symbol, day, until):
        known = {}
        for r in sorted((r for r in rows if r[1] == symbol and r[8] < until), key=lambda r: (r[8], r[0])):
            known[r[2]] = None if r[6] is None or math.isnan(r[6]) else r[6]
        return [known.get(d) for d in calendar if d <= day]

    expected = {}
    for symbol, day in itertools.product({r[1] for r in rows}, calendar):
        then = closes(symbol, day, dt.datetime.combine(day + dt.timedelta(2), dt.time()))
        now = closes(symbol, day, dt.datetime.max)
        for setup, fired, fires in zip(backtests.SETUPS, signals(then), signals(now)):
            if fired or fires:
                expected[symbol, day, setup] = (fired, fires, then[-1], now[-1])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in backtests.signals_as_known(spark, folder, AS_OF).collect()}
    assert found == expected
    assert {v[:2] for v in expected.values()} == {(True, True), (True, False), (False, True)}
    assert all(v[0] == v[1] for k, v in found.items() if k[0] == "AAAA11.SA")


def test_each_trial_equals_its_own_run(spark, late_feed):
    folder, _ = late_feed
    found = {tuple(r)[:4]: r for r in backtests.setup_tuning(spark, folder, AS_OF).collect()}
    assert len(found) == 12
    aligned = setups.aligned_bars(spark, folder, AS_OF).select("symbol", "trade_date", "close").cache()
    for average, (short, long) in itertools.product(("exponential", "simple"), ((9, 21), (9, 50), (21, 50))):
        lw = {"short_period": short, "filter_ma": long, "exponential": average == "exponential"}
        co = {"short_period": short, "long_period": long, "exponential": average == "exponential"}
        days = S.with_daily_signals(S.with_averages(aligned, lw, co), lw, co).toPandas().sort_values(["symbol", "trade_date"])
        later = days.groupby("symbol")["close"].shift(-5) / days["close"] - 1
        for setup in backtests.SETUPS:
            row, fired = found[setup, average, short, long], days[setup]
            returns = later[fired].dropna()
            assert (row.signals, row.symbols) == (fired.sum(), days[fired]["symbol"].nunique())
            assert close(row.mean_ret_5, returns.mean() if len(returns) else None)
            assert close(row.share_up_5, (returns > 0).mean() if len(returns) else None)


def test_returns_of_each_stage(spark, sf_small):
    bars = defaultdict(dict)
    for r in curate_bars(read_price_bars(spark, sf_small)).where("quarantine_reason is null").collect():
        bars[r.symbol][r.trade_date] = r.close

    def price(symbol, day):
        own = bars.get(f"{symbol}.SA", {})
        return own[max(d for d in own if d <= day)] if any(d <= day for d in own) else None

    ranked = {(r.run_date, r.category, r.symbol) for r in fundamentals.backfill_rankings(spark, sf_small).collect()}
    passed = {(r.run_date, r.category, r.symbol) for r in fundamentals.screened_history(spark, sf_small).collect()}
    exports = spark.read.parquet(f"{sf_small}/fund_snapshots.parquet").select("run_date", "category", "symbol").distinct().collect()
    dates, stages = sorted({r.run_date for r in exports}), defaultdict(list)
    following = dict(zip(dates, dates[1:]))
    for fund in map(tuple, exports):
        if fund[0] in following:
            stage = "ranked" if fund in ranked else "screened" if fund in passed else "rejected"
            stages[fund[0], stage].append((price(fund[2], fund[0]), price(fund[2], following[fund[0]])))
    found = backtests.screen_stage_returns(spark, sf_small).collect()
    assert len(found) == 3 * len(following) and sum(r.priced for r in found)
    for r in found:
        funds = stages[r.run_date, r.stage]
        returns = [b / a - 1 for a, b in funds if a is not None]
        assert (r.funds, r.priced) == (len(funds), len(returns))
        assert r.mean_return is None if not returns else math.isclose(r.mean_return, np.mean(returns), rel_tol=1e-9, abs_tol=1e-12)
        assert close(r.share_up, np.mean([x > 0 for x in returns]) if returns else None)


def spells(seen):
    """``key: [(valid_from, valid_to, value, pages)]`` of rows ``key, fetched_at, page_id, value``."""
    latest, found = defaultdict(dict), {}
    for key, at, _, value in sorted((r for r in seen if r[3] is not None), key=lambda r: r[1:3]):
        latest[key][at] = value
    for key, values in latest.items():
        runs = [(value, list(run)) for value, run in itertools.groupby(sorted(values), values.get)]
        ends = [run[0] for _, run in runs[1:]] + [None]
        found[key] = [(run[0], end, value, len(run)) for (value, run), end in zip(runs, ends)]
    return found


def collected(rows):
    found = defaultdict(list)
    for *key, start, end, value, pages in sorted(map(tuple, rows), key=lambda r: r[:-3]):
        found[tuple(key)].append((start, end, value, pages))
    return found


def test_spells_within_and_across_days(spark):
    rng, start = np.random.default_rng(3), dt.datetime(2024, 1, 1)
    values = ["1", "1", "-", "", None, "1 "]
    rows = [
        (("A", "B")[rng.integers(2)], start + dt.timedelta(hours=int(rng.integers(120))), i, values[rng.integers(6)])
        for i in range(300)
    ]
    seen = spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, page_id long, value string")
    assert collected(value_spells(seen, ["symbol"]).collect()) == spells([((r[0],), *r[1:]) for r in rows])
    assert value_spells(seen.limit(0), ["symbol"]).collect() == []


def test_a_busy_key_meets_other_days_as_two_rows_a_day(spark):
    rng, start = np.random.default_rng(5), dt.datetime(2024, 3, 1)
    rows = [("A", start + dt.timedelta(minutes=int(m)), i, str(rng.integers(3))) for i, m in enumerate(rng.integers(0, 5 * 1440, 2000))]
    seen = spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, page_id long, value string")
    assert day_spells(seen, ["symbol"]).where("_inside IS NULL").count() == 2 * 5
    assert collected(value_spells(seen, ["symbol"]).collect()) == spells([((r[0],), *r[1:]) for r in rows])


def test_change_log_of_stored_pages(spark, sf_small):
    seen = []
    for r in crawl.extract_indicators(spark, sf_small).collect():
        parts = r.url.removeprefix("https://funds.example/").split("/")
        if r.url.startswith("https://funds.example/") and len(parts) == 2 and all(parts):
            seen += [((*parts, c), r.fetched_at, r.page_id, r[c]) for c in INDICATORS]
    found = collected(crawl.indicator_change_log(spark, sf_small).collect())
    assert found == spells(seen) and found
