"""The learned ranking against pandas and one least-squares fit per run date."""

from __future__ import annotations

import numpy as np
import pandas as pd

from fundlens.operators.cleaning import coerce_columns
from fundlens.plans import fundamentals, learned
from fundlens.plans.curation import curate_bars
from fundlens.runtime import new_work_dir
from fundlens.settings import INDICATORS
from fundlens.sources.tables import read_fund_snapshots, read_price_bars


def places(x: pd.Series) -> pd.Series:
    return (x.rank() - 1) / (len(x) - 1) - 0.5 if len(x) > 1 else x * 0.0


def test_ranking_equals_a_fit_per_date(spark, sf_small):
    funds = coerce_columns(fundamentals.latest_exports(read_fund_snapshots(spark, sf_small))).toPandas()
    bars = curate_bars(read_price_bars(spark, sf_small)).where("quarantine_reason is null").toPandas()
    series = {s: g.set_index("trade_date")["close"].sort_index() for s, g in bars.groupby("symbol")}
    dates = sorted(funds["run_date"].unique())
    following = dict(zip(dates, dates[1:]))

    def price(symbol, day):
        own = series.get(f"{symbol}.SA")
        own = own[own.index <= day] if own is not None and day is not None else ()
        return own.iloc[-1] if len(own) else np.nan

    funds["r"] = [price(s, following.get(d)) / price(s, d) - 1 for s, d in zip(funds["symbol"], funds["run_date"])]
    columns = list(INDICATORS)
    funds[columns] = funds.groupby("run_date")[columns].transform(places)
    priced = funds[funds["r"].notna()].copy()
    priced["y"] = priced.groupby("run_date")["r"].transform(places)
    passed = {tuple(r) for r in fundamentals.screened_history(spark, sf_small).select(*learned.FUND).collect()}

    root = new_work_dir(spark, "learned_test")
    found = learned.learned_ranking(spark, sf_small, root).toPandas().sort_values(["run_date", "rank"])
    assert spark.read.parquet(f"{root}/weights").count() == len(dates) - 1
    assert found["next_return"].notna().any() and dates[0] not in set(found["run_date"])
    for date in dates[1:]:
        past = priced[priced["run_date"] < date]
        # The penalty as eleven more rows of an ordinary least-squares problem.
        x, y = np.vstack([past[columns], np.eye(len(columns))]), np.append(past["y"], np.zeros(len(columns)))
        now = funds[(funds["run_date"] == date) & np.array([tuple(r) in passed for r in funds[list(learned.FUND)].itertuples(index=False)])]
        now = now.assign(forecast=(now[columns].to_numpy(float) @ np.linalg.lstsq(x.astype(float), y.astype(float))[0]).round(9))
        now = now.sort_values(["forecast", "symbol", "category"], ascending=[False, True, True]).head(10)
        own = found[found["run_date"] == date]
        assert own["rank"].tolist() == list(range(1, len(now) + 1))
        assert own[["category", "symbol"]].values.tolist() == now[["category", "symbol"]].values.tolist()
        np.testing.assert_allclose(own["forecast"], now["forecast"], atol=2e-9)
        np.testing.assert_allclose(own["next_return"].astype(float), now["r"], rtol=1e-9, atol=1e-12)
