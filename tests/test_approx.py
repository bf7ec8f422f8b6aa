"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from fundlens.plans import crawl, fundamentals
from tests.compare import duckdb_result

from fundlens.plans.reference_sql import _LATEST_PER_FUND, _TYPED_CTE


def _tables(data_dir, folder):
    path = os.path.join(data_dir, folder)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_pages_within_five_percent(spark, data_dir, folder):
    tables = _tables(data_dir, folder)
    got = {r["fetch_day"]: r for r in crawl.crawl_distinct_approx(spark, tables).collect()}
    exact = duckdb_result(
        tables,
        "SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS fetches, count(DISTINCT url) AS urls "
        "FROM fund_pages WHERE http_status = 200 GROUP BY 1",
    )
    assert len(got) == len(exact)
    for row in exact.itertuples(index=False):
        mine = got[row.fetch_day.date() if hasattr(row.fetch_day, "date") else row.fetch_day]
        assert mine["fetches"] == row.fetches
        assert abs(mine["approx_urls"] - row.urls) <= 0.05 * row.urls


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_dir, folder):
    tables = _tables(data_dir, folder)
    got = fundamentals.indicator_quantiles_approx(spark, tables).collect()
    values = duckdb_result(
        tables,
        f"WITH {_TYPED_CTE} SELECT run_date, category, dividend_yield, price_to_book FROM typed {_LATEST_PER_FUND}",
    )
    groups = {k: g for k, g in values.groupby(["run_date", "category"])}
    assert len(got) == len(groups)
    for r in got:
        g = groups[(next(k for k in groups if k[0].date() == r["run_date"] and k[1] == r["category"]))]
        n = len(g)
        assert r["n"] == n
        for col in ("dividend_yield", "price_to_book"):
            ordered = sorted(g[col])
            for q in (0.5, 0.9):
                target = math.ceil(q * n)
                value = r[f"{col}_p{int(q * 100)}"]
                ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
                assert ranks, (col, q, value)
                assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
