"""The crawl backfill equals the daily screen rerun day by day."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundlens.plans import crawl
from fundlens.sources.tables import read_fund_pages


def _rows(df):
    """Rows with floats to 12 significant digits: per-day statistics may sum in another order."""
    norm = lambda v: float(f"{v:.12g}") if isinstance(v, float) else v
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_daily_runs(spark, data_dir, folder, tmp_path):
    sf_small = os.path.join(data_dir, folder)
    if not os.path.isdir(sf_small):
        sf_small = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    out = crawl.crawl_screen_backfill(spark, sf_small, root=str(tmp_path / "backfill"))
    days = sorted(
        r.day for r in read_fund_pages(spark, sf_small)
        .select(F.to_date("fetched_at").alias("day")).where("day IS NOT NULL").distinct().collect()
    )
    folders = sorted(n for n in os.listdir(tmp_path / "backfill") if n.startswith("run_date="))
    assert folders == [f"run_date={d.isoformat()}" for d in days]
    picks = sorted({days[0], days[len(days) // 3], days[len(days) // 2], days[-1]})
    for i, day in enumerate(picks):
        daily = crawl.daily_fund_screen(spark, sf_small, run_date=day, out_root=str(tmp_path / f"daily{i}"))
        got = out.where(F.col("run_date") == F.lit(day)).drop("run_date")
        assert _rows(got) == _rows(daily), day


def test_backfill_rerun_replaces_folders(spark, sf_small, tmp_path):
    root = str(tmp_path / "backfill")
    first = _rows(crawl.crawl_screen_backfill(spark, sf_small, root=root))
    again = _rows(crawl.crawl_screen_backfill(spark, sf_small, root=root))
    assert first == again
