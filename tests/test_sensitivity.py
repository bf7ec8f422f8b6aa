"""Every dropped setting against a ranking of its own."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundlens.operators.cleaning import coerce_columns
from fundlens.operators.ranking import gaussian_ahp_rank
from fundlens.operators.screening import range_screen
from fundlens.plans.fundamentals import latest_exports
from fundlens.plans.sensitivity import screen_sensitivity
from fundlens.settings import CRITERIA, INDICATORS, SCREEN_BOUNDS
from fundlens.sources.tables import read_fund_snapshots

BOUNDED = ("dividend_yield", "avg_daily_liquidity", "price_to_book", "holders")


def ranked(typed, bounds, criteria):
    """Funds of each run date in order of their rank."""
    found = {}
    rows = gaussian_ahp_rank(range_screen(typed, bounds), criteria, None, group_by=("run_date",))
    for row in rows.orderBy("run_date", "rank").collect():
        found.setdefault(row.run_date, []).append((row.category, row.symbol))
    return found


def test_each_setting_equals_its_own_ranking(spark, sf_small):
    typed = coerce_columns(latest_exports(read_fund_snapshots(spark, sf_small))).cache()
    dates = [row[0] for row in typed.select("run_date").distinct().collect()]
    shipped, expected = ranked(typed, SCREEN_BOUNDS, CRITERIA), []
    settings = [("bound", name, {k: v for k, v in SCREEN_BOUNDS.items() if k != name}, CRITERIA) for name in BOUNDED]
    settings += [("criterion", name, SCREEN_BOUNDS, {k: v for k, v in CRITERIA.items() if k != name}) for name in CRITERIA]
    for setting, name, bounds, criteria in settings:
        new = ranked(typed, bounds, criteria)
        for date in dates:
            before, after = shipped.get(date, []), new.get(date, [])
            winner = after.index(before[0]) + 1 if before else None
            expected.append((date, setting, name, len(after), len({*before[:10]} & {*after[:10]}), winner))
    found = [tuple(row) for row in screen_sensitivity(spark, sf_small).collect()]
    assert sorted(found) == sorted(expected)


def test_dates_without_ranked_funds(spark, tmp_path):
    """Made-up exports of one fund that passes no bound."""
    row = spark.range(1).select(
        F.lit(1).cast("long").alias("snapshot_id"), F.to_date(F.lit("2024-01-05")).alias("run_date"),
        F.lit("AAAA11").alias("symbol"), F.lit("fiagros").alias("category"), *[F.lit("-").alias(c) for c in INDICATORS],
    )
    row.write.parquet(f"{tmp_path}/fund_snapshots.parquet")
    found = screen_sensitivity(spark, str(tmp_path)).collect()
    assert len(found) == 12 and {tuple(r)[3:] for r in found} == {(0, 0, None)}
