"""Jobs follow the bounds, criteria, limits, setups and run dates that a caller passes."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from fundlens.plans import curation, fundamentals, setups
from fundlens.runtime import shared_dir
from fundlens.settings import CRITERIA, CROSSOVER, LARRY_WILLIAMS

EARLIER = dt.date(2024, 6, 28)


def symbols(df):
    return {r.symbol for r in df.select("symbol").collect()}


def test_screen_follows_its_settings(spark, sf_small):
    funds = fundamentals.typed_run(spark, sf_small).where("price_to_book between 0 and 2")
    wide = fundamentals.screen_fundamentals(spark, sf_small, bounds={"price_to_book": (0, 2)}, limit=None)
    assert wide.count() == funds.count() and wide.where("price_to_book > 0.85").count() > 0
    assert fundamentals.screen_fundamentals(spark, sf_small, bounds={}, limit=4).count() == 4
    one = fundamentals.screen_fundamentals(spark, sf_small, criteria={"price": CRITERIA["price"]}, limit=3)
    assert one.where(F.abs(F.col("score") - F.col("price")) > 1e-9).isEmpty()


def test_shortlist_jobs_follow_the_run_date(spark, sf_small):
    earlier = symbols(fundamentals.screen_fundamentals(spark, sf_small, EARLIER))
    assert symbols(setups.shortlist_signals(spark, sf_small, run_date=EARLIER)) == earlier
    assert symbols(setups.shortlist_history(spark, sf_small, run_date=EARLIER)) <= {f"{s}.SA" for s in earlier}


def test_setups_follow_their_periods(spark, sf_small):
    usual = setups.setup_report(spark, sf_small)
    other = setups.setup_report(
        spark, sf_small, lw=dict(LARRY_WILLIAMS, filter_ma=20, short_period=3), co=dict(CROSSOVER, short_period=2, long_period=5)
    )
    assert other.count() == usual.count() and not other.exceptAll(usual).isEmpty()


def test_invalid_bars_go_to_the_quarantine_table(spark, sf_small):
    root = f"{shared_dir(spark)}/bars-{uuid.uuid4().hex}"
    for _ in range(2):
        curation.bars_curate(spark, sf_small, root)
        found = spark.read.parquet(curation.quarantine_table(root))
        assert found.exceptAll(curation.read_quarantine(spark, root)).isEmpty()
        assert found.count() == curation.read_quarantine(spark, root).count() > 0
