"""Backtests of the setups and the screen: other averages, hindsight, and returns by stage."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import bars as B
from fundlens.operators import signals as S
from fundlens.operators.averages import by_symbol, forward_return_expr, with_ewma, with_sma
from fundlens.operators.cleaning import coerce_columns
from fundlens.operators.latest import latest_per_key
from fundlens.operators.screening import screen_predicate
from fundlens.plans.curation import curate_bars
from fundlens.plans.fundamentals import backfill_rankings, latest_exports
from fundlens.plans.setups import aligned_bars, next_runs
from fundlens.settings import CROSSOVER, EXCHANGE_SUFFIX, LARRY_WILLIAMS, PRICE_AS_OF, SCREEN_BOUNDS
from fundlens.sources.tables import read_fund_snapshots, read_price_bars

PERIODS = tuple(sorted({LARRY_WILLIAMS["short_period"], LARRY_WILLIAMS["filter_ma"], CROSSOVER["short_period"], CROSSOVER["long_period"]}))
SETUPS = ("larry_williams", "ma_crossover")
STAGES = ("ranked", "screened", "rejected")


def setup_tuning(
    spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Both setups over the trailing year with each pair of ``periods`` and both kinds of averages.

    Per trial: how often it fired, for how many symbols, and how prices moved 5
    and 21 rows later (NULL returns left out). The trend average of Larry
    Williams is simple in every trial. All trials share one pass over the bars.
    """
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    averaged = with_ewma(with_sma(aligned, periods), periods)
    known = [c for c in averaged.columns if c not in B.BAR_KEYS]
    daily = averaged.select(
        "symbol", *known, *[F.lag(c).over(by_symbol()).alias(f"prev_{c}") for c in known],
        forward_return_expr(5).alias("ret_5"), forward_return_expr(21).alias("ret_21"),
    )

    trials, fired = [], []
    for exponential, (short, long) in itertools.product((True, False), itertools.combinations(periods, 2)):
        s, l = S.average_name(short, exponential), S.average_name(long, exponential)
        trend = F.col(S.average_name(long, False))
        signals = (
            S.lw_signal(F.col("prev_close"), F.col("close"), F.col(f"prev_{s}"), F.col(s), trend),
            S.crossover_signal(F.col(f"prev_{s}"), F.col(f"prev_{l}"), F.col(s), F.col(l)),
        )
        for setup, signal in zip(SETUPS, signals):
            fired.append(F.when(signal, F.lit(len(trials))))
            trials.append((len(trials), setup, "exponential" if exponential else "simple", short, long))

    events = daily.select("symbol", "ret_5", "ret_21", F.explode(F.array_compact(F.array(*fired))).alias("trial"))
    outcomes = events.groupBy("trial").agg(
        F.count(F.lit(1)).alias("signals"),
        F.countDistinct("symbol").alias("symbols"),
        *[F.avg(f"ret_{n}").alias(f"mean_ret_{n}") for n in (5, 21)],
        *[F.avg((F.col(f"ret_{n}") > 0).cast("double")).alias(f"share_up_{n}") for n in (5, 21)],
    )
    tried = spark.createDataFrame(trials, "trial int, setup string, average string, short_period int, long_period int")
    return tried.join(outcomes, "trial", "left").select(
        "setup", "average", "short_period", "long_period",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("signals", "symbols")],
        "mean_ret_5", "mean_ret_21", "share_up_5", "share_up_21",
    )


def _close_known(day: Column) -> Column:
    """The close that the latest of ``versions`` known on ``day`` gives; NULL without one."""
    return F.try_element_at(F.filter("versions", lambda v: v["known_from"] <= day), F.lit(-1))["close"]


def close_versions(bars: DataFrame) -> DataFrame:
    """Per symbol and trade date, each close with the first day whose evening run knew it.

    The bars of a day arrive in the following night, so a day's run knows what
    was delivered before the end of the next day. ``versions`` has at most one
    entry per day, however often the feed repeats a bar.
    """
    known_from = F.greatest("trade_date", F.date_sub(F.to_date("ingested_at"), 1))
    steps = latest_per_key(
        B.prices_nan_as_null(bars).withColumn("known_from", known_from), [*B.BAR_KEYS, "known_from"], B.DELIVERY_ORDER, ["close"]
    )
    return steps.groupBy(*B.BAR_KEYS).agg(F.array_sort(F.collect_list(F.struct("known_from", "close"))).alias("versions"))


def signals_as_known(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Setups that fired on the prices known at the time, or that fire on today's prices.

    A day is judged again only if some close up to it was missing or different
    then; on all other days both sides agree. Each such day of a symbol is a
    series of its own, with the closes known on that day.
    """
    in_range = read_price_bars(spark, tables_dir).where(B.in_window(as_of))
    calendar = in_range.select("trade_date").distinct()
    versions = close_versions(in_range)

    newest = F.element_at("versions", -1)
    last = F.least(F.date_sub(newest["known_from"], 1), F.lit(as_of))
    differs = F.filter(F.sequence("trade_date", last), lambda day: ~_close_known(day).eqNullSafe(newest["close"]))
    changed = versions.where(last >= F.col("trade_date")).select("symbol", F.explode(differs).alias("day")).distinct()
    # The calendar has one row per day of the window, so it is broadcast.
    changed = changed.join(F.broadcast(calendar), F.col("day") == F.col("trade_date"), "left_semi")
    first_day = calendar.agg(F.min("trade_date")).scalar()
    rows = changed.select("symbol", "day", F.explode(F.sequence(first_day, F.col("day"))).alias("trade_date"))
    rows = rows.join(F.broadcast(calendar), "trade_date").join(versions, list(B.BAR_KEYS), "left")
    series, keys = rows.select("symbol", "day", "trade_date", _close_known(F.col("day")).alias("close")), ("symbol", "day")
    judged = S.with_daily_signals(S.with_averages(series, keys=keys), keys=keys).where("trade_date = day")

    seen = F.struct(*SETUPS, "close")
    then = judged.select(*B.BAR_KEYS, seen.alias("then"))
    aligned = aligned_bars(spark, tables_dir, as_of).select(*B.BAR_KEYS, "close")
    now = S.with_daily_signals(S.with_averages(aligned)).select(*B.BAR_KEYS, seen.alias("now"))
    both = now.join(then, list(B.BAR_KEYS), "left").withColumn("then", F.coalesce("then", "now"))
    setups = F.array(
        *[F.struct(F.lit(s).alias("setup"), F.col("then")[s].alias("fired_then"), F.col("now")[s].alias("fires_now")) for s in SETUPS]
    )
    return both.select(
        *B.BAR_KEYS, F.inline(setups), F.col("then.close").alias("close_then"), F.col("now.close").alias("close_now")
    ).where("fired_then or fires_now").select("symbol", "trade_date", "setup", "fired_then", "fires_now", "close_then", "close_now")


def with_prices(funds: DataFrame, bars: DataFrame) -> DataFrame:
    """``funds`` with ``entry`` and ``exit``: the last valid closes of their suffixed
    symbol on or before ``run_date`` and ``next_date``."""
    suffixed = curate_bars(bars.where(F.col("symbol").endswith(EXCHANGE_SUFFIX))).where("quarantine_reason is null")
    prices = suffixed.withColumn("symbol", B.strip_suffix(F.col("symbol")))
    probes = funds.select("symbol", F.explode(F.array("run_date", "next_date")).alias("at")).where("at is not null")
    quotes = B.as_of_close(probes, prices)
    for date, price in (("run_date", "entry"), ("next_date", "exit")):
        quote = quotes.select("symbol", F.col("at").alias(date), F.col("close").alias(price))
        funds = funds.join(quote, ["symbol", date], "left")
    return funds


def screen_stage_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns until the next run of ranked, merely screened and rejected funds, per run date.

    Prices are the last valid closes of the fund's suffixed symbol on or before
    either date. A fund without an entry price has no return. The last run date
    has no next one and is left out; every other has all three stages.
    """
    fund = ("run_date", "category", "symbol")
    typed = coerce_columns(latest_exports(read_fund_snapshots(spark, tables_dir)))
    ranked = backfill_rankings(spark, tables_dir).select(*fund, F.lit("ranked").alias("ranked"))
    passed = F.when(screen_predicate(SCREEN_BOUNDS), F.lit("screened")).otherwise(F.lit("rejected"))
    staged = typed.select(*fund, passed.alias("passed")).join(ranked, list(fund), "left")
    # One row per weekly run, so the steps are broadcast.
    steps = F.broadcast(next_runs(spark, tables_dir))
    held = staged.join(steps, "run_date").select(*fund, "next_date", F.coalesce("ranked", "passed").alias("stage"))
    held = with_prices(held, read_price_bars(spark, tables_dir))
    found = held.groupBy("run_date", "stage").agg(
        F.count(F.lit(1)).alias("funds"),
        F.count("entry").alias("priced"),
        F.avg(F.col("exit") / F.col("entry") - 1).alias("mean_return"),
        F.avg((F.col("exit") > F.col("entry")).cast("double")).alias("share_up"),
    )
    every = steps.select("run_date", F.explode(F.array(*map(F.lit, STAGES))).alias("stage"))
    return every.join(found, ["run_date", "stage"], "left").select(
        "run_date", "stage", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("funds", "priced")], "mean_return", "share_up"
    )
