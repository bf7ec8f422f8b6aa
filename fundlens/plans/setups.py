"""Jobs over delivered daily bars (``price_bars``) and the wide quote download.

The core path deduplicates deliveries, keeps the trailing year, pads every
symbol to the shared trading calendar and evaluates averages, returns, the two
trading setups and volatility with per-symbol windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import bars as B
from fundlens.operators import signals as S
from fundlens.operators.latest import global_row_number
from fundlens.operators.averages import (
    annual_volatility_agg,
    forward_return_expr,
    log_return_expr,
    rolling_volatility_expr,
    with_ewma,
    with_sma,
)
from fundlens.plans.fundamentals import backfill_rankings, screen_fundamentals
from fundlens.runtime import cut_lineage
from fundlens.settings import CROSSOVER, LARRY_WILLIAMS, PRICE_AS_OF, SNAPSHOT_RUN_DATE, VOLATILITY_PERIOD
from fundlens.sources.tables import read_fund_snapshots, read_price_bars, read_quote_panel

BAR_OUTPUT = ("symbol", "trade_date", "open", "high", "low", "close", "volume", "ingested_at", "bar_id")


def aligned_bars(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    return B.aligned_window(read_price_bars(spark, tables_dir), as_of)


# Scans and reshaping -----------------------------------------------------------


def price_history_scan(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Delivered bars of the trailing year, unchanged (the bound reaches the scan)."""
    return read_price_bars(spark, tables_dir).where(B.in_window(as_of)).select(*BAR_OUTPUT)


def strip_exchange_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered bar with the trailing '.SA' removed from its symbol."""
    bars = read_price_bars(spark, tables_dir)
    return bars.select(
        "bar_id", B.strip_suffix(F.col("symbol")).alias("symbol"), "trade_date",
        "open", "high", "low", "close", "volume", "ingested_at",
    )


def shortlist_history(spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE) -> DataFrame:
    """Delivered bars of the funds on the run's shortlist."""
    shortlist = screen_fundamentals(spark, tables_dir, run_date).select(F.col("symbol").alias("_fund"))
    bars = read_price_bars(spark, tables_dir).withColumn("_fund", B.strip_suffix(F.col("symbol")))
    # The shortlist holds at most the ranking limit of rows.
    return bars.join(F.broadcast(shortlist), "_fund", "left_semi").select(*BAR_OUTPUT)


def align_calendar(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Every symbol on the shared trailing-year calendar, NULL prices where it has no bar."""
    return aligned_bars(spark, tables_dir, as_of)


def panel_to_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide quote download reshaped into long daily bars."""
    return B.panel_to_bars(read_quote_panel(spark, tables_dir))


# Per-day indicators ----------------------------------------------------------------


def sma(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Simple moving averages of the close over 9, 21 and 50 bars."""
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    return with_sma(aligned, [9, 21, 50])


def ewma(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Adjusted exponential moving averages of the close, spans 9 and 21."""
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    return with_ewma(aligned, [9, 21])


def ewma_full_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential averages over each symbol's whole stored history.

    Every symbol is padded to the dates of the whole table from its first bar
    onward.
    """
    bars = B.latest_deliveries(read_price_bars(spark, tables_dir)).select("symbol", "trade_date", "close")
    calendar = bars.select("trade_date").distinct()
    starts = bars.groupBy("symbol").agg(F.min("trade_date").alias("first_day"))
    rows = B.pad_to_grid(bars, B.calendar_grid(starts, calendar))
    return with_ewma(rows, [9, 21])


def log_return(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Daily log return of the close on the aligned trailing year."""
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    return aligned.select("symbol", "trade_date", "close", log_return_expr().alias("log_return"))


def rolling_volatility(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Rolling annualised volatility over the configured period (21 returns)."""
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    rets = aligned.select("symbol", "trade_date", log_return_expr().alias("log_return"))
    return rets.select("symbol", "trade_date", rolling_volatility_expr(VOLATILITY_PERIOD).alias("rolling_vol"))


def latest_bar(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Per symbol, the close on the last calendar day and on the day before."""
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    rows = aligned.select(
        "symbol", "trade_date", "close",
        F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date")).alias("prev_close"),
        S.is_last_row().alias("_last"),
    )
    return rows.where("_last").select("symbol", "trade_date", "close", "prev_close")


# Setups -----------------------------------------------------------------------------


def _last_day_signal(spark: SparkSession, tables_dir: str, column: str, exponential: bool, as_of: dt.date) -> DataFrame:
    lw = dict(LARRY_WILLIAMS, exponential=exponential)
    co = dict(CROSSOVER, exponential=exponential)
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    daily = S.with_daily_signals(S.with_averages(aligned, lw, co), lw, co)
    return daily.select("symbol", column, S.is_last_row().alias("_last")).where("_last").select("symbol", column)


def larry_williams(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Larry Williams buy setup on the last day, 9-bar exponential short average."""
    return _last_day_signal(spark, tables_dir, "larry_williams", True, as_of)


def larry_williams_sma(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Larry Williams buy setup on the last day, 9-bar simple short average."""
    return _last_day_signal(spark, tables_dir, "larry_williams", False, as_of)


def ma_crossover(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Upward crossover of the 9- and 21-bar exponential averages on the last day."""
    return _last_day_signal(spark, tables_dir, "ma_crossover", True, as_of)


def ma_crossover_sma(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Upward crossover of the 9- and 21-bar simple averages on the last day."""
    return _last_day_signal(spark, tables_dir, "ma_crossover", False, as_of)


def annual_volatility(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Annualised volatility of daily log returns over the aligned trailing year."""
    aligned = aligned_bars(spark, tables_dir, as_of)
    rows = aligned.select(*aligned.columns, log_return_expr().alias("log_return"))
    counted = None
    for c in ("open", "high", "low", "close", "volume", "log_return"):
        counted = F.col(c).isNotNull() if counted is None else counted & F.col(c).isNotNull()
    return rows.groupBy("symbol").agg(annual_volatility_agg(counted).alias("annual_volatility"))


def _report(aligned: DataFrame, **settings) -> DataFrame:
    """One row per fund; that of the suffixed symbol where the feed uses both spellings."""
    report, fund = S.setup_report(aligned, **settings), B.strip_suffix(F.col("symbol"))
    values = ("larry_williams", "ma_crossover", "annual_volatility")
    chosen = F.max_by(F.struct(*values), fund != F.col("symbol")).alias("_row")
    return report.groupBy(fund.alias("symbol")).agg(chosen).select("symbol", *[F.col("_row")[v].alias(v) for v in values])


def setup_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = PRICE_AS_OF,
    lw: dict = LARRY_WILLIAMS,
    co: dict = CROSSOVER,
) -> DataFrame:
    """Both setups and volatility per fund over the trailing year."""
    return _report(aligned_bars(spark, tables_dir, as_of), lw=lw, co=co)


def setup_report_full_history(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """The setup report with volatility over every complete row of the year."""
    return _report(aligned_bars(spark, tables_dir, as_of), full_history=True)


def panel_setup_report(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """The setup report computed from the wide quote download; its dates are the calendar."""
    rows = B.panel_to_bars(read_quote_panel(spark, tables_dir)).where(B.in_window(as_of))
    return _report(rows)


def shortlist_report(
    spark: SparkSession,
    tables_dir: str,
    funds: DataFrame,
    as_of: dt.date = PRICE_AS_OF,
    lw: dict = LARRY_WILLIAMS,
    co: dict = CROSSOVER,
) -> DataFrame:
    """The setup report for the funds of a shortlist only.

    Equal to ``setup_report`` restricted to those funds, but the bars of every
    other symbol are dropped in the scan tasks instead of being deduplicated
    and windowed.
    """
    bars = read_price_bars(spark, tables_dir)
    return _report(B.aligned_window(bars, as_of, funds=funds.select("symbol")), lw=lw, co=co)


def shortlist_signals(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = PRICE_AS_OF,
    run_date: dt.date = SNAPSHOT_RUN_DATE,
    lw: dict = LARRY_WILLIAMS,
    co: dict = CROSSOVER,
) -> DataFrame:
    """The run's ranking with each fund's setup report attached."""
    # The few ranked rows are used three times, so they are computed once.
    ranked = cut_lineage(screen_fundamentals(spark, tables_dir, run_date))
    report = shortlist_report(spark, tables_dir, ranked, as_of, lw, co)
    return ranked.join(report, "symbol", "left").select(*ranked.columns, "larry_williams", "ma_crossover", "annual_volatility")


def next_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run_date, next_date) for every run date that has a later one; the window sees dates only."""
    dates = read_fund_snapshots(spark, tables_dir).select("run_date").distinct()
    return dates.select(
        "run_date", F.lead("run_date").over(Window.orderBy("run_date")).alias("next_date")
    ).where(F.col("next_date").isNotNull())


def shortlist_fund_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each weekly top-ten fund held from its run date to the next run date.

    Entry and exit prices are the last close on or before each date. A fund's
    price on a day is the latest delivery for that fund and day, whether the
    feed named it with the exchange suffix or without. ``ret`` is exit over
    entry minus one, NULL when either price is missing. The last run date has
    no next date and is left out.
    """
    ranked = backfill_rankings(spark, tables_dir).select("run_date", "category", "symbol", "rank")
    # One row per weekly run, so the steps are broadcast.
    held = ranked.join(F.broadcast(next_runs(spark, tables_dir)), "run_date")
    # Only the held funds' bars are deduplicated, dropped in the scan tasks.
    bars = B.only_funds(read_price_bars(spark, tables_dir), held).withColumn(
        "symbol", B.strip_suffix(F.col("symbol"))
    )
    prices = B.latest_deliveries(bars).select("symbol", "trade_date", "close")
    probes = held.select("symbol", F.col("run_date").alias("at")).unionByName(
        held.select("symbol", F.col("next_date").alias("at"))
    )
    quotes = B.as_of_close(probes, prices)
    entry = quotes.select("symbol", F.col("at").alias("run_date"), F.col("close").alias("entry_close"))
    exit_ = quotes.select("symbol", F.col("at").alias("next_date"), F.col("close").alias("exit_close"))
    rows = held.join(entry, ["symbol", "run_date"], "left").join(exit_, ["symbol", "next_date"], "left")
    ret = F.when(F.col("entry_close") > 0, F.col("exit_close") / F.col("entry_close") - 1)
    return rows.select(
        "run_date", "next_date", "category", "symbol", "rank", "entry_close", "exit_close", ret.alias("ret")
    )


def shortlist_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weight return of holding each weekly top ten until the next run.

    Per run date: funds held, funds priced at both ends, their mean return, and
    ``growth``, the compounded value of one unit from the first run through
    this one (a run with no priced fund counts as flat). Run dates whose screen
    keeps nobody still appear, with zero funds.
    """
    funds = shortlist_fund_returns(spark, tables_dir)
    per_run = funds.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("funds"),
        F.count("ret").alias("priced"),
        F.avg("ret").alias("mean_return"),
    )
    rows = next_runs(spark, tables_dir).join(per_run, "run_date", "left")
    # One row per weekly run, so the running product sees dates only.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.exp(F.sum(F.log1p(F.coalesce(F.col("mean_return"), F.lit(0.0)))).over(so_far))
    return rows.select(
        "run_date", "next_date",
        F.coalesce(F.col("funds"), F.lit(0)).cast("bigint").alias("funds"),
        F.coalesce(F.col("priced"), F.lit(0)).cast("bigint").alias("priced"),
        "mean_return", growth.alias("growth"),
    )


def signal_history(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Both setups evaluated on every day of the year, as if it were the last."""
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    daily = S.with_daily_signals(S.with_averages(aligned))
    return daily.select("symbol", "trade_date", "larry_williams", "ma_crossover")


def signal_forward_returns(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Returns 5 and 21 rows after each day a setup fired."""
    aligned = aligned_bars(spark, tables_dir, as_of).select("symbol", "trade_date", "close")
    daily = S.with_daily_signals(S.with_averages(aligned))
    rows = daily.select(
        "symbol", "trade_date", "close", "larry_williams", "ma_crossover",
        forward_return_expr(5).alias("ret_5"), forward_return_expr(21).alias("ret_21"),
    )
    events = rows.select(
        "symbol", "trade_date", "close", "ret_5", "ret_21",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("larry_williams"), F.lit("larry_williams")),
                    F.when(F.col("ma_crossover"), F.lit("ma_crossover")),
                )
            )
        ).alias("setup"),
    )
    return events.select("symbol", "trade_date", "setup", "close", "ret_5", "ret_21")


def bars_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed quality per symbol: span, missing days, deliveries, corrections, resends, empty bars."""
    bars = B.prices_nan_as_null(read_price_bars(spark, tables_dir))
    values = ["open", "high", "low", "close", "volume"]
    combos = bars.groupBy("symbol", "trade_date", *values).agg(F.count(F.lit(1)).alias("_n"))
    pairs = combos.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("_combos"), F.sum("_n").alias("_rows")
    )
    chosen = B.latest_deliveries(bars).select("symbol", "trade_date", F.col("close").isNull().alias("_empty"))
    per_pair = pairs.join(chosen, ["symbol", "trade_date"])
    per_symbol = per_pair.groupBy("symbol").agg(
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
        F.sum("_rows").alias("deliveries"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_combos") > 1).alias("corrected"),
        F.sum("_combos").alias("_distinct"),
        F.count_if("_empty").alias("empty"),
    )
    # Calendar position of each trading day, numbered without gathering the
    # dates into one task; one row per day of the span, so it is broadcast.
    calendar = global_row_number(bars.select("trade_date").distinct(), [F.col("trade_date")], "_day_no")
    first = calendar.select(F.col("trade_date").alias("first_day"), F.col("_day_no").alias("_p0"))
    last = calendar.select(F.col("trade_date").alias("last_day"), F.col("_day_no").alias("_p1"))
    joined = per_symbol.join(F.broadcast(first), "first_day").join(F.broadcast(last), "last_day")
    return joined.select(
        "symbol", "first_day", "last_day",
        (F.col("_p1") - F.col("_p0") + 1 - F.col("pairs")).cast("bigint").alias("missing_days"),
        F.col("deliveries").cast("bigint"), F.col("pairs").cast("bigint"), F.col("corrected").cast("bigint"),
        (F.col("deliveries") - F.col("_distinct")).cast("bigint").alias("resent"),
        F.col("empty").cast("bigint"),
    )


def signal_hit_rates(spark: SparkSession, tables_dir: str, as_of: dt.date = PRICE_AS_OF) -> DataFrame:
    """Per setup over the trailing year: signals fired, mean forward returns, share that rose.

    Summarises ``signal_forward_returns``; a return that is NULL (beyond the
    window or a missing price) is left out of its mean and share.
    """
    events = signal_forward_returns(spark, tables_dir, as_of)
    return events.groupBy("setup").agg(
        F.count(F.lit(1)).alias("signals"),
        F.countDistinct("symbol").alias("symbols"),
        F.avg("ret_5").alias("mean_ret_5"),
        F.avg("ret_21").alias("mean_ret_21"),
        F.avg(F.when(F.col("ret_5").isNotNull(), (F.col("ret_5") > 0).cast("double"))).alias("up_share_5"),
        F.avg(F.when(F.col("ret_21").isNotNull(), (F.col("ret_21") > 0).cast("double"))).alias("up_share_21"),
    )
