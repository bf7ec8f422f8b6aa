"""Trading setups on calendar-aligned daily bars.

Larry Williams buy setup: the last close is above the trend average, the
previous close was below its short average and the last close is above it.
Moving-average crossover: the short average was below the long one on the
previous row and is above it on the last. Comparisons use a relative
tolerance, so flat prices never signal, and a missing operand gives False.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.compare import strictly_greater, strictly_less
from fundlens.operators.averages import (
    annual_volatility_agg,
    by_symbol,
    log_return_expr,
    with_ewma,
    with_sma,
)
from fundlens.settings import CROSSOVER, LARRY_WILLIAMS


def average_name(period: int, exponential: bool) -> str:
    return f"ema_{period}" if exponential else f"sma_{period}"


def with_averages(
    aligned: DataFrame, lw: Mapping = LARRY_WILLIAMS, co: Mapping = CROSSOVER, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add each distinct average the two setups need, once, named by type and period."""
    simple = {lw["filter_ma"]}
    expo = set()
    for period, exp in ((lw["short_period"], lw["exponential"]), (co["short_period"], co["exponential"]), (co["long_period"], co["exponential"])):
        (expo if exp else simple).add(period)
    out = with_sma(aligned, sorted(simple), keys=keys)
    if expo:
        out = with_ewma(out, sorted(expo), keys=keys)
    return out


def lw_signal(prev_close: Column, close: Column, prev_short: Column, short: Column, trend: Column) -> Column:
    return strictly_greater(close, trend) & strictly_less(prev_close, prev_short) & strictly_greater(close, short)


def crossover_signal(prev_short: Column, prev_long: Column, short: Column, long: Column) -> Column:
    return strictly_less(prev_short, prev_long) & strictly_greater(short, long)


def with_daily_signals(
    averaged: DataFrame, lw: Mapping = LARRY_WILLIAMS, co: Mapping = CROSSOVER, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Both setups evaluated on every row as if it were the last one."""
    w = by_symbol(keys)
    lw_short = average_name(lw["short_period"], lw["exponential"])
    lw_trend = average_name(lw["filter_ma"], False)
    co_short = average_name(co["short_period"], co["exponential"])
    co_long = average_name(co["long_period"], co["exponential"])
    lw_col = lw_signal(
        F.lag("close").over(w), F.col("close"), F.lag(lw_short).over(w), F.col(lw_short), F.col(lw_trend)
    )
    co_col = crossover_signal(F.lag(co_short).over(w), F.lag(co_long).over(w), F.col(co_short), F.col(co_long))
    return averaged.select(*averaged.columns, lw_col.alias("larry_williams"), co_col.alias("ma_crossover"))


def is_last_row(keys: Sequence[str] = ("symbol",)) -> Column:
    """True on the last calendar row of a series."""
    return F.col("trade_date") == F.max("trade_date").over(Window.partitionBy(*keys))


def setup_report(
    aligned: DataFrame,
    lw: Mapping = LARRY_WILLIAMS,
    co: Mapping = CROSSOVER,
    full_history: bool = False,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Per series of ``keys``: both setups on the last row and the annualised volatility.

    Volatility counts rows whose prices, volume and return are present; unless
    ``full_history``, a row also needs every average the setups use, so the
    first ``filter_ma - 1`` rows never count.
    """
    signals = with_daily_signals(with_averages(aligned, lw, co, keys), lw, co, keys)
    needed = ["open", "high", "low", "close", "volume", "log_return"]
    if not full_history:
        needed += sorted(
            {
                average_name(lw["filter_ma"], False),
                average_name(lw["short_period"], lw["exponential"]),
                average_name(co["short_period"], co["exponential"]),
                average_name(co["long_period"], co["exponential"]),
            }
        )
    rows = signals.select(
        *keys, "larry_williams", "ma_crossover", *[c for c in needed if c != "log_return"],
        log_return_expr(keys=keys).alias("log_return"), is_last_row(keys).alias("_last"),
    )
    counted = None
    for c in needed:
        term = F.col(c).isNotNull()
        counted = term if counted is None else counted & term
    return rows.groupBy(*keys).agg(
        F.coalesce(F.bool_or(F.when(F.col("_last"), F.col("larry_williams"))), F.lit(False)).alias("larry_williams"),
        F.coalesce(F.bool_or(F.when(F.col("_last"), F.col("ma_crossover"))), F.lit(False)).alias("ma_crossover"),
        annual_volatility_agg(counted).alias("annual_volatility"),
    )
