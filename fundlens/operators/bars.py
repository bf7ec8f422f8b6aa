"""Daily bars: delivery dedup, trailing window, shared calendar and reshaping."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.latest import latest_per_key
from fundlens.schemas import PRICE_COLUMNS
from fundlens.settings import EXCHANGE_SUFFIX, HISTORY_MONTHS
from fundlens.sources.tables import nan_to_null

BAR_KEYS = ("symbol", "trade_date")
DELIVERY_ORDER = ("ingested_at", "bar_id")


def prices_nan_as_null(bars: DataFrame) -> DataFrame:
    return bars.select(*[nan_to_null(c) if c in PRICE_COLUMNS else F.col(c) for c in bars.columns])


def latest_deliveries(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): latest ingested_at, then largest bar_id.

    NaN prices count as NULL. Repeated deliveries of a hot pair are combined
    map-side before the shuffle.
    """
    cols = [c for c in bars.columns if c not in BAR_KEYS]
    return latest_per_key(prices_nan_as_null(bars), BAR_KEYS, DELIVERY_ORDER, cols).select(*bars.columns)


def window_bounds(as_of: dt.date, months: int = HISTORY_MONTHS) -> tuple[Column, Column]:
    """(exclusive lower, inclusive upper) trade-date bounds; folded to literals."""
    return F.add_months(F.lit(as_of), -months), F.lit(as_of)


def in_window(as_of: dt.date, months: int = HISTORY_MONTHS, column: str = "trade_date") -> Column:
    lo, hi = window_bounds(as_of, months)
    return (F.col(column) > lo) & (F.col(column) <= hi)


def strip_suffix(symbol: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Remove a trailing exchange suffix (exact case) when present."""
    return F.regexp_replace(symbol, re.escape(suffix) + "$", "")


def calendar_grid(starts: DataFrame, calendar: DataFrame) -> DataFrame:
    """(symbol, trade_date) for every calendar date from each symbol's ``first_day`` on.

    Each symbol expands to the days from its ``first_day`` to the last calendar
    date, and an equi-join on the date keeps the trading days. The calendar has
    at most one row per day of the stored span (about 365 per year, so a century
    of history stays under 40k rows), so it is broadcast; the last date reaches
    the grid as a scalar subquery.
    """
    last_day = calendar.agg(F.max("trade_date")).scalar()
    days = starts.select(
        "symbol", F.explode(F.sequence(F.col("first_day"), last_day)).alias("trade_date")
    )
    return days.join(F.broadcast(calendar), "trade_date").select("symbol", "trade_date")


def pad_to_grid(bars: DataFrame, grid: DataFrame) -> DataFrame:
    """``grid`` left-joined with ``bars`` on (symbol, trade_date), as one exchange by symbol.

    ``bars`` must hold one row per key, every key also in ``grid``. Both go
    through a single hash exchange on symbol, and a padding row is dropped when
    a bar of the same day sorts just before it. Later per-symbol windows reuse
    that partitioning and sort, so the padding costs no extra shuffle or join.
    """
    values = [c for c in bars.columns if c not in BAR_KEYS]
    types = dict(bars.dtypes)
    padding = grid.select(
        "symbol", "trade_date", *[F.lit(None).cast(types[c]).alias(c) for c in values], F.lit(True).alias("_pad")
    )
    rows = bars.select("symbol", "trade_date", *values, F.lit(False).alias("_pad")).unionByName(padding)
    prev_day = F.lag("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date", "_pad"))
    marked = rows.withColumn("_prev_day", prev_day)
    keep = ~F.col("_pad") | F.col("_prev_day").isNull() | (F.col("_prev_day") != F.col("trade_date"))
    return marked.where(keep).select("symbol", "trade_date", *values)


def as_of_close(probes: DataFrame, prices: DataFrame, key: str = "symbol", at: str = "at") -> DataFrame:
    """Each probe ``(key, at)`` with the last non-NULL ``close`` on or before ``at``.

    An as-of join without a range join: price rows and probe rows share one
    exchange by ``key``, sorted by date with a day's prices before its probes,
    and a running ``last`` carries the newest price to each probe. ``prices``
    holds at most one row per key and day, so a key's rows grow with days and
    probes, not with deliveries. Returns ``key``, ``at``, ``price_date`` and
    ``close`` (NULLs when no price precedes the probe).
    """
    price_rows = prices.where(F.col("close").isNotNull()).select(
        F.col(key), F.col("trade_date").alias("_t"), F.lit(False).alias("_probe"),
        F.struct(F.col("trade_date").alias("price_date"), F.col("close").cast("double").alias("close")).alias("_p"),
    )
    probe_rows = probes.select(key, at).distinct().select(
        F.col(key), F.col(at).alias("_t"), F.lit(True).alias("_probe"),
        F.lit(None).cast("struct<price_date:date,close:double>").alias("_p"),
    )
    running = Window.partitionBy(key).orderBy("_t", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    carried = price_rows.unionByName(probe_rows).select(
        key, "_t", "_probe", F.last("_p", ignorenulls=True).over(running).alias("_p")
    )
    return carried.where("_probe").select(key, F.col("_t").alias(at), "_p.price_date", "_p.close")


def align_calendar(window_bars: DataFrame, symbols: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Every symbol gets one row per calendar date, NULL prices where it has no bar.

    The calendar (default: the dates of ``window_bars``) is the set of dates
    some symbol traded in the window; every symbol is laid over all of it, from
    the first calendar date on.
    """
    if calendar is None:
        calendar = window_bars.select("trade_date").distinct()
    first_day = calendar.agg(F.min("trade_date")).scalar()
    starts = symbols.select("symbol").distinct().select("symbol", first_day.alias("first_day"))
    prices = window_bars.select("symbol", "trade_date", "open", "high", "low", "close", "volume")
    return pad_to_grid(prices, calendar_grid(starts, calendar))


def only_funds(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Bars whose symbol, suffix removed, is one of ``funds.symbol``.

    ``funds`` is a shortlist (at most the ranking limit per run), so it is
    broadcast and the filter runs in the scan tasks, before any shuffle.
    """
    names = funds.select(F.col("symbol").alias("_fund")).distinct()
    return bars.join(F.broadcast(names), strip_suffix(F.col("symbol")) == F.col("_fund"), "left_semi")


def aligned_window(
    bars: DataFrame, as_of: dt.date, months: int = HISTORY_MONTHS, funds: DataFrame | None = None
) -> DataFrame:
    """Deduplicated bars of the trailing window, padded to the shared calendar.

    With ``funds``, only those funds' bars are deduplicated and padded, but the
    calendar is still every date any symbol traded in the window (a distinct
    over one column, combined map-side), so each fund gets the same rows as in
    the full alignment.
    """
    in_range = bars.where(in_window(as_of, months))
    calendar = in_range.select("trade_date").distinct()
    symbols = bars.select("symbol")
    if funds is not None:
        in_range, symbols = only_funds(in_range, funds), only_funds(symbols, funds)
    return align_calendar(latest_deliveries(in_range), symbols, calendar)


_PANEL_COLUMN = re.compile(r"^(open|high|low|close|volume)__(.+)_SA$")


def panel_symbols(panel: DataFrame) -> list[str]:
    """Feed symbols named by the panel's ``field__SYMBOL_SA`` columns, in column order."""
    seen: list[str] = []
    for name in panel.columns:
        m = _PANEL_COLUMN.match(name)
        if m and m.group(2) not in seen:
            seen.append(m.group(2))
    return seen


def panel_to_bars(panel: DataFrame) -> DataFrame:
    """Reshape the wide field x symbol panel into one row per (symbol, trade_date).

    Uses ``inline(array(struct ...))`` so each panel row expands in place; NaN
    becomes NULL and volume is truncated toward zero.
    """
    structs = []
    for sym in panel_symbols(panel):

        def field(name: str, sym: str = sym) -> Column:
            col = f"{name}__{sym}_SA"
            if col not in panel.columns:
                return F.lit(None).cast("double")
            c = F.col(f"`{col}`").cast("double")
            return F.when(~F.isnan(c), c)

        structs.append(
            F.struct(
                F.lit(f"{sym}{EXCHANGE_SUFFIX}").alias("symbol"),
                field("open").alias("open"),
                field("high").alias("high"),
                field("low").alias("low"),
                field("close").alias("close"),
                field("volume").try_cast("bigint").alias("volume"),
            )
        )
    if not structs:
        return panel.select(
            F.lit(None).cast("string").alias("symbol"),
            "trade_date",
            *[F.lit(None).cast("double").alias(c) for c in PRICE_COLUMNS],
            F.lit(None).cast("bigint").alias("volume"),
        ).where(F.lit(False))
    exploded = panel.select("trade_date", F.inline(F.array(*structs)))
    return exploded.select("symbol", "trade_date", "open", "high", "low", "close", "volume")
