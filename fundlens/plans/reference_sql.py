"""Reference SQL for DuckDB, one statement per job, over views named as the tables.

The tests run these statements against the same Parquet tables and compare
them with the Spark jobs. They are written independently of the DataFrame code
(plain window functions and aggregates, the exponential mean as running sums
over the bounded trailing year) so that both must agree on the stated rules.
"""

from __future__ import annotations

from fundlens.functions.numbers import NUMBER_PATTERN, WHITESPACE_CLASS
from fundlens.settings import INDICATORS, INTEGER_INDICATORS

_RUN_DATE = "DATE '2024-12-27'"
_AS_OF_LO = "DATE '2023-12-31'"
_AS_OF_HI = "DATE '2024-12-31'"
_CRITERIA = ("price", "dividend_yield", "avg_daily_liquidity", "price_to_book", "holders", "cash", "dy_cagr", "value_cagr")
_COST = ("price", "price_to_book")
_TYPED = ", ".join(INDICATORS)


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _units(c: str) -> str:
    return f"replace(replace(replace(replace({c}, '.', ''), ',', '.'), 'R$ ', ''), '%', '')"


def _zeros(c: str) -> str:
    return f"replace(replace({c}, ' K', '0'), ' M', '0000')"


def _clean(c: str, zero: bool = True) -> str:
    t = _strip(_zeros(_units(c)))
    return f"CASE WHEN {t} IN ('-', '') THEN '0' ELSE {t} END" if zero else t


def _number(t: str) -> str:
    v = f"CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isinf({v}) THEN NULL ELSE {v} END"


def _typed_value(c: str, fill: bool = True) -> str:
    v = _number(c)
    if fill:
        v = f"COALESCE({v}, 0.0)"
    return f"TRY_CAST(trunc({v}) AS BIGINT)" if c in INTEGER_INDICATORS else v


def _typed_select(fill: bool = True) -> str:
    cleaned = ", ".join(f"{_clean(c, fill)} AS {c}" for c in INDICATORS)
    typed = ", ".join(f"{_typed_value(c, fill)} AS {c}" for c in INDICATORS)
    return (
        f"SELECT snapshot_id, run_date, symbol, category, {typed} FROM "
        f"(SELECT snapshot_id, run_date, symbol, category, {cleaned} FROM fund_snapshots)"
    )


_SCREEN = (
    "dividend_yield >= 12 AND dividend_yield <= 20 AND avg_daily_liquidity >= 200000 "
    "AND price_to_book >= 0 AND price_to_book <= 0.85 AND holders >= 10000"
)
_LATEST_PER_FUND = "QUALIFY row_number() OVER (PARTITION BY run_date, category, symbol ORDER BY snapshot_id DESC) = 1"


def _ranking(source: str, partition: str = "", tiebreak: str = "symbol, category", normalize: bool = False, limit: bool = True) -> str:
    """Gaussian AHP over ``source`` (a CTE name) within ``partition`` groups."""
    by = f"PARTITION BY {partition}" if partition else ""
    group = f"GROUP BY {partition}" if partition else ""
    join = f"USING ({partition})" if partition else "ON TRUE"
    if normalize:
        extremes = ", ".join(
            (f"min({c}) AS m_{c}" if c in _COST else f"max({c}) AS m_{c}") for c in _CRITERIA
        )
        values = ", ".join(
            (f"m_{c} / nullif({c}, 0) AS v_{c}" if c in _COST else f"{c} / nullif(m_{c}, 0) AS v_{c}")
            for c in _CRITERIA
        )
        base = (
            f"vals AS (SELECT s.*, {values} FROM {source} s JOIN (SELECT {partition + ',' if partition else ''} {extremes} "
            f"FROM {source} {group}) m {join}),"
        )
    else:
        base = f"vals AS (SELECT s.*, {', '.join(f'CAST({c} AS DOUBLE) AS v_{c}' for c in _CRITERIA)} FROM {source} s),"
    factors = ", ".join(f"stddev_samp(v_{c}) / nullif(avg(v_{c}), 0) AS f_{c}" for c in _CRITERIA)
    total = " + ".join(f"f_{c}" for c in _CRITERIA)
    weights = ", ".join(f"f_{c} / nullif({total}, 0) AS w_{c}" for c in _CRITERIA)
    score = " + ".join(f"COALESCE(v_{c} * w_{c}, 0.0)" for c in _CRITERIA)
    rank_filter = "WHERE rank <= 10" if limit else ""
    return (
        f"{base}\n"
        f"factors AS (SELECT {partition + ',' if partition else ''} {factors} FROM vals {group}),\n"
        f"weights AS (SELECT {partition + ',' if partition else ''} {weights} FROM factors),\n"
        f"scored AS (SELECT v.*, {score} AS score FROM vals v JOIN weights w {join}),\n"
        f"ranked AS (SELECT *, row_number() OVER ({by} ORDER BY score DESC, {tiebreak}) AS rank FROM scored)\n"
        f"SELECT {partition + ',' if partition and partition != 'category' else ''} symbol, category, {_TYPED}, score, rank FROM ranked {rank_filter}"
    )


_TYPED_CTE = f"typed AS ({_typed_select()})"
_RUN_CTE = f"run AS (SELECT * FROM typed WHERE run_date = {_RUN_DATE} {_LATEST_PER_FUND})"
_SCREENED_CTE = f"screened AS (SELECT * FROM run WHERE {_SCREEN})"
_RUN_PREFIX = f"WITH {_TYPED_CTE},\n{_RUN_CTE},\n{_SCREENED_CTE},\n"

CLEAN_LOCALE_COLUMNS = (
    f"SELECT snapshot_id, run_date, symbol, category, {', '.join(f'{_clean(c)} AS {c}' for c in INDICATORS)} FROM fund_snapshots"
)
COERCE_COLUMNS = _typed_select()
COERCE_COLUMNS_NULLABLE = _typed_select(fill=False)


def _scaled_select() -> str:
    units = ", ".join(f"{_units(c)} AS {c}" for c in INDICATORS)
    mult = ", ".join(
        f"CASE WHEN {_strip(c)} LIKE '% K' THEN 'e3' WHEN {_strip(c)} LIKE '% M' THEN 'e6' ELSE '' END AS m_{c}"
        for c in INDICATORS
    )
    body = ", ".join(
        f"CASE WHEN m_{c} <> '' THEN left({_strip(c)}, length({_strip(c)}) - 2) ELSE {c} END AS {c}"
        for c in INDICATORS
    )
    rest = ", ".join(f"{_strip(_zeros(c))} AS {c}" for c in INDICATORS)
    zero = ", ".join(f"CASE WHEN {c} IN ('-', '') THEN '0' ELSE {c} END AS {c}" for c in INDICATORS)
    typed = []
    for c in INDICATORS:
        v = f"COALESCE({_number(f'({c} || m_{c})')}, 0.0)"
        typed.append(f"TRY_CAST(trunc({v}) AS BIGINT) AS {c}" if c in INTEGER_INDICATORS else f"{v} AS {c}")
    ms = ", ".join(f"m_{c}" for c in INDICATORS)
    return (
        f"SELECT snapshot_id, run_date, symbol, category, {', '.join(typed)} FROM ("
        f"SELECT snapshot_id, run_date, symbol, category, {ms}, {zero} FROM ("
        f"SELECT snapshot_id, run_date, symbol, category, {ms}, {rest} FROM ("
        f"SELECT snapshot_id, run_date, symbol, category, {ms}, {body} FROM ("
        f"SELECT snapshot_id, run_date, symbol, category, {mult}, * EXCLUDE (snapshot_id, run_date, symbol, category) FROM ("
        f"SELECT snapshot_id, run_date, symbol, category, {units} FROM fund_snapshots)))))"
    )


CLEAN_LOCALE_COLUMNS_SCALED = _scaled_select()
RANGE_SCREEN = f"WITH {_TYPED_CTE} SELECT * FROM typed WHERE {_SCREEN}"
DECISION_MATRIX = (
    f"WITH {_TYPED_CTE} SELECT snapshot_id, run_date, symbol, category, "
    f"{', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _CRITERIA)} FROM typed WHERE {_SCREEN}"
)
NORMALIZE_CRITERIA = (
    _RUN_PREFIX
    + "m AS (SELECT "
    + ", ".join((f"min({c}) AS m_{c}" if c in _COST else f"max({c}) AS m_{c}") for c in _CRITERIA)
    + " FROM screened)\nSELECT snapshot_id, symbol, category, "
    + ", ".join(
        (f"m_{c} / nullif(CAST({c} AS DOUBLE), 0) AS {c}" if c in _COST else f"CAST({c} AS DOUBLE) / nullif(m_{c}, 0) AS {c}")
        for c in _CRITERIA
    )
    + " FROM screened, m"
)
_FACTORS_SELECT = (
    "SELECT "
    + ", ".join(f"stddev_samp(CAST({c} AS DOUBLE)) / nullif(avg(CAST({c} AS DOUBLE)), 0) AS {c}" for c in _CRITERIA)
    + " FROM screened"
)
GAUSSIAN_FACTORS = _RUN_PREFIX.rstrip(",\n") + "\n" + _FACTORS_SELECT
_WEIGHTS_CTE = (
    f"f AS ({_FACTORS_SELECT}),\n"
    "w AS (SELECT "
    + ", ".join(f"{c} / nullif({' + '.join(_CRITERIA)}, 0) AS {c}" for c in _CRITERIA)
    + " FROM f)"
)
CRITERION_WEIGHTS = _RUN_PREFIX + _WEIGHTS_CTE + "\nSELECT * FROM w"
_SCORE = " + ".join(f"COALESCE(CAST(s.{c} AS DOUBLE) * w.{c}, 0.0)" for c in _CRITERIA)
WEIGHTED_SCORE = _RUN_PREFIX + _WEIGHTS_CTE + f"\nSELECT s.snapshot_id, s.symbol, s.category, {_SCORE} AS score FROM screened s, w"
ATTACH_SCORES = (
    _RUN_PREFIX + _WEIGHTS_CTE
    + f"\nSELECT s.snapshot_id, s.symbol, s.category, {', '.join('s.' + c for c in INDICATORS)}, {_SCORE} AS score FROM screened s, w"
)
TOP_K = (
    _RUN_PREFIX + _WEIGHTS_CTE
    + f",\nsc AS (SELECT s.symbol, s.category, {', '.join('s.' + c for c in INDICATORS)}, {_SCORE} AS score FROM screened s, w)"
    + "\nSELECT * FROM sc ORDER BY score DESC, symbol, category LIMIT 10"
)
ORDINAL_RANK = (
    _RUN_PREFIX + _WEIGHTS_CTE
    + f",\nsc AS (SELECT s.symbol, s.category, {_SCORE} AS score FROM screened s, w)"
    + "\nSELECT symbol, category, score, row_number() OVER (ORDER BY score DESC, symbol, category) AS rank FROM sc"
)
SCREEN_FUNDAMENTALS = _RUN_PREFIX + _ranking("screened")
GAUSSIAN_AHP_RANK = f"WITH {_TYPED_CTE},\n{_RUN_CTE},\n" + _ranking("run")
GAUSSIAN_AHP_RANK_NORMALIZED = _RUN_PREFIX + _ranking("screened", normalize=True)
CATEGORY_RANKING = _RUN_PREFIX + _ranking("screened", partition="category", tiebreak="symbol")
_BACKFILL_PREFIX = (
    f"WITH {_TYPED_CTE},\nlatest AS (SELECT * FROM typed {_LATEST_PER_FUND}),\n"
    f"screened AS (SELECT * FROM latest WHERE {_SCREEN}),\n"
)
_BACKFILL = _BACKFILL_PREFIX + _ranking("screened", partition="run_date")
TOP10_MEMBERSHIP = (
    f"WITH b AS ({_BACKFILL})\nSELECT category, symbol, count(*) AS weeks, min(rank) AS best_rank, "
    "min(run_date) AS first_date, max(run_date) AS last_date, avg(score) AS avg_score FROM b GROUP BY category, symbol"
)
SCREEN_FUNNEL = (
    f"WITH {_TYPED_CTE},\nlatest AS (SELECT * FROM typed {_LATEST_PER_FUND}),\n"
    "d AS (SELECT DISTINCT run_date FROM fund_snapshots)\n"
    "SELECT d.run_date, count(l.symbol) AS funds,\n"
    " count(*) FILTER (WHERE dividend_yield >= 12 AND dividend_yield <= 20) AS after_dividend_yield,\n"
    " count(*) FILTER (WHERE dividend_yield >= 12 AND dividend_yield <= 20 AND avg_daily_liquidity >= 200000) AS after_liquidity,\n"
    " count(*) FILTER (WHERE dividend_yield >= 12 AND dividend_yield <= 20 AND avg_daily_liquidity >= 200000 AND price_to_book >= 0 AND price_to_book <= 0.85) AS after_price_to_book,\n"
    f" count(*) FILTER (WHERE {_SCREEN}) AS after_holders\n"
    "FROM d LEFT JOIN latest l USING (run_date) GROUP BY d.run_date"
)

# Bars ------------------------------------------------------------------------------

_NANLESS = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("open", "high", "low", "close"))
_DEDUP_CTE = (
    f"dedup AS (SELECT symbol, trade_date, {_NANLESS}, volume FROM price_bars "
    f"WHERE trade_date > {_AS_OF_LO} AND trade_date <= {_AS_OF_HI} "
    "QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, bar_id DESC) = 1)"
)
_ALIGNED_CTE = (
    f"{_DEDUP_CTE},\ncal AS (SELECT DISTINCT trade_date FROM dedup),\n"
    "syms AS (SELECT DISTINCT symbol FROM price_bars),\n"
    "aligned AS (SELECT s.symbol, c.trade_date, d.open, d.high, d.low, d.close, d.volume "
    "FROM syms s CROSS JOIN cal c LEFT JOIN dedup d ON d.symbol = s.symbol AND d.trade_date = c.trade_date)"
)


def _sma(n: int) -> str:
    frame = f"(PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(close) OVER {frame} = {n} THEN avg(close) OVER {frame} END"


def _ema(span: int) -> str:
    b = f"(1 - 2.0 / {span + 1})"
    run = "(PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (
        f"sum(CASE WHEN close IS NOT NULL THEN pow({b}, -i) * close END) OVER {run} / "
        f"sum(CASE WHEN close IS NOT NULL THEN pow({b}, -i) END) OVER {run}"
    )


_IND_CTE = (
    f"{_ALIGNED_CTE},\n"
    "idx AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i, "
    "lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev FROM aligned),\n"
    f"ind AS (SELECT *, {_sma(9)} AS sma_9, {_sma(21)} AS sma_21, {_sma(50)} AS sma_50, "
    f"{_ema(9)} AS ema_9, {_ema(21)} AS ema_21, "
    "CASE WHEN close IS NULL OR prev IS NULL THEN NULL WHEN close = 0 AND prev = 0 THEN NULL "
    "WHEN close = 0 AND prev > 0 THEN CAST('-inf' AS DOUBLE) WHEN prev = 0 AND close > 0 THEN CAST('inf' AS DOUBLE) "
    "WHEN close / prev > 0 THEN ln(close / prev) END AS log_return FROM idx)"
)


def _gt(a: str, b: str) -> str:
    return f"COALESCE(({a}) - ({b}) > 1e-12 * greatest(abs({a}), abs({b})), false)"


def _signals(short_lw: str, short: str, long: str) -> str:
    w = "(PARTITION BY symbol ORDER BY trade_date)"
    return (
        f"sig AS (SELECT *, "
        f"{_gt('close', 'sma_50')} AND {_gt(f'lag({short_lw}) OVER {w}', f'lag(close) OVER {w}')} AND {_gt('close', short_lw)} AS larry_williams, "
        f"{_gt(f'lag({long}) OVER {w}', f'lag({short}) OVER {w}')} AND {_gt(short, long)} AS ma_crossover, "
        "trade_date = max(trade_date) OVER (PARTITION BY symbol) AS is_last FROM ind)"
    )


_SIG_EXP = f"WITH {_IND_CTE},\n{_signals('ema_9', 'ema_9', 'ema_21')}\n"
_SIG_SMA = f"WITH {_IND_CTE},\n{_signals('sma_9', 'sma_9', 'sma_21')}\n"


def _volatility(counted: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE {counted} AND isinf(log_return)) = 0 "
        f"THEN stddev_samp(log_return) FILTER (WHERE {counted}) * sqrt(252) * 100 END"
    )


_COMPLETE = "open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND log_return IS NOT NULL"
_WITH_AVERAGES = _COMPLETE + " AND sma_50 IS NOT NULL AND ema_9 IS NOT NULL AND ema_21 IS NOT NULL"
_STRIP_SA = "regexp_replace(symbol, '\\.SA$', '')"

PRICE_HISTORY_SCAN = (
    f"SELECT symbol, trade_date, open, high, low, close, volume, ingested_at, bar_id FROM price_bars "
    f"WHERE trade_date > {_AS_OF_LO} AND trade_date <= {_AS_OF_HI}"
)
STRIP_EXCHANGE_SUFFIX = (
    f"SELECT bar_id, {_STRIP_SA} AS symbol, trade_date, open, high, low, close, volume, ingested_at FROM price_bars"
)
ALIGN_CALENDAR = f"WITH {_ALIGNED_CTE}\nSELECT * FROM aligned"
SMA = f"WITH {_IND_CTE}\nSELECT symbol, trade_date, close, sma_9, sma_21, sma_50 FROM ind"
EWMA = f"WITH {_IND_CTE}\nSELECT symbol, trade_date, close, ema_9, ema_21 FROM ind"
LOG_RETURN = f"WITH {_IND_CTE}\nSELECT symbol, trade_date, close, log_return FROM ind"
ROLLING_VOLATILITY = (
    f"WITH {_IND_CTE}\nSELECT symbol, trade_date, CASE WHEN count(CASE WHEN NOT isinf(log_return) THEN 1 END) OVER f = 21 "
    "THEN stddev_samp(log_return) OVER f * sqrt(252) * 100 END AS rolling_vol FROM ind "
    "WINDOW f AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"
)
LATEST_BAR = (
    f"WITH {_IND_CTE}\nSELECT symbol, trade_date, close, prev AS prev_close FROM ind "
    "QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"
)
LARRY_WILLIAMS = _SIG_EXP + "SELECT symbol, larry_williams FROM sig WHERE is_last"
LARRY_WILLIAMS_SMA = _SIG_SMA + "SELECT symbol, larry_williams FROM sig WHERE is_last"
MA_CROSSOVER = _SIG_EXP + "SELECT symbol, ma_crossover FROM sig WHERE is_last"
MA_CROSSOVER_SMA = _SIG_SMA + "SELECT symbol, ma_crossover FROM sig WHERE is_last"
ANNUAL_VOLATILITY = f"WITH {_IND_CTE}\nSELECT symbol, {_volatility(_COMPLETE)} AS annual_volatility FROM ind GROUP BY symbol"


def _report(counted: str) -> str:
    return (
        _SIG_EXP
        + f"SELECT {_STRIP_SA} AS symbol, COALESCE(bool_or(larry_williams) FILTER (WHERE is_last), false) AS larry_williams, "
        "COALESCE(bool_or(ma_crossover) FILTER (WHERE is_last), false) AS ma_crossover, "
        f"{_volatility(counted)} AS annual_volatility FROM sig GROUP BY symbol"
    )


SETUP_REPORT = _report(_WITH_AVERAGES)
SETUP_REPORT_FULL_HISTORY = _report(_COMPLETE)
SIGNAL_HISTORY = _SIG_EXP + "SELECT symbol, trade_date, larry_williams, ma_crossover FROM sig"
_FORWARD = (
    _SIG_EXP.rstrip("\n")
    + ",\nfw AS (SELECT symbol, trade_date, close, larry_williams, ma_crossover, "
    "CASE WHEN close <> 0 AND lead(close, 5) OVER w <> 0 THEN lead(close, 5) OVER w / close - 1 END AS ret_5, "
    "CASE WHEN close <> 0 AND lead(close, 21) OVER w <> 0 THEN lead(close, 21) OVER w / close - 1 END AS ret_21 "
    "FROM sig WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),\n"
    "ev AS (SELECT symbol, trade_date, 'larry_williams' AS setup, close, ret_5, ret_21 FROM fw WHERE larry_williams "
    "UNION ALL SELECT symbol, trade_date, 'ma_crossover', close, ret_5, ret_21 FROM fw WHERE ma_crossover)\n"
)
SIGNAL_FORWARD_RETURNS = _FORWARD + "SELECT * FROM ev"
SIGNAL_HIT_RATES = (
    _FORWARD
    + "SELECT setup, count(*) AS signals, count(DISTINCT symbol) AS symbols, avg(ret_5) AS mean_ret_5, "
    "avg(ret_21) AS mean_ret_21, avg(CASE WHEN ret_5 IS NOT NULL THEN CAST(ret_5 > 0 AS DOUBLE) END) AS up_share_5, "
    "avg(CASE WHEN ret_21 IS NOT NULL THEN CAST(ret_21 > 0 AS DOUBLE) END) AS up_share_21 FROM ev GROUP BY setup"
)
SHORTLIST_SIGNALS = (
    f"WITH r AS ({SCREEN_FUNDAMENTALS}),\nrep AS ({SETUP_REPORT})\n"
    "SELECT r.*, rep.larry_williams, rep.ma_crossover, rep.annual_volatility FROM r LEFT JOIN rep USING (symbol)"
)
SHORTLIST_HISTORY = (
    f"WITH r AS ({SCREEN_FUNDAMENTALS})\nSELECT symbol, trade_date, open, high, low, close, volume, ingested_at, bar_id "
    f"FROM price_bars WHERE {_STRIP_SA} IN (SELECT symbol FROM r)"
)
BARS_CURATE = (
    f"WITH d AS (SELECT symbol, trade_date, {_NANLESS}, volume, ingested_at, bar_id FROM price_bars "
    "QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, bar_id DESC) = 1)\n"
    "SELECT * FROM d WHERE close IS NOT NULL AND close > 0"
)
SNAPSHOTS_TYPED_UPSERT = (
    f"WITH {_TYPED_CTE}\nSELECT run_date, category, symbol, snapshot_id, {_TYPED} FROM typed {_LATEST_PER_FUND}"
)

# Crawl store ------------------------------------------------------------------------

UNIVERSE_SCAN = "SELECT category, unnest(symbols) AS symbol FROM watchlists"
UNIVERSE_PAGES = (
    "WITH a AS (SELECT DISTINCT category, unnest(symbols) AS symbol FROM watchlists),\n"
    "p AS (SELECT url, page_id, fetched_at FROM fund_pages WHERE http_status = 200 AND html IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1)\n"
    "SELECT a.category, a.symbol, 'https://funds.example/' || a.category || '/' || a.symbol AS url, p.page_id, p.fetched_at "
    "FROM a LEFT JOIN p ON p.url = 'https://funds.example/' || a.category || '/' || a.symbol"
)
CRAWL_HEALTH = (
    "SELECT CAST(fetched_at AS DATE) AS fetch_day, http_status, count(*) AS fetches, "
    "count(*) FILTER (WHERE html IS NULL OR html = '') AS empty_bodies, "
    "count(*) FILTER (WHERE stored_at > fetched_at + INTERVAL 1 HOUR) AS late, count(DISTINCT url) AS urls "
    "FROM fund_pages GROUP BY ALL"
)

RANK_CHANGES = (
    f"WITH b AS ({_BACKFILL}),\n"
    "d AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_date FROM (SELECT DISTINCT run_date FROM fund_snapshots)),\n"
    "steps AS (SELECT * FROM d WHERE prev_date IS NOT NULL),\n"
    "now AS (SELECT s.run_date, s.prev_date, b.category, b.symbol, b.rank FROM steps s JOIN b ON b.run_date = s.run_date),\n"
    "bef AS (SELECT s.run_date, s.prev_date, b.category, b.symbol, b.rank FROM steps s JOIN b ON b.run_date = s.prev_date)\n"
    "SELECT COALESCE(now.run_date, bef.run_date) AS run_date, COALESCE(now.category, bef.category) AS category, "
    "COALESCE(now.symbol, bef.symbol) AS symbol, now.rank AS rank_now, bef.rank AS rank_before, "
    "CASE WHEN bef.rank IS NULL THEN 'entered' WHEN now.rank IS NULL THEN 'left' ELSE 'stayed' END AS change "
    "FROM now FULL OUTER JOIN bef ON now.run_date = bef.run_date AND now.category = bef.category AND now.symbol = bef.symbol"
)

_RUN_STEPS = (
    "d AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_date FROM (SELECT DISTINCT run_date FROM fund_snapshots)),\n"
    "steps AS (SELECT * FROM d WHERE prev_date IS NOT NULL)"
)
SHORTLIST_TURNOVER = (
    f"WITH c AS ({RANK_CHANGES}),\n{_RUN_STEPS}\n"
    "SELECT s.run_date, s.prev_date, count(c.rank_now) AS ranked, "
    "count(*) FILTER (WHERE c.change = 'entered') AS entered, count(*) FILTER (WHERE c.change = 'left') AS \"left\", "
    "count(*) FILTER (WHERE c.change = 'stayed') AS stayed, "
    "CAST(count(*) FILTER (WHERE c.change = 'entered') AS DOUBLE) / NULLIF(count(c.rank_now), 0) AS turnover, "
    "avg(abs(c.rank_now - c.rank_before)) FILTER (WHERE c.change = 'stayed') AS mean_rank_move "
    "FROM steps s LEFT JOIN c ON c.run_date = s.run_date GROUP BY s.run_date, s.prev_date"
)
RANKING_SPELLS = (
    f"WITH b AS ({_BACKFILL}),\n"
    "n AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no FROM (SELECT DISTINCT run_date FROM fund_snapshots)),\n"
    "i AS (SELECT b.*, n.run_no - row_number() OVER (PARTITION BY b.category, b.symbol ORDER BY n.run_no) AS spell "
    "FROM b JOIN n USING (run_date))\n"
    "SELECT category, symbol, min(run_date) AS spell_start, max(run_date) AS spell_end, count(*) AS runs, "
    "datediff('day', min(run_date), max(run_date)) AS span_days, min(rank) AS best_rank, avg(rank) AS mean_rank "
    "FROM i GROUP BY category, symbol, spell"
)

_NEXT_RUNS = (
    "n AS (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_date "
    "FROM (SELECT DISTINCT run_date FROM fund_snapshots))"
)
SHORTLIST_FUND_RETURNS = (
    f"WITH b AS ({_BACKFILL}),\n{_NEXT_RUNS},\n"
    "h AS (SELECT b.run_date, n.next_date, b.category, b.symbol, b.rank FROM b JOIN n USING (run_date) "
    "WHERE n.next_date IS NOT NULL),\n"
    "pb AS (SELECT regexp_replace(symbol, '\\.SA$', '') AS symbol, trade_date, "
    "CASE WHEN isnan(close) THEN NULL ELSE close END AS close, ingested_at, bar_id FROM price_bars),\n"
    "p AS (SELECT symbol, trade_date, close FROM pb "
    "QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, bar_id DESC) = 1),\n"
    "pp AS (SELECT * FROM p WHERE close IS NOT NULL)\n"
    "SELECT h.run_date, h.next_date, h.category, h.symbol, h.rank, e.close AS entry_close, x.close AS exit_close, "
    "CASE WHEN e.close > 0 THEN x.close / e.close - 1 END AS ret "
    "FROM h ASOF LEFT JOIN pp e ON h.symbol = e.symbol AND h.run_date >= e.trade_date "
    "ASOF LEFT JOIN pp x ON h.symbol = x.symbol AND h.next_date >= x.trade_date"
)
SHORTLIST_RETURNS = (
    f"WITH f AS ({SHORTLIST_FUND_RETURNS}),\n{_NEXT_RUNS},\n"
    "r AS (SELECT n.run_date, n.next_date, count(f.symbol) AS funds, count(f.ret) AS priced, avg(f.ret) AS mean_return "
    "FROM n LEFT JOIN f USING (run_date) WHERE n.next_date IS NOT NULL GROUP BY n.run_date, n.next_date)\n"
    "SELECT run_date, next_date, funds, priced, mean_return, "
    "exp(sum(ln(1 + coalesce(mean_return, 0))) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS growth "
    "FROM r"
)

BARS_QUALITY = (
    f"WITH b AS (SELECT symbol, trade_date, {_NANLESS}, volume, ingested_at, bar_id FROM price_bars),\n"
    "cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS pos FROM (SELECT DISTINCT trade_date FROM b)),\n"
    "combos AS (SELECT symbol, trade_date, count(*) AS n FROM b GROUP BY symbol, trade_date, open, high, low, close, volume),\n"
    "pairs AS (SELECT symbol, trade_date, count(*) AS combos, sum(n) AS rows FROM combos GROUP BY symbol, trade_date),\n"
    "chosen AS (SELECT symbol, trade_date, close IS NULL AS empty FROM b "
    "QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, bar_id DESC) = 1),\n"
    "per AS (SELECT p.symbol, min(p.trade_date) AS first_day, max(p.trade_date) AS last_day, sum(p.rows) AS deliveries, "
    "count(*) AS pairs, count(*) FILTER (WHERE p.combos > 1) AS corrected, sum(p.combos) AS distinct_rows, "
    "count(*) FILTER (WHERE c.empty) AS empty FROM pairs p JOIN chosen c USING (symbol, trade_date) GROUP BY p.symbol)\n"
    "SELECT per.symbol, first_day, last_day, CAST(c1.pos - c0.pos + 1 - pairs AS BIGINT) AS missing_days, "
    "CAST(deliveries AS BIGINT) AS deliveries, pairs, corrected, CAST(deliveries - distinct_rows AS BIGINT) AS resent, empty "
    "FROM per JOIN cal c0 ON c0.trade_date = per.first_day JOIN cal c1 ON c1.trade_date = per.last_day"
)

EWMA_FULL_HISTORY = (
    "WITH d AS (SELECT symbol, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM price_bars "
    "QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, bar_id DESC) = 1),\n"
    "cal AS (SELECT DISTINCT trade_date FROM d),\n"
    "starts AS (SELECT symbol, min(trade_date) AS first_day FROM d GROUP BY symbol),\n"
    "grid AS (SELECT s.symbol, c.trade_date FROM starts s JOIN cal c ON c.trade_date >= s.first_day),\n"
    "rows AS (SELECT g.symbol, g.trade_date, d.close FROM grid g LEFT JOIN d USING (symbol, trade_date)),\n"
    "idx AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i FROM rows)\n"
    f"SELECT symbol, trade_date, close, {_ema(9)} AS ema_9, {_ema(21)} AS ema_21 FROM idx"
)

_PANEL_LONG = (
    "long AS (SELECT trade_date, split_part(col, '__', 1) AS field, "
    "regexp_replace(split_part(col, '__', 2), '_SA$', '.SA') AS symbol, CASE WHEN isnan(v) THEN NULL ELSE v END AS v "
    "FROM (UNPIVOT quote_panel ON COLUMNS(* EXCLUDE (trade_date)) INTO NAME col VALUE v)),\n"
    "syms AS (SELECT DISTINCT symbol FROM long),\n"
    "dates AS (SELECT trade_date FROM quote_panel),\n"
    "panel AS (SELECT s.symbol, d.trade_date, "
    "max(v) FILTER (WHERE field = 'open') AS open, max(v) FILTER (WHERE field = 'high') AS high, "
    "max(v) FILTER (WHERE field = 'low') AS low, max(v) FILTER (WHERE field = 'close') AS close, "
    "TRY_CAST(trunc(max(v) FILTER (WHERE field = 'volume')) AS BIGINT) AS volume "
    "FROM syms s CROSS JOIN dates d LEFT JOIN long l ON l.symbol = s.symbol AND l.trade_date = d.trade_date "
    "GROUP BY s.symbol, d.trade_date)"
)
PANEL_TO_BARS = f"WITH {_PANEL_LONG}\nSELECT symbol, trade_date, open, high, low, close, volume FROM panel"
PANEL_SETUP_REPORT = _report(_WITH_AVERAGES).replace(
    f"WITH {_ALIGNED_CTE}",
    f"WITH {_PANEL_LONG},\naligned AS (SELECT * FROM panel WHERE trade_date > {_AS_OF_LO} AND trade_date <= {_AS_OF_HI})",
    1,
)

BY_QUERY = {
    "clean_locale_columns": CLEAN_LOCALE_COLUMNS,
    "clean_locale_columns_scaled": CLEAN_LOCALE_COLUMNS_SCALED,
    "coerce_columns": COERCE_COLUMNS,
    "coerce_columns_nullable": COERCE_COLUMNS_NULLABLE,
    "range_screen": RANGE_SCREEN,
    "decision_matrix": DECISION_MATRIX,
    "normalize_criteria": NORMALIZE_CRITERIA,
    "gaussian_factors": GAUSSIAN_FACTORS,
    "criterion_weights": CRITERION_WEIGHTS,
    "weighted_score": WEIGHTED_SCORE,
    "attach_scores": ATTACH_SCORES,
    "top_k": TOP_K,
    "ordinal_rank": ORDINAL_RANK,
    "screen_fundamentals": SCREEN_FUNDAMENTALS,
    "gaussian_ahp_rank": GAUSSIAN_AHP_RANK,
    "gaussian_ahp_rank_normalized": GAUSSIAN_AHP_RANK_NORMALIZED,
    "category_ranking": CATEGORY_RANKING,
    "screen_backfill": _BACKFILL,
    "dated_result_sink": f"SELECT {_RUN_DATE} AS run_date, * FROM ({SCREEN_FUNDAMENTALS})",
    "top10_membership": TOP10_MEMBERSHIP,
    "screen_funnel": SCREEN_FUNNEL,
    "snapshots_typed_upsert": SNAPSHOTS_TYPED_UPSERT,
    "price_history_scan": PRICE_HISTORY_SCAN,
    "strip_exchange_suffix": STRIP_EXCHANGE_SUFFIX,
    "shortlist_history": SHORTLIST_HISTORY,
    "align_calendar": ALIGN_CALENDAR,
    "sma": SMA,
    "ewma": EWMA,
    "log_return": LOG_RETURN,
    "rolling_volatility": ROLLING_VOLATILITY,
    "latest_bar": LATEST_BAR,
    "larry_williams": LARRY_WILLIAMS,
    "larry_williams_sma": LARRY_WILLIAMS_SMA,
    "ma_crossover": MA_CROSSOVER,
    "ma_crossover_sma": MA_CROSSOVER_SMA,
    "annual_volatility": ANNUAL_VOLATILITY,
    "setup_report": SETUP_REPORT,
    "setup_report_full_history": SETUP_REPORT_FULL_HISTORY,
    "signal_history": SIGNAL_HISTORY,
    "shortlist_signals": SHORTLIST_SIGNALS,
    "signal_forward_returns": SIGNAL_FORWARD_RETURNS,
    "signal_hit_rates": SIGNAL_HIT_RATES,
    "bars_curate": BARS_CURATE,
    "bars_upsert": BARS_CURATE,
    "bars_stream_upsert": BARS_CURATE,
    "universe_scan": UNIVERSE_SCAN,
    "universe_pages": UNIVERSE_PAGES,
    "crawl_health": CRAWL_HEALTH,
    "rank_changes": RANK_CHANGES,
    "shortlist_turnover": SHORTLIST_TURNOVER,
    "ranking_spells": RANKING_SPELLS,
    "shortlist_fund_returns": SHORTLIST_FUND_RETURNS,
    "shortlist_returns": SHORTLIST_RETURNS,
    "bars_quality": BARS_QUALITY,
    "ewma_full_history": EWMA_FULL_HISTORY,
    "panel_to_bars": PANEL_TO_BARS,
    "panel_setup_report": PANEL_SETUP_REPORT,
}
