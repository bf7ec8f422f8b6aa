"""Per-symbol moving averages, returns and volatility as window expressions.

All windows partition by symbol and order by trade date. A symbol's history
holds at most one row per trading day, so a window partition stays small no
matter how many deliveries the feed sent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.settings import TRADING_DAYS_PER_YEAR


def by_symbol(keys: Sequence[str] = ("symbol",), order: str = "trade_date"):
    return Window.partitionBy(*keys).orderBy(order)


def sma_expr(n: int, value: str = "close", keys: Sequence[str] = ("symbol",)) -> Column:
    """Mean of the last ``n`` rows; NULL unless all ``n`` exist and are non-NULL."""
    frame = by_symbol(keys).rowsBetween(1 - n, 0)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def with_sma(
    df: DataFrame, periods: Sequence[int], value: str = "close", prefix: str = "sma_", keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    return df.select(*df.columns, *[sma_expr(n, value, keys).alias(f"{prefix}{n}") for n in periods])


def _decay(span: int) -> float:
    if span < 1:
        raise ValueError("span must be at least 1")
    return 1.0 - 2.0 / (span + 1.0)


def _folded(totals: str, field: str, decay: float) -> Column:
    """Sum of a field over the blocks of ``totals``, each decayed by the blocks after it."""
    return F.aggregate(totals, F.lit(0.0), lambda total, block: total * F.lit(decay) + block[field])


def with_ewma(
    df: DataFrame,
    spans: Sequence[int],
    value: str = "close",
    prefix: str = "ema_",
    keys: Sequence[str] = ("symbol",),
    order: str = "trade_date",
) -> DataFrame:
    """Adjusted exponential moving averages, accurate for histories of any length.

    ``ema_i = sum(b^(i-j) x_j) / sum(b^(i-j))`` over earlier non-NULL values,
    ``b = 1 - 2/(span + 1)``, ages counting every row. A NULL value repeats the
    previous average; rows before the first value are NULL.

    Rows are cut into blocks of ``L`` rows with ``b^L <= e^-40``. Inside a block
    the sums are running window sums whose weights stay within ``e^40``. The
    totals of all earlier blocks, one entry per block, are folded in order and
    decayed by the row's age. No weight can overflow.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    cur = df.withColumn("_i", F.row_number().over(w) - 1).withColumn(
        "_m", F.when(F.col(value).isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    ).withColumn("_x", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    extra = []
    for span in spans:
        b = _decay(span)
        tag = f"{prefix}{span}"
        if b <= 0.0:
            continue
        block = max(1, math.ceil(40.0 / math.log(1.0 / b)))
        cur = cur.withColumn(f"_c{span}", F.floor(F.col("_i") / block).cast("long")).withColumn(
            f"_p{span}", F.col("_i") % block
        )
        blk = Window.partitionBy(*keys, f"_c{span}")
        blk_run = blk.orderBy(f"_p{span}").rowsBetween(Window.unboundedPreceding, 0)
        p = F.col(f"_p{span}")
        up = F.pow(F.lit(b), -p)  # b^-p <= e^40
        tail = F.pow(F.lit(b), F.lit(block - 1) - p)  # weight at the block's last row
        cur = (
            cur.withColumn(f"_la{span}", F.pow(F.lit(b), p) * F.sum(up * F.col("_x")).over(blk_run))
            .withColumn(f"_lb{span}", F.pow(F.lit(b), p) * F.sum(up * F.col("_m")).over(blk_run))
            .withColumn(f"_ta{span}", F.sum(tail * F.col("_x")).over(blk))
            .withColumn(f"_tb{span}", F.sum(tail * F.col("_m")).over(blk))
        )
        # Earlier blocks are full, so each has one last row to carry its totals.
        earlier = Window.partitionBy(*keys).orderBy(f"_c{span}").rangeBetween(Window.unboundedPreceding, -1)
        totals = F.when(p == block - 1, F.struct(F.col(f"_ta{span}").alias("x"), F.col(f"_tb{span}").alias("m")))
        cur = cur.withColumn(f"_t{span}", F.collect_list(totals).over(earlier))
        num = F.col(f"_la{span}") + F.pow(F.lit(b), p + 1) * _folded(f"_t{span}", "x", b**block)
        den = F.col(f"_lb{span}") + F.pow(F.lit(b), p + 1) * _folded(f"_t{span}", "m", b**block)
        cur = cur.withColumn(f"_r{span}", F.when(F.col(value).isNotNull(), num / den))
        extra.append(tag)
    fill = w.rowsBetween(Window.unboundedPreceding, 0)
    outs = []
    for span in spans:
        tag = f"{prefix}{span}"
        if _decay(span) <= 0.0:
            # span 1: the average is the latest value.
            outs.append(F.last(F.col(value), ignorenulls=True).over(fill).alias(tag))
        else:
            outs.append(F.last(F.col(f"_r{span}"), ignorenulls=True).over(fill).alias(tag))
    return cur.select(*df.columns, *outs)


def log_return_expr(value: str = "close", keys: Sequence[str] = ("symbol",)) -> Column:
    """``ln(x / previous x)``; NULL on the first row or a NULL side.

    A zero now gives -Infinity, a zero before gives +Infinity, 0 over 0 is NULL,
    and a negative ratio is NULL.
    """
    now = F.col(value)
    before = F.lag(value).over(by_symbol(keys))
    ratio = F.try_divide(now, before)
    return (
        F.when(now.isNull() | before.isNull(), F.lit(None).cast("double"))
        .when((now == 0) & (before == 0), F.lit(None).cast("double"))
        .when((now == 0) & (before > 0), F.lit(float("-inf")))
        .when((before == 0) & (now > 0), F.lit(float("inf")))
        .when(ratio > 0, F.log(ratio))
    )


def forward_return_expr(n: int, value: str = "close", keys: Sequence[str] = ("symbol",)) -> Column:
    """Change from this row to the ``n``-th after it; NULL if either value is missing or zero."""
    ahead = F.lead(value, n).over(by_symbol(keys))
    return F.when((F.col(value) != 0) & (ahead != 0), ahead / F.col(value) - 1)


def annualise(stddev: Column) -> Column:
    return stddev * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR)) * F.lit(100.0)


def rolling_volatility_expr(period: int, ret: str = "log_return", keys: Sequence[str] = ("symbol",)) -> Column:
    """Annualised sample deviation of the last ``period`` returns, all finite and present."""
    frame = by_symbol(keys).rowsBetween(1 - period, 0)
    finite = F.when(F.abs(F.col(ret)) < F.lit(float("inf")), F.col(ret))
    return F.when(F.count(finite).over(frame) == period, annualise(F.stddev_samp(ret).over(frame)))


def annual_volatility_agg(counted: Column, ret: str = "log_return") -> Column:
    """Aggregate: annualised sample deviation of the returns on ``counted`` rows.

    NULL with fewer than two counted returns or when one is infinite.
    """
    r = F.when(counted, F.col(ret))
    infinite = F.count_if(counted & (F.abs(F.col(ret)) == F.lit(float("inf"))))
    return F.when(infinite == 0, annualise(F.stddev_samp(r)))
