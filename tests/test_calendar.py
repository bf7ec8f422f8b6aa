"""Calendar padding: the single-exchange padding equals a plain left join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlens.operators import bars as B


def d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_pad_to_grid_equals_left_join(spark):
    # Small bars built for the test: a symbol with gaps, one whose only bar is
    # on the last day, a NULL close, and a symbol with no bar at all.
    rows = [
        ("AAA", d(2), 10.0), ("AAA", d(3), None), ("AAA", d(5), 12.0),
        ("BBB", d(5), 7.0),
        ("CCC", d(3), 1.0), ("CCC", d(4), 1.5),
    ]
    bars = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    symbols = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",), ("DDD",), ("AAA",)], "symbol string")
    calendar = bars.select("trade_date").distinct()
    starts = symbols.distinct().select("symbol", F.lit(d(2)).alias("first_day"))
    grid = B.calendar_grid(starts, calendar)

    got = sorted(map(tuple, B.pad_to_grid(bars, grid).collect()))
    want = sorted(map(tuple, grid.join(bars, ["symbol", "trade_date"], "left").collect()))
    assert got == want
    assert len(got) == 4 * 4
    assert ("DDD", d(4), None) in got and ("AAA", d(3), None) in got


def test_calendar_grid_starts_at_each_first_day(spark):
    calendar = spark.createDataFrame([(d(1),), (d(3),), (d(8),)], "trade_date date")
    starts = spark.createDataFrame([("X", d(2)), ("Y", d(8))], "symbol string, first_day date")
    got = sorted(map(tuple, B.calendar_grid(starts, calendar).collect()))
    assert got == [("X", d(3)), ("X", d(8)), ("Y", d(8))]


def test_as_of_close_equals_brute_force(spark):
    # Small prices built for the test: a NULL close, a probe on a price day,
    # a probe before any price, a repeated probe, and a key with no prices.
    prices = [
        ("AAA", d(2), 10.0), ("AAA", d(4), None), ("AAA", d(6), 12.0),
        ("BBB", d(3), 5.0),
    ]
    probes = [("AAA", d(1)), ("AAA", d(2)), ("AAA", d(5)), ("AAA", d(5)), ("AAA", d(9)),
              ("BBB", d(2)), ("BBB", d(8)), ("CCC", d(3))]
    pdf = spark.createDataFrame(prices, "symbol string, trade_date date, close double")
    qdf = spark.createDataFrame(probes, "symbol string, at date")
    got = sorted(map(tuple, B.as_of_close(qdf, pdf).collect()))

    want = []
    for key, at in sorted(set(probes)):
        earlier = [(t, c) for k, t, c in prices if k == key and t <= at and c is not None]
        t, c = max(earlier) if earlier else (None, None)
        want.append((key, at, t, c))
    assert got == sorted(want)
    assert ("AAA", d(5), d(2), 10.0) in got and ("AAA", d(2), d(2), 10.0) in got
