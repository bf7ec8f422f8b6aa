"""A rival to the Gaussian AHP ranking: weights learned from the returns of earlier weeks."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators.cleaning import coerce_columns
from fundlens.operators.screening import range_screen
from fundlens.plans.backtests import with_prices
from fundlens.plans.fundamentals import latest_exports
from fundlens.runtime import cut_lineage, new_work_dir
from fundlens.settings import INDICATORS, RANKING_LIMIT, SCREEN_BOUNDS
from fundlens.sources import sinks
from fundlens.sources.tables import read_fund_snapshots, read_price_bars

FUND = ("run_date", "category", "symbol")


def with_places(rows: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with the place of their value in the group, from -0.5 to 0.5.

    Equal values share their mean place, and a group of one row has place 0.
    Values are counted before they are ordered, so repeated ones cost nothing.
    """
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_same"))
    whole = Window.partitionBy(*group)
    up_to, total = F.sum("_same").over(whole.orderBy(value)), F.sum("_same").over(whole)
    lower = up_to - (F.col("_same") + 1) / 2
    place = F.when(total > 1, lower / (total - 1) - 0.5).otherwise(F.lit(0.0))
    return rows.join(counts.select(*group, value, place.alias(name)), [*group, value])


def learned_weights(funds: DataFrame, dates: DataFrame, names: Sequence[str], target: str) -> DataFrame:
    """Per run date but the first, the ridge weights of ``names`` fitted on all earlier dates.

    They minimise the squared errors plus the squared weights, without intercept.
    Each date adds its sums of products to those before it, so no fund is read
    twice, and only one small row per date is solved in Python.
    """
    pairs = list(itertools.combinations_with_replacement([*names, target], 2))
    sums = [f"_{i}" for i in range(len(pairs))]
    products = funds.groupBy("run_date").agg(*[F.sum(F.col(a) * F.col(b)).alias(s) for (a, b), s in zip(pairs, sums)])
    # One row per run date.
    in_order = Window.orderBy("run_date")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    totals = dates.join(products, "run_date", "left").select(
        "run_date", F.row_number().over(in_order).alias("_run"), *[F.coalesce(F.sum(s).over(earlier), F.lit(0.0)).alias(s) for s in sums]
    )
    n, (row, column) = len(names), np.triu_indices(len(names) + 1)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = np.zeros((len(batch), n + 1, n + 1))
            table[:, row, column] = table[:, column, row] = batch[sums].to_numpy()
            weights = np.linalg.solve(table[:, :n, :n] + np.eye(n), table[:, :n, n:])[:, :, 0]
            found = pd.DataFrame(weights, columns=list(names))
            found.insert(0, "run_date", batch["run_date"].to_numpy())
            yield found

    schema = ", ".join(["run_date date", *[f"{c} double" for c in names]])
    return totals.where("_run > 1").drop("_run").mapInPandas(solve, schema)


def learned_ranking(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each week's screened funds ranked by what earlier weeks say about their returns.

    Indicators and returns count by their place among the funds of their run
    date. The weights of every run date are saved in ``weights`` under ``root``.
    ``next_return`` is what the fund gained until the next run, NULL without a
    price or a next run; it has no part in the fund's own rank.
    """
    root = root or new_work_dir(spark, "learned_ranking")
    typed = coerce_columns(latest_exports(read_fund_snapshots(spark, tables_dir)))
    values = F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).cast("double").alias("value")) for c in INDICATORS])
    placed = with_places(typed.select(*FUND, F.inline(values)), ("run_date", "indicator"), "value", "place")
    places = placed.groupBy(*FUND).agg(*[F.max(F.when(F.col("indicator") == c, F.col("place"))).alias(c) for c in INDICATORS])

    dates = typed.select("run_date").distinct()
    # One row per run date, so the steps are broadcast.
    steps = dates.select("run_date", F.lead("run_date").over(Window.orderBy("run_date")).alias("next_date"))
    held = with_prices(typed.select(*FUND).join(F.broadcast(steps), "run_date"), read_price_bars(spark, tables_dir))
    returns = held.select(*FUND, (F.col("exit") / F.col("entry") - 1).alias("next_return"))
    funds = cut_lineage(places.join(returns, list(FUND)))

    priced = with_places(funds.where("next_return is not null"), ("run_date",), "next_return", "gain")
    sinks.write_snapshot(learned_weights(priced, dates, INDICATORS, "gain"), f"{root}/weights")
    weights = spark.read.parquet(f"{root}/weights").alias("weights")

    passed = range_screen(typed, SCREEN_BOUNDS).select(*FUND)
    screened = funds.join(passed, list(FUND), "left_semi").alias("funds").join(weights, "run_date")
    forecast = sum((F.col(f"funds.{c}") * F.col(f"weights.{c}") for c in INDICATORS), F.lit(0.0))
    # Adding zero turns a negative zero into zero.
    rows = screened.select(*FUND, (F.round(forecast, 9) + 0.0).alias("forecast"), "next_return")
    best_first = Window.partitionBy("run_date").orderBy(F.desc("forecast"), "symbol", "category")
    ranked = rows.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= RANKING_LIMIT)
    return ranked.select("run_date", F.col("rank").cast("bigint").alias("rank"), "category", "symbol", "forecast", "next_return")
