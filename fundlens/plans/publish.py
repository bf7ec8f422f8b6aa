"""Jobs that publish rankings into dated result folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fundlens.plans.fundamentals import RANKED_COLUMNS, backfill_rankings, screen_fundamentals
from fundlens.runtime import new_work_dir
from fundlens.settings import SNAPSHOT_RUN_DATE
from fundlens.sources import sinks
from fundlens.sources.tables import read_fund_snapshots

RANKING_SCHEMA = T.StructType(
    [T.StructField("run_date", T.DateType(), True)]
    + [
        T.StructField(
            c,
            T.StringType() if c in ("symbol", "category") else T.LongType() if c in ("holders", "avg_daily_liquidity", "rank") else T.DoubleType(),
            True,
        )
        for c in RANKED_COLUMNS
    ]
)


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """Every dated ranking under ``root``, with run_date taken from the folder names."""
    return sinks.read_partitioned(spark, root, RANKING_SCHEMA).select("run_date", *RANKED_COLUMNS)


def dated_result_sink(
    spark: SparkSession, tables_dir: str, run_date: dt.date = SNAPSHOT_RUN_DATE, root: str | None = None
) -> DataFrame:
    """Write the flagship ranking to ``root/run_date=<date>`` (that folder only) and read the root back."""
    root = root or new_work_dir(spark, "rankings")
    sinks.write_dated(screen_fundamentals(spark, tables_dir, run_date), root, run_date)
    return read_results(spark, root)


def screen_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rank every historical run date and write one folder per date.

    One job writes all dates that rank something (dynamic partition overwrite
    replaces only those folders); dates whose screen keeps nobody get an empty
    folder. The list of such dates is bounded by the number of run dates.
    """
    root = root or new_work_dir(spark, "rankings")
    ranked = backfill_rankings(spark, tables_dir)
    dates = read_fund_snapshots(spark, tables_dir).select("run_date")
    sinks.replace_partitions(ranked, root, "run_date", dates)
    return read_results(spark, root)
