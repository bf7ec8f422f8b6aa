"""Writers replace exactly what they promise to, and reruns leave the same folders."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from fundlens.plans import crawl, publish
from fundlens.plans.reference_sql import INDICATORS, _clean, _ranking, _SCREEN, _typed_value
from fundlens.runtime import shared_dir
from fundlens.sources import sinks
from tests.compare import assert_same, rows


def _root(spark, name):
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_dated_folder_replaces_only_its_date_and_empty_clears(spark):
    root = _root(spark, "dated")
    a = spark.createDataFrame([(1, "x")], "rank long, symbol string")
    sinks.write_dated(a, root, dt.date(2024, 1, 5))
    sinks.write_dated(a.union(a), root, dt.date(2024, 1, 12))
    sinks.write_dated(a.limit(0), root, dt.date(2024, 1, 12))
    back = spark.read.parquet(root)
    counts = {r["run_date"]: r["count"] for r in back.groupBy("run_date").count().collect()}
    assert counts == {dt.date(2024, 1, 5): 1}
    assert os.path.isdir(os.path.join(_local(root), "run_date=2024-01-12"))


def test_backfill_writes_one_folder_per_run_date(spark, sf_small):
    root = _root(spark, "backfill")
    first = publish.screen_backfill(spark, sf_small, root=root)
    first_rows = rows(first.toPandas(), first.columns)
    dates = {d.name for d in os.scandir(_local(root)) if d.name.startswith("run_date=")}
    runs = spark.read.parquet(os.path.join(sf_small, "fund_snapshots.parquet")).select("run_date").distinct().count()
    assert len(dates) == runs
    again = publish.screen_backfill(spark, sf_small, root=root)
    assert rows(again.toPandas(), again.columns) == first_rows


def test_daily_flow_writes_its_folders_and_reruns_identically(spark, sf_small):
    root = _root(spark, "daily")
    ranked = crawl.daily_fund_screen(spark, sf_small, out_root=root)
    first = rows(ranked.toPandas(), ranked.columns)
    for folder in ("raw_snapshot", "rejects", "results/run_date=2024-12-31"):
        assert os.path.isdir(os.path.join(_local(root), folder)), folder
    accepted = spark.read.parquet(os.path.join(root, "raw_snapshot")).count()
    rejected = spark.read.parquet(os.path.join(root, "rejects"))
    assert set(r["reason"] for r in rejected.collect()) <= {"no_page", "missing_element"}
    assets = crawl.universe_scan(spark, sf_small).distinct().count()
    assert accepted + rejected.count() == assets
    again = crawl.daily_fund_screen(spark, sf_small, out_root=root)
    assert rows(again.toPandas(), again.columns) == first


def test_daily_ranking_matches_reference_sql_over_its_raw_snapshot(spark, sf_small):
    root = _root(spark, "daily_sql")
    ranked = crawl.daily_fund_screen(spark, sf_small, out_root=root)
    raw = os.path.join(root, "raw_snapshot")
    typed = ", ".join(f"{_typed_value(c)} AS {c}" for c in INDICATORS)
    cleaned = ", ".join(f"{_clean(c)} AS {c}" for c in INDICATORS)
    sql = (
        f"WITH typed AS (SELECT symbol, category, {typed} FROM (SELECT symbol, category, {cleaned} "
        f"FROM read_parquet('{raw}/*.parquet'))),\nscreened AS (SELECT * FROM typed WHERE {_SCREEN}),\n"
        + _ranking("screened")
    )
    assert_same(ranked, sf_small, sql)


def test_hot_partition_value_is_split_over_writers(spark, tmp_path):
    import datetime as dt
    import os

    from pyspark.sql import functions as F

    from fundlens.sources import sinks

    # Made-up rows: one day holds almost all of them.
    rows = spark.range(200_000).select(
        F.when(F.col("id") < 199_000, F.lit(dt.date(2024, 1, 2)))
        .otherwise(F.date_add(F.lit(dt.date(2024, 1, 3)), (F.col("id") % 5).cast("int"))).alias("day"),
        F.col("id"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    saved = spark.conf.get(key)
    spark.conf.set(key, "1m")
    try:
        root = str(tmp_path / "parts")
        sinks.write_partitions(rows, root, "day")
    finally:
        spark.conf.set(key, saved)
    hot = [f for f in os.listdir(os.path.join(root, "day=2024-01-02")) if f.endswith(".parquet")]
    cold = [f for f in os.listdir(os.path.join(root, "day=2024-01-04")) if f.endswith(".parquet")]
    assert len(hot) > 1 and len(cold) == 1
    back = spark.read.parquet(root)
    assert back.count() == 200_000 and back.select("id").distinct().count() == 200_000
