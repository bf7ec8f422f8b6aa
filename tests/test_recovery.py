"""Reruns clear stale folders, numbering and typing hold at the edges."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from fundlens.operators import cleaning
from fundlens.operators.latest import global_row_number
from fundlens.runtime import shared_dir
from fundlens.schemas import FUND_PAGES
from fundlens.sources import sinks

TABLE = "key long, version long, value string, day date"
DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def test_rerun_empties_days_without_rows(spark):
    root = f"{shared_dir(spark)}/days-{uuid.uuid4().hex}"
    rows = spark.createDataFrame([(i, 1, "x", d) for i, d in enumerate(DAYS)], TABLE)
    sinks.replace_partitions(rows, root, "day", rows)
    sinks.replace_partitions(rows.where("key < 2"), root, "day", rows)
    assert sorted(r.key for r in sinks.read_partitioned(spark, root, rows.schema).collect()) == [0, 1]


def test_wide_rows_are_numbered_without_gaps(spark):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 60_000, 1, 12).select("id", F.sha2(F.col("id").cast("string"), 512).alias("wide"))
        numbered = global_row_number(rows, [F.col("wide"), F.col("id")])
        assert numbered.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first() == (1, 60_000, 60_000)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)


def test_integers_beyond_bigint_take_the_fill_value(spark):
    rows = spark.createDataFrame([("1" + "0" * 30, "1" + "0" * 30)], "holders string, price string")
    assert cleaning.coerce_columns(rows, ["holders", "price"], ["holders"]).first() == (0, 1e30)
    assert cleaning.coerce_columns(rows, ["holders", "price"], ["holders"], fill=None).first() == (None, 1e30)
