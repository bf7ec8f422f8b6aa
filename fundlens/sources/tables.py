"""Readers of the stored tables, each with a declared schema.

Declaring the schema skips inference, fixes the types a job relies on, and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.runtime import table_path


def read_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.WATCHLISTS).parquet(table_path(tables_dir, "watchlists"))


def read_fund_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FUND_PAGES).parquet(table_path(tables_dir, "fund_pages"))


def read_fund_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FUND_SNAPSHOTS).parquet(
        table_path(tables_dir, "fund_snapshots")
    )


def read_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.PRICE_BARS).parquet(table_path(tables_dir, "price_bars"))


def read_quote_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide quote download; its columns depend on the symbols requested."""
    return spark.read.parquet(table_path(tables_dir, "quote_panel"))


def nan_to_null(column: str) -> F.Column:
    """NaN becomes NULL, so it never compares above every number."""
    c = F.col(column)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(column)
