"""Curated tables maintained by key: daily bars and typed fundamentals.

Bars are kept in one table partitioned by trade_date that holds, per
(symbol, trade_date), the winning delivery (latest ingested_at, then largest
bar_id). A winner that is not a valid bar stays in the table with its
``quarantine_reason``; the curated view is the rows without a reason. Keeping
invalid winners lets a later merge see that they won, so an older valid
delivery arriving afterwards cannot bring the pair back.

Merges rewrite only the partitions a batch touches and are idempotent, so a
replayed or restarted merge gives the same table. Each makes a new version of
the table, and the earlier ones stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens import schemas
from fundlens.operators.bars import BAR_KEYS, DELIVERY_ORDER, latest_deliveries, prices_nan_as_null
from fundlens.operators.cleaning import coerce_columns as type_columns
from fundlens.runtime import new_work_dir
from fundlens.settings import INDICATORS
from fundlens.sources import sinks, versions
from fundlens.sources.tables import read_fund_snapshots, read_price_bars
from fundlens.sources.versions import KeyedTable

BAR_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume", "ingested_at", "bar_id")
LEDGER_SCHEMA = T.StructType(
    [f for f in schemas.PRICE_BARS.fields if f.name != "trade_date"]
    + [T.StructField("quarantine_reason", T.StringType(), True), T.StructField("trade_date", T.DateType(), True)]
)
BAR_LEDGER = KeyedTable(LEDGER_SCHEMA, BAR_KEYS, DELIVERY_ORDER, "trade_date")

TYPED_KEYS = ("run_date", "category", "symbol")
TYPED_COLUMNS = (*TYPED_KEYS, "snapshot_id", *INDICATORS)
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("snapshot_id", T.LongType(), True),
        *schemas.TYPED_INDICATORS.fields,
        T.StructField("run_date", T.DateType(), True),
    ]
)
TYPED_TABLE = KeyedTable(TYPED_SCHEMA, TYPED_KEYS, ("snapshot_id",), "run_date")


def quarantine_reason() -> Column:
    """Why a bar is not valid: its close is missing (NULL or NaN) or not positive."""
    return F.when(F.col("close").isNull(), F.lit("missing_close")).when(
        F.col("close") <= 0, F.lit("non_positive_close")
    )


def with_reason(bars: DataFrame) -> DataFrame:
    cleaned = prices_nan_as_null(bars.select(*BAR_COLUMNS))
    return cleaned.select(*[f.name for f in LEDGER_SCHEMA.fields if f.name != "quarantine_reason"], quarantine_reason().alias("quarantine_reason"))


def curate_bars(deliveries: DataFrame) -> DataFrame:
    """Winning delivery per (symbol, trade_date), with its quarantine reason."""
    return with_reason(latest_deliveries(deliveries.select(*BAR_COLUMNS)))


def write_bar_ledger(ledger: DataFrame, root: str) -> None:
    """Replace the whole ledger, stored by trade date."""
    versions.rebuild(ledger, root, BAR_LEDGER)


def merge_bar_deliveries(spark: SparkSession, deliveries: DataFrame, root: str, by_day: bool = False) -> None:
    """Upsert deliveries into the ledger at ``root`` by (symbol, trade_date).

    With ``by_day``, the deliveries of each day make a version of their own.
    """
    day = F.date_format("ingested_at", "yyyy-MM-dd") if by_day else None
    versions.merge(with_reason(deliveries), root, BAR_LEDGER, day)


def read_curated(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Valid bars of the ledger, now or in an earlier version."""
    ledger = versions.read_version(spark, root, BAR_LEDGER, version)
    return ledger.where(F.col("quarantine_reason").isNull()).select(*BAR_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    ledger = versions.read_version(spark, root, BAR_LEDGER)
    return ledger.where(F.col("quarantine_reason").isNotNull()).select(*BAR_COLUMNS, "quarantine_reason")


def quarantine_table(root: str) -> str:
    return f"{root.rstrip('/')}.quarantine"


def bars_curate(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the curated bars table from every delivery and read its valid rows back.

    Invalid bars also go to a quarantine table beside it, with their reasons.

    The input is read with a declared schema; the table is written partitioned
    by trade_date and replaced as a whole, so a rerun leaves it unchanged.
    """
    root = root or new_work_dir(spark, "bars")
    write_bar_ledger(curate_bars(read_price_bars(spark, tables_dir)), root)
    sinks.write_snapshot(read_quarantine(spark, root), quarantine_table(root))
    return read_curated(spark, root)


def typed_exports(raw: DataFrame) -> DataFrame:
    """Typed rows of raw exports (declared all-text schema), keyed for the upsert."""
    return type_columns(raw).select(*TYPED_COLUMNS)


def merge_typed_snapshots(spark: SparkSession, raw_batch: DataFrame, root: str) -> None:
    """Upsert typed exports by (run_date, category, symbol); the larger snapshot_id wins."""
    versions.merge(typed_exports(raw_batch), root, TYPED_TABLE)


def read_typed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return versions.read_version(spark, root, TYPED_TABLE).select(*TYPED_COLUMNS)


def snapshots_typed_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the typed fundamentals table from every export and read it back."""
    root = root or new_work_dir(spark, "typed_snapshots")
    merge_typed_snapshots(spark, read_fund_snapshots(spark, tables_dir), root)
    return read_typed_snapshots(spark, root)


def bars_versions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the deliveries of each day into the bars table and count what each day changed.

    One row per version of the table: the rows ``delivered`` that day, pairs of
    symbol and trade date ``inserted``, ``replaced`` by another delivery or
    ``removed`` because their newest delivery is invalid, and the valid ``bars``
    that the version holds. All versions stay readable under ``root``.
    """
    root = root or new_work_dir(spark, "bars_versions")
    deliveries = read_price_bars(spark, tables_dir)
    merge_bar_deliveries(spark, deliveries, root, by_day=True)

    # Each version holds all pairs of the trade dates that it touched.
    states = versions.history(spark, root, BAR_LEDGER).select(
        *BAR_KEYS, F.col("batch").cast("date").alias("version_date"),
        F.when(F.col("quarantine_reason").isNull(), F.col("bar_id")).alias("now"),
    )
    before = F.lag("now").over(Window.partitionBy(*BAR_KEYS).orderBy("version_date"))
    changes = states.withColumn("before", before).groupBy("version_date").agg(
        F.count_if(F.col("before").isNull() & F.col("now").isNotNull()).alias("inserted"),
        F.count_if(F.col("before") != F.col("now")).alias("replaced"),
        F.count_if(F.col("before").isNotNull() & F.col("now").isNull()).alias("removed"),
    )
    delivered = deliveries.groupBy(F.to_date("ingested_at").alias("version_date")).agg(F.count(F.lit(1)).alias("delivered"))
    # One row per day, so the running total sees days only.
    bars = F.sum(F.col("inserted") - F.col("removed")).over(Window.orderBy("version_date"))
    return delivered.join(changes, "version_date").select(
        "version_date", "delivered", "inserted", "replaced", "removed", bars.alias("bars")
    )
