"""Structured Streaming ingest of the crawl store and the bars feed.

Both streams read Parquet files as they land, with a declared schema, and
apply each micro-batch with ``foreachBatch``:

* pages: parse the batch's usable fund pages, upsert complete ones into the
  raw indicator table by (category, symbol) (latest fetched_at, then largest
  page_id, so a late row never replaces a later fetch), and write the batch's
  failed or incomplete pages to ``rejects/batch_id=<n>``;
* bars: upsert deliveries into the bars ledger by (symbol, trade_date) and
  write the batch's invalid deliveries to ``quarantine/batch_id=<n>``.

A batch takes new files up to a number of bytes. Each batch merges into the whole
table, so many small files must not make many batches.

Every write of a batch replaces what that batch id wrote before, and the
upserts are idempotent, so a restart from the checkpoint that replays the last
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens import schemas
from fundlens.operators import pages as P
from fundlens.plans.curation import merge_bar_deliveries, with_reason
from fundlens.settings import INDICATORS
from fundlens.sources import sinks, versions
from fundlens.sources.versions import KeyedTable

RAW_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        *schemas.RAW_INDICATORS.fields,
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("page_id", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("bucket", T.IntegerType(), True),
    ]
)
#: Funds are dealt into so many partitions, so that a batch rewrites only those of its funds.
RAW_TABLE_BUCKETS = 64
RAW_TABLE = KeyedTable(RAW_TABLE_SCHEMA, ("category", "symbol", "bucket"), P.PAGE_ORDER, "bucket")
#: Of stored files, which are compressed; a larger file is a batch of its own.
BYTES_PER_BATCH = 1 << 30
RAW_TABLE_COLUMNS = ("symbol", "category", *INDICATORS, "fetched_at", "page_id")


def _apply_pages(spark: SparkSession, table_root: str, rejects_root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        category, symbol = P.url_parts(F.col("url"))
        fund_pages = P.usable(batch).where(category.isNotNull())
        # Parsed once, used for the upsert and the rejects.
        texts = P.extract_texts(fund_pages).persist()
        try:
            category, symbol = P.url_parts(F.col("url"))
            bucket = F.pmod(F.xxhash64(category, symbol), F.lit(RAW_TABLE_BUCKETS)).cast("int")
            complete = texts.where(P.all_present()).select(
                symbol.alias("symbol"), category.alias("category"), *INDICATORS, "fetched_at", "page_id", bucket.alias("bucket")
            )
            versions.merge(complete, table_root, RAW_TABLE)
            incomplete = texts.where(~P.all_present()).select(
                "page_id", "url", "fetched_at", F.lit(200).alias("http_status"), F.lit("missing_element").alias("reason")
            )
            failed = batch.where(~((F.col("http_status") == 200) & F.col("html").isNotNull())).select(
                "page_id", "url", "fetched_at", "http_status", F.lit("failed_fetch").alias("reason")
            )
            sinks.write_snapshot(incomplete.unionByName(failed), f"{rejects_root}/batch_id={batch_id}")
        finally:
            texts.unpersist()

    return apply


def start_pages_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    rejects_root: str,
    checkpoint_dir: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
):
    """Start the crawl ingest; it processes what is available and stops (``availableNow``)."""
    stream = (
        spark.readStream.schema(schemas.FUND_PAGES)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )
    return (
        stream.writeStream.foreachBatch(_apply_pages(spark, table_root, rejects_root))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_raw_table(spark: SparkSession, table_root: str) -> DataFrame:
    return versions.read_version(spark, table_root, RAW_TABLE).select(*RAW_TABLE_COLUMNS)


def _apply_bars(spark: SparkSession, ledger_root: str, quarantine_root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_bar_deliveries(spark, batch, ledger_root)
        invalid = with_reason(batch).where(F.col("quarantine_reason").isNotNull())
        sinks.write_snapshot(invalid, f"{quarantine_root}/batch_id={batch_id}")

    return apply


def start_bars_stream(
    spark: SparkSession,
    source_dir: str,
    ledger_root: str,
    quarantine_root: str,
    checkpoint_dir: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
):
    """Start the feed ingest; it processes what is available and stops (``availableNow``)."""
    stream = (
        spark.readStream.schema(schemas.PRICE_BARS)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )
    return (
        stream.writeStream.foreachBatch(_apply_bars(spark, ledger_root, quarantine_root))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
