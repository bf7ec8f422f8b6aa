"""Declared schemas of the stored tables and of the typed outputs."""

from __future__ import annotations

from pyspark.sql import types as T

from fundlens.settings import INDICATORS, INTEGER_INDICATORS


def _indicator_fields(typed: bool) -> list[T.StructField]:
    fields = []
    for name in INDICATORS:
        if not typed:
            kind = T.StringType()
        elif name in INTEGER_INDICATORS:
            kind = T.LongType()
        else:
            kind = T.DoubleType()
        fields.append(T.StructField(name, kind, True))
    return fields


WATCHLISTS = T.StructType(
    [
        T.StructField("list_id", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("symbols", T.ArrayType(T.StringType(), True), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

FUND_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("stored_at", T.TimestampNTZType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)

FUND_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        *_indicator_fields(typed=False),
    ]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("bar_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("trade_date", T.DateType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)

RAW_INDICATORS = T.StructType(_indicator_fields(typed=False))
TYPED_INDICATORS = T.StructType(_indicator_fields(typed=True))

# Texts pulled from one page, keyed by the page.
EXTRACTED_PAGE = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        *_indicator_fields(typed=False),
    ]
)

BAR_COLUMNS = ("symbol", "trade_date", "open", "high", "low", "close", "volume")
PRICE_COLUMNS = ("open", "high", "low", "close")
