"""Histories of values that are observed again and again, cut into spells of equal ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(spells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``spells`` with neighbours of equal value joined into one, unless the later has ``_splits``.

    Running windows over one sort do it all, so a task keeps no second copy of its rows.
    """
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    changed = F.col("_splits") | F.coalesce(F.lag("value").over(in_order) != F.col("value"), F.lit(True))
    marked = spells.select(
        *keys, "valid_from", "value", "pages", changed.alias("_starts"), F.sum("pages").over(so_far).alias("_seen"),
        F.coalesce("valid_to", F.lead("valid_from").over(in_order)).alias("valid_to"),
    )
    before = F.max(F.when(F.col("_starts"), F.col("_seen") - F.col("pages"))).over(so_far)
    began = F.last(F.when(F.col("_starts"), F.col("valid_from")), ignorenulls=True).over(so_far)
    ends = F.coalesce(F.lead("_starts").over(in_order), F.lit(True))
    runs = marked.select(
        *keys, began.alias("valid_from"), "valid_to", "value", "_seen", before.alias("_before"), ends.alias("_ends")
    )
    return runs.where("_ends").select(
        *keys, "valid_from", "valid_to", "value", (F.col("_seen") - F.col("_before")).alias("pages"),
        (F.col("_before") > 0).alias("_splits"),
    )


def day_spells(seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The spells within each day, and in ``_inside`` the day of those that neither begin nor end it.

    Only a day's first spell can continue an earlier one, so ``_splits`` marks the others.
    """
    days = seen.where(F.col("value").isNotNull()).withColumn("_day", F.to_date("fetched_at"))
    in_day = Window.partitionBy(*keys, "_day").orderBy("fetched_at", "page_id")
    following = days.withColumn("_next", F.lead("fetched_at").over(in_day))
    latest = following.where(F.col("_next").isNull() | (F.col("_next") != F.col("fetched_at")))
    single = latest.select(
        *keys, "_day", F.col("fetched_at").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        "value", F.lit(1).cast("long").alias("pages"), F.lit(False).alias("_splits"),
    )
    inside = F.when(F.col("_splits") & F.col("valid_to").isNotNull(), F.col("_day"))
    return _joined(single, [*keys, "_day"]).withColumn("_inside", inside).drop("_day")


def value_spells(seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each unbroken run of one value: ``keys, valid_from, valid_to, value, pages``.

    ``seen`` holds ``keys, fetched_at, page_id, value``. Missing values are
    skipped, and of those fetched at the same time the one with the largest
    page_id counts. A spell ends where the next begins; the latest is open.

    The spells of each day are found first. Only the first and last of a day
    meet those of other days; the ones between are complete and stay apart. So a
    key reaches one task as two rows a day, however often its value changes.
    """
    spells = _joined(day_spells(seen, keys), [*keys, "_inside"])
    return spells.select(*keys, "valid_from", "valid_to", "value", "pages")
