"""Keyed selection and numbering that stay distributed.

``latest_per_key`` picks one row per key with an aggregate rather than a
window: Spark combines partial maxima inside each map task before the shuffle,
so a key that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.runtime import cut_lineage


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``order`` must make rows of a key unique (end it with a row id). Returns
    ``keys`` followed by ``columns`` (default: every other column, in order).
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = [c for c in columns]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), ranked).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    Rows are range-partitioned and sorted by ``order``; each row's number is its
    position inside its partition plus the row count of all earlier partitions.
    The sorted rows are saved first: evaluated twice, range partitioning may cut
    them at other places, and counts and positions would disagree.
    The per-partition counts form a table with one row per partition, so it is
    broadcast. ``order`` must be a total order (ties broken by a key).
    """
    sorted_df = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    with_pos = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    with_pos = with_pos.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = with_pos.groupBy("_part").agg((F.max("_pos") + 1).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = with_pos.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")
    )
    return numbered.drop("_mid", "_part", "_pos", "_offset")
