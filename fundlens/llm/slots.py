"""Sharding through fixed virtual slots.

Records are hashed into a fixed number of slots. A small table says which shard
owns each slot, and only that table changes when shards are added or their
sizes drift apart. Every change is stored as a new version, so earlier layouts
stay readable. All work is in DataFrame functions; the map has one row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.tables import read_table
from fundlens.runtime import new_work_dir

SLOTS = 4096
SHARDS = 40
RECORD_OVERHEAD = 16


def measured(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` per row; a missing text has no bytes."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    slot = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int")
    return rows.withColumn("virtual_slot", slot)


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each slot that holds any."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_rows"))


def _fill(free: Column, loads: Column) -> Column:
    """Give each slot of ``free``, largest first, to the shard with the fewest bytes."""

    def place(state, slot):
        least = F.array_position(state["loads"], F.array_min(state["loads"])) - 1
        loads = F.transform(
            state["loads"], lambda load, i: load + F.when(i == least, slot["bytes"]).otherwise(F.lit(0))
        )
        owner = F.struct(slot["virtual_slot"].alias("virtual_slot"), least.cast("int").alias("shard"))
        return F.struct(loads.alias("loads"), F.concat(state["owners"], F.array(owner)).alias("owners"))

    nothing = F.expr("cast(array() as array<struct<virtual_slot: int, shard: int>>)")
    start = F.struct(loads.alias("loads"), nothing.alias("owners"))
    return F.aggregate(free, start, place, lambda state: state["owners"])


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map (``virtual_slot, shard``) with near-equal bytes per shard.

    With a ``current`` map, each shard keeps its slots up to an equal share of
    the bytes; only the rest, and slots of shards that no longer exist, move.
    """
    if current is None:
        owned = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        owned = sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    filled = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / F.lit(shards)
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(filled) <= share)
    owned = owned.withColumn("stays", F.coalesce(stays, F.lit(False)))

    slot = F.struct((-F.col("bytes")).alias("order"), F.col("virtual_slot"), F.col("bytes"))
    loads = [
        F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == i), F.col("bytes"))), F.lit(0))
        for i in range(shards)
    ]
    moved = (
        owned.agg(
            F.array_sort(F.collect_list(F.when(~F.col("stays"), slot))).alias("free"),
            F.array(*loads).alias("loads"),
        )
        .select(F.inline(_fill(F.col("free"), F.col("loads"))))
    )
    return owned.where("stays").select("virtual_slot", "shard").unionByName(moved)


def write_map(slot_map: DataFrame, root: str, version: int) -> None:
    """Store one version of the map; an existing version is never overwritten."""
    slot_map.coalesce(1).write.mode("error").parquet(f"{root.rstrip('/')}/version={version}")


def read_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    schema = "virtual_slot int, shard int"
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/version={version}")


def place_rows(rows: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each row's ``shard`` and its gapless position there, ``slot``.

    A row's position is its place within its virtual slot plus the rows of the
    shard's earlier slots, so no task numbers a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # One row per virtual slot, so the broadcast is bounded by their number.
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), "virtual_slot")
        .withColumn("slot", (F.col("offset") + F.col("place")).cast("long"))
        .drop("offset", "place")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of near-equal bytes through a stored slot map.

    Repeated rows share a slot; rows without an id or a text are placed like others.
    """
    rows = measured(read_table(spark, tables_dir, "documents"))
    root = new_work_dir(spark, "slot_map")
    sizes = slot_sizes(rows)
    write_map(assign_slots(sizes, SHARDS), root, 1)
    placed = place_rows(rows, sizes, read_map(spark, root, 1))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
