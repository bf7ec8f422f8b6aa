"""Keyed tables that are kept in versions.

A table's folder holds Parquet files that never change once they are written,
and one small file per version that lists the partition folders the version
consists of. A merge writes the partitions it touches anew, beside the old
ones, and then adds the file of its version in one step. Until then readers
see the version before. What a stopped merge has written is in no list, so it
is never read, neither by readers nor by a later merge or rebuild. Every
version stays readable; removing old ones is left to the table's owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.operators.latest import latest_per_key
from fundlens.runtime import cut_lineage
from fundlens.sources.sinks import file_system

REBUILT = "rebuilt"


@dataclass(frozen=True)
class KeyedTable:
    """One row per ``keys``, the one with the largest ``order``; stored by ``partition``.

    ``partition`` is a column of dates or whole numbers that follows from the keys.
    """

    schema: T.StructType
    keys: Sequence[str]
    order: Sequence[str]
    partition: str

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def folder(self, value: object) -> str:
        return f"{self.partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


class Version(NamedTuple):
    """What a version's file says: folders of the batches merged since the last
    rebuild, and those of the partitions that make up the table."""

    batches: list[str]
    parts: list[str]


def last_version(spark: SparkSession, root: str) -> int:
    """Number of the newest version; 0 for a table without any."""
    fs, folder = file_system(spark, f"{root}/versions")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name) for name in names if name.isdigit()), default=0)


def _version_file(root: str, number: int) -> str:
    return f"{root}/versions/{number:08d}"


def read_list(spark: SparkSession, root: str, number: int) -> Version:
    """The folders of a version; none for number 0."""
    if number == 0:
        return Version([], [])
    fs, path = file_system(spark, _version_file(root, number))
    stream = fs.open(path)
    try:
        batches, *parts = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
    finally:
        stream.close()
    return Version(batches.split(), [part for part in parts if part])


def _publish(spark: SparkSession, root: str, number: int, version: Version) -> None:
    """Make a version readable: its file appears as a whole or not at all."""
    fs, draft = file_system(spark, f"{root}/versions/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray("\n".join([" ".join(version.batches), *sorted(version.parts)]).encode()))
    finally:
        stream.close()
    _, final = file_system(spark, _version_file(root, number))
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another writer made version {number} of {root}; merge again")


def _read_parts(spark: SparkSession, root: str, table: KeyedTable, parts: Sequence[str]) -> DataFrame:
    """Rows of partition folders, with the ``batch`` that wrote them."""
    schema = T.StructType([*table.schema.fields, *(T.StructField(c, T.StringType()) for c in ("merge", "batch"))])
    if not parts:
        return spark.createDataFrame([], schema)
    data = f"{root}/data"
    return spark.read.schema(schema).option("basePath", data).parquet(*[f"{data}/{part}" for part in parts])


def read_version(spark: SparkSession, root: str, table: KeyedTable, version: int | None = None) -> DataFrame:
    """The rows of a version, counted from 1; by default those of the newest.

    A table without versions is empty.
    """
    number = last_version(spark, root) if version is None else version
    return _read_parts(spark, root, table, read_list(spark, root, number).parts).select(*table.columns)


def _write(rows: DataFrame, root: str, table: KeyedTable) -> str:
    """Write ``rows`` by ``batch`` and partition below a new folder and return its name."""
    name = f"merge={uuid.uuid4().hex[:12]}"
    # Clusters the rows of a partition; one too large for a writer is split.
    clustered = rows.hint("rebalance", "batch", table.partition)
    clustered.write.partitionBy("batch", table.partition).parquet(f"{root}/data/{name}")
    return name


def rebuild(rows: DataFrame, root: str, table: KeyedTable) -> None:
    """Replace the whole table by ``rows``, one per key, as a new version."""
    spark = rows.sparkSession
    written = f"{_write(rows.select(*table.columns, F.lit(REBUILT).alias('batch')), root, table)}/batch={REBUILT}"
    fs, folder = file_system(spark, f"{root}/data/{written}")
    parts = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    parts = [f"{written}/{part}" for part in parts if part.startswith(f"{table.partition}=")]
    _publish(spark, root, last_version(spark, root) + 1, Version([written], parts))


def merge(rows: DataFrame, root: str, table: KeyedTable, batch: Column | None = None) -> None:
    """Merge ``rows`` into the table by its keys.

    ``batch`` names the batch of each row with letters, digits and hyphens.
    Batches are merged in the order of their names, and each makes a version;
    one that was merged since the last rebuild is skipped. Without ``batch`` all
    rows are one batch without a name. Only partitions that a batch touches are
    read and written. However many batches there are, one job merges them all.
    """
    spark = rows.sparkSession
    last = last_version(spark, root)
    done, old = read_list(spark, root, last)
    parts = {part.rpartition("/")[2]: part for part in old}
    named = rows.select(*table.columns, (F.lit("unnamed") if batch is None else batch).alias("batch"))
    if batch is not None:
        named = named.where(~F.col("batch").isin([folder.rpartition("=")[2] for folder in done]))
    named = cut_lineage(named)

    # A row for each partition that a batch touches.
    pairs = named.select("batch", table.partition).distinct()
    touched = sorted(pairs.collect(), key=lambda pair: pair[0])
    if not touched:
        return
    stored = [parts[name] for name in {table.folder(value) for _, value in touched} if name in parts]
    earlier = _read_parts(spark, root, table, stored).select(*table.columns, F.lit("").alias("batch"))
    best = latest_per_key(earlier.unionByName(named), [*table.keys, "batch"], table.order)

    # The winner after each batch, and the next batch with a row for its key.
    by_batch = Window.partitionBy(*table.keys).orderBy("batch")
    rest = [c for c in table.columns if c not in (*table.keys, *table.order)]
    winner = F.max(F.struct(*table.order, *rest)).over(by_batch)
    states = best.select(*table.keys, "batch", winner.alias("_best"), F.lead("batch").over(by_batch).alias("_until"))
    states = states.select(*table.keys, "_best.*", F.col("batch").alias("_from"), "_until")
    lasts = (F.col("batch") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("batch") < F.col("_until")))
    after = states.join(
        F.broadcast(pairs.withColumnRenamed(table.partition, "_part")),
        F.col(table.partition).eqNullSafe(F.col("_part")) & lasts,
    )
    written = _write(after.select(*table.columns, "batch"), root, table)

    for number, name in enumerate(sorted({name for name, _ in touched}), last + 1):
        own = f"{written}/batch={name}"
        parts |= {table.folder(value): f"{own}/{table.folder(value)}" for made_by, value in touched if made_by == name}
        done = [*done, own]
        _publish(spark, root, number, Version(done, list(parts.values())))


def history(spark: SparkSession, root: str, table: KeyedTable) -> DataFrame:
    """Every partition as each batch since the last rebuild left it: the table's rows and the ``batch``."""
    batches = read_list(spark, root, last_version(spark, root)).batches
    return _read_parts(spark, root, table, batches).drop("merge")
