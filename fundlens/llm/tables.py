"""Readers of the corpus tables and a join that keeps chosen documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.runtime import new_work_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared folder and read it back,
    so that later steps neither compute it again nor depend on live executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the id and the text, a missing text as the empty one."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def text_digest(text: Column | str = "text") -> Column:
    """SHA-256 of a text's UTF-8 bytes; a missing text counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def row_key(doc_id: Column, digest: Column) -> Column:
    """One string for an id, which may be missing, and the digest of a text."""
    return F.concat_ws(":", F.lower(digest), doc_id.cast("long").cast("string"))


def keep_rows(docs: DataFrame, digest: Column, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is in ``kept`` (``key``), each key once.

    The join and the removal of repeated rows share one exchange of the texts.
    """
    # As one struct, the columns of ``docs`` can't clash with the key.
    keyed = docs.select(F.struct("*").alias("document"), row_key(docs["doc_id"], digest).alias("key"))
    return keyed.join(kept.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with each row's ``position`` in its group, from 0, and the group's ``size``.

    Missing values come first and make a group of their own. Rows are sorted in
    range partitions and saved; a row's position is its place in its partition
    plus the rows that its group has in earlier ones, so a group may be larger
    than any task. ``order`` has to tell the rows of a group apart.
    """
    placed = saved(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_piece", F.struct(*group, F.shiftright("_at", 33).alias("_part"))),
        "numbered",
    )
    pieces = placed.groupBy("_piece").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*[F.col("_piece")[c] for c in group])
    before = F.coalesce(
        F.sum("_rows").over(whole.orderBy("_piece._part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    pieces = pieces.select(
        "_piece", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size")
    )
    return placed.join(pieces, "_piece").select(
        *df.columns, (F.col("_at") + F.col("_shift")).alias("position"), "size"
    )


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; batches for which it returns None vanish."""

    def run(batches):
        for batch in batches:
            out = fn(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)
