"""Exact duplicates by sorting the texts themselves.

Texts are range-partitioned by their first bytes with splitters that Spark
samples, then sorted, so equal texts end up next to each other; spilling keeps
the sort within memory. Each text is compared in full with its neighbour, and
of every run of equal texts the smallest id stays.

A text that holds more than one row in ``HOT_SHARE`` is dealt over ``PIECES``
runs, so that no task sorts the whole group. At most ``HOT_SHARE`` texts can be
that frequent. Their runs meet again by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.tables import keep_rows, read_table, row_key, saved, text_digest
from fundlens.runtime import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Rows of one text that a task compares; more are split into pieces.
PIECE_ROWS = 1000
SPLITTER_CHARS = 32


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they are identical after each run of white space
    becomes one space; a missing text counts as empty. Returns ``doc_id,
    keep_id, group_size, kept, text_sha256``. Rows without an id stay only in
    groups that have no id at all, and of rows that repeat an id one stays.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content"))
    texts = texts.withColumn("hash", F.xxhash64("content"))

    sizes = texts.groupBy("hash").count().where(F.col("count") > PIECE_ROWS)
    # Saved, so that Spark knows its size before it joins the texts.
    hot = saved(sizes.select("hash", F.ceil(F.col("count") / PIECE_ROWS).alias("pieces")), "frequent_texts")
    split_any = not hot.isEmpty()
    if split_any:
        texts = texts.join(hot, "hash", "left")
        piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(-1))
    else:
        piece = F.lit(-1)
    splitter = [F.col("start"), F.col("hash"), F.col("piece")]
    run = Window.partitionBy(*splitter, "content")
    in_order = run.orderBy(F.col("doc_id").asc_nulls_last())
    runs = (
        texts.withColumn("start", F.substring("content", 1, SPLITTER_CHARS))
        .withColumn("piece", piece.cast("int"))
        .repartitionByRange(*splitter)
        .select(
            "doc_id",
            "piece",
            F.row_number().over(in_order).alias("place"),
            F.first("doc_id").over(in_order).alias("first_id"),
            F.count(F.lit(1)).over(run).alias("run_size"),
            text_digest("content").alias("text_sha256"),
        )
    )
    if not split_any:
        return runs.select(
            "doc_id",
            F.col("first_id").alias("keep_id"),
            F.col("run_size").alias("group_size"),
            (F.col("place") == 1).alias("kept"),
            "text_sha256",
        )

    runs = cut_lineage(runs)
    best = F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "piece")
    joined = (
        runs.where("piece >= 0 and place = 1")
        .groupBy("text_sha256")
        .agg(F.min(best).alias("best"), F.sum("run_size").alias("total"))
    )
    split = F.col("best").isNotNull()
    return runs.join(saved(joined, "joined_pieces"), "text_sha256", "left").select(
        "doc_id",
        F.when(split, F.col("best.first_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("total", "run_size").alias("group_size"),
        ((F.col("place") == 1) & (~split | (F.col("piece") == F.col("best.piece")))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another, kept row holds.

    Rows that repeat both id and text are one document and leave one row.
    """
    kept = duplicate_groups(docs).where("kept").select(row_key(F.col("doc_id"), F.col("text_sha256")).alias("key"))
    content = F.regexp_replace(F.coalesce(docs["text"], F.lit("")), WHITE_SPACE, " ")
    return keep_rows(docs, text_digest(content), kept)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over the whole documents table."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
