"""Exact top-k search by inner product over vectors grouped by length.

Vectors are dealt into buckets of similar length. A query's k-th best score so
far, divided by both lengths, is the cosine that a vector of a bucket must reach
to matter. Where that exceeds 1 the query is never sent there (length pruning).
Where it is high, each strong coordinate of the query bounds the same coordinate
of any vector that can reach it, which leaves few to verify (coordinate
pruning). Low thresholds prune by length alone. What is left is verified by its
exact integer product, so pruning never changes a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.tables import read_table
from fundlens.runtime import cut_lineage

K = 5
SCALE = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 512
#: Lengths in one bucket differ by at most this factor.
LENGTH_RATIO = 1.1
#: Cosine from which bounds on single coordinates pay off, and how many are used.
COORDINATE_COSINE = 0.6
FOCUS = 4
#: Cosines are compared with this slack, far above rounding errors.
SLACK = 1e-9


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` with components floor(256 x); vectors that are null, or
    hold a null or non-finite component, are left out."""
    x = F.transform(F.col("embedding"), lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v * SCALE).cast("double")).alias("vector"),
    )


def length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, v: s + v * v))


def length_bucket(size: Column) -> Column:
    return F.floor(F.log(F.greatest(size, F.lit(1.0))) / F.log(F.lit(LENGTH_RATIO)))


def with_block(vectors: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Add the number of each vector's block, the longest vectors first.

    Also return how many blocks hold vectors as long as those of each ``bucket``,
    as ``end``, and the number of all blocks. A block has about BLOCK_ROWS
    vectors of one bucket.
    """
    measured = vectors.withColumn("bucket", length_bucket(length(F.col("vector"))))
    # Lengths are finite doubles, so there are at most a few thousand buckets.
    sizes = {row["bucket"]: row["count"] for row in measured.groupBy("bucket").count().collect()}
    total, offsets, ends = 0, [], []
    for bucket in range(max(sizes, default=0), min(sizes, default=1) - 1, -1):
        parts = -(-sizes.get(bucket, 0) // BLOCK_ROWS)
        offsets.append((bucket, total, parts))
        total += parts
        ends.append((bucket, total))
    spark = vectors.sparkSession
    table = spark.createDataFrame(offsets, "bucket long, offset int, parts int")
    block = F.col("offset") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    numbered = measured.join(F.broadcast(table), "bucket").select("vec_id", "vector", block.cast("int").alias("block"))
    return numbered, spark.createDataFrame(ends, "bucket long, end int"), total


def matrix(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; shorter vectors are padded with zeros."""
    values = rows.values
    vectors = values.field("vector")
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return values.field("vec_id").to_numpy(), out


def coordinate_bounds(x: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Range of the coordinates that a unit vector can have where a unit query
    has ``x``, if their cosine is at least ``cosine``."""
    own, apart = np.arccos(np.clip(x, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(np.minimum(np.pi, own + apart)) - SLACK, np.cos(np.maximum(0, own - apart)) + SLACK


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """``(query id, vector id, score)``: each query's ``k`` best of one block that
    score at least ``least``, ties to the smaller id."""
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(width, 1) >= 2**53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    lengths = np.sqrt(np.square(vectors, dtype=float).sum(axis=1))
    own_lengths = np.sqrt(np.square(queries, dtype=float).sum(axis=1))
    units = vectors / np.maximum(lengths, 1)[:, None]
    longest = lengths.max(initial=0)

    found = []
    for i, own in enumerate(own_lengths):
        reach, near = own * longest, slice(None)
        if least[i] > 0:
            cosine = least[i] / reach if reach else np.inf
            if cosine > 1 + SLACK:
                continue
            fits = lengths * own >= least[i] * (1 - SLACK)
            if cosine >= COORDINATE_COSINE:
                unit = queries[i] / own
                focus = np.argsort(-np.abs(unit))[:FOCUS]
                low, high = coordinate_bounds(unit[focus], cosine - SLACK)
                fits &= ((units[:, focus] >= low) & (units[:, focus] <= high)).all(axis=1)
            near = np.flatnonzero(fits)
        scores, others = vectors[near] @ queries[i], ids[near]
        enough = (others != query_ids[i]) & (scores >= least[i])
        scores, others = scores[enough], others[enough]
        if len(scores) > k:
            enough = scores >= np.partition(scores, -k)[-k]
            scores, others = scores[enough], others[enough]
        order = np.lexsort((others, -scores))[:k]
        found += [(int(query_ids[i]), int(others[j]), int(scores[j])) for j in order]
    return found


def search_blocks(queries: DataFrame, vectors: DataFrame, groups: int, k: int) -> DataFrame:
    """Ask each query of the blocks from ``first`` to before ``end``, in ``groups`` for each block."""
    packed = vectors.groupBy("block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("vectors"))
    blocks = F.sequence(F.col("first"), F.col("end") - 1)
    asked = queries.where("first < end").withColumn("block", F.explode(blocks))
    asked = asked.groupBy("block", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.struct("vec_id", "vector", "least")).alias("queries")
    )

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, own = matrix(batch.column("queries")[row])
                least = batch.column("queries")[row].values.field("least").to_numpy()
                found = best_of_block(query_ids, own, least, *matrix(batch.column("vectors")[row]), k)
                columns = list(zip(*found)) or [[], [], []]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    joined = asked.join(packed, "block").select("queries", "vectors")
    return joined.mapInArrow(search, "query_id long, vec_id long, score long")


def reachable(queries: DataFrame, ends: DataFrame) -> DataFrame:
    """Add the ``end`` of the blocks whose vectors are long enough for ``least``.

    Queries that no vector is long enough for are left out.
    """
    lowest = ends.agg(F.min("bucket")).scalar()
    needed = F.when(F.col("least") > 0, F.col("least") / length(F.col("vector")) * (1 - SLACK)).otherwise(F.lit(0.0))
    return queries.withColumn("bucket", F.greatest(length_bucket(needed), lowest)).join(F.broadcast(ends), "bucket").drop("bucket")


def best_matches(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors but its own.

    Both inputs hold ``vec_id, vector`` with whole numbers as components. Shorter
    vectors count as padded with zeros. Of queries that share an id, the greatest
    vector asks; vectors that share an id all take part, except for a query of
    that id. Ties go to the smaller id. Without vectors the result is empty.
    """
    numbered, ends, total = with_block(vectors)
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    # The longest vectors tend to score highest; they give the first thresholds.
    longest = queries.select("*", F.lit(float("-inf")).alias("least"), F.lit(0).alias("first"), F.lit(1).alias("end"))
    first = cut_lineage(search_blocks(longest, numbered.where("block = 0"), groups, k))
    reached = (
        best_matches(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    )
    known = queries.join(reached, "vec_id", "left").fillna(float("-inf"), ["least"]).withColumn("first", F.lit(1))
    rest = search_blocks(reachable(known, ends), numbered.where("block > 0"), groups, k)
    return best_matches(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = scaled(read_table(spark, tables_dir, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
