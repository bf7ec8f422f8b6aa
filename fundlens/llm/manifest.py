"""A Merkle tree over a table of documents, to prove that rows are unchanged.

Each document is a leaf. The leaves of a source, in order of their ids, form a
tree in which sixteen neighbours share a parent; the roots of the sources form
another such tree, whose root stands for the whole table.

Only every third level is stored. What lies between two stored levels splits
into subtrees of at most 4,096 nodes. An audit computes the missing nodes of a
subtree again from the stored ones below, hands each of those its siblings and
drops the rest. So neither the stored manifest nor any task grows with the
number of levels or with a source.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.tables import numbered, saved

#: Columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
#: Levels from one stored level to the next.
STEP = 3
NODE = "tree string, at long, width long, digest string"
PATH = "tree string, at long, is_root boolean, subroot string, left array<string>, right array<string>"
PROOF = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
_ARROW = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row: each value with its length before it, ``-`` for a missing one."""
    parts = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in (F.col(name).cast("string") for name in fields)
    ]
    return F.sha2(F.concat(*parts), 256)


def document_leaves(docs: DataFrame) -> DataFrame:
    return docs.select("source", F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest"))


def levels_to_store(width: int) -> int:
    """Levels from one with ``width`` nodes to the next stored one, or to the root."""
    levels = 0
    while width > 1 and levels < STEP:
        width, levels = -(-width // FANOUT), levels + 1
    return levels


def subtree(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the levels above them."""
    found = [nodes]
    for _ in range(levels):
        below = found[-1]
        found.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return found


def siblings(levels: list[list[str]], at: int) -> Iterator[tuple[str, str]]:
    """What stands left and right of a node and of each of its ancestors in the subtree."""
    for level in levels[:-1]:
        run = at - at % FANOUT
        yield "".join(level[run:at]), "".join(level[at + 1 : run + FANOUT])
        at //= FANOUT


def _block() -> Column:
    """The subtree that a node lies in."""
    return F.struct("tree", F.floor(F.col("at") / FANOUT**STEP).alias("at"), (F.col("width") == 1).alias("is_root"))


def _stored_above(nodes: DataFrame) -> DataFrame:
    """The next stored level; trees that have reached their root are left out."""

    def fold(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        width = block["width"][0].as_py()
        levels = levels_to_store(width)
        return pa.table(
            {
                "tree": block["tree"][:1],
                "at": [block["at"][0].as_py() // FANOUT**STEP],
                "width": [-(-width // FANOUT**levels)],
                "digest": subtree(block["digest"].to_pylist(), levels)[-1],
            }
        )

    return nodes.where("width > 1").groupBy(_block().alias("block")).applyInArrow(fold, NODE)


def _widest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("width")).first()[0] or 0


def _write_tree(nodes: DataFrame, path: str) -> None:
    level = 0
    while True:
        nodes.write.parquet(f"{path}/level-{level}")
        nodes = nodes.sparkSession.read.parquet(f"{path}/level-{level}")
        if _widest(nodes) <= 1:
            return
        nodes, level = _stored_above(nodes), level + STEP


def _read_tree(spark: SparkSession, path: str) -> list[DataFrame]:
    """The stored levels, leaves first."""
    levels = [spark.read.parquet(f"{path}/level-0")]
    while _widest(levels[-1]) > 1:
        levels.append(spark.read.parquet(f"{path}/level-{STEP * len(levels)}"))
    return levels


def write_manifest(docs: DataFrame, path: str) -> None:
    """Store the manifest of ``docs`` in a new folder ``path``.

    It holds the tree of each source under ``documents`` and that over the
    sources under ``sources``. Missing values are covered like any other; rows
    without a source form one, which comes first. Rows that share an id are
    ordered by their digests. An empty table has an empty manifest.
    """
    leaves = numbered(saved(document_leaves(docs), "leaves"), ["source"], ["doc_id", "digest"])
    _write_tree(
        leaves.select(F.col("source").alias("tree"), F.col("position").alias("at"), F.col("size").alias("width"), "digest", "doc_id"),
        f"{path}/documents",
    )
    roots = [
        level.where("width = 1").select(F.col("tree").alias("source"), "digest")
        for level in _read_tree(docs.sparkSession, f"{path}/documents")
    ]
    sources = numbered(functools.reduce(DataFrame.unionByName, roots), [], ["source"])
    _write_tree(
        sources.select(
            F.lit(None).cast("string").alias("tree"), F.col("position").alias("at"), F.col("size").alias("width"), "digest", "source"
        ),
        f"{path}/sources",
    )


def _for_each_subtree(nodes: DataFrame, above: DataFrame, emit: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """Call ``emit(row, siblings)`` for the nodes of a stored level.

    ``above`` holds the siblings above each stored ancestor (``PATH``). They are
    put behind those that the subtree gives. ``emit`` returns one tuple.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    types = pa.schema([(name, _ARROW[field.split()[1]]) for name, field in zip(names, schema.split(", "))])

    def spread(block: pa.Table, ancestor: pa.Table) -> pa.Table:
        if not block.num_rows or not ancestor.num_rows:
            return types.empty_table()
        block, path = block.sort_by("at"), ancestor.to_pylist()[0]
        higher = list(zip(path["left"], path["right"]))
        levels = subtree(block["digest"].to_pylist(), levels_to_store(block["width"][0].as_py()))
        rows = [
            emit(row, path["subroot"], [*siblings(levels, at), *higher]) for at, row in enumerate(block.to_pylist())
        ]
        return pa.table(dict(zip(names, map(list, zip(*rows)))), schema=types)

    ancestors = above.groupBy(F.struct("tree", "at", "is_root").alias("block"))
    return nodes.groupBy(_block().alias("block")).cogroup(ancestors).applyInArrow(spread, schema)


def _path(row: dict, subroot: str | None, path: list[tuple[str, str]]) -> tuple:
    left, right = zip(*path) if path else ((), ())
    return row["tree"], row["at"], False, subroot, left, right


def _proof(row: dict, subroot: str, path: list[tuple[str, str]]) -> tuple:
    """Digest of the siblings, and the root that they give for the row as it is now."""
    found = row["current"]
    if found is not None:
        for left, right in path:
            found = digest(left + found + right)
    return row["doc_id"], row["digest"], subroot, digest("".join(left + right for left, right in path)), found


def _above_leaves(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Siblings above the subtrees of the leaves, from those above the roots.

    Trees differ in height, so roots are offered to every level.
    """
    above = roots
    for nodes in reversed(levels[1:]):
        above = roots.unionByName(_for_each_subtree(nodes, above, _path, PATH))
    return above


def audit(docs: DataFrame, path: str) -> DataFrame:
    """Check the rows of ``docs`` against the manifest in ``path``.

    Returns for each document of the manifest ``doc_id``, its ``leaf``, the
    ``subroot`` of its source, the ``root``, ``proof_sha256`` (of the siblings
    that prove it, from its own level to the root), ``folded_root`` (the root
    that follows from the row in ``docs`` and these siblings; missing if the row
    is gone) and ``verified``, whether both roots are equal. Rows that the
    manifest doesn't know are left out. Rows that share source and id are
    compared in order of their digests.
    """
    spark = docs.sparkSession
    documents, sources = _read_tree(spark, f"{path}/documents"), _read_tree(spark, f"{path}/sources")
    top = spark.createDataFrame([(None, 0, True, None, [], [])], PATH)
    tops = _for_each_subtree(sources[0], _above_leaves(sources, top), _path, PATH)
    roots = saved(
        tops.join(sources[0].select("at", "source", "digest"), "at").select(
            F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), F.lit(True).alias("is_root"),
            F.col("digest").alias("subroot"), "left", "right",
        ),
        "subroots",
    )

    def copies(rows: DataFrame) -> DataFrame:
        same = Window.partitionBy("row").orderBy("digest")
        return rows.withColumn("copy", F.row_number().over(same))

    now = copies(document_leaves(docs).select(F.struct("source", "doc_id").alias("row"), "digest"))
    leaves = copies(documents[0].withColumn("row", F.struct(F.col("tree").alias("source"), "doc_id")))
    leaves = leaves.join(now.withColumnRenamed("digest", "current"), ["row", "copy"], "left").drop("row", "copy")
    root = sources[-1].where("width = 1").select("digest").first()
    found = _for_each_subtree(leaves, _above_leaves(documents, roots), _proof, PROOF)
    root = F.lit(root[0] if root else None).cast("string")
    return found.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )
