"""The prefix trie of many conversations, with totals for every subtree.

Conversations that open alike share the nodes of their common turns. A node is
named by a digest of the turns from the root down to it. One pass over the turns
digests every prefix; equal prefixes are then counted together.

Totals of subtrees are summed in shards. A shard holds the paths of neighbouring
conversations; a minimal perfect hash gives each of its distinct prefixes a slot
in flat arrays, where values move from child to parent, the deepest first. A node
in several shards gets a part of its total from each. Conversations longer than
``SPAN`` turns are spread over several shards: each part hands the sum of what
lies below it to the part above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.tables import numbered, saved
from fundlens.llm.word_hashes import mix

#: Turns of one conversation that a shard may hold.
SPAN = 1024
#: A shard has the conversations of so many consecutive ids.
SHARD_IDS = 1000
KEY = ("key", "check")
PARENT = ("parent_key", "parent_check")


class Slots:
    """Minimal perfect hash of distinct digests, each a pair of 64-bit numbers.

    In each round the digests left over are thrown on twice as many places;
    those that lie alone keep theirs. A slot is the rank of a kept place. The
    digests are stored by slot, so that one without a slot is recognised.
    """

    def __init__(self, key: np.ndarray, check: np.ndarray):
        self.rounds, used, left = [], 0, np.arange(len(key))
        while len(left):
            place = self._places(len(self.rounds), key[left], check[left], 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.rounds.append((alone, used + np.cumsum(alone) - 1))
            used, left = used + int(alone.sum()), left[~alone[place]]
        self.stored = np.zeros((2, len(key)), np.uint64)
        self.stored[:, self._ranks(key, check)] = key, check

    @staticmethod
    def _places(turn: int, key: np.ndarray, check: np.ndarray, size: int) -> np.ndarray:
        return (mix(key ^ mix(check + np.uint64(turn + 1))) % np.uint64(size)).astype(np.int64)

    def _ranks(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        found, left = np.full(len(key), -1), np.arange(len(key))
        for turn, (alone, rank) in enumerate(self.rounds):
            place = self._places(turn, key[left], check[left], len(alone))
            kept = alone[place]
            found[left[kept]] = rank[place[kept]]
            left = left[~kept]
        return found

    def __call__(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        """Slot of each digest, -1 for one that isn't in the table."""
        found = self._ranks(key, check)
        known = (found >= 0) & (self.stored[0, found] == key) & (self.stored[1, found] == check)
        return np.where(known, found, -1)


def subtree_sums(shard: pa.Table) -> pa.Table:
    """``leaves`` and ``saved_tokens`` of every prefix in a shard, those of all prefixes below included."""
    key, check, parent_key, parent_check = (shard[c].to_numpy().view(np.uint64) for c in (*KEY, *PARENT))
    order = np.lexsort((check, key))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(key[order]) != 0) | (np.diff(check[order]) != 0)
    one = order[new]  # a row for each distinct prefix

    slots = Slots(key[one], check[one])
    place = slots(key, check)
    totals = np.zeros((2, len(one)), np.int64)
    for total, name in zip(totals, ("leaves", "saved_tokens")):
        np.add.at(total, place, shard[name].to_numpy())
    parent, depth = np.empty((2, len(one)), np.int64)
    parent[place[one]] = slots(parent_key[one], parent_check[one])
    depth[place[one]] = shard["depth"].to_numpy()[one]

    deepest = np.argsort(-depth, kind="stable")
    for nodes in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        nodes = nodes[parent[nodes] >= 0]
        for total in totals:
            np.add.at(total, parent[nodes], total[nodes])

    leaves, saved_tokens = totals
    some = (leaves > 0) | (saved_tokens > 0)
    key, check = slots.stored[:, some].view(np.int64)
    return pa.table({"key": key, "check": check, "leaves": leaves[some], "saved_tokens": saved_tokens[some]})


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its digest, that of the prefix before, and its last turn's length.

    A prefix's digest combines those of its turns, each mixed with its depth, so
    the prefixes of long conversations can be digested in parts.
    """
    turn = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.sha2(F.concat(F.length(turn["role"]), F.lit(":"), turn["role"], turn["text"]), 256)
    digested = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"), F.length(turn["text"]).alias("chars")
    )
    own = numbered(saved(digested, "turns"), ["conv_id"], ["turn", "said"]).select(
        "conv_id", "chars", (F.col("position") + 1).alias("depth"), F.col("size").alias("turns"),
        F.floor(F.col("position") / SPAN).alias("part"),
        F.xxhash64("position", "said").alias("_key"), F.xxhash64("said", "position").alias("_check"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    within = own.withColumns({c: F.bit_xor(f"_{c}").over(so_far) for c in KEY})
    # What earlier parts of the conversation add; most conversations have one part.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        own.where(F.col("turns") > SPAN)
        .groupBy("conv_id", "part")
        .agg(*[F.bit_xor(f"_{c}").alias(c) for c in KEY])
        .select("conv_id", "part", *[F.bit_xor(c).over(earlier).alias(f"_before_{c}") for c in KEY])
    )
    whole = [F.col(c).bitwiseXOR(F.coalesce(f"_before_{c}", F.lit(0))) for c in KEY]
    before = [w.bitwiseXOR(F.col(f"_{c}")) for w, c in zip(whole, KEY)]
    return within.join(parts, ["conv_id", "part"], "left").select(
        "conv_id", "depth", "turns", "part", "chars",
        *[w.alias(c) for w, c in zip(whole, KEY)], *[b.alias(c) for b, c in zip(before, PARENT)],
    )


def _with_rest_below(owned: DataFrame) -> DataFrame:
    """Add to the last prefix of each part what later parts of its conversation hold."""
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    values = ("leaves", "saved_tokens")
    rest = (
        owned.where(F.col("turns") > SPAN)
        .groupBy("conv_id", "part")
        .agg(*[F.sum(c).alias(c) for c in values])
        .select("conv_id", ((F.col("part") + 1) * SPAN).alias("depth"), *[F.sum(c).over(later).alias(f"_below_{c}") for c in values])
    )
    return owned.join(rest, ["conv_id", "depth"], "left").withColumns(
        {c: F.col(c) + F.coalesce(f"_below_{c}", F.lit(0)) for c in values}
    )


def _digest_of_ids(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids (``conv_id``) of each node, joined by commas.

    Ids are first joined in runs, so that the task that has to read those of a
    large node in order gets few rows, and keeps only the state of the digest.
    """
    runs = ended.groupBy(*KEY, F.floor(F.col("conv_id") / SHARD_IDS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch[c].to_pylist() for c in (*KEY, "ids"))):
                if at == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = at, hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        key, check, found = zip(*done) if done else ((), (), ())
        types = {"key": pa.int64(), "check": pa.int64(), "ends_sha256": pa.string()}
        return pa.record_batch([pa.array(v, t) for v, t in zip((key, check, found), types.values())], names=list(types))

    in_order = runs.repartition(*KEY).sortWithinPartitions(*KEY, "run")
    return in_order.select(*KEY, "ids").mapInArrow(digest, "key long, check long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` lists the ids (``conv_id``), those without turns included.
    Turns are ordered by ``turn``, a missing one first, then by a digest of role
    and text; repeated rows are repeated turns. A missing role or text is empty.
    Rows without an id take no part. Without conversations there are no nodes.

    Returns per node the smallest id of its conversations as ``conv_id``, its
    ``depth`` (the root has 0) and ``parent_conv_id``; the number of its
    conversations (``n_convs``), children (``n_children``) and leaves below it
    (``n_leaves``); ``saved_tokens``, the characters that conversations share in
    its subtree, each node's last text counted for all but one of them; and
    ``ends_sha256`` of the ids that end there.
    """
    prefixes = saved(conversation_prefixes(turns), "prefixes")
    nodes = prefixes.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), *[F.min(c).alias(c) for c in PARENT],
    )
    nodes = saved(nodes, "nodes")
    children = nodes.groupBy(*[F.col(p).alias(c) for p, c in zip(PARENT, KEY)]).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, list(KEY), "left").fillna(0, ["n_children"]), "nodes")

    # A node's own values stand on the path of its smallest conversation alone.
    own = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    paths = prefixes.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved_tokens"])
    shards = _with_rest_below(paths).groupBy(F.floor(F.col("conv_id") / SHARD_IDS).alias("ids"), "part")
    sums = shards.applyInArrow(subtree_sums, "key long, check long, leaves long, saved_tokens long")
    sums = sums.groupBy(*KEY).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    at_root = [F.lit(0).cast("long").alias(c) for c in KEY]
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    below = own.agg(
        F.count_if(F.col("depth") == 1).alias("n_children"),
        F.greatest(F.coalesce(F.sum("leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    below = below.select(F.struct(*below.columns)).scalar()
    root = root.select(
        *at_root, "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", F.inline(F.array(below)),
    )

    last = prefixes.where("depth = turns").select(*KEY, "conv_id")
    silent = ids.join(last, "conv_id", "left_anti").select(*at_root, "conv_id")
    ends = _digest_of_ids(last.unionByName(silent))

    parents = nodes.select(*[F.col(c).alias(p) for c, p in zip(KEY, PARENT)], F.col("conv_id").alias("_parent"))
    first = ids.agg(F.min("conv_id")).scalar()
    found = nodes.join(sums, list(KEY)).join(parents, list(PARENT), "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, first).otherwise(F.col("_parent"))
    )
    columns = [
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
    ]
    return (
        found.select(*KEY, *columns)
        .unionByName(root.select(*KEY, *columns))
        .join(ends, list(KEY), "left")
        .select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    )
