"""The prefix trie against counting every prefix one by one. All turns are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from fundlens.llm import conversation_trie
from fundlens.llm.conversation_trie import Slots, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, key long"


def conversations():
    """Common openings, many copies of one conversation, missing values, a long one and repeated rows."""
    rng, rows = random.Random(3), []
    for c in range(400):
        path = ["hello"] * (c % 3 > 0) + rng.choices(["é🙂", "yes", None, ""], k=rng.randrange(4))
        rows += [(c, t if t else None, rng.choice(["user", "user", None]) if t > 1 else "user", x) for t, x in enumerate(path)]
    rows += [(c, t, "user", f"copied {t}") for c in range(1000, 1400) for t in range(4)]
    rows += [(c, t, "user", f"long {t}") for c in (5000, 7000) for t in range(50 + c // 1000)]
    rows += [(9000, 1, "user", "twice")] * 2 + [(None, 1, "user", "no id")]
    return [(*row, "n", 1) for row in rows]


def counted(rows, ids):
    turns = {c: [] for c in ids if c is not None}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [(role, text) for _, _, role, text in sorted(own)] for c, own in turns.items()}
    members = {}
    for c in sorted(turns):
        for depth in range(len(turns[c]) + 1):
            members.setdefault(tuple(turns[c][:depth]), []).append(c)
    children, sums = {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children.get(node, [])]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        sums[node] = sum(leaves for leaves, _ in below) or 1, saved + sum(s for _, s in below)
    return sorted(
        (
            own[0], len(node), members[node[:-1]][0] if node else -1, len(own), len(children.get(node, [])), *sums[node],
            hashlib.sha256(",".join(str(c) for c in own if len(turns[c]) == len(node)).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


@pytest.mark.parametrize("span, shard_ids", [(1024, 1000), (4, 30)])
def test_trie_equals_counting_every_prefix(spark, monkeypatch, span, shard_ids):
    """Also where conversations are cut into parts and ids into many shards."""
    monkeypatch.setattr(conversation_trie, "SPAN", span)
    monkeypatch.setattr(conversation_trie, "SHARD_IDS", shard_ids)
    rows = conversations()
    ids = [*{row[0] for row in rows}, 20_000, 20_001]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = prefix_trie(table, spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found.collect()) == counted(rows, ids)


def test_no_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    silent = prefix_trie(none, spark.range(5, 7).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(row) for row in silent] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,6").hexdigest())]
    assert prefix_trie(none, none).isEmpty()


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    key, check = rng.integers(0, 2**63, (2, 5000)).astype(np.uint64)
    key[:100] = 7  # digests that differ in their second half alone
    slots = Slots(key, check)
    assert sorted(slots(key, check)) == list(range(5000))
    assert (slots(key, check + np.uint64(1)) == -1).all()
    assert len(Slots(key[:0], check[:0])(key[:0], check[:0])) == 0
