"""Near-duplicate texts by BagMinHash signatures of their five-word shingles.

Every (shingle, weight level) is a random process in time that all texts share.
The levels double in width, so a shingle that stands a thousand times costs ten
processes, not a thousand. A text takes the points of its shingles below their
weights, earliest first, until each part of its signature has one. Two parts
agree with the probability of the texts' weighted Jaccard similarity.

Bands of the signature put similar texts into shared buckets. Within a bucket,
texts are first compared with one leader, which joins most copies. The texts of
buckets that still span several groups are dealt into chunks of bounded size.
Each pair of chunks is a key of its own, so no task grows with a bucket. Their
signatures are compared at once, and only pairs of different groups that agree in
enough parts come out, each from one of their buckets. A pair counts when its
true multiset overlap, counted on the texts, reaches the threshold. A pair whose
signatures agree in almost all parts stands for all pairs between its two groups.
If its texts turn out to differ too much, those other pairs are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.components import components
from fundlens.llm.tables import id_and_text, keep_rows, map_batches, read_table, row_key, saved, text_digest
from fundlens.llm.word_hashes import Words, batch_words, mix

SHINGLE = 5
SIMILARITY = 0.8
PARTS = 128
BANDS, BAND_PARTS = 25, 5
#: Pairs whose signatures agree in fewer parts are not verified. A pair of
#: similarity 0.8 falls below with a probability of about 0.0001.
LEAST_AGREEING = 83
#: Texts of buckets that stay open get a finer signature, with bounds of the
#: same kind. Pairs above the higher bound are almost surely similar, and one of
#: them is enough to join two groups.
FINE_PARTS = 1024
LEAST_FINE, SURELY_FINE = 773, 870
#: So many fine signatures are made at once; each takes 8 KB until it is cut to eight bits a part.
FINE_ROWS = 512
CHUNK_TEXTS = 1024
#: A text in more pairs than this is copied, so that several tasks share them.
PAIRS_PER_COPY = 500

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def weighted_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, shingle, weight`` of all rows, by row. Texts of fewer than five
    words are one shingle, and so is an empty text."""
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(words.first[1:], counts) - np.arange(len(row))
    padded = np.concatenate([words.hash, np.zeros(SHINGLE, np.uint64)])
    value = np.zeros(len(row), np.uint64)
    for i in range(SHINGLE):
        value = value * _BASE + np.where(left > i, padded[i : i + len(row)], np.uint64(1))
    starts = (left >= SHINGLE) | (np.arange(len(row)) == words.first[:-1][row])
    empty = np.flatnonzero(counts == 0)
    row, value = np.concatenate([row[starts], empty]), np.concatenate([mix(value[starts]), np.zeros(len(empty), np.uint64)])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    first = np.flatnonzero(new)
    return row[first], value[first], np.diff(np.append(first, len(row)))


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int, parts: int = PARTS) -> np.ndarray:
    """BagMinHash signature of each row: the time of the first point in each part."""
    out = np.full((rows, parts), np.inf)
    total = np.bincount(row, weight, rows)
    levels, low = [], 0
    while len(own := np.flatnonzero(weight > low)):
        width = max(low, 1)
        levels.append((own, np.full(len(own), low), np.full(len(own), width)))
        low += width
    own, low, width = (np.concatenate(x) for x in zip(*levels))
    process = mix(shingle[own] + _BASE * (low.astype(np.uint64) + np.uint64(1)))
    row, weight = row[own], weight[own]
    reach = parts * (np.log(parts) + 3) / total
    open_rows = np.ones(rows, dtype=bool)
    while open_rows.any():
        at = np.flatnonzero(open_rows[row])
        time, state = np.zeros(len(at)), process[at]
        while len(at):
            state = state + _STEP
            draw = mix(state)
            time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width[at]
            soon = time < reach[row[at]]
            at, time, state, draw = at[soon], time[soon], state[soon], draw[soon]
            level = low[at] + (mix(draw) >> np.uint64(11)) * 2.0**-53 * width[at]
            below = np.floor(level) < weight[at]
            part = (draw & np.uint64(parts - 1)).astype(np.int64)
            np.minimum.at(out.reshape(-1), (row[at] * parts + part)[below], time[below])
        open_rows = np.isinf(out).any(axis=1)
        reach = reach * 2
    return out


def sketched(parts: np.ndarray) -> list[bytes]:
    """Eight bits of every part of each signature."""
    return [row.tobytes() for row in (parts >> np.uint64(56)).astype(np.uint8)]


def text_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, bands, sketch`` per row: a bucket number for each band,
    and eight bits of every part of the signature."""
    rows = id_and_text(docs).withColumn("digest", F.unhex(text_digest("text")))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        bands, sketches = [], []
        for words in batch_words(batch["text"]):
            n = len(words.first) - 1
            parts = mix(signatures(*weighted_shingles(words), n).view(np.uint64))
            band = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
            for i in range(BAND_PARTS):
                band = band * _BASE + parts[:, i : BANDS * BAND_PARTS : BAND_PARTS]
            bands.append(mix(band).view(np.int64))
            sketches += sketched(parts)
        flat = pa.array(np.concatenate(bands).reshape(-1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)), flat)
        columns = [batch["doc_id"], batch["digest"], lists, pa.array(sketches, pa.binary())]
        return pa.record_batch(columns, ["doc_id", "digest", "bands", "sketch"])

    return map_batches(rows, sign, "doc_id long, digest binary, bands array<long>, sketch binary")


def with_values(pairs: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """``a, b`` with the column ``name`` of both texts, as ``<name>_a`` and ``<name>_b``."""
    counts = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PAIRS_PER_COPY)
    many = saved(counts.select("a", F.ceil(F.col("n") / PAIRS_PER_COPY).alias("copies")), "texts_in_many_pairs")
    copies = F.coalesce("copies", F.lit(1))
    own = texts.select(F.col("node").alias("a"), F.col(name).alias(f"{name}_a")).join(many, "a", "left")
    own = own.select("a", f"{name}_a", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    dealt = pairs.join(many, "a", "left").select("a", "b", F.pmod(F.xxhash64("b"), copies).alias("copy"))
    other = texts.select(F.col("node").alias("b"), F.col(name).alias(f"{name}_b"))
    return dealt.join(own, ["a", "copy"]).join(other, "b").select("a", "b", f"{name}_a", f"{name}_b")


def agreeing(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose signatures agree in LEAST_AGREEING parts."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, PARTS) for c in ("sketch_a", "sketch_b"))
        near = (one == two).sum(axis=1) >= LEAST_AGREEING
        return batch.select(["a", "b"]).filter(pa.array(near))

    return map_batches(with_values(pairs, texts, "sketch"), compare, "a long, b long")


def overlap(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets, given as values and counts."""
    _, i, j = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(one[1][i], two[1][j]).sum())
    return shared / (int(one[1].sum() + two[1].sum()) - shared)


def multisets(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles and their counts of each text, held for one run of texts at a time."""
    for words in batch_words(text):
        row, value, weight = weighted_shingles(words)
        edges = np.searchsorted(row, np.arange(1, len(words.first) - 1))
        yield from zip(np.split(value, edges), np.split(weight, edges))


def verified(pairs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose texts reach the similarity."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        near = [overlap(x, y) >= similarity for x, y in zip(multisets(batch["text_a"]), multisets(batch["text_b"]))]
        return batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return map_batches(with_values(pairs, contents, "text"), compare, "a long, b long")


def fine_sketches(contents: DataFrame) -> DataFrame:
    """``node, sketch`` with FINE_PARTS parts for each text of ``contents``."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sketches = []
        for words in batch_words(batch["text"], most_rows=FINE_ROWS):
            parts = signatures(*weighted_shingles(words), len(words.first) - 1, FINE_PARTS)
            sketches += sketched(mix(parts.view(np.uint64)))
        return pa.record_batch([batch["node"], pa.array(sketches, pa.binary())], ["node", "sketch"])

    return map_batches(contents.select("node", "text"), sign, "node long, sketch binary")


def pairs_between(one: pa.Table, two: pa.Table, bucket: int, leader: int, joining: bool) -> np.ndarray:
    """Nodes of agreeing pairs from two chunks of a bucket, but for pairs of one
    group, pairs with the leader, and pairs whose first common bucket is another.

    With ``joining``, groups that a surely similar pair joins count as one from
    then on. Such pairs come out of every bucket in which they join groups, and
    the third column marks them.
    """

    def fields(chunk):
        sketch = np.frombuffer(b"".join(chunk["sketch"].to_pylist()), np.uint8).reshape(-1, FINE_PARTS)
        bands = pc.list_flatten(chunk["bands"]).to_numpy().reshape(-1, BANDS)
        return chunk["node"].to_numpy(), chunk["component"].to_numpy(), sketch, bands

    (nodes, groups, sketches, bands), (others, other_groups, other_sketches, other_bands) = fields(one), fields(two)
    found = [np.zeros((0, 3), np.int64)]
    groups, other_groups = groups.copy(), other_groups.copy()
    for i in np.flatnonzero(nodes != leader):
        near = np.flatnonzero((other_groups != groups[i]) & (others != leader))
        # A few parts rule out most texts.
        near = near[(other_sketches[near, :PARTS] == sketches[i, :PARTS]).sum(axis=1) >= LEAST_AGREEING]
        agreeing_parts = (other_sketches[near] == sketches[i]).sum(axis=1)
        near, sure = near[agreeing_parts >= LEAST_FINE], near[agreeing_parts >= SURELY_FINE] if joining else near[:0]
        if len(sure):
            joined, first = np.unique(other_groups[sure], return_index=True)
            near, sure = near[~np.isin(other_groups[near], joined)], sure[first]
            groups[np.isin(groups, joined)] = groups[i]
            other_groups[np.isin(other_groups, joined)] = groups[i]
        shared = bands[i] == other_bands[near]
        near = near[bands[i][shared.argmax(axis=1)] == bucket] if len(near) else near
        other, joins = others[np.append(near, sure)], np.repeat([0, 1], [len(near), len(sure)])
        found.append(np.stack([np.minimum(nodes[i], other), np.maximum(nodes[i], other), joins], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def pairs_across_groups(
    members: DataFrame, groups: DataFrame, texts: DataFrame, contents: DataFrame, joining: bool = True
) -> DataFrame:
    """``a, b, joins`` of agreeing texts that share a bucket but aren't in one group yet.

    With ``joining``, a pair that ``joins`` may stand for all pairs between two groups.
    """
    placed = members.where("n > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spans = placed.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    still_open = saved(spans.where("first != last").select("bucket"), "open_buckets")
    apart = saved(placed.join(still_open, "bucket"), "texts_apart")
    fine = fine_sketches(contents.join(apart.select("node").distinct(), "node", "left_semi"))
    apart = apart.join(fine, "node").join(texts.select("node", "bands"), "node")

    chunks = F.ceil(F.col("n") / CHUNK_TEXTS)
    apart = apart.withColumn("chunk", F.pmod(F.xxhash64("node"), chunks))
    met = apart.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
    met = met.withColumns({"one": F.least("chunk", "other"), "two": F.greatest("chunk", "other")})

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        bucket, one, two = (k.as_py() for k in key)
        sides = [rows.filter(pc.equal(rows["chunk"], chunk)) for chunk in (one, two)]
        pairs = pairs_between(*sides, bucket, rows["leader"][0].as_py(), joining)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "joins": pairs[:, 2] > 0})

    columns = ("bucket", "one", "two", "leader", "chunk", "node", "component", "sketch", "bands")
    return met.select(*columns).groupBy("bucket", "one", "two").applyInArrow(compare, "a long, b long, joins boolean").distinct()


def link_groups(members: DataFrame, texts: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """``node, component`` of all texts that are linked to a smaller one.

    ``members`` holds ``bucket, n, leader, node``, with the bucket's size and smallest node.
    """
    led = members.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = saved(verified(saved(agreeing(led, texts), "near_leaders"), contents, similarity), "leader_links")
    rest = saved(pairs_across_groups(members, components(links), texts, contents), "near_pairs")
    found = saved(verified(rest, contents, similarity), "links")
    links = links.unionByName(found)
    failed = saved(rest.where("joins").join(found, ["a", "b"], "left_anti").select("a", "b"), "failed_joins")
    if not failed.isEmpty():
        # Pairs that a failed one stood for lie in the buckets that hold both its texts.
        places = members.select("bucket", "node")
        held = failed.join(places.withColumnRenamed("node", "a"), "a").join(places.withColumnRenamed("node", "b"), ["bucket", "b"])
        again = members.join(held.select("bucket").distinct(), "bucket", "left_semi")
        left = pairs_across_groups(again, components(links), texts, contents, joining=False).join(rest, ["a", "b"], "left_anti")
        links = links.unionByName(saved(verified(saved(left, "pairs_left"), contents, similarity), "links_left"))
    return components(links)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, group_id, group_size, kept, digest``.

    Texts belong to one group when a chain of texts connects them in which each
    has a weighted Jaccard similarity of at least ``similarity`` with the next,
    over runs of five white-space separated words. The row with the smallest id,
    ``group_id``, is kept; ``digest`` is the SHA-256 of the row's text. A missing
    text counts as empty, and empty texts form one group. A row without an id is
    kept only if no row of its group has one. Rows that repeat both id and text
    are kept or dropped together.
    """
    signed = saved(text_signatures(docs), "signatures")
    # Equal texts are one node; their signatures are equal too.
    distinct = signed.groupBy("digest").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    texts = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "texts")
    places = texts.select("node", F.explode("bands").alias("bucket"))
    buckets = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("leader")).where("n > 1")
    members = saved(places.join(saved(buckets, "buckets"), "bucket"), "members")
    shared = texts.join(members.select("node").distinct(), "node", "left_semi").select("digest", "node")
    contents = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    contents = contents.withColumn("digest", F.unhex(text_digest("text"))).join(shared, "digest")
    contents = saved(contents.groupBy("node").agg(F.first("text").alias("text")), "contents")

    groups = link_groups(members, texts, contents, similarity)
    named = texts.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    placed = saved(signed.select("doc_id", "digest").join(named, "digest"), "placed")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("digest").alias("first_digest")))
    sizes = saved(placed.groupBy("component").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")), "sizes")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.first_digest"))
    return placed.join(sizes, "component").select(
        "doc_id", F.col("first.doc_id").alias("group_id"), "group_size", is_first.alias("kept"), "digest"
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near-duplicate texts; all columns stay."""
    kept = near_duplicates(docs, similarity).where("kept")
    return keep_rows(docs, text_digest(docs["text"]), kept.select(row_key(F.col("doc_id"), F.hex("digest")).alias("key")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate texts over the whole documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
