"""Removal of passages that stand more than once in a corpus.

A run of 35 words that recurs anywhere shares a phrase of 12 words at the same
place, chosen by the smallest hash. Counting these phrases finds the few that
recur. Documents that are stored together form blocks of bounded size, and each
block gets the recurring phrases of its own documents, spelled out. It compiles
them into an Aho-Corasick automaton and streams its texts through it, which finds
every occurrence; each text is read by one automaton, however many phrases the
corpus has. Runs of 35 words around the occurrences are then counted over all
blocks, and the words under those that recur are removed.

Entries travel in packed lists, one for each block and shard. A block adds at
most two entries for a phrase or run, however many of its documents hold it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import id_and_text, map_batches, read_table, saved
from fundlens.llm.word_hashes import Words, batch_words, shingles

WINDOW = 35
PHRASE = 12
BLOCK_BYTES = 8 << 20
#: Bytes that stand for a word in an automaton. Single signs of more values would
#: give its nodes thousands of branches, which are slow to search.
WORD_BYTES = 2

PACK = "shard long, block long, entries binary"
#: A phrase's hash and its words, as 64-bit numbers.
PHRASE_ENTRY = 1 + PHRASE * WORD_BYTES // 8


def runs_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    counts = np.diff(words.first)
    left = np.repeat(words.first[1:], counts) - np.arange(len(words.hash))
    return np.append(shingles(words.hash, size), np.zeros(min(size - 1, len(left)), np.uint64)), left >= size


def extremes(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - width + span], values[width - span :]) if width > span else values


def chosen_phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of phrases that are the smallest of some window."""
    phrase, whole = runs_of(words, PHRASE)
    width = WINDOW - PHRASE + 1
    if len(phrase) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ranked = np.where(whole, phrase, np.uint64(2**64 - 1))
    least = extremes(ranked, width, np.minimum)
    # A phrase is chosen if it equals the smallest of a window that holds it.
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero((extremes(around, width, np.maximum) == ranked) & whole)
    return at, phrase[at]


def packed(entries: np.ndarray, block: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row for each shard and block; an entry that repeats in a block is kept twice.

    An entry is a row of 64-bit numbers, the first of which is its hash.
    """
    shard = (entries[:, 0] % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((entries[:, 0], block, shard))
    entries, block, shard = entries[order], block[order], shard[order]
    if len(entries) > 2:
        third = (entries[2:, 0] == entries[:-2, 0]) & (block[2:] == block[:-2])
        keep = np.append([True, True], ~third)
        entries, block, shard = entries[keep], block[keep], shard[keep]
    starts = np.flatnonzero(np.append(True, (np.diff(shard) != 0) | (np.diff(block) != 0))) if len(entries) else []
    lists = [part.tobytes() for part in np.split(entries, starts[1:])] if len(entries) else []
    return pa.record_batch([pa.array(shard[starts]), pa.array(block[starts]), pa.array(lists, pa.binary())], ["shard", "block", "entries"])


def recurring(lists: DataFrame, size: int) -> DataFrame:
    """For each block the entries in its ``lists`` that stand at least twice in all
    lists; ``size`` is the length of an entry."""

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(e, np.uint64).reshape(-1, size) for e in table["entries"].to_pylist()]
        entries = np.concatenate(parts)
        block = np.repeat(table["block"].to_numpy(), [len(p) for p in parts])
        order = np.argsort(entries[:, 0], kind="stable")
        entries, block = entries[order], block[order]
        same = entries[1:, 0] == entries[:-1, 0]
        again = np.append(same, False) | np.append(False, same)
        found = packed(entries[again], block[again], 1)
        return pa.table({"block": found["block"], "entries": found["entries"]})

    return lists.groupBy("shard").applyInArrow(count, "block long, entries binary")


def unpacked(lists: pa.Table, size: int) -> np.ndarray:
    """Entries of a block's lists, in order of their hashes, each once."""
    entries = np.frombuffer(b"".join(lists["entries"].to_pylist()), np.uint64).reshape(-1, size)
    return entries[np.unique(entries[:, 0], return_index=True)[1]]


def in_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, text, block`` and a number of shards, one for each BLOCK_BYTES of text.

    A block holds neighbouring documents, about BLOCK_BYTES of them.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, read = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            size = pc.binary_length(batch["text"].cast(pa.binary())).to_numpy().astype(np.int64)
            ends = read + np.cumsum(size)
            yield pa.record_batch([*batch.columns, pa.array(block + ends // BLOCK_BYTES), pa.array(size)], ["doc_id", "text", "block", "size"])
            read = int(ends[-1]) if len(ends) else read

    rows = saved(id_and_text(docs).mapInArrow(deal, "doc_id long, text string, block long, size long"), "blocks")
    size = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return rows.drop("size"), max(1, -(-size // BLOCK_BYTES))


def phrase_lists(rows: DataFrame, shards: int) -> DataFrame:
    """Hashes and spelling of the chosen phrases of each block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, entries, places = np.array(batch["block"]), [], []
            for words in batch_words(batch["text"]):
                at, phrase = chosen_phrases(words)
                signs = word_signs(words.hash)[at[:, None] + np.arange(PHRASE)]
                entries.append(np.column_stack([phrase, signs.view(np.uint64).reshape(len(at), PHRASE_ENTRY - 1)]))
                places.append(block[words.row + np.searchsorted(words.first, at, "right") - 1])
            if entries:
                yield packed(np.concatenate(entries), np.concatenate(places), shards)

    return rows.select("text", "block").mapInArrow(read, PACK)


def word_signs(hashes: np.ndarray) -> np.ndarray:
    """Words as WORD_BYTES each; different words can share them."""
    return hashes.astype("<u2")


def spelled(signs: np.ndarray) -> str:
    return signs.tobytes().decode("latin-1")


def automaton(phrases: np.ndarray) -> ahocorasick.Automaton:
    """An automaton of the spelled ``phrases`` (entries) of a block."""
    machine, signs, size = ahocorasick.Automaton(), spelled(phrases[:, 1:]), PHRASE * WORD_BYTES
    for start in range(0, len(signs), size):
        machine.add_word(signs[start : start + size], True)
    machine.make_automaton()
    return machine


def windows_near(words: Words, machine: ahocorasick.Automaton) -> np.ndarray:
    """Starts of the windows that hold a phrase of the automaton."""
    ends = np.fromiter((end for end, _ in machine.iter(spelled(word_signs(words.hash)))), np.int64) + 1
    # An occurrence ends where a word does.
    ends = ends[ends % WORD_BYTES == 0] // WORD_BYTES - 1
    marks = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(marks, np.maximum(0, ends - WINDOW + 1), 1)
    np.add.at(marks, np.maximum(0, ends - PHRASE + 2), -1)
    return np.flatnonzero((np.cumsum(marks[:-1]) > 0) & runs_of(words, WINDOW)[1])


def to_ranges(starts: np.ndarray) -> bytes:
    """Sorted starts as pairs: the first of a run of consecutive ones, and its end."""
    breaks = np.flatnonzero(np.diff(starts) != 1) + 1
    first, last = np.append(0, breaks), np.append(breaks, len(starts)) - 1
    return np.stack([starts[first], starts[last] + 1], axis=1).astype("<i8").tobytes()


def from_ranges(words: Words, ranges: list[bytes]) -> np.ndarray:
    """Places in ``words`` of the starts that ``to_ranges`` packed for each row."""
    pairs = [np.frombuffer(r, "<i8").reshape(-1, 2) + words.first[i] for i, r in enumerate(ranges)]
    return np.concatenate([np.arange(a, b) for row in pairs for a, b in row.tolist()] or [np.zeros(0, np.int64)])


def kept_text(text: bytes, gone: np.ndarray) -> tuple[int, int, str]:
    """Word count, number of removed words, and the digest of the others."""
    words = text.split()
    kept = list(itertools.compress(words, ~gone)) if gone.any() else words
    return len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table[name].type)


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"
SCANNED = RESULT + ", block long, text string, near binary"


def scan_block(docs: pa.Table, lists: pa.Table) -> pa.Table:
    """Stream a block's texts through the automaton of its recurring phrases.

    Rows without an occurrence are finished. Others keep their text, and the
    starts of the windows that may recur.
    """
    text = column(docs, "text").cast(pa.binary())
    phrases, results = unpacked(lists, PHRASE_ENTRY), []
    machine = automaton(phrases) if len(phrases) else None
    for words in batch_words(text):
        starts = windows_near(words, machine) if machine else np.zeros(0, np.int64)
        edges = np.searchsorted(starts, words.first)
        for i in range(len(words.first) - 1):
            data, own = text[words.row + i].as_py(), starts[edges[i] : edges[i + 1]] - words.first[i]
            if len(own):
                results.append((None, None, None, data.decode(), to_ranges(own)))
            else:
                results.append((*kept_text(data, np.zeros(0, bool)), None, None))
    columns = zip(*results)
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    n_words, n_removed, digest, kept, near = (pa.array(c, t) for c, t in zip(columns, types))
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "block", "text", "near"]
    return pa.table([column(docs, "doc_id"), n_words, n_removed, digest, column(docs, "block"), kept, near], names)


def window_lists(rows: DataFrame, shards: int) -> DataFrame:
    """Packed hashes of the windows noted in ``near``."""

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        block, near, hashes, places = np.array(batch["block"]), batch["near"].to_pylist(), [], []
        for words in batch_words(batch["text"]):
            starts = from_ranges(words, near[words.row : words.row + len(words.first) - 1])
            hashes.append(runs_of(words, WINDOW)[0][starts])
            places.append(block[words.row + np.searchsorted(words.first, starts, "right") - 1])
        return packed(np.concatenate(hashes)[:, None], np.concatenate(places), shards) if hashes else None

    return map_batches(rows.select("text", "block", "near"), read, PACK)


def cut_block(docs: pa.Table, lists: pa.Table) -> pa.Table:
    """Remove the words under the windows of ``docs`` that recur."""
    text, near = column(docs, "text").cast(pa.binary()), column(docs, "near").to_pylist()
    repeated, results = unpacked(lists, 1)[:, 0], []
    for words in batch_words(text):
        starts = from_ranges(words, near[words.row : words.row + len(words.first) - 1])
        starts = starts[np.isin(runs_of(words, WINDOW)[0][starts], repeated)]
        marks = np.zeros(len(words.hash) + 1, np.int64)
        marks[starts] += 1
        marks[starts + WINDOW] -= 1
        gone = np.cumsum(marks) > 0
        for i in range(len(words.first) - 1):
            results.append(kept_text(text[words.row + i].as_py(), gone[words.first[i] : words.first[i + 1]]))
    types = [pa.int64(), pa.int64(), pa.string()]
    columns = [pa.array(c, t) for c, t in zip(zip(*results), types)]
    return pa.table([column(docs, "doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` per row of ``docs``.

    Words are separated by white space. A word is removed if one of the windows
    of 35 words over it starts anywhere else too, in the same text or another.
    The digest covers the words that stay, joined by single spaces. A missing
    text has no words.
    """
    rows, shards = in_blocks(docs)
    phrases = recurring(phrase_lists(rows, shards), PHRASE_ENTRY)
    scanned = rows.groupBy("block").cogroup(phrases.groupBy("block")).applyInArrow(scan_block, SCANNED)
    scanned = saved(scanned, "scanned")
    pending = scanned.where("near is not null").select("doc_id", "block", "text", "near")
    windows = recurring(window_lists(pending, shards), 1)
    cut = pending.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(cut_block, RESULT)
    return scanned.where("near is null").select("doc_id", "n_words", "n_removed", "kept_sha256").unionByName(cut)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages removed from the whole documents table."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
