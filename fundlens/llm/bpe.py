"""Byte-level BPE encoding and decoding of texts of any length.

A long text is halved until its parts are short enough to encode at once.
Encodings of neighbouring halves are then joined: a window around the cut grows
until both its ends lie where a letter or digit is followed by a space. The
split pattern never matches across such a place, and never looks behind it, so
tokens outside the window can't depend on what lies on the other side. Only
the window is encoded again. Decoding concatenates the bytes of the halves.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from fundlens.llm.tables import id_and_text, map_batches, read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, words, numbers, other signs, and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_CHARS = 8192
FIRST_WINDOW = 64
SAFE_CUT = re.compile(r"(?<=[^\W_]) ")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def codec(ranks: bytes) -> "Codec":
    return Codec(ranks)


class Codec:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.leaf_chars = leaf_chars
        self.pieces = [b""] * (max(table.values()) + 1)
        for piece, rank in table.items():
            self.pieces[rank] = piece
        self._short = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}
        ).encode_ordinary

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self._short(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from the ids of both, encoding only around the cut."""
        reach = FIRST_WINDOW
        while True:
            start = max(0, len(left) - reach)
            cuts = [m.start() for m in SAFE_CUT.finditer(left, start)]
            after = SAFE_CUT.search(right, 0, reach)
            if (cuts or start == 0) and (after or reach >= len(right)):
                break
            reach *= 2
        start = cuts[-1] if cuts else 0
        end = after.start() if after else len(right)
        before = len(left_ids) - len(self._short(left[start:]))
        return (
            left_ids[:before]
            + self._short(left[start:] + right[:end])
            + right_ids[len(self._short(right[:end])) :]
        )

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.pieces.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` per row; a missing text is empty and has no ids.

    The ranks are a fixed vocabulary, read once and sent to the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(ranks.value)
        ids = [np.array(own.encode(t.as_py()), dtype=np.int32) for t in batch["text"]]
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    return map_batches(id_and_text(docs), encode, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; return counts and digests of ids and bytes.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the bytes that they decode to.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(ranks.value)
        counts, of_ids, of_bytes = [], [], []
        for text in batch["text"]:
            ids = own.encode(text.as_py())
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest())
            of_bytes.append(hashlib.sha256(own.decode(ids)).hexdigest())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(of_ids, pa.string()),
                "decoded_sha256": pa.array(of_bytes, pa.string()),
            }
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(id_and_text(docs), digest, schema)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the whole documents table."""
    return token_digests(read_table(spark, tables_dir, "documents"), default_ranks())
