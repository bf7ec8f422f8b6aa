"""SentencePiece encoding that knows where every piece comes from, and decoding.

A model normalises a text before it splits it. The steps here do the same and
note, for every byte of the normalised text, the bytes of the original that it
stands for. The longest matching entry of the model's compiled character map
replaces each run of characters; white space is then trimmed and escaped. The
pieces found in the normalised text are laid back over the original by these
notes, so every id has a byte span there.
"""

from __future__ import annotations

import functools
import hashlib
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from fundlens.llm.tables import id_and_text, map_batches, read_table

MODEL_FILE = "piece_bpe_32k.model"
#: The sign that stands for a space inside pieces.
SPACE = "▁".encode()
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class CharacterMap:
    """Replacements of a compiled character map, found by longest prefix.

    The map is the length of a double-array trie, the trie, and the replacement
    texts, each ended by a zero byte. A trie unit holds the byte that leads to
    it, where its children are, and whether a replacement ends there.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", size // 4, 4 if compiled else 0).astype(np.int64)
        self.label = units & 0x800000FF
        self.child = np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))
        self.ends = (units >> 8) & 1 == 1
        self.value = units & 0x7FFFFFFF
        self.texts = compiled[4 + size :]

    def step(self, at, byte):
        """The unit that ``byte`` leads to from ``at``, and whether there is one."""
        to = self.child[at] ^ byte
        return to, self.label[to] == byte

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``data`` has at ``start``."""
        at, found = 0, None
        for end in range(start, len(data)):
            at, exists = self.step(at, data[end])
            if not exists:
                break
            if self.ends[at]:
                text = self.value[self.child[at]]
                found = end + 1 - start, self.texts[text : self.texts.index(b"\0", text)]
        return found

    def starts(self, data: bytes) -> list[int]:
        """Places where an entry can start, judged by two bytes."""
        codes = np.frombuffer(data + b"\0", np.uint8).astype(np.int64)
        first, exists = self.step(0, codes[:-1])
        first = np.where(exists, first, 0)
        second = self.step(first, codes[1:])[1]
        return np.flatnonzero(exists & (self.ends[first] | second)).tolist()


class Normalised(NamedTuple):
    """A normalised text; byte i stands for ``start[i]:stop[i]`` of the original."""

    text: bytes
    start: np.ndarray
    stop: np.ndarray


class Encoded(NamedTuple):
    """Ids of a text with the bytes ``start:stop`` of the text that each covers."""

    ids: list[int]
    start: np.ndarray
    stop: np.ndarray


def replaced(data: bytes, characters: CharacterMap) -> Normalised:
    """Replace every run of characters that the map has an entry for."""
    parts, starts, stops, done = [], [], [], 0

    def copy(end: int) -> None:
        parts.append(data[done:end])
        starts.append(np.arange(done, end))
        stops.append(np.arange(done + 1, end + 1))

    for at in characters.starts(data):
        found = characters.longest(data, at) if at >= done else None
        if found:
            length, text = found
            copy(at)
            parts.append(text)
            starts.append(np.full(len(text), at))
            stops.append(np.full(len(text), at + length))
            done = at + length
    copy(len(data))
    return Normalised(b"".join(parts), np.concatenate(starts), np.concatenate(stops))


class Codec:
    """Encoder and decoder for one model with byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = {piece.type for piece in proto.pieces}
        if not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE} or BYTE not in kinds:
            raise ValueError("the model needs byte fallback and may have no pieces of its users' own")
        if proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put the space behind a word are not supported")
        self.width = np.array([self._width(piece) for piece in proto.pieces])
        rules = proto.normalizer_spec
        self.characters = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.trims, self.escapes, self.leads = (
            rules.remove_extra_whitespaces, rules.escape_whitespaces, rules.add_dummy_prefix
        )
        self.end = proto.trainer_spec.eos_id
        self.decode = sentencepiece.SentencePieceProcessor(model_proto=model).decode
        # The same pieces for texts that are normalised already.
        rules.precompiled_charsmap = b""
        rules.remove_extra_whitespaces = rules.escape_whitespaces = rules.add_dummy_prefix = False
        self._split = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString()).encode

    @staticmethod
    def _width(piece) -> int:
        """Bytes of normalised text that a piece covers."""
        return {NORMAL: len(piece.piece.encode()), BYTE: 1}.get(piece.type, 0)

    def normalise(self, text: str) -> Normalised:
        data = text.encode()
        if self.characters:
            data, start, stop = replaced(data, self.characters)
        else:
            start, stop = np.arange(len(data)), np.arange(1, len(data) + 1)
        codes = np.frombuffer(data, np.uint8)
        if self.trims:
            space = codes == 0x20
            keep = ~(space & np.concatenate([[True], space[:-1]]))
            codes, start, stop = codes[keep], start[keep], stop[keep]
        if not len(codes):
            return Normalised(b"", start[:0], stop[:0])
        if self.escapes:
            times = np.where(codes == 0x20, len(SPACE), 1)
            start, stop = np.repeat(start, times), np.repeat(stop, times)
        space = SPACE if self.escapes else b" "
        data = codes.tobytes().replace(b" ", space)
        if self.leads:
            data, lead = space + data, np.full(len(space), start[0])
            start, stop = np.concatenate([lead, start]), np.concatenate([lead, stop])
        if self.trims:
            while data.endswith(space):
                data = data[: -len(space)]
        return Normalised(data, start[: len(data)], stop[: len(data)])

    def encode(self, text: str) -> Encoded:
        """Ids of ``text`` and an end id; the latter covers nothing."""
        data, start, stop = self.normalise(text)
        ids = self._split(data.decode())
        ends = np.cumsum(self.width[ids]) if ids else np.zeros(0, np.int64)
        begins = ends - self.width[ids] if ids else ends
        return Encoded(
            ids + [self.end],
            np.append(start[begins], len(text.encode())),
            np.append(stop[ends - 1], len(text.encode())),
        )


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, start, stop`` per row: the bytes of the text's UTF-8 form that
    each id covers. A missing text is empty and has the end id alone; repeated
    rows each give a row.

    The model is a fixed vocabulary, read once and sent to the tasks.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [codec(model.value).encode(text.as_py()) for text in batch["text"]]
        numbers = {name: pa.array([getattr(f, name) for f in found], pa.list_(pa.int32())) for name in Encoded._fields}
        return pa.record_batch({"doc_id": batch["doc_id"], **numbers})

    return map_batches(id_and_text(docs), encode, "doc_id long, ids array<int>, start array<int>, stop array<int>")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every text; return counts and digests of ids and texts.

    ``ids_sha256`` covers the decimal ids joined by spaces, ``decoded_sha256`` the
    text that they decode to, ``covered_bytes`` the bytes of the original that
    lie in the span of some piece.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, rows = codec(model.value), []
        for text in batch["text"]:
            ids, start, stop = own.encode(text.as_py())
            reach = np.maximum.accumulate(np.concatenate([[0], stop]))
            rows.append(
                (
                    len(ids),
                    hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(own.decode(ids).encode()).hexdigest(),
                    int(np.maximum(stop - np.maximum(start, reach[:-1]), 0).sum()),
                )
            )
        counts, of_ids, of_texts, covered = zip(*rows) if rows else ((), (), (), ())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(of_ids, pa.string()),
                "decoded_sha256": pa.array(of_texts, pa.string()),
                "covered_bytes": pa.array(covered, pa.int64()),
            }
        )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    return map_batches(id_and_text(docs), digest, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts and digests of the whole documents table."""
    return piece_digests(read_table(spark, tables_dir, "documents"), default_model())
