"""WARC archives compressed record by record with a dictionary of their own.

Each writing task makes one ``.warc.zst`` file. It trains a Zstandard dictionary
on its first records, stores it in a skippable frame at the start of the file,
and then compresses every record as a frame of its own, so a reader can start
at any record. Files are written under a name unique to the attempt, and only
those that finished tasks report are read, so a lost or repeated task does no harm.
"""

from __future__ import annotations

import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.tables import read_table, saved
from fundlens.runtime import cut_lineage, new_work_dir

#: Magic number of the skippable frame that holds a WARC file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
MIN_SAMPLES = 8
LEVEL = 3
#: Smaller payloads are always stored whole.
MIN_REVISIT_BYTES = 100


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(
    kind: str, page_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes, written_at: str
) -> bytes:
    """One WARC record; a URL's line breaks are escaped, as header lines can't hold them."""
    clean = (url or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {written_at}",
        f"WARC-Target-URI: {clean}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
    ]
    if kind == "revisit":
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    lines.append(f"Content-Length: {len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> None:
    """Compress records one by one; too few records to train on get no dictionary."""
    first, size = [], 0
    for item in records:
        first.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    options = {}
    if len(first) >= MIN_SAMPLES:
        try:
            trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), first, k=256, d=8)
        except zstandard.ZstdError:  # records that share nothing, or hold next to nothing
            trained = None
        if trained is not None:
            content = trained.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            options = {"dict_data": trained}
    compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True, **options)
    for item in first:
        out.write(compressor.compress(item))
    for item in records:
        out.write(compressor.compress(item))


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """Records of an archive, in order."""
    head = source.read(8)
    options = {}
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        content = source.read(struct.unpack("<I", head[4:])[0])
        options, head = {"dict_data": zstandard.ZstdCompressionDict(content)}, b""
    decompressor = zstandard.ZstdDecompressor(**options)
    pending = head
    while True:
        frame = decompressor.decompressobj()
        parts = []
        while not frame.eof:
            pending = pending or source.read(1 << 18)
            if not pending:
                if parts:
                    raise EOFError("the archive ends within a record")
                return
            parts.append(frame.decompress(pending))
            pending = frame.unused_data
        yield b"".join(parts)


def with_roles(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, refers_to`` per page, ready to be archived.

    Of pages with equal payloads of at least MIN_REVISIT_BYTES, the smallest id
    keeps its payload and the others refer to it, also where several rows share an
    id. Pages without an id are kept whole.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    payload = F.col("html").cast("binary")
    rows = rows.withColumn("digest", F.sha2(payload, 256))
    digests = rows.select("page_id", "digest", F.octet_length(payload).alias("size"))
    digests = cut_lineage(digests.where(F.col("page_id").isNotNull() & (F.col("size") >= MIN_REVISIT_BYTES)))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    # Saved, so that Spark can split the join of a payload that very many pages share.
    revisits = (
        digests.join(saved(first.where("n > 1"), "repeated_payloads"), "digest")
        .where("page_id > refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct()
    )
    return rows.join(revisits, ["page_id", "digest"], "left")


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every page under ``folder``; return one row per finished file.

    Pages don't say when they were fetched, so records carry the time of writing.
    """
    schema = "path string, records long"
    written_at = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        count = 0

        def records():
            nonlocal count
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                    page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                    payload = html.encode()
                    revisit = refers_to is not None
                    kind = "revisit" if revisit else "response"
                    count += 1
                    yield record(kind, page_id, url, digest, refers_to, b"" if revisit else payload, written_at)

        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        path = f"{root}/pages-{uuid.uuid4().hex}.warc.zst"
        with system.open_output_stream(path) as out:
            write_archive(out, records())
        yield pa.record_batch({"path": [path], "records": pa.array([count], pa.int64())})

    return cut_lineage(with_roles(pages).mapInArrow(write, schema))


def read_pages(files: DataFrame, folder: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload_digest, payload_bytes`` of each
    record; size and digest of revisits, which hold no payload, are null and as noted."""
    schema = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long"

    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def rows(path: str):
        system, _ = open_folder(folder)
        with system.open_input_stream(path) as source:
            for data in read_archive(source):
                headers, payload = parse_record(data)
                revisit = headers["WARC-Type"] == "revisit"
                noted = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                yield {
                    "page_id": number(headers["WARC-Record-ID"]),
                    "record_type": headers["WARC-Type"],
                    "refers_to": number(headers.get("WARC-Refers-To")),
                    "payload_digest": noted if revisit else hashlib.sha256(payload).hexdigest(),
                    "payload_bytes": None if revisit else len(payload),
                }

    def read(batches):
        names = [f.split()[0] for f in schema.split(", ")]
        types = [pa.string() if "string" in f else pa.int64() for f in schema.split(", ")]
        for batch in batches:
            for path in batch.column("path"):
                found = list(rows(path.as_py()))
                yield pa.record_batch([pa.array([r[n] for r in found], t) for n, t in zip(names, types)], names)

    return files.mapInArrow(read, schema)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages, read the archives back, and give revisits the size of
    the payload that they refer to.

    One row per row of ``pages``. A missing page is an empty one; repeated rows
    are archived again, as revisits if they are long enough.
    """
    read = cut_lineage(read_pages(write_pages(pages, folder), folder))
    originals = (
        read.where("record_type = 'response'")
        .join(read.where("record_type = 'revisit'").select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
        .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
        .agg(F.max("payload_bytes").alias("original_bytes"))
    )
    return read.join(saved(originals, "originals"), ["refers_to", "payload_digest"], "left").select(
        "page_id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole pages table in the shared folder and read it back."""
    return archived_pages(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))
