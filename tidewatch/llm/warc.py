"""Zstandard web archives: one compressed frame for each record, and a shared dictionary up front.

An archive starts with a skippable frame that holds the dictionary; every
following frame holds one WARC record.  Tasks write and read archives record
by record, so an archive never has to fit in memory.  A payload that another
page has too is stored once; the other pages' records refer to it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.components import stored
from tidewatch.session import fresh_dir
from tidewatch.sources.tables import table_path

DICTIONARY_MAGIC = 0x184D2A5D
"""Little-endian number that opens the skippable frame with the dictionary."""
DICTIONARY_BYTES = 32 * 1024
SAMPLE_BYTES = 4 * 1024 * 1024
"""A dictionary is trained on at most this much of an archive's first records."""
ARCHIVE_BYTES = 256 * 1024 * 1024
"""A task starts a new archive when the present one has reached this size."""
MIN_SHARED_BYTES = 100
"""Payloads below this size are stored again rather than referred to."""
READ_BYTES = 1 << 20
VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
"""Pages carry no capture time, and records made twice should be the same."""

RECORD_SCHEMA = ("archive string, position long, page_id long, url string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary, problem string")


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; ``payload`` is None for a record that refers to another page's."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = [VERSION, f"WARC-Type: {'response' if payload is not None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
               f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if payload is None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    else:
        block += payload
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to one archive; the first ones wait until the dictionary is trained on them."""

    def __init__(self, out: BinaryIO) -> None:
        self.out, self.size, self.waiting, self.waiting_bytes, self.packer = out, 0, [], 0, None

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def _start(self) -> None:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting, k=256, d=8)
        except zstandard.ZstdError:  # too few or too uniform records
            trained = None
        if trained is not None:
            data = trained.as_bytes()
            self._write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
        self.packer = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        for record in self.waiting:
            self._write(self.packer.compress(record))
        self.waiting = []

    def add(self, record: bytes) -> None:
        if self.packer is not None:
            self._write(self.packer.compress(record))
            return
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= SAMPLE_BYTES:
            self._start()

    def close(self) -> None:
        if self.packer is None:
            self._start()
        self.out.close()


def _write_archives(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        names, counts, writer = [], [], None
        for batch in batches:
            for page_id, url, html, size, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if writer is None or writer.size >= ARCHIVE_BYTES:
                    if writer is not None:
                        writer.close()
                    system.create_dir(path, recursive=True)
                    names.append(f"{uuid.uuid4().hex}.warc.zst")
                    counts.append(0)
                    writer = ArchiveWriter(system.open_output_stream(f"{path}/{names[-1]}", compression=None))
                payload = html.encode("utf-8", "replace") if refers_to is None else None
                writer.add(record_bytes(page_id, url, payload, size, digest, refers_to))
                counts[-1] += 1
        if writer is not None:
            writer.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array([f"{folder}/{n}" for n in names], pa.string()),
                                          "records": pa.array(counts, pa.int64())})
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages (page_id, url, html)`` under ``folder``; returns ``(archive, records)``.

    Of pages with equal payloads of at least ``MIN_SHARED_BYTES`` the one
    with the smallest id is stored and the others refer to it.  A null html
    is an empty payload; other columns are ignored.  The returned table
    lists the archives of the tasks that finished; files that a lost task
    left behind are not in it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("size", F.octet_length("html").cast("long")).withColumn("digest", F.sha2("html", 256))
    owners = (pages.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("owner"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers_to = F.when(F.col("page_id") > F.col("owner"), F.col("owner"))
    rows = pages.join(owners, "digest", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("html")).alias("html"), "size", "digest", refers_to.alias("refers_to"))
    return stored(rows.mapInArrow(_write_archives(folder), "archive string, records long"), "archive-list")


def read_frames(source: BinaryIO) -> Iterator[bytes]:
    """The content of each frame of an archive, decompressed with the dictionary in its leading frame."""
    data = source.read(8)
    trained = None
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<II", data)[1]
        content = source.read(size)
        if len(content) < size:
            raise ValueError("the dictionary is cut off")
        if content[:4] == b"\x28\xb5\x2f\xfd":  # it may be compressed itself
            content = zstandard.ZstdDecompressor().decompress(content)
        trained, data = zstandard.ZstdCompressionDict(content), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=trained)
    while True:
        data = data or source.read(READ_BYTES)
        if not data:
            return
        frame, parts = unpacker.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = source.read(READ_BYTES)
            if not data:
                raise ValueError("the last record is cut off")
        yield b"".join(parts)


def _page_number(value: str | None) -> int | None:
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record; ``problem`` says what is wrong with its headers, lengths or digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    out = {"page_id": _page_number(headers.get("warc-record-id")), "url": headers.get("warc-target-uri"),
           "record_type": headers.get("warc-type"), "refers_to": _page_number(headers.get("warc-refers-to")),
           "payload_bytes": None, "payload_digest": (headers.get("warc-payload-digest") or "").removeprefix("sha256:") or None,
           "payload": None, "problem": None}
    length = headers.get("content-length", "")
    if not lines[0].startswith("WARC/"):
        return out | {"problem": "no WARC version line"}
    if any(k not in headers for k in ("warc-type", "warc-record-id", "warc-date")):
        return out | {"problem": "a required header is missing"}
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": "the length differs from Content-Length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    sizes = [line[15:].strip() for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
    if len(sizes) != 1 or not sizes[0].isdigit():
        return out | {"problem": "the payload's length is missing"}
    out["payload_bytes"] = int(sizes[0])
    if out["record_type"] == "response":
        out["payload"] = payload
        if len(payload) != out["payload_bytes"]:
            return out | {"problem": "the payload's length differs from its header"}
        if sha256(payload).hexdigest() != out["payload_digest"]:
            return out | {"problem": "the payload differs from its digest"}
    return out


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            system, path = fs.FileSystem.from_uri(archive)
            rows, held, position = [], 0, -1
            with system.open_input_stream(path, compression=None) as source:
                frames = read_frames(source)
                while True:
                    try:
                        data = next(frames, None)
                    except (ValueError, zstandard.ZstdError) as error:
                        rows.append({"archive": archive, "position": position + 1, "problem": str(error)})
                        data = None
                    if data is None:
                        break
                    position += 1
                    rows.append(parse_record(data) | {"archive": archive, "position": position})
                    held += len(data)
                    if held >= 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of ``archives (archive)``, as in ``RECORD_SCHEMA``.

    Records with wrong headers, lengths or digests are returned with their
    ``problem``.  After damage inside an archive's frames its remaining
    records cannot be told apart; one row reports that.
    """
    count = max(1, min(archives.count(), archives.sparkSession.sparkContext.defaultParallelism * 64))
    return archives.select("archive").repartition(count, "archive").mapInArrow(_read_archives, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table in the shared folder and list the records read back."""
    archives = write_archives(spark.read.parquet(table_path(sf_dir, "pages")), fresh_dir(spark, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
