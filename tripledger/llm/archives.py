"""Web archives: writing records, and turning whole-file gzip streams into record-wise members.

An archive compressed as one gzip stream must be read from its start to reach any record. The normaliser
inflates that stream once, writes every record as a gzip member of its own and leaves a sidecar file with
each record's place, so that later reads fetch single records. Files are read and written in pieces;
only the header block of a record is held whole.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import written
from tripledger.session import scratch_folder

ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
INDEX_SCHEMA = ("archive string, offset long, length long, record_id string, record_type string, target_uri string, "
                "payload_digest string, refers_to string")
_HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
            "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(value: str | None) -> str:
    """Header values hold no line breaks; those in a value become spaces."""
    return " ".join((value or "").split())


def record_bytes(record_id: str, target_uri: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """A response record, or a revisit record without the payload when it refers to an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             "WARC-Date: 2026-01-01T00:00:00Z", f"WARC-Target-URI: {_one_line(target_uri)}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write records (record_id, target_uri, payload, refers_to) as archives of one gzip stream each.

    Returns archive (the file's path) and records, one row per file. Each attempt of a task writes
    files of its own name, so a repeated task leaves an unlisted file but never a half-written listed one.
    Evaluate the result once, by writing it: evaluating it again writes the archives again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = packer = name = None
        size = count = 0

        def finish() -> pa.RecordBatch:
            out.write(packer.flush())
            out.close()
            return pa.record_batch({"archive": [name], "records": pa.array([count], pa.int64())})

        for batch in batches:
            columns = [batch.column(c) for c in ("record_id", "target_uri", "payload", "refers_to")]
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name.rpartition('/')[2]}", compression=None)
                    packer, size, count = zlib.compressobj(6, wbits=31), 0, 0
                row = [c[i].as_py() for c in columns]
                raw = record_bytes(row[0], row[1], row[2] or b"", row[3])
                out.write(packer.compress(raw))
                size, count = size + len(raw), count + 1
                if size >= archive_bytes:
                    yield finish()
                    out = None
        if out is not None:
            yield finish()

    return records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(write, "archive string, records long")


class _Inflated:
    """Reads a gzip file of one or more members as one stream of bytes."""

    def __init__(self, source):
        self.source, self.engine = source, zlib.decompressobj(31)
        # Bytes that are inflated but not taken yet start at ``at``, so that taking some copies no others.
        self.held, self.at = b"", 0

    def _more(self) -> bool:
        while True:
            raw = self.engine.unconsumed_tail or self.engine.unused_data or self.source.read(CHUNK)
            if self.engine.eof:
                if not raw:
                    return False
                self.engine = zlib.decompressobj(31)
            elif not raw:
                raise ValueError("the archive ends inside a gzip stream")
            got = self.engine.decompress(raw, CHUNK)
            if got:
                self.held, self.at = self.held[self.at:] + got, 0
                return True

    def _take(self, end: int) -> bytes:
        got = self.held[self.at:end]
        self.at += len(got)
        return got

    def until(self, mark: bytes) -> bytes:
        """Bytes up to and including ``mark``, or what is left at the end."""
        searched = 0
        while (found := self.held.find(mark, self.at + searched)) < 0:
            searched = max(len(self.held) - self.at - len(mark) + 1, 0)
            if not self._more():
                return self._take(len(self.held))
        return self._take(found + len(mark))

    def exactly(self, size: int) -> Iterator[bytes]:
        while size:
            if self.at == len(self.held) and not self._more():
                raise ValueError("the archive ends inside a record")
            got = self._take(self.at + size)
            size -= len(got)
            yield got


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _members(source, out) -> Iterator[dict[str, object]]:
    """Copy each record of ``source`` to ``out`` as a member and say where it lies."""
    stream, offset = _Inflated(source), 0
    while head := stream.until(b"\r\n\r\n"):
        if not head.strip():
            continue
        if not head.lstrip().startswith(b"WARC/"):
            raise ValueError("not a web archive record")
        headers = _headers(head.lstrip())
        packer = zlib.compressobj(6, wbits=31)
        length = out.write(packer.compress(head.lstrip())) or 0
        for part in stream.exactly(int(headers["content-length"])):
            length += out.write(packer.compress(part)) or 0
        length += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield {"offset": offset, "length": length} | {
            name: headers.get(header.lower(), "").strip("<>").removeprefix("sha1:") or None
            for name, header in _HEADERS.items()}
        offset += length


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and return the index of all records.

    ``archives`` has a column ``archive`` with paths; each file is read once, by one task. Beside each new
    file lies ``<name>.index.jsonl`` with the same rows. Archives may hold one gzip stream or several.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                name = f"{uuid.uuid4().hex}.warc.gz"
                with store.open_input_stream(path, compression=None) as source, \
                        target.open_output_stream(f"{root}/{name}", compression=None) as out, \
                        target.open_output_stream(f"{root}/{name}.index.jsonl") as index:
                    rows = []
                    for row in _members(source, out):
                        rows.append({"archive": f"{folder}/{name}"} | row)
                        index.write(json.dumps(row).encode() + b"\n")
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=arrow_index)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_index)

    arrow_index = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string())
                             for c in INDEX_SCHEMA.split(", ")])
    return archives.select("archive").mapInArrow(rewrite, INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """The records an index points at, each fetched by its offset.

    Returns record_id, record_type, refers_to, payload_digest, payload (NULL for revisits) and payload_bytes
    (of the full payload, for revisits too). A response whose payload differs from its digest raises.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["archive"] != opened:
                    store, path = fs.FileSystem.from_uri(row["archive"])
                    opened, file = row["archive"], store.open_input_file(path)
                file.seek(row["offset"])
                raw = zlib.decompress(file.read(row["length"]), wbits=31)
                _, _, block = raw.partition(b"\r\n\r\n")
                http, _, rest = block.partition(b"\r\n\r\n")
                size = int(_headers(http)["content-length"])
                payload = None if row["record_type"] == "revisit" else rest[:size]
                if payload is not None and payload_digest(payload) != row["payload_digest"]:
                    raise ValueError(f"{row['record_id']}: the payload differs from its digest")
                rows.append({c: row[c] for c in ("record_id", "record_type", "refers_to", "payload_digest")}
                            | {"payload": payload, "payload_bytes": size})
                held += len(payload or b"")
                if held > 8 * CHUNK:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_rows)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_rows)

    arrow_rows = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("payload_digest", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())])
    return index.mapInArrow(read, "record_id string, record_type string, refers_to string, payload_digest string, "
                                  "payload binary, payload_bytes long")


def page_records(pages: DataFrame) -> DataFrame:
    """Records of pages (page_id, url, html): of equal payloads the largest page_id holds it, others refer to it.

    A NULL html is an empty payload. Rows that repeat the largest page_id all hold the payload. The payload's
    group may hold any share of the pages: only its key and largest id are gathered. They are written before
    the join, since Spark splits a large group only if neither side comes straight from an aggregation.
    """
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    held = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    held = held.withColumn("digest", F.sha1("payload"))
    holders = written(held.groupBy("digest").agg(F.max("page_id").alias("holder")), "holders")
    return held.join(holders, "digest").select(
        name("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("holder")), name("holder")).alias("refers_to"))


def archive_folder(pages: DataFrame, purpose: str) -> str:
    """A new folder for archives, below the folder that all executors share."""
    return scratch_folder(pages.sparkSession, purpose)
