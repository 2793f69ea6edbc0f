"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file made of independent Zstandard frames, each holding some
records, and a seek table in a last, skippable frame that other readers pass
over.  An index maps a record to its frame and its place in it, so one record
costs one read of one frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stresspanel.llm.spans import text_slices

FRAME_BYTES = 1 << 20
TASK_BYTES = 1 << 27  # records that one task reads back
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "key {kind}, file string, frame long, frame_bytes long, start long, length long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record or, with ``refers_to``, a revisit record without its payload."""
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "urn:unknown")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:record:{key}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    block = HTTP + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The skippable frame that lists the compressed and plain size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(entries)) + entries


def read_seek_table(data: bytes) -> list[tuple[int, int]]:
    """Sizes of the frames, from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    return [struct.unpack_from("<II", data, len(data) - 9 - 8 * (count - k)) for k in range(count)]


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                  id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write a record for every page into bundles under ``folder`` and return their index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is a response, the others revisit it; smaller payloads are all
    responses.  A null payload counts as empty, a null URL as unknown.  Ids are
    whole numbers and not null; rows that repeat an id get a record each, and
    each but the first revisits its own id.

    ``folder`` is new and on storage that all workers share.  A task writes
    one bundle under a name of its own, so a task that runs again leaves no
    mixture.  Only repeated digests are joined to the pages: their table is
    broadcast if it is small, and Spark splits a digest that is too frequent if not.
    """
    spark = pages.sparkSession
    source = pages.select(F.col(id_column).alias("key"), F.col(url_column).alias("url"), F.coalesce(F.col(payload_column), F.lit("")).alias("payload"))
    digest = F.when(F.octet_length("payload") >= least_bytes, F.unhex(F.sha1(F.col("payload").cast("binary"))))
    repeated = source.select("key", digest.alias("digest")).where("digest IS NOT NULL").groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    repeated.select("digest", "first").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    rows = source.withColumn("digest", digest).join(repeated, "digest", "left").select("key", "url", "payload", F.when(F.col("first") != F.col("key"), F.col("first")).alias("refers_to"))
    kind = source.schema["key"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/records-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        compressor, out, at, frames, held, size = zstandard.ZstdCompressor(level=6), None, 0, [], [], 0
        filesystem, path = open_folder(name)

        def flush() -> pa.RecordBatch:
            nonlocal at, held, size, out
            out = out or filesystem.open_output_stream(path, compression=None)
            data = compressor.compress(b"".join(x for _, x in held))
            out.write(data)
            start, found = 0, []
            for key, x in held:
                found.append((key, name, at, len(data), start, len(x)))
                start += len(x)
            frames.append((len(data), start))
            at += len(data)
            held, size = [], 0
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["key", "file", "frame", "frame_bytes", "start", "length"])

        for batch in batches:
            for start, stop in text_slices(batch.column(2)):
                for key, url, payload, refers_to in zip(*(batch.column(k).slice(start, stop - start).to_pylist() for k in range(4)), strict=True):
                    own = record(key, url, payload.encode(), refers_to, date)
                    held.append((key, own))
                    size += len(own)
                    if size >= FRAME_BYTES:
                        yield flush()
        if held:
            yield flush()
        if out:
            out.write(seek_table(frames))
            out.close()

    rows.mapInArrow(write, INDEX.format(kind=kind)).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return FileSystem.from_uri(path if "://" in path else "file:///" + path.removeprefix("file:").lstrip("/"))


def read_archive(index: DataFrame) -> DataFrame:
    """The records that an index lists, each frame read once.

    Columns: ``key``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (empty for revisits).  Fails if a response's
    payload doesn't match its digest.
    """
    kind = index.schema["key"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, current, data = None, None, b""
        for batch in batches:
            rows, size = [], 0
            for key, file, frame, frame_bytes, start, length in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if current != (file, frame):
                    if current is None or current[0] != file:
                        filesystem, path = open_folder(file)
                        opened = filesystem.open_input_file(path)
                    data = zstandard.ZstdDecompressor().decompress(opened.read_at(frame_bytes, frame))
                    current = (file, frame)
                fields, payload = parse_record(data[start:start + length])
                digest, source = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
                if source is None and payload_digest(payload) != digest:
                    raise ValueError(f"record {key} of {file} is damaged")
                rows.append((key, fields["WARC-Target-URI"], int(fields["X-Payload-Length"]), digest, fields["WARC-Type"],
                             source and int(source.removeprefix("<urn:record:").removesuffix(">")), payload.decode()))
                size += length
                if size >= 8 * FRAME_BYTES:
                    yield table(rows, batch)
                    rows, size = [], 0
            if rows:
                yield table(rows, batch)

    def table(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        own = batch.schema.field(0).type
        kinds = [own, pa.string(), pa.int64(), pa.string(), pa.string(), own, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["key", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    # The index is small, the records aren't: Spark would merge the parts of the index into one task.
    size = index.agg(F.sum("length")).first()[0] or 0
    parts = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES + 1)
    return index.repartition(parts, "file", "frame").sortWithinPartitions("file", "frame", "start").mapInArrow(
        read, f"key {kind}, url string, payload_bytes long, payload_digest string, record_type string, refers_to {kind}, payload string")


def frames_of(path: str) -> list[tuple[int, int]]:
    """Sizes of a bundle's frames by its own seek table."""
    filesystem, name = open_folder(path)
    with filesystem.open_input_file(name) as file:
        size = file.size()
        tail = file.read_at(min(size, 9), max(0, size - 9))
        count = struct.unpack("<IBI", tail)[0]
        return read_seek_table(file.read_at(8 * count + 9, size - 8 * count - 9))
