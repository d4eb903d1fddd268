"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends in
a seek table (a skippable frame that lists all frames' sizes), so a reader finds
any frame without reading the others, and an index maps every record to its frame
and to the offset inside it.  Pages with equal payloads are stored once; the
others become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.storage import scratch_folder, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
LEVEL = 3
FRAMES_PER_TASK = 16

SKIPPABLE_FRAME = 0x184D2A5E
SEEK_TABLE = 0x8F92EAB1
FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic number
ENTRY = struct.Struct("<II")  # compressed and raw size of a frame

RECORD_PREFIX = "urn:page:"
INDEX = "page_id bigint, bundle string, frame_start bigint, frame_bytes bigint, offset bigint, length bigint"
RECORD = "page_id bigint, record_type string, refers_to bigint, url string, payload_digest string, payload_bytes bigint, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None, digest: str) -> str:
    """A page's record is named by its id, if it has one, and by its payload, because ids can repeat."""
    return f"{RECORD_PREFIX}{'' if page_id is None else page_id}:{digest}"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    digest = payload_digest(payload)
    name = f"<{record_name(page_id, digest)}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()) if url and url.split() else name[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{record_name(refers_to, digest)}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = http if refers_to is not None else http + payload
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[tuple, int]:
    """The record that starts at a position, as a row of ``RECORD``, and where it ends."""
    head = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
    begin, end = head + 4, head + 4 + int(fields["Content-Length"])
    names = {name: fields[name][1 + len(RECORD_PREFIX):-1].split(":")[0] for name in ("WARC-Record-ID", "WARC-Refers-To") if name in fields}
    number = lambda name: int(names[name]) if names.get(name) else None
    digest, length, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]), None
    if fields["WARC-Type"] == "response":
        payload = data[data.index(b"\r\n\r\n", begin) + 4:end]
        if (payload_digest(payload), len(payload)) != (digest, length):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), fields["WARC-Target-URI"], digest, length, payload), end + 4


class BundleWriter:
    """Writes one bundle; ``places`` has a row of ``INDEX`` per record once its frame is written."""

    def __init__(self, files, path: str, uri: str):
        import zstandard

        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        self.out, self.uri = files.open_output_stream(path, compression=None), uri
        self.frames: list[tuple[int, int]] = []
        self.size, self.pending, self.raw, self.places = 0, [], 0, []

    def add(self, page_id: int, data: bytes) -> None:
        self.pending.append((page_id, data))
        self.raw += len(data)
        if self.raw >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if not self.pending:
            return
        frame, offset = self.compressor.compress(b"".join(x for _, x in self.pending)), 0
        for page_id, data in self.pending:
            self.places.append((page_id, self.uri, self.size, len(frame), offset, len(data)))
            offset += len(data)
        self.out.write(frame)
        self.frames.append((len(frame), self.raw))
        self.size, self.pending, self.raw = self.size + len(frame), [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(ENTRY.pack(*x) for x in self.frames) + FOOTER.pack(len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE_FRAME, len(table)) + table)
        self.out.close()


def file_system(uri: str) -> tuple:
    """The file system that a task opens a folder or file with, and the path there.

    Spark's names for object stores and mounted folders are translated.
    """
    from pyarrow.fs import FileSystem

    for theirs, ours in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "file:///dbfs/")):
        uri = ours + uri.removeprefix(theirs) if uri.startswith(theirs) else uri
    return FileSystem.from_uri(uri)


def frames(uri: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the bundle's seek table alone."""
    files, path = file_system(uri)
    with files.open_input_file(path) as bundle:
        size = bundle.size()
        count, _, magic = FOOTER.unpack(bundle.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEK_TABLE:
            raise ValueError(f"{uri} has no seek table")
        table, out, start = bundle.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size), [], 0
    for length, _ in ENTRY.iter_unpack(table):
        out.append((start, length))
        start += length
    return out


def read_frame(uri: str, start: int, length: int) -> bytes:
    """The raw records of one frame; the rest of the bundle isn't read."""
    import zstandard

    files, path = file_system(uri)
    with files.open_input_file(path) as bundle:
        return zstandard.ZstdDecompressor().decompress(bundle.read_at(length, start))


def with_first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the smallest id with an equal payload, if that is another page.

    Payloads under ``min_bytes`` refer to nothing.  Only digests are grouped.  Rows that
    repeat id and payload are first copies both, and rows with one id and different
    payloads are pages of their own.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = F.unhex(F.sha2(payload, 256))
    keys = stored(pages.where(F.octet_length(payload) >= min_bytes).select("page_id", digest.alias("digest")), "digests")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1 and refers_to is not null")
    copies = keys.join(first, "digest").where("not page_id <=> refers_to").select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct()
    own = pages.select("page_id", "url", "html", digest.alias("_own"))
    return own.join(copies, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_digest")), "left").select("page_id", "url", "html", "refers_to")


def write_bundles(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per page into bundles under ``folder`` and returns the index of all records.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null html is an empty payload, a
    null url becomes the record's name, and a row without an id is named by its payload.  Each task
    writes files of its own; those of a failed attempt are removed and never indexed.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        writer, path = None, ""
        try:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    if writer is None:
                        name = f"{uuid.uuid4().hex}.warc.zst"
                        path = f"{root}/{name}"
                        writer = BundleWriter(files, path, f"{folder}/{name}")
                    number = page_id.as_py()
                    writer.add(number, record(number, url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date))
                    if writer.size >= BUNDLE_BYTES:
                        writer.close()
                        yield _rows(writer.places, INDEX)
                        writer = None
            if writer is not None:
                writer.close()
                yield _rows(writer.places, INDEX)
                writer = None
        finally:
            if writer is not None:  # this attempt failed before the bundle was whole
                writer.out.close()
                files.delete_file(path)

    return stored(with_first_copies(pages, min_bytes).mapInArrow(written, INDEX), "index")


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(x.split() for x in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[t]) for x, t in zip(columns, types, strict=True)], names=list(names))


def read_bundles(bundles: DataFrame) -> DataFrame:
    """All records of the bundles that the column ``bundle`` names, found by their seek tables.

    Revisit records have no payload of their own; digest and size are those of the page.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rows([(uri, *x) for uri in batch.column(0).to_pylist() for x in frames(uri)], "bundle string, start bigint, length bigint")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                data, at, rows = read_frame(*place), 0, []
                while at < len(data):
                    row, at = parse_record(data, at)
                    rows.append(row)
                yield _rows(rows, RECORD)

    places = stored(bundles.select("bundle").distinct().mapInArrow(listed, "bundle string, start bigint, length bigint"), "frames")
    return places.repartition(places.count() // FRAMES_PER_TASK + 1, "bundle", "start").mapInArrow(parsed, RECORD)


def archived(spark: SparkSession, pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes pages into bundles, by default in the session's shared folder, and reads all records back."""
    return read_bundles(write_bundles(pages, folder or scratch_folder(spark, "bundles")))
