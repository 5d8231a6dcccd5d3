"""Web archives compressed with Zstandard (.warc.zst): writing and reading.

An archive begins with a skippable frame that holds a compression dictionary; then each record has a
frame of its own, so a reader can start at any record. Pages with equal content are stored once: the
later ones are revisit records, which keep the headers of the response and name its record.
"""

from __future__ import annotations

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from uuid import UUID

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Skippable frames begin with one of 16 numbers; the last but two marks a dictionary.
SKIPPABLE, DICTIONARY = 0x184D2A50, 0x184D2A5D
#: An empty skippable frame. Spark's text writer puts it after every archive, where readers skip it.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
ARCHIVE_BYTES = 32_000_000
DICTIONARY_BYTES = 16_384
#: The dictionary is trained on so many of an archive's own records.
TRAINING_RECORDS = 400
LEAST_REVISITED = 100
#: So many records of an archive are held at once while it is read.
BATCH_RECORDS = 500
_WINDOW = 65_536
_END = b"\r\n\r\n"
_FRAME = struct.Struct("<II")


class Record(NamedTuple):
    """One archived page. A revisit has the length and digest of the payload, not the payload."""

    page_id: int | None
    record_type: str
    url: str | None
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None


def _urn(page_id: int | None) -> str:
    return f"<urn:uuid:{UUID(int=0 if page_id is None else (1 << 64) + page_id + (1 << 63))}>"


def _page_id(urn: str) -> int | None:
    """The page_id in a record's name; names that other writers gave hold none."""
    try:
        number = UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    except ValueError:
        return None
    return number - (1 << 64) - (1 << 63) if number >> 64 == 1 else None


def to_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The uncompressed record of a page; with `refers_to` it is a revisit of that page's response."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields["WARC-Refers-To"] = _urn(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + _END


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def _is_digest(payload: bytes, digest: str) -> bool:
    """Whether a digest such as sha256:<hexadecimal> or sha1:<base 32> is the payload's; others can't be told."""
    kind, _, value = digest.partition(":")
    if kind.lower() not in ("sha1", "sha256"):
        return True
    found = hashlib.new(kind.lower(), payload).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == b32encode(found).decode().rstrip("=")


def parse_record(data: bytes) -> Record | None:
    """Reads an uncompressed record; ValueError if its headers, lengths or digest don't fit.

    Records that hold no page (of the crawl itself, requests, metadata) give None. Lengths and digests that
    other writers leave out are taken from the payload.
    """
    head, found, rest = data.partition(_END)
    version, fields = _fields(head)
    if not found or not version.startswith("WARC/1."):
        raise ValueError("not a WARC record")
    if len(rest) != int(fields["content-length"]) + len(_END) or not rest.endswith(_END):
        raise ValueError("the record's length does not fit its header")
    kind = fields["warc-type"]
    if kind not in ("response", "revisit") or not fields.get("content-type", "").startswith("application/http"):
        return None
    http, found, payload = rest[: -len(_END)].partition(_END)
    status, page = _fields(http)
    if kind == "response" and not (found and status.startswith("HTTP/")):
        raise ValueError("the record holds no HTTP response")
    size, digest = page.get("content-length"), fields.get("warc-payload-digest", "")
    size, refers_to = None if size is None else int(size), None
    if kind == "response":
        if size not in (None, len(payload)) or not _is_digest(payload, digest):
            raise ValueError("the payload does not fit its length or digest")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    elif payload:
        raise ValueError("a revisit holds a payload")
    else:
        payload, refers_to = None, _page_id(fields.get("warc-refers-to", ""))
    digest = digest.removeprefix("sha256:") or None
    return Record(_page_id(fields["warc-record-id"]), kind, fields.get("warc-target-uri"), payload, size, digest, refers_to)


def to_archive(records: list[bytes]) -> bytes:
    """Compresses records into one archive; without enough of them for a dictionary, it has none."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[:TRAINING_RECORDS])
    except zstandard.ZstdError:
        compress, out = zstandard.ZstdCompressor(write_checksum=True).compress, []
    else:
        compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
        content = dictionary.as_bytes()
        out = [_FRAME.pack(DICTIONARY, len(content)), content]
    return b"".join(out + [compress(r) for r in records])


def read_archive(data: memoryview) -> Iterator[Record]:
    """The records of an archive, one decoded frame after the other."""
    decoder, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic, size = _FRAME.unpack_from(data, at)
        if magic & ~0xF == SKIPPABLE:
            content = data[at + _FRAME.size : at + _FRAME.size + size]
            if at == 0 and magic == DICTIONARY:
                content = bytes(content)
                if content.startswith(zstandard.FRAME_HEADER):  # the dictionary itself may be compressed
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += _FRAME.size + size
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            part = data[at : at + _WINDOW]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        record = parse_record(b"".join(parts))
        if record:
            yield record


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes a record for each row of page_id, url and html; a null html is an empty payload.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest page_id is the
    response and the others revisit it. Rows without a page_id are always responses.
    """

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records.append(to_record(page_id, url, html.encode(), refers_to))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": [to_archive(records)]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"content": [to_archive(records)]})

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    long = rows.filter((F.octet_length("html") >= LEAST_REVISITED) & F.col("page_id").isNotNull())
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    refers_to = F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to")
    linked = rows.join(first, "digest", "left").select("page_id", "url", "html", refers_to)
    data = linked.mapInArrow(archives, "content binary").select(F.col("content").cast("string"))
    data.write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 1).text(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """A row for each record of the archives in a folder, with the fields of `Record`.

    Every payload is read and checked; without `payload` it is left out of the result.
    """
    schema = "page_id long, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    kept = [c for c in schema.split(", ") if payload or not c.startswith("payload binary")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        fields = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in kept])
        for batch in batches:
            for content in batch.column(0):
                found = read_archive(memoryview(content.as_buffer()))
                while rows := [{n: getattr(r, n) for n in fields.names} for r in islice(found, BATCH_RECORDS)]:
                    yield pa.RecordBatch.from_pylist(rows, fields)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, ", ".join(kept))
