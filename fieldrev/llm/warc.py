"""Web archives in Zstandard-compressed WARC files: one frame for each record, a shared dictionary in front."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrev.llm.common import read_documents
from fieldrev.session import scratch_dir

#: Magic numbers: the skippable frame that holds the dictionary, and the range of all skippable frames.
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"

_ID_PREFIX = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FEED = 1 << 16

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def train_dictionary(pages: DataFrame, html: str, max_pages: int = 400, max_chars: int = 20_000) -> bytes:
    """A compression dictionary from at most ``max_pages`` pages, of each at most ``max_chars`` characters."""
    rows = pages.where(F.length(html) > 0).select(F.substring(html, 1, max_chars).alias("start")).limit(max_pages).collect()
    samples = [row["start"].encode() for row in rows]
    size = min(65_536, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to train on: their text serves as it is
        return b"".join(samples)[:65_536]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def format_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record: headers with the block's length, the block, and the closing blank lines."""
    lines = [f"{name}: {' '.join(value.split())}" for name, value in [*headers, ("Content-Length", str(len(block)))]]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``original`` holds the same one."""
    digest = hashlib.sha1(payload).digest()
    record_id = f"<{_ID_PREFIX}{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>"
    headers = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", record_id), ("WARC-Date", date)]
    if url:
        headers.append(("WARC-Target-URI", url))
    headers += [
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if original is not None:
        headers += [("WARC-Profile", _REVISIT_PROFILE), ("WARC-Refers-To", f"<{_ID_PREFIX}{original}>")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return format_record(headers, http + (payload if original is None else b""))


class _Archives:
    """Writes records to numbered archives of a bounded size in one folder.

    Each archive gets its final name only when it is complete.  A repeated
    task writes the same names again, so a lost executor leaves no copies.
    """

    def __init__(self, folder: str, partition: int, dictionary: bytes, max_bytes: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.partition, self.dictionary, self.max_bytes = partition, dictionary, max_bytes
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        self.stream, self.number, self.written = None, 0, 0

    def add(self, record: bytes) -> None:
        if self.stream is None:
            self.temporary = f"{self.folder}/.writing-{self.partition:06d}-{uuid.uuid4().hex}"
            self.stream, self.written = self.files.open_output_stream(self.temporary), 0
            if _dictionary(self.dictionary):
                self.stream.write(struct.pack("<II", DICTIONARY_FRAME, len(self.dictionary)) + self.dictionary)
        frame = self.compressor.compress(record)
        self.stream.write(frame)
        self.written += len(frame)
        if self.written >= self.max_bytes:
            self.close()

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.files.move(self.temporary, f"{self.folder}/part-{self.partition:06d}-{self.number:05d}.warc.zst")
            self.stream, self.number = None, self.number + 1


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    min_revisit_bytes: int = 1000, max_archive_bytes: int = 16 << 20,
) -> int:
    """Write every page as a WARC record to archives in ``folder``; return the number of records.

    ``folder`` must be one that all executors share.  Of pages with equal
    payloads of at least ``min_revisit_bytes`` bytes, that with the largest
    id keeps the payload and the others refer to it.  A null page is an
    empty payload; pages without an id always keep their payload.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("html"),
    )
    digests = rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1("html").alias("digest"))
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    # Only small rows meet on the digest, which a third of all pages may share.
    revisits = digests.join(originals, "digest").where("page_id < original").select("page_id", "digest", "original").distinct()
    records = rows.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left")
    dictionary = train_dictionary(rows, "html")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, n = _Archives(folder, TaskContext.get().partitionId(), dictionary, max_archive_bytes), 0
        for batch in batches:
            for i, link, text, original in zip(*[batch.column(k) for k in range(4)]):
                archives.add(page_record(i.as_py(), link.as_py(), text.as_buffer().to_pybytes(), original.as_py(), date))
                n += 1
        archives.close()
        yield pa.RecordBatch.from_pydict({"n": [n]})

    written = records.select("page_id", "url", "html", "original").mapInArrow(write, "n long")
    return written.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def frames(archive: memoryview) -> Iterator[bytes]:
    """The decompressed frames of an archive; a dictionary in the leading skippable frame is used for all."""
    at, dictionary = 0, None
    while at < len(archive):
        magic = int.from_bytes(archive[at : at + 4], "little")
        if magic in SKIPPABLE:
            size = int.from_bytes(archive[at + 4 : at + 8], "little")
            content = bytes(archive[at + 8 : at + 8 + size])
            if len(content) != size:
                raise ValueError("the archive ends within a skippable frame")
            if at == 0 and magic == DICTIONARY_FRAME:
                if content.startswith(ZSTD_MAGIC):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = _dictionary(content)
            at += 8 + size
            continue
        reader, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not reader.eof:
            piece = archive[at : at + _FEED]
            if not piece:
                raise ValueError("the archive ends within a frame")
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ValueError(f"a header line has no colon in {lines!r}")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record, as in ``RECORD_SCHEMA``; an error if its headers, lengths or digest don't hold."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not blank or not version.startswith("WARC/1."):
        raise ValueError(f"no WARC record: {record[:40]!r}")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"the record lacks {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"{fields['warc-record-id']}: the block has {len(rest) - 4} bytes, not {length}")
    block, payload, payload_bytes = rest[:length], rest[:length], length
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        payload_bytes = int(_fields(http)[1].get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if digest else hashlib.sha1(payload).hexdigest()
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != payload_bytes or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload differs from its length or digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str, max_batch_bytes: int = 8 << 20) -> DataFrame:
    """All records of the ``.warc.zst`` archives in ``folder``, as in ``RECORD_SCHEMA``.

    A revisit record has a null payload; its length and digest are those of
    the payload it refers to.  A broken archive raises an error.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("content")
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for frame in frames(memoryview(content.as_buffer())):
                    rows.append(parse_record(frame))
                    size += len(frame)
                    if size >= max_batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.mapInArrow(read, RECORD_SCHEMA)


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back, and list what each record holds."""
    folder = f"{scratch_dir(spark, 'llm')}/warc-{uuid.uuid4().hex}"
    write_archives(read_documents(spark, data_dir, "pages"), folder)
    page = lambda c: F.regexp_extract(c, rf"^{_ID_PREFIX}(-?\d+)$", 1)
    return read_archives(spark, folder).select(
        F.nullif(page(F.col("record_id")), F.lit("")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.nullif(page(F.coalesce("refers_to", F.lit(""))), F.lit("")).cast("long").alias("refers_to"),
    )
