"""Web archives (WARC 1.1) written and read as a stream of chunks.

Writing puts each payload out as one record, or, when it is oversized, as a record and its
continuation segments, so that no record is longer than a chunk. Reading runs through an archive line by line
and gives rows of record identifier and chunk number. Each row carries the length
and digest of the payload up to there, so no payload is ever held whole.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
CHUNKS = "record_id string, record_type string, refers_to string, chunk int, last boolean, payload_bytes long, payload_digest string"


def sha1_base32(digest: hashlib._Hash) -> str:
    return base64.b32encode(digest.digest()).decode()


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, chunk_bytes: int = CHUNK) -> None:
    """Write ``pages`` (``page_id`` long, ``url``, ``html``) as gzipped WARC files into the new ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest page_id is a response; the
    others are revisits that refer to it and hold no payload. Null html is an empty payload, a null url is
    left out. ``date`` is the WARC-Date of all records. The payload is the UTF-8 text; other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    copies = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    # Only payloads that occur again are looked up; the pages themselves then rarely have to move.
    marked = rows.join(copies.where("n > 1").drop("n"), "digest", "left")
    refers_to = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    records = marked.select("page_id", "url", F.col("html").cast("binary").alias("html"), refers_to.alias("refers_to"))
    lines = records.mapInArrow(_record_writer(date, chunk_bytes), "value string")
    # Every line ends its record, so the line break is part of the format.
    lines.write.option("lineSep", "\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def _record_writer(date: str, chunk_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for page, url, html, refers_to in zip(*batch.columns):
                for record in records(page.as_py(), url.as_py(), html.as_py(), refers_to.as_py(), date, chunk_bytes):
                    out.append(record)
                    size += len(record)
                    if size > 8 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])
                        out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])

    return write


def records(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str, chunk_bytes: int) -> Iterator[bytes]:
    """The record of one page and its continuation segments, without their last line break."""
    name = f"<urn:page:{page}>"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name, "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    fields["WARC-Payload-Digest"] = f"sha1:{sha1_base32(hashlib.sha1(payload))}"
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    at, segment = 0, 1
    while True:
        end = min(at + chunk_bytes, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:  # never inside a character
            end += 1
        block = head + payload[at:end]
        if segment > 1 or end < len(payload):
            fields["WARC-Segment-Number"] = str(segment)
        if segment > 1 and end == len(payload):
            fields["WARC-Segment-Total-Length"] = str(total + len(block))
        fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
        yield b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r"
        if end == len(payload):
            return
        total = len(block) + (total if segment > 1 else 0)
        at, segment, head = end, segment + 1, b""
        fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page}:{segment}>", "WARC-Date": date, "WARC-Segment-Origin-ID": name}


def read_archives(spark: SparkSession, folder: str, with_data: bool = False, chunk_bytes: int = CHUNK) -> DataFrame:
    """The payloads in a folder of gzipped WARC files, as rows of (``record_id``, ``chunk``).

    Each row gives the payload's bytes and SHA-1 digest up to the end of its chunk; the row with ``last``
    has those of the whole payload. ``with_data`` adds the chunk itself as ``data``. Segments are joined to
    the record they continue, which they must follow in the same file. A revisit has one row with the length
    and digest of the payload that it refers to. A payload that doesn't match its digest, or a file that
    breaks off, raises an error. A gzipped file is read by one task, in order.
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    rows = lines.select(F.col("value").cast("binary").alias("value"), F.xxhash64("_metadata.file_path").alias("file"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, now = ArchiveReader(with_data, chunk_bytes), None
        for batch in batches:
            for file, line in zip(batch.column("file").to_pylist(), batch.column("value").to_pylist()):
                if file != now:
                    reader.finish()
                    now = file
                reader.feed(line)
            yield from reader.rows()
        reader.finish()
        yield from reader.rows()

    return rows.mapInArrow(read, CHUNKS + ", data binary" * with_data)


class ArchiveReader:
    """Reads one archive after another from its lines, given without their line breaks."""

    def __init__(self, with_data: bool, chunk_bytes: int) -> None:
        self.with_data, self.chunk_bytes = with_data, chunk_bytes
        self.out: list[tuple] = []
        self.fields: dict[str, str] | None = None  # of the record whose header is being read
        self.left = 0  # bytes of the block still to come
        self.http = False  # inside the HTTP header of the block
        self.record: dict | None = None  # the payload being read, over all of its segments

    def feed(self, line: bytes) -> None:
        if self.left:
            self._block(line + b"\n")
        elif self.fields is None:
            if line.startswith(b"WARC/"):
                self.fields = {}
            elif line.strip():
                raise ValueError("not the start of a WARC record")
        elif line != b"\r":
            key, _, value = line.decode().partition(":")
            self.fields[key.lower()] = value.strip()
        else:
            self._begin(self.fields)
            self.fields = None

    def _begin(self, fields: dict[str, str]) -> None:
        self.left = int(fields["content-length"])
        if fields["warc-type"] == "continuation":
            if not self.record or self.record["id"] != fields["warc-segment-origin-id"]:
                raise ValueError("a segment doesn't follow the record that it continues")
            return
        self.finish(self.left)
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        self.record = {"id": fields["warc-record-id"], "type": fields["warc-type"], "refers_to": fields.get("warc-refers-to"), "digest": digest}
        self.sha1, self.size, self.chunk, self.data, self.held = hashlib.sha1(), 0, 0, [], 0
        self.http = fields.get("content-type", "").startswith("application/http")

    def _block(self, line: bytes) -> None:
        part = line[: self.left]
        self.left -= len(part)
        if self.http:
            if part.lower().startswith(b"content-length:"):
                self.record["bytes"] = int(part.split(b":")[1])
            self.http = part != b"\r\n"
            return
        self.sha1.update(part)
        self.size += len(part)
        self.held += len(part)
        if self.with_data:
            self.data.append(part)
        if self.held >= self.chunk_bytes:
            self._put(False)

    def _put(self, last: bool) -> None:
        r, revisit = self.record, self.record["type"] == "revisit"
        digest = r["digest"] if revisit else sha1_base32(self.sha1)
        if last and r["digest"] and digest != r["digest"]:
            raise ValueError(f"the payload of {r['id']} doesn't match its digest")
        row = (r["id"], r["type"], r["refers_to"], self.chunk, last, r.get("bytes") if revisit else self.size, digest)
        self.out.append((*row, b"".join(self.data)) if self.with_data else row)
        self.chunk, self.data, self.held = self.chunk + 1, [], 0

    def finish(self, next_block: int = 0) -> None:
        """End the payload being read, if any."""
        if self.left != next_block:
            raise ValueError("the archive breaks off inside a record")
        if self.record:
            self._put(True)
        self.record = None

    def rows(self) -> Iterator[pa.RecordBatch]:
        """What has been read since the last call."""
        if self.out:
            kinds = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
            names = [c.split()[0] for c in CHUNKS.split(", ")] + ["data"]
            columns = list(zip(*self.out))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(columns)])
            self.out = []
