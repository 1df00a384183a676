"""Web archives: writing WARC records and reading them back, damaged files included.

Every record is a gzip member of its own, so one damaged record does not spoil
those after it. Spark writes and reads the files, so they may lie in any store
that it reaches.

The reader checks each record (version line, headers, length, digests). After a
failed check it looks for the next place where a record can begin, a gzip
member or a plain version line, and goes on from there. The bytes in between
are reported as a gap. Of a gzip member that breaks off, the records before the
damage are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.batches import add_columns
from batchlens.session import fresh_dir

SMALLEST_REVISIT = 100  # bytes; a shorter payload is cheaper to store again than to refer to
RECORDS_PER_FILE = 5_000
GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
BLANK = re.compile(rb"\s*")
# A version line, header lines (continued ones begin with a blank) and an empty line. It ends at the first line of
# another kind, so that a damaged file is not searched to its end again and again.
HEADER = re.compile(rb"WARC/1\.[0-9]+\r\n((?:[^\r\n:]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)*+)\r\n")
DIGESTS = ("md5", "sha1", "sha256", "sha512")
STEP_BYTES = 65_536  # compressed bytes unpacked at a time
BATCH_BYTES = 32 * 1024 * 1024  # payloads handed to Spark at a time
RECORD_START = re.compile(re.escape(GZIP) + b"|" + re.escape(VERSION))


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


NO_RECORD = _member(b"")  # stands between records, since Spark's text writer needs a separator


def record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, captured_at: str) -> bytes:
    """One WARC record. A revisit has the HTTP headers only, which tell the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": None if key is None else f"<urn:page:{key}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m.group()):02X}", url),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page below ``path``, a payload that occurs before as a revisit.

    Of pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes, those
    with the smallest key hold the payload; the others refer to it. A null html
    is an empty payload. Pages without a key always hold their payload.
    """
    page = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    page = page.withColumn("digest", F.sha2("html", 256))
    # The links are found from keys and digests alone. Joined by key as well, pages with a common payload spread evenly.
    long = page.where(F.col("key").isNotNull() & (F.octet_length("html") >= SMALLEST_REVISIT)).select("key", "digest")
    first = long.groupBy("digest").agg(F.min("key").alias("refers_to"), F.max("key").alias("last")).where("refers_to < last")
    links = long.join(first, "digest").where("key > refers_to").select("key", "digest", "refers_to").distinct()
    linked = page.join(links, ["key", "digest"], "left")
    linked = linked.withColumns({"key": F.col("key").cast("string"), "refers_to": F.col("refers_to").cast("string")})

    def compute(*columns):
        rows = zip(*(c.to_pylist() for c in columns))
        return [pa.array([_member(record(k, u, h.encode("utf-8", "replace"), d, r, captured_at)) for k, u, h, d, r in rows], pa.binary())]

    members = add_columns(linked, [], ["key", "url", "html", "digest", "refers_to"], "member binary", compute)
    (
        members.select(F.col("member").cast("string"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", NO_RECORD.decode("latin-1"))
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


class Found(NamedTuple):
    """A record that passed all checks, or a gap (``kind`` is then ``gap`` and ``reason`` tells why).

    ``start`` and ``end`` are places in the file. Inside a gzip member,
    ``content_start`` and ``content_end`` are places in its unpacked content,
    and ``start`` and ``end`` those of the member.
    """

    start: int
    end: int
    kind: str
    reason: str | None = None
    content_start: int | None = None
    content_end: int | None = None
    headers: dict[str, str] | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


class Damaged(ValueError):
    """A record that fails a check."""


def _unpacked(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member at ``start``, and what is wrong with it.

    A damaged member gives all content before the damage, and the place where unpacking stopped.
    """
    unpacker, parts, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(parts), len(data), "cut off"
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at : at + STEP_BYTES]))
        except zlib.error:
            for at in range(at, len(data)):  # byte by byte, since a failed step gives nothing
                try:
                    parts.append(before.decompress(data[at : at + 1]))
                except zlib.error:
                    break
            return b"".join(parts), at, "bad compression"
        at += STEP_BYTES
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), None


def _packed_length(data: memoryview, start: int, stop: int, length: int) -> int:
    """How many bytes of the gzip member in ``data[start:stop]`` hold the first ``length`` bytes of its content."""
    unpacker, at = zlib.decompressobj(31), start
    while length > 0 and at < stop:
        try:
            length -= len(unpacker.decompress(data[at : min(at + STEP_BYTES, stop)], length))
        except zlib.error:  # only the checksum after the content is damaged
            return stop - start
        at = min(at + STEP_BYTES, stop)
    return at - len(unpacker.unconsumed_tail) - start


def digest_fits(told: str, data: bytes) -> bool | None:
    """Whether a labelled digest (hexadecimal or base 32) is that of ``data``; None if it can't be checked."""
    name, _, value = told.partition(":")
    if (name := name.strip().lower().replace("-", "")) not in DIGESTS:
        return None
    digest = hashlib.new(name, data, usedforsecurity=False)
    value = value.strip()
    return value.lower() == digest.hexdigest() or value.upper().rstrip("=") == base64.b32encode(digest.digest()).decode().rstrip("=")


def _parsed(data: bytes, start: int, must_have_digest: bool = False) -> Found:
    """The record whose version line is at ``data[start]``.

    The digest of the block is checked, or else that of the payload, unless the
    payload was sent in an encoding that the digest may leave out.
    """
    head = HEADER.match(data, start)
    if not head:
        raise Damaged("no record header")
    lines = re.sub(r"\r\n[ \t]+", " ", head[1].decode("utf-8", "replace")).split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise Damaged("no length")
    stop = head.end() + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    block = data[head.end() : stop]
    is_http, is_revisit = headers.get("content-type", "").startswith("application/http"), headers.get("warc-type") == "revisit"
    http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    fits = digest_fits(headers.get("warc-block-digest", ""), block)
    if fits is None and not is_revisit and not re.search(rb"(?im)^transfer-encoding:", http):
        fits = digest_fits(headers.get("warc-payload-digest", ""), payload)
    if fits is False or (must_have_digest and not fits):
        raise Damaged("wrong digest" if fits is False else "no digest in a damaged member")
    size, sha = len(payload), hashlib.sha256(payload).hexdigest()
    if is_revisit:
        told = re.search(rb"(?i)^content-length:\s*(\d+)", http, re.MULTILINE)
        size, sha = int(told[1]) if told else None, headers.get("warc-payload-digest", "").partition(":")[2] or None
    return Found(start, stop + 4, headers.get("warc-type", "unknown"), None, None, None, headers, size, sha, payload)


def _records_within(content: bytes, must_have_digest: bool) -> Iterator[Found]:
    """All intact records in the content of a gzip member, and the gaps between them, placed in the content."""
    at, gap, reason = 0, None, None
    while at < len(content):
        try:
            record = _parsed(content, at, must_have_digest)
        except Damaged as error:
            if gap is None:
                if BLANK.fullmatch(content, at):
                    return
                gap, reason = at, str(error)
            after = content.find(VERSION, at + 1)
            at = after if after >= 0 else len(content)
            continue
        if gap is not None:
            yield Found(gap, at, "gap", reason)
            gap = None
        yield record
        at = record.end
    if gap is not None:
        yield Found(gap, at, "gap", reason)


def salvage(data: bytes) -> Iterator[Found]:
    """All intact records of an archive, and the gaps between them, in order.

    Of a member that can't be unpacked to its end, records after bad compression
    need a digest that fits, since the damage may have begun before it was
    noticed. The gap begins where the last intact record ends.
    """
    view, at, gap, reason = memoryview(data), 0, None, None
    while at < len(data):
        found, end, wrong = [], at, None
        if data.startswith(GZIP, at):
            content, end, wrong = _unpacked(view, at)
            found = list(_records_within(content, wrong == "bad compression"))
            if wrong:
                while found and found[-1].kind == "gap":  # it belongs to the gap in the file
                    found.pop()
                end = at + _packed_length(view, at, end, found[-1].end) if found else at
            elif found and all(f.kind == "gap" for f in found):
                found, end, wrong = [], at, found[0].reason
            found = [f._replace(start=at, end=end, content_start=f.start, content_end=f.end) for f in found]
        else:
            try:
                found = [_parsed(data, at)]
                end = found[0].end
            except Damaged as error:
                wrong = str(error) if data.startswith(VERSION, at) else "no record here"
        if gap is not None and (found or not wrong):
            yield Found(gap, at, "gap", reason)
            gap = None
        yield from found
        if wrong:
            if gap is None:
                gap, reason = end, wrong
            after = RECORD_START.search(data, max(end, at + 1))
            end = after.start() if after else len(data)
        at = end
    if gap is not None and gap < len(data):
        yield Found(gap, len(data), "gap", reason)


RECORDS = (
    "file string, start bigint, end bigint, record_type string, reason string, content_start bigint, content_end bigint, "
    "record_id string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per intact record or gap of the archives below ``path``.

    ``file, start, end`` locate it; ``content_start, content_end`` do so in the
    unpacked content of a gzip member. A gap has ``record_type`` ``gap`` and a
    ``reason``. Files of up to 2 GB are read, each by one task, which passes
    its records on in small batches. The digest is computed from the payload
    itself; a revisit, which has none, repeats its header's.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in RECORDS.split(","))])

    def row(file: str, f: Found) -> tuple:
        h = f.headers or {}
        names = (h.get("warc-record-id"), h.get("warc-target-uri"), h.get("warc-refers-to"))
        payload = f.payload if with_payload else None
        return (file, f.start, f.end, f.kind, f.reason, f.content_start, f.content_end, *names, f.payload_bytes, f.payload_digest, payload)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def read(batches):
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(row(file.as_py(), found))
                    size += len(found.payload or b"") + 1_000
                    if size >= BATCH_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
                if rows:
                    yield packed(rows)

    return files.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and tell for each page what is stored.

    ``refers_to`` names the page that holds the payload of a revisit.
    """
    path = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archives(spark, path, with_payload=False).where("record_type != 'gap'")
    number = lambda name: F.regexp_extract(name, "urn:page:(.*)>", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
