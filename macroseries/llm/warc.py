"""Web pages as WARC archives: written in segments, read back and put together again.

A payload that several pages have is stored once; the others become revisit
records.  A long record is cut into segments: the first keeps the record's
type, the others are continuation records that name the first one and their
number, and the last gives the total length.  Bodies use chunked transfer
framing.  Archives are plain text files to Spark (every record ends in two
line breaks), so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.session import run_folder

SEGMENT_BYTES = 32 << 10
RECORDS_PER_ARCHIVE = 1000
CHUNK_BYTES = 8 << 10
#: Shorter payloads are always stored, as a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
END = b"\r\n\r\n"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line + 2 + size
        parts.append(body[line + 2 : at])
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        at += 2


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in (headers | {"Content-Length": len(block)}).items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: str, holder: int | None, date: str) -> Iterator[bytes]:
    """The records of one page, without their closing line breaks."""
    name = lambda page: f"<urn:page:{'' if page is None else page}:{digest}>"
    revisit = holder is not None
    length = f"Content-Length: {len(payload)}" if revisit else "Transfer-Encoding: chunked"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{length}".encode() + END + (b"" if revisit else chunked(payload))
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        headers |= {"WARC-Refers-To": name(holder), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    if len(block) <= SEGMENT_BYTES:
        yield _record(headers, block)
        return
    yield _record(headers | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])
    for number, at in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), 2):
        last = at + SEGMENT_BYTES >= len(block)
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:segment:{number}:{name(page_id)[1:]}", "WARC-Date": date, "WARC-Segment-Origin-ID": name(page_id),
            "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None,
        }, block[at : at + SEGMENT_BYTES])


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    at = 0
    while at < len(archive):
        to = archive.index(END, at)
        first, *lines = archive[at:to].decode().split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        at = to + 4 + int(headers["Content-Length"])
        yield headers, archive[to + 4 : at]
        if archive[at : at + 4] != END:
            raise ValueError(f"the record before byte {at} does not end there")
        at += 4


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per page.

    Takes ``page_id``, ``url`` and ``html`` (null: empty).  Of pages with equal
    payloads of at least 1000 bytes, that with the largest id is stored and the
    others refer to it; a page without an id refers too, and is stored only if
    no page with an id has its payload.
    """
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    holders = pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    rows = pages.join(holders, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("holder"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                records = [r for row in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)) for r in page_records(*row, date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = rows.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.options(lineSep=END.decode(), compression="gzip", maxRecordsPerFile=RECORDS_PER_ARCHIVE).text(folder)


def _page(headers: dict[str, str], block: bytes) -> tuple:
    """Page id, url, type, referred page, payload and its length and digest, of a whole record."""
    top, body = block.split(END, 1)
    http = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    payload = unchunked(body) if http.get("Transfer-Encoding") == "chunked" else None
    page = lambda key: int(x) if key in headers and (x := headers[key].split(":")[2]) else None
    length = int(http["Content-Length"]) if payload is None else len(payload)
    return page("WARC-Record-ID"), headers.get("WARC-Target-URI"), headers["WARC-Type"], page("WARC-Refers-To"), payload, length, headers["WARC-Payload-Digest"].removeprefix("sha1:")


PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, declared_digest string"
_PAGE_TYPES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("declared_digest", pa.string())])


def _pages(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_PAGE_TYPES.names, r)) for r in rows], _PAGE_TYPES)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of the archives, segments put together.

    Whole records are decoded where they are read; only segments are shuffled,
    by the record they belong to.  A record whose segments do not add up to
    its total length raises an error.  ``payload`` is null for revisits;
    ``payload_bytes`` and ``declared_digest`` are those of the full payload.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
        for batch in batches:
            for content in batch.column(0):
                yield from parse(zlib.decompress(content.as_buffer(), wbits=31))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for headers, block in records(batches):
            if "WARC-Segment-Number" not in headers:
                rows.append(_page(headers, block))
                if len(rows) == 500:
                    yield _pages(rows)
                    rows = []
        yield _pages(rows)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for headers, block in records(batches):
            if number := headers.get("WARC-Segment-Number"):
                origin = headers.get("WARC-Segment-Origin-ID", headers["WARC-Record-ID"])
                names = [k for k in headers if number == "1"]
                yield pa.RecordBatch.from_pylist([{"origin": origin, "number": int(number), "total": int(headers.get("WARC-Segment-Total-Length", 0)), "headers": "\n".join(f"{k}: {headers[k]}" for k in names), "block": block}],
                                                 pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("headers", pa.string()), ("block", pa.binary())]))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0).to_pylist():
                parts = {p["number"]: p for p in row}  # a page that was given twice has each segment twice
                ordered = [parts[k] for k in sorted(parts)]
                block = b"".join(p["block"] for p in ordered)
                if sorted(parts) != [*range(1, len(parts) + 1)] or len(block) != ordered[-1]["total"]:
                    raise ValueError(f"segments are missing: {len(block)} of {ordered[-1]['total']} bytes")
                yield _pages([_page(dict(line.split(": ", 1) for line in ordered[0]["headers"].split("\n")), block)] * (len(row) // len(parts)))

    parts = archives.mapInArrow(segments, "origin string, number int, total long, headers string, block binary")
    joined = parts.groupBy("origin").agg(F.collect_list(F.struct("number", "total", "headers", "block")).alias("parts")).select("parts").mapInArrow(join, PAGE_SCHEMA)
    return archives.mapInArrow(whole, PAGE_SCHEMA).unionAll(joined)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC archives and return what reading them back gives."""
    folder = run_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    digest = F.coalesce(F.sha1("payload"), F.col("declared_digest"))
    return read_archives(spark, folder).select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
