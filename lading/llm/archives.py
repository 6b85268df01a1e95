"""WARC archives of captured pages: writing, reading back and assembling transactions.

A capture is three records: the request, the response (or a revisit of an equal payload
stored before) and its metadata, which name the request in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lading.llm.common import map_batches, saved

# Records per archive file: a reader holds one file at a time.
FILE_RECORDS = 3000
_END = "\r\n\r\n"
_HTTP_REQUEST = "application/http; msgtype=request"
_HTTP_RESPONSE = "application/http; msgtype=response"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(captures: DataFrame, folder: str, *, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``captures`` (page_id, url, html) as gzipped WARC files in ``folder``.

    Of captures with equal payloads the one with the smallest page id is stored as the
    response and the others as revisits of it.  Rows that share that smallest id are all
    responses; so are rows without an id when no capture of the payload has one.  A null
    page is an empty payload and a null url an empty target.
    """
    html = F.coalesce("html", F.lit(""))
    rows = captures.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                           F.sha1(html.cast("binary")).alias("same"), F.uuid().alias("capture"))
    firsts = (captures.select("page_id", F.sha1(html.cast("binary")).alias("same")).groupBy("same")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(firsts, "same", "left").select(
        "page_id", "url", "html", "capture", (~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull()).alias("again"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, page, capture, again in zip(*(column.to_pylist() for column in batch.columns)):
                out += capture_records(page_id, url, page, capture, again, date)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])

    (map_batches(rows, records, "value string").write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def capture_records(page_id: int | None, url: str, page: str, capture: str, again: bool, date: str) -> list[str]:
    """The three records of one capture, each without the blank lines that end it."""
    digest = payload_digest(page.encode())
    stored = f"urn:sha1:{digest}"
    host, _, path = url.partition("://")[2].partition("/")
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

    def record(kind: str, name: str, content: str, block: str, *fields: str) -> str:
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
                 f"WARC-Target-URI: {' '.join(url.split())}", *fields, f"Content-Type: {content}",
                 f"Content-Length: {len(block.encode())}"]
        return "\r\n".join(lines) + _END + block

    to = f"WARC-Concurrent-To: <urn:uuid:{capture}>"
    payload = f"WARC-Payload-Digest: sha1:{digest}"
    if again:
        answer = record("revisit", f"urn:uuid:{capture}#revisit", _HTTP_RESPONSE, head, to, payload,
                        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        f"WARC-Refers-To: <{stored}>")
    else:
        answer = record("response", stored, _HTTP_RESPONSE, head + page, to, payload)
    return [record("request", f"urn:uuid:{capture}", _HTTP_REQUEST,
                   f"GET /{' '.join(path.split())} HTTP/1.1\r\nHost: {' '.join(host.split())}\r\n\r\n"), answer,
            record("metadata", f"urn:uuid:{capture}#metadata", "application/warc-fields",
                   "" if page_id is None else f"page-id: {page_id}\r\n", to)]


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "")
                      for line in data[at:stop].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield fields, data[stop + 4:stop + 4 + size]
        at = stop + 4 + size + 4


_RECORDS = ("capture string, kind string, record_id string, refers_to string, url string, date string, page_id long, "
            "payload_bytes long, payload_digest string, payload binary")


def read_records(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; ``capture`` is the request it belongs to.

    The size and digest of a stored payload are measured on its bytes.  Without
    ``payloads`` the bytes themselves are left out.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _RECORDS.split(", ")]
        kinds = [pa.string()] * 6 + [pa.int64()] * 2 + [pa.string(), pa.binary()]
        for batch in batches:
            for file in batch["content"]:
                columns: list[list] = [[] for _ in names]
                for fields, block in parse_records(zlib.decompress(file.as_buffer(), 31)):
                    kind, size, digest, body, page_id = fields["WARC-Type"], None, None, None, None
                    if kind == "response":
                        body = block.partition(b"\r\n\r\n")[2]
                        size, digest = len(body), payload_digest(body)
                    elif kind == "revisit":
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    elif kind == "metadata" and block:
                        page_id = int(block.decode().partition(": ")[2])
                    name = fields["WARC-Record-ID"].strip("<>")
                    row = (fields.get("WARC-Concurrent-To", name).strip("<>"), kind, name,
                           fields.get("WARC-Refers-To", "").strip("<>") or None, fields["WARC-Target-URI"],
                           fields["WARC-Date"], page_id, size, digest, body if payloads else None)
                    for column, value in zip(columns, row):
                        column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return map_batches(files, parse, _RECORDS)


def read_captures(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """One row per capture: page_id, url and its ``request``, ``response`` and ``metadata`` as nested records.

    A revisit's response carries the size of the payload it refers to and the page id of
    the capture that stored it (``refers_to_page``).
    """
    records = read_records(spark, folder, payloads=payloads)
    answer = F.col("kind").isin("response", "revisit")

    def one(condition, *fields):
        return F.max_by(F.struct(*fields), F.when(condition, 1))

    captures = saved(records.groupBy("capture").agg(
        one(F.col("kind") == "request", "record_id", "url", "date").alias("request"),
        one(answer, "kind", "record_id", "refers_to", "payload_bytes", "payload_digest", "payload").alias("response"),
        one(F.col("kind") == "metadata", "record_id", "page_id").alias("metadata")), "captures")
    stored = captures.where("response.kind = 'response'").groupBy(F.col("response.record_id").alias("refers_to")).agg(
        F.min("metadata.page_id").alias("refers_to_page"), F.max("response.payload_bytes").alias("stored_bytes"))
    answer = F.col("response")
    return (captures.withColumn("refers_to", answer["refers_to"]).join(stored, "refers_to", "left")
            .select(F.col("metadata.page_id").alias("page_id"), F.col("request.url").alias("url"), "request",
                    answer.withField("payload_bytes", F.coalesce(answer["payload_bytes"], "stored_bytes")).alias("response"),
                    "metadata", "refers_to_page"))
