"""Web pages as WARC archives: a writer with revisit records and a sequential reader.

Archives are files of one gzip member per record, in a folder that all workers
reach. Tasks write and read them as streams, one record in memory at a time.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.session import new_work_dir, ship_to_workers

#: Payloads below this size are always stored, as a revisit would hardly be smaller.
LEAST_REVISIT_BYTES = 1000
#: A new archive begins once the current one holds so many compressed bytes.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 16

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member.

    A response holds HTTP headers and payload. A revisit (``refers_to`` given)
    holds the headers alone, whose Content-Length still tells the payload's size.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_PAGE}{page or ''}>",
              "WARC-Date": date, "Content-Type": "application/http;msgtype=response",
              "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
              "Content-Length": str(len(block))}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    member = zlib.compressobj(wbits=31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The gzip members of a stream, each decompressed piece by piece."""
    waiting = stream.read(READ_BYTES)
    while waiting:
        member, out = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not waiting:
                raise ValueError("the archive ends inside a record")
            out.append(member.decompress(waiting))
            waiting = member.unused_data if member.eof else stream.read(READ_BYTES)
        waiting = waiting or stream.read(READ_BYTES)
        yield b"".join(out)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record; raises ValueError on bad framing or digests."""
    for record in _members(stream):
        head, found, rest = record.partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        if not found or not lines[0].startswith("WARC/"):
            raise ValueError("a record has no WARC header")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        size = int(fields["Content-Length"])
        block = rest[:size]
        if len(block) < size or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"{fields['WARC-Record-ID']}: Content-Length does not match the record")
        if _digest(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"{fields['WARC-Record-ID']}: the block's digest does not match")
        if fields["WARC-Type"] == "response" and _digest(block.partition(b"\r\n\r\n")[2]) != fields["WARC-Payload-Digest"]:
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload's digest does not match")
        yield fields, block


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str | None = None) -> list[str]:
    """Write pages as WARC archives below ``folder`` (a URI or path all workers reach); return the archives' paths.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with
    the largest id is stored, the others refer to it. Null payloads count as
    empty, null URLs are left out, pages without an id are always stored, repeated
    rows give repeated records. Only the
    files returned belong to the result: a task that is run again writes new ones.
    """
    ship_to_workers(pages.sparkSession)
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), html.alias("payload"))
    # Small payloads get keys of their own, so that many equal ones do not meet in one task.
    large = F.length("payload") >= LEAST_REVISIT_BYTES
    rows = rows.withColumn("key", F.when(large, F.sha1("payload")).otherwise(F.concat(F.lit("-"), F.col("page").cast("string"))))
    stored = rows.filter(large).groupBy("key").agg(F.max("page").alias("response"))
    rows = rows.join(stored, "key", "left").select(
        F.col("page").cast("string").alias("page"), "url", "payload",
        F.when(F.col("response") != F.col("page"), F.col("response").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, size = None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = format_record(*(batch[c][row].as_py() for c in ("page", "url", "payload", "refers_to")), date)
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    return [f"{folder.rstrip('/')}/{row.name}" for row in rows.mapInArrow(write, "name string").collect()]


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of WARC archives, read one after another and verified.

    Returns ``page`` (from the record id), ``url``, ``record_type``,
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full payload, also
    for revisits, ``refers_to`` and ``payload`` (null for revisits). Without
    paths the result is empty.
    """
    ship_to_workers(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place, compression=None) as stream:
                    rows, size = [], 0
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        stored = fields["WARC-Type"] == "response"
                        refers = fields.get("WARC-Refers-To")
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append({
                            "page": fields["WARC-Record-ID"][len(_PAGE) + 1:-1] or None, "url": fields.get("WARC-Target-URI"),
                            "record_type": fields["WARC-Type"],
                            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
                            "refers_to": refers and refers[len(_PAGE) + 1:-1], "payload": payload if stored else None})
                        size += len(block)
                        if size >= READ_BYTES * 64:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary())])
    files = spark.createDataFrame([(path,) for path in paths], "path string")
    return files.repartition(max(1, len(paths))).mapInArrow(
        read, "page string, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to string, payload binary")


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write pages to archives in a fresh work folder (or ``folder``) and read their records back."""
    spark = pages.sparkSession
    return read_archives(spark, write_archives(pages, folder or new_work_dir(spark, "warc")))
