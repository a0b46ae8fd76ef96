"""Converts legacy ARC web archives to WARC, storing equal payloads once.

An ARC file begins with a version block, which tells the fields of the header lines that follow; each line ends
with the length of its record. WARC identifiers, timestamps, types and digests are made from what the ARC holds.
Files are gzip-compressed, WARC files with one gzip member a record, so that readers can enter them at any record.
Spark reads and writes them.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import read_binary, stored, write_binary

#: Payloads of fewer bytes are always stored themselves.
LEAST_SHARED_BYTES = 1000
#: Fields of a header line by version of the file: URL first, length last.
ARC_FIELDS = {
    1: ("url", "ip", "archived", "mime", "length"),
    2: ("url", "ip", "archived", "mime", "result", "checksum", "location", "offset", "filename", "length"),
}
_FILES_BATCH_BYTES = 4 << 20
_PARTS_A_FILE = 200  # of about as many bytes, for files that fit in memory
_PIECE_BYTES = 16 << 10

_ARC = pa.schema([(name, pa.string()) for name in ("record_id", "url", "ip", "archived", "mime", "sha1")]
                 + [("http_header", pa.binary()), ("payload", pa.binary())])
_ARC_DDL = ("record_id string, url string, ip string, archived string, mime string, sha1 string, "
            "http_header binary, payload binary")
_WARC = pa.schema([(name, pa.string()) for name in ("record_id", "type", "url", "date", "sha1", "refers_to")]
                  + [("http_header", pa.binary()), ("payload", pa.binary())])
_WARC_DDL = ("record_id string, type string, url string, date string, sha1 string, refers_to string, "
             "http_header binary, payload binary")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response with its empty line, and the payload; other blocks are all payload."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end >= 4 else (b"", block)


def parse_arc(data: bytes, name: str) -> Iterator[tuple]:
    """Rows of the records of an ARC file; ``name`` and the place in the file make their identifiers.

    A header line that does not fit the version, or a length beyond the end, raises ValueError.
    """
    at, fields = 0, None
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)]
        found = line.rsplit(b" ", len(fields or ARC_FIELDS[1]) - 1)
        if end < 0 or not found[-1].isdigit() or end + 1 + int(found[-1]) > len(data):
            raise ValueError(f"{name}: no ARC record at byte {at}")
        block = data[end + 1:end + 1 + int(found[-1])]
        if line.startswith(b"filedesc://"):
            fields = ARC_FIELDS[int(block.split(b" ", 1)[0])]
        elif fields is None or len(found) != len(fields):
            raise ValueError(f"{name}: the ARC record at byte {at} does not fit the file's version")
        else:
            row = dict(zip(fields, (x.decode(errors="replace") for x in found), strict=True))
            header, payload = split_http(block)
            yield (f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}", row["url"], row["ip"],
                   row["archived"].ljust(14, "0"), row["mime"], hashlib.sha1(payload).hexdigest(), header, payload)
        at = end + 1 + len(block)


def gzip_members(data: bytes | memoryview) -> Iterator[bytes]:
    """What each gzip member of ``data`` holds, one by one; a member that is cut short raises ValueError."""
    at = 0
    while at < len(data):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            piece = data[at:at + _PIECE_BYTES]
            if not piece:
                raise ValueError("the last gzip member is cut short")
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(parts)


def gzip_member(record: bytes) -> bytes:
    """``record`` as a gzip member that ends with a zero byte, as the length at its end does below 16 MB; longer ones
    are followed by an empty member."""
    member = gzip.compress(record, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def parse_warc(data: bytes, name: str) -> Iterator[tuple]:
    """Rows of the WARC records in ``data``; damaged records and payloads of another digest raise ValueError."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"{name}: no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        length = int(fields["Content-Length"])
        header, payload = split_http(data[end + 4:end + 4 + length])
        digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
        if digest and fields["WARC-Type"] != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{name}: the payload of {fields.get('WARC-Record-ID')} is damaged")
        yield (fields.get("WARC-Record-ID", "").strip("<>") or None, fields["WARC-Type"], fields.get("WARC-Target-URI"),
               fields.get("WARC-Date"), digest, fields.get("WARC-Refers-To", "").strip("<>") or None, header, payload)
        at = end + 4 + length + 4


def _records(spark: SparkSession, path: str, unpack: Callable[[memoryview], Iterable[bytes]], parse: Callable,
             schema: pa.Schema, ddl: str) -> DataFrame:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for file, content in zip(files.column(0), files.column(1), strict=True):
                rows, size, name = [], 0, file.as_py().rsplit("/", 1)[-1]
                for row in (row for data in unpack(memoryview(content.as_buffer())) for row in parse(data, name)):
                    rows.append(row)
                    size += len(row[-1])
                    if size > _FILES_BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return read_binary(spark, path).mapInArrow(run, ddl)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the gzip-compressed ARC files below ``path``: record_id, url, ip, archived (14 digits),
    mime, sha1 of the payload in hex, http_header and payload. Version 1 and 2 files may be mixed."""
    return _records(spark, path, lambda data: [gzip.decompress(data)], parse_arc, _ARC, _ARC_DDL)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files below ``path``: record_id, type, url, date, sha1, refers_to, http_header and
    payload, which is empty for revisits. Fields that a record lacks are null."""
    return _records(spark, path, gzip_members, parse_warc, _WARC, _WARC_DDL)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip members of the records, some megabytes of them a row, without the zero byte at its end: the writer adds it."""
    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([b"".join(members)[:-1]], pa.binary())], ["members"])

    members, size = [], 0
    for batch in batches:
        for record in batch.column(0):
            members.append(gzip_member(record.as_buffer()))
            size += len(members[-1])
            if size > _FILES_BATCH_BYTES:
                yield row()
                members, size = [], 0
    if members:
        yield row()


def write_warc(records: DataFrame, path: str, newest: str = "archived", least: int = LEAST_SHARED_BYTES) -> None:
    """Write ``records``, as of ``read_arc``, as WARC files below ``path``.

    Of records with equal payloads of at least ``least`` bytes, that with the largest value of column ``newest``
    (then record_id) is stored whole; the others become revisits that refer to it and keep their HTTP header.
    Records without an HTTP header are of type resource. A null field is left out of the record's header, a null
    payload is empty. Other columns are left out; without records, no files hold any.
    """
    records = records.select("record_id", "url", "ip", "archived", "mime", "sha1", "http_header", "payload",
                             F.col(newest).alias("newest"))
    groups = records.where(F.length("payload") >= least).groupBy("sha1").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.struct("newest", "record_id", "url", "archived")).alias("first"))
    shared = stored(groups.where("copies > 1").select("sha1", "first"), "shared_payloads")
    found = records.join(shared, "sha1", "left")
    revisit = F.col("first").isNotNull() & (F.col("first.record_id") != F.col("record_id"))

    def line(name: str, *value: object) -> Column:
        parts = [x if isinstance(x, Column) else F.lit(x) for x in value]
        return F.coalesce(F.concat(F.lit(f"{name}: "), *parts, F.lit("\r\n")), F.lit(""))

    def date(digits: str) -> Column:
        return F.regexp_replace(digits, r"^(....)(..)(..)(..)(..)(..).*", "$1-$2-$3T$4:$5:$6Z")

    def if_revisit(value: Column) -> Column:
        return F.when(revisit, value).otherwise("")

    header, payload = (F.coalesce(name, F.lit(b"")) for name in ("http_header", "payload"))
    block = F.when(revisit, header).otherwise(F.concat(header, payload))
    http = F.length("http_header") > 0
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", "<", F.col("record_id"), ">"),
        line("WARC-Date", date("archived")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", "sha1:", F.col("sha1")),
        line("WARC-Block-Digest", "sha1:", F.sha1("block")),
        if_revisit(F.concat(
            line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            line("WARC-Refers-To", "<", F.col("first.record_id"), ">"),
            line("WARC-Refers-To-Target-URI", F.col("first.url")),
            line("WARC-Refers-To-Date", date("first.archived")))),
        line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.length("block").cast("string")), F.lit("\r\n"))
    record = F.concat(head.cast("binary"), F.col("block"), F.lit(b"\r\n\r\n"))
    packed = found.withColumn("block", block).select(record.alias("record")).mapInArrow(_members, "members binary")
    write_binary(packed, "members", path, end="\0", values_a_file=_PARTS_A_FILE)
