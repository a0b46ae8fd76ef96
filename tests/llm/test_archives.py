import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.archives import gzip_member, gzip_members, parse_arc, parse_warc, read_arc, read_warc, write_warc
from shelfwise.llm.storage import write_binary
from shelfwise.session import run_dir

DAY = "20010203040506"


def arc_file(version, records):
    """An ARC file made up for the test, without its last line feed."""
    about = f"{version} 0 test\nURL IP-address ...\n"
    lines = [f"filedesc://test.arc 0.0.0.0 {DAY} text/plain {len(about)}\n{about}".encode()]
    more = " 200 - - 0 test.arc" if version == 2 else ""
    for url, date, mime, block in records:
        lines.append(f"{url} 1.2.3.4 {date} {mime}{more} {len(block)}\n".encode() + block)
    return b"\n".join(lines)


def http(payload):
    return b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n" + payload


def test_both_versions_become_warc_and_share_payloads(spark):
    long, short = b"\n\r\n<p>\xff\x00" * 400, b"short"
    first = arc_file(1, [("http://a/ b", DAY, "text/html", http(long)), ("http://b/", "200102030405", "text/html", http(short)),
                         ("http://c/", DAY, "text/html", http(b""))])
    second = arc_file(2, [("http://d/", "20020203040506", "text/html", http(long)), ("http://e/", DAY, "text/html", http(short)),
                          ("dns:e", DAY, "text/dns", b"e 1.2.3.4"), ("http://f/", DAY, "text/html", http(long))])
    arc, warc = run_dir(spark, "test_arc"), run_dir(spark, "test_warc")
    write_binary(spark.createDataFrame([(first,), (second,)], "x binary").repartition(2), "x", arc, "gzip")
    records = read_arc(spark, arc)
    write_warc(records.withColumn("first", F.lit(1)), warc)
    found = {r.url: r for r in read_warc(spark, warc).collect()}
    assert {url: r.type for url, r in found.items()} == {
        "http://a/ b": "revisit", "http://b/": "response", "http://c/": "response", "http://d/": "response",
        "http://e/": "response", "dns:e": "resource", "http://f/": "revisit"}
    assert found["http://a/ b"].refers_to == found["http://f/"].refers_to == found["http://d/"].record_id
    assert found["http://a/ b"].sha1 == hashlib.sha1(long).hexdigest() and found["http://a/ b"].payload == b""
    assert found["http://d/"].payload == long and found["dns:e"].payload == b"e 1.2.3.4"
    assert found["http://b/"].date == "2001-02-03T04:05:00Z" and found["http://f/"].http_header == http(b"")
    none = run_dir(spark, "test_warc")
    write_warc(records.limit(0), none)
    assert read_warc(spark, none).count() == 0


def test_each_record_is_a_gzip_member_and_null_fields_are_left_out(spark):
    ddl = "record_id string, url string, ip string, archived string, mime string, sha1 string, http_header binary, payload binary"
    rows = [("urn:a", "http://a/", "1.2.3.4", DAY, "text/html", hashlib.sha1(b"x").hexdigest(), http(b""), b"x"),
            ("urn:b", None, None, None, None, None, None, None), ("urn:c", "http://c/", None, DAY, "text/plain", None, b"", b"y" * 2000)]
    path = run_dir(spark, "test_warc")
    write_warc(spark.createDataFrame(rows * 2, ddl).coalesce(1), path)
    found = sorted((r.record_id, r.type, r.url, r.date, bytes(r.payload)) for r in read_warc(spark, path).collect())
    assert found == sorted([("urn:a", "response", "http://a/", "2001-02-03T04:05:06Z", b"x"), ("urn:b", "resource", None, None, b""),
                            ("urn:c", "resource", "http://c/", "2001-02-03T04:05:06Z", b"y" * 2000)] * 2, key=lambda r: r[0])
    files = glob.glob(path.removeprefix("file:") + "/part-*")
    members = [m for file in files for m in gzip_members(open(file, "rb").read())]
    assert len(members) == 6 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members)
    assert b"".join(gzip.open(file).read() for file in files) == b"".join(members)


def test_long_records_end_with_an_empty_member():
    record = bytes(17 << 20)
    packed = gzip_member(record)
    assert packed[-1] == 0 and [len(m) for m in gzip_members(packed + gzip_member(b"x"))] == [len(record), 0, 1]
    with pytest.raises(ValueError):
        list(gzip_members(packed[:-9]))


def test_damage_is_reported():
    whole = arc_file(1, [("http://a/", DAY, "text/html", http(b"x"))])
    assert len(list(parse_arc(whole, "f"))) == 1
    for data in (whole[:-1], whole.replace(b" text/html", b""), b"http://a/ 1.2.3.4 1 text/html 0\n"):
        with pytest.raises(ValueError):
            list(parse_arc(data, "f"))
    with pytest.raises(ValueError):
        list(parse_warc(b"WARX/1.0\r\n\r\n", "f"))
