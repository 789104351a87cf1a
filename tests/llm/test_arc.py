"""ARC files built by hand, converted to WARC and read back."""
import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from meterwise.llm import arc
from meterwise.plans import storage

HEAD = b"HTTP/1.0 200 OK\r\nX-Id: %d\r\n\r\n"


def archive(version, docs):
    fields = b"" if version == 1 else b" 200 abc - 0 file"
    block = b"%d 0 Example\nURL IP-address ...\n" % version
    out = b"filedesc://x 0.0.0.0 20010101000000 text/plain%s %d\n%s\n" % (fields, len(block), block)
    for url, doc in docs:
        out += b"%s 1.2.3.4 20010203040506 text/html%s %d\n%s\n" % (url, fields, len(doc), doc)
    return out


def round_trip(spark, files, **options):
    path = storage.run_folder(spark, "warc_test")
    df = spark.createDataFrame([(f"a/{i}.arc", bytearray(f)) for i, f in enumerate(files)], "path string, content binary")
    arc.write_warc(arc.read_arc(df), path, F.col("position"), **options)
    return arc.captures(arc.read_warc(spark, path)).collect()


def test_round_trip(spark):
    big = b"\xff\r\n\r\nWARC/1.1\n" * 300_000  # bytes that are no text, with separators inside
    first = [(b"http://a/", HEAD % 0 + b"same"), (b"http://with space/", HEAD % 1 + big), (b"dns:b", b"no http")]
    second = [(b"http://b/", HEAD % 3 + b""), (b"http://c/", HEAD % 4 + b"same"), (b"http://d/", HEAD % 5 + b"")]
    rows = {r.url: r for r in round_trip(spark, [archive(1, first), gzip.compress(archive(2, second))])}
    assert len(rows) == 6
    for url, doc in first + second:
        payload = doc.partition(b"\r\n\r\n")[2] if doc.startswith(b"HTTP") else doc
        r = rows[url.decode()]
        assert r.payload_bytes == len(payload) and r.date == "2001-02-03T04:05:06Z"
        assert r.payload_digest == r.declared_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    kinds = {u: r.record_type for u, r in rows.items()}
    assert kinds == {"http://a/": "revisit", "http://with space/": "response", "dns:b": "resource", "http://b/": "revisit",
                     "http://c/": "response", "http://d/": "response"}
    assert rows["http://a/"].refers_to == rows["http://c/"].record_id and "X-Id: 4" in rows["http://a/"].payload_of


def test_small_payloads_and_empty_archives(spark):
    docs = [(b"u", HEAD % i + b"same") for i in range(3)]
    assert {r.record_type for r in round_trip(spark, [archive(1, docs), archive(2, [])], least_bytes=5)} == {"response"}
    assert round_trip(spark, [archive(1, [])]) == []


def test_damaged_archive_stops(spark):
    with pytest.raises(PythonException, match="ends after"):
        round_trip(spark, [archive(1, [(b"u", b"text" * 9)])[:-20]])
