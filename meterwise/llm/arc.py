"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC file begins with a version block; each record has one header line,
whose fields depend on the version, and as many bytes as the line declares.
"""
from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.common import saved, with_workers

# Fields of a header line after the URL, which may itself hold spaces.
ARC_FIELDS = {
    "1": ("ip", "date", "mime", "length"),
    "2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD = "archive string, position long, url string, ip string, date string, mime string, head binary, body binary, digest string"
ENTRY = ("record_id string, record_type string, url string, date string, refers_to string, declared_digest string, "
         "http_head string, payload_bytes long, payload_digest string")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _digest(payload: bytes) -> str:
    """Base32 of the SHA-1, as WARC writers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, body = block.partition(b"\r\n\r\n")
    return head + blank, body


def arc_records(content: bytes) -> Iterator[tuple]:
    """``position, url, ip, date, mime, head, body, digest`` of each record after the version block."""
    file, version, n = _open(content), None, 0
    while line := file.readline():
        if not line.strip():
            continue
        fields = ARC_FIELDS[version or ("2" if len(line.split()) > 5 else "1")]
        url, *values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields))
        if len(values) < len(fields) or not values[-1].isdigit():
            raise ValueError(f"record {n} has no ARC header line: {line[:200]!r}")
        named = dict(zip(fields, values))
        size = int(named["length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError(f"record {n} ends after {len(block)} of {size} bytes")
        if version is None:
            version = block.split(None, 1)[0].decode()
            continue
        head, body = _split(block)
        yield n, url, named["ip"], named["date"], named["mime"], head, body, _digest(body)
        n += 1


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files, given as ``path, content`` like Spark's ``binaryFile`` source has them.

    Versions 1 and 2 are read, plain or compressed with gzip.  A damaged file
    stops the job; a file without records, or no file, gives no rows.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                rows, held = [], 0
                for r in arc_records(content):
                    rows.append((path.rsplit("/", 1)[-1], *r))
                    held += len(r[6])
                    if held > 8 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    return with_workers(files).select("path", "content").mapInPandas(parse, RECORD)


def _line(name: str, value: Column) -> Column:
    """A header line, left out where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, path: str, prefer: Column, least_bytes: int = 0) -> None:
    """Write ARC records as WARC 1.1 ``response`` and ``revisit`` records under ``path``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest ``prefer`` becomes the response (ties: the largest record
    id) and the others refer to it without repeating the payload.
    """
    name = F.md5(F.concat_ws(" ", "archive", "position").cast("binary"))
    uuid = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    named = records.withColumn("record_id", uuid).withColumn("rank", F.struct(prefer.alias("by"), "record_id"))
    first = (named.filter(F.length("body") >= least_bytes).groupBy("digest")
             .agg(F.max("rank").alias("top")).select("digest", F.col("top.record_id").alias("refers_to")))
    joined = named.join(first, "digest", "left")
    revisit = F.col("refers_to") != F.col("record_id")
    date = F.to_timestamp(F.when(F.length("date") == 14, F.col("date")), "yyyyMMddHHmmss")
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "body"))
    http = F.length("head") > 0
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).when(http, F.lit("response")).otherwise(F.lit("resource"))),
        _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.date_format(F.coalesce(date, F.lit("1970-01-01").cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Profile", F.when(revisit, F.lit(IDENTICAL))),
        _line("WARC-Refers-To", F.when(revisit, F.col("refers_to"))),
        _line("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))),
        _line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    # Two line ends close a record, so they can serve as the writer's line separator.
    joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple]:
    """The fields of ``ENTRY`` for each record of a WARC file."""
    file = _open(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:200]!r}")
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError(f"{fields.get('warc-record-id')} ends after {len(block)} of {size} bytes")
        head, body = _split(block)
        yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-date"),
               fields.get("warc-refers-to"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               head.decode("utf-8", "replace"), len(body), _digest(body))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Header fields, payload size and digest of every record of the WARC files under ``path``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for content in b["content"]:
                yield pd.DataFrame(list(warc_records(content)), columns=[c.split()[0] for c in ENTRY.split(", ")])

    files = spark.read.format("binaryFile").load(path)
    return with_workers(files).select("content").mapInPandas(parse, ENTRY)


def captures(entries: DataFrame) -> DataFrame:
    """WARC records with what a revisit leaves out taken from the record that it refers to.

    Adds ``payload_of``, the HTTP header of the referred record; size and
    digest are then those of the full payload.
    """
    entries = saved(entries, "warc_entries")
    full = entries.filter("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("http_head").alias("payload_of"),
        F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    return entries.join(full, "refers_to", "left").withColumns({
        "payload_bytes": F.coalesce("full_bytes", "payload_bytes"),
        "payload_digest": F.coalesce("full_digest", "payload_digest")}).drop("full_bytes", "full_digest")
