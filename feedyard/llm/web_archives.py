"""Convert legacy ARC web archives to WARC, and read both.

An ARC file tells its version in its first block, and with it the fields of the
header line that stands before every captured document. The last field is the
document's length, so documents are taken by length, whatever they hold. Each
capture becomes a WARC record with an identifier, a date, a type and digests
made from what ARC has. Of captures with equal payloads one is kept whole and
the others refer to it.

Archives are read whole by one task each, but record by record. Those written
here have up to ``ARCHIVE_BYTES`` and a gzip member for every record, so other
tools can read single records by their offsets.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import shared_root

ARCHIVE_BYTES = 16 << 20
BLOCK_BYTES = 4 << 20  # payloads that a task hands on at once
BROADCAST_REVISITS = 1_000_000  # captures to mark that may travel to every task; more are joined by a shuffle

# Fields of an ARC header line by version, where the file does not list them itself.
ARC_FIELDS = {
    b"1": [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"],
    b"2": [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Result-code", b"Checksum", b"Location", b"Offset",
           b"Filename", b"Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = ("record_id string, record_type string, date string, uri string, ip string, content_type string, http binary, "
           "payload binary, payload_bytes bigint, payload_digest string, complete boolean, refers_to string")


def sha1_digest(data: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _opened(data: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def _iso_date(digits: str) -> str:
    """``yyyyMMddHHmmss``, possibly cut short, as a WARC date; the start of 1970 if it is none."""
    parts = re.fullmatch(r"(\d{4})(\d\d)?(\d\d)?(\d\d)?(\d\d)?(\d\d)?", digits)
    year, month, day, *time = (parts.groups() if parts else ("1970",) + (None,) * 5)
    return f"{year}-{month or '01'}-{day or '01'}T{':'.join(t or '00' for t in time)}Z"


def arc_captures(data: bytes, name: str) -> Iterator[dict]:
    """The captures of one ARC file, as WARC would describe them.

    A line that is no header is passed over, so reading goes on behind a
    document whose declared length is too short. A document that ends before
    its length is marked as not complete.
    """
    file, fields = _opened(data), ARC_FIELDS[b"1"]
    while True:
        offset, line = file.tell(), file.readline()
        if not line:
            return
        if line.startswith(b"filedesc://"):
            version, _, listed = file.read(int(line.rsplit(b" ", 1)[1])).partition(b"\n")
            listed = listed.split(b"\n")[0].split(b" ")
            fields = listed if listed[-1] == b"Archive-length" else ARC_FIELDS.get(version[:1], fields)
            continue
        values = line.rstrip(b"\r\n").rsplit(b" ", len(fields) - 1)  # only an address can hold blanks
        if len(values) != len(fields) or not values[-1].isdigit():
            continue
        found = {k.decode(): v.decode("utf-8", "replace") for k, v in zip(fields, values)}
        length = int(values[-1])
        block = file.read(length)
        web = block.startswith(b"HTTP/")
        http, gap, payload = block.partition(b"\r\n\r\n") if web else (b"", b"", block)
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}", "record_type": "response" if web else "resource",
               "date": _iso_date(found.get("Archive-date", "")), "uri": found["URL"], "ip": found.get("IP-address"),
               "content_type": found.get("Content-type"), "http": http + gap, "payload": payload, "payload_bytes": len(payload),
               "payload_digest": sha1_digest(payload), "complete": len(block) == length, "refers_to": None}


def warc_captures(data: bytes, name: str) -> Iterator[dict]:
    """The captures of one WARC file written here; a revisit has no payload, but its size and digest."""
    file = _opened(data)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        found = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode("utf-8").partition(":")
            found[key.lower()] = value.strip()
        block = file.read(int(found["content-length"]))
        if found["warc-type"] == "warcinfo":
            continue
        web = block.startswith(b"HTTP/")
        http, gap, payload = block.partition(b"\r\n\r\n") if web else (b"", b"", block)
        revisit = found["warc-type"] == "revisit"
        yield {"record_id": found["warc-record-id"].strip("<>"), "record_type": found["warc-type"], "date": found["warc-date"],
               "uri": found.get("warc-target-uri"), "ip": found.get("warc-ip-address"), "content_type": found.get("x-arc-content-type"),
               "http": http + gap, "payload": None if revisit else payload,
               "payload_bytes": int(found["x-payload-length"]) if revisit else len(payload),
               "payload_digest": found["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1_digest(payload),
               "complete": "warc-truncated" not in found, "refers_to": found.get("warc-refers-to", "").strip("<>") or None}


def read_archives(spark: SparkSession, folder: str, captures: Callable[[bytes, str], Iterator[dict]]) -> DataFrame:
    """All captures of the archives in ``folder``, read by ``arc_captures`` or ``warc_captures``."""
    def read(batches):
        held, size = [], 0
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                for capture in captures(content.as_py(), name):
                    held.append(capture)
                    size += len(capture["payload"] or b"") + 500
                    if size > BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "boolean": pa.bool_()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in CAPTURE.split(", ")])
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, CAPTURE)


def with_revisits(captures: DataFrame, order: Column) -> DataFrame:
    """``captures`` where, of those with equal payloads, all but the first by ``order`` refer to that one.

    Captures without an order value come last; ties are broken by record id.
    Payloads are not moved: only ids and digests are, and one id marks one capture.
    """
    shared_root(captures.sparkSession)  # names the folder that checkpoint() writes to
    same = ["payload_digest", "payload_bytes"]
    listed = captures.select("record_id", *same, F.struct(order.isNull().alias("last"), order.alias("order"), F.col("record_id").alias("id")).alias("rank")).checkpoint()
    first = listed.groupBy(*same).agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = listed.join(first, same).where(F.col("rank") != F.col("first")) \
        .select("record_id", F.col("first.id").alias("first_id")).checkpoint()
    if later.count() <= BROADCAST_REVISITS:
        later = F.broadcast(later)
    again = F.col("first_id").isNotNull()
    return captures.join(later, "record_id", "left").withColumns({
        "record_type": F.when(again, "revisit").otherwise(F.col("record_type")), "refers_to": F.col("first_id"),
        "payload": F.when(~again, F.col("payload"))}).drop("first_id")


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record; fields without a value are left out."""
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _warc_capture(c: dict) -> bytes:
    block = c["http"] + (c["payload"] or b"")
    revisit = c["record_type"] == "revisit"
    return warc_record({
        "WARC-Type": c["record_type"], "WARC-Record-ID": f"<{c['record_id']}>", "WARC-Date": c["date"], "WARC-Target-URI": c["uri"],
        "WARC-IP-Address": c["ip"], "WARC-Payload-Digest": f"sha1:{c['payload_digest']}", "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "WARC-Truncated": None if c["complete"] else "unspecified", "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<{c['refers_to']}>" if revisit else None, "X-Payload-Length": str(c["payload_bytes"]),
        "X-ARC-Content-Type": c["content_type"],
        "Content-Type": "application/http; msgtype=response" if c["http"] else c["content_type"]}, block)


def _warc_start() -> bytes:
    return warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": "1970-01-01T00:00:00Z",
                        "Content-Type": "application/warc-fields"}, b"description: converted from ARC\r\nformat: WARC File Format 1.1\r\n")


def write_archives(rows: DataFrame, folder: str, record: Callable[[dict], bytes], start: Callable[[], bytes]) -> None:
    """Write each row as a record of an archive in ``folder``; ``start`` gives the first record of every archive."""
    def packed(batches):
        members, size = [], 0

        def archive() -> pa.RecordBatch:
            whole = b"".join([_member(start()), *members])
            return pa.RecordBatch.from_arrays([pa.array([whole], pa.binary())], ["archive"])

        for batch in batches:
            for k in range(batch.num_rows):
                members.append(_member(record(batch.slice(k, 1).to_pylist()[0])))
                size += len(members[-1])
                if size > ARCHIVE_BYTES:
                    yield archive()
                    members, size = [], 0
        if members:
            yield archive()

    # one row is one file; the writer ends it with the separator, and gzip readers pass over zeros
    rows.mapInArrow(packed, "archive binary").select(F.col("archive").cast("string")) \
        .write.option("maxRecordsPerFile", 1).option("lineSep", "\0").text(folder)


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


def write_warc(captures: DataFrame, folder: str) -> None:
    """Write captures as gzipped WARC files."""
    write_archives(captures, folder, _warc_capture, _warc_start)
