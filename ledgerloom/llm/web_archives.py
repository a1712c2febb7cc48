"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file names the fields of its record headers in a version block, and every header ends with
the length of what follows.  The converter reads records by those fields and lengths and makes up
what WARC wants in addition: record identifiers, dates in its format, record types and digests.
Of captures with equal payloads the earliest is a response; the later ones are revisits that refer
to it and leave the payload out.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT_BYTES = 100  # a revisit record is no shorter than so small a payload
INDEX = "path string, number int, uri string, date string, record_id string, digest string, payload_bytes long"


@dataclass(frozen=True)
class Capture:
    uri: str
    ip: str
    date: str  # as in WARC: 2001-02-03T04:05:06Z
    content_type: str
    head: bytes  # HTTP status line and headers with the blank line after them; may be empty
    payload: bytes

    def digest(self) -> str:
        return hashlib.sha256(self.payload).hexdigest()

    def record_id(self, path: str, number: int) -> str:
        """The same identifier in every run; the place in the archive tells equal captures apart."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join((self.uri, self.date, path.rpartition('/')[2], str(number))))}>"


def unpacked(content: bytes) -> bytes:
    """The content of a gzip file of any number of members, or of a file that isn't compressed."""
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out) or content


def arc_captures(content: bytes) -> Iterator[Capture]:
    """Records of an ARC file of any version, in order.

    Each version block sets the header fields from there on.  Lines that are no header are skipped;
    a record that the file cuts short has what is there.
    """
    data, at, fields = unpacked(content), 0, []
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        at = end + 1
        length = line.rpartition(" ")[2]
        if not length.isdecimal():
            continue
        block = data[at:at + int(length)]
        at += int(length)
        if line.startswith("filedesc:"):
            fields = block.split(b"\n")[1].decode().split()
            continue
        header = dict(zip(fields, line.rsplit(" ", max(0, len(fields) - 1))))
        head, blank, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        d = header.get("Archive-date", "").ljust(14, "0")
        yield Capture(header.get("URL", ""), header.get("IP-address", ""), f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
                      header.get("Content-type", ""), head + blank, payload)


def warc_record(capture: Capture, record_id: str, first: dict | None) -> bytes:
    """A response record, or with ``first`` a revisit of that capture; the blank lines after it are left out."""
    block = capture.head + (b"" if first else capture.payload)
    fields = {
        "WARC-Type": "revisit" if first else "response", "WARC-Record-ID": record_id, "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri, "WARC-IP-Address": capture.ip,
        "WARC-Payload-Digest": f"sha256:{capture.digest()}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "X-Payload-Length": str(len(capture.payload)),  # readers ignore fields that they don't know
        "Content-Type": "application/http; msgtype=response" if capture.head else capture.content_type,
        "Content-Length": str(len(block))}
    if first:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": first["record_id"],
                   "WARC-Refers-To-Target-URI": first["uri"], "WARC-Refers-To-Date": first["date"]}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v), "\r\n"]).encode() + block


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record of a WARC file."""
    data, at = unpacked(content), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4:at]


def arc_to_warc(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Write a gzipped WARC file, or a few, for each ARC file in a folder.

    Payloads are read where they lie: only small descriptions of the captures are compared across
    files, and each file then gets the list of its own revisits.
    """
    arcs = spark.read.format("binaryFile").load(arc_folder).select("path", "content")

    def describe(batches):
        for batch in batches:
            for path, content in zip(*(batch.column(i) for i in range(2))):
                path = path.as_py()
                rows = [{"path": path, "number": i, "uri": c.uri, "date": c.date, "record_id": c.record_id(path, i),
                         "digest": c.digest(), "payload_bytes": len(c.payload)} for i, c in enumerate(arc_captures(content.as_py()))]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([
                        ("path", pa.string()), ("number", pa.int32()), ("uri", pa.string()), ("date", pa.string()),
                        ("record_id", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64())]))

    def convert(batches):
        for batch in batches:
            for path, content, revisits in zip(*(batch.column(i) for i in range(3))):
                path, first = path.as_py(), {r["number"]: r["first"] for r in revisits.as_py() or ()}
                for i, capture in enumerate(arc_captures(content.as_py())):
                    record = warc_record(capture, capture.record_id(path, i), first.get(i))
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["record"])

    captures = stored(arcs.mapInArrow(describe, INDEX), "captures").where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    firsts = (captures.groupBy("digest").agg(F.min(F.struct("date", "uri", "record_id")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    revisits = (captures.join(firsts, "digest").where("record_id != first.record_id")
                .groupBy("path").agg(F.collect_list(F.struct("number", "first")).alias("revisits")))
    records = arcs.join(revisits, "path", "left").mapInArrow(convert, "record binary")
    (records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_folder))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the WARC files in a folder.

    Length and digest are those of the whole payload, for a revisit as the record states them.
    """
    columns = ("record_type string, record_id string, uri string, date string, payload_bytes long, payload_digest string, "
               "refers_to string, refers_to_date string")
    names = [c.split()[0] for c in columns.split(", ")]

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in warc_records(content.as_py()):
                    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
                    revisit = fields["warc-type"] == "revisit"
                    rows.append((fields["warc-type"], fields["warc-record-id"], fields.get("warc-target-uri"), fields["warc-date"],
                                 int(fields["x-payload-length"]) if revisit else len(payload),
                                 fields["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
                                 fields.get("warc-refers-to"), fields.get("warc-refers-to-date")))
                kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, columns)
