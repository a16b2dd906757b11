"""Converting legacy ARC web archives to WARC.

An ARC file begins with a version block that names the fields of its header
lines: five in version 1, ten in version 2.  Each record is such a line and as
many bytes as it declares.  The converter reads them, and gives every record
what WARC asks for: an identifier, a date, a type and digests.  Captures whose
payload was seen before become ``revisit`` records that refer to the first one.
Bytes that belong to no readable record are kept as ``metadata`` records.

Archives are gzip files in a folder, read and written by Spark's own file
sources, so the folder may be in any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.sizing import join_unequal
from vigil.llm.components import durable

# Fields of a header line by the version in the first block.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
VERSIONS = {str(version).encode(): version for version in ARC_FIELDS}
DATE = re.compile("(?:19|20)[0-9]{10,12}")
LENGTH = re.compile("[0-9]{1,18}")
READ_BYTES = 1 << 18
REVISIT_FROM_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 << 20


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Head (with its blank line) and body of an HTTP response; other content is
    all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, body = block.partition(b"\r\n\r\n")
    return head + blank, body


class Replay:
    """Bytes of ``stream``, held from the last ``forget`` on, so that reading can
    go back to any place ``at`` since then."""

    def __init__(self, stream: io.BufferedIOBase):
        self.stream, self.held, self.at = stream, bytearray(), 0

    def more(self) -> bool:
        found = self.stream.read(READ_BYTES)
        self.held += found
        return bool(found)

    def read(self, size: int) -> bytes:
        while len(self.held) < self.at + size and self.more():
            pass
        start, self.at = self.at, min(self.at + size, len(self.held))
        return bytes(memoryview(self.held)[start : self.at])

    def readline(self) -> bytes:
        seen = self.at
        while (end := self.held.find(b"\n", seen)) < 0:
            seen = len(self.held)
            if not self.more():
                return self.read(seen - self.at)
        return self.read(end + 1 - self.at)

    def forget(self) -> None:
        del self.held[: self.at]
        self.at = 0


def arc_header(line: bytes, fields: tuple[str, ...], dated: bool = True) -> dict | None:
    """Fields of a header line; null if it is none.  Text within a broken record
    may look like one, so by default the date must be right as well."""
    text = line.decode("utf-8", "replace").rstrip("\r\n")
    if text.startswith("filedesc:"):
        # The version stands in the block, so its own line is split at every blank.
        values = text.split(" ")
        return dict(zip(ARC_FIELDS[1], [*values[:4], values[-1]])) if len(values) >= 5 and LENGTH.fullmatch(values[-1]) else None
    # The version block may be what is broken, so a dated line may be of any version.
    for names in (fields, *ARC_FIELDS.values()) if dated else (fields,):
        # A URL may hold blanks; the other fields may not.
        values = text.rsplit(" ", len(names) - 1)
        if len(values) == len(names) and LENGTH.fullmatch(values[-1]) and (not dated or DATE.fullmatch(values[2])):
            return dict(zip(names, values))
    return None


def read_arc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one ARC file: its version block as mime ``text/plain`` with a
    ``filedesc:`` URL, then the captures.

    A record is broken if its header line cannot be read, or if its declared
    length does not lead to the end of a line or of the file.  Reading goes on at
    the next line that is a header, and the bytes up to there are a record
    without URL and IP, dated like the one beside it.
    """
    source, fields, position, date = Replay(stream), ARC_FIELDS[1], 0, None
    while True:
        broken = source.at  # so many bytes held belong to no record
        line = source.readline()
        if not broken and line and not line.strip():
            source.forget()
            continue
        after = source.at
        header = arc_header(line, fields) or (None if broken else arc_header(line, fields, dated=False))
        if header:
            block = source.read(int(header["length"]))
            end = source.at
            following = source.readline()
            source.at = end
            about = header["url"].startswith("filedesc:")
            version = VERSIONS.get(block.split(b" ", 1)[0]) if about else None
            whole = len(block) == int(header["length"]) and (not following.strip() or arc_header(following, fields))
            if not whole or (about and not version):
                header = None
        if line and not header:
            source.at = after
            continue
        if broken:
            date = date or (header and header["date"])
            yield {"position": position, "url": None, "ip": None, "date": date, "mime": "application/octet-stream", "head": b"", "payload": bytes(source.held[:broken])}
            position += 1
        if not line:
            return
        source.forget()
        fields, date = ARC_FIELDS[version] if about else fields, header["date"]
        head, payload = (b"", block) if about else split_http(block)
        yield {k: header[k] for k in ("url", "ip", "date", "mime")} | {"position": position, "head": head, "payload": payload}
        position += 1


def read_warc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one WARC file: ``fields`` by lower-case name, head, payload."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        head, payload = split_http(stream.read(int(fields["content-length"])))
        yield {"fields": list(fields.items()), "head": head, "payload": payload}


def read_archives(spark: SparkSession, folder: str, reader, schema: pa.Schema, ddl: str) -> DataFrame:
    """Rows that ``reader`` finds in each archive of ``folder``, with its ``file``."""
    full = pa.schema([pa.field("file", pa.string()), *schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for record in reader(io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())))):
                    rows.append({"file": path.rsplit("/", 1)[-1], **record})
                    size += len(record["payload"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=full)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=full)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    return files.mapInArrow(run, f"file string, {ddl}")


def arc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ARC files in ``folder``."""
    text = [pa.field(n, pa.string()) for n in ("url", "ip", "date", "mime")]
    schema = pa.schema([pa.field("position", pa.int64()), *text, pa.field("head", pa.binary()), pa.field("payload", pa.binary())])
    return read_archives(spark, folder, read_arc, schema, "position long, url string, ip string, date string, mime string, head binary, payload binary")


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in ``folder``: ``fields`` (map by lower-case
    name), the HTTP ``head``, and the ``payload`` (empty for a revisit)."""
    schema = pa.schema([pa.field("fields", pa.map_(pa.string(), pa.string())), pa.field("head", pa.binary()), pa.field("payload", pa.binary())])
    return read_archives(spark, folder, read_warc, schema, "fields map<string, string>, head binary, payload binary")


def http_field(head: Column, name: str) -> Column:
    """Value of a field in an HTTP head; null if it has none."""
    found = F.regexp_extract(F.decode(head, "ISO-8859-1"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def convert_archives(spark: SparkSession, source: str, target: str, order: Column | None = None) -> None:
    """Writes the ARC files in folder ``source`` as WARC files to ``target``.

    Of captures with the same payload of at least 100 bytes, the first becomes a
    ``response`` and the others ``revisit`` records without the payload.  The
    first is that with the least ``order`` (an expression over the record; nulls
    come last), then the earliest date, URL and place.  Version blocks become
    ``warcinfo`` records, and the bytes of broken records ``metadata`` records.
    A capture that an archive holds twice is two records, one a revisit of the
    other.  A folder without archives, or with empty ones, gives no records.
    """
    found = arc_records(spark, source).withColumns(
        {
            "digest": F.sha2("payload", 256),
            "size": F.octet_length("payload"),
            "capture": ~F.coalesce(F.col("url").startswith("filedesc:"), F.lit(True)),
            "order": F.lit(None).cast("long") if order is None else order.cast("long"),
        }
    )
    hexed = F.sha2(F.concat_ws(" ", "file", F.col("position").cast("string"), "url", "date"), 256)
    parts = [F.substring(hexed, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    found = found.withColumn("record_id", F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">")))
    day = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    found = found.withColumn("day", day)

    place = F.struct(F.col("order").isNull().alias("unordered"), "order", "day", "url", "file", "position", "record_id")
    # Copies are told from first captures without their payloads.
    shared = durable(found.where((F.col("size") >= REVISIT_FROM_BYTES) & F.col("capture")).select("digest", "record_id", place.alias("place")))
    first = shared.groupBy("digest").agg(F.min("place").getField("record_id").alias("first_id"), F.count("*").alias("captures"))
    copies = join_unequal(shared, first.where("captures > 1"), "digest").where("first_id <> record_id")
    joined = found.join(copies.select("record_id", "first_id"), "record_id", "left")
    again = F.col("first_id").isNotNull()

    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.octet_length("head") > 0
    lines = [
        ("WARC-Type", F.when(again, "revisit").when(F.col("capture"), "response").when(F.col("url").isNull(), "metadata").otherwise("warcinfo")),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("day")),
        ("WARC-Target-URI", F.when(F.col("capture"), F.col("url"))),
        ("WARC-IP-Address", F.when(F.col("capture"), F.col("ip"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Payload-Length", F.col("size").cast("string")),
        ("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.col("first_id")),
        ("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in lines), F.lit("\r\n"))
    # The text writer ends each record with the last line feed.
    record = F.concat(F.encode(head, "UTF-8"), block, F.encode(F.lit("\r\n\r"), "UTF-8"))
    joined.select(record.cast("string").alias("value")).write.option("compression", "gzip").text(target)


def capture_report(spark: SparkSession, folder: str, number_field: str) -> DataFrame:
    """What the WARC files in ``folder`` hold for each capture.  Captures are
    named by the number in the HTTP field ``number_field``; broken records have none.
    Size and digest are those of the payload found; a ``revisit`` has none, so its
    fields tell them."""
    kind = F.col("fields")["warc-type"]
    again = kind == "revisit"
    records = warc_records(spark, folder).where(kind != "warcinfo")
    captures = durable(
        records.select(
            http_field(F.col("head"), number_field).cast("long").alias("page_id"),
            F.when(again, F.col("fields")["warc-payload-length"].cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
            F.when(again, F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
            kind.alias("record_type"),
            F.col("fields")["warc-record-id"].alias("record_id"),
            F.col("fields")["warc-refers-to"].alias("refers_to_record"),
        )
    )
    revisits = captures.where("record_type = 'revisit'")
    responses = captures.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"))
    named = join_unequal(revisits, responses, "refers_to_record", "left")
    others = captures.where("record_type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("long"))
    return named.unionByName(others).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
