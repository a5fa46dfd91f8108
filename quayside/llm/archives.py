"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a record about itself, whose second line names the
version of the record lines that follow.  Each record is such a line and as
many bytes as it declares.  The converter keeps these bytes and adds what WARC
asks for: identifiers, dates, record types and digests.  Of records with equal
payloads the first becomes a ``response``; the others become ``revisit``
records, which keep the HTTP headers and refer to it.

Archives may be gzip-compressed.  They are read one record at a time, so a
task needs room for one compressed archive and one record.  The payload is
what follows the HTTP headers, or the whole block if it has none.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_FIELDS = {
    1: "url ip date content_type length",
    2: "url ip date content_type status checksum location offset filename length",
}
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARC_INDEX = "archive string, offset bigint, rank bigint, digest string, bytes bigint, id string, url string, date string"
WARC_INDEX = "id string, type string, url string, date string, rank bigint, digest string, bytes bigint, refers_to_id string"


def opened(content: bytes) -> BinaryIO:
    """The archive as a stream, uncompressed."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream


def arc_records(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record but the one about the archive itself.

    Raises ``ValueError`` if the archive names an unknown version or ends within a record.
    """
    names = ARC_FIELDS[1].split()
    first = True
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        # A URL may hold spaces, so the fields after it are counted from the end.
        surplus = len(parts) - len(names)
        fields = dict(zip(names, [" ".join(parts[:surplus + 1]), *parts[surplus + 1:]] if surplus > 0 else parts))
        size = int(parts[-1])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"archive ends within the record at offset {offset}")
        if first and fields["url"].startswith("filedesc:"):
            version = int(block.split(b" ", 1)[0])
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version}")
            names = ARC_FIELDS[version].split()
        else:
            yield offset, fields, block
        first = False


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, blank line included, and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[:end + 4], block[end + 4:])


def header_value(headers: bytes, name: str) -> str | None:
    """The value of a header line, whatever the case of its name."""
    for line in headers.decode("utf-8", "replace").split("\r\n"):
        key, colon, value = line.partition(":")
        if colon and key.strip().lower() == name.lower():
            return value.strip()
    return None


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isdigit() else None


def _warc_date(date: str) -> str:
    """ISO form of a 14-digit date; missing digits are filled up to the start of the period."""
    digits = date + "00000101000000"[len(date):] if date.isdigit() and len(date) <= 14 else "19700101000000"
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def _record_id(archive: str, offset: int) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}"


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for row in range(batch.num_rows):
        yield tuple(column[row].as_py() for column in batch.columns)


def _table(rows: list[tuple], names: list[str], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(list(column), kinds.get(name, pa.string())) for name, column in zip(names, columns)], names)


_NUMBERS = {name: pa.int64() for name in ("offset", "rank", "bytes")}


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def arc_index(archives: DataFrame, rank_header: str) -> DataFrame:
    """One row for each record of the archives (``path``, ``content``): where it is, and digest and size of its payload."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in _rows(batch):
                rows = []
                for offset, fields, block in arc_records(opened(content)):
                    headers, payload = split_http(block)
                    rows.append((path, offset, _number(header_value(headers, rank_header)), hashlib.sha256(payload).hexdigest(),
                                 len(payload), _record_id(path, offset), fields["url"], _warc_date(fields["date"])))
                yield _table(rows, _names(ARC_INDEX), _NUMBERS)

    return archives.select("path", "content").mapInArrow(indexed, ARC_INDEX)


def _warc_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def convert_arc(spark: SparkSession, source: str, target: str, rank_header: str = "X-Capture-Number") -> None:
    """Write the records of all ARC archives in folder ``source`` as WARC archives to the new folder ``target``.

    Of records with equal payloads of at least 100 bytes, the one with the
    smallest number in the HTTP header ``rank_header`` is the response; without
    such numbers it is the first by date, archive and offset.
    """
    archives = spark.read.format("binaryFile").load(source).select("path", "content")
    index = arc_index(archives, rank_header)
    order = F.struct(F.coalesce("rank", F.lit(2 ** 63 - 1)), "date", "archive", "offset")
    originals = index.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min_by(F.struct("id", "url", "date"), order).alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = index.join(originals, "digest").where(F.col("id") != F.col("original.id")).groupBy("archive").agg(
        F.collect_list(F.struct("offset", "original.id", "original.url", "original.date")).alias("revisits"))

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        software = b"software: quayside\r\nformat: WARC File Format 1.1\r\n"
        about = [("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
                 ("Content-Type", "application/warc-fields")]
        yield pa.record_batch([pa.array([_warc_record(about, software)], pa.binary())], ["record"])
        for batch in batches:
            for path, content, revisits in _rows(batch):
                first = {row["offset"]: row for row in revisits or []}
                ready, size = [], 0
                for offset, fields, block in arc_records(opened(content)):
                    headers, payload = split_http(block)
                    original = first.get(offset)
                    kept = headers if original else block
                    http = bool(headers)
                    kind = "revisit" if original else "response" if http else "resource"
                    record = _warc_record([
                        ("WARC-Type", kind), ("WARC-Record-ID", f"<{_record_id(path, offset)}>"),
                        ("WARC-Date", _warc_date(fields["date"])), ("WARC-Target-URI", fields["url"]),
                        ("WARC-IP-Address", fields["ip"] if fields["ip"] not in ("0.0.0.0", "-") else None),
                        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
                        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(kept).hexdigest()}"),
                        ("WARC-Profile", REVISIT_PROFILE if original else None),
                        ("WARC-Refers-To", f"<{original['id']}>" if original else None),
                        ("WARC-Refers-To-Target-URI", original["url"] if original else None),
                        ("WARC-Refers-To-Date", original["date"] if original else None),
                        ("Content-Type", "application/http; msgtype=response" if http else fields["content_type"])], kept)
                    ready.append(record)
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.record_batch([pa.array(ready, pa.binary())], ["record"])
                        ready, size = [], 0
                yield pa.record_batch([pa.array(ready, pa.binary())], ["record"])

    files = archives.join(revisits.withColumnRenamed("archive", "path"), "path", "left").select("path", "content", "revisits")
    # Two line breaks end each WARC record, so records can be written as lines that end so.
    files.mapInArrow(converted, "record binary").select(F.col("record").cast("string").alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(target)


def warc_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Header lines and block of each record.  Raises ``ValueError`` if the archive is damaged."""
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start: {line[:40]!r}")
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b""):
            lines.append(line)
        headers = b"".join(lines)
        size = int(header_value(headers, "Content-Length") or 0)
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("archive ends within a record")
        yield headers, block


def read_warc(spark: SparkSession, folder: str, rank_header: str = "X-Capture-Number", payloads: bool = True) -> DataFrame:
    """One row for each captured record of the WARC archives in a folder.

    ``refers_to_id`` names the response of a revisit, whose digest is that of
    the full payload; its own payload is empty.  Raises if a stored payload
    doesn't match its digest.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (content,) in _rows(batch):
                rows, size = [], 0
                for headers, block in warc_records(opened(content)):
                    kind = header_value(headers, "WARC-Type")
                    if kind not in ("response", "resource", "revisit"):
                        continue
                    http, payload = split_http(block)
                    digest = (header_value(headers, "WARC-Payload-Digest") or "").removeprefix("sha256:")
                    if kind != "revisit" and digest != hashlib.sha256(payload).hexdigest():
                        raise ValueError(f"payload of {header_value(headers, 'WARC-Record-ID')} doesn't match its digest")
                    row = ((header_value(headers, "WARC-Record-ID") or "").strip("<>"), kind, header_value(headers, "WARC-Target-URI"),
                           header_value(headers, "WARC-Date"), _number(header_value(http, rank_header)), digest, len(payload),
                           (header_value(headers, "WARC-Refers-To") or "").strip("<>") or None)
                    rows.append((*row, payload) if payloads else row)
                    size += len(payload) * payloads
                    if size > 4 << 20:
                        yield _table(rows, names, kinds)
                        rows, size = [], 0
                yield _table(rows, names, kinds)

    schema = WARC_INDEX + ", payload binary" * payloads
    names, kinds = _names(schema), _NUMBERS | {"payload": pa.binary()}
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, schema)


def with_originals(records: DataFrame) -> DataFrame:
    """Add ``refers_to``, the rank of a revisit's response, and take the revisit's payload size from that response."""
    originals = records.where(F.col("type") != "revisit").select(
        F.col("id").alias("refers_to_id"), F.col("rank").alias("refers_to"), F.col("bytes").alias("_full"))
    return records.join(originals, "refers_to_id", "left").withColumn("bytes", F.coalesce("_full", "bytes")).drop("_full")


def archived_payloads(spark: SparkSession, source: str, target: str, rank_header: str = "X-Capture-Number") -> DataFrame:
    """Convert the ARC archives in ``source`` to WARC in ``target``, read these back and describe each record's payload.

    Columns: ``rank`` (from the HTTP header ``rank_header``), ``type``, ``digest``, ``bytes``, ``refers_to`` (a rank), ``url``, ``date``.
    """
    convert_arc(spark, source, target, rank_header)
    return with_originals(read_warc(spark, target, rank_header, payloads=False)) \
        .select("rank", "type", "digest", "bytes", "refers_to", "url", "date")
