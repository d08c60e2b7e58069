"""Convert ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of all its record
headers; version 1 has five, version 2 ten. Each record then gives its length,
by which the next one is found. WARC records need more than ARC ones hold: the
identifier, the ISO timestamp, the record type and the payload digest are made
from address, date, place in the archive and content.

Files are read through Spark's binary source, so they may lie in any store that
Spark reaches, and are unpacked record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.llm.textblock import use_small_batches

_RECORD = (
    "archive string, position long, url string, ip string, date string, content_type string, "
    "http_head binary, payload binary, payload_digest string, item long"
)


class ArcRecord(NamedTuple):
    """A record of an ARC file, its body parted into HTTP head and payload."""

    archive: str
    position: int
    url: str | None
    ip: str | None
    date: str | None
    content_type: str | None
    http_head: bytes
    payload: bytes
    payload_digest: str
    item: int | None


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _http_parts(body: bytes) -> tuple[bytes, bytes]:
    """Head, with its closing empty line, and payload of an HTTP response; no head where there is none."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    head, mark, payload = body.partition(b"\r\n\r\n")
    return (head + mark, payload) if mark else (b"", body)


def _header(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n"):
        key, mark, value = line.partition(b":")
        if mark and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``position, header fields, body`` of each record after the version block.

    The version block's last line names the header fields; they are split from
    the right, since only the address may hold blanks.
    """
    stream = _opened(content)
    opening = stream.readline()
    if not opening.strip():
        return
    block = stream.read(int(opening.split()[-1]))
    version, names = block.decode("latin-1").splitlines()[:2]
    if version.split()[0] not in ("1", "2"):
        raise ValueError(f"unknown ARC version block: {version!r}")
    fields = [name.lower() for name in names.split()]
    while line := stream.readline():
        if line.strip():
            position = stream.tell() - len(line)
            values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
            header = dict(zip(fields, values))
            body = stream.read(int(header["archive-length" if "archive-length" in header else "length"]))
            yield position, header, body


def _parsed(path: str, content: bytes, item_header: str | None) -> Iterator[ArcRecord]:
    archive = path.rsplit("/", 1)[-1]
    for position, header, body in arc_records(content):
        head, payload = _http_parts(body)
        item = _header(head, item_header) if item_header else None
        yield ArcRecord(
            archive, position, header.get("url"), header.get("ip-address"), header.get("archive-date"),
            header.get("content-type"), head, payload, payload_digest(payload), int(item) if item else None,
        )


def read_arc(spark: SparkSession, folder: str, item_header: str | None = None) -> DataFrame:
    """Records of all ARC files in a folder, plain or gzipped.

    ``item`` is the number in the HTTP header named ``item_header``, for
    archives whose crawler left one, else NULL. Empty files hold no record; an
    unknown version or a broken length raises an error.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for rows in _portions(_parsed(path, content, item_header), lambda record: len(record.payload)):
                    yield pd.DataFrame(rows, columns=ArcRecord._fields).astype({"item": "Int64"})

    return _files(spark, folder).mapInPandas(parse, _RECORD)


def _portions(items: Iterator, size, limit: int = 8 << 20) -> Iterator[list]:
    """Runs of items of about ``limit`` bytes in all."""
    run, total = [], 0
    for item in items:
        run.append(item)
        total += size(item)
        if total > limit:
            yield run
            run, total = [], 0
    if run:
        yield run


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content``, one row per file; Python gets files one by one where they are large."""
    use_small_batches(spark)
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def _record_id(archive: str, position: int) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{position}").urn


def _warc_record(record: ArcRecord, first_id: str | None) -> bytes:
    stamp = (record.date or "").ljust(14, "0")
    body = record.http_head if first_id else record.http_head + record.payload
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if first_id else 'response'}",
        f"WARC-Record-ID: <{_record_id(record.archive, record.position)}>",
        f"WARC-Date: {stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
        f"WARC-Target-URI: {record.url or ''}",
        f"WARC-Payload-Digest: sha1:{record.payload_digest}",
        "Content-Type: application/http; msgtype=response" if record.http_head else f"Content-Type: {record.content_type}",
        f"Content-Length: {len(body)}",
    ]
    if record.ip:
        lines.append(f"WARC-IP-Address: {record.ip}")
    if first_id:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{first_id}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body


def _revisits(spark: SparkSession, folder: str, item_header: str | None, min_bytes: int) -> DataFrame:
    """``path, links``: for each archive the places of its revisits and of the responses they repeat.

    Payloads are compared by digest; only places, digests and items leave the archives.
    """

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = [
                    (path, r.archive, r.position, r.payload_digest, r.item)
                    for r in _parsed(path, content, item_header) if len(r.payload) >= min_bytes
                ]
                columns = ["path", "archive", "position", "digest", "item"]
                yield pd.DataFrame(rows, columns=columns).astype({"item": "Int64"})

    narrow = "path string, archive string, position long, digest string, item long"
    known = _files(spark, folder).mapInPandas(places, narrow).checkpoint()
    own = F.struct("archive", "position")
    order = F.struct(F.col("item").isNull(), "item", "archive", "position")
    firsts = known.groupBy("digest").agg(F.min_by(own, order).alias("first"))
    repeated = known.join(firsts, "digest").where(own != F.col("first"))
    return repeated.groupBy("path").agg(F.collect_list(F.struct("position", "first")).alias("links"))


def convert_archives(
    spark: SparkSession, arc_folder: str, warc_folder: str, item_header: str | None = None, min_revisit_bytes: int = 0
) -> None:
    """Write all ARC files of a folder (:func:`read_arc`) as gzipped WARC files.

    Among records with equal payloads of at least ``min_revisit_bytes``, the
    one with the smallest ``item``, then archive and position, is the response;
    the others become revisits that refer to it and leave the payload out. The
    archives are read twice, first for the digests and then record by record with
    the links found; no payload is ever sent between tasks.
    """
    links = _revisits(spark, arc_folder, item_header, min_revisit_bytes)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content, found in zip(batch["path"], batch["content"], batch["links"]):
                firsts = {} if found is None else {f["position"]: _record_id(**f["first"]) for f in found}
                records = (_warc_record(r, firsts.get(r.position)) for r in _parsed(path, content, item_header))
                for rows in _portions(records, len):
                    yield pd.DataFrame({"record": rows})

    linked = _files(spark, arc_folder).join(links, "path", "left").mapInPandas(render, "record binary")
    # The text sink writes the bytes as they are; a record ends with two line ends.
    lines = linked.select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and body of each record of a WARC file."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        header: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        yield header, stream.read(int(header["content-length"]))


def read_warc(spark: SparkSession, folder: str, item_header: str | None = None) -> DataFrame:
    """``record_id, record_type, url, date, payload_digest, refers_to, payload, item`` of all WARC records.

    ``payload`` is NULL for revisits, whose payload is that of the record named
    by ``refers_to``.
    """
    schema = (
        "record_id string, record_type string, url string, date string, payload_digest string, "
        "refers_to string, payload binary, item long"
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for header, body in warc_records(content):
                    head, payload = _http_parts(body)
                    item = _header(head, item_header) if item_header else None
                    revisit = header["warc-type"] == "revisit"
                    rows.append(
                        (
                            header["warc-record-id"].strip("<>"), header["warc-type"], header.get("warc-target-uri"),
                            header.get("warc-date"), header.get("warc-payload-digest", "").removeprefix("sha1:"),
                            header["warc-refers-to"].strip("<>") if revisit else None,
                            None if revisit else payload, int(item) if item else None,
                        )
                    )
                    size += len(body)
                    if size > 8 << 20:
                        yield pd.DataFrame(rows, columns=names).astype({"item": "Int64"})
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"item": "Int64"})

    return _files(spark, folder).mapInPandas(parse, schema)


def archive_index(records: DataFrame) -> DataFrame:
    """``item, payload_bytes, payload_digest, record_type, refers_to`` of WARC records.

    ``refers_to`` is the item of the response that a revisit repeats, and
    ``payload_bytes`` the length of the full payload in both cases.
    """
    narrow = records.select(
        "record_id", "record_type", "payload_digest", "refers_to", "item", F.length("payload").cast("long").alias("bytes")
    )
    responses = narrow.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("item").alias("first_item"), F.col("bytes").alias("first_bytes")
    )
    return narrow.join(responses, "refers_to", "left").select(
        "item", F.coalesce("bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("first_item").alias("refers_to"),
    )
