"""WARC archives with an index written first, read back by coalesced byte ranges.

Writing gives one index row per record: archive, offset, length, URL and payload
digest. Reading selects index rows, sorts them by place and fetches neighbouring
records together. Archives hold one gzip member per record, as WARC readers expect.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcraft.sources.publish import publish_parquet

#: Records up to this many bytes apart are fetched in one read of at most so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: A task reads about this many bytes of archives.
TASK_BYTES = 128 << 20
#: A new archive begins once one has grown to this size.
ARCHIVE_BYTES = 1 << 30

_LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: int | str, url: str | None, payload: bytes, refers_to, captured_at: str) -> bytes:
    """One response record, or a revisit record that holds only the HTTP header."""
    revisit = refers_to is not None
    http = _LINE.join([
        "HTTP/1.1 200 OK", "Content-Type: text/html; charset=UTF-8", f"Content-Length: {len(payload)}", "", ""]).encode()
    block = http if revisit else http + payload
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:x-page:{record_id}>",
        f"WARC-Date: {captured_at}", *([f"WARC-Target-URI: {target}"] if target else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {_PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    return _LINE.join(head).encode("utf-8", "replace") + block + (2 * _LINE).encode()


def parse_record(record: bytes) -> dict:
    """Fields of a record; a response's length and digest are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(_LINE)[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    name = lambda field: fields[field][1:-1].removeprefix("urn:x-page:") if field in fields else None
    return {
        "id": name("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
        "payload_bytes": length if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "refers_to": name("WARC-Refers-To"), "payload": None if revisit else payload,
    }


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of equal payloads, all but the one with the largest id name that one.

    ``pages`` has columns id, url and payload. Payloads under ``least_bytes`` and
    rows that share the largest id refer to nothing.
    """
    digest = F.sha1("payload")
    light = pages.select("id", digest.alias("digest"), F.octet_length("payload").alias("size")).where(
        F.col("size") >= least_bytes)
    repeated = light.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = light.join(repeated, "digest").where("id != refers_to").select("id", "digest", "refers_to").distinct()
    return pages.withColumn("digest", digest).join(revisits, ["id", "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of id, url, payload and refers_to; return the index of all records.

    Archives go to ``folder``, which all executors share, under names that no
    other attempt uses, and the index lists only those of attempts that ended
    well. NULL payloads are empty, NULL URLs are left out of the record.
    """
    kind = pages.schema["id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(f"{folder}/archives")
        store.create_dir(root, recursive=True)
        sink, name, at = None, "", 0
        for batch in batches:
            places = []
            for i, url, payload, refers_to in zip(
                *(batch.column(c) for c in ("id", "url", "payload", "refers_to")), strict=True
            ):
                if sink is None or at > ARCHIVE_BYTES:
                    if sink is not None:
                        sink.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                content = payload.as_py() or b""
                packer = zlib.compressobj(5, zlib.DEFLATED, 31)
                record = format_record(i.as_py(), url.as_py(), content, refers_to.as_py(), captured_at)
                member = packer.compress(record) + packer.flush()
                sink.write(member)
                places.append((name, at, len(member), payload_digest(content)))
                at += len(member)
            archives, offsets, lengths, digests = zip(*places, strict=True) if places else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(archives, pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(digests, pa.string())],
                ["id", "url", "archive", "offset", "length", "digest"])
        if sink is not None:
            sink.close()

    rows = pages.select("id", "url", F.col("payload").cast("binary").alias("payload"), "refers_to")
    index = rows.mapInArrow(write, f"id {kind}, url string, archive string, offset long, length long, digest string")
    return publish_parquet(index, f"{folder}/index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` lists from the archives in ``folder``.

    Returns id and refers_to (as strings), record_type, url, payload_bytes and
    payload_digest, and the payload itself unless ``payloads`` is false; a
    revisit's payload is NULL.
    """
    kind = pa.schema([
        ("id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.string()), *([("payload", pa.binary())] if payloads else []),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(f"{folder}/archives")
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True))
            first = 0
            while first < len(places):
                archive, begin, length = places[first]
                end, last = begin + length, first + 1
                while last < len(places) and places[last][0] == archive and places[last][1] <= end + GAP_BYTES and (
                    places[last][1] + places[last][2] - begin <= READ_BYTES
                ):
                    end = max(end, places[last][1] + places[last][2])
                    last += 1
                with store.open_input_file(f"{root}/{archive}") as file:
                    content = file.read_at(end - begin, begin)
                records = [
                    parse_record(zlib.decompress(content[at - begin : at - begin + size], 31))
                    for _, at, size in places[first:last]
                ]
                yield pa.RecordBatch.from_pylist(records, kind)
                first = last

    columns = "id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string"
    spark, stored = index.sparkSession, index.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))
    placed = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions(
        "archive", "offset")
    return placed.mapInArrow(read, columns + ", payload binary" * payloads)
