"""Archives read back equal what was written, whichever records are asked for."""

import base64
import glob
import gzip
import hashlib

import pytest

from lendcraft.llm import warc

PAGES = [
    (1, "http://a/x", "<p>é</p>"), (2, "http://a/y", "same"), (3, None, "same"), (4, "http://b/ \n?q=1", ""), (5, "", None),
    (6, "http://c", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (7, "http://ü/", "same"), (7, "http://ü/", "same"), (8, "u", "x" * 500_000),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc"))
    pages = spark.createDataFrame(PAGES, "id long, url string, payload string").repartition(3).na.fill("", ["payload"])
    return warc.write_archives(warc.find_revisits(pages), folder), folder


def test_round_trip(archive):
    found = sorted((int(r.id), r.record_type, r.payload_bytes, r.payload_digest, r.refers_to) for r in warc.read_records(*archive).collect())
    largest = {}
    for i, _, text in PAGES:
        largest[text or ""] = max(i, largest.get(text or "", i))
    expected = []
    for i, _, text in PAGES:
        first = largest[text or ""]
        kind = ("response", None) if i == first else ("revisit", str(first))
        expected.append((i, kind[0], len((text or "").encode()), digest(text), kind[1]))
    assert found == sorted(expected, key=str) or found == sorted(expected)


def test_selected_records(archive):
    index, folder = archive
    found = {r.id: r.payload for r in warc.read_records(index.where("id in (1, 6, 8)"), folder).collect()}
    assert found == {str(i): bytearray(t.encode()) for i, _, t in PAGES if i in (1, 6, 8)}
    assert warc.read_records(index.where("false"), folder).collect() == []


def test_archives_are_plain_gzip_members(archive):
    whole = b"".join(gzip.open(f).read() for f in glob.glob(f"{archive[1]}/archives/*"))
    assert whole.count(b"WARC-Type: ") == len(PAGES)


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame(PAGES, "id long, url string, payload string").na.fill("", ["payload"])
    assert warc.find_revisits(pages, least_bytes=5).where("refers_to is not null").count() == 0
