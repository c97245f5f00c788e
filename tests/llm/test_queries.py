"""The corpus queries return one row per row of their table, with digests that plain Python confirms."""

import hashlib
import os
import re

import pytest

from lendcraft.llm import queries
from lendcraft.llm.bpe import encode_documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@pytest.fixture(scope="module")
def table(spark):
    return lambda root, name: {r[0]: r for r in spark.read.parquet(f"{root}/{name}.parquet").collect()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_queries_agree(spark, odd_root, table):
    docs = table(odd_root, "documents")
    trips = {r.doc_id: r for r in queries.token_round_trip(spark, odd_root).collect()}
    counts = {r.doc_id: r for r in queries.document_token_counts(spark, odd_root).collect()}
    assert set(trips) == set(counts) == set(docs)
    for doc_id, doc in docs.items():
        assert trips[doc_id].decoded_sha256 == digest(doc.text or "")
        assert trips[doc_id].n_tokens == counts[doc_id].n_tokens
        assert counts[doc_id].n_bytes == len((doc.text or "").encode())


def test_encoded_documents_decode_to_their_texts(spark, documents):
    encoded = encode_documents(documents(["Plain text.", None, "", "Ünï 🙂 \n\t"]).withColumnRenamed("score", "n_tokens"), "text", queries.default_tokenizer())
    assert encoded.columns == ["doc_id", "id", "token_ids", "n_tokens", "round_trip"]
    rows = sorted(encoded.collect())
    assert [r.round_trip for r in rows] == [True] * 4
    assert [len(r.token_ids) for r in rows] == [r.n_tokens for r in rows]
    assert rows[1].n_tokens == rows[2].n_tokens == 0


def test_quality_of_documents(spark, odd_root, table):
    docs = table(odd_root, "documents")
    rows = queries.document_quality(spark, odd_root).collect()
    assert len(rows) == len(docs)
    for row in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", docs[row.doc_id].text or ""))
        assert row.n_words == n
        assert row.base_failed == (n < 20 or 100 * row.n_repeat_words > 30 * n)
        assert row.kept == (not row.broken_rules)


def test_toxicity_and_url_verdicts(spark, odd_root, table):
    scored = queries.document_toxicity(spark, odd_root).collect()
    assert {r.doc_id for r in scored} == set(table(odd_root, "documents"))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    pages = table(odd_root, "pages")
    verdicts = queries.url_verdicts(spark, odd_root).collect()
    assert {r.page_id for r in verdicts} == set(pages)
    for row in verdicts:
        address = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[row.page_id].url or "")
        assert (row.host, row.path) == ((address[1].lower(), address[2]) if address else ("", ""))
        assert row.verdict in ("allow", "block")
