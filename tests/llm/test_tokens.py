"""Encoding, decoding and counting against the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendcraft.llm.bpe import decode, encode, encoder
from lendcraft.llm.token_counts import token_count

ODD = [
    None, "", "a", "aaaaaaaaaaaaaaaaa aaa", "  x \n\n y\t ", "<|endoftext|>a<|endoftext|><|endoftext|> b", "<|endoftext",
    "I'll we'd 'tis it's", "\x1c\x1d a\x85b\xa0c\u3000", "１２ ² Ⅷ é e\u0301 ﬁ", "😀👩‍👩‍👧 नमस्ते", "x" * 20_000, "word " * 30_000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text(path, library, text):
    ids, ends = encoder(path).encode([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder(path).vocabulary.decode(ids, ends) == [text]


def test_columns_on_odd_texts(documents, path, library):
    df = documents(ODD + ODD).withColumn("ids", encode("text", path))
    rows = df.withColumn("back", decode("ids", path)).withColumn("n", token_count("text", path)).orderBy("doc_id").collect()
    assert len(rows) == 2 * len(ODD)
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n, row.back) == (expected, len(expected), row.text or "")


def test_empty_table(documents, spark, path):
    df = spark.createDataFrame([], "text string")
    assert df.select(encode("text", path), token_count("text", path)).collect() == []
