"""The operators applied to whole tables, one result row per document, page or query.

Every function takes (spark, folder of Parquet tables). Digests stand for long
outputs, so that results can be compared without carrying texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft.llm import bpe, decontamination, language_model, near_duplicates, quality_rules, reply_trees, token_counts
from lendcraft.llm import topk_search, toxicity, url_templates, warc
from lendcraft.llm.url_templates import Rule
from lendcraft.sources.tables import table_path
from lendcraft.sources.workspace import run_folder

TOKEN_LIMIT = 1024

URL_RULES = [
    Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out(parts: int):
    """Whether a document belongs to the fold kept out of learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = _table(spark, root, "documents")
    model = toxicity.train(docs, _table(spark, root, "labels").where(~_held_out(5)))
    scored = docs.select("doc_id", _held_out(5).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads as revisits, and read all records back."""
    pages = _table(spark, root, "pages").select(
        F.col("page_id").alias("id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    folder = run_folder(spark, "warc")
    index = warc.write_archives(warc.find_revisits(pages), folder)
    return warc.read_records(index, folder, payloads=False).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    found = topk_search.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, by rule or by its path template."""
    judged = url_templates.judge_urls(_table(spark, root, "pages"), URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "purity")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and digest both results.

    Ids are digested as little-endian unsigned 32-bit integers. Both steps take a
    slice of texts at a time, so no column of ids is ever held.
    """
    path = default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe.encoder(path)
        digest = lambda content: hashlib.sha256(content).hexdigest()
        for batch in batches:
            done = 0
            for texts in bpe.slices(batch.column("text")):
                ids, ends = coder.encode(texts)
                decoded, numbers = coder.vocabulary.decode(ids, ends), ids.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, len(texts)), pa.array(ends[1:] - ends[:-1]),
                        pa.array([digest(numbers[i:j].tobytes()) for i, j in zip(ends[:-1], ends[1:], strict=True)]),
                        pa.array([digest(text.encode()) for text in decoded]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                done += len(texts)

    return _table(spark, root, "documents").select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _read_back(formatted: pa.Array, loss_spans: pa.Array) -> pa.Array:
    """Digests of the turns and of the text under the loss mask, parsed from formatted conversations."""
    rows = []
    for text, spans in zip(formatted.to_pylist(), loss_spans.to_pylist(), strict=True):
        turns = reply_trees.parse_turns(text)
        loss = "".join(reply_trees.unescape(text[s["start"] : s["end"]]) for s in spans)
        whole = "".join(f"{role}\n{content}\n" for role, content in turns)
        rows.append({
            "n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(loss),
            "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
    return pa.array(rows, pa.struct([
        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64())]))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format flat conversations for chat training and digest what reading them back gives."""
    replies = reply_trees.replies_in_order(conversations, "conv_id", ["turn", "role", "text"])
    chats = reply_trees.format_paths(replies)
    read = F.arrow_udf(
        _read_back, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return chats.select(F.col("root.key").alias("conv_id"), read("formatted", "loss_spans").alias("read")).select("conv_id", "read.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))


def document_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model learnt outside the held-out tenth."""
    scores = language_model.score_texts(_table(spark, root, "documents"), ~_held_out(10))
    return scores.select(
        F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds the context length."""
    counted = _table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count("text", default_tokenizer()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, over pairs of words."""
    groups = near_duplicates.near_duplicates(_table(spark, root, "documents"), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of words, symbols and repetition in every document, and whether it passes all quality rules."""
    judged = _table(spark, root, "documents").select("doc_id", quality_rules.judge("text").alias("quality"))
    base = [rule.name for rule in quality_rules.BASE_RULES]
    return judged.select(
        "doc_id", *(f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.arrays_overlap("quality.broken", F.array(*map(F.lit, base))).alias("base_failed"),
        (F.size("quality.broken") == 0).alias("kept"), F.col("quality.broken").alias("broken_rules"))
