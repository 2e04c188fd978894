"""Corpus jobs on a folder of tables: documents, labels, pages, benchmark and conversations."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import alignment, chat, classifier, minhash, mixing, near_duplicates, passages, phrase_index, quality_rules, secret_scan, token_files, url_filter
from claimlens.llm.common import stored
from claimlens.session import run_dir
from claimlens.sources.tables import read_table

# Kinds of secrets counted one by one; the scan knows more.
BASE_KINDS = ("assign", "access", "hex")
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]
GOOD_SCORE = 0.7


def held_out() -> Column:
    """A fixed quarter of the documents, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names; by default the one used for training files."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word passages of the benchmark, and which items they are from."""
    found = phrase_index.find_phrases(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = phrase_index.covered_words(F.col("spans"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        "n_near",
    )


def _span_list(spans: Column) -> Column:
    kinds = F.array(*[F.lit(r.kind) for r in secret_scan.RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts per base kind, their places as a digest, and all places."""
    docs = read_table(spark, data_dir, "documents")
    versions = docs.select(F.col("doc_id").alias("path"), F.lit(1).alias("version"), F.col("text").alias("content"))
    found = secret_scan.scan_versions(versions, f"{run_dir(spark, 'secrets')}/ledger")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        F.col("path").alias("doc_id"), *[count(k).alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)],
        F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that holds one and a half times the corpus at weights 5, 2, 1."""
    sizes, plan = mixing.mixing_plan(read_table(spark, data_dir, "documents"))
    mixed = mixing.copies(sizes.withColumnRenamed("source", "_source"), plan)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into compressed token files and report each document as read back from them."""
    docs = read_table(spark, data_dir, "documents")
    read = token_files.encode_corpus(docs, f"{run_dir(spark, 'tokens')}/blocks", tokenizer_file())
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write all conversations as chat transcripts, read them back and digest turns and learned texts."""
    threads = stored(chat.format_threads(chat.thread_rows(conversations)), "transcripts")
    turns = chat.read_turns(F.col("formatted"))
    learned = F.array_join(chat.read_learned(F.col("formatted"), F.col("loss")), "")
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return threads.select(
        F.col("tree").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, learned from a part of the labels; the rest is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = classifier.fit_on_labels(docs, labels, ~held_out())
    scored = classifier.score_documents(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and allow or block verdict of every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document with the verdict of its own rules and of its source's record."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document already stands earlier in the corpus, and a digest of what is left."""
    cleaned = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    docs = read_table(spark, data_dir, "documents")
    return alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles, and which one of each to keep."""
    found = minhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
