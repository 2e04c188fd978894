"""Prepare a text corpus for training: clean, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before kept and returns documents,
but for the last, which returns each document's place in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import classifier, mixing, near_duplicates, phrase_index, queries, token_files
from claimlens.llm.common import stored, stored_alone, without
from claimlens.session import run_dir
from claimlens.sources.tables import read_table

# Documents below this probability of being good text are dropped; doubtful ones stay.
LEAST_QUALITY = 0.5
PASSAGE_WORDS = 10


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = classifier.fit_on_labels(docs, labels, ~queries.held_out())
    return classifier.score_documents(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group that shares four fifths of its five-word shingles.

    Of rows that are equal in doc_id and text one stays, also where the doc_id is NULL.
    """
    groups = stored_alone(lambda: near_duplicates.near_duplicates(
        docs.select("doc_id", "text"), shingle_words=5, percent=80).select("doc_id", "component_id"), "groups")
    kept = without(docs, groups.where("doc_id != component_id").select("doc_id").distinct())
    unclear = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("doc_id").alias("_id"))
    if unclear.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    one = kept.join(unclear, same, "left_semi").withColumn("_text", F.sha2("text", 256)).dropDuplicates(["doc_id", "_text"])
    return kept.join(unclear, same, "left_anti").unionByName(one.drop("_text"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word passage of any benchmark item.

    Items of fewer words also stand in texts that have nothing to do with them.
    They only count where they make up more than half of a document.
    """
    items, texts = read_table(spark, sf_dir, "benchmark"), docs.select("doc_id", "text")
    words = phrase_index.phrase_words(F.col("text"))

    def leaking() -> DataFrame:
        long = phrase_index.find_phrases(texts, items.where(words >= PASSAGE_WORDS), PASSAGE_WORDS).where("size(spans) > 0").select("doc_id")
        short = items.where(words.between(1, PASSAGE_WORDS - 1))
        if short.isEmpty():
            return long.distinct()
        found = phrase_index.find_phrases(texts, short, PASSAGE_WORDS)
        mostly = found.where(2 * phrase_index.covered_words(F.col("spans")) > F.col("n_words"))
        return long.union(mostly.select("doc_id")).distinct()

    return without(docs, stored_alone(leaking, "leaks"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its target number of words."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the corpus, and where each document stands in them."""
    path = f"{run_dir(spark, 'corpus')}/blocks"
    return stored_alone(lambda: token_files.encode_corpus(docs, path, queries.tokenizer_file()).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")), "places")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
