"""Text quality rules per document, judged also per host.

A document fails when a rule on its own text fails. Failures are then counted
per host. A host with few documents says little about itself, so its failure
rate is drawn towards the corpus by a beta prior fitted to all hosts. Documents
of hosts that mostly fail are dropped too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import SPACES, WORD, stored
from claimlens.session import join_small

NOT_SYMBOL = r"[^#*$%&|<>]+"
WINDOW = 3


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, F.lit(pattern), F.lit(""))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and source with the counts that the rules read.

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words inside
    3-word windows that occur at least twice in the text). NULL and empty texts
    have zero everywhere.

    Repeated windows are found inside each row: a window becomes its 64-bit hash
    and its position. After sorting, equal windows are neighbours and still know
    their positions.
    """
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)))
    rows = rows.withColumn("n_words", F.size("_words").cast("long"))
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(WORD))
    rows = rows.select(
        "*", lines.alias("_lines"),
        _length_without(F.col("_text"), SPACES).alias("word_chars"),
        _length_without(F.col("_text"), NOT_SYMBOL).alias("n_symbols"),
    )
    word = lambda i: F.get("_words", i)
    keys = F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
        lambda i: F.struct(F.xxhash64(*[word(i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")),
    )
    rows = rows.withColumn("_keys", F.when(F.col("n_words") > WINDOW, F.sort_array(keys)))
    same = lambda key, i: F.coalesce(key["hash"] == F.get("_keys", i)["hash"], F.lit(False))
    twice = F.filter("_keys", lambda key, i: same(key, i - 1) | same(key, i + 1))
    rows = rows.withColumn("_at", F.coalesce(F.sort_array(F.transform(twice, lambda key: key["at"])), F.array().cast("array<int>")))
    covered = F.transform("_at", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - at, F.lit(WINDOW))))
    return rows.select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
    )


def base_failed(least_words: int = 50, most_repeated: int = 50) -> Column:
    """Too few words, or more than ``most_repeated`` percent of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def host_verdicts(measures: DataFrame, failed: Column, most_failed: float) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict.

    The prior's mean is the corpus failure rate, and its weight comes from how
    far the hosts' rates differ beyond chance (method of moments). If they
    don't differ, every host gets the corpus rate. Documents without a host
    form no host.
    """
    hosts = stored(measures.where(F.col("source").isNotNull()).groupBy(F.col("source").alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(failed).alias("n_failed")), "host-failures")
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("f"), F.count(F.lit(1)).alias("k"),
                      F.sum(F.col("n_docs") * F.col("n_docs")).alias("nn")).first()
    n, k = total["n"] or 0, total["k"]
    mean = (total["f"] or 0) / n if n else 0.0
    spread = hosts.agg(F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean)
    room = n - total["nn"] / n if n else 0.0
    between = max(0.0, (spread - (k - 1) * chance) / room) if room > 0 else 0.0
    weight = max(0.0, chance / between - 1) if between > 0 else 1e9
    rate = (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight)
    return hosts.select("host", "n_docs", "n_failed", rate.alias("host_rate"), (rate <= most_failed).alias("host_kept"))


def judge_documents(docs: DataFrame, most_failed: float = 0.5) -> DataFrame:
    """Measures and verdict of each document.

    ``kept`` is false if the document fails its own rules, or if more than
    ``most_failed`` of its host's documents do, after shrinking. A document
    without a host is judged by its own rules alone. Repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    measures = stored(text_measures(docs), "text-measures")
    failed = base_failed()
    hosts = host_verdicts(measures, failed, most_failed).select("host", "host_rate", "host_kept")
    judged = join_small(measures, hosts, F.col("source") == F.col("host"))
    return judged.select(
        *[c for c in measures.columns if c != "source"], failed.alias("base_failed"), "host_rate",
        (~failed & F.coalesce("host_kept", F.lit(True))).alias("kept"),
    )
