"""Scan every version of every file for secrets, each distinct content once.

A ledger remembers, by content hash, which rules in which version have already
seen a text and what they found. A scan reads only texts that some rule has not
seen, appends the new findings, and joins the ledger back to all paths, so a
secret is reported wherever its content ever appeared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that known texts are scanned again.

    Matches of ``pattern`` are taken from the left without overlap; those whose
    ``group`` has fewer than ``least`` characters are then dropped.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}/{self.version}"


# Assigned passwords and keys, cloud access keys, long hexadecimal strings; then web tokens and private-key headers.
# An assigned value takes all characters it can and is measured afterwards, so a short one isn't searched again.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("webtoken", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = f"blob string, found array<struct<rule:string,spans:{SPANS}>>"


def match_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive) of a rule's matches, in code points.

    Splitting at the matches gives the stretches between them. Adding up their
    lengths and those of the matches gives the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(F.coalesce(x["match"], F.lit("")))
        span = F.array(F.struct(begin.cast("long").alias("start"), end.cast("long").alias("end")))
        long_enough = F.length(F.coalesce(x["secret"], F.lit(""))) >= rule.least
        return F.struct(end.cast("long").alias("at"),
                        F.when(long_enough, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, start, step)["spans"]


def read_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger with one row per content; entries written twice count once."""
    return ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))


def _spans_of(kind: int, rule: Rule) -> Column:
    """A ledger entry's spans of one rule as (start, kind, end)."""
    own = F.flatten(F.transform(F.filter("found", lambda x: x["rule"] == rule.id), lambda x: x["spans"]))
    return F.transform(own, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def scan_versions(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings for all rows of ``versions`` (path, version, content), bringing the ledger up to date.

    Returns path, version, blob (SHA-256 of the content) and spans: an array of
    (start, kind, end), where kind is the position of its rule in ``rules``, in
    order. NULL content counts as empty. Repeated rows stay. The ledger is a
    Parquet folder, created when missing. A scan that is interrupted or repeated
    adds nothing wrong to it, because entries are found by content.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("content"), F.lit(""))
    hashed = versions.select("path", "version", F.sha2(text, 256).alias("blob"))
    # Appending nothing makes the folder if it isn't there.
    spark.range(0).select(F.from_json(F.lit(None).cast("string"), LEDGER).alias("x")).select("x.*").write.mode("append").parquet(ledger_path)
    seen = read_ledger(spark.read.schema(LEDGER).parquet(ledger_path)).select(
        "blob", F.transform("found", lambda x: x["rule"]).alias("seen"))
    # One place where each content can be read; contents that every rule has seen are left out.
    wanted = F.array(*[F.lit(r.id) for r in rules])
    unseen = (
        hashed.groupBy("blob").agg(F.min(F.struct("path", "version")).alias("at"))
        .join(seen, "blob", "left")
        .where(F.col("seen").isNull() | (F.size(F.array_except(wanted, "seen")) > 0))
        .select("blob", "seen", F.struct("at.path", "at.version").alias("at"))
    )
    texts = versions.select(F.struct("path", "version").alias("at"), text.alias("text"))
    fresh = texts.join(unseen, "at").where(F.sha2("text", 256) == F.col("blob"))
    found = [F.when(
        ~F.coalesce(F.array_contains("seen", rule.id), F.lit(False)),
        F.struct(F.lit(rule.id).alias("rule"), F.when(F.col("text").rlike(rule.pattern), match_spans(F.col("text"), rule))
                 .otherwise(F.array().cast(SPANS)).alias("spans")),
    ) for rule in rules]
    fresh.select("blob", F.array_compact(F.array(*found)).alias("found")).write.mode("append").parquet(ledger_path)

    ledger = read_ledger(spark.read.schema(LEDGER).parquet(ledger_path))
    spans = F.sort_array(F.flatten(F.array(*[_spans_of(k, rule) for k, rule in enumerate(rules)])))
    return hashed.join(ledger.select("blob", spans.alias("spans")), "blob")
