"""URL rules kept in a cascade of Bloom filters.

A Bloom filter may take an unlisted key for a listed one. Since every key that
will ever be asked about is known (the corpus is complete), the keys wrongly
taken by the first filter can be stored in a second one, the listed keys wrongly
taken by the second in a third, and so on until nothing is left over. The
cascade then answers exactly, and a lookup is a few bit tests, not a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored

# Largest filter in bytes. A level needs about 1.2 bytes a key, so this holds tens of millions of rules.
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class Level:
    """One Bloom filter: 64-bit words, number of bits and of probes, and a salt."""

    words: tuple[int, ...]
    bits: int
    probes: int
    salt: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.salt), F.lit(p)), F.lit(self.bits)) for p in range(self.probes)]

    def may_hold(self, key: Column) -> Column:
        text = "[" + ",".join(map(str, self.words)) + "]"
        words = F.from_json(F.lit(text), "array<bigint>")  # folded into one constant by the optimizer
        hit = F.lit(True)
        for at in self.positions(key):
            word = F.get(words, F.floor(at / 64).cast("int"))
            bit = F.call_function("shiftright", word, (at % 64).cast("int")).bitwiseAND(F.lit(1).cast("long"))
            hit = hit & (bit == 1)
        return hit


def _level(keys: DataFrame, n: int, wrong: float, salt: int) -> Level:
    """A filter over ``n`` keys that takes about the share ``wrong`` of other keys for its own."""
    probes = max(1, round(-math.log2(wrong)))
    bits = 64 * max(1, math.ceil(n * probes / math.log(2) / 64))
    if bits > 8 * MAX_FILTER_BYTES:
        raise ValueError(f"{n} keys need a filter of {bits // 8} bytes; the limit is {MAX_FILTER_BYTES}")
    empty = Level((), bits, probes, salt)
    at = keys.select(F.explode(F.array(*empty.positions(F.col("key")))).alias("at"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    # At most bits / 64 rows reach the driver, which the limit above bounds.
    rows = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(one).alias("value")).collect()
    found = {r["word"]: r["value"] for r in rows}
    return Level(tuple(found.get(i, 0) for i in range(bits // 64)), bits, probes, salt)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the listed keys from all other keys of ``universe`` exactly.

    Both frames have a column ``key``; NULL keys are ignored and repeats count
    once. Only filters and counts reach the driver. Nothing listed gives an
    empty cascade.
    """
    inside = listed.where("key is not null").distinct()
    # The one comparison of keys happens here, while building; lookups need none.
    outside = universe.where("key is not null").distinct().join(inside, "key", "left_anti")
    levels: list[Level] = []
    n_in, n_out = inside.count(), outside.count()
    while n_in:
        # The first level leaves over about as many keys as are listed, however large the universe; later ones halve them.
        wrong = 0.5 if levels else min(0.5, n_in / max(1, n_out))
        level = _level(inside, n_in, wrong, len(levels))
        levels.append(level)
        left = stored(outside.where(level.may_hold(F.col("key"))), "filter-left-over")
        inside, outside = left, inside
        n_in = left.count()
    return levels


def is_listed(cascade: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed: the first filter without it decides."""
    answer = F.lit(len(cascade) % 2 == 1)
    for i, level in reversed(list(enumerate(cascade))):
        answer = F.when(level.may_hold(key), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for NULL or a text without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """page_id with host, path, the longest fitting rule and its verdict.

    ``rules`` are (verdict, host and path) pairs, such as ("block", "example.org/es/").
    A rule fits its host and all subdomains if the path starts with the rule's. If a
    rule is given twice, the last one holds. Where no rule fits, ``rule`` is NULL and
    the verdict is ``default``. One cascade holds the blocked keys and one the
    allowed ones. The keys asked about are the few ends of a host and beginnings of
    a path that are as long as those of some rule.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    last = {rule: verdict for verdict, rule in rules}
    shapes = sorted({(len(r.partition("/")[0].split(".")), len(r) - len(r.partition("/")[0])) for r in last})
    keys = [F.when(
        (F.size(F.split("host", r"\.", -1)) >= labels) & (F.length("path") >= length),
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
    ) for labels, length in shapes]
    parts = parts.withColumn("_keys", F.array_compact(F.array(*keys)) if keys else F.array().cast("array<string>"))
    universe = stored(parts.select(F.explode("_keys").alias("key")).distinct(), "url-keys")
    listed = lambda v: F.array(*[F.lit(r) for r, x in last.items() if x == v]).cast("array<string>")
    cascades = {v: build_cascade(spark.range(1).select(F.explode(listed(v)).alias("key")), universe) for v in ("allow", "block")}
    blocked = lambda key: is_listed(cascades["block"], key)
    fits = F.filter("_keys", lambda key: blocked(key) | is_listed(cascades["allow"], key))
    longest = F.array_max(F.transform(fits, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))["key"]
    ruled = parts.select("page_id", "host", "path", longest.alias("rule"))
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(blocked(F.col("rule")), "block").otherwise("allow")
    return ruled.withColumn("verdict", verdict)
