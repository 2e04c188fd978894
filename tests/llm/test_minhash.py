"""Near duplicates by signatures against a comparison of all sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import minhash
from tests.llm import brute

RNG = np.random.default_rng(8)
WORDS = [f"w{i}" for i in range(400)]


def edited(words, n):
    """The words with n of them replaced."""
    out = list(words)
    for i in RNG.choice(len(out), n, replace=False):
        out[i] = f"x{RNG.integers(1 << 30)}"
    return out


def texts():
    bases = [list(RNG.choice(WORDS, n)) for n in (4, 30, 90, 200, 200, 2_500)]
    near = [edited(b, int(k)) for b in bases for k in RNG.integers(0, max(2, len(b) // 25), 25)]
    # A template that many texts fill in differently, most of them just not similar enough.
    filled = [edited(bases[3], int(k)) for k in RNG.integers(5, 14, 60)]
    odd = [None, "", " \n", "one", "One", "two words", "TWO WORDS", "a b a b a b a b", "a b a b"]
    return [*odd, *[" ".join(w) for w in bases + near + filled], " ".join(bases[1]).upper()]


@pytest.mark.parametrize("block", [1 << 20, 900])
@pytest.mark.parametrize("hot_share", [1000, 3])
def test_groups_equal_comparing_all_sets(spark, monkeypatch, block, hot_share):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(minhash, "HOT_SHARE", hot_share)
    rows = list(enumerate(texts()))
    given = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, row int, content string").repartition(4)
    found = minhash.near_duplicates(given, 3, 85)
    assert sorted(map(tuple, found.collect())) == sorted(brute.similar(rows, 3, 85))


def test_repeated_and_missing_ids(spark):
    text = " ".join(WORDS[:50])
    rows = [(7, text), (7, text), (3, text + " end"), (None, text), (None, "alone in the corpus"), (7, "other words stand here"), (None, None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(7, 46, 3), (7, 46, 3), (3, 47, 3), (None, 46, 3), (None, 1, None), (7, 1, 7), (None, 0, None)], key=repr)
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_few_pairs_at_the_threshold_are_pruned():
    needed = minhash.least_matches(85)
    equal = RNG.random((100_000, minhash.VALUES)) < 0.85
    a, b = np.zeros(equal.shape, np.uint8), (~equal).astype(np.uint8)
    assert len(minhash.plausible(a, b, needed)) >= len(a) - 10
    far = (RNG.random((10_000, minhash.VALUES)) > 0.4).astype(np.uint8)
    assert len(minhash.plausible(a[: len(far)], far, needed)) < 10


def test_signatures_estimate_similarity():
    sets = [RNG.integers(0, 2**63, 1_000, dtype=np.uint64) for _ in range(40)]
    equal = [np.mean(minhash.signature(x) == minhash.signature(np.concatenate([x[:900], y[:100]]))) for x, y in zip(sets, sets[1:] + sets[:1])]
    assert np.mean(equal) == pytest.approx(900 / 1_100, abs=0.02)


def test_join_spread_deals_hot_keys_out_and_keeps_every_row(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 == 0, F.lit(-1)).when(F.col("id") % 100 == 1, None).otherwise(F.col("id")).alias("key"), "id")
    lookup = rows.select("key").distinct().withColumn("value", F.col("key") * 2)
    got = minhash.join_spread(rows, lookup, "key", "id")
    want = rows.where("key is not null").withColumn("value", F.col("key") * 2)
    assert sorted(map(tuple, got.select("key", "id", "value").collect())) == sorted(map(tuple, want.collect()))
