"""Spelling variants against a plain comparison of all words."""

import re

import numpy as np
import pyarrow as pa
import pytest

from claimlens.llm import spelling
from tests.llm import brute


def random_words(seed, letters, count, longest):
    rng = np.random.default_rng(seed)
    base = ["".join(rng.choice(list(letters), rng.integers(3, longest))) for _ in range(count)]
    # Made-up slips: a letter lost, doubled or replaced.
    slips = [w[:i] + x + w[i + d :] for w in base for i, x, d in [(int(rng.integers(len(w))), str(rng.choice(list(letters) + [""])), int(rng.integers(2)))]]
    pool = [w for w in base + slips + ["storm" * 30, "storm" * 30 + "s"] if w]
    return [pool[i] for i in np.minimum(rng.zipf(1.2, 30 * count), len(pool)) - 1] + pool * 3


@pytest.mark.parametrize("block", [8_000, 7])
def test_spellings_equal_a_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "TASK_WORDS", 300)
    words = random_words(1, "abcé", 150, 9)
    given = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    found = sorted(map(tuple, spelling.group_spellings(given).collect()), key=repr)
    assert found == sorted(brute.spellings(words), key=repr) and any(r[1] for r in found)


@pytest.mark.parametrize("tile, chars", [(1, 1 << 22), (5, 1 << 22), (192, 40)])
def test_tiles_of_any_size_find_the_same(monkeypatch, tile, chars):
    words = sorted(set(random_words(2, "ab", 60, 12)))
    same = lambda value: pa.array([value] * len(words))
    table = pa.table({"word": words, "n": pa.array(range(len(words))), "longer": same(8), "last": same(False), "section": same(1),
                      "block": same(0), "whole": same(True)})
    expected = spelling._compare(table)
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "TILE_CHARS", chars)
    assert spelling._compare(table) == expected and len(expected)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    words = [w for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    found = {r["word"]: r for r in spelling.group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert {r["root"] for r in found.values()} == {"bbbbb"}
    assert found["aaaaa"]["form"] == "aaaab" and found["bbbbb"]["form"] is None


def test_ties_take_the_first_by_character_code(spark):
    words = ["storm"] * 3 + ["storé"] * 6 + ["stord"] * 6
    found = {r["word"]: r for r in spelling.group_spellings(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found["storm"]["form"] == "stord" and found["storm"]["n_near"] == 2 and found["stord"]["form"] is None


def test_words_of_documents(spark):
    rows = [(1, "Don't ÉTÉ×x 12ab"), (2, None), (2, ""), (None, "A" * 70_000), (1, "漢字 b")]
    given = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, word string")
    found = sorted(map(tuple, spelling.document_words(given).collect()), key=repr)
    assert found == sorted(((d, w) for d, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", brute.lower(t))), key=repr)
    assert spelling.group_spellings(given.limit(0)).count() == 0
