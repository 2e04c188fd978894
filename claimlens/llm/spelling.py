"""Group the spelling variants of a corpus's words: typing slips point to the common word next to them.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Such words share either their first or their last half, so only words
with an equal half meet. A task lays its words out as padded matrices of character
codes, one left-aligned and one right-aligned, and compares them tile by tile: two
words are near when their common start and end reach the longer length minus one.

The words of a very common half are dealt out in blocks, and every pair of blocks is
a section of its own. Only each word's number of near words and the best of them
leave a task, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored

# Letters of Latin-1, so that each character fits in one byte.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

TILE = 192
TILE_CHARS = 1 << 22
BLOCK_WORDS = 8_000
TASK_WORDS = 60_000


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters in ``text``, with A-Z in lower case; none for NULL."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _matrix(words: list[bytes]) -> np.ndarray:
    """One row of character codes per word, padded with zeros on the right."""
    table = np.array(words)
    return table.view(np.uint8).reshape(len(words), table.itemsize)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of every row of ``a`` with every row of ``b``."""
    length = np.zeros((len(a), len(b)), np.int32)
    alike = np.ones(length.shape, bool)
    for at in range(min(a.shape[1], b.shape[1])):
        alike &= a[:, at, None] == b[None, :, at]
        if not at % 8 and not alike.any():
            break
        length += alike
    return length


def _tiles(longer: np.ndarray) -> list[slice]:
    """Cuts rows of ascending width into tiles of a bounded number of rows and characters."""
    tiles, at = [], 0
    while at < len(longer):
        end = min(at + TILE, len(longer))
        while end - at > 1 and (end - at) * longer[end - 1] > TILE_CHARS:
            end = (at + end) // 2
        tiles.append(slice(at, end))
        at = end
    return tiles


def _near_pairs(words: list[bytes], longer: np.ndarray, last: np.ndarray, section: np.ndarray, block: np.ndarray, whole: np.ndarray):
    """Positions of near words, each pair once. Rows come sorted by width, then numbered by section."""
    sizes = np.fromiter(map(len, words), np.int32, len(words))
    tiles = _tiles(longer)
    ahead = [_matrix(words[t]) for t in tiles]
    behind = [_matrix([w[::-1] for w in words[t]]) for t in tiles]
    found = [np.zeros((2, 0), np.int64)]
    for i, one in enumerate(tiles):
        for j in range(i, len(tiles)):
            other = tiles[j]
            if section[other.start] > section[one.stop - 1]:
                break
            most = np.maximum(sizes[one, None], sizes[None, other])
            start = _common(ahead[i], ahead[j])
            near = start + _common(behind[i], behind[j]) >= most - 1
            near &= (section[one, None] == section[None, other]) & (most == longer[one, None])
            # A pair that shares both halves is left to the section of its first half.
            near &= ~last[one, None] | (start < most // 2)
            near &= whole[one, None] | (block[one, None] != block[None, other])
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            found.append(np.stack([a + one.start, b + other.start]))
    return np.concatenate(found, axis=1)


def _compare(table: pa.Table) -> pa.Table:
    """Per word of a task, how many near words it has there and the most frequent of them."""
    table = table.sort_by([("longer", "ascending"), ("section", "ascending")])
    column = lambda name: table[name].to_numpy()
    longer, section = column("longer"), column("section")
    numbers = np.cumsum((np.diff(longer, prepend=longer[0]) != 0) | (np.diff(section, prepend=section[0]) != 0))
    text, n = table["word"].to_pylist(), column("n")
    words = [w.encode("latin-1") for w in text]
    a, b = _near_pairs(words, longer, column("last"), numbers, column("block"), column("whole"))
    # Words in order of preference: the most frequent first, then by character code.
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    own, other = np.concatenate([a, b]), np.concatenate([b, a])
    best = np.full(len(words), len(words))
    np.minimum.at(best, own, rank[other])
    counts = np.bincount(own, minlength=len(words))
    at = np.flatnonzero(counts)
    form = [order[i] for i in best[at]]
    return pa.table({"word": pa.array([text[i] for i in at], pa.string()), "n_near": pa.array(counts[at], pa.int64()),
                     "form": pa.array([text[i] for i in form], pa.string()), "form_n": pa.array(n[form], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near, form and form_n for every word that has a near one in ``vocabulary`` (word, n).

    ``form`` is the near word of largest n, on ties the smallest by character code.
    """
    each = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
    each = each.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("last"))
    half = F.floor(F.col("longer") / 2).cast("int")
    halves = each.withColumn("half", F.xxhash64("longer", "last", F.when(
        F.col("last"), F.right("word", half)).otherwise(F.left("word", half))))
    common = stored(halves.groupBy("half").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias("blocks"))
                    .where("blocks > 1"), "common-halves")
    dealt = halves.join(common, "half", "left").fillna(1, "blocks").withColumn(
        "block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = (F.least("block", "other"), F.greatest("block", "other"))
    placed = paired.withColumn("section", F.xxhash64("half", *pair)).withColumn("whole", F.col("block") == F.col("other"))
    tasks = 1 + 4 * vocabulary.count() // TASK_WORDS
    task = F.when(F.col("blocks") > 1, F.col("section")).otherwise(F.pmod("section", F.lit(tasks)))
    found = placed.select("word", "n", "longer", "last", "section", "block", "whole", task.alias("task")).groupBy(
        "task").applyInArrow(_compare, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that is reached from each word of ``forms`` (word, root) by following it.

    Every round doubles how far a word sees. Since forms at least double in
    frequency from step to step, a few rounds reach the end.
    """
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        forms = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return forms


def group_spellings(words: DataFrame, least_letters: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for every frequent word of ``words`` (one row per occurrence).

    ``n`` counts the occurrences of a word. Only words of at least ``least_letters``
    letters and ``least_count`` occurrences take part; NULL is no word. ``form``
    is the near word with the largest n (ties: the smallest by character code)
    if it is at least ``times`` as frequent as the word, else NULL. ``root`` is
    where following the forms ends, the word itself if it has none. Words must
    be made of Latin-1 letters (see document_words).
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    known = F.col("form_n") >= times * F.col("n")
    forms = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(known, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("form_n")).alias("form_n")), "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
