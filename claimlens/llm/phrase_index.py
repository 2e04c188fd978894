"""Find benchmark passages in training documents with a positional inverted index.

The index is stored in segments of neighbouring documents. A segment lists, for
each of its terms, all positions where the term stands. To find a phrase, a
search starts from its rarest term in the segment, moves those positions back to
where the phrase would begin, and keeps the ones that the other terms' lists
confirm, rarest first. Segments need no data from each other, so searching
shuffles nothing, and a passage that many documents share is found in each
segment separately.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import releasing, stored

SEGMENT_WORDS = 1 << 20  # a segment ends with the document that reaches this many words
GAP = 64  # positions left free between documents, so that no match spans two
QUERY_CHARS = 10_000_000  # items are searched in groups of about this many characters

# Words are runs of digits, letters and non-ASCII characters. A-Z count as a-z, all else separates.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

SEGMENT = ("segment bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>, terms array<binary>, "
           "ends array<bigint>, steps binary")
HITS = ("segment bigint, part bigint, doc_id bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, "
        "items array<string>, n_near bigint")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_BYTES).split()


def phrase_words(text: Column) -> Column:
    """How many words split_words finds in a text."""
    return F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def _segment(number: int, doc_ids: list[int | None], words: list[pa.Array]) -> pa.RecordBatch:
    """One row of the index: positions per term, as steps from one position to the next."""
    lengths = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(lengths + GAP) - lengths - GAP
    coded = pa.concat_arrays(words).dictionary_encode()
    codes = coded.indices.to_numpy()
    positions = np.arange(len(codes)) + np.repeat(np.arange(len(words)) * GAP, lengths)
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
    steps = np.diff(positions[order], prepend=0).astype(np.int32).tobytes()
    whole = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
    return pa.record_batch(
        [pa.array([number]), whole(pa.array(doc_ids, pa.int64())), whole(pa.array(starts)), whole(pa.array(lengths)),
         whole(coded.dictionary), whole(pa.array(ends, pa.int64())), pa.array([steps], pa.binary())],
        ["segment", "doc_ids", "starts", "lengths", "terms", "ends", "steps"])


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index over all of ``docs`` (doc_id, text). NULL texts have no words."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, words, held, number = [], [], 0, 0
        for batch in batches:
            if not doc_ids and not number:
                number = batch["task"][0].as_py() << 32
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                words.append(pa.array(split_words(text.as_py()), pa.binary()))
                held += len(words[-1]) + 1
                if held >= SEGMENT_WORDS:
                    yield _segment(number, doc_ids, words)
                    doc_ids, words, held, number = [], [], 0, number + 1
        if doc_ids:
            yield _segment(number, doc_ids, words)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id().alias("task"))
    return stored(rows.mapInArrow(releasing(index), SEGMENT), "phrase-index", large_rows=True)


def phrase_windows(items: list[tuple[str | None, str | None]], size: int) -> dict[tuple[bytes, ...], set]:
    """Windows of ``size`` consecutive words, with the items that have them; a shorter item is one window."""
    windows = defaultdict(set)
    for item, text in items:
        words = split_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i : i + size])].add(item)
    return dict(windows)


def _confirm(begins: np.ndarray, lists: list[tuple[int, np.ndarray]], slack: int) -> np.ndarray:
    """Beginnings at which each list has a position within ``slack`` of its place."""
    for offset, positions in lists:
        if not len(begins):
            break
        place = begins + offset
        at = np.minimum(np.searchsorted(positions, place - slack), len(positions) - 1)
        begins = begins[np.abs(positions[at] - place) <= slack]
    return begins


def search(index: DataFrame, items: list[tuple[str | None, str | None]], size: int = 10, slack: int = 2) -> DataFrame:
    """Every document of the index with its matches of the items' windows (see find_phrases)."""
    windows = phrase_windows(items, size)
    terms = sorted({w for window in windows for w in window})
    number = {w: i for i, w in enumerate(terms)}
    groups = defaultdict(list)  # by length, so that one table lookup covers all windows of a length
    for window, found in windows.items():
        groups[len(window)].append(([number[w] for w in window], [x for x in found if x is not None]))
    tables = [(n, np.array([w for w, _ in rows]), [x for _, x in rows]) for n, rows in groups.items()]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.binary())
        for batch in batches:
            for i in range(batch.num_rows):
                yield find({name: batch[name][i] for name in batch.schema.names}, wanted)

    def find(row: dict, wanted: pa.Array) -> pa.RecordBatch:
        array = lambda name: row[name].values.to_numpy(zero_copy_only=False)
        starts, lengths, ends = array("starts"), array("lengths"), array("ends")
        positions = np.cumsum(np.frombuffer(row["steps"].as_py(), np.int32), dtype=np.int64)
        place = pc.fill_null(pc.index_in(wanted, value_set=row["terms"].values), -1).to_numpy()
        counts = np.diff(ends, prepend=0)
        edges = np.zeros(int(starts[-1] + lengths[-1]) + 1, np.int32)
        found, near = [set() for _ in starts], np.zeros(len(starts), np.int64)
        doc_of = lambda at: np.searchsorted(starts, at, side="right") - 1
        for n, rows, ids in tables:
            here = place[rows]
            for k in np.flatnonzero((here >= 0).all(axis=1)):
                lists = sorted(((o, positions[ends[t] - counts[t] : ends[t]]) for o, t in enumerate(here[k])),
                               key=lambda x: len(x[1]))
                begins = _confirm(lists[0][1] - lists[0][0], lists[1:], slack)
                exact = _confirm(begins, lists[1:], 0)
                np.add.at(edges, exact, 1)
                np.add.at(edges, exact + n, -1)
                for d in np.unique(doc_of(exact)):
                    found[d].update(ids[k])
                np.add.at(near, doc_of(np.setdiff1d(begins, exact) + slack), 1)
        inside = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
        begins, stops = np.flatnonzero(inside > 0), np.flatnonzero(inside < 0)
        spans = [[] for _ in starts]
        for d, a, b in zip(doc_of(begins), begins, stops):
            spans[d].append({"start": int(a - starts[d]), "end": int(b - starts[d])})
        return pa.record_batch([
            pa.array([row["segment"].as_py()] * len(starts), pa.int64()), pa.array(np.arange(len(starts))),
            row["doc_ids"].values, pa.array(lengths),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array([sorted(x) for x in found], pa.list_(pa.string())), pa.array(near),
        ], ["segment", "part", "doc_id", "n_words", "spans", "items", "n_near"])

    return index.mapInArrow(releasing(match), HITS)


def find_phrases(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 2) -> DataFrame:
    """Each document with the passages of ``items`` (item_id, text) that it contains.

    Any ``size`` consecutive words of an item are a phrase, or the whole item if
    it has fewer. Returns doc_id, n_words, ``spans`` (merged stretches of words
    inside exact matches, end exclusive), ``items`` (ids, as text, of the items
    found) and ``n_near`` (places where a phrase's words stand within ``slack``
    words of their places without matching exactly).

    Texts that are NULL or have no words match nothing. Repeated documents are
    reported one by one, repeated items once; an item without an id marks words
    but is not listed. Items are searched in groups of bounded size.
    """
    index = build_index(docs)
    asked = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = -(-chars // QUERY_CHARS) or 1
    results = []
    for g in range(groups):
        own = asked.where(F.pmod(F.hash("item_id", "text"), F.lit(groups)) == g)
        results.append(search(index, [(r["item_id"], r["text"]) for r in own.collect()], size, slack))
    if groups == 1:
        return results[0].drop("segment", "part")
    joined = stored(reduce(DataFrame.unionByName, results), "phrase-matches").groupBy("segment", "part").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.sum("n_near").alias("n_near"))
    return joined.drop("segment", "part")


def covered_words(spans: Column) -> Column:
    """Number of words inside at least one span."""
    zero = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.sort_array(spans), zero, lambda a, s: F.struct(
        F.greatest(a["upto"], s["end"]).alias("upto"),
        (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n"),
    ))["n"]
