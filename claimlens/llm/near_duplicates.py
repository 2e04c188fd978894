"""Exact similarity join of documents on word shingles.

Two documents link when their shingle sets overlap by at least a given share of
their union. Such documents must share one of the rarest shingles of either, its
prefix. So the work goes in steps, each on what the one before left:

1. Drop shingles that no other document has. A document left with too few of its
   shingles can't be similar to any.
2. Order the rest by frequency and take each document's prefix. Documents with the
   same prefix and size form one group.
3. Groups that share a prefix shingle fall into one cluster.
4. Expand each cluster to its members. A large cluster is split into blocks, and
   each pair of blocks goes to a task of its own.
5. There, keep the pairs that share a prefix shingle and are near enough in size,
   and compare the whole sets of those that no earlier link has joined.

Only as many links are returned as hold the similar documents together, never all
pairs of a group of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored, without
from claimlens.llm.components import connected_components
from claimlens.llm.repeated import bucket_bits, find_repeated

BLOCK_SHINGLES = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LETTERS = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 20
_POWERS = np.cumprod(np.full(_PIECE, _ODD, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that their leading bits are even."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; A-Z count as a-z."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    data = _LETTERS[np.frombuffer(b"".join(words), np.uint8)]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(data * _POWERS[place % _PIECE], starts, dtype=np.uint64) + lengths.astype(np.uint64))


def shingles(text: str, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` consecutive words; fewer words are one shingle, no words none."""
    words = word_hashes(text)
    n = min(size, len(words))
    if not n:
        return words
    h = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        h = (h + words[i : len(words) - n + 1 + i]) * _ODD
        h ^= h >> np.uint64(29)
    return np.unique(mix(h))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """doc_id, size and prefix: the rarest shingles of which a similar document must have one."""
    each = sets.select("doc_id", "size", F.size("repeated").alias("shared"), F.explode("repeated").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    # A similar document shares at least this percentage of the set, so one of the remaining ones plus one.
    length = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    ordered = each.join(often, "shingle").groupBy("doc_id", "size", "shared").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("rarest"))
    # Shingles that no other document has come first in the order and fill part of the prefix.
    left = (length - (F.col("size") - F.col("shared"))).cast("int")
    return ordered.select("doc_id", "size", F.transform(F.slice("rarest", 1, left), lambda x: x["shingle"]).alias("prefix"))


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """Links that connect the similar documents of one block pair."""
        doc_ids = table["doc_id"].to_numpy()
        sizes = table["size"].to_numpy()
        lists = table["repeated"].combine_chunks()
        counts = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        begins = np.cumsum(counts) - counts
        codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        owners = np.repeat(np.arange(len(doc_ids)), counts)
        # The prefix filter holds for any one order of the shingles. By frequency in this block it leaves the fewest pairs.
        often = np.bincount(codes)
        order = np.lexsort((codes, often[codes], owners))
        length = counts + 1 + (-sizes * percent) // 100
        first = order[np.arange(len(codes)) - begins[owners] < length[owners]]
        first = first[often[codes[first]] > 1]
        prefix, holder = codes[first], owners[first]
        own = np.searchsorted(holder, np.arange(len(doc_ids) + 1))
        by_code = np.argsort(prefix, kind="stable")
        edges = np.searchsorted(prefix[by_code], np.arange(len(often) + 1))
        holder = holder[by_code]
        root, groups = np.arange(len(doc_ids)), [[i] for i in range(len(doc_ids))]
        mine, links = np.zeros(len(often), bool), []
        for i in range(len(doc_ids)):
            shared_by = [holder[edges[c] : edges[c + 1]] for c in prefix[own[i] : own[i + 1]]]
            met = np.unique(np.concatenate([h[np.searchsorted(h, i, "right") :] for h in shared_by])) if shared_by else root[:0]
            small, large = np.minimum(sizes[met], sizes[i]), np.maximum(sizes[met], sizes[i])
            met = met[(100 * small >= percent * large) & (root[met] != root[i])]
            if not len(met):
                continue
            at = np.cumsum(counts[met]) - counts[met]
            theirs = codes[np.repeat(begins[met] - at, counts[met]) + np.arange(counts[met].sum())]
            whole = codes[begins[i] : begins[i] + counts[i]]
            mine[whole] = True
            shared = np.add.reduceat(mine[theirs], at, dtype=np.int64)
            mine[whole] = False
            near = met[100 * shared >= percent * (sizes[met] + sizes[i] - shared)]
            for j in near:
                if root[j] != root[i]:
                    links.append((doc_ids[i], doc_ids[j]))
                    less, more = sorted((root[i], root[j]), key=lambda r: len(groups[r]))
                    root[groups[less]] = more
                    groups[more] += groups[less]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _cluster_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that hold together all similar documents of ``sets`` (doc_id, size, repeated)."""
    prefixes = stored(_prefixes(sets, percent), "prefixes")
    groups = stored(prefixes.groupBy("size", "prefix").agg(F.min("doc_id").alias("group")), "prefix-groups")
    entries = groups.select("group", F.explode("prefix").alias("shingle"))
    least = entries.groupBy("shingle").agg(F.min("group").alias("b"))
    meeting = entries.join(least, "shingle").select(F.col("group").alias("a"), "b")
    clusters = connected_components(meeting).withColumnRenamed("node", "group")
    members = prefixes.join(groups, ["size", "prefix"]).join(clusters, "group", "left").select(
        "doc_id", F.coalesce("component", "group").alias("cluster"))
    members = stored(members.join(sets.select("doc_id", F.size("repeated").alias("n")), "doc_id"), "clusters")
    blocks = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("docs"), F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")).where("docs > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "cluster").select("doc_id", "cluster", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = placed.select("doc_id", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return pairs.join(sets, "doc_id").groupBy("cluster", "low", "high").applyInArrow(_compare(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every document.

    Documents link when 100 * shared >= percent * (all shingles of both). The
    component is the least doc_id that can be reached by links. NULL and empty
    texts have no shingles and link with nothing. Rows with one doc_id are one
    document to the links and stay apart in the result. A text that only has NULL
    ids is not compared: its n_shingles and component_id are NULL.
    """
    bits = bucket_bits(docs)
    # Of equal texts only the one with the smallest doc_id is compared, so copies don't make their shingles look shared.
    hashed = docs.select("doc_id", F.sha2(F.coalesce(F.col("text"), F.lit("")), 256).alias("content"))
    copied = stored(hashed.join(hashed.groupBy("content").agg(F.min("doc_id").alias("first")), "content").select("doc_id", "first"), "equal-texts")
    later = copied.where("doc_id is not null").groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("first")).alias("compared")).where("not compared").select("doc_id")
    distinct = without(docs.select("doc_id", "text").where("doc_id is not null"), stored(later, "copies"))
    sets = stored(find_repeated(distinct, lambda text: shingles(text, shingle_words), bits, percent / 100), "shingle-sets")
    content = F.sha2(F.array_join("repeated", ","), 256)
    full = sets.where("size(repeated) > 0 and doc_id is not null").withColumn("content", content)

    # Documents of one size that share the same shingles with others are alike to every third document. One stands for all.
    equal = stored(full.groupBy("size", "content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "equal-sets")
    # Several joins use these sets. They are stored, or each would pick them anew and shuffle all shingles for it.
    represented = full.select("doc_id").distinct().join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_anti")
    shown = stored(without(full.select("doc_id", "size", "repeated"), stored(represented, "represented")), "compared-sets")
    links = stored(_cluster_links(shown, percent), "similar-documents")

    # The others link to it if they are similar to each other, or else if it has found someone.
    shared = F.size("repeated")
    among = 100 * shared >= percent * (2 * F.col("size") - shared)
    others = full.select("size", "content", "doc_id", among.alias("among")).join(equal.where("n > 1"), ["size", "content"])
    found = links.select(F.col("a").alias("first")).union(links.select("b")).distinct().withColumn("found", F.lit(True))
    more = others.join(found, "first", "left").where("among or found").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    component = connected_components(links.unionByName(more)).select(F.col("node").alias("first"), "component")
    sizes = sets.groupBy(F.col("doc_id").alias("first")).agg(F.max("size").alias("n_shingles"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("doc_id"))
    return copied.join(sizes.join(component, "first", "left"), "first", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"))
